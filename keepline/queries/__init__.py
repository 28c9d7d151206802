"""Predefined queries that run every job and report against a folder of tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame, where ``data_dir`` holds
``<table>.parquet`` for the tables described in :mod:`keepline.schema`. Queries write any output
to a new folder under the session's shared folder. Each query module has a companion ``*_sql`` module
with equivalent DuckDB SQL, which the tests use as an independent reference implementation.
"""
