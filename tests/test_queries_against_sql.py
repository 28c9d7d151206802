"""Compare each query that has reference SQL against DuckDB on the sample, edge-case and empty tables."""

from __future__ import annotations

import re
from importlib import import_module

import pytest

from keepline.cli import get_named_queries
from keepline.session import settings
from tests.support import (
    assert_same_rows,
    data_folder,
    query_duckdb,
    explain_plan,
    rows,
)

QUERIES = get_named_queries()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}


def assert_matches_duckdb(spark, query_name: str, data_dir: str) -> None:
    result_df = QUERIES[query_name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        explain_plan(result_df),
    )
    assert_same_rows(rows(result_df), query_duckdb(REFERENCE_SQL[query_name], data_dir))


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_duckdb_on_sample_tables(spark, name):
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        assert_matches_duckdb(spark, name, data_folder("sf0.001"))


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_duckdb_on_edge_cases_with_small_slices_and_non_utc_timezone(
    spark, tiny_slices, odd_dir, name
):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert_matches_duckdb(spark, name, odd_dir)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_duckdb_on_empty_tables(spark, empty_dir, name):
    assert_matches_duckdb(spark, name, empty_dir)
