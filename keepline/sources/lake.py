"""Read and write Parquet datasets, manage catalog tables, and run SQL over both."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import StructType

from keepline.functions.columns import quote_identifier
from keepline.session import settings
from keepline.sources import extracts, files
from keepline.sources.extracts import RAW_CSV_OPTIONS
from keepline.sources.versions import rows_digest, fingerprint_rows


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim and lowercase all column names."""
    return df.toDF(*[name.strip().lower() for name in df.columns])


def ingest_raw(
    spark: SparkSession,
    path: str,
    format: str = "csv",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read well-formed raw files that share one layout, inferring types unless a schema is given.

    The id always stays a string, and large CSV files are read in parallel. For uploads with inconsistent headers or
    malformed lines, see :mod:`keepline.sources.uploads`.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    df = (
        extracts.read_extract(spark, path, schema)
        if format == "csv"
        else spark.read.load(path, format, schema)
    )
    return normalize_column_names(df)


def write_counted(df: DataFrame, path: str, format: str = "parquet") -> int:
    """Write to a new folder and return the row count observed during the write."""
    observation = Observation()
    df.observe(observation, count("*").alias("rows")).write.save(path, format)
    return observation.get["rows"]


def write_partitioned(
    df: DataFrame,
    folder: str,
    partition_col: str,
    partitions: Sequence[str],
    format: str = "parquet",
    **options: str,
) -> dict[str, int]:
    """Write to a new ``folder`` in one pass, partitioned by ``partition_col``, and return row counts per partition.

    Each value in ``partitions`` gets a subfolder of that name, which is empty if no row has the value.
    """
    spark = df.sparkSession
    observation = Observation()
    observed_df = df.observe(
        observation,
        *[count_if(col(partition_col) == value).alias(value) for value in partitions],
    )
    # Keep one writer open per output partition so that tasks don't have to sort their rows.
    with settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(len(partitions) + 1)}
    ):
        observed_df.write.partitionBy(partition_col).save(folder, format, **options)
    for value in partitions:
        files.rename_partition(spark, folder, partition_col, value)
    return observation.get


def write_processed(df: DataFrame, path: str, mode: str = files.ERROR_IF_EXISTS) -> int:
    """Atomically publish a Parquet dataset and return the number of rows written.

    ``mode`` is 'errorifexists', 'append' or 'overwrite'. It is safe to overwrite a dataset that ``df`` reads from.
    """
    return files.commit(
        df.sparkSession,
        path,
        lambda staging: {"rows": write_counted(df, staging)},
        mode,
    )["rows"]


def read_published(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read Parquet from a published dataset, one of its subpaths, or a plain folder.

    The result is pinned to the current version and is unaffected by later commits.
    """
    return spark.read.load(files.resolve_path(spark, path), "parquet", schema)


def read_partitions(spark: SparkSession, folder: str, partition_col: str) -> DataFrame:
    """Read the published datasets ``folder/<partition_col>=n`` as one Parquet table, merging their schemas.

    Filters on ``partition_col`` benefit from partition pruning.
    """
    partition_paths = files.list_published_partitions(
        spark, folder, f"{partition_col}="
    )
    if not partition_paths:
        raise FileNotFoundError(f"nothing has been published in {folder} yet")
    return spark.read.option("basePath", folder).parquet(
        *partition_paths.values(), mergeSchema=True
    )


def read_processed(
    spark: SparkSession, path: str, version_no: int | None = None
) -> DataFrame:
    """Read the processed layer at the given version (the latest by default)."""
    if version_no is None:
        return read_published(spark, path)
    if (record := files.read_record(spark, path, version_no)) is None:
        raise FileNotFoundError(f"{path} has no version {version_no}")
    return spark.read.parquet(files.get_data_path(path, record))


def write_with_version(df: DataFrame, path: str) -> files.Record:
    """Write a new Parquet folder and return the ``rows`` count and ``input_version`` observed during the write."""
    observation = Observation()
    df.observe(
        observation, rows_digest(df).alias("input_version"), count("*").alias("rows")
    ).write.parquet(path)
    return observation.get


def compute_version_if_published(df: DataFrame, folder: str) -> str | None:
    """Return the fingerprint of ``df``, or skip the extra scan and return None if nothing is published yet."""
    return fingerprint_rows(df) if files.read_record(df.sparkSession, folder) else None


def publish_table(
    df: DataFrame, folder: str, made_from: Mapping[str, Any] | None = None
) -> DataFrame:
    """Publish ``df`` as a Parquet dataset and return the stored rows.

    A rerun leaves the dataset untouched if the rows are identical, and replaces it otherwise.
    """
    spark = df.sparkSession
    files.publish(
        spark,
        folder,
        partial(write_with_version, df),
        made_from,
        compute_version_if_published(df, folder),
    )
    return read_published(spark, folder, df.schema)


def qualify_table_name(database: str, table: str) -> str:
    """Return the quoted, qualified name of a catalog table."""
    return f"{quote_identifier(database)}.{quote_identifier(table)}"


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a catalog database if it does not exist, by default in the session's warehouse."""
    statement = f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}"
    spark.sql(
        statement
        if location is None
        else f"{statement} LOCATION {sql_string_literal(location)}"
    )


def register_table(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    format: str = "parquet",
    schema: StructType | None = None,
    **options: str,
) -> str:
    """Register a lake folder, or a dataset's current version, as an external table and return its quoted name.

    An existing table stays readable while its location is updated and any new trailing columns are added.
    Spark's catalog supports no other in-place changes, so anything else drops and recreates the table.
    """
    name = qualify_table_name(database, table)
    location = files.qualify_path(spark, files.resolve_path(spark, path))
    if existing := describe_table(spark, name):
        schema = schema or spark.read.load(location, format, **options).schema
    if not (
        existing
        and _try_alter_table(spark, name, existing, location, format, schema, options)
    ):
        spark.catalog.createTable(
            drop_external_table(spark, database, table),
            location,
            format,
            schema,
            **options,
        )
    if "partition_columns" in describe_table(spark, name):
        spark.catalog.recoverPartitions(name)
    return name


def describe_table(spark: SparkSession, name: str) -> dict[str, Any] | None:
    """Return a table's catalog metadata and reader ``options``, or None if it does not exist. Does not list files."""
    if not spark.catalog.tableExists(name):
        return None
    metadata = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0]
    )
    properties = metadata.get("storage_properties", {})
    return {
        **metadata,
        "options": {
            key: properties[key]
            for key in properties.keys() - {"path", "serialization.format"}
        },
    }


def _try_alter_table(
    spark: SparkSession,
    name: str,
    table: dict,
    location: str,
    format: str,
    schema: StructType,
    options: Mapping,
) -> bool:
    """Update a table's schema and location in place if possible, and return whether it is now up to date."""
    current_cols = [
        tuple(row[:2])
        for row in spark.sql(f"DESCRIBE TABLE {name}").take(len(table["columns"]))
    ]
    target_cols = [(field.name, field.dataType.simpleString()) for field in schema]
    is_compatible = (table["type"], table.get("provider"), table["options"]) == (
        "EXTERNAL",
        format,
        options,
    )
    if not is_compatible or target_cols[: len(current_cols)] != current_cols:
        return False
    if "partition_columns" in table:
        return table["location"] == location and target_cols == current_cols
    if target_cols != current_cols:
        spark.sql(
            f"ALTER TABLE {name} ADD COLUMNS ({StructType(schema.fields[len(current_cols):]).toNullable().toDDL()})"
        )
    if table["location"] != location:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_string_literal(location)}")
    spark.catalog.refreshTable(name)
    return True


def drop_external_table(spark: SparkSession, database: str, table: str) -> str:
    """Ensure the database exists, drop the table if present, and return its quoted name.

    Only external tables are dropped, which preserves their files. Any other table type raises an error.
    """
    create_database(spark, database)
    name = qualify_table_name(database, table)
    if existing := describe_table(spark, name):
        if existing["type"] != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql(f"DROP TABLE {name}")
    return name


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Refresh and read a catalog table, normalizing its column names. Large CSV extracts are read in splits."""
    name = qualify_table_name(database, table)
    spark.catalog.refreshTable(name)
    df = spark.table(name)
    metadata = describe_table(spark, name)
    is_extract = (
        metadata["options"] == RAW_CSV_OPTIONS and "partition_columns" not in metadata
    )
    if is_extract and extracts.needs_splitting(spark, metadata["location"]):
        df = extracts.read_in_splits(spark, metadata["location"], df.schema)
    return normalize_column_names(df)


def run_sql(
    spark: SparkSession,
    query: str,
    parameters: Mapping[str, Any] | None = None,
    **tables: DataFrame,
) -> DataFrame:
    """Run SQL over catalog tables and over DataFrames, which the query references as ``{keyword}``.

    Values for ``:name`` markers are bound by Spark and never interpolated into the query.
    """
    return spark.sql(query, args=dict(parameters or {}), **tables)


def sql_string_literal(value: str) -> str:
    """Return an escaped string literal, for Spark SQL clauses that don't support parameter markers."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
