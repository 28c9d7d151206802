"""Ingest uploads into the data lake and register them in the catalog."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keepline.schema import CUSTOMER_COLUMNS, KEY
from keepline.session import run_concurrently
from keepline.sources import files
from keepline.sources.extracts import RAW_CSV_OPTIONS
from keepline.sources.lake import ingest_raw, read_published, register_table
from keepline.sources.raw_layer import RawLayer
from keepline.sources.uploads import Uploads, fingerprint_uploads

# Exceeding this many column names suggests that files were uploaded without a header row.
MAX_COLUMNS = 100_000

# Names reserved for columns added by the jobs.
_RESERVED_COLUMNS = ("path", "line_no", "tenure_group")


def register_extract(
    spark: SparkSession, path: str, database: str, table: str, format: str = "csv"
) -> str:
    """Register well-formed raw files that share a schema as an external table with inferred types."""
    if format != "csv":
        return register_table(spark, database, table, path, format)
    return register_table(
        spark,
        database,
        table,
        path,
        format,
        ingest_raw(spark, path).schema,
        **RAW_CSV_OPTIONS,
    )


def ingest_uploads(
    spark: SparkSession, uploads_folder: str, raw_folder: str, database: str, table: str
) -> RawLayer:
    """Load the files not yet recorded in the ingestion ledger, and register the raw table.

    Idempotent: a rerun never loads a file twice, and writes nothing if there are no new files.
    """
    raw_layer = RawLayer(spark, raw_folder)
    raw_layer.load_new(partial(Uploads.open, spark, uploads_folder))
    raw_layer.register(database, table)
    return raw_layer


def _build_typed_records(
    uploads: Uploads, column_types: Mapping[str, str]
) -> DataFrame:
    """Cast the accepted records to ``column_types``, with customer columns first and extra columns sorted by name."""
    column_types = {
        **dict.fromkeys(CUSTOMER_COLUMNS, "string"),
        **dict(sorted(column_types.items())),
        KEY: "string",
    }
    columns = []
    for name, data_type in column_types.items():
        raw_column = (
            col(name) if name in CUSTOMER_COLUMNS else col("extra_fields")[name]
        )
        output_name = name
        while output_name in _RESERVED_COLUMNS or (
            output_name != name and output_name in column_types
        ):
            output_name += "_field"
        columns.append(raw_column.cast(data_type).alias(output_name))
    return uploads.records().select("path", "line_no", *columns)


def crawl_uploads(
    spark: SparkSession,
    uploads_folder: str,
    output: str,
    database: str,
    table: str,
    with_rows: bool = True,
) -> DataFrame:
    """Infer one schema across all uploads and publish a catalog table with it; return the schema report.

    Writes ``columns`` (the schema report), ``table`` (all accepted records) and ``quarantine`` under ``output``.
    The customer id stays a string, and extra columns with reserved names get the suffix ``_field``. A single
    new file can change a column's type, so new uploads trigger a full rebuild. If ``with_rows`` is False,
    the table is created empty.
    """

    def write_tables(staging_dir: str) -> None:
        uploads = Uploads.open(spark, uploads_folder)
        uploads.detect_schema().write.parquet(f"{staging_dir}/columns")
        column_types = dict(
            spark.read.parquet(f"{staging_dir}/columns")
            .select("column_name", "data_type")
            .take(MAX_COLUMNS + 1)
        )
        if len(column_types) > MAX_COLUMNS:
            raise ValueError(
                f"more than {MAX_COLUMNS} header names; see {staging_dir}/columns"
            )
        records_df = _build_typed_records(uploads, column_types)
        tables = (
            {"table": records_df, "quarantine": uploads.quarantined()}
            if with_rows
            else {"table": records_df.limit(0)}
        )
        run_concurrently(
            spark,
            [
                partial(df.write.parquet, f"{staging_dir}/{name}")
                for name, df in tables.items()
            ],
        )

    lineage = {"uploads": uploads_folder, "with_rows": with_rows}
    files.publish(
        spark, output, write_tables, lineage, fingerprint_uploads(spark, uploads_folder)
    )
    register_table(spark, database, table, f"{output}/table")
    return read_published(spark, f"{output}/columns")
