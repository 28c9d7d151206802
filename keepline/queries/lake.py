"""Queries for customer data ingestion, cleaning and data quality checks."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from keepline.functions.text import read_double
from keepline.operators import quality, timeline
from keepline.operators.history import get_latest_records
from keepline.plans import etl, ingest
from keepline.plans.customer_history import CustomerHistory
from keepline.plans.flow import RAW_TABLE, run_pipeline
from keepline.plans.open_flow import run_inferred_schema_pipeline
from keepline.queries import tables
from keepline.schema import (
    CATEGORICAL_COLUMNS,
    CHURN,
    CUSTOMER_COLUMNS,
    KEY,
    PROCESSED_COLUMNS,
)
from keepline.session import make_scratch_path
from keepline.sources.lake import read_processed, register_table, read_table
from keepline.sources.uploads import Uploads

# Cutoff times for the three incremental runs; the last run has no cutoff.
RUN_TIMES = (
    datetime(2025, 5, 1, tzinfo=timezone.utc),
    datetime(2025, 9, 1, tzinfo=timezone.utc),
    None,
)
# Updates are merged in two batches: those that landed before this time, then the rest.
MID_YEAR = datetime(2025, 7, 1, tzinfo=timezone.utc)
QUARTER_STARTS = tuple(
    datetime(2025, month, 1, tzinfo=timezone.utc) for month in (1, 4, 7, 10)
)


def ingest_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploads into a catalog table using each file's own header, and return the accepted rows."""
    database = tables.create_scratch_database(spark)
    ingest.ingest_uploads(
        spark,
        tables.location(data_dir, "landing_files"),
        make_scratch_path(spark),
        database,
        RAW_TABLE,
    )
    return read_table(spark, database, RAW_TABLE).select(
        "path", col("line_no").cast("int"), *CUSTOMER_COLUMNS
    )


def detect_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a unified schema across all uploads and register a catalog table with it."""
    uploads_path = tables.location(data_dir, "landing_files")
    database = tables.create_scratch_database(spark)
    return ingest.crawl_uploads(
        spark,
        uploads_path,
        make_scratch_path(spark),
        database,
        "uploads",
        with_rows=False,
    )


def duplicate_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate customer IDs in the uploads and whether their records conflict."""
    return quality.find_duplicate_ids(
        Uploads.open(spark, tables.location(data_dir, "landing_files")).records()
    )


def etl_raw_to_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL job on the raw catalog table and return the resulting processed layer."""
    database = tables.create_scratch_database(spark)
    output_path = make_scratch_path(spark)
    register_table(
        spark, database, RAW_TABLE, tables.location(data_dir, "raw_customers")
    )
    etl.run_etl(spark, "clean-customers", database, RAW_TABLE, output_path)
    return read_processed(spark, output_path)


def etl_from_crawled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the uploads into a catalog table, clean it, and return the result with a list of its extra columns."""
    processed_df = read_processed(
        spark, tables.build_processed_uploads(spark, data_dir)
    )
    extra_dtypes = {
        name: dtype
        for name, dtype in processed_df.dtypes
        if name not in ("path", "line_no", *PROCESSED_COLUMNS)
    }
    handset_age = col("handsetage") if "handsetage" in extra_dtypes else lit(None)
    return processed_df.select(
        "path",
        col("line_no").cast("int"),
        *PROCESSED_COLUMNS,
        read_double(handset_age.cast("string")).alias("handsetage"),
        lit(
            ",".join(f"{name}:{dtype}" for name, dtype in sorted(extra_dtypes.items()))
        ).alias("further_columns"),
    )


def etl_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the updates incrementally over three runs, and return each update with the run that loaded it."""
    updates_df = tables.updates(spark, data_dir)
    output_path = make_scratch_path(spark)
    for run_no, run_time in enumerate(RUN_TIMES, start=1):
        etl.append_updates(
            etl.filter_landed_before(updates_df, run_time), output_path, run_no
        )
    return etl.read_appended_updates(spark, output_path).select(
        "update_id",
        "run_no",
        KEY,
        "contract",
        "tenure",
        "tenure_group",
        "totalcharges",
        CHURN,
    )


def upsert_processed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the updates into the customer table and return the current row for each customer."""
    updates_df = tables.updates(spark, data_dir)
    table_path = make_scratch_path(spark)
    etl.initialize_current_customers(tables.raw_customers(spark, data_dir), table_path)
    in_first_batch = col("landed_at") < lit(MID_YEAR)
    for batch_no, batch_df in enumerate(
        [updates_df.filter(in_first_batch), updates_df.filter(~in_first_batch)], start=1
    ):
        etl.upsert_customers(batch_df, table_path, batch_no)
    return (
        etl.get_current_customers_table(spark, table_path)
        .read()
        .select(*PROCESSED_COLUMNS, "update_id")
    )


def files_to_metrics_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from uploads to holdout metrics and return the summary."""
    uploads_path = tables.location(data_dir, "landing_files")
    return run_pipeline(
        spark,
        uploads_path,
        make_scratch_path(spark),
        tables.create_scratch_database(spark),
    )


def crawl_to_model_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from uploads to both models using all inferred columns, and return a feature summary."""
    uploads_path = tables.location(data_dir, "landing_files")
    return run_inferred_schema_pipeline(
        spark,
        uploads_path,
        make_scratch_path(spark),
        tables.create_scratch_database(spark),
    )


def build_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the updates into an SCD Type 2 history over three runs, and return all customer versions."""
    history = CustomerHistory(spark, make_scratch_path(spark))
    updates_df = tables.updates(spark, data_dir)
    history.start(tables.raw_customers(spark, data_dir))
    for run_time in RUN_TIMES:
        history.merge(etl.filter_landed_before(updates_df, run_time))
    return history.versions()


def customers_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer history and return point-in-time snapshots at the start of each quarter of 2025."""
    history = CustomerHistory(spark, make_scratch_path(spark))
    history.start(tables.raw_customers(spark, data_dir))
    history.merge(tables.updates(spark, data_dir))
    return timeline.as_of_timestamps(history.versions(), QUARTER_STARTS).select(
        "as_of", *PROCESSED_COLUMNS
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that cleaning modifies or silently discards in each column."""
    return quality.audit_cleaning(tables.raw_customers(spark, data_dir))


def profile_processed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the processed layer."""
    return quality.profile_columns(
        read_processed(spark, tables.build_processed_layer(spark, data_dir))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift (PSI) in each categorical column between the baseline extract and the latest customer records."""
    current_df = get_latest_records(
        tables.updates(spark, data_dir), CATEGORICAL_COLUMNS
    )
    return quality.feature_drift(tables.customers(spark, data_dir), current_df)
