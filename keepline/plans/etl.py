"""Build and incrementally update the processed layer."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from keepline.functions.text import trim_to_null
from keepline.operators.cleaning import (
    BLANK_TO_NULL_COLUMNS,
    clean_customers,
    clean_table,
)
from keepline.operators.history import (
    to_initial_records,
    clean_updates,
    newest_per_customer,
)
from keepline.operators.quality import preview
from keepline.schema import KEY, PROCESSED_SCHEMA
from keepline.sources import files
from keepline.sources.lake import read_partitions, read_table, write_counted
from keepline.sources.merged_table import UpsertTable
from keepline.sources.versions import fingerprint_files, fingerprint_rows

log = logging.getLogger(__name__)

PREVIEW_COLUMNS = (*BLANK_TO_NULL_COLUMNS, "tenure", "tenure_group")


def run_etl(
    spark: SparkSession, job_name: str, database: str, table: str, output: str
) -> files.Record:
    """Clean a raw catalog table and write it as Parquet; return the row count, schema and a preview.

    The layer is published only once it is complete, so restarting an interrupted run creates no duplicates. It is
    replaced atomically if the source table's files have changed, and otherwise left untouched.
    """
    raw_df = read_table(spark, database, table)

    def write_processed(staging_dir: str) -> files.Record:
        processed_df = clean_table(raw_df)
        preview_rows = [
            row.asDict() for row in preview(processed_df, PREVIEW_COLUMNS).collect()
        ]
        log.info(
            "%s writes:\n%s%s",
            job_name,
            processed_df.schema.treeString(),
            "\n".join(map(str, preview_rows)),
        )
        return {
            "rows": write_counted(processed_df, staging_dir),
            "schema": dict(processed_df.dtypes),
            "preview": preview_rows,
        }

    lineage = {"job": job_name, "database": database, "table": table}
    return files.publish(
        spark, output, write_processed, lineage, fingerprint_files(raw_df)
    )


def read_appended_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows loaded by :func:`append_updates`, including ``run_no``, merging schemas across runs."""
    return spark.read.parquet(files.resolve_path(spark, folder), mergeSchema=True)


def append_updates(updates: DataFrame, folder: str, run_no: int) -> files.Record:
    """Clean the updates that have not been loaded yet and append them to a published dataset with their ``run_no``.

    New updates are found by an anti-join on ``update_id``, reading only that column, so none is missed because of
    its timestamp. Replaying a committed run is a no-op; replaying it with new updates raises an error. If two runs
    are concurrent, the second to commit fails, so no update is loaded twice.
    """
    spark, new_updates_df, runs = updates.sparkSession, updates.drop("note"), []
    if last_commit := files.read_record(spark, folder):
        loaded_ids_df = spark.read.schema("update_id bigint").parquet(
            files.get_data_path(folder, last_commit)
        )
        new_updates_df, runs = (
            new_updates_df.join(loaded_ids_df, "update_id", "left_anti"),
            last_commit["runs"],
        )
    if run_no in runs:
        if not new_updates_df.isEmpty():
            raise FileExistsError(
                f"run {run_no} of {folder} is finished; load the new updates as run {runs[-1] + 1}"
            )
        return files.read_record(spark, folder, version_no=runs.index(run_no) + 1)
    if runs and runs[-1] > run_no:
        raise ValueError(f"{folder} already holds a run later than {run_no}")

    def write_updates(staging_dir: str) -> files.Record:
        cleaned_df = clean_customers(new_updates_df.distinct()).withColumn(
            "run_no", lit(run_no)
        )
        return {"rows": write_counted(cleaned_df, staging_dir), "runs": [*runs, run_no]}

    if last_commit is None:
        return files.commit(spark, folder, write_updates)
    return files.commit(
        spark, folder, write_updates, files.APPEND, after=last_commit["version_no"]
    )


def filter_landed_before(updates: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return the updates that landed before ``cutoff``, or all updates if it is None."""
    return updates if cutoff is None else updates.filter(col("landed_at") < lit(cutoff))


def get_current_customers_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table holding each customer's latest record, including its ``changed_at`` and ``update_id``."""
    schema = f"{PROCESSED_SCHEMA}, changed_at timestamp, update_id bigint"
    return UpsertTable(spark, f"{folder}/customers", schema, newest_per_customer, KEY)


def initialize_current_customers(raw: DataFrame, folder: str) -> None:
    """Load the cleaned extract as batch 0 of :func:`get_current_customers_table`.

    Reinitializing from a different extract raises an error.
    """
    initial_df = to_initial_records(clean_customers(raw))
    get_current_customers_table(raw.sparkSession, folder).merge(
        initial_df, 0, {"extract": fingerprint_files(raw)}
    )


def upsert_customers(updates: DataFrame, folder: str, batch_no: int) -> None:
    """Upsert a batch into :func:`get_current_customers_table` and quarantine updates without a customer id.

    The latest change takes precedence regardless of arrival order, batching or duplicates. Replaying a
    batch is a no-op; reusing its number for different updates raises an error.
    """
    spark = updates.sparkSession
    lineage = {"updates": fingerprint_rows(updates)}
    missing_key_df = updates.filter(trim_to_null(col(KEY)).isNull())
    files.publish(
        spark,
        f"{folder}/quarantine/batch_no={batch_no}",
        missing_key_df.write.parquet,
        lineage,
    )
    get_current_customers_table(spark, folder).merge(
        clean_updates(updates), batch_no, lineage
    )


def read_quarantined(spark: SparkSession, folder: str) -> DataFrame:
    """Read the updates that :func:`upsert_customers` quarantined for a missing id, including ``batch_no``."""
    return read_partitions(spark, f"{folder}/quarantine", "batch_no")


def resolve_processed_folder(spark: SparkSession, folder: str) -> str:
    """Return the processed layer's path: ``folder``, or a snapshot if it holds the current customers table.

    The snapshot is written without a shuffle and refreshed only after a new batch is merged.
    """
    table = get_current_customers_table(spark, folder)
    if (latest_version := table.newest()) is None:
        return folder
    files.publish(
        spark,
        f"{folder}/snapshot",
        lambda staging_dir: table.read().write.parquet(staging_dir),
        version=str(latest_version),
    )
    return f"{folder}/snapshot"
