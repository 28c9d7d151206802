"""Refresh the layers downstream of a raw table that is periodically overwritten."""

from __future__ import annotations

from pyspark.sql import SparkSession

from keepline.plans.etl import run_etl
from keepline.plans.export import export_training_sets
from keepline.sources import files


def refresh_layers(
    spark: SparkSession,
    database: str,
    table: str,
    processed_folder: str,
    training_folder: str,
) -> files.Record:
    """Refresh the processed layer and the training files at the paths their consumers read from.

    Each is fully replaced if its input has changed, and otherwise left untouched. Returns their row counts.
    """
    etl_result = run_etl(spark, "refresh", database, table, processed_folder)
    export_result = export_training_sets(spark, processed_folder, training_folder)
    return {
        "rows": etl_result["rows"],
        "train_rows": export_result["train_rows"],
        "test_rows": export_result["test_rows"],
    }
