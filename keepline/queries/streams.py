"""Queries that run a stream over all available input files and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keepline.queries import tables
from keepline.session import make_scratch_path
from keepline.sources.raw_layer import RawLayer
from keepline.streaming import ingest, scores, updates


def _read_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return updates.read_updates(spark, tables.location(data_dir, "customer_updates"))


def _read_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.read_scores(spark, tables.location(data_dir, "score_log"))


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploads as they arrive and return the per-file ingestion ledger."""
    uploads_df = ingest.read_uploads(spark, tables.location(data_dir, "landing_files"))
    output_path = make_scratch_path(spark)
    ingest.start_ingest(uploads_df, output_path).awaitTermination()
    return RawLayer(spark, output_path).ledger()


def stream_clean_to_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each incoming update and append it to the processed layer exactly once."""
    output_path = make_scratch_path(spark)
    updates.start_cleaning(
        _read_update_stream(spark, data_dir), output_path
    ).awaitTermination()
    return updates.read_cleaned(spark, output_path)


def stream_current_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain churn aggregates by contract and tenure band, using each customer's latest record."""
    output_path = make_scratch_path(spark)
    updates.start_current_churn(
        _read_update_stream(spark, data_dir), output_path
    ).awaitTermination()
    return updates.current_churn(spark, output_path).read()


def stream_weekly_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate churn by week and contract, counting updates more than seven days late separately."""
    output_path = make_scratch_path(spark)
    updates.start_weekly_churn(
        _read_update_stream(spark, data_dir), output_path
    ).awaitTermination()
    return updates.weekly_churn(spark, output_path).read()


def stream_score_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming update with the stored model."""
    output_path = make_scratch_path(spark)
    updates.start_scoring(
        _read_update_stream(spark, data_dir),
        tables.load_stored_trees(spark, data_dir),
        output_path,
    ).awaitTermination()
    return updates.read_scored(spark, output_path)


def stream_high_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a watch list recording when each customer first became high-risk and whether they still are."""
    output_path = make_scratch_path(spark)
    scores.start_watch_list(
        _read_score_stream(spark, data_dir), output_path
    ).awaitTermination()
    return scores.watch_list(spark, output_path).read().drop("batch_no")


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each model's weekly metrics as its scores arrive."""
    output_path = make_scratch_path(spark)
    scores.start_model_monitor(
        _read_score_stream(spark, data_dir), output_path
    ).awaitTermination()
    return scores.weekly_metrics(spark, output_path).read().drop("batch_no")
