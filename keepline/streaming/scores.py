"""Streaming queries over the log of delivered scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from keepline.functions.dates import utc_week
from keepline.functions.measures import THRESHOLD, is_probability, ratio_or_zero
from keepline.operators.predictions import confusion_counts
from keepline.operators.skew import latest
from keepline.operators.targeting import PRODUCTION_MODEL, filter_valid_scores
from keepline.schema import KEY, SCORE_LOG_SCHEMA, SCORE_ORDER
from keepline.sources.merged_table import UpsertTable
from keepline.streaming.runtime import (
    start_foreach_batch,
    deduplicate_stream,
    read_parquet_stream,
)


def read_scores(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream score log entries from Parquet files."""
    return read_parquet_stream(spark, location, SCORE_LOG_SCHEMA, files_per_batch)


def _upsert_changes(
    changes: DataFrame, table: UpsertTable, folder: str, every: str | None
) -> StreamingQuery:
    """Upsert each micro-batch's updated aggregate rows into a table, tagged with the batch ID."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_df.withColumn("batch_no", lit(batch_id)), batch_id)

    return start_foreach_batch(changes, upsert_batch, folder, every, mode="update")


def watch_list(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the output table of :func:`start_watch_list`. ``batch_no`` is the batch that last updated a row."""
    return UpsertTable(
        spark,
        f"{folder}/watch_list",
        "customerid string, first_high_at timestamp, peak_score double, latest_score double, still_high boolean, "
        "batch_no bigint",
        lambda df: latest(df, [KEY], ["batch_no"]),
        KEY,
    )


def start_watch_list(
    scores: DataFrame,
    folder: str,
    every: str | None = None,
    model: str = PRODUCTION_MODEL,
) -> StreamingQuery:
    """Track customers whose score has ever met the threshold, when it first did, and whether it still does.

    The state is one minimum and two maxima per customer, so duplicates and arrival order don't affect it.
    """
    score = col("score")
    customer_stats = (
        filter_valid_scores(scores.filter(col("model") == model))
        .groupBy(KEY)
        .agg(
            F.min(when(score >= THRESHOLD, col("scored_at"))).alias("first_high_at"),
            F.max(score).alias("peak_score"),
            max_by(score, struct(*SCORE_ORDER)).alias("latest_score"),
        )
    )
    alerts = customer_stats.filter(col("first_high_at").isNotNull())
    flagged = alerts.withColumn("still_high", col("latest_score") >= THRESHOLD)
    return _upsert_changes(
        flagged, watch_list(scores.sparkSession, folder), folder, every
    )


def weekly_metrics(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the output table of :func:`start_model_monitor`. ``batch_no`` is the batch that last updated a row."""
    return UpsertTable(
        spark,
        f"{folder}/weekly_metrics",
        "model string, week_start date, n_scores bigint, n_invalid bigint, mean_score double, "
        "tp bigint, fp bigint, fn bigint, tn bigint, recall double, batch_no bigint",
        lambda df: latest(df, ["model", "week_start"], ["batch_no"]),
    )


def start_model_monitor(
    scores: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain weekly metrics per model: score count, invalid count, mean score, confusion counts and recall."""
    valid_score = when(is_probability(col("score")), col("score"))
    metrics = (
        deduplicate_stream(scores.drop(KEY), "score_id")
        .groupBy("model", utc_week("scored_at").alias("week_start"))
        .agg(
            count("*").alias("n_scores"),
            count_if(valid_score.isNull()).alias("n_invalid"),
            avg(valid_score).alias("mean_score"),
            *confusion_counts(),
        )
        .withColumn("recall", ratio_or_zero(col("tp"), col("tp") + col("fn")))
    )
    return _upsert_changes(
        metrics, weekly_metrics(scores.sparkSession, folder), folder, every
    )
