"""Streaming queries over the customer change log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trim, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from keepline.functions.dates import utc_week
from keepline.functions.measures import churn_label, churn_rate
from keepline.functions.text import trim_to_null
from keepline.models.stored_trees import StoredTrees
from keepline.operators.cleaning import clean_customers
from keepline.operators.history import clean_updates, newest_per_customer
from keepline.schema import (
    CHURN,
    CUSTOMER_COLUMNS,
    KEY,
    PROCESSED_SCHEMA,
    UPDATE_ORDER,
    UPDATE_SCHEMA,
)
from keepline.session import run_concurrently
from keepline.sources import files
from keepline.sources.lake import read_partitions
from keepline.sources.merged_table import UpsertTable
from keepline.streaming.runtime import (
    append_to_parquet,
    start_foreach_batch,
    deduplicate_stream,
    read_parquet_stream,
)

ALLOWED_LATENESS = timedelta(days=7)

_GROUP_KEYS = ("contract", "tenure_group")
_WEEKLY_KEYS = ("week_start", "contract")
_PROCESSED_SCHEMA = (
    f"update_id bigint, changed_at timestamp, {PROCESSED_SCHEMA}, note string"
)
_SCORED_SCHEMA = "update_id bigint, customerid string, score double, prediction int"
_STATE_SCHEMA = "customerid string, contract string, tenure_group string, churn string, changed_at timestamp, update_id bigint"


def read_updates(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream customer updates from Parquet files."""
    return read_parquet_stream(spark, location, UPDATE_SCHEMA, files_per_batch)


def start_cleaning(
    updates: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate and clean updates, then append them to ``folder/processed`` exactly once."""
    cleaned = clean_customers(
        deduplicate_stream(updates.drop("landed_at"), "update_id")
    )
    return append_to_parquet(cleaned, f"{folder}/processed", folder, every)


def read_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Read the committed output of :func:`start_cleaning`."""
    return spark.read.schema(_PROCESSED_SCHEMA).parquet(f"{folder}/processed")


def start_scoring(
    updates: DataFrame, model: StoredTrees, folder: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate and score updates, then append the scores to ``folder/scores`` exactly once."""
    scored = model.score(
        clean_customers(
            deduplicate_stream(
                updates.select("update_id", *CUSTOMER_COLUMNS), "update_id"
            )
        )
    )
    return append_to_parquet(
        scored.select("update_id", KEY, "score", "prediction"),
        f"{folder}/scores",
        folder,
        every,
    )


def read_scored(spark: SparkSession, folder: str) -> DataFrame:
    """Read the committed output of :func:`start_scoring`."""
    return spark.read.schema(_SCORED_SCHEMA).parquet(f"{folder}/scores")


def _aggregate_churn_counts(
    counts: DataFrame,
    keys: tuple[str, ...],
    leading_cols: list[str],
    trailing_cols: list[str],
) -> DataFrame:
    totals = counts.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in (*leading_cols, *trailing_cols)]
    )
    return totals.select(*keys, *leading_cols, churn_rate(), *trailing_cols)


def _churn_count_columns(
    label: Column, weight: Column, row_count_name: str
) -> list[Column]:
    """Build the columns for a row's weighted contribution to its group's churn counts."""
    conditions = {
        row_count_name: lit(True),
        "labelled": label.isNotNull(),
        "churned": label.eqNullSafe(1),
    }
    return [
        when(condition, weight).otherwise(0).cast("bigint").alias(name)
        for name, condition in conditions.items()
    ] + [lit(None).cast("double").alias("churn_rate")]


def current_churn(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the report table maintained by :func:`start_current_churn`."""
    return UpsertTable(
        spark,
        f"{folder}/report",
        "contract string, tenure_group string, customers bigint, labelled bigint, churned bigint, churn_rate double",
        lambda df: _aggregate_churn_counts(
            df, _GROUP_KEYS, ["customers", "labelled", "churned"], []
        ).filter("customers != 0"),
    )


def start_current_churn(
    updates: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally maintain churn by contract and tenure group, using the latest record for each customer.

    Each micro-batch looks up only the customers it contains, retracts their previous records from the
    report and adds their latest ones, so other customers are neither shuffled nor recounted.
    """

    def update_report(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        customer_state = UpsertTable(
            spark, f"{folder}/customers", _STATE_SCHEMA, newest_per_customer, KEY
        )
        incoming = newest_per_customer(batch_df).persist()
        try:
            previous = newest_per_customer(customer_state.look_up(incoming, batch_id))
            current = newest_per_customer(previous.unionByName(incoming))
            signed_records = previous.withColumn("sign", lit(-1)).unionByName(
                current.withColumn("sign", lit(1))
            )
            deltas = signed_records.select(
                *_GROUP_KEYS,
                *_churn_count_columns(churn_label(), col("sign"), "customers"),
            )
            current_churn(spark, folder).merge(deltas, batch_id)
            customer_state.merge(incoming, batch_id)
        finally:
            incoming.unpersist()

    # Spark can't prune columns through foreachBatch, so select the required ones up front.
    projected = clean_updates(updates).select(KEY, *_GROUP_KEYS, CHURN, *UPDATE_ORDER)
    return start_foreach_batch(projected, update_report, folder, every, stateful=False)


def weekly_churn(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the weekly table maintained by :func:`start_weekly_churn`."""
    return UpsertTable(
        spark,
        f"{folder}/weekly",
        "week_start date, contract string, updates bigint, labelled bigint, churned bigint, churn_rate double, "
        "late_updates bigint",
        lambda df: _aggregate_churn_counts(
            df, _WEEKLY_KEYS, ["updates", "labelled", "churned"], ["late_updates"]
        ),
    )


def read_late_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Read the late updates written by :func:`start_weekly_churn`, each with its ``batch_no``."""
    return read_partitions(spark, f"{folder}/late", "batch_no")


def start_weekly_churn(
    updates: DataFrame,
    folder: str,
    every: str | None = None,
    allowed_delay: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Aggregate churn counts by week and contract, and route late updates to ``folder/late``.

    Lateness is measured per record, from event time (``changed_at``) to arrival time (``landed_at``).
    A watermark would make it depend on the arrival order of other records.
    """
    delay_micros = unix_micros("landed_at") - unix_micros("changed_at")
    is_late = delay_micros > allowed_delay // timedelta(microseconds=1)

    def update_weekly_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.select(
            utc_week("changed_at").alias("week_start"),
            trim_to_null(col("contract")).alias("contract"),
            *_churn_count_columns(
                churn_label(trim(CHURN)), (~is_late).cast("int"), "updates"
            ),
            is_late.cast("bigint").alias("late_updates"),
        )
        late_path = f"{folder}/late/batch_no={batch_id}"
        run_concurrently(
            batch_df.sparkSession,
            [
                lambda: files.publish(
                    batch_df.sparkSession,
                    late_path,
                    batch_df.filter(is_late).write.parquet,
                ),
                lambda: weekly_churn(batch_df.sparkSession, folder).merge(
                    counts, batch_id
                ),
            ],
        )

    # Only late records are stored in full, so null out the unused columns of on-time records to shrink the shuffle.
    required_cols = ("update_id", "changed_at", "landed_at", "contract", CHURN)
    pruned = updates.withColumns(
        {
            name: when(is_late, col(name))
            for name in updates.columns
            if name not in required_cols
        }
    )
    return start_foreach_batch(
        deduplicate_stream(pruned, "update_id"), update_weekly_counts, folder, every
    )
