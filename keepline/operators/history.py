"""Customer history reports built from the change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    struct,
    trim,
    when,
    year,
)

from keepline.functions.dates import utc_month
from keepline.functions.measures import churn_counts, churn_label, churn_rate
from keepline.functions.text import trim_to_null
from keepline.operators.cleaning import clean_customers, filter_valid_customer_ids
from keepline.operators.ordered import add_running_aggregates
from keepline.operators.skew import latest, get_latest_from_scan
from keepline.schema import CHURN, KEY, LEFT, UPDATE_ORDER

# 2**14 registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
STATE_COLUMNS = ("contract", "tenure_group", "monthlycharges")


def newest_per_customer(records: DataFrame) -> DataFrame:
    """Return the latest record for each customer by ``changed_at``, breaking ties by highest ``update_id``."""
    return latest(records, [KEY], UPDATE_ORDER)


def to_initial_records(processed_df: DataFrame) -> DataFrame:
    """Add null ``changed_at`` and ``update_id`` columns to extract rows so that any update supersedes them."""
    return processed_df.withColumns(
        {
            "changed_at": lit(None).cast("timestamp"),
            "update_id": lit(None).cast("bigint"),
        }
    )


def merge_updates(processed_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert updates into the processed table, replacing whole records and inserting new customers."""
    records_df = to_initial_records(processed_df).unionByName(
        clean_updates(updates_df), allowMissingColumns=True
    )
    return get_latest_from_scan(records_df, KEY, UPDATE_ORDER)


def clean_updates(updates_df: DataFrame) -> DataFrame:
    """Clean the updates that have a valid customer ID, keeping all columns except ``landed_at`` and ``note``."""
    return clean_customers(
        filter_valid_customer_ids(updates_df.drop("landed_at", "note"))
    )


def get_latest_records(
    updates_df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest cleaned update for each customer, including ``changed_at`` and ``update_id``.

    Pass the required processed ``columns`` to prune the rest before the shuffle.
    """
    cleaned_df = clean_updates(updates_df)
    return get_latest_from_scan(
        cleaned_df.select(KEY, *columns, *UPDATE_ORDER) if columns else cleaned_df,
        KEY,
        UPDATE_ORDER,
    )


def _get_contract_history(updates_df: DataFrame) -> DataFrame:
    return filter_valid_customer_ids(updates_df).select(
        KEY,
        *UPDATE_ORDER,
        trim_to_null(col("contract")).alias("contract"),
        churn_label(trim(CHURN)).alias("label"),
    )


def monthly_churn_trend(updates_df: DataFrame) -> DataFrame:
    """Compute churn by month and contract, along with the previous month's rate.

    Only each customer's latest record in a month is counted.
    """
    history_df = _get_contract_history(updates_df).withColumn(
        "month_start", utc_month("changed_at")
    )
    monthly_df = (
        latest(history_df, [KEY, "month_start"], UPDATE_ORDER)
        .groupBy("month_start", "contract")
        .agg(*churn_counts(col("label")))
        .select("*", churn_rate())
    )
    contract_window = Window.partitionBy("contract").orderBy("month_start")
    is_consecutive_month = add_months(
        lag("month_start").over(contract_window), 1
    ) == col("month_start")
    return monthly_df.withColumn(
        "previous_rate",
        when(is_consecutive_month, lag("churn_rate").over(contract_window)),
    )


def contract_switch_churn(updates_df: DataFrame) -> DataFrame:
    """Compute churn for each contract transition, among customers who had not churned as of the previous record."""
    history_df = (
        _get_contract_history(updates_df)
        .distinct()
        .withColumn("state", struct(*UPDATE_ORDER, "contract", "label"))
    )
    transitions_df = add_running_aggregates(
        history_df.select(KEY, *UPDATE_ORDER, "state"),
        [KEY],
        UPDATE_ORDER,
        maxima=["state"],
    )
    label = col("state.label")
    return (
        transitions_df.filter(col("state_before.label") == 0)
        .groupBy(
            col("state_before.contract").alias("from_contract"),
            col("state.contract").alias("to_contract"),
        )
        .agg(
            count_distinct(KEY).alias("customers"), *churn_counts(label, rows="n_steps")
        )
        .select(
            "from_contract",
            "to_contract",
            "n_steps",
            "customers",
            "labelled",
            "churned",
            churn_rate(),
        )
    )


def join_state_at_scoring(
    scores_df: DataFrame,
    processed_df: DataFrame,
    updates_df: DataFrame,
    columns: Sequence[str] = STATE_COLUMNS,
) -> DataFrame:
    """As-of join each score to the customer's latest record that had landed by scoring time.

    Scores and records are unioned into one timeline per customer, and a running maximum forward-fills
    the latest record. The cost scales with their combined row count, whereas a regular join would pair
    every score of an account with every one of its updates.
    """
    state = struct(*UPDATE_ORDER, struct(*columns).alias("record"))
    extract_df = to_initial_records(filter_valid_customer_ids(processed_df)).select(
        KEY, state.alias("state")
    )
    grouped_updates = clean_customers(filter_valid_customer_ids(updates_df)).groupBy(
        KEY, col("landed_at").alias("at")
    )
    update_events_df = grouped_updates.agg(F.max(state).alias("state"))
    score_events_df = scores_df.select(
        trim_to_null(col(KEY)).alias(KEY), col("scored_at").alias("at"), "score_id"
    ).distinct()
    # Nulls sort first, so extract rows start the timeline and updates precede scores with the same timestamp.
    timeline_df = update_events_df.unionByName(
        extract_df, allowMissingColumns=True
    ).unionByName(score_events_df, allowMissingColumns=True)

    prior_state = col("state_before")
    update_id = col("state_before.update_id")
    state_source = (
        when(prior_state.isNull(), "none")
        .when(update_id.isNull(), "extract")
        .otherwise("update")
    )
    return (
        add_running_aggregates(timeline_df, [KEY], ["at", "score_id"], maxima=["state"])
        .filter(col("score_id").isNotNull())
        .select(
            "score_id",
            state_source.alias("state_source"),
            update_id,
            "state_before.record.*",
        )
    )


def build_monthly_sketches(updates_df: DataFrame) -> DataFrame:
    """Compute monthly row counts and mergeable HyperLogLog sketches of updated and churned customers."""
    churned_id = when(trim(CHURN) == LEFT, col(KEY))
    return (
        filter_valid_customer_ids(updates_df)
        .groupBy(utc_month("changed_at").alias("month_start"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(KEY, HLL_LG_CONFIG_K).alias("customers"),
            hll_sketch_agg(churned_id, HLL_LG_CONFIG_K).alias("leavers"),
        )
    )


def estimate_distinct_customers(sketches_df: DataFrame) -> DataFrame:
    """Estimate monthly and year-to-date distinct customers using only :func:`build_monthly_sketches` output."""
    ytd_window = Window.partitionBy(year("month_start")).orderBy("month_start")
    return sketches_df.select(
        "month_start",
        "n_rows",
        hll_sketch_estimate("customers").alias("customers"),
        hll_sketch_estimate("leavers").alias("leavers"),
        hll_sketch_estimate(hll_union_agg("customers").over(ytd_window)).alias(
            "customers_to_date"
        ),
    )
