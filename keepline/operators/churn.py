"""Churn reports over the processed customer table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    product,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from keepline.functions.columns import column, stack
from keepline.functions.measures import (
    churn_counts,
    churn_label,
    churn_rate,
    clip,
    is_finite,
)
from keepline.operators.cleaning import band
from keepline.operators.features import labelled
from keepline.operators.ordered import add_running_aggregates
from keepline.schema import CHURN

# Inclusive upper bounds and labels of the monthly charge bands.
CHARGE_EDGES = (35, 70)
CHARGE_LABELS = ("low", "medium", "high")

MEASURES = ("monthlycharges", "totalcharges", "tenure", "supportcalls")
QUANTILE_MEASURES = ("monthlycharges", "totalcharges", "tenure")
QUANTILE_PERCENTS = (1, 10, 25, 50, 75, 90, 99)


def compute_churn_rates(processed: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute total, labelled and churned customer counts and the churn rate per group, including null groups."""
    return (
        processed.groupBy(*by)
        .agg(*churn_counts(churn_label()))
        .select("*", churn_rate())
    )


def churn_by_contract(processed: DataFrame) -> DataFrame:
    """Compute churn rates by contract type."""
    return compute_churn_rates(processed, ["contract"])


def churn_by_tenure(processed: DataFrame) -> DataFrame:
    """Compute churn rates by tenure band."""
    return compute_churn_rates(processed, ["tenure_group"])


def compute_churn_by_charges(
    processed: DataFrame,
    edges: Sequence[float] = CHARGE_EDGES,
    labels: Sequence[str] = CHARGE_LABELS,
) -> DataFrame:
    """Compute churn rates by monthly charge band, with a null band for missing charges."""
    return compute_churn_rates(
        band(processed, "monthlycharges", "charge_band", edges, labels, keep_null=True),
        ["charge_band"],
    )


def compute_churn_by_quantile(
    processed: DataFrame, measure: str = "monthlycharges", num_bins: int = 10
) -> DataFrame:
    """Compute churn rates over equal-frequency bins of a measure. Ties fall into the same bin."""
    counts_by_value = (
        labelled(processed)
        .filter(is_finite(column(measure)))
        .groupBy(column(measure).alias("value"))
        .agg(count("*").alias("customers"), F.sum("label").alias("churned"))
    )
    return (
        add_running_aggregates(counts_by_value, [], ["value"], sums=["customers"])
        .groupBy(
            expr(f"int({num_bins:d} * customers_before div customers_total) + 1").alias(
                "quantile"
            )
        )
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("customers").alias("customers"),
            F.sum("churned").alias("churned"),
        )
        .withColumn("churn_rate", col("churned") / col("customers"))
    )


def compute_churn_correlations(
    processed: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute each measure's mean for churned and retained customers and its Pearson correlation with churn.

    Non-finite values are ignored. The correlation is null if the measure or the label is constant.
    """
    finite_values = labelled(processed).select(
        "label",
        *[
            when(is_finite(column(name)), column(name).cast("double")).alias(name)
            for name in measures
        ],
    )
    summaries = []
    for name in measures:
        value, label = column(name), col("label")
        mean_churned = avg(when(label == 1, value))
        mean_stayed = avg(when(label == 0, value))
        churned_fraction = avg(when(value.isNotNull(), label))
        label_stddev = sqrt(churned_fraction * (1 - churned_fraction))
        # Point-biserial form of Pearson's r, so the sign matches the difference in means.
        correlation = try_divide(
            (mean_churned - mean_stayed) * label_stddev, stddev_pop(value)
        )
        summaries.append(
            struct(
                lit(name).alias("measure"),
                count(value).alias("customers"),
                mean_churned.alias("mean_churned"),
                mean_stayed.alias("mean_stayed"),
                when(F.min(value) < F.max(value), clip(correlation, -1.0, 1.0)).alias(
                    "correlation"
                ),
            )
        )
    return finite_values.agg(array(*summaries).alias("measures")).select(
        inline("measures")
    )


def compute_quantiles_by_churn(
    processed: DataFrame,
    measures: Sequence[str] = QUANTILE_MEASURES,
    percentiles: Sequence[int] = QUANTILE_PERCENTS,
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate quantiles of each measure by churn status, with a rank error of at most ``n / accuracy``."""
    unpivoted = labelled(processed).select(
        CHURN,
        stack(
            measure=map(lit, measures),
            value=[column(name).cast("double") for name in measures],
        ),
    )
    approx_quantiles = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        unpivoted.filter(is_finite(col("value")))
        .groupBy(CHURN, "measure")
        .agg(count("*").alias("n"), approx_quantiles.alias("quantiles"))
        .select("*", posexplode("quantiles").alias("place", "quantile_value"))
        .select(
            CHURN,
            "measure",
            get(lit(list(percentiles)), "place").alias("pct"),
            "n",
            "quantile_value",
        )
    )


def retention_curve(processed: DataFrame, by: str = "contract") -> DataFrame:
    """Compute the Kaplan-Meier retention estimate after each month of tenure, per group.

    Retained customers are right-censored: at risk up to their current tenure and unobserved after it.
    """
    monthly_counts = (
        labelled(processed)
        .filter(col("tenure") >= 0)
        .groupBy(by, "tenure")
        .agg(count("*").alias("customers"), F.sum("label").alias("churned"))
    )
    # Each window partition has one row per month of tenure, regardless of the customer count.
    tenure_window = Window.partitionBy(by).orderBy("tenure")
    running_window = tenure_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = tenure_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    at_risk = (
        F.sum("customers").over(full_window)
        - F.sum("customers").over(running_window)
        + col("customers")
    )
    return (
        monthly_counts.select(by, "tenure", at_risk.alias("at_risk"), "churned")
        .withColumn("hazard", col("churned") / col("at_risk"))
        .withColumn("retained", product(1 - col("hazard")).over(running_window))
    )


def compute_lost_revenue(
    processed: DataFrame, by: Sequence[str] = ("contract", "tenure_group")
) -> DataFrame:
    """Compute monthly revenue and the portion lost to churn, per group."""
    charge = col("monthlycharges")
    return (
        labelled(processed)
        .filter(is_finite(charge))
        .groupBy(*by)
        .agg(
            count("*").alias("customers"),
            F.sum("label").alias("churned"),
            F.sum(charge).alias("monthly_revenue"),
            F.sum(when(col("label") == 1, charge).otherwise(0.0)).alias("lost_revenue"),
        )
        .withColumn("lost_share", try_divide("lost_revenue", "monthly_revenue"))
    )
