"""Label, probability and ratio expressions shared across reports."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    ln,
    try_divide,
    when,
)

from keepline.schema import CHURN, LEFT, STAYED

# A score at or above the threshold predicts churn.
THRESHOLD = 0.5
# Epsilon for clipping probabilities away from 0 and 1 before taking the logarithm.
LOSS_CLIP = 1e-15


def churn_label(
    churn: Column | None = None, positive: str = LEFT, negative: str = STAYED
) -> Column:
    """Encode churn as 1 (churned), 0 (retained) or null (any other value). Matching is case-sensitive."""
    churn = col(CHURN) if churn is None else churn
    return when(churn == positive, 1).when(churn == negative, 0)


def churn_counts(label: Column, rows: str = "customers") -> list[Column]:
    """Return aggregate expressions for the total, labelled and churned row counts."""
    return [
        count("*").alias(rows),
        count(label).alias("labelled"),
        count_if(label == 1).alias("churned"),
    ]


def churn_rate() -> Column:
    """Return the fraction of labelled rows that churned, or null if no rows are labelled."""
    return try_divide("churned", "labelled").alias("churn_rate")


def is_finite(value: Column) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null."""
    return F.abs(value.cast("double")) < math.inf


def is_probability(score: Column) -> Column:
    """Check whether a score is in [0, 1]. Spark orders NaN above all numbers, so NaN returns false."""
    return score.between(0.0, 1.0)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the ratio is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def cross_entropy(label: Column, score: Column) -> Column:
    """Compute the per-row log loss (natural log), clipped to stay finite for scores of exactly 0 and 1."""
    return -ln(
        clip(when(label == 1, score).otherwise(1 - score), LOSS_CLIP, 1 - LOSS_CLIP)
    )


def threshold_index(score: Column, num_steps: int) -> Column:
    """Return the largest k such that ``score >= k / num_steps``.

    Floating-point multiplication can round across a boundary (0.29 * 100 < 29), so the product is only an estimate.
    """
    estimate = floor(score * num_steps).cast("int")
    return (
        estimate
        + (score >= (estimate + 1) / num_steps).cast("int")
        - (score < estimate / num_steps).cast("int")
    )
