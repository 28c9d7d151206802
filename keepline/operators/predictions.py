"""Classification and probability calibration metrics for model scores.

Each metric takes a DataFrame with ``label`` and ``score`` columns and aggregates by the ``by`` columns,
or over all rows. Rows without a binary label or a score in [0, 1] are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    isnan,
    least,
    lit,
    sequence,
    when,
)

from keepline.functions.columns import stack
from keepline.functions.measures import (
    THRESHOLD,
    cross_entropy,
    threshold_index,
    is_probability,
    ratio_or_zero,
)
from keepline.schema import CLASS_NAMES


def filter_evaluable_scores(scored_df: DataFrame) -> DataFrame:
    """Return the rows that have both a binary label and a valid score."""
    return scored_df.filter(col("label").isin(0, 1) & is_probability(col("score")))


def apply_threshold(scored_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``prediction``: 1 if the score is at least the threshold, 0 if below, and null if it is null or NaN."""
    return scored_df.withColumn(
        "prediction", when(~isnan("score"), (col("score") >= threshold).cast("int"))
    )


def confusion_counts(threshold: float = THRESHOLD) -> list[Column]:
    """Return aggregate expressions for ``tn``, ``fp``, ``fn`` and ``tp``."""
    is_valid = is_probability(col("score"))
    predicted_positive = col("score") >= threshold
    outcomes = {
        "tn": (0, ~predicted_positive),
        "fp": (0, predicted_positive),
        "fn": (1, ~predicted_positive),
        "tp": (1, predicted_positive),
    }
    return [
        count_if(is_valid & (col("label") == label) & condition).alias(name)
        for name, (label, condition) in outcomes.items()
    ]


def precision_recall_f1(tp: Column, fp: Column, fn: Column) -> list[Column]:
    """Return precision, recall and F1 expressions for one class, each defaulting to 0 when undefined."""
    return [
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"),
    ]


def confusion_matrix(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    threshold: float = THRESHOLD,
    class_names: Sequence[str] = CLASS_NAMES,
) -> DataFrame:
    """Return the confusion matrix as one row per (actual, predicted) pair, including zero counts."""
    negative, positive = map(lit, class_names)
    matrix_rows = stack(
        actual=[negative, negative, positive, positive],
        predicted=[negative, positive, negative, positive],
        n=map(col, ["tn", "fp", "fn", "tp"]),
    )
    return (
        filter_evaluable_scores(scored_df)
        .groupBy(*by)
        .agg(*confusion_counts(threshold))
        .select(*by, matrix_rows)
    )


def classification_report(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    threshold: float = THRESHOLD,
    class_names: Sequence[str] = CLASS_NAMES,
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and macro and weighted averages.

    Accuracy is reported in the ``f1`` column.
    """
    tn, fp, fn, tp = map(col, ["tn", "fp", "fn", "tp"])
    neg_support = tn + fp
    pos_support = tp + fn
    total_support = tn + fp + fn + tp
    null_metric = lit(None).cast("double")
    accuracy_row = [null_metric, null_metric, ratio_or_zero(tn + tp, total_support)]
    precision, recall, f1 = (
        [
            neg,
            pos,
            overall,
            (neg + pos) / 2,
            ratio_or_zero(neg * neg_support + pos * pos_support, total_support),
        ]
        for neg, pos, overall in zip(
            precision_recall_f1(tn, fn, fp),
            precision_recall_f1(tp, fp, fn),
            accuracy_row,
        )
    )
    report_rows = stack(
        name=map(lit, [*class_names, "accuracy", "macro avg", "weighted avg"]),
        precision=precision,
        recall=recall,
        f1=f1,
        support=[neg_support, pos_support, total_support, total_support, total_support],
    )
    return (
        filter_evaluable_scores(scored_df)
        .groupBy(*by)
        .agg(*confusion_counts(threshold))
        .select(*by, report_rows)
    )


def log_loss(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean cross-entropy of the scores and of a baseline that always predicts the churn rate."""
    base_rate = avg("label")
    baseline_loss = base_rate * cross_entropy(lit(1), base_rate) + (
        1 - base_rate
    ) * cross_entropy(lit(0), base_rate)
    return (
        filter_evaluable_scores(scored_df)
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            avg(cross_entropy(col("label"), col("score"))).alias("log_loss"),
            when(F.min("label") < F.max("label"), baseline_loss).alias("baseline_loss"),
        )
    )


def threshold_sweep(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 for thresholds from 0 to 1 in steps of 0.01.

    Rows are pre-aggregated into 101 score bins, so only the bin counts are summed for each threshold.
    """
    bin_counts_df = (
        filter_evaluable_scores(scored_df)
        .groupBy(*by, threshold_index(col("score"), 100).alias("step"))
        .agg(
            F.sum("label").alias("positives"),
            F.sum(1 - col("label")).alias("negatives"),
        )
    )
    predicted_positive = col("step") >= col("threshold_pct")

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(name)).otherwise(0))

    return (
        bin_counts_df.withColumn("threshold_pct", explode(sequence(lit(0), lit(100))))
        .groupBy(*by, "threshold_pct")
        .agg(
            sum_if("positives", predicted_positive).alias("tp"),
            sum_if("negatives", predicted_positive).alias("fp"),
            sum_if("positives", ~predicted_positive).alias("fn"),
            sum_if("negatives", ~predicted_positive).alias("tn"),
        )
        .select("*", *precision_recall_f1(col("tp"), col("fp"), col("fn")))
    )


def compute_score_calibration(
    scored_df: DataFrame, by: Sequence[str] = (), num_bands: int = 10
) -> DataFrame:
    """Compare the mean score with the observed churn rate in each score band.

    ``calibration_error`` is the expected calibration error: their mean absolute difference, weighted by band size.
    """
    band_stats_df = (
        filter_evaluable_scores(scored_df)
        .groupBy(
            *by,
            least(threshold_index(col("score"), num_bands), lit(num_bands - 1)).alias(
                "band"
            ),
        )
        .agg(
            count("*").alias("n"),
            avg("score").alias("mean_score"),
            avg("label").alias("churn_rate"),
        )
    )
    group_window = Window.partitionBy(*by)
    weighted_error = col("n") * F.abs(col("mean_score") - col("churn_rate"))
    return band_stats_df.withColumn(
        "calibration_error",
        F.sum(weighted_error).over(group_window) / F.sum("n").over(group_window),
    )
