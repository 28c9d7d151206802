"""Ranking metrics: ROC curves, AUC, gains and operating thresholds.

Each function takes a DataFrame with ``label`` and ``score`` and computes metrics grouped by the ``by``
columns, or over all rows. Rows without a 0/1 label or a score in [0, 1] are skipped. Scores are never
rounded or binned, and no single task sorts an entire group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
)

from keepline.functions.measures import THRESHOLD, clip, ratio_or_zero
from keepline.operators.cleaning import filter_valid_customer_ids
from keepline.operators.ordered import add_running_aggregates
from keepline.operators.predictions import filter_evaluable_scores
from keepline.operators.skew import latest
from keepline.schema import KEY

RECALL_TARGETS = (60, 70, 80, 90)
_Z_SCORE_95 = 1.96


def _aggregate_by_score(
    scored_df: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    return (
        filter_evaluable_scores(scored_df)
        .groupBy(*by, "score")
        .agg(
            F.sum("label").alias("pos"),
            F.sum(1 - col("label")).alias("neg"),
            *extra_aggs,
        )
    )


def _add_cumulative_counts(
    score_counts_df: DataFrame, by: Sequence[str], maxima: Sequence[str] = ()
) -> DataFrame:
    """Add cumulative class counts below each score, plus ``tp`` and ``fp``, the counts at or above it."""
    cumulative_df = add_running_aggregates(
        score_counts_df, by, ["score"], sums=["pos", "neg"], maxima=maxima
    )
    return cumulative_df.withColumns(
        {"tp": expr("pos_total - pos_before"), "fp": expr("neg_total - neg_before")}
    )


def _class_count_exprs() -> list[Column]:
    return [
        coalesce(F.sum(c), lit(0)).alias(name)
        for c, name in (("pos", "positives"), ("neg", "negatives"))
    ]


def _auc_expr() -> Column:
    """Return the AUC as the fraction of concordant (positive, negative) pairs, counting ties as half."""
    concordant_pairs = F.sum(col("pos") * (col("neg_before") + col("neg") / 2))
    return clip(
        try_divide(concordant_pairs, F.sum("pos").cast("double") * F.sum("neg")),
        0.0,
        1.0,
    )


def roc_auc(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC. The AUC is null if either class is absent."""
    return (
        _add_cumulative_counts(_aggregate_by_score(scored_df, by), by)
        .groupBy(*by)
        .agg(*_class_count_exprs(), _auc_expr().alias("auc"))
    )


def compute_overall_auc(scored_df: DataFrame) -> float | None:
    """Return the ROC AUC over all rows as a scalar."""
    return roc_auc(scored_df).first().auc


def auc_confidence_interval(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC AUC, its standard error (DeLong, DeLong and Clarke-Pearson, 1988) and 95% confidence interval.

    Groups with fewer than two rows of either class are excluded because their variance is undefined.
    """
    cumulative_df = _add_cumulative_counts(
        _aggregate_by_score(scored_df, by), by
    ).filter("pos_total >= 2 AND neg_total >= 2")
    pos_placement = (col("neg_before") + col("neg") / 2) / col("neg_total")
    neg_placement = (col("tp") - col("pos") / 2) / col("pos_total")

    def variance_of_mean(placement: Column, count_col: str) -> Column:
        mean_square = F.sum(col(count_col) * placement * placement) / F.sum(count_col)
        return greatest(mean_square - _auc_expr() * _auc_expr(), lit(0.0)) / (
            F.sum(count_col) - 1
        )

    std_error = sqrt(
        variance_of_mean(pos_placement, "pos") + variance_of_mean(neg_placement, "neg")
    )
    margin = _Z_SCORE_95 * col("std_error")
    return (
        cumulative_df.groupBy(*by)
        .agg(
            *_class_count_exprs(),
            _auc_expr().alias("auc"),
            std_error.alias("std_error"),
        )
        .filter(col("auc").isNotNull())
        .withColumn("ci_low", clip(col("auc") - margin, 0.0, 1.0))
        .withColumn("ci_high", clip(col("auc") + margin, 0.0, 1.0))
    )


def approx_roc_auc(
    scored_df: DataFrame, by: Sequence[str] = (), num_quantiles: int = 1000
) -> DataFrame:
    """Approximate the ROC AUC to within ``1.5 / num_quantiles`` in one pass, without sorting the input.

    Each class is summarized by evenly spaced quantiles from a mergeable sketch. This shifts its
    CDF by at most ``0.75 / num_quantiles`` at any point, regardless of the score distribution.
    """
    midpoints = expr(
        f"array({', '.join(f'{(i + 0.5) / num_quantiles}D' for i in range(num_quantiles))})"
    )
    sketches_df = (
        filter_evaluable_scores(scored_df)
        .groupBy(*by, "label")
        .agg(
            count("*").alias("rows"),
            percentile_approx("score", midpoints, 4 * num_quantiles).alias("scores"),
        )
    )
    label = col("label")
    score_counts_df = (
        sketches_df.select(*by, "label", "rows", explode("scores").alias("score"))
        .groupBy(*by, "score")
        .agg(
            F.sum(label).alias("pos"),
            F.sum(1 - label).alias("neg"),
            F.max(label * col("rows")).alias("positives"),
            F.max((1 - label) * col("rows")).alias("negatives"),
        )
    )
    # Each window partition has at most 2 * num_quantiles rows.
    running_window = (
        Window.partitionBy(*by)
        .orderBy("score")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        score_counts_df.withColumn(
            "neg_before", F.sum("neg").over(running_window) - col("neg")
        )
        .groupBy(*by)
        .agg(
            F.max("positives").alias("positives"),
            F.max("negatives").alias("negatives"),
            _auc_expr().alias("auc"),
        )
    )


def roc_curve(
    scored_df: DataFrame, by: Sequence[str] = (), drop_intermediate: bool = True
) -> DataFrame:
    """Return the ``(threshold, fpr, tpr)`` points of the ROC curve. The origin has a null threshold.

    ``drop_intermediate`` drops points between two equal steps, which don't affect the plotted curve.
    """
    score_counts_df = _aggregate_by_score(scored_df, by).withColumn(
        "step", struct("score", "pos", "neg")
    )
    cumulative_df = _add_cumulative_counts(score_counts_df, by, maxima=["step"])
    is_max_score = expr("tp = pos AND fp = neg")
    if drop_intermediate:
        cumulative_df = cumulative_df.filter(
            is_max_score | ~expr("pos <=> step_before.pos AND neg <=> step_before.neg")
        )

    def build_point(threshold: Column, fpr: Column, tpr: Column) -> Column:
        return struct(threshold.alias("threshold"), fpr.alias("fpr"), tpr.alias("tpr"))

    point = build_point(
        col("score"), try_divide("fp", "neg_total"), try_divide("tp", "pos_total")
    )
    origin = build_point(lit(None).cast("double"), lit(0.0), lit(0.0))
    return cumulative_df.select(
        *by, inline(when(is_max_score, array(origin, point)).otherwise(array(point)))
    )


def find_recall_thresholds(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    recall_targets: Sequence[int] = RECALL_TARGETS,
) -> DataFrame:
    """Find the highest threshold that meets each recall target, given as a percentage."""
    required_tp_scaled = col("target_pct") * col("pos_total")
    crosses_target = (100 * col("tp") >= required_tp_scaled) & (
        100 * (col("tp") - col("pos")) < required_tp_scaled
    )
    predicted_positives = col("tp") + col("fp")
    return (
        _add_cumulative_counts(_aggregate_by_score(scored_df, by), by)
        .withColumn("target_pct", explode(lit(list(recall_targets))))
        .filter(crosses_target)
        .select(
            *by,
            "target_pct",
            col("score").alias("threshold"),
            predicted_positives.alias("flagged"),
            "tp",
            (col("tp") / col("pos_total")).alias("recall"),
            (col("tp") / predicted_positives).alias("precision"),
        )
    )


def gains_by_decile(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute lift and cumulative gain per score decile, with the highest scores in decile 1.

    Tied scores fall in the same decile, so some deciles may be missing.
    """
    decile = expr("int(10 * (tp + fp - pos - neg) div (pos_total + neg_total)) + 1")
    row_count = F.sum(col("pos") + col("neg"))
    overall_rate = F.max("pos_total") / F.max(col("pos_total") + col("neg_total"))
    return (
        _add_cumulative_counts(_aggregate_by_score(scored_df, by), by)
        .groupBy(*by, decile.alias("decile"))
        .agg(
            row_count.alias("n"),
            F.sum("pos").alias("churned"),
            F.min("score").alias("min_score"),
            try_divide(F.sum("pos") / row_count, overall_rate).alias("lift"),
            try_divide(F.max("tp"), F.max("pos_total")).alias("cumulative_gain"),
        )
    )


def compute_auc_precision_recall(
    scored_df: DataFrame, by: Sequence[str], threshold: float = THRESHOLD
) -> DataFrame:
    """Compute the ROC AUC, plus precision and recall at ``threshold``, in one pass over the scores."""
    is_flagged = col("score") >= threshold
    tp = F.sum(when(is_flagged, col("pos")))
    fp = F.sum(when(is_flagged, col("neg")))
    return (
        _add_cumulative_counts(_aggregate_by_score(scored_df, by), by)
        .groupBy(*by)
        .agg(
            F.sum(col("pos") + col("neg")).alias("n"),
            F.sum("pos").alias("positives"),
            _auc_expr().alias("auc"),
            ratio_or_zero(tp, tp + fp).alias("precision"),
            ratio_or_zero(tp, F.sum("pos")).alias("recall"),
        )
    )


def compare_models(score_log_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Compare models pairwise on the cases both scored, matched on customer, scoring run and label.

    Scores are first deduplicated per model and case, so the join fan-out is bounded by the number of models.
    """
    case_keys = [KEY, "scored_at"]
    valid_df = filter_valid_customer_ids(filter_evaluable_scores(score_log_df)).select(
        "model", *case_keys, "score_id", "label", "score"
    )
    deduped_df = latest(valid_df, ["model", *case_keys], ["score_id"])

    def select_with_suffix(suffix: str) -> DataFrame:
        return deduped_df.select(
            *case_keys,
            "label",
            col("model").alias(f"model_{suffix}"),
            col("score").alias(f"score_{suffix}"),
        )

    def is_correct(suffix: str) -> Column:
        return (col(f"score_{suffix}") >= threshold) == (col("label") == 1)

    paired_df = (
        select_with_suffix("a")
        .join(select_with_suffix("b"), [*case_keys, "label"])
        .filter(col("model_a") < col("model_b"))
    )
    exploded_df = paired_df.select(
        "model_a",
        "model_b",
        "label",
        is_correct("a").alias("a_right"),
        is_correct("b").alias("b_right"),
        posexplode(array("score_a", "score_b")).alias("side", "score"),
    )
    outcomes = {
        "both_right": "a_right AND b_right",
        "only_a_right": "a_right AND NOT b_right",
        "only_b_right": "NOT a_right AND b_right",
        "both_wrong": "NOT a_right AND NOT b_right",
    }
    by = ["model_a", "model_b", "side"]
    score_counts_df = _aggregate_by_score(
        exploded_df,
        by,
        *[
            count_if(expr(condition)).alias(name)
            for name, condition in outcomes.items()
        ],
    )
    count_exprs = [
        F.sum(col("pos") + col("neg")).alias("n"),
        *[F.sum(name).alias(name) for name in outcomes],
    ]
    side_metrics_df = (
        _add_cumulative_counts(score_counts_df, by)
        .groupBy(*by)
        .agg(*count_exprs, _auc_expr().alias("auc"))
    )
    # Both sides of a pair cover the same cases, so their counts are identical.
    return side_metrics_df.groupBy("model_a", "model_b").agg(
        *[F.max(name).alias(name) for name in ("n", *outcomes)],
        F.max(when(col("side") == 0, col("auc"))).alias("auc_a"),
        F.max(when(col("side") == 1, col("auc"))).alias("auc_b"),
    )
