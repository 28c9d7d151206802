"""Retention targeting: build contact lists and forecasts from logged scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count, count_if, desc, expr, lit

from keepline.functions.measures import THRESHOLD, is_finite, is_probability
from keepline.operators.cleaning import filter_valid_customer_ids
from keepline.operators.predictions import filter_evaluable_scores
from keepline.operators.ranking import compute_auc_precision_recall
from keepline.operators.skew import join_hot_keys_salted, latest, top_k
from keepline.schema import CHURN, KEY, SCORE_ORDER, STAYED

PRODUCTION_MODEL = "primary"
SEGMENT_KEYS = ("contract", "tenure_group")


def filter_valid_scores(score_log_df: DataFrame) -> DataFrame:
    """Return log entries with a valid customer ID and a score in [0, 1]."""
    return filter_valid_customer_ids(
        score_log_df.filter(is_probability(col("score")))
    ).select("model", KEY, "score", *SCORE_ORDER)


def get_current_scores(
    score_log_df: DataFrame, model: str = PRODUCTION_MODEL
) -> DataFrame:
    """Return each customer's latest valid score from the given model."""
    model_scores_df = (
        filter_valid_scores(score_log_df).filter(col("model") == model).drop("model")
    )
    return latest(model_scores_df, [KEY], SCORE_ORDER).select(KEY, "score")


def select_highest_risk(
    scored_df: DataFrame, k: int = 100, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` highest-scoring customers, overall or per group, ranked in ``risk_rank``."""
    return top_k(
        scored_df.filter(is_probability(col("score"))),
        by,
        [desc("score"), asc(KEY)],
        k,
        "risk_rank",
    )


def high_risk_customers(score_log_df: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` highest-risk customers per model, ranked by their latest score rather than their maximum."""
    latest_df = latest(filter_valid_scores(score_log_df), ["model", KEY], SCORE_ORDER)
    return select_highest_risk(latest_df, k, ["model"]).select(
        "model", "risk_rank", KEY, "score", "scored_at"
    )


def _filter_active_customers(processed_df: DataFrame) -> DataFrame:
    return processed_df.filter(
        (col(CHURN) == STAYED) & is_finite(col("monthlycharges"))
    )


def build_call_lists(
    processed_df: DataFrame, scores_df: DataFrame, by: str = "servicearea", k: int = 25
) -> DataFrame:
    """Return the top ``k`` active customers per area by expected monthly revenue loss.

    ``scores_df`` must have one row per customer, as returned by :func:`get_current_scores`.
    """
    at_risk_df = _filter_active_customers(processed_df).join(scores_df, KEY)
    losses_df = at_risk_df.select(
        by,
        KEY,
        "score",
        "monthlycharges",
        expr("score * monthlycharges").alias("expected_loss"),
    )
    ranked_df = top_k(
        losses_df, [by], [desc("expected_loss"), asc(KEY)], k, "call_rank"
    )
    return ranked_df.select(by, "call_rank", *losses_df.columns[1:])


def revenue_at_risk(
    processed_df: DataFrame, scores_df: DataFrame, by: Sequence[str] = SEGMENT_KEYS
) -> DataFrame:
    """Compute expected churners and monthly revenue loss for each segment of active customers.

    ``scores_df`` must have one row per customer. Unscored customers contribute revenue but no risk.
    """
    risk = coalesce("score", lit(0.0))
    return (
        _filter_active_customers(processed_df)
        .join(scores_df, KEY, "left")
        .groupBy(*by)
        .agg(
            count("*").alias("customers"),
            count("score").alias("scored"),
            count_if(col("score") >= THRESHOLD).alias("high_risk"),
            F.sum("monthlycharges").alias("monthly_revenue"),
            F.sum(risk).alias("expected_churners"),
            F.sum(risk * col("monthlycharges")).alias("revenue_at_risk"),
        )
    )


def metrics_by_segment(
    processed_df: DataFrame, score_log_df: DataFrame, by: Sequence[str] = SEGMENT_KEYS
) -> DataFrame:
    """Compute ROC AUC, precision and recall per model and customer segment."""
    scores_df = filter_valid_customer_ids(filter_evaluable_scores(score_log_df)).select(
        "model", KEY, "label", "score"
    )
    return compute_auc_precision_recall(
        join_hot_keys_salted(scores_df, processed_df.select(KEY, *by), KEY),
        ["model", *by],
    )
