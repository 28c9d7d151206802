"""Calibrate over- or underconfident scores with Platt scaling on their log-odds (Platt, 1999)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    floor,
    greatest,
    lit,
    ln,
    log1p,
    struct,
    when,
)

from keepline.functions.measures import clip
from keepline.operators.predictions import filter_evaluable_scores
from keepline.operators.skew import broadcast_if_small
from keepline.session import checkpoint

# Scores are clipped to [SCORE_CLIP, 1 - SCORE_CLIP] before computing log-odds.
SCORE_CLIP = 1e-6

_BINS_PER_LOGIT = 256
_ROUGH_STEP, _FINAL_STEP = 1e-2, 1e-6
_MAX_ITERATIONS = 200


def _log_odds(score: Column) -> Column:
    probability = clip(score, SCORE_CLIP, 1 - SCORE_CLIP)
    return ln(probability / (1 - probability))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _loss(log_odds: Column) -> Column:
    return (
        greatest(log_odds, lit(0.0))
        - col("label") * log_odds
        + log1p(exp(-F.abs(log_odds)))
    )


def fit_calibration(scored_df: DataFrame, model_col: str = "model") -> DataFrame:
    """Fit ``sigmoid(a * logit(score) + b)`` per model, minimising summed cross-entropy plus ``(a**2 + b**2) / 2``.

    All models are fitted together using Newton's method, with one aggregation per iteration. The fit is
    warm-started on a histogram of the scores, so only one or two passes over the full table are needed.
    """
    logits_df = filter_evaluable_scores(scored_df).select(
        model_col, "label", _log_odds(col("score")).alias("x"), lit(1).alias("rows")
    )
    histogram_df = checkpoint(
        logits_df.groupBy(
            model_col, "label", floor(col("x") * _BINS_PER_LOGIT).alias("cell")
        ).agg(avg("x").alias("x"), count("*").alias("rows"))
    )
    initial_params_df = histogram_df.select(
        model_col, lit(0.0).alias("a"), lit(0.0).alias("b")
    ).distinct()
    num_models = initial_params_df.count()
    params_df = _minimise_loss(
        logits_df,
        _minimise_loss(
            histogram_df, initial_params_df, model_col, num_models, _ROUGH_STEP
        ),
        model_col,
        num_models,
        _FINAL_STEP,
    )
    return params_df.select(
        model_col,
        "n",
        col("a").alias("slope"),
        exp("b").alias("odds_factor"),
        "loss_before",
        "loss_after",
    )


def _minimise_loss(
    df: DataFrame,
    initial_params_df: DataFrame,
    model_col: str,
    num_models: int,
    tolerance: float,
) -> DataFrame:
    """Run Newton's method until no step exceeds ``tolerance``, halving any step that increases the objective."""
    a = col("a")
    b = col("b")
    x = col("x")
    weight = col("rows")
    log_odds = a * x + b
    residual = weight * (_sigmoid(log_odds) - col("label"))
    curvature = weight * _sigmoid(log_odds) * _sigmoid(-log_odds)
    grad_a = F.sum(residual * x) + a
    grad_b = F.sum(residual) + b
    hess_aa = F.sum(curvature * x * x) + 1
    hess_ab = F.sum(curvature * x)
    hess_bb = F.sum(curvature) + 1
    determinant = hess_aa * hess_bb - hess_ab * hess_ab
    loss = F.sum(weight * _loss(log_odds))

    current = struct((loss + (a * a + b * b) / 2).alias("objective"), a, b)
    overshot = current["objective"] > col("best.objective") * (1 + 1e-10)
    next_a = when(overshot, (a + col("best.a")) / 2).otherwise(
        a - (hess_bb * grad_a - hess_ab * grad_b) / determinant
    )
    next_b = when(overshot, (b + col("best.b")) / 2).otherwise(
        b - (hess_aa * grad_b - hess_ab * grad_a) / determinant
    )
    update_fields = {
        "a": next_a,
        "b": next_b,
        "best": when(overshot, col("best")).otherwise(current),
        "step": greatest(F.abs(next_a - a), F.abs(next_b - b)),
        "n": F.sum(weight),
        "loss_before": F.sum(weight * _loss(x)) / F.sum(weight),
        "loss_after": loss / F.sum(weight),
    }

    update = struct(
        *[value.alias(name) for name, value in update_fields.items()]
    ).alias("next")
    params_df = initial_params_df.withColumn(
        "best", struct(lit(float("inf")).alias("objective"), a, b)
    )
    for _ in range(_MAX_ITERATIONS):
        trial_params_df = broadcast_if_small(
            params_df.select(model_col, a, b, "best"), num_models
        )
        params_df = checkpoint(
            df.join(trial_params_df, model_col)
            .groupBy(model_col, a, b, "best")
            .agg(update)
            .select(model_col, "next.*")
        )
        if params_df.filter(col("step") > tolerance).isEmpty():
            return params_df
    raise RuntimeError(f"the calibration did not settle in {_MAX_ITERATIONS} passes")


def apply_calibration(
    scored_df: DataFrame, calibration_df: DataFrame, model_col: str = "model"
) -> DataFrame:
    """Add a ``calibrated`` probability column, which is null for invalid scores or models with no calibration."""
    params_df = calibration_df.select(model_col, "slope", "odds_factor")
    calibrated = _sigmoid(col("slope") * _log_odds(col("score")) + ln("odds_factor"))
    joined_df = scored_df.join(
        broadcast_if_small(params_df, params_df.count()), model_col, "left"
    )
    return joined_df.select(
        *scored_df.columns,
        when(col("score").between(0, 1), calibrated).alias("calibrated"),
    )
