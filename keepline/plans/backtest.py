"""Out-of-time backtest to check that the classifier predicts future churn rather than describing past churn."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, trim

from keepline.models.classifier import EVALUATION, BoostingConfig, fit_on_customers
from keepline.operators.cleaning import filter_valid_customer_ids
from keepline.operators.features import FeatureList
from keepline.operators.history import merge_updates
from keepline.operators.ranking import compute_overall_auc
from keepline.operators.splitting import TEST, TRAIN, side
from keepline.plans.etl import filter_landed_before
from keepline.schema import CHURN, KEY, LEFT, NON_FEATURE_COLUMNS, STAYED
from keepline.session import checkpoint


def build_backtest_cohort(
    processed_df: DataFrame,
    updates_df: DataFrame,
    cutoff: datetime,
    label_end: datetime,
) -> DataFrame:
    """Return a snapshot of active customers as known at ``cutoff``, labelled 1 if they churned before ``label_end``."""
    active_df = merge_updates(
        processed_df, filter_landed_before(updates_df, cutoff)
    ).filter(col(CHURN) == STAYED)
    changed_at = col("changed_at")
    churned_df = filter_valid_customer_ids(updates_df).filter(
        (trim(CHURN) == LEFT)
        & (changed_at >= lit(cutoff))
        & (changed_at < lit(label_end))
    )
    return active_df.join(
        churned_df.select(KEY, lit(1).alias("label")).distinct(), KEY, "left"
    ).fillna(0, "label")


def run_backtest(
    processed_df: DataFrame,
    updates_df: DataFrame,
    train_start: datetime,
    test_start: datetime,
    test_end: datetime,
    config: BoostingConfig = EVALUATION,
) -> DataFrame:
    """Train on churn from ``train_start`` to ``test_start``, predict churn up to ``test_end``, and score both periods.

    To prevent leakage, data that landed at or after ``test_start`` is excluded from training and scoring, including
    late-arriving churn events from the training period. ``test_auc`` is the ROC AUC of the test period. Scores are
    null if the training cohort is empty.
    """
    train_df = checkpoint(
        build_backtest_cohort(
            processed_df,
            filter_landed_before(updates_df, test_start),
            train_start,
            test_start,
        )
    )
    test_df = build_backtest_cohort(processed_df, updates_df, test_start, test_end)
    model = fit_on_customers(
        train_df,
        FeatureList.learn(train_df, exclude=[*NON_FEATURE_COLUMNS, "label"]),
        config,
    )
    combined_df = train_df.withColumn("split", lit(TRAIN)).unionByName(
        test_df.withColumn("split", lit(TEST))
    )
    scored_df = checkpoint(
        model.score(combined_df).select(
            "split", KEY, "update_id", "label", model.if_learned().alias("score")
        )
    )
    return scored_df.withColumn(
        "test_auc", lit(compute_overall_auc(side(scored_df, TEST))).cast("double")
    )
