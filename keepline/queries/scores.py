"""Queries for model evaluation and retention targeting based on the score log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keepline.functions.dates import utc_month
from keepline.models.calibration import fit_calibration
from keepline.operators import history, predictions, ranking, targeting
from keepline.queries import tables
from keepline.session import make_scratch_path
from keepline.sources.lake import publish_table

PER_MODEL = ("model",)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC."""
    return ranking.roc_auc(tables.score_log(spark, data_dir), PER_MODEL)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points needed to plot each model's ROC curve."""
    return ranking.roc_curve(tables.score_log(spark, data_dir), PER_MODEL)


def auc_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC AUC with its standard error and 95% confidence interval."""
    return ranking.auc_confidence_interval(tables.score_log(spark, data_dir), PER_MODEL)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's monthly ROC AUC, to within 0.0015, to monitor model degradation."""
    monthly_scores_df = tables.score_log(spark, data_dir).withColumn(
        "month_start", utc_month("scored_at")
    )
    return ranking.approx_roc_auc(monthly_scores_df, [*PER_MODEL, "month_start"])


def threshold_for_target_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's score thresholds for 60%, 70%, 80% and 90% recall."""
    return ranking.find_recall_thresholds(tables.score_log(spark, data_dir), PER_MODEL)


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's lift and cumulative gains by score decile."""
    return ranking.gains_by_decile(tables.score_log(spark, data_dir), PER_MODEL)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on the customers that both scored in the same run."""
    return ranking.compare_models(tables.score_log(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix at a threshold of 0.5."""
    return predictions.confusion_matrix(tables.score_log(spark, data_dir), PER_MODEL)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall and F1, with accuracy and averages."""
    return predictions.classification_report(
        tables.score_log(spark, data_dir), PER_MODEL
    )


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss of each model and of a baseline that always predicts the churn rate."""
    return predictions.log_loss(tables.score_log(spark, data_dir), PER_MODEL)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall across thresholds in steps of 0.01."""
    return predictions.threshold_sweep(tables.score_log(spark, data_dir), PER_MODEL)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's mean score with the observed churn rate in ten score bins."""
    return predictions.compute_score_calibration(
        tables.score_log(spark, data_dir), PER_MODEL
    )


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mapping from each model's scores to calibrated probabilities."""
    return fit_calibration(tables.score_log(spark, data_dir))


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC AUC, precision and recall by contract type and tenure band."""
    return targeting.metrics_by_segment(
        tables.customers(spark, data_dir), tables.score_log(spark, data_dir)
    )


def high_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 customers most likely to churn according to each model's latest scores."""
    return targeting.high_risk_customers(tables.score_log(spark, data_dir))


def retention_targets_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each service area's call list: the 25 active customers with the highest expected revenue loss."""
    scores_df = targeting.get_current_scores(tables.score_log(spark, data_dir))
    return publish_table(
        targeting.build_call_lists(tables.customers(spark, data_dir), scores_df),
        make_scratch_path(spark),
    )


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected monthly revenue loss from active customers by contract type and tenure band."""
    scores_df = targeting.get_current_scores(tables.score_log(spark, data_dir))
    return targeting.revenue_at_risk(tables.customers(spark, data_dir), scores_df)


def scores_with_state_at_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each score to the customer record available at scoring time (point-in-time join)."""
    return history.join_state_at_scoring(
        tables.score_log(spark, data_dir),
        tables.customers(spark, data_dir),
        tables.updates(spark, data_dir),
    )
