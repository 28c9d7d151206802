"""Queries for model training, evaluation and scoring."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from keepline.models import clusters, selection
from keepline.models.classifier import save_model
from keepline.models.logistic import odds_ratios
from keepline.models.offers import standard_offers
from keepline.models.registry import ModelRegistry
from keepline.operators.features import labelled
from keepline.operators.history import merge_updates
from keepline.operators.skew import spread
from keepline.operators.splitting import TEST, TRAIN, side
from keepline.plans import export, scoring, training
from keepline.plans.backtest import run_backtest
from keepline.queries import tables
from keepline.schema import PROCESSED_COLUMNS
from keepline.session import make_scratch_path
from keepline.sources.lake import publish_table, read_processed, read_published

# The backtest trains on the second quarter of the year and predicts the third.
QUARTER_STARTS = tuple(
    datetime(2025, month, 1, tzinfo=timezone.utc) for month in (4, 7, 10)
)


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on an 80/20 train/test split and return all customer scores with the test ROC AUC."""
    output_path = make_scratch_path(spark)
    metrics = training.train_and_evaluate(
        spark, tables.build_processed_layer(spark, data_dir), output_path
    )
    return read_published(spark, f"{output_path}/scores").withColumn(
        "test_auc", lit(metrics["test_auc"]).cast("double")
    )


def train_from_exported_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the train and test sets, fit on the train set, and return the loss on both per boosting round."""
    export_path = make_scratch_path(spark)
    output_path = make_scratch_path(spark)
    export.export_training_sets(
        spark, tables.build_processed_layer(spark, data_dir), export_path
    )
    features = export.read_exported_features(spark, export_path)
    return training.train_from_channels(
        spark, f"{export_path}/{TRAIN}", f"{export_path}/{TEST}", output_path, features
    )


def train_with_further_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the uploads, including any extra columns, and score them with the saved model."""
    output_path = make_scratch_path(spark)
    metrics = training.train_on_uploads(
        spark, tables.build_processed_uploads(spark, data_dir), output_path
    )
    test_auc = lit(metrics["test_auc"]).cast("double").alias("test_auc")
    scores_df = read_published(spark, f"{output_path}/scores")
    return scores_df.select(
        "path",
        col("line_no").cast("int"),
        "label",
        "features",
        "split",
        "score",
        test_auc,
    )


def backtest_future_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on one quarter's churn using features known before that quarter, and predict churn in the next."""
    customers_df = tables.customers(spark, data_dir).select(*PROCESSED_COLUMNS)
    return run_backtest(customers_df, tables.updates(spark, data_dir), *QUARTER_STARTS)


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier, then load it and score each updated customer's latest record."""
    model_path = make_scratch_path(spark)
    training.train_production_model(
        spark, tables.build_processed_layer(spark, data_dir), model_path
    )
    return scoring.score_latest_records(
        tables.updates(spark, data_dir), model_path, make_scratch_path(spark)
    )


def cross_validate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation and return an out-of-fold score for every labelled customer."""
    return selection.cross_validate(
        read_processed(spark, tables.build_processed_layer(spark, data_dir))
    )


def tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree depth and learning rate without using the test set, save the best model, and return the trials."""
    best_model, trials_df = selection.tune(
        read_processed(spark, tables.build_processed_layer(spark, data_dir))
    )
    save_model(spark, best_model, make_scratch_path(spark))
    return trials_df


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's permutation importance as the drop in holdout ROC AUC."""
    model, customers_df = selection.fit_holdout(
        read_processed(spark, tables.build_processed_layer(spark, data_dir))
    )
    return selection.permutation_importance(model, side(customers_df, TEST))


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on current records and return the champion and challenger scores with the promotion decision."""
    registry = ModelRegistry(spark, make_scratch_path(spark))
    registry.put_in_service(registry.add(tables.model_nodes(spark, data_dir)))
    merged_df = merge_updates(
        tables.customers(spark, data_dir), tables.updates(spark, data_dir)
    )
    current_df = publish_table(
        merged_df.select(*PROCESSED_COLUMNS), make_scratch_path(spark)
    )
    decision = training.retrain_and_promote(current_df, registry)
    scores_df = read_published(spark, f"{registry.path(decision['version'])}/scores")
    return scores_df.withColumn("promoted", lit(decision["promoted"]))


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute adjusted churn odds ratios for each contract, tenure band, payment method and plan."""
    return odds_ratios(tables.customers(spark, data_dir))


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a five-cluster segmentation model, and return each customer's segment and its churn rate."""
    customers_df = tables.customers(spark, data_dir)
    model_path = make_scratch_path(spark)
    clusters.fit_segments(customers_df).save(spark, model_path)
    return clusters.segment_customers(
        customers_df, clusters.SegmentationModel.load(spark, model_path)
    )


def score_with_stored_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer with the stored model, and return the written scores."""
    customers_df = spread(tables.customers(spark, data_dir))
    return scoring.score_customers(
        customers_df,
        tables.load_stored_trees(spark, data_dir),
        make_scratch_path(spark),
    )


def stored_trees_loss_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's log loss and error count on current labelled customers per boosting round."""
    return tables.load_stored_trees(spark, data_dir).loss_by_tree(
        spread(labelled(tables.customers(spark, data_dir)))
    )


def explain_stored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three positive feature contributions to each customer's stored-model score."""
    return tables.load_stored_trees(spark, data_dir).explain(
        spread(tables.customers(spark, data_dir))
    )


def simulate_retention_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each active customer under term-contract and discount offers, and save the best by expected revenue."""
    customers_df = spread(tables.customers(spark, data_dir))
    model = tables.load_stored_trees(spark, data_dir)
    return scoring.choose_offers(
        customers_df, model, standard_offers(), make_scratch_path(spark)
    )
