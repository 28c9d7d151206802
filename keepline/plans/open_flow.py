"""Pipeline from uploaded files to both models, using an inferred schema that retains every uploaded column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from keepline.models.classifier import EVALUATION, FROM_CHANNELS, BoostingConfig
from keepline.operators.features import summarize_features
from keepline.operators.splitting import TEST, TRAIN
from keepline.plans.etl import run_etl
from keepline.plans.export import read_exported_features, read_exported_channel
from keepline.plans.flow import RAW_TABLE, Pipeline, validate_row_count
from keepline.plans.ingest import crawl_uploads
from keepline.plans.training import train_from_channels
from keepline.schema import CHURN, KEY
from keepline.session import run_concurrently
from keepline.sources.lake import read_published


def run_inferred_schema_pipeline(
    spark: SparkSession,
    raw_folder: str,
    lake_root: str,
    database: str,
    monitoring_settings: BoostingConfig = FROM_CHANNELS,
    evaluation_settings: BoostingConfig = EVALUATION,
) -> DataFrame:
    """Crawl, clean, report, export and fit both models without a predefined schema.

    Under ``lake_root`` it publishes the ``crawl`` with its quarantine, the ``processed`` layer, the ``findings``, the
    ``training`` files, the ``monitored`` model with its loss per round, and the evaluated ``model`` with its
    ``metrics``. A restart skips completed stages, and new uploads refresh every stage.

    Returns one row per exported feature with its count and mean over the rows that have it, plus the train and test
    row counts, the monitored model's lowest validation loss and the evaluated model's ROC AUC.
    """
    pipeline = Pipeline(spark, raw_folder, lake_root, database)
    crawl_uploads(spark, raw_folder, f"{lake_root}/crawl", database, RAW_TABLE)
    pipeline.facts["processed_rows"] = run_etl(
        spark, "open-flow", database, RAW_TABLE, pipeline.processed
    )["rows"]
    pipeline.report()
    pipeline.export(exclude=[KEY, CHURN])
    features = read_exported_features(spark, pipeline.training)

    def train_monitored_model() -> float | None:
        channel_paths = f"{pipeline.training}/{TRAIN}", f"{pipeline.training}/{TEST}"
        history_df = train_from_channels(
            spark,
            *channel_paths,
            f"{lake_root}/monitored",
            features,
            monitoring_settings,
        )
        total_rows = col("train_rows") + col("validation_rows")
        row_count, best_loss = history_df.agg(
            F.max(total_rows), F.min("validation_loss")
        ).first()
        validate_row_count("monitoring", row_count, pipeline.facts["labelled_rows"])
        return best_loss

    def write_feature_summary(staging_dir: str) -> None:
        train_df, test_df = (
            read_exported_channel(spark, pipeline.training, channel)
            for channel in (TRAIN, TEST)
        )
        summarize_features(
            train_df.union(test_df), features.names, pipeline.facts["labelled_rows"]
        ).write.parquet(staging_dir)

    pipeline.stage("features", "training", write_feature_summary)
    best_loss, _ = run_concurrently(
        spark,
        [train_monitored_model, lambda: pipeline.fit_and_evaluate(evaluation_settings)],
    )
    split_sizes = {
        name: lit(pipeline.facts[name]).cast("bigint")
        for name in ("train_rows", "test_rows")
    }
    metrics = {
        "validation_loss": lit(best_loss).cast("double"),
        "test_auc": lit(pipeline.facts["test_auc"]).cast("double"),
    }
    return read_published(spark, f"{lake_root}/features").withColumns(
        {**split_sizes, **metrics}
    )
