"""Training data preparation: feature encoding, train/test splits and training files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from keepline.functions.measures import churn_label
from keepline.operators import features
from keepline.operators.cleaning import filter_valid_customer_ids
from keepline.operators.skew import spread
from keepline.operators.splitting import TEST, TRAIN, assign_split
from keepline.plans import export
from keepline.plans.scoring import encode_updates
from keepline.plans.training import validate_channels
from keepline.queries import tables
from keepline.schema import CATEGORICAL_COLUMNS, CHANNEL_LINE_SCHEMA, KEY
from keepline.session import make_scratch_path
from keepline.sources.lake import publish_table


def fit_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the feature list, which defines the column order for training files and models."""
    return publish_table(
        features.fit_categories(tables.customers(spark, data_dir)),
        make_scratch_path(spark),
    )


def encode_with_saved_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every update using the saved feature list fitted on the extract."""
    feature_list = features.FeatureList.from_table(
        fit_categories(spark, data_dir), CATEGORICAL_COLUMNS
    )
    return encode_updates(tables.updates(spark, data_dir), feature_list)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign customers to an exact, reproducible 80/20 train/test split."""
    return assign_split(
        tables.customers(spark, data_dir).select(KEY, churn_label().alias("label")),
        exact=True,
    )


def split_stable_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every known customer to train or test by ID alone, and count their records."""
    updates_df = (
        filter_valid_customer_ids(tables.updates(spark, data_dir))
        .select(KEY, "update_id")
        .distinct()
    )
    records_df = (
        filter_valid_customer_ids(tables.raw_customers(spark, data_dir))
        .select(KEY)
        .unionByName(updates_df.select(KEY))
    )
    return assign_split(
        records_df.groupBy(KEY).agg(count("*").alias("n_records"))
    ).select(KEY, "split", "n_records")


def export_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the processed layer as train and test CSV files, then read back the exported rows."""
    output_path = make_scratch_path(spark)
    export.export_training_sets(
        spark, tables.build_processed_layer(spark, data_dir), output_path
    )
    train_df, test_df = (
        export.read_exported_channel(spark, output_path, channel).select(
            lit(channel).alias("channel"), "*"
        )
        for channel in (TRAIN, TEST)
    )
    return train_df.unionByName(test_df)


def validate_training_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the supplied training lines, quarantine invalid ones and return counts by channel and status."""
    lines_df = spark.read.schema(CHANNEL_LINE_SCHEMA).parquet(
        tables.location(data_dir, "channel_lines")
    )
    return validate_channels(spread(lines_df), make_scratch_path(spark))
