"""Queries that run individual pipeline steps so that their output can be inspected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keepline.operators import cleaning, features, predictions, quality
from keepline.plans.etl import PREVIEW_COLUMNS
from keepline.plans.flow import RAW_TABLE
from keepline.queries import tables
from keepline.schema import KEY
from keepline.sources import lake


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the extract in the catalog and read it from there."""
    database = tables.create_scratch_database(spark)
    lake.register_table(
        spark, database, RAW_TABLE, tables.location(data_dir, "raw_customers")
    )
    return lake.read_table(spark, database, RAW_TABLE)


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from every string column of the extract."""
    return cleaning.trim_strings(tables.raw_customers(spark, data_dir))


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the extract and replace blanks that represent missing values with null."""
    string_df = cleaning.to_text(
        trim_strings(spark, data_dir), cleaning.BLANK_TO_NULL_COLUMNS
    )
    return cleaning.blank_to_null(string_df, cleaning.BLANK_TO_NULL_COLUMNS)


def type_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast tenure and total charges to numbers. Unparseable values become null and are not imputed."""
    raw_df = tables.raw_customers(spark, data_dir).select(KEY, "tenure", "totalcharges")
    return cleaning.to_double(cleaning.to_int(raw_df, ["tenure"]), ["totalcharges"])


def band_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket tenure into bands, leaving unknown tenure null instead of assigning it to the highest band."""
    typed_df = type_numbers(spark, data_dir).select(KEY, "tenure")
    return cleaning.band(
        typed_df,
        "tenure",
        "tenure_group",
        cleaning.TENURE_EDGES,
        cleaning.TENURE_LABELS,
        keep_null=True,
    )


def preview_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned columns for the ten customers with the lowest IDs."""
    return quality.preview(
        tables.customers(spark, data_dir), [KEY, *PREVIEW_COLUMNS], order_by=[KEY]
    )


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the modelling table with named one-hot columns, the label first and the ID dropped."""
    customers_df = tables.customers(spark, data_dir)
    encoded_df = features.one_hot(
        features.encode_label(customers_df), features.FeatureList.learn(customers_df)
    )
    return features.bools_to_ints(
        features.move_label_first(features.drop_columns(encoded_df, [KEY]))
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's binary label and feature array."""
    customers_df = tables.customers(spark, data_dir)
    return features.assemble_features(
        features.encode_label(customers_df), features.FeatureList.learn(customers_df)
    )


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each logged score to a prediction using a threshold of 0.5."""
    return predictions.apply_threshold(tables.score_log(spark, data_dir)).select(
        "score_id", "score", "prediction"
    )
