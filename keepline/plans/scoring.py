"""Score customers with a previously saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from keepline.functions.measures import churn_label
from keepline.models.classifier import load_model
from keepline.models.offers import Offers, simulate_offers
from keepline.models.stored_trees import StoredTrees
from keepline.operators.cleaning import clean_customers, to_text
from keepline.operators.features import FeatureList, index_categories
from keepline.operators.history import get_latest_records
from keepline.schema import CUSTOMER_COLUMNS, KEY
from keepline.sources import files
from keepline.sources.lake import (
    publish_table,
    read_published,
    compute_version_if_published,
    write_with_version,
)


def score_latest_records(
    updates_df: DataFrame, model_folder: str, output: str
) -> DataFrame:
    """Score each updated customer's latest record using only the saved model artifacts, and publish the scores."""
    scored_df = load_model(updates_df.sparkSession, model_folder).score(
        get_latest_records(updates_df)
    )
    output_df = scored_df.select(
        KEY, "update_id", churn_label().alias("label"), "score", "prediction"
    )
    return publish_table(output_df, output, {"model": model_folder})


def score_customers(
    processed_df: DataFrame, model: StoredTrees, output: str
) -> DataFrame:
    """Score every customer with a stored tree ensemble, and publish the scores."""
    return publish_table(
        model.score(processed_df).select(KEY, "score", "prediction"), output
    )


def choose_offers(
    processed_df: DataFrame, model: StoredTrees, offers: Offers, output: str
) -> DataFrame:
    """Simulate the offers, publish ``all`` results and each customer's ``best`` to ``output``; return all results."""
    spark = processed_df.sparkSession
    simulated_df = simulate_offers(processed_df, model, offers)

    def write_offers(staging_dir: str) -> files.Record:
        write_result = write_with_version(simulated_df, f"{staging_dir}/all")
        spark.read.parquet(f"{staging_dir}/all").filter("best").drop(
            "best"
        ).write.parquet(f"{staging_dir}/best")
        return write_result

    files.publish(
        spark,
        output,
        write_offers,
        version=compute_version_if_published(simulated_df, output),
    )
    return read_published(spark, f"{output}/all")


def encode_updates(updates_df: DataFrame, features: FeatureList) -> DataFrame:
    """Deduplicate and encode updates with an existing feature list, counting unseen categories.

    Deduplication runs where rows are narrowest: after category indexing and before one-hot encoding.
    """
    value_columns = [F.col(name) for name in CUSTOMER_COLUMNS if name != KEY]
    # Rows with the same id but different raw values aren't duplicates, even if their encodings are identical.
    row_hash = xxhash64(*value_columns, *[col.isNull() for col in value_columns])
    cleaned_df = clean_customers(
        updates_df.select("update_id", row_hash.alias("digest"), *value_columns)
    )
    # Cast totalcharges to string so that -0.0 keeps its sign through distinct().
    labelled_df = to_text(cleaned_df, ["totalcharges"]).withColumn(
        "label", churn_label()
    )
    indexed_df, indexed_features = index_categories(labelled_df, features)
    deduplicated_df = indexed_df.select(
        "update_id", "digest", "label", *features.sources
    ).distinct()
    return deduplicated_df.select(
        "update_id",
        "label",
        indexed_features.values().alias("features"),
        indexed_features.unseen().alias("n_unseen"),
    )
