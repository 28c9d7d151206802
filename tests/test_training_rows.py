"""Tree training data is stored as sparse rows in balanced, deterministic partitions."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, spark_partition_id, when

from keepline.models import classifier
from keepline.models.stored_trees import StoredTrees
from keepline.models.training_rows import TrainingRows, choose_num_tasks
from keepline.operators.features import FeatureList, assemble_features, labelled
from keepline.queries import tables
from tests.support import data_folder

TINY_CONFIG = replace(classifier.EVALUATION, rounds=2)


@pytest.fixture
def fitted_on(monkeypatch) -> list:
    """Capture the DataFrames passed to GBTClassifier.fit."""
    captured, original_fit = [], GBTClassifier.fit
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda estimator, df: captured.append(df) or original_fit(estimator, df),
    )
    return captured


def create_df_with_duplicates(spark, count: int):
    value = when(col("id") % 3 == 0, -1.0).otherwise(col("id"))
    return spark.range(count).select(
        lit(1).alias("label"), array_to_vector(array(value)).alias("input")
    )


def test_num_tasks_scales_with_row_count_and_bounds_task_size_for_wide_rows():
    assert [
        choose_num_tasks(num_rows, 70)
        for num_rows in (0, 5_000, 160_001, 1_600_000, 8_000_000)
    ] == [1, 1, 9, 40, 90]
    assert all(
        num_rows * 20_000 / choose_num_tasks(num_rows, 20_000) <= 2**26
        for num_rows in (10**5, 10**7, 10**10)
    )


def test_layout_balances_duplicates_and_is_independent_of_input_partitioning(spark):
    def collect_layout(num_partitions: int) -> list[tuple]:
        df = TrainingRows.of(
            create_df_with_duplicates(spark, 30_000).repartition(num_partitions)
        ).laid_out(7)
        return [
            (partition_id, vector[0])
            for partition_id, vector in df.select(
                spark_partition_id(), "input"
            ).collect()
        ]

    layout = collect_layout(2)
    assert Counter(value for _, value in layout) == Counter(
        -1 if n % 3 == 0 else n for n in range(30_000)
    )
    assert set(
        Counter(partition_id for partition_id, value in layout if value == -1).values()
    ) == {1428, 1429}
    assert (
        max(Counter(partition_id for partition_id, _ in layout).values())
        < 1.05 * 30_000 / 7
    )
    assert collect_layout(5) == layout


def test_row_limit_downsamples_duplicates_proportionally(spark):
    sample = TrainingRows.of(create_df_with_duplicates(spark, 30_000), at_most=3_000)
    assert (
        sample.distinct.agg(F.max("copies")).first()[0] == 1_000
        and 2_850 < sample.total < 3_150
    )


def test_training_vectors_are_sparse_and_exclude_rare_categories(
    spark, tmp_path, fitted_on
):
    # Each of the 200 areas meets the minimum leaf size; none of the 6,000 serial numbers does.
    customers_df = spark.range(6_000).selectExpr(
        "string(id) serial",
        "string(id % 200) area",
        "id % 7 age",
        "int(area IN ('3', '150')) label",
    )
    features = FeatureList.learn(customers_df, exclude=["label"])
    model = classifier.fit_on_customers(
        customers_df,
        features,
        replace(TINY_CONFIG, subsample=1.0, colsample=1.0, tasks=3),
    )
    [train_df] = fitted_on
    assert (len(features.names), train_df.rdd.getNumPartitions()) == (6_201, 3)
    assert {
        (row.input.size, len(row.input.values) <= 3) for row in train_df.collect()
    } == {(202, True)}

    classifier.save_model(spark, model, str(tmp_path / "model"))
    stored_score = StoredTrees.load(
        classifier.build_node_table(spark, model), fitted_on=features
    ).probability()
    scored_df = (
        classifier.load_model(spark, str(tmp_path / "model"))
        .score(customers_df)
        .withColumn("stored", stored_score)
    )
    assert scored_df.filter(
        "prediction != label OR abs(score - stored) > 1e-9"
    ).isEmpty()


def test_fit_is_independent_of_encoding_and_node_id_caching(spark):
    customers_df = labelled(tables.customers(spark, data_folder("sf0.001")))
    features = FeatureList.learn(customers_df.drop("label"))
    encoded_df = assemble_features(customers_df, features)
    sparse_model = classifier.fit_on_customers(
        customers_df, features, replace(TINY_CONFIG, cache_node_ids=True)
    )
    dense_model = classifier.train_classifier(
        encoded_df.drop("customerid"),
        features,
        replace(TINY_CONFIG, cache_node_ids=False),
    )
    assert (
        sparse_model.trees.getCacheNodeIds(),
        dense_model.trees.getCacheNodeIds(),
    ) == (True, False)
    scored_dfs = sparse_model.score(customers_df), dense_model.score_encoded(encoded_df)
    sparse_scores, dense_scores = (
        dict(df.select("customerid", "score").collect()) for df in scored_dfs
    )
    assert sparse_scores == dense_scores and len(set(sparse_scores.values())) > 10
