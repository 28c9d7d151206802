"""Tests that feature arrays pass from training files to fitting and scoring without being unpacked."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, when

from keepline.models import classifier
from keepline.operators.features import FeatureList
from keepline.session import checkpoint, create_local_dataframe
from keepline.sources import channels
from tests.test_binned_boosting import SHORT_CONFIG, customers, fit


def test_training_lines_are_parsed_and_compacted_in_one_python_call(spark, tmp_path):
    train_df = create_local_dataframe(
        spark, [(1, 2.5, 0, 1), (0, None, 0, 0)], "label int, bill double, a int, b int"
    )
    channels.write_training_csv(train_df, f"{tmp_path}/train")
    features = FeatureList(["bill"], {"plan": ["a", "b"]})
    encoded_df = channels.read_training_csv(
        spark, f"{tmp_path}/train", features.names, indicators=2
    )
    compact_df = classifier._compact(encoded_df, features, encoded=True)
    assert (
        "compacted(read_fields("
        in compact_df._jdf.queryExecution().optimizedPlan().toString()
    )
    assert sorted(compact_df.collect()) == [(0, (None, 2, True)), (1, (2.5, 1, True))]


@pytest.mark.parametrize("indicators", [0, 1, 3])
def test_indicators_parse_to_same_values_as_numeric_fields(
    spark, monkeypatch, tmp_path, indicators
):
    monkeypatch.setattr(channels, "_FIELDS_AT_ONCE", 12)
    train_df = spark.range(8, numPartitions=1).selectExpr(
        "1 label", "id div 4 a", "id div 2 % 2 b", "id % 2 c"
    )
    channels.write_training_csv(train_df, f"{tmp_path}/train")
    parsed_df = channels.read_training_csv(
        spark, f"{tmp_path}/train", ["a", "b", "c"], indicators
    )
    assert parsed_df.collect() == [(1, [n // 4, n // 2 % 2, n % 2]) for n in range(8)]


def test_large_model_scores_feature_arrays_without_unpacking(spark, monkeypatch):
    customers_df = customers(spark, 2_000)
    model = fit(customers_df, SHORT_CONFIG)
    monkeypatch.setattr(classifier, "NODES_FROM_ROWS", 0)
    full_array = model.features.values()
    ragged_array = when(
        col("id") % 7 > 0,
        F.slice(concat(full_array, full_array), 1, (col("id") % 20).cast("int")),
    )
    expected_score = classifier._to_indexed_trees(spark, model).probability()
    for features in (full_array, ragged_array):
        scored_df = model.score_encoded(
            checkpoint(customers_df.select(features.alias("features")))
        )
        assert (
            "log_odds(features#"
            in scored_df._jdf.queryExecution().optimizedPlan().toString()
        )
        assert (
            scored_df.filter(F.abs(col("score") - expected_score) < 1e-12).count()
            == 2_000
        )


def test_regular_flag_requires_valid_one_hot_encoding(spark):
    features = FeatureList(["bill"], {"plan": ["a", "b"], "unused": []})
    regular_arrays = [
        [2.5, 0.0, 1.0],
        [None, 1.0, -0.0],
        [math.nan, 0.0, 0.0],
        [-math.inf, 1.0, 0.0, 9.0],
    ]
    irregular_arrays = [
        [1.0, 1.0, 1.0],
        [1.0, 2.0, 0.0],
        [1.0, None, 1.0],
        [1.0, math.nan, 0.0],
        [1.0, 1.0],
        [],
        None,
    ]
    df = create_local_dataframe(
        spark,
        [(1, values) for values in regular_arrays + irregular_arrays],
        "label int, features array<double>",
    )
    actual = [
        row.input
        for row in classifier._compact(df.coalesce(1), features, encoded=True).collect()
    ]
    assert actual[:4] == [
        (2.5, 1, True),
        (None, 0, True),
        (None, 2, True),
        (-1e300, 0, True),
    ]
    assert [row.regular for row in actual[4:]] == [False] * len(irregular_arrays)
