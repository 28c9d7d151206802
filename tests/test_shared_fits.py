"""Training on large datasets reads the input once and does not build MLlib vectors."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import col

from keepline.models import classifier, selection
from keepline.models.training_rows import TrainingRows
from keepline.operators.features import FeatureList
from tests.test_binned_boosting import (
    SHORT_CONFIG,
    UNSAMPLED_CONFIG,
    customers,
    fit,
    scores,
)


def test_tuning_reads_training_rows_once_for_all_trials(spark, monkeypatch):
    monkeypatch.setattr(classifier, "BINNED_FROM_ROWS", 0)
    calls, original_of = [], TrainingRows.of
    monkeypatch.setattr(
        TrainingRows, "of", lambda *args: calls.append(args) or original_of(*args)
    )
    df = customers(spark, 2_000).selectExpr(
        "string(id) customerid", "if(label = 1, 'Yes', 'No') churn", "age"
    )
    _, trials_df = selection.tune(df, settings=replace(SHORT_CONFIG, rounds=1))
    assert len(calls) == 1
    assert trials_df.filter("validation_auc > 0.5 AND fit_rows = 1280").count() == 4


def test_binned_fit_skips_vector_assembly_and_matches_fit_on_encoded_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(classifier, "BINNED_FROM_ROWS", 0)
    df = customers(spark, 4_000)
    with monkeypatch.context() as patcher:
        patcher.setattr(
            VectorAssembler,
            "transform",
            lambda *_: pytest.fail("a vector was built for every row"),
        )
        model = fit(df, SHORT_CONFIG)
        encoded_df = df.select("label", model.features.values().alias("features"))
        encoded_model = classifier.train_classifier(
            encoded_df, model.features, SHORT_CONFIG
        )
    assert (
        model.inputs == encoded_model.inputs
        and len(model.inputs) == len(model.features.names) + 1
    )
    assert scores(model, df) == scores(encoded_model, df)


def test_non_binary_indicator_value_is_preserved(spark, monkeypatch):
    monkeypatch.setattr(classifier, "BINNED_FROM_ROWS", 0)
    encoded_df = spark.range(300).selectExpr(
        "int(id % 3 = 2) label", "array(double(id % 3)) features"
    )
    model = classifier.train_classifier(
        encoded_df, FeatureList([], {"plan": ["a"]}), UNSAMPLED_CONFIG
    )
    assert (
        model.score_encoded(encoded_df)
        .filter(col("prediction") != col("label"))
        .isEmpty()
    )
