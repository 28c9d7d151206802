"""Test binned gradient boosting for large datasets against MLlib's implementation."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from keepline.models import classifier
from keepline.models.stored_trees import StoredTrees
from keepline.operators.features import FeatureList
from tests.test_lost_executors import losing_executors

SHORT_CONFIG = replace(classifier.EVALUATION, rounds=3)
UNSAMPLED_CONFIG = replace(SHORT_CONFIG, subsample=1.0, colsample=1.0)


def customers(spark, num_rows: int):
    """Generate rows with duplicates, missing and infinite values, and cardinality low enough for one bin per value."""
    return spark.range(num_rows).selectExpr(
        "id",
        "nullif(pmod(hash(id, 1), 12), 3) AS age",
        "element_at(array(-2.5D, 0D, 1D, 7D, double('NaN'), double('inf')), 1 + pmod(hash(id, 2), 6)) AS bill",
        "nullif(string(pmod(hash(id, 3), 9)), '0') AS area",
        "if(id = 5, 'rare', string(pmod(hash(id, 4), 3))) AS plan",
        "int(pmod(hash(id, 5), 100) < 3 * nvl(age, 11) + if(area = '4', 25, 0) + if(bill > 2, 20, 0)) AS label",
    )


def fit(rows, config):
    return classifier.fit_on_customers(
        rows, FeatureList.learn(rows, exclude=["id", "label"]), config
    )


def scores(model, rows) -> list[float]:
    return [row.score for row in model.score(rows).orderBy("id").collect()]


def test_large_fit_uses_all_rows_and_bypasses_mllib(spark, monkeypatch):
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("the rows were fitted one by one")
    )
    df = customers(spark, 260_000)
    model = fit(df, replace(UNSAMPLED_CONFIG, rounds=1, max_depth=0))
    assert (model.rows, model.trees.getNumTrees) == (260_000, 1)
    [leaf] = classifier.build_node_table(spark, model).collect()
    assert leaf.node_value == pytest.approx(
        2 * df.agg(avg(2 * col("label") - 1)).first()[0], abs=1e-12
    )


@pytest.mark.parametrize("depth", [3, 8])
def test_scores_match_mllib_without_sampling(spark, monkeypatch, tmp_path, depth):
    df = customers(spark, 9_000)
    config = replace(UNSAMPLED_CONFIG, max_depth=depth)
    expected = scores(fit(df, config), df)
    monkeypatch.setattr(classifier, "BINNED_FROM_ROWS", 0)
    model = fit(df, config)
    assert scores(model, df) == pytest.approx(expected, abs=1e-5)

    classifier.save_model(spark, model, str(tmp_path / "model"))
    stored_score = StoredTrees.load(
        classifier.build_node_table(spark, model), fitted_on=model.features
    ).probability()
    scored_df = (
        classifier.load_model(spark, str(tmp_path / "model"))
        .score(df)
        .withColumn("stored", stored_score)
    )
    assert scored_df.filter("abs(score - stored) > 1e-9").isEmpty()


def test_sampled_fit_is_deterministic_across_task_counts_and_executor_loss(
    spark, monkeypatch
):
    monkeypatch.setattr(classifier, "BINNED_FROM_ROWS", 0)
    df = customers(spark, 12_000).withColumn("spent", F.hash("id") % 500)
    config = replace(SHORT_CONFIG, rounds=12, max_depth=2)
    baseline_model = fit(df, replace(config, tasks=1))
    with losing_executors(spark):
        refit_model = fit(df.repartition(5), replace(config, tasks=3))
    assert (
        scores(baseline_model, df)
        == scores(refit_model, df)
        != scores(fit(df, replace(config, seed=7)), df)
    )


def test_fits_multi_hot_encoded_rows(spark, monkeypatch):
    monkeypatch.setattr(classifier, "BINNED_FROM_ROWS", 0)
    encoded_df = spark.range(400).selectExpr(
        "int(id % 4 = 3) label", "array(double(id % 2), double(id % 4 > 1)) features"
    )
    model = classifier.train_classifier(
        encoded_df, FeatureList([], {"plan": ["a", "b"]}), UNSAMPLED_CONFIG
    )
    assert model.score_encoded(encoded_df).filter("prediction != label").isEmpty()
