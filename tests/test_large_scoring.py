"""Tests that scoring a large model from its tree nodes matches MLlib's scores."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import VectorAssembler

from keepline.models import classifier
from tests.test_binned_boosting import SHORT_CONFIG, customers, fit, scores


@pytest.mark.parametrize("binned_from", [0, 250_000])
def test_large_model_matches_mllib_scores_without_assembling_vectors(
    spark, monkeypatch, binned_from
):
    monkeypatch.setattr(classifier, "BINNED_FROM_ROWS", binned_from)
    model = fit(customers(spark, 4_000), SHORT_CONFIG)
    customers_df = customers(spark, 6_000).coalesce(1).replace("7", "new", "area")
    expected = scores(model, customers_df)
    monkeypatch.setattr(classifier, "NODES_FROM_ROWS", 0)
    assert [
        row.score
        for row in model.score_with_mllib(customers_df).orderBy("id").collect()
    ] == expected

    monkeypatch.setattr(
        VectorAssembler,
        "transform",
        lambda *_: pytest.fail("a vector was built for every row"),
    )
    assert scores(model, customers_df) == pytest.approx(expected, abs=1e-12)
    scored_df = model.score_encoded(
        customers_df.select("id", model.features.values().alias("features"))
    )
    assert [row.score for row in scored_df.orderBy("id").collect()] == pytest.approx(
        expected, abs=1e-12
    )
