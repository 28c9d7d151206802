"""Scoring with a large model passes each source column once and one-hot encodes it inside the tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from keepline.models import classifier, tree_walk
from tests.support import explain_plan
from tests.test_binned_boosting import SHORT_CONFIG, customers, fit, scores


def test_null_and_unknown_categories_encode_as_zeros():
    columns = [pa.array([1.5, None, -np.inf, 0.0]), pa.array(["b", None, "", "B"])]
    matrix = tree_walk.build_input_matrix(columns, [(1, "b"), (0, None), (1, "")])
    np.testing.assert_array_equal(
        matrix, [[1, 1.5, 0], [0, np.nan, 0], [0, -np.inf, 1], [0, 0, 0]]
    )


@pytest.mark.parametrize("count", [300, 6_000])
def test_scoring_from_columns_gives_same_scores_without_one_hot_expressions(
    spark, monkeypatch, count
):
    model = fit(customers(spark, 4_000), SHORT_CONFIG)
    df = customers(spark, count).coalesce(1).replace("7", "new", "area")
    expected = scores(model, df)
    monkeypatch.setattr(classifier, "NODES_FROM_ROWS", 0)
    assert "<=>" not in explain_plan(model.score(df))
    assert scores(model, df) == pytest.approx(expected, abs=1e-12)
