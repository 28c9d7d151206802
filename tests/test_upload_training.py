"""Training on uploads does not build a dense one-hot array for every row."""

from __future__ import annotations

import pytest

from keepline.models import classifier
from keepline.plans import training
from keepline.sources.lake import read_published, write_processed
from tests.test_binned_boosting import SHORT_CONFIG, customers


@pytest.mark.parametrize("binned_from", [0, 250_000])
def test_training_on_source_columns_matches_training_on_feature_arrays(
    spark, monkeypatch, tmp_path, binned_from
):
    monkeypatch.setattr(classifier, "BINNED_FROM_ROWS", binned_from)
    processed_df = customers(spark, 2_000).selectExpr(
        "'a.csv' path",
        "id line_no",
        "if(label = 1, 'Yes', 'No') churn",
        "age",
        "bill",
        "area",
        "plan",
    )
    conflicting_names = {
        "age": "label",
        "bill": "score",
        "area": "split",
        "plan": "features",
    }
    write_processed(
        processed_df.withColumnsRenamed(conflicting_names), f"{tmp_path}/processed"
    )
    input_dtypes = []
    original_compact = classifier._compact
    monkeypatch.setattr(
        classifier,
        "_compact",
        lambda df, *args: input_dtypes.extend(df.dtypes) or original_compact(df, *args),
    )
    training.train_on_uploads(
        spark, f"{tmp_path}/processed", f"{tmp_path}/out", SHORT_CONFIG
    )
    assert input_dtypes and not any(
        dtype.startswith("array") for _, dtype in input_dtypes
    )

    features = classifier.load_model(spark, f"{tmp_path}/out/model").features
    assert features.sources == list(conflicting_names.values())
    scores_df = read_published(spark, f"{tmp_path}/out/scores")
    assert scores_df.columns == [
        "path",
        "line_no",
        "label",
        "features",
        "split",
        "score",
        "prediction",
    ]
    encoded_model = classifier.train_classifier(
        scores_df.filter("split = 'train'"), features, SHORT_CONFIG
    )
    rescored_df = encoded_model.score_encoded(
        scores_df.withColumnRenamed("score", "stored")
    )
    assert rescored_df.filter("score = stored").count() == 2_000
