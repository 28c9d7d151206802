"""Test the output columns, model quality and determinism of queries that train tree models."""

from __future__ import annotations

import math
from dataclasses import replace

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import col, lit, when

from keepline.cli import get_named_queries
from keepline.models import classifier, selection
from keepline.models.registry import ModelRegistry
from keepline.models.stored_trees import StoredTrees
from keepline.operators.features import FeatureList
from keepline.plans import training
from keepline.plans.backtest import run_backtest
from keepline.queries import lake, modelling, tables
from keepline.queries.modelling_sql import BACKTEST_CASES
from keepline.sources.lake import read_published
from tests.support import (
    assert_same_rows,
    data_folder,
    day,
    query_duckdb,
    create_df,
    pairwise_auc,
    rows,
    write_tables,
)

QUERIES = get_named_queries()
TINY_CONFIG = replace(classifier.EVALUATION, rounds=2)
SCORE_COLUMNS = "customerid label split score prediction"


@pytest.fixture
def few_rounds(monkeypatch):
    """Limit training to ten boosting rounds. Query logic does not depend on the number of trees."""
    monkeypatch.setattr(
        classifier,
        "GBTClassifier",
        lambda **params: GBTClassifier(**{**params, "maxIter": 10}),
    )


def held_out_auc(scored_rows: list[dict], score_col: str = "score") -> float:
    return pairwise_auc(
        [
            (row["label"], row[score_col])
            for row in scored_rows
            if row["split"] == "test"
        ]
    )


@pytest.mark.parametrize(
    ("name", "columns", "holds"),
    [
        (
            "train_and_evaluate",
            f"{SCORE_COLUMNS} test_auc",
            lambda r: r[0]["test_auc"] >= 0.78,
        ),
        (
            "train_from_exported_sets",
            "round_no train_rows validation_rows train_loss validation_loss validation_error",
            lambda r: [
                row["validation_loss"] < 0.5 for row in r if row["round_no"] == 10
            ]
            == [True],
        ),
        (
            "score_with_saved_model",
            "customerid update_id label score prediction",
            lambda r: all(0 <= row["score"] <= 1 for row in r),
        ),
        (
            "cross_validate_classifier",
            "customerid label fold score fold_auc",
            lambda r: sum({row["fold"]: row["fold_auc"] for row in r}.values()) / 5
            >= 0.78,
        ),
        (
            "tune_classifier",
            "max_depth learning_rate fit_rows validation_rows test_rows validation_auc chosen test_auc",
            lambda r: min(row["validation_auc"] for row in r) >= 0.74,
        ),
        (
            "feature_importance",
            "source_column test_rows base_auc auc_drop importance_rank",
            lambda r: len(r) == 13 and max(row["auc_drop"] for row in r) >= 0.02,
        ),
        (
            "retrain_and_promote",
            "customerid label split stored_score new_score promoted",
            lambda r: held_out_auc(r, "new_score") >= 0.78,
        ),
        (
            "files_to_metrics_flow",
            "files processed_rows quarantined_rows labelled_rows churn_rate train_rows test_rows tn fp fn tp test_auc",
            lambda r: r[0]["test_auc"] >= 0.76,
        ),
        (
            "crawl_to_model_flow",
            "feature_no feature n_filled mean_value train_rows test_rows validation_loss test_auc",
            lambda r: r[0]["test_auc"] >= 0.76 and r[0]["validation_loss"] <= 0.52,
        ),
    ],
)
def test_output_columns_and_model_quality(spark, few_rounds, name, columns, holds):
    result = QUERIES[name](spark, data_folder("sf0.01"))
    assert result.columns == columns.split()
    assert holds(rows(result))


def test_extra_upload_columns_become_features(spark, few_rounds):
    data_dir = data_folder("sf0.01")
    result = rows(modelling.train_with_further_columns(spark, data_dir))
    processed = {
        (row["path"], row["line_no"]): row
        for row in rows(lake.etl_from_crawled_table(spark, data_dir))
    }
    assert len(result) == sum(
        row["churn"] in ("Yes", "No") for row in processed.values()
    )
    assert sum(row["split"] == "test" for row in result) == math.ceil(len(result) / 5)
    assert [row["features"][5] for row in result] == [
        processed[r["path"], r["line_no"]]["handsetage"] for r in result
    ]
    assert any(row["features"][5] for row in result)
    assert (
        result[0]["test_auc"] == pytest.approx(held_out_auc(result))
        and result[0]["test_auc"] >= 0.76
    )


def test_backtest_labels_match_duckdb(spark, few_rounds, odd_dir, empty_dir):
    for data_dir in (empty_dir, odd_dir, data_folder("sf0.01")):
        result = modelling.backtest_future_churn(spark, data_dir)
        assert_same_rows(
            rows(result.drop("score", "test_auc")),
            query_duckdb(BACKTEST_CASES, data_dir),
        )
    assert result.first().test_auc >= 0.59


def test_backtest_meets_auc_threshold_with_full_training(spark):
    assert (
        modelling.backtest_future_churn(spark, data_folder("sf0.01")).first().test_auc
        >= 0.59
    )


def test_backtest_scores_ignore_updates_landed_after_second_cutoff(spark):
    data_dir = data_folder("sf0.001")
    customers = tables.customers(spark, data_dir)
    updates = tables.updates(spark, data_dir)
    is_late = col("landed_at") >= lit(day(180))
    modified_updates = updates.withColumns(
        {c: when(is_late, "Yes").otherwise(col(c)) for c in ("churn", "contract")}
    )
    baseline_df, modified_df = (
        run_backtest(customers, df, day(90), day(180), day(270), TINY_CONFIG)
        for df in (updates, modified_updates)
    )
    assert_same_rows(
        rows(baseline_df.drop("label", "test_auc")),
        rows(modified_df.drop("label", "test_auc")),
        tolerance=0,
    )


def test_training_is_independent_of_partitioning(spark):
    customers = tables.customers(spark, data_folder("sf0.1")).where(
        "abs(hash(customerid)) % 10 < 7"
    )

    def fit_and_score(num_partitions: int) -> dict:
        model, split_df = selection.fit_holdout(
            customers.repartition(num_partitions), TINY_CONFIG
        )
        return dict(
            model.score(split_df)
            .select("customerid", "score")
            .toArrow()
            .to_pandas()
            .to_numpy()
        )

    expected = fit_and_score(2)
    assert len(expected) > 50_000 and fit_and_score(7) == pytest.approx(
        expected, abs=1e-12
    )


def test_training_uses_saved_settings_and_respects_row_limit(spark):
    encoded_df = spark.range(3_000).selectExpr(
        "int(id % 2) AS label", "array(double(id)) AS features"
    )
    model = classifier.train_classifier(
        encoded_df,
        FeatureList(["x"], {}),
        replace(TINY_CONFIG, subsample=1.0, max_fit_rows=100),
    )
    assert model.trees.getMinInstancesPerNode() == model.settings.min_leaf_rows == 20
    assert max(tree.numNodes for tree in model.trees.trees) < 15
    assert model.score_encoded(encoded_df).where("score IS NOT NULL").count() == 3_000


def test_empty_training_set_gives_even_odds_in_every_model_format(spark, tmp_path):
    encoded_df = spark.range(3).selectExpr(
        "1 AS label", "array(double(id)) AS features"
    )
    model = classifier.train_classifier(encoded_df.limit(0), FeatureList(["x"], {}))
    classifier.save_model(spark, model, str(tmp_path / "model"))
    assert not (tmp_path / "model/trees").exists()
    scored_df = classifier.load_model(spark, str(tmp_path / "model")).score_encoded(
        encoded_df
    )
    assert scored_df.select("score", "prediction").collect() == [(0.5, 1)] * 3
    assert (
        StoredTrees.load(classifier.build_node_table(spark, model))
        .score(encoded_df)
        .collect()
        == scored_df.collect()
    )
    _, history = classifier.train_with_validation(
        encoded_df.limit(0), encoded_df, model.features, TINY_CONFIG
    )
    assert sorted(history.collect()) == [
        (n, 0, 3, None, pytest.approx(math.log(2)), 0.0) for n in (1, 2)
    ]


@pytest.mark.parametrize("labels", [[], ["Yes"], ["Yes", "No"]])
def test_queries_score_all_customers_with_few_or_no_labels(
    spark, tmp_path, monkeypatch, labels
):
    monkeypatch.setattr(
        classifier,
        "GBTClassifier",
        lambda **params: GBTClassifier(**{**params, "maxIter": 1}),
    )
    churn_values = [*labels, "Pending"]
    data_dir = write_tables(
        tmp_path,
        raw_customers=[
            {"customerid": f"C{n}", "churn": churn}
            for n, churn in enumerate(churn_values)
        ],
        customer_updates=[
            {
                "update_id": 1,
                "changed_at": day(0),
                "landed_at": day(0),
                "customerid": "new",
            }
        ],
        landing_files=[
            {
                "path": "a.csv",
                "landed_at": day(0),
                "content": "\n".join(["churn", *churn_values]),
            }
        ],
        model_nodes=[{"tree_no": 1, "node_no": 1, "node_value": 0.0}],
    )
    for name, score_col, expected_count in [
        ("score_with_saved_model", "score", 1),
        ("train_and_evaluate", "score", len(labels)),
        ("cross_validate_classifier", "score", len(labels)),
        ("retrain_and_promote", "new_score", len(labels)),
    ]:
        assert [
            0 <= row[score_col] <= 1 for row in QUERIES[name](spark, data_dir).collect()
        ] == [True] * expected_count
    metrics = lake.files_to_metrics_flow(spark, data_dir).first()
    assert (
        metrics.tn + metrics.fp + metrics.fn + metrics.tp
        == metrics.test_rows
        == math.ceil(len(labels) / 5)
    )


def test_promoted_model_uses_extra_columns_at_inference(spark, tmp_path):
    customers = spark.range(400).selectExpr(
        "string(id) customerid",
        "id % 9 age",
        "string(id % 4) kit",
        "if(age > 5 OR kit = '1', 'Yes', 'No') churn",
    )
    registry = ModelRegistry(spark, str(tmp_path))
    constant_model_nodes = create_df(
        spark, "model_nodes", [{"tree_no": 1, "node_no": 1, "node_value": 0.0}]
    )
    registry.put_in_service(registry.add(constant_model_nodes))
    assert training.retrain_and_promote(
        customers, registry, replace(TINY_CONFIG, colsample=1.0)
    )["promoted"]
    training_scores = dict(
        read_published(spark, f"{registry.path(2)}/scores")
        .select("customerid", "new_score")
        .collect()
    )
    serving_scores = dict(
        registry.load().score(customers).select("customerid", "score").collect()
    )
    assert (
        serving_scores == pytest.approx(training_scores, abs=1e-9)
        and len(set(training_scores.values())) > 1
    )
