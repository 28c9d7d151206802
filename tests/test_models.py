"""Test models for holdout accuracy, exact save/load round trips and agreement with reference implementations."""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif

from keepline.models import calibration, classifier, clusters, selection, stored_trees
from keepline.models.registry import ModelRegistry
from keepline.models.stored_trees import StoredTrees
from keepline.operators.features import FeatureList, labelled
from keepline.operators.predictions import log_loss
from keepline.operators.ranking import compute_overall_auc
from keepline.operators.splitting import TEST, side
from keepline.plans import export, scoring, training
from keepline.queries import modelling, scores, tables
from keepline.queries.tables_sql import CUSTOMERS, LABELLED_CUSTOMERS, LATEST_UPDATES
from keepline.session import create_local_dataframe
from keepline.sources import files
from keepline.sources.lake import read_processed, read_published
from tests.support import (
    data_folder,
    query_duckdb,
    create_df,
    pairwise_auc,
    stopped_before_publishing,
)

SHORT_CONFIG = replace(classifier.EVALUATION, rounds=8)
TINY_CONFIG = replace(classifier.EVALUATION, rounds=2)


@pytest.fixture(scope="module")
def layer(spark):
    return tables.build_processed_layer(spark, data_folder("sf0.01"))


@pytest.fixture(scope="module")
def evaluated(spark, layer, tmp_path_factory):
    """Run the evaluation job once with its full default settings and return the output directory and metrics."""
    output_dir = str(tmp_path_factory.mktemp("evaluated") / "run")
    return output_dir, training.train_and_evaluate(spark, layer, output_dir)


@pytest.fixture(params=["given", "odd", "empty"])
def data_dir(request, odd_dir, empty_dir):
    return {"given": data_folder("sf0.01"), "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]


def fit_reference_logistic_regression(
    x: np.ndarray, y: np.ndarray, l2_penalty: np.ndarray
) -> np.ndarray:
    """Return the weights that minimise summed cross-entropy plus l2_penalty * w**2 / 2, using Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            (x.T * p * (1 - p)) @ x + np.diag(l2_penalty),
            x.T @ (p - y) + l2_penalty * weights,
        )
    return weights


def test_classifier_meets_holdout_auc_threshold(spark, evaluated):
    output_dir, metrics = evaluated
    scored_rows = read_published(spark, f"{output_dir}/scores").collect()
    test_samples = [
        (row.label, row.score) for row in scored_rows if row.split == "test"
    ]
    assert (
        len(test_samples)
        == math.ceil(len(scored_rows) / 5)
        == sum(metrics[cell] for cell in ("tn", "fp", "fn", "tp"))
    )
    assert all(
        0 <= row.score <= 1 and row.prediction == (row.score >= 0.5)
        for row in scored_rows
    )
    assert metrics["test_auc"] == pytest.approx(pairwise_auc(test_samples))
    assert metrics["test_auc"] >= 0.78
    assert read_published(spark, f"{output_dir}/confusion_matrix").count() == 4
    assert read_published(spark, f"{output_dir}/classification_report").count() == 5
    assert read_published(spark, f"{output_dir}/roc_curve").agg(
        F.max("fpr"), F.max("tpr")
    ).first() == (1.0, 1.0)


def test_loaded_model_and_node_table_reproduce_original_scores(
    spark, evaluated, layer, odd_dir
):
    output_dir, _ = evaluated
    model = classifier.load_model(spark, f"{output_dir}/model")
    assert (model.settings, model.trees.getNumTrees) == (classifier.EVALUATION, 100)
    reloaded_scores = dict(
        model.score(labelled(read_processed(spark, layer)))
        .select("customerid", "score")
        .collect()
    )
    assert reloaded_scores == dict(
        read_published(spark, f"{output_dir}/scores")
        .select("customerid", "score")
        .collect()
    )

    customers = read_processed(spark, layer).unionByName(
        tables.customers(spark, odd_dir)
    )
    comparison_df = model.score(customers).select(
        "score",
        StoredTrees.load(classifier.build_node_table(spark, model)).probability(),
    )
    assert all(
        direct == pytest.approx(stored, abs=1e-9)
        for direct, stored in comparison_df.collect()
    )


def test_permutation_importance_identifies_predictive_columns(spark, evaluated, layer):
    output_dir, metrics = evaluated
    test_df = side(selection.split_labelled(read_processed(spark, layer)), TEST)
    importances = selection.permutation_importance(
        classifier.load_model(spark, f"{output_dir}/model"), test_df
    ).collect()
    auc_drops = {row.source_column: row.auc_drop for row in importances}
    assert [
        row.importance_rank
        for row in sorted(importances, key=lambda row: -row.auc_drop)
    ] == list(range(1, 14))
    assert importances[0].base_auc == pytest.approx(metrics["test_auc"])
    assert (
        min(auc_drops["contract"], auc_drops["supportcalls"]) >= 0.02
        and abs(auc_drops["gender"]) <= 0.01
    )


def test_permutation_uses_each_row_exactly_once(spark, monkeypatch):
    monkeypatch.setattr(selection, "_ROWS_PER_SHUFFLE_GROUP", 50)
    df = spark.range(500).select(
        col("id").cast("string").alias("customerid"), nullif("id", lit(7)).alias("x")
    )
    pairs = (
        selection.with_permuted_columns(df, ["x"], 500, seed=1)
        .select("x", "donor.x")
        .collect()
    )
    assert {permuted for _, permuted in pairs} == {original for original, _ in pairs}
    assert all(original != permuted for original, permuted in pairs)


def test_scores_latest_records_using_only_saved_model_files(spark, layer, tmp_path):
    input_dir = data_folder("sf0.01")
    training.train_production_model(spark, layer, str(tmp_path / "model"), SHORT_CONFIG)
    scored_df = scoring.score_latest_records(
        tables.updates(spark, input_dir),
        str(tmp_path / "model"),
        str(tmp_path / "scores"),
    )
    latest_update_ids = {
        row["customerid"]: row["update_id"]
        for row in query_duckdb(f"FROM {LATEST_UPDATES}", input_dir)
    }
    assert (
        dict(scored_df.select("customerid", "update_id").collect()) == latest_update_ids
    )
    assert scored_df.filter("score IS NULL").isEmpty()
    assert compute_overall_auc(scored_df) >= 0.77


def test_splits_learn_default_direction_for_missing_values(spark):
    # Missing values share the label of high values in the first iteration and of low values in the second.
    for missing_label in (1, 0):
        rows = [(0, [1.0]), (1, [9.0]), (missing_label, [None]), (1, [math.inf])] * 30
        encoded_df = create_local_dataframe(
            spark, rows, "label int, features array<double>"
        )
        model = classifier.train_classifier(
            encoded_df,
            FeatureList(["x"], {}),
            replace(TINY_CONFIG, max_depth=1, colsample=1.0),
        )
        assert model.score_encoded(encoded_df).filter("prediction != label").isEmpty()


@pytest.mark.parametrize("labels", [[], ["Yes"], ["No", "No", "No"]])
def test_scores_are_valid_with_tiny_or_empty_training_set(spark, labels):
    customers = create_local_dataframe(
        spark,
        [(str(n), churn, None) for n, churn in enumerate(labels)],
        "customerid string, churn string, x double",
    )
    model, split_df = selection.fit_holdout(customers, TINY_CONFIG)
    assert [0 <= row.score <= 1 for row in model.score(split_df).collect()] == [
        True
    ] * len(labels)


def test_training_from_files_reports_correct_losses(spark, tmp_path):
    lines_by_channel = defaultdict(list)
    for row in query_duckdb("FROM channel_lines", data_folder("sf0.01")):
        lines_by_channel[row["channel"]].append(row["line"] or "")
    for channel, lines in lines_by_channel.items():
        (tmp_path / channel).mkdir()
        (tmp_path / channel / "part.csv").write_text("\n".join(lines) + "\n")
    dirs = [str(tmp_path / name) for name in ("train", "validation", "out")]
    history = sorted(
        training.train_from_channels(
            spark, *dirs, settings=replace(classifier.FROM_CHANNELS, rounds=6)
        ).collect()
    )
    last_round = history[-1]
    assert [row.round_no for row in history] == [1, 2, 3, 4, 5, 6]
    assert last_round.train_loss < history[0].train_loss
    rejected_count = read_published(spark, f"{dirs[2]}/rejected").count()
    assert last_round.train_rows + last_round.validation_rows + rejected_count == sum(
        map(len, lines_by_channel.values())
    )

    validation_df = training.validate_lines(
        training.read_channel_lines(spark, dirs[1], "validation")
    ).filter("status = 'ok'")
    scored_rows = (
        classifier.load_model(spark, f"{dirs[2]}/model")
        .score_encoded(validation_df)
        .collect()
    )
    churn_rate = np.mean([row.label for row in scored_rows])
    assert last_round.validation_loss == pytest.approx(
        -np.mean([math.log(r.score if r.label else 1 - r.score) for r in scored_rows])
    )
    assert last_round.validation_error == pytest.approx(
        np.mean([row.prediction != row.label for row in scored_rows])
    )
    assert last_round.validation_loss <= -0.9 * (
        churn_rate * math.log(churn_rate) + (1 - churn_rate) * math.log(1 - churn_rate)
    )


@pytest.mark.parametrize("data_dir", ["given", "odd"], indirect=True)
def test_model_trained_on_exported_files_scores_processed_customers(
    spark, data_dir, tmp_path
):
    layer = tables.build_processed_layer(spark, data_dir)
    export_dir = str(tmp_path / "sets")
    output_dir = str(tmp_path / "out")
    export_stats = export.export_training_sets(spark, layer, export_dir)
    # Inject a malformed line with missing indicator values.
    features = export.read_exported_features(spark, export_dir)
    Path(files.resolve_path(spark, f"{export_dir}/train/corrupted.csv")).write_text(
        "1" + "," * len(features.names) + "\n"
    )
    config = replace(classifier.FROM_CHANNELS, rounds=3)
    last_round = max(
        training.train_from_channels(
            spark,
            f"{export_dir}/train",
            f"{export_dir}/test",
            output_dir,
            features,
            config,
        ).collect()
    )
    rejected_count = read_published(spark, f"{output_dir}/rejected").count()
    assert (last_round.train_rows, last_round.validation_rows, rejected_count) == (
        export_stats["train_rows"],
        export_stats["test_rows"],
        1,
    )

    test_df = side(selection.split_labelled(read_processed(spark, layer)), TEST)
    loss = log_loss(
        classifier.load_model(spark, f"{output_dir}/model").score(test_df)
    ).first()
    assert (loss.n, loss.log_loss) == (
        last_round.validation_rows,
        pytest.approx(last_round.validation_loss),
    )


def test_cross_validation_has_no_leakage_between_folds(spark):
    # Labels are noise, so the customer ID only predicts the label for rows the model was trained on.
    noise_df = spark.range(600).selectExpr(
        "string(id) AS customerid", "if(hash(id) > 0, 'Yes', 'No') AS churn", "id AS x"
    )
    scored_rows = selection.cross_validate(
        noise_df, settings=replace(SHORT_CONFIG, max_depth=8, min_leaf_rows=1)
    ).collect()
    assert len({row.customerid for row in scored_rows}) == len(scored_rows) == 600
    for fold in range(1, 6):
        fold_rows = [row for row in scored_rows if row.fold == fold]
        assert fold_rows[0].fold_auc == pytest.approx(
            pairwise_auc([(row.label, row.score) for row in fold_rows])
        )
    assert pairwise_auc([(row.label, row.score) for row in scored_rows]) < 0.58


def test_tuning_selects_by_validation_auc_and_tests_only_best_model(spark, layer):
    best_model, report = selection.tune(
        read_processed(spark, layer), settings=replace(SHORT_CONFIG, rounds=4)
    )
    trials = report.collect()
    best_trial = min(
        trials, key=lambda row: (-row.validation_auc, row.max_depth, row.learning_rate)
    )
    total_rows = best_trial.fit_rows + best_trial.validation_rows + best_trial.test_rows
    assert total_rows == labelled(read_processed(spark, layer)).count()
    assert (best_trial.test_rows, best_trial.validation_rows) == (
        math.ceil(total_rows / 5),
        math.ceil((total_rows - best_trial.test_rows) / 5),
    )
    assert (
        [row for row in trials if row.chosen]
        == [row for row in trials if row.test_auc is not None]
        == [best_trial]
    )
    assert (best_model.settings.max_depth, best_model.settings.learning_rate) == (
        best_trial.max_depth,
        best_trial.learning_rate,
    )
    assert best_trial.test_auc >= 0.76


def test_promotion_requires_better_model_and_completed_run(spark, layer, tmp_path):
    customers = read_processed(spark, layer)
    registry = ModelRegistry(spark, str(tmp_path))
    registry.put_in_service(
        registry.add(
            create_df(
                spark, "model_nodes", [{"tree_no": 1, "node_no": 1, "node_value": -1.0}]
            )
        )
    )
    with stopped_before_publishing("versions/v2"):
        training.retrain_and_promote(customers, registry, TINY_CONFIG)
    assert registry.in_service() == 1

    better_run = training.retrain_and_promote(customers, registry, SHORT_CONFIG)
    assert (
        better_run["stored_auc"],
        better_run["promoted"],
        registry.in_service(),
    ) == (0.5, True, 2)
    worse_run = training.retrain_and_promote(
        customers, registry, replace(TINY_CONFIG, max_depth=1)
    )
    assert (worse_run["version"], worse_run["promoted"], registry.in_service()) == (
        3,
        False,
        2,
    )
    assert worse_run["stored_auc"] == pytest.approx(better_run["new_auc"])


def test_split_with_null_threshold_routes_only_missing_values_left(spark):
    split_node = {
        "tree_no": 1,
        "node_no": 1,
        "feature": "monthlycharges",
        "missing_left": True,
        "node_value": 0.0,
    }
    leaves = [
        {"tree_no": 1, "node_no": 2, "node_value": -1.0},
        {"tree_no": 1, "node_no": 3, "node_value": 1.0},
    ]
    customers = create_local_dataframe(
        spark, [(None,), (math.nan,), (-math.inf,), (0.0,)], "monthlycharges double"
    )
    scored_df = StoredTrees.load(
        create_df(spark, "model_nodes", [split_node, *leaves])
    ).score(customers)
    assert [row.prediction for row in scored_df.collect()] == [0, 0, 1, 1]


def test_rejects_invalid_node_tables(spark, odd, monkeypatch):
    childless_split = {
        "tree_no": 1,
        "node_no": 1,
        "feature": "tenure",
        "threshold": 1.0,
        "missing_left": True,
        "node_value": 0.0,
    }
    with pytest.raises(ValueError, match="lacks a child"):
        StoredTrees.load(create_df(spark, "model_nodes", [childless_split]))
    with pytest.raises(ValueError, match="only once"):
        StoredTrees.load(create_df(spark, "model_nodes", odd["model_nodes"] * 2))
    monkeypatch.setattr(stored_trees, "MAX_NODES", 5)
    with pytest.raises(ValueError, match="at most 5 nodes"):
        StoredTrees.load(create_df(spark, "model_nodes", odd["model_nodes"]))


def test_odds_ratios_match_reference_solution(spark, data_dir):
    customers = query_duckdb(f"FROM {LABELLED_CUSTOMERS}", data_dir)
    result = {
        row.term: row for row in modelling.logistic_baseline(spark, data_dir).collect()
    }
    columns = ("contract", "tenure_group", "paymentmethod", "internetplan")
    terms = sorted(
        {
            (name, row[name])
            for row in customers
            for name in columns
            if row[name] is not None
        }
    )
    assert len(result) == (len(terms) + 1 if customers else 0)
    if customers:
        x = np.array(
            [[1.0, *(row[name] == value for name, value in terms)] for row in customers]
        )
        weights = fit_reference_logistic_regression(
            x,
            np.array([row["label"] for row in customers]),
            np.array([0] + [0.01 * len(x)] * len(terms)),
        )
        for term, customer_count, weight in zip(
            ["intercept", *("_".join(term) for term in terms)], x.sum(axis=0), weights
        ):
            assert (result[term].customers, result[term].odds_ratio) == (
                customer_count,
                pytest.approx(math.exp(weight), rel=1e-6),
            )


def test_recalibration_matches_reference_solution(spark, data_dir):
    samples_by_model = defaultdict(list)
    for row in query_duckdb(
        "FROM score_log WHERE label IN (0, 1) AND score BETWEEN 0 AND 1", data_dir
    ):
        samples_by_model[row["model"]].append((row["label"], row["score"]))
    result = scores.recalibrate_scores(spark, data_dir).collect()
    assert sorted(row.model for row in result) == sorted(samples_by_model)
    for row in result:
        y, p = np.array(samples_by_model[row.model]).T
        logits = np.log(p.clip(1e-6, 1 - 1e-6) / (1 - p.clip(1e-6, 1 - 1e-6)))
        slope, intercept = fit_reference_logistic_regression(
            np.column_stack([logits, np.ones(len(logits))]), y, np.ones(2)
        )
        loss_before, loss_after = (
            np.mean(np.logaddexp(0, z) - y * z)
            for z in (logits, slope * logits + intercept)
        )
        assert tuple(row)[1:] == pytest.approx(
            (len(y), slope, math.exp(intercept), loss_before, loss_after),
            rel=1e-7,
            abs=1e-9,
        )


def test_mean_calibrated_score_matches_churn_rate(spark):
    score_log = tables.score_log(spark, data_folder("sf0.01"))
    calibrated_df = calibration.apply_calibration(
        score_log, calibration.fit_calibration(score_log)
    )
    valid_df = calibrated_df.filter("label IN (0, 1) AND calibrated >= 0")
    for _, mean_score, churn_rate in (
        valid_df.groupBy("model").avg("calibrated", "label").collect()
    ):
        assert mean_score == pytest.approx(churn_rate, abs=1e-3)


def test_clusters_have_low_inertia_and_correct_churn_rates(spark, data_dir):
    customers = query_duckdb(f"FROM {CUSTOMERS}", data_dir)
    result = {
        row.customerid: row
        for row in modelling.cluster_customers(spark, data_dir).collect()
    }
    points = [
        c
        for c in customers
        if all(
            c[m] is not None and math.isfinite(c[m]) for m in clusters.CLUSTER_MEASURES
        )
    ]
    assert len(result) == len(customers)
    assert {key for key, row in result.items() if row.clustered} == {
        point["customerid"] for point in points
    }
    assert all(
        row.cluster_churn_rate is None for row in result.values() if not row.clustered
    )
    if points:
        x = np.array(
            [[point[name] for name in clusters.CLUSTER_MEASURES] for point in points]
        )
        x = (x - x.mean(axis=0)) / x.std(axis=0)
        assignments = np.array(
            [result[point["customerid"]].cluster_no - 1 for point in points]
        )
        assert set(assignments) == set(range(5))
        distances = (
            (
                x[:, None]
                - np.array([x[assignments == k].mean(axis=0) for k in range(5)])
            )
            ** 2
        ).sum(axis=2)
        assert np.mean(distances.argmin(axis=1) == assignments) >= 0.98
        assert distances[np.arange(len(x)), assignments].sum() <= (x**2).sum() / 2
        for k in range(5):
            members = [
                point for point, cluster in zip(points, assignments) if cluster == k
            ]
            churned = [
                member["churn"] == "Yes"
                for member in members
                if member["churn"] in ("Yes", "No")
            ]
            assert result[members[0]["customerid"]].cluster_churn_rate == pytest.approx(
                np.mean(churned) if churned else None
            )


@pytest.mark.parametrize(
    ("values", "expected"),
    [([3.0] * 4, 1), ([1.0, 1.0, 2.0, 9.0], 3), ([0.0] * 900 + [1, 2, 3, 4, 1e9], 5)],
)
def test_fits_five_clusters_unless_fewer_distinct_points(spark, values, expected):
    points = create_local_dataframe(
        spark, [(float(value), 7.0) for value in values], "x double, constant double"
    )
    segments = clusters.fit_segments(points, measures=["x", "constant"])
    assert (
        points.select(segments.nearest()["cluster_no"]).distinct().count() == expected
    )
