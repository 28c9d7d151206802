"""Test metrics against hand-computed values, their definitions and MLlib, and approximations against exact results."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import expr

from keepline.operators import predictions, ranking, targeting
from keepline.queries import reports, scores, tables
from keepline.queries.tables_sql import LABELLED_CUSTOMERS, UPDATES, utc_date_trunc_sql
from keepline.session import create_local_dataframe
from tests.support import data_folder, query_duckdb, pairwise_auc

# (label, score), with a tie between the classes exactly on the threshold.
LABELED_SCORES = [
    (1, 0.9),
    (1, 0.8),
    (1, 0.7),
    (0, 0.6),
    (1, 0.5),
    (0, 0.5),
    (0, 0.4),
    (1, 0.3),
    (0, 0.2),
    (0, 0.1),
    (0, 0.1),
]


def scored(spark, samples):
    return create_local_dataframe(spark, samples, "label int, score double")


@pytest.fixture(params=["given", "odd", "empty"])
def data_dir(request, odd_dir, empty_dir):
    return {"given": data_folder("sf0.01"), "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]


def test_metrics_match_hand_computed_values(spark):
    scores_df = scored(
        spark, [*LABELED_SCORES, (None, 0.9), (1, math.nan), (2, 0.1), (0, 1.1)]
    )
    assert ranking.compute_overall_auc(scores_df) == pytest.approx(0.85)
    assert predictions.log_loss(scores_df).first().log_loss == pytest.approx(
        0.466948, abs=1e-6
    )
    assert [row.n for row in predictions.confusion_matrix(scores_df).collect()] == [
        4,
        2,
        1,
        4,
    ]
    report = {
        row.name: tuple(row)[1:]
        for row in predictions.classification_report(scores_df).collect()
    }
    assert report["Churn"] == pytest.approx((2 / 3, 0.8, 8 / 11, 5))
    assert report["accuracy"] == pytest.approx((None, None, 8 / 11, 11))
    assert report["weighted avg"] == pytest.approx(
        (0.739394, 8 / 11, 8 / 11, 11), abs=1e-6
    )


def test_roc_curve_with_and_without_intermediate_points(spark, tiny_slices):
    full_curve = (
        ranking.roc_curve(scored(spark, LABELED_SCORES), drop_intermediate=False)
        .orderBy("fpr", "tpr")
        .collect()
    )
    reduced_curve = (
        ranking.roc_curve(scored(spark, LABELED_SCORES)).orderBy("fpr", "tpr").collect()
    )
    assert [point.threshold for point in full_curve] == [
        None,
        0.9,
        0.8,
        0.7,
        0.6,
        0.5,
        0.4,
        0.3,
        0.2,
        0.1,
    ]
    assert [point.threshold for point in reduced_curve] == [
        None,
        0.9,
        0.7,
        0.6,
        0.5,
        0.4,
        0.3,
        0.2,
        0.1,
    ]
    for curve in (full_curve, reduced_curve):
        assert sum(
            (b.fpr - a.fpr) * (a.tpr + b.tpr) / 2 for a, b in zip(curve, curve[1:])
        ) == pytest.approx(0.85)


def test_auc_matches_pairwise_definition_and_mllib(spark, tiny_slices):
    rng = random.Random(5)
    samples = [
        (int(rng.random() < score), round(score, rng.choice([1, 9])))
        for score in (rng.random() for _ in range(400))
    ]
    auc = ranking.compute_overall_auc(scored(spark, samples))
    assert auc == pytest.approx(pairwise_auc(samples), abs=1e-12)
    assert auc == pytest.approx(
        BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
            scored(spark, samples)
        )
    )


@pytest.mark.parametrize(
    ("cases", "area"),
    [([], None), ([(1, 0.2), (1, 0.3)], None), ([(0, 0.4), (1, 0.4)], 0.5)],
)
def test_auc_handles_degenerate_inputs(spark, cases, area):
    assert ranking.compute_overall_auc(scored(spark, cases)) == area


def test_log_loss_is_finite_for_confident_wrong_predictions(spark):
    assert predictions.log_loss(
        scored(spark, [(1, 0.0), (0, 1.0)])
    ).first().log_loss == pytest.approx(-math.log(1e-15))


def test_highest_risk_overall_skips_nan(spark):
    customers = create_local_dataframe(
        spark,
        [("b", 0.9), ("a", 0.9), ("c", math.nan), ("d", 0.1)],
        "customerid string, score double",
    )
    assert [
        tuple(row) for row in targeting.select_highest_risk(customers, k=2).collect()
    ] == [("a", 0.9, 1), ("b", 0.9, 2)]


@pytest.mark.parametrize(
    "spread",
    ["rand(1)", "0.5 + rand(1) * 1e-12", "floor(rand(1) * 3) / 4", "pow(rand(1), 40)"],
)
def test_approx_auc_is_within_error_bound_across_score_distributions(spark, spread):
    scores_df = spark.range(120_000, numPartitions=6).selectExpr(
        f"double({spread}) AS score"
    )
    labelled_df = scores_df.withColumn(
        "label", expr("int(rand(2) < 0.2 + 0.5 * int(score > 0.5))")
    )
    assert ranking.approx_roc_auc(labelled_df).first().auc == pytest.approx(
        ranking.compute_overall_auc(labelled_df), abs=0.0015
    )


def test_monthly_approx_auc_is_within_error_bound(spark, data_dir):
    groups = defaultdict(list)
    month_expr = utc_date_trunc_sql("month", "scored_at")
    valid_scores_sql = f"SELECT *, {month_expr} AS month FROM score_log WHERE label IN (0, 1) AND score BETWEEN 0 AND 1"
    for row in query_duckdb(valid_scores_sql, data_dir):
        groups[row["model"], row["month"]].append((row["label"], row["score"]))
    result = scores.approx_roc_auc(spark, data_dir).collect()
    assert len(result) == len(groups)
    for row in result:
        samples = groups[row.model, row.month_start]
        assert (row.positives, row.positives + row.negatives) == (
            sum(label for label, _ in samples),
            len(samples),
        )
        assert row.auc == pytest.approx(pairwise_auc(samples), abs=0.0015)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    groups = defaultdict(list)
    for row in query_duckdb(f"FROM {LABELLED_CUSTOMERS}", data_dir):
        for measure in ("monthlycharges", "totalcharges", "tenure"):
            if row[measure] is not None and math.isfinite(row[measure]):
                groups[row["churn"], measure].append(row[measure])
    result = reports.approx_charge_quantiles(spark, data_dir).collect()
    assert len(result) == 7 * len(groups)
    for row in result:
        values = sorted(groups[row.churn, row.measure])
        min_rank = bisect_left(values, row.quantile_value) + 1
        max_rank = bisect_right(values, row.quantile_value)
        target_rank = row.n * row.pct / 100
        tolerance = 0.001 * row.n + 1
        assert row.n == len(values)
        assert (
            min_rank <= max_rank
            and min_rank <= target_rank + tolerance
            and max_rank >= target_rank - tolerance
        )


def test_distinct_customer_estimates(spark, data_dir):
    updates = query_duckdb(
        f"SELECT *, {utc_date_trunc_sql('month', 'changed_at')} AS month FROM {UPDATES} WHERE customerid <> ''",
        data_dir,
    )
    result = reports.approx_distinct_customers(spark, data_dir).collect()
    assert sorted(row.month_start for row in result) == sorted(
        {row["month"] for row in updates}
    )
    assert (
        sum(row.n_rows for row in result)
        == tables.updates(spark, data_dir).filter("trim(customerid) != ''").count()
    )
    for row in result:
        ytd_updates = [
            u
            for u in updates
            if u["month"].year == row.month_start.year and u["month"] <= row.month_start
        ]
        month_updates = [u for u in ytd_updates if u["month"] == row.month_start]
        churn_updates = [u for u in month_updates if u["churn"] == "Yes"]
        for estimate, subset in (
            (row.customers, month_updates),
            (row.leavers, churn_updates),
            (row.customers_to_date, ytd_updates),
        ):
            assert estimate == pytest.approx(
                len({u["customerid"] for u in subset}), rel=0.05
            )
