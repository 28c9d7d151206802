"""Test the scans and shuffle counts of physical plans, which determine query cost on large tables."""

from __future__ import annotations

import re
from functools import partial

import pytest

from keepline.cli import get_named_queries
from keepline.models.offers import simulate_offers, standard_offers
from keepline.plans import etl, export
from keepline.queries import tables
from keepline.sources.raw_layer import RawLayer
from keepline.sources.uploads import Uploads
from tests.support import day, explain_plan, stored_plans

QUERIES = get_named_queries()


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "columns", "expected_shuffles"),
    [
        ("churn_by_contract", {"contract", "churn"}, 1),
        ("churn_by_tenure", {"tenure", "churn"}, 1),
        (
            "churn_by_segment",
            {"contract", "tenure", "paymentmethod", "servicearea", "churn"},
            2,
        ),
        ("confusion_matrix", {"model", "score", "label"}, 1),
        ("threshold_sweep", {"model", "score", "label"}, 2),
        (
            "monthly_churn_trend",
            {"update_id", "changed_at", "customerid", "contract", "churn"},
            3,
        ),
        ("split_train_test", {"customerid", "churn"}, 0),
    ],
)
def test_report_column_pruning_and_shuffle_count(
    spark, odd_dir, name, columns, expected_shuffles
):
    plan = explain_plan(QUERIES[name](spark, odd_dir), "formatted")
    assert (get_scanned_columns(plan), count_shuffles(plan)) == (
        columns,
        expected_shuffles,
    )


def test_cleaning_and_scoring_never_shuffle(spark, odd_dir):
    scored_df = tables.load_stored_trees(spark, odd_dir).score(
        tables.customers(spark, odd_dir)
    )
    assert count_shuffles(explain_plan(scored_df, "formatted")) == 0


def test_offer_scoring_uses_single_arrow_eval_without_shuffle(spark, odd_dir):
    customers = tables.customers(spark, odd_dir)
    model = tables.load_stored_trees(spark, odd_dir)
    plan = explain_plan(simulate_offers(customers, model, standard_offers()))
    assert (
        plan.count("Exchange"),
        plan.count("ArrowEvalPython"),
        plan.count("log_odds("),
    ) == (0, 1, 4)


def test_filters_are_pushed_down_to_scan(spark, odd_dir):
    assert "In(label, [0,1])" in explain_plan(
        QUERIES["log_loss"](spark, odd_dir), "formatted"
    )
    assert "EqualTo(model,primary)" in explain_plan(
        QUERIES["revenue_at_risk"](spark, odd_dir), "formatted"
    )
    assert "LessThan(landed_at" in explain_plan(
        etl.filter_landed_before(tables.updates(spark, odd_dir), day(9)), "formatted"
    )


def test_filters_do_not_reparse_uploads(spark, odd_dir):
    uploads = Uploads.open(spark, tables.location(odd_dir, "landing_files"))
    for result in (
        uploads.records(),
        uploads.quarantined(),
        uploads.parsed(),
        uploads.detect_schema(),
    ):
        assert not re.search(
            r"Condition : .*(split|regexp_replace)\(", explain_plan(result, "formatted")
        )


def test_top_k_applies_partial_limit_before_shuffle(spark, odd_dir):
    assert re.search(
        r"WindowGroupLimit .* 100, Partial",
        explain_plan(QUERIES["high_risk_customers"](spark, odd_dir)),
    )


def test_export_writes_train_and_test_sets_from_single_scan(spark, odd_dir, tmp_path):
    processed_layer = tables.build_processed_layer(spark, odd_dir)
    with stored_plans() as plans:
        export.export_training_sets(spark, processed_layer, str(tmp_path / "sets"))
    assert [(plan.count("FileScan"), plan.count("Exchange")) for plan in plans] == [
        (1, 0)
    ]


def test_raw_load_scans_upload_content_once(spark, odd_dir, tmp_path):
    with stored_plans() as plans:
        RawLayer(spark, str(tmp_path)).load_new(
            partial(Uploads.open, spark, tables.location(odd_dir, "landing_files"))
        )
    assert len(re.findall(r"FileScan parquet \[[^]]*content#", "".join(plans))) == 1


@pytest.mark.parametrize(
    "name",
    [
        "etl_raw_to_processed",
        "validate_training_channels",
        "scores_with_state_at_scoring",
        "roc_curve",
    ],
)
def test_write_plans_avoid_cross_joins_and_row_wise_python_udfs(spark, odd_dir, name):
    with stored_plans() as plans:
        QUERIES[name](spark, odd_dir)
    assert plans
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", "".join(plans)
    )
