"""Tests for encoding updates with a saved feature list without shuffling category strings."""

from __future__ import annotations

import math

import pytest

from keepline.functions.measures import churn_label
from keepline.operators.cleaning import clean_customers
from keepline.operators.features import FeatureList
from keepline.plans.scoring import encode_updates
from keepline.schema import CUSTOMER_COLUMNS, KEY, NUMERIC_COLUMNS
from tests.support import create_df, explain_plan

FEATURES = FeatureList(
    NUMERIC_COLUMNS,
    {"contract": ["Annual", "Monthly"], "servicearea": ["", "é"], "gender": []},
)

EDGE_CASE_UPDATES = [
    *[
        {"update_id": 1, "customerid": key, "contract": " Monthly", "churn": "Yes "}
        for key in ("A", "A", None)
    ],
    *[
        {"update_id": 2, "contract": value}
        for value in ("Annual", "Annual ", "Weekly", "Daily", "", None)
    ],
    *[{"update_id": 3, column: ""} for column in ("gender", "partner", "servicearea")],
    *[
        {"update_id": 4, "monthlycharges": value}
        for value in (-0.0, 0.0, math.nan, math.nan, None)
    ],
    *[
        {"update_id": 5, "totalcharges": value}
        for value in ("-0", "-0", "0", "NaN", "-inf", "1e-320", "n/a", None)
    ],
    *[
        {"update_id": None, "churn": value, "servicearea": "é"}
        for value in ("No", "No", "no")
    ],
]


def test_categories_are_shuffled_once_as_indices(spark):
    encoded_df = encode_updates(
        create_df(spark, "customer_updates", EDGE_CASE_UPDATES), FEATURES
    )
    partial_aggregate = encoded_df._jdf.queryExecution().sparkPlan().child()
    assert (
        explain_plan(encoded_df).count("Exchange"),
        partial_aggregate.nodeName(),
    ) == (1, "HashAggregate")
    shuffle_schema = {
        field.name(): field.dataType().simpleString()
        for field in partial_aggregate.schema().fields()
    }
    assert set(shuffle_schema) == {"update_id", "digest", "label", *FEATURES.sources}
    assert {shuffle_schema[column] for column in FEATURES.categories} == {"int"}


@pytest.mark.parametrize("features", [FEATURES, FeatureList([], {"churn": ["No"]})])
@pytest.mark.parametrize(("records", "count"), [(EDGE_CASE_UPDATES, 22), ([], 0)])
def test_updates_are_deduplicated_on_raw_values(spark, features, records, count):
    updates_df = create_df(spark, "customer_updates", records)
    cleaned_df = clean_customers(
        updates_df.select("update_id", *CUSTOMER_COLUMNS).drop(KEY).distinct()
    )
    expected_df = cleaned_df.select(
        "update_id", churn_label(), features.values(), features.unseen()
    )
    actual_df = encode_updates(updates_df, features)
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, expected_df.toDF(*actual_df.columns).collect())
    )
    assert actual_df.count() == count
