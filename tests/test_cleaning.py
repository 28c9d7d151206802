from __future__ import annotations

import math

import pytest

from keepline.operators import cleaning, quality
from keepline.operators.churn import compute_churn_rates
from keepline.session import create_local_dataframe
from tests.support import assert_same_rows, create_df, rows

# (raw tenure, raw total charges, expected tenure, expected total charges, expected tenure group)
CASES = [
    ("0", " ", 0, 0.0, "0-1yr"),
    ("-1", "-5", -1, -5.0, "0-1yr"),
    (" 12 ", " 350.25 ", 12, 350.25, "0-1yr"),
    ("12.7", "", 12, 0.0, "0-1yr"),
    ("-0.9", "\t8\n", 0, 8.0, "0-1yr"),
    ("13", "n/a", 13, 0.0, "1-2yr"),
    ("24", "1e3", 24, 1000.0, "1-2yr"),
    ("25", "1,200.5", 25, 0.0, "2-4yr"),
    ("048", None, 48, 0.0, "2-4yr"),
    ("49", "NaN", 49, math.nan, "4-5yr"),
    ("60", "Infinity", 60, math.inf, "4-5yr"),
    ("61", "10 ", 61, 10.0, "5+yr"),
    ("61", "10\u00a0", 61, 0.0, "5+yr"),
    ("2147483647.9", "+.5", 2147483647, 0.5, "5+yr"),
    ("2147483648", "10", None, 10.0, "5+yr"),
    ("NaN", "10", None, 10.0, "5+yr"),
    ("3 yrs", "10", None, 10.0, "5+yr"),
    (None, "10", None, 10.0, "5+yr"),
]


def test_parses_numeric_columns_and_assigns_tenure_groups(spark):
    raw_df = create_df(
        spark,
        "raw_customers",
        [
            {"supportcalls": n, "tenure": c[0], "totalcharges": c[1]}
            for n, c in enumerate(CASES)
        ],
    )
    cleaned_df = cleaning.clean_customers(raw_df).select(
        "supportcalls", "tenure", "totalcharges", "tenure_group"
    )
    assert_same_rows(
        rows(cleaned_df),
        [dict(zip(cleaned_df.columns, (n, *case[2:]))) for n, case in enumerate(CASES)],
    )


def test_trims_only_spaces_and_nullifies_blanks_in_selected_columns(spark):
    raw_df = create_df(
        spark,
        "raw_customers",
        [{"gender": "  ", "partner": " No\t ", "servicearea": " ", "churn": " yes "}],
    )
    row = cleaning.clean_customers(raw_df).first()
    assert (row.gender, row.partner, row.servicearea, row.churn) == (
        None,
        "No\t",
        "",
        "yes",
    )


def test_cleaning_is_idempotent(spark, odd):
    cleaned_df = cleaning.clean_customers(
        create_df(spark, "raw_customers", odd["raw_customers"])
    )
    assert cleaned_df.count() == len(odd["raw_customers"])
    assert_same_rows(
        rows(cleaning.clean_customers(cleaned_df)), rows(cleaned_df), tolerance=0
    )


def test_unknown_columns_pass_through(spark):
    raw_df = create_df(spark, "raw_customers", [{}]).selectExpr(
        "*", "' x ' AS `odd.name`", "array(' y ') AS tags"
    )
    row = cleaning.clean_customers(raw_df).first()
    assert (row["odd.name"], row.tags) == ("x", [" y "])


def test_band_can_map_missing_values_to_null(spark):
    df = create_local_dataframe(
        spark, [(1.0,), (1.5,), (math.nan,), (None,)], "x double"
    )
    binned_df = cleaning.band(df, "x", "band", [1], ["low", "high"], keep_null=True)
    assert [row.band for row in binned_df.collect()] == ["low", "high", None, None]
    with pytest.raises(ValueError, match="ascending"):
        cleaning.band(df, "x", "band", [2, 1], ["a", "b", "c"])


def test_casts_csv_strings_to_raw_schema_types(spark):
    raw_rows = [
        (" 9.5", "TRUE", "3"),
        ("$9", "yes", "3.5"),
        (None, " false ", "9" * 20),
    ]
    typed_df = cleaning.cast_customer_fields(
        create_local_dataframe(
            spark,
            raw_rows,
            "monthlycharges string, paperless string, supportcalls string",
        )
    )
    assert [tuple(row) for row in typed_df.collect()] == [
        (9.5, True, 3),
        (None, None, None),
        (None, False, None),
    ]


def test_schema_description_and_preview(spark):
    df = spark.range(30).selectExpr("id", "CAST(nullif(id, 3) AS STRING) AS name")
    assert [tuple(row) for row in quality.describe_schema(df).collect()] == [
        (1, "id", "bigint", False),
        (2, "name", "string", True),
    ]
    assert [
        row.name
        for row in quality.preview(df, ["name"], n=2, order_by=["id"]).collect()
    ] == ["0", "1"]
    assert quality.preview(df).count() == 10


def test_churn_rate_ignores_unlabelled_customers(spark):
    customers = create_local_dataframe(
        spark,
        [(None, "Yes"), (None, "No"), (None, "yes"), ("a", None)],
        "plan string, churn string",
    )
    assert {
        tuple(row) for row in compute_churn_rates(customers, ["plan"]).collect()
    } == {(None, 3, 2, 1, 0.5), ("a", 1, 0, 0, None)}
