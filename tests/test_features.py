from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array_position, col, concat, format_string, lit

from keepline.functions.columns import index_in_values
from keepline.operators import features, splitting
from keepline.operators.cleaning import clean_customers
from keepline.operators.features import FeatureList
from keepline.plans import export
from keepline.queries import steps
from keepline.session import checkpoint, create_local_dataframe
from keepline.sources.lake import write_processed
from tests.support import create_df, rows


def test_one_hot_encoding_matches_pandas(spark, odd, odd_dir):
    customers_pdf = pd.DataFrame(
        rows(clean_customers(create_df(spark, "raw_customers", odd["raw_customers"])))
    )
    expected_pdf = pd.get_dummies(
        customers_pdf.select_dtypes(object).drop(
            columns=["customerid", "churn", "paperless"]
        )
    )
    encoded_df = steps.one_hot(spark, odd_dir)
    assert encoded_df.columns[:6] == [
        "churn",
        "tenure",
        "monthlycharges",
        "totalcharges",
        "paperless",
        "supportcalls",
    ]
    assert [name.removesuffix("_2") for name in encoded_df.columns[6:]] == list(
        expected_pdf.columns
    )
    assert sorted(tuple(row)[6:] for row in encoded_df.collect()) == sorted(
        map(tuple, expected_pdf.astype(int).to_numpy().tolist())
    )


def test_saved_feature_list_encodes_unseen_null_and_missing_values(spark, tmp_path):
    schema = "x double, flag boolean, plan string, never string"
    fitted = FeatureList.learn(
        create_local_dataframe(
            spark,
            [(1.0, True, "b", None), (None, None, "", None), (2.0, False, "B", None)],
            schema,
        )
    )
    fitted.save(spark, str(tmp_path / "features.json"))
    loaded = FeatureList.load(spark, str(tmp_path / "features.json"))
    assert loaded == fitted
    assert loaded.names == ["x", "flag", "plan_", "plan_B", "plan_b"]

    new_df = create_local_dataframe(
        spark,
        [
            (math.nan, True, "b", None),
            (3.0, None, "new", "new"),
            (0.0, False, None, None),
        ],
        schema,
    )
    assert [
        tuple(row) for row in new_df.select(loaded.values(), loaded.unseen()).collect()
    ] == [
        ([None, 1.0, 0.0, 0.0, 1.0], 0),
        ([3.0, None, 0.0, 0.0, 0.0], 2),
        ([0.0, 0.0, 0.0, 0.0, 0.0], 0),
    ]


def test_feature_list_from_category_table_matches_fitted_list(spark):
    schema = "x double, plan string, never string"
    df = create_local_dataframe(
        spark,
        [(None, plan, None) for plan in ("b", "", "\U0001f4f6", "\uff21")],
        schema,
    )
    assert FeatureList.from_table(
        features.fit_categories(df), ["plan", "never"]
    ) == FeatureList.learn(df)


def test_high_cardinality_column_keeps_all_categories(spark):
    areas_df = spark.range(3000).select(format_string("v%04d", "id").alias("area"))
    one_hot_position = array_position(FeatureList.learn(areas_df).values(), 1.0)
    assert all(
        area == f"v{position - 1:04d}"
        for area, position in areas_df.select("area", one_hot_position).collect()
    )


def test_index_lookup_uses_small_hash_buckets(spark):
    values = [*(f"v{n}" for n in range(20_000)), "", "é", "\U0001f4f6", 'a"\\b']
    text_df = checkpoint(
        create_local_dataframe(
            spark, [(text,) for text in [*values, None, "V1", "other"]], "text string"
        )
    )
    indexed_df = text_df.select(index_in_values(col("text"), values))
    assert [index for (index,) in indexed_df.collect()] == [
        *range(len(values)),
        None,
        None,
        None,
    ]
    assert (
        max(
            Counter(
                zlib.crc32(value.encode()) % len(values) for value in values
            ).values()
        )
        < 12
    )


def test_sparse_features_match_dense_features(spark, odd):
    customers_df = clean_customers(
        create_df(spark, "raw_customers", odd["raw_customers"])
    )
    customers_df = customers_df.withColumns(
        {"a.b": col("gender"), "_place0": lit(None).cast("string")}
    )
    feature_list = FeatureList.learn(customers_df.where("contract != 'Monthly'"))
    dense_df, sparse_df = (
        features.assemble_features(customers_df, feature_list, sparse=is_sparse)
        for is_sparse in (False, True)
    )
    assert sparse_df.columns == dense_df.columns == ["customerid", "churn", "features"]
    densified = [
        [None if math.isnan(x) else x for x in row.features.toArray()]
        for row in sparse_df.collect()
    ]
    assert densified == [row.features for row in dense_df.collect()]


def test_export_round_trips_column_with_20_000_categories(spark, tmp_path):
    customers_df = spark.range(20_000).selectExpr(
        "string(id) customerid",
        "id n",
        "format_string('v%05d', id) area",
        "if(id % 400 = 399, 'Yes', NULL) churn",
    )
    write_processed(customers_df, str(tmp_path / "processed"))
    assert (
        export.export_training_sets(
            spark, str(tmp_path / "processed"), str(tmp_path / "sets")
        )["train_rows"]
        == 40
    )
    for label, (n, *indicators) in export.read_exported_channel(
        spark, str(tmp_path / "sets"), "train"
    ).collect():
        assert (label, len(indicators), sum(indicators), indicators[int(n)]) == (
            1,
            20_000,
            1,
            1,
        )


def test_id_column_exceeding_max_features_is_rejected(spark, monkeypatch):
    monkeypatch.setattr(features, "MAX_FEATURES", 10)
    with pytest.raises(ValueError, match="serial"):
        FeatureList.learn(
            spark.range(11).select(col("id").cast("string").alias("serial"))
        )


def test_dropping_unknown_column_raises(spark):
    with pytest.raises(KeyError, match="idd"):
        features.drop_columns(spark.range(1), ["idd"])


def create_customer_ids_df(spark, count: int):
    return spark.range(count).select(concat(lit("é"), "id").alias("customerid"))


def held_out(df, **options) -> set[str]:
    return {
        row.customerid for row in splitting.split_train_test(df, **options)[1].collect()
    }


def lot(key: str) -> str:
    return hashlib.md5(f"42:{key}".encode()).hexdigest()


@pytest.mark.parametrize("count", [0, 1, 5, 6, 15, 1001])
def test_exact_split_holds_out_lowest_hashes_regardless_of_partitioning(spark, count):
    expected = set(sorted((f"é{n}" for n in range(count)), key=lot)[: -(-count // 5)])
    assert held_out(create_customer_ids_df(spark, count), exact=True) == expected
    assert (
        held_out(create_customer_ids_df(spark, count).repartition(7), exact=True)
        == expected
    )


def test_exact_split_refines_cutoff_over_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(splitting, "_DIGITS_PER_PASS", 1)
    monkeypatch.setattr(splitting, "_ROWS_SORTED_AT_ONCE", 2)
    assert held_out(create_customer_ids_df(spark, 2000), exact=True) == set(
        sorted((f"é{n}" for n in range(2000)), key=lot)[:400]
    )


def test_duplicate_keys_are_assigned_to_same_split(spark):
    duplicates_df = spark.range(20_000).select(lit("same").alias("customerid"))
    assert (
        splitting.assign_split(duplicates_df, exact=True)
        .select("split")
        .distinct()
        .count()
        == 1
    )


def test_stable_split_preserves_assignments_when_rows_are_added(spark):
    small_holdout = held_out(create_customer_ids_df(spark, 500))
    large_holdout = held_out(create_customer_ids_df(spark, 2000))
    assert small_holdout == {f"é{n}" for n in range(500) if lot(f"é{n}") < "33333333"}
    assert small_holdout <= large_holdout


def test_folds_are_balanced(spark):
    fold_sizes = dict(
        splitting.assign_fold(create_customer_ids_df(spark, 5000), 5)
        .groupBy("fold")
        .count()
        .collect()
    )
    assert sorted(fold_sizes) == [1, 2, 3, 4, 5]
    assert all(850 <= size <= 1150 for size in fold_sizes.values())


def test_null_split_key_raises(spark):
    with pytest.raises(PySparkException, match="without a key"):
        splitting.assign_split(
            create_local_dataframe(spark, [(None,)], "customerid string")
        ).collect()
