from __future__ import annotations

import math

import pytest

from keepline.operators import skew
from keepline.operators.timeline import as_of, assign_versions
from keepline.plans.customer_history import CustomerHistory
from keepline.queries import lake_sql, tables
from keepline.sources import files
from tests.support import (
    assert_same_rows,
    day,
    query_duckdb,
    get_file_mtimes,
    create_df,
    explain_plan,
    rows,
    stopped_before_publishing,
)


def updates(spark, *changes: tuple):
    records = [
        {
            "update_id": update_id,
            "customerid": " A",
            "changed_at": day(changed_day),
            "landed_at": day(99),
            "monthlycharges": charges,
        }
        for update_id, changed_day, charges in changes
    ]
    return create_df(spark, "customer_updates", records)


def test_late_update_is_merged_in_event_order_and_can_turn_no_op_into_version(
    spark, tmp_path
):
    history = CustomerHistory(spark, str(tmp_path))
    extract_df = create_df(
        spark,
        "raw_customers",
        [{"customerid": key, "monthlycharges": 0.0} for key in "AB"],
    )

    def collect_versions() -> list[tuple]:
        versions_df = (
            history.versions().filter("customerid = 'A'").orderBy("version_no")
        )
        return [
            (row["update_id"], row["valid_from"], row["valid_to"])
            for row in rows(versions_df)
        ]

    history.start(extract_df)
    history.merge(updates(spark, (1, 10, -0.0), (2, 20, math.nan), (3, 30, math.nan)))
    assert collect_versions() == [(None, None, day(20)), (2, day(20), None)]

    late_updates_df = updates(spark, (4, 5, 7.0), (5, 20, 0.0), (0, 30, 9.0))
    with stopped_before_publishing(tmp_path.name):
        history.merge(late_updates_df)
    state = history.merge(late_updates_df)
    assert collect_versions() == [
        (None, None, day(5)),
        (4, day(5), day(10)),
        (1, day(10), day(30)),
        (3, day(30), None),
    ]
    rewritten_df = spark.read.parquet(
        f"{tmp_path}/{files.VERSIONS}/{state['data'][-1]}/records"
    )
    assert {row.customerid for row in rewritten_df.collect()} == {"A"}
    for as_of_day, charges in ((4, 0.0), (5, 7.0), (10, 0.0)):
        snapshot_df = as_of(history.versions(), day(as_of_day)).select(
            "customerid", "monthlycharges"
        )
        assert sorted(snapshot_df.collect()) == [("A", charges), ("B", 0.0)]

    mtimes_before = get_file_mtimes(tmp_path)
    history.start(extract_df)
    history.merge(late_updates_df)
    assert get_file_mtimes(tmp_path) == mtimes_before
    with pytest.raises(FileExistsError):
        history.start(extract_df.limit(1))


def test_history_is_independent_of_batching_with_salted_joins_and_compaction(
    spark, odd, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    history = CustomerHistory(spark, str(tmp_path), compact_every=2)
    history.start(tables.raw_customers(spark, odd_dir))
    batches = [
        create_df(spark, "customer_updates", odd["customer_updates"][start::3])
        for start in (2, 0, 1)
    ]
    assert [len(history.merge(batch)["data"]) for batch in batches] == [2, 1, 2]
    assert_same_rows(
        rows(history.versions()), query_duckdb(lake_sql.BUILD_CUSTOMER_HISTORY, odd_dir)
    )


def test_unskewed_histories_are_shuffled_and_sorted_once(spark):
    records_df = spark.range(60).selectExpr(
        "string(id % 10) customerid",
        "timestamp_seconds(id) changed_at",
        "id update_id",
        "id DIV 20 bill",
    )
    versioned_df = assign_versions(records_df, ["bill"])
    plan = explain_plan(versioned_df)
    assert (
        plan.count("Exchange"),
        plan.count("Sort ["),
        plan.count("ExistingRDD"),
    ) == (1, 1, 0)
    actual_df = (
        versioned_df.filter("customerid = '3'")
        .orderBy("update_id")
        .selectExpr("version_no", "unix_seconds(valid_to)")
    )
    assert actual_df.collect() == [
        (1, 23),
        (None, None),
        (2, 43),
        (None, None),
        (3, None),
        (None, None),
    ]


def test_large_merge_rebuilds_equivalent_history_in_one_part(
    spark, odd, odd_dir, tiny_slices, tmp_path
):
    incremental_history = CustomerHistory(spark, str(tmp_path))
    rebuilt_history = CustomerHistory(spark, str(tmp_path), rebuild_from=1)
    incremental_history.start(tables.raw_customers(spark, odd_dir))
    incremental_history.merge(
        create_df(spark, "customer_updates", odd["customer_updates"][::3])
    )
    state = rebuilt_history.merge(tables.updates(spark, odd_dir))
    assert (len(state["data"]), state["owners"]) == (1, 0)
    assert (
        rebuilt_history.merge(tables.updates(spark, odd_dir))["version_no"]
        == state["version_no"]
    )
    assert_same_rows(
        rows(rebuilt_history.versions()),
        query_duckdb(lake_sql.BUILD_CUSTOMER_HISTORY, odd_dir),
    )
