"""Tests that customer history merges scan the updates and stored records a bounded number of times."""

from __future__ import annotations

import pytest

from keepline.operators import ordered
from keepline.operators.timeline import assign_versions
from keepline.plans.customer_history import CustomerHistory
from keepline.session import settings
from keepline.sources import files
from tests.support import (
    assert_same_rows,
    day,
    create_df,
    explain_plan,
    rows,
    stored_plans,
)


def change(
    update_id: int | None,
    changed_day: int,
    landed_day: int | None,
    key: str | None = "A",
) -> dict:
    timestamps = {
        "changed_at": day(changed_day),
        "landed_at": None if landed_day is None else day(landed_day),
    }
    return {
        "update_id": update_id,
        "customerid": key,
        "supportcalls": changed_day,
        **timestamps,
    }


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts each row read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    return (
        df.coalesce(2).rdd.map(lambda row: rows_read.add(1) or row).toDF(df.schema),
        rows_read,
    )


def create_skewed_updates(spark):
    key = "if(id % 2 = 0, 'shared', string(id)) customerid"
    return spark.range(200).selectExpr(
        key, "timestamp_seconds(id) changed_at", "id update_id"
    )


def test_first_merge_scans_updates_once_and_later_merges_twice(spark, tmp_path):
    history = CustomerHistory(spark, str(tmp_path), rebuild_from=1)
    change_log = [change(n, n, n) for n in range(20)]
    history.start(create_df(spark, "raw_customers", [{"customerid": "A"}]))
    for update_count, expected_scans in ((10, 1), (20, 2)):
        updates_df, rows_read = with_read_counter(
            create_df(spark, "customer_updates", change_log[:update_count])
        )
        history.merge(updates_df)
        assert (rows_read.value, history.versions().count()) == (
            expected_scans * update_count,
            1 + update_count,
        )


def test_skewed_records_are_scanned_four_times(spark, tiny_slices):
    records_df, rows_read = with_read_counter(create_skewed_updates(spark))
    assert len(assign_versions(records_df, ["update_id"]).collect()) == 200
    assert rows_read.value == 4 * 200


def test_skewed_key_filter_is_pushed_down_to_scan(spark, tiny_slices, tmp_path):
    create_skewed_updates(spark).write.parquet(str(tmp_path / "records"))
    with stored_plans() as plans:
        assign_versions(spark.read.parquet(str(tmp_path / "records")), ["update_id"])
    assert "PushedFilters: [EqualNullSafe(customerid,shared)]" in plans[-1]


@pytest.mark.parametrize("named_groups", [0, 16])
def test_sliced_versioning_matches_unsliced_with_null_keys_and_duplicates(
    spark, monkeypatch, named_groups
):
    monkeypatch.setattr(ordered, "_MAX_NAMED_GROUPS", named_groups)
    unique_df = spark.range(600, numPartitions=2).selectExpr(
        "CASE id % 4 WHEN 0 THEN 'steady' WHEN 1 THEN 'busy' WHEN 2 THEN string(id % 200) END customerid",
        "timestamp_seconds(nullif(id DIV 8, 0)) changed_at",
        "id update_id",
        "array(0D, -0D, double('NaN'), double('NaN'), NULL, NULL, 1D)[id DIV if(id % 4 = 0, 90, 8) % 7] bill",
    )
    duplicated_df = unique_df.union(unique_df)
    unsliced_rows = rows(assign_versions(duplicated_df, ["bill"]))
    with settings(spark, {ordered.SLICE_ROWS: "7"}):
        sliced_df = assign_versions(duplicated_df, ["bill"])
    assert "_slice" in explain_plan(sliced_df)
    assert_same_rows(rows(sliced_df), unsliced_rows)


def test_merge_deduplicates_only_non_null_update_ids_regardless_of_arrival_time(
    spark, tmp_path
):
    history = CustomerHistory(spark, str(tmp_path), rebuild_from=1)
    history.start(create_df(spark, "raw_customers", []))
    batches = [
        [],
        [
            change(1, 1, 10),
            change(1, 1, 10),
            change(None, 2, 10),
            change(9, 9, 10, key=None),
        ],
        [change(1, 30, 20), change(3, 3, 20), change(None, 4, 21)],
        [change(3, 31, None), change(5, 5, None)],
        [change(5, 32, 40)],
    ]
    states = [
        history.merge(create_df(spark, "customer_updates", batch)) for batch in batches
    ]
    assert [state["version_no"] for state in states] == [1, 2, 3, 4, 4]
    actual_df = (
        history.versions().orderBy("version_no").select("update_id", "supportcalls")
    )
    assert actual_df.collect() == [(1, 1), (None, 2), (3, 3), (None, 4), (5, 5)]


def test_record_count_is_stored_in_commit_and_recomputed_if_missing(spark, tmp_path):
    history = CustomerHistory(spark, str(tmp_path))
    state = history.start(
        create_df(spark, "raw_customers", [{"customerid": key} for key in "AB"])
    )
    assert state.pop("records") == 2
    files.write_json(spark, f"{tmp_path}/{files.COMMITS}/1", state, overwrite=True)
    assert (
        history.merge(create_df(spark, "customer_updates", [change(1, 1, 1)]))[
            "records"
        ]
        == 4
    )
