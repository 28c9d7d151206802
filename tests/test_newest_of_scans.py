"""Test deduplication to the latest record per customer without sorting full rows twice."""

from __future__ import annotations

from pyspark.sql.functions import col

from keepline.operators import history, skew
from keepline.queries import tables
from tests.support import explain_plan

ORDER = ["at", "number"]


def changes(spark):
    """Build a skewed change log with tied and null timestamps.

    A third of the rows share one hot key and a sixth have a null key.
    """
    return spark.range(240_000, numPartitions=4).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'shared' WHEN id % 6 > 1 THEN string(id % 5000) END AS key",
        "nullif(pmod(hash(id), 3000), 7) AS at",
        "id AS number",
        "string(hash(id, 1)) AS _place0",
    )


def sorts_before_shuffle(plan: str) -> bool:
    return (
        "partial_max_by" in plan
        or "WindowGroupLimit"
        in plan.partition("Exchange hashpartitioning(customerid")[2]
    )


def test_latest_from_scan_matches_aggregation(spark):
    changes_df = changes(spark)
    actual_df = skew.get_latest_from_scan(changes_df, "key", ORDER)
    expected_df = skew.latest(changes_df, ["key"], ORDER)
    assert actual_df.columns == changes_df.columns
    assert sorted(actual_df.collect(), key=str) == sorted(
        expected_df.collect(), key=str
    )


def test_hot_key_rows_are_pruned_before_shuffle(spark):
    changes_df = changes(spark)
    is_hot_key = col("key").isNull() | (col("key") == "shared")
    pruned_df = skew.prune_superseded_rows(changes_df, "key", ORDER)
    assert 2 <= pruned_df.filter(is_hot_key).count() < 20_000
    assert (
        pruned_df.filter(~is_hot_key).count() == changes_df.filter(~is_hot_key).count()
    )


def test_merge_sorts_full_rows_only_after_shuffle(spark, odd_dir):
    merged_df = history.merge_updates(
        tables.customers(spark, odd_dir), tables.updates(spark, odd_dir)
    )
    assert not sorts_before_shuffle(explain_plan(merged_df))


def test_get_latest_records_sorts_only_after_shuffle(spark, odd_dir):
    assert not sorts_before_shuffle(
        explain_plan(history.get_latest_records(tables.updates(spark, odd_dir)))
    )
