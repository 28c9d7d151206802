"""Compare the operators for skewed keys and large groups against plain Python reference results."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import asc, col, expr, lit, spark_partition_id

from keepline.operators import ordered, skew
from keepline.session import settings, create_local_dataframe


def generate_skewed_rows(count: int = 600) -> list[tuple]:
    rng = random.Random(3)
    keys = ["hot"] * 10 + [None] * 4 + [f"k{n}" for n in range(16)]
    return [
        (
            rng.choice(keys),
            position,
            rng.randint(0, 9),
            rng.choice([None, rng.random()]),
        )
        for position in rng.sample(range(count), count)
    ]


def table(spark, records):
    return create_local_dataframe(
        spark, records, "key string, place int, amount bigint, peak double"
    ).repartition(5)


@pytest.mark.parametrize("slice_rows", ["1", "40", "1000000"])
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_are_independent_of_slice_size(spark, slice_rows, keys):
    records = generate_skewed_rows()
    groups = defaultdict(list)
    for record in sorted(records, key=lambda record: record[1]):
        groups[record[0] if keys else None].append(record)
    expected = {
        position: (
            sum(preceding[2] for preceding in group[:index]),
            sum(row[2] for row in group),
            max(
                (
                    preceding[3]
                    for preceding in group[:index]
                    if preceding[3] is not None
                ),
                default=None,
            ),
        )
        for group in groups.values()
        for index, (_, position, _, _) in enumerate(group)
    }
    with settings(spark, {ordered.SLICE_ROWS: slice_rows}):
        result = ordered.add_running_aggregates(
            table(spark, records), keys, ["place"], sums=["amount"], maxima=["peak"]
        ).collect()
    assert len(result) == len(records)
    assert {
        row.place: (row.amount_before, row.amount_total, row.peak_before)
        for row in result
    } == expected


def test_hot_key_with_narrow_value_range_is_spread_across_partitions(spark):
    skewed_df = spark.range(40_000).select(
        lit("hot").alias("key"), (0.5 + col("id") * 1e-15).alias("score"), "id"
    )
    with settings(
        spark,
        {
            ordered.SLICE_ROWS: "500",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        summed_df = ordered.add_running_aggregates(
            skewed_df, ["key"], ["score"], sums=["id"]
        )
        result_df = summed_df.select(spark_partition_id(), "id_before")
        assert (
            max(
                Counter(
                    partition_id for partition_id, _ in result_df.collect()
                ).values()
            )
            < 40_000 / 3
        )


@pytest.mark.parametrize(
    "order",
    [
        "timestamp_micros((id - 100) * 9000000000000001)",
        "CASE id WHEN 0 THEN double('-inf') WHEN 199 THEN double('nan') ELSE id * 1e-320 END",
        "concat('\"', chr(92), chr(0), lpad(string(id), 3, '0'))",
    ],
)
def test_slice_boundaries_support_edge_case_values(spark, order):
    df = spark.range(200).select("id", expr(order).alias("place"), lit(1).alias("rows"))
    with settings(
        spark, {ordered.SLICE_ROWS: "1", "spark.sql.session.timeZone": "Asia/Kolkata"}
    ):
        summed_df = ordered.add_running_aggregates(df, [], ["place"], sums=["rows"])
        assert sorted(summed_df.select("id", "rows_before").collect()) == [
            (n, n) for n in range(200)
        ]


def test_latest_returns_full_row_per_key(spark):
    records = generate_skewed_rows()
    expected = {
        record[0]: record
        for record in sorted(records, key=lambda record: (record[2], record[1]))
    }
    latest_df = skew.latest(table(spark, records), ["key"], ["amount", "place"])
    assert {row.key: tuple(row) for row in latest_df.collect()} == expected


@pytest.mark.parametrize("threshold", ["1000", "1"])
def test_top_k_with_and_without_salting(spark, threshold):
    records = generate_skewed_rows()
    expected = {
        (key, rank, position)
        for key in {record[0] for record in records}
        for rank, position in enumerate(
            sorted(record[1] for record in records if record[0] == key)[:3], start=1
        )
    }
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}):
        ranked_df = skew.top_k(
            table(spark, records), ["key"], [asc("place")], 3, "rank"
        )
        assert {
            (row.key, row["rank"], row.place) for row in ranked_df.collect()
        } == expected


def test_salted_join_matches_unsalted_join(spark):
    fact_df = table(spark, generate_skewed_rows() * 2)
    dim_df = create_local_dataframe(
        spark,
        [("hot", 1), ("k1", 2), ("unused", 3), (None, 4)],
        "key string, value int",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        salted_df = skew.join_hot_keys_salted(fact_df, dim_df, "key")
        assert Counter(salted_df.collect()) == Counter(
            fact_df.join(dim_df, "key").collect()
        )
