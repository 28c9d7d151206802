from __future__ import annotations

import random
from collections import Counter

from pyspark.sql.functions import lit, xxhash64

from keepline.llm import queries, sharding
from tests.llm.support import documents, uses_python_udf
from tests.support import data_folder


def reference_shards(rows: list, max_bytes: int, prefix: str = "") -> dict[int, str]:
    if sum(len(row.text) for row in rows) <= max_bytes or len(rows) == 1:
        return {row.doc_id: f"b{prefix}" for row in rows}
    buckets = {
        bit: [row for row in rows if f"{row.hash % 2**64:064b}"[len(prefix)] == bit]
        for bit in "01"
    }
    return reference_shards(buckets["0"], max_bytes, prefix + "0") | reference_shards(
        buckets["1"], max_bytes, prefix + "1"
    )


def test_splitting_oversized_buckets_matches_recursive_reference(spark):
    rng = random.Random(6)
    docs = documents(
        spark, ["x" * rng.choice([0, 5, 5, 5, 40, 90, 90, 2_500]) for _ in range(600)]
    )
    sharded_df = sharding.assign_shards(docs, max_bytes=2_000)
    assert not uses_python_udf(sharded_df)
    expected = reference_shards(
        docs.withColumn("hash", xxhash64("doc_id")).collect(), 2_000
    )
    assert {row.doc_id: row.shard for row in sharded_df.collect()} == expected
    assert len({len(shard) for shard in expected.values()}) > 3


def test_skewed_keys_are_split_into_shards_within_size_limit(spark, tmp_path):
    ids = [*range(100), *[7] * 100, *[None] * 100]
    docs = documents(spark, [None, "", *["é" * 10] * 298], ids).withColumn(
        "shard", lit(1)
    )
    sharding.write_shards(
        sharding.assign_shards(docs, max_bytes=400), str(tmp_path / "shards")
    )
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter(row.doc_id for row in rows) == Counter(ids)
    for shard, count in Counter(row.shard for row in rows).items():
        shard_rows = [row for row in rows if row.shard == shard]
        size = sum(len((row.text or "").encode()) for row in shard_rows)
        assert size <= 400 and {
            (row.shard_bytes, row.shard_rows) for row in shard_rows
        } == {(size, count)}
        assert (
            len(list((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))) == 1
        )


def test_empty_input(spark):
    assert sharding.assign_shards(documents(spark, [])).count() == 0


def test_shard_documents_round_trips_all_documents(spark):
    rows = queries.shard_documents(spark, data_folder("sf0.1")).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(rows)))
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.text_bytes
    assert len(shard_sizes) > 1 and max(shard_sizes.values()) <= sharding.SHARD_BYTES


def test_oversized_document_gets_dedicated_shard(spark):
    docs = documents(spark, ["long " * 1_000_000, *["short"] * 50])
    rows = (
        sharding.assign_shards(docs, max_bytes=100)
        .select("doc_id", "shard_rows", "shard_bytes")
        .collect()
    )
    assert len(rows) == 51 and [
        tuple(row) for row in rows if row.shard_bytes > 100
    ] == [(0, 1, 5_000_000)]
