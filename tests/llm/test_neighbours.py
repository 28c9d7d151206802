from __future__ import annotations

import math
from collections import defaultdict
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import lit

from keepline.llm import neighbours, queries, tables
from keepline.session import create_local_dataframe
from tests.support import data_folder, explain_plan

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def recall(result_df, vectors: np.ndarray, query_ids, k: int) -> float:
    """Validate ranks and scores, then return recall@k against the exact nearest neighbours."""
    rows_by_query = defaultdict(list)
    for row in sorted(result_df.collect(), key=lambda row: row["rank"]):
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], rel=1e-12, abs=1e-12
        )
        rows_by_query[row.query_id].append(row)
    hits = 0
    for query_id in query_ids:
        rows = rows_by_query[query_id]
        assert [row["rank"] for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        exact_ids = [
            vec_id
            for vec_id in np.argsort(-(vectors @ vectors[query_id]), kind="stable")
            if vec_id != query_id
        ][:k]
        hits += len(set(exact_ids) & {row.vec_id for row in rows})
    return hits / (k * len(query_ids))


def test_nearest_neighbours_query_recall(spark):
    folder = data_folder("sf0.1")
    rows = queries.read_table(spark, folder, "embeddings").orderBy("vec_id").collect()
    vectors = np.array([row.embedding for row in rows])
    assert (
        recall(
            queries.nearest_neighbours(spark, folder),
            vectors,
            range(0, len(vectors), 20),
            20,
        )
        >= 0.9
    )


@pytest.mark.parametrize("broadcast_bytes", [tables.BROADCAST_BYTES, 0])
def test_recall_across_blocks_with_varying_norms_and_duplicates(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(neighbours, "WAVE_GROWTH", 3)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 24)) * rng.lognormal(0, 0.7, (3000, 1))
    vectors[::3] = vectors[0]
    vectors_df = create_local_dataframe(
        spark, enumerate(vectors.tolist()), VECTOR_SCHEMA
    )
    index = neighbours.build_index(vectors_df, block_rows=700)
    result_df = neighbours.search(
        index, vectors_df.filter("vec_id % 50 = 0"), k=10, batch_rows=25
    )
    assert recall(result_df, vectors, range(0, 3000, 50), 10) >= 0.9
    assert ("CoGroups" in explain_plan(result_df)) == (broadcast_bytes == 0)


def test_collision_threshold_prunes_most_candidates():
    vectors = np.random.default_rng(4).normal(size=(4000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    block = neighbours._build_block(np.arange(4000), vectors, 96, 1)
    counts = neighbours._collisions(
        block, (vectors[:20] @ block["directions"]).T, np.full(20, 1.1)
    )
    assert 0 < (counts >= neighbours._collision_threshold(96, 0.05)).mean() < 0.25


def test_counts_collisions_once_for_known_min_score_and_skips_if_unreachable():
    vectors = np.random.default_rng(5).normal(size=(500, 16))
    block = neighbours._build_block(np.arange(500), vectors, 96, 1)
    query = np.ones((1, 16))
    scores = vectors @ query[0]
    for min_score, expected_calls, expected_ids in (
        (np.sort(scores)[-4:-2].mean(), 1, np.argsort(-scores)[:3]),
        (1e3, 0, []),
    ):
        with mock.patch.object(
            neighbours, "_collisions", wraps=neighbours._collisions
        ) as collisions_spy:
            [result] = neighbours._search_block(
                block, np.array([-1]), query, np.array([min_score]), 10, 60
            )
        assert (collisions_spy.call_count, list(result["ids"])) == (
            expected_calls,
            list(expected_ids),
        )


def test_handles_invalid_vectors_ties_duplicates_and_column_collisions(spark):
    invalid_rows = [
        (5, None),
        (6, []),
        (7, [0.0, 0.0]),
        (8, [1.0, None]),
        (9, [math.nan, 1.0]),
        (10, [math.inf, 1.0]),
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (1, [2.0, -1.0]),
        (1, [2.0, -1.0]),
        (3, [-1.0]),
    ]
    vectors_df = create_local_dataframe(
        spark, [*valid_rows, *invalid_rows, (None, [9.0, 9.0])], VECTOR_SCHEMA
    ).withColumn("block", lit("x"))
    index = neighbours.build_index(vectors_df)
    result_df = neighbours.search(index, vectors_df.filter("vec_id = 0 or vec_id > 4"))
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]
    assert neighbours.search(index, vectors_df.limit(0)).count() == 0
    assert (
        neighbours.search(
            neighbours.build_index(vectors_df.limit(0)), vectors_df
        ).count()
        == 0
    )
