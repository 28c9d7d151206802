from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from keepline.llm import queries, vector_codes
from keepline.session import create_local_dataframe
from tests.support import data_folder, explain_plan
from tests.test_lost_executors import losing_executors

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_compress_vectors(rows: list[tuple]) -> list[tuple]:
    """Compute the expected ``compress_vectors`` rows using brute-force nearest-centroid search."""
    valid_rows = sorted(
        r
        for r in rows
        if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])
    )
    subvector_dim = len(valid_rows[0][1]) // 8
    quantized = [[math.floor(4096 * x) for x in vector] for _, vector, _ in valid_rows]
    codes = [""] * len(valid_rows)
    errors = [0] * len(valid_rows)
    components = []

    def find_nearest(
        subvector: list[int], codebook: list[list[int]]
    ) -> tuple[int, int]:
        return min(
            (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), i)
            for i, centroid in enumerate(codebook)
        )

    for start in range(0, 8 * subvector_dim, subvector_dim):
        subvectors = [vector[start : start + subvector_dim] for vector in quantized]
        codebook = subvectors[:16]
        for _ in range(6):
            assignments = [find_nearest(v, codebook)[1] for v in subvectors]
            clusters = [
                [v for v, code in zip(subvectors, assignments) if code == i]
                for i in range(len(codebook))
            ]
            codebook = [
                [sum(xs) // len(xs) for xs in zip(*cluster)] or centroid
                for cluster, centroid in zip(clusters, codebook)
            ]
        for i, (error, code) in enumerate(
            find_nearest(v, codebook) for v in subvectors
        ):
            codes[i], errors[i] = f"{codes[i]}{code:02x}", errors[i] + error
        components += [x for centroid in codebook for x in centroid]
    error_by_label = Counter()
    for (_, _, label), error in zip(valid_rows, errors):
        error_by_label[label] += error
    digest = hashlib.sha256(",".join(map(str, components)).encode()).hexdigest()
    return [
        (row[0], code, error, error_by_label[row[2]], digest)
        for row, code, error in zip(valid_rows, codes, errors)
    ]


def run_compress_vectors(spark, data_dir, rows: list[tuple]) -> list[tuple]:
    colliding_cols = {
        name: lit("x")
        for name in ("code", "error", "label_error", "id", "vector", "part", "_coded0")
    }
    create_local_dataframe(spark, rows, VECTOR_SCHEMA).withColumns(
        colliding_cols
    ).write.parquet(str(data_dir / "embeddings.parquet"))
    return sorted(map(tuple, queries.compress_vectors(spark, str(data_dir)).collect()))


@pytest.mark.parametrize("cells", [1, 50, 1 << 15])
def test_trie_shares_prefixes_and_finds_first_nearest_centroid(monkeypatch, cells):
    monkeypatch.setattr(vector_codes, "_CELLS_PER_STEP", cells)
    rng = np.random.default_rng(3)
    vectors = rng.integers(-1, 2, (3_000, 4))
    centroids = rng.integers(-2, 3, (9, 4))
    trie = vector_codes.Trie.of(vectors)
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert [len(level) for level in trie.values] == [3, 9, 27, 81]
    indices, min_distances = trie.nearest(centroids)
    assert np.array_equal(indices, distances.argmin(axis=1)) and np.array_equal(
        min_distances, distances.min(axis=1)
    )


def test_compress_vectors_matches_reference_under_executor_loss(spark):
    data_dir = data_folder("sf0.01")
    with losing_executors(spark):
        actual = sorted(map(tuple, queries.compress_vectors(spark, data_dir).collect()))
    assert actual == reference_compress_vectors(
        list(map(tuple, queries.read_table(spark, data_dir, "embeddings").collect()))
    )


@pytest.mark.parametrize("count", [3, 90])
def test_handles_invalid_vectors_ties_duplicates_null_labels_and_column_collisions(
    spark, tmp_path, count
):
    rng = random.Random(4)
    values = [-1e-9, -0.0, 0.25, -0.25, 1 / 4096]
    rows = [
        (
            -n,
            rng.choices(values, k=16) if n % 3 else [0.25] * 16,
            rng.choice([1, 2, None]),
        )
        for n in range(count)
    ]
    rows += [rows[1], (-500, None, 1)] + [
        (-501 - n, [x] * 16, 1) for n, x in enumerate([None, math.nan, -math.inf])
    ]
    assert run_compress_vectors(spark, tmp_path, rows) == reference_compress_vectors(
        rows
    )


@pytest.mark.parametrize("rows", [[], [(1, None, 1)]])
def test_returns_no_rows_without_valid_vectors(spark, tmp_path, rows):
    assert run_compress_vectors(spark, tmp_path, rows) == []


def test_short_vectors_are_zero_padded_and_decoding_avoids_shuffle(spark):
    vectors_df = create_local_dataframe(
        spark,
        [(None, [0.5, -0.25, 1.0], 0), (2, [], 0), (2, [0.125], 0)],
        VECTOR_SCHEMA,
    )
    codebooks = vector_codes.fit(vectors_df, parts=2, scale=8)
    assert codebooks.entries.tolist() == [
        [[0, 0], [1, 0], [4, -2]],
        [[0, 0], [0, 0], [8, 0]],
    ]
    encoded_df = vector_codes.encode(vectors_df, codebooks)
    decoded_df = encoded_df.select("error", vector_codes.decode(col("code"), codebooks))
    assert "Exchange" not in explain_plan(decoded_df)
    assert [
        (error, [x - 1 / 16 for x in vector]) for error, vector in decoded_df.collect()
    ] == [
        (0, [0.5, -0.25, 1.0, 0.0]),
        (0, [0.0] * 4),
        (0, [0.125, 0.0, 0.0, 0.0]),
    ]
    for vector, error_message in (
        ([0.0] * 5, "longer than"),
        ([1e30], "smaller scale"),
    ):
        with pytest.raises(PythonException, match=error_message):
            vector_codes.encode(
                create_local_dataframe(spark, [(1, vector, 0)], VECTOR_SCHEMA),
                codebooks,
            ).collect()
