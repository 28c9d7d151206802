"""Approximate nearest neighbour search by inner product, using LSH collision counting.

The index is a table of blocks. Each block holds a few thousand vectors and a sorted array of their projections
onto each of many random directions. A query centres a window on its own projection in each array, and vectors
that fall into enough windows are scored exactly. If the k-th best candidate lies outside the current search
radius, the windows are widened (virtual rehashing) and collisions are counted again.

Blocks are searched in waves of increasing size. Each wave uses a query's current k-th best score as a lower bound,
so later blocks need a single pass with progressively narrower windows, or are pruned if their maximum norm is too small.

See Huang et al., "Query-aware locality-sensitive hashing for approximate nearest neighbor search" (2015).
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from keepline.llm.tables import MaterializedTable, materialize_table
from keepline.llm.workers import limit_arrow_batch_size, concat_ranges, iter_slices

# Half-width of the window around a query's projection, as a multiple of the search radius.
WINDOW_RADII = 1.2
RADIUS_GROWTH = 2.0
WAVE_GROWTH = 8
_PROBE_ROWS = 16
_QUERIES_PER_STEP = 32
_PAIRS_PER_STEP = 2048
_FOUND = pa.schema(
    [
        ("query_id", pa.int64()),
        ("ids", pa.list_(pa.int64())),
        ("scores", pa.list_(pa.float64())),
    ]
)
_FOUND_DDL = "query_id long, ids array<long>, scores array<double>"


@dataclass(frozen=True)
class VectorIndex:
    """Blocks of vectors and their sorted projections, stored as a table of ``block`` ids and serialized ``arrays``."""

    blocks: DataFrame
    n_blocks: int


def _select_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    """Return the lexicographically smallest finite, non-zero ``vector`` for each non-null ``id``."""
    rows = vectors.select(
        col(id_col).cast("long").alias("id"),
        col(vector_col).cast("array<double>").alias("v"),
    )
    is_finite = forall("v", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_rows = rows.filter(
        col("id").isNotNull() & is_finite & exists("v", lambda x: x != 0)
    )
    return valid_rows.groupBy("id").agg(F.min("v").alias("vector"))


def _to_padded_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and their vectors as a zero-padded matrix."""
    rows = rows.sort_by("id")
    vectors = rows["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix.ravel()[
        concat_ranges(np.arange(len(lengths)) * matrix.shape[1], lengths)
    ] = vectors.flatten().to_numpy()
    return rows["id"].to_numpy(), matrix


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Compute row-wise L2 norms, avoiding overflow and underflow from squaring."""
    return np.hypot.reduce(np.abs(vectors), axis=1)


def _random_directions(dimensions: int, n_directions: int, seed: int) -> np.ndarray:
    """Generate orthogonal sets of random directions, scaled so that a unit vector's projections have unit variance."""
    rng = np.random.default_rng(seed)
    shape = (dimensions, min(dimensions, n_directions))
    bases = [
        np.linalg.qr(rng.standard_normal(shape))[0]
        for _ in range(math.ceil(n_directions / dimensions))
    ]
    return np.hstack(bases)[:, :n_directions] * math.sqrt(dimensions)


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _build_block(
    ids: np.ndarray, vectors: np.ndarray, projections: int, seed: int
) -> dict[str, np.ndarray]:
    # An extra dimension maps the vectors onto the unit sphere, reducing maximum inner product to nearest neighbour search.
    norms = _norms(vectors)
    scale = norms.max()
    augmented = np.column_stack([vectors / scale, np.sqrt(1 - (norms / scale) ** 2)])
    directions = _random_directions(augmented.shape[1], projections, seed)
    projected = (augmented @ directions).T.astype(np.float32)
    order = projected.argsort(axis=1)
    # Use a few of the block's vectors as sample queries to estimate the initial search radius.
    probes = vectors[:_PROBE_ROWS] / norms[:_PROBE_ROWS, None]
    probe_distances = np.sort(
        _cosine_to_euclidean(probes @ augmented[:, :-1].T), axis=1
    )
    return {
        "ids": ids,
        "vectors": vectors,
        "scale": scale,
        "directions": directions[:-1],
        "sorted": np.take_along_axis(projected, order, axis=1),
        "places": order.argsort(axis=1).astype(np.min_scalar_type(len(ids))),
        "radius_by_rank": np.median(probe_distances, axis=0),
    }


def _collision_threshold(projections: int, miss_rate: float) -> int:
    """Return the highest threshold that misses a vector at the search radius with probability at most ``miss_rate``."""
    collision_prob = math.erf(WINDOW_RADII / math.sqrt(2))
    binomial_pmf = [
        math.comb(projections, n)
        * collision_prob**n
        * (1 - collision_prob) ** (projections - n)
        for n in range(projections)
    ]
    return int(np.searchsorted(np.cumsum(binomial_pmf), miss_rate))


def _collisions(
    block: dict[str, np.ndarray], centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Count how many of each query's windows contain each vector. A window is an index range in a sorted projection."""
    ranks_by_projection = block["places"]
    counts = np.zeros(
        (len(radii), ranks_by_projection.shape[1]),
        np.min_scalar_type(len(ranks_by_projection)),
    )
    half_widths = WINDOW_RADII * radii + 1e-5
    lower_bounds = (centres - half_widths).astype(np.float32)
    upper_bounds = (centres + half_widths).astype(np.float32)
    for values, ranks, lower, upper in zip(
        block["sorted"], ranks_by_projection, lower_bounds, upper_bounds
    ):
        start = values.searchsorted(lower).astype(ranks.dtype)[:, None]
        width = values.searchsorted(upper, "right").astype(ranks.dtype)[:, None] - start
        # Unsigned subtraction wraps around, so one comparison checks both window bounds.
        counts += (ranks - start < width).view(np.uint8)
    return counts


def _search_block(
    block: dict[str, np.ndarray],
    query_ids: np.ndarray,
    queries: np.ndarray,
    min_scores: np.ndarray,
    k: int,
    threshold: int,
) -> list[dict]:
    """Return each query's top ``k`` vectors in one block, excluding those below the query's minimum score."""
    ids, vectors = block["ids"], block["vectors"]
    norms = _norms(queries)
    queries = np.pad(
        queries, [(0, 0), (0, max(vectors.shape[1] - queries.shape[1], 0))]
    )[:, : vectors.shape[1]]
    centres = ((queries / norms[:, None]) @ block["directions"]).T
    radii = np.full(
        len(queries), max(0.9 * block["radius_by_rank"][min(k, len(ids) - 1)], 0.05)
    )
    scores = np.full((len(queries), len(ids)), -np.inf)
    verified = ids == query_ids[:, None]

    min_cosines = min_scores / norms / block["scale"]
    radii = np.where(
        np.isfinite(min_scores), np.fmin(_cosine_to_euclidean(min_cosines), 2), radii
    )
    active = np.flatnonzero(~(min_cosines > 1 + 1e-9))
    while len(active):
        is_candidate = (
            _collisions(block, centres[:, active], radii[active]) >= threshold
        )
        # The unit sphere has diameter 2, so a radius of 2 covers every vector.
        rows, columns = np.nonzero(
            (is_candidate | (radii[active, None] >= 2)) & ~verified[active]
        )
        rows = active[rows]
        verified[rows, columns] = True
        for chunk in iter_slices(len(rows), _PAIRS_PER_STEP):
            scores[rows[chunk], columns[chunk]] = (
                queries[rows[chunk]] * vectors[columns[chunk]]
            ).sum(axis=1)
        kth_scores = np.partition(scores[active], -min(k, len(ids)), axis=1)[
            :, -min(k, len(ids))
        ]
        required_radii = np.fmin(
            _cosine_to_euclidean(
                np.fmax(
                    kth_scores / norms[active] / block["scale"], min_cosines[active]
                )
            ),
            2,
        )
        needs_expansion = required_radii > radii[active]
        active = active[needs_expansion]
        radii[active] = np.minimum(
            required_radii[needs_expansion], RADIUS_GROWTH * radii[active]
        )

    results = []
    is_eligible = (
        verified & (ids != query_ids[:, None]) & ~(scores < min_scores[:, None])
    )
    for query_id, query_scores, candidates in zip(query_ids, scores, is_eligible):
        candidates = np.flatnonzero(candidates)
        top_k = candidates[np.argsort(-query_scores[candidates], kind="stable")[:k]]
        results.append(
            {"query_id": query_id, "ids": ids[top_k], "scores": query_scores[top_k]}
        )
    return results


def _hash_bucket(id_col: str, n_buckets: int) -> Column:
    return pmod(xxhash64(id_col), lit(n_buckets)).cast("int")


def _explode_range(numbers: range) -> Column:
    return explode(sequence(lit(numbers[0]), lit(numbers[-1])))


def build_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    projections: int = 96,
    block_rows: int = 8192,
    seed: int = 42,
) -> VectorIndex:
    """Index all valid vectors, hash-partitioned by id into balanced blocks of about ``block_rows`` rows.

    Rows with a null id are skipped, as are vectors that are null, all zeros or contain a null or non-finite value.
    For duplicate ids, the lexicographically smallest vector is kept. Shorter vectors are zero-padded.
    """
    n_blocks = max(math.ceil(vectors.count() / block_rows), 1)

    def build_serialized_block(rows: pa.Table) -> pa.Table:
        buffer = io.BytesIO()
        np.savez(buffer, **_build_block(*_to_padded_matrix(rows), projections, seed))
        return pa.table(
            {
                "block": rows["block"][:1],
                "arrays": pa.array([buffer.getvalue()], pa.binary()),
            }
        )

    bucketed = _select_valid_vectors(vectors, id_col, vector_col).withColumn(
        "block", _hash_bucket("id", n_blocks)
    )
    blocks = (
        bucketed.repartition(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(build_serialized_block, "block int, arrays binary")
    )
    return VectorIndex(materialize_table(blocks).df, n_blocks)


def _search_wave(
    index: VectorIndex,
    block_range: range,
    queries: MaterializedTable,
    k: int,
    miss_rate: float,
    batch_rows: int,
) -> DataFrame:
    """Return each query's top ``k`` matches from each block in ``block_range``."""

    def search_blocks(
        blocks: pa.Table | pa.RecordBatch, query_batch: pa.Table
    ) -> pa.Table:
        results = []
        for serialized in blocks["arrays"] if query_batch.num_rows else ():
            block = dict(np.load(io.BytesIO(serialized.as_py())))
            threshold = _collision_threshold(len(block["places"]), miss_rate)
            (ids, vectors), min_scores = (
                _to_padded_matrix(query_batch),
                query_batch.sort_by("id")["floor"].to_numpy(),
            )
            for chunk in iter_slices(len(ids), _QUERIES_PER_STEP):
                results += _search_block(
                    block, ids[chunk], vectors[chunk], min_scores[chunk], k, threshold
                )
        return pa.Table.from_pylist(results, _FOUND)

    blocks = index.blocks.filter(col("block").between(block_range[0], block_range[-1]))
    if queries.is_small(32 + 8 * (queries.measures["dimensions"] or 0)):
        all_queries = queries.df.toArrow()

        def search_partition(
            block_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                result
                for batch in block_batches
                for result in search_blocks(batch, all_queries).to_batches()
            )

        return blocks.mapInArrow(search_partition, _FOUND_DDL)
    n_batches = math.ceil(queries.rows / batch_rows)
    query_batches = queries.df.withColumn(
        "batch", _hash_bucket("id", n_batches)
    ).withColumn("block", _explode_range(block_range))
    grouped_blocks = blocks.withColumn(
        "batch", _explode_range(range(n_batches))
    ).groupBy("block", "batch")
    return grouped_blocks.cogroup(query_batches.groupBy("block", "batch")).applyInArrow(
        search_blocks, _FOUND_DDL
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    miss_rate: float = 0.15,
    batch_rows: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` indexed vectors by inner product, as (query_id, rank, vec_id, score).

    The true k-th neighbour is missed with probability at most about ``miss_rate``, and closer ones far less often.
    Scores are exact, and ties go to the smaller id. A query never matches its own id, and if there are fewer than
    ``k`` vectors, all are returned. Invalid queries are skipped as in :func:`build_index`; other columns are ignored.

    Small query sets are broadcast to avoid shuffling the index. Larger ones are split into batches of about
    ``batch_rows`` queries, and each batch is cogrouped with each block.
    """
    limit_arrow_batch_size(queries.sparkSession)
    measures = {"dimensions": F.max(size("vector"))}
    valid_queries = materialize_table(
        _select_valid_vectors(queries, id_col, vector_col).withColumn(
            "floor", lit(-math.inf)
        ),
        **measures,
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    top_k, block_range = None, range(1)
    while True:
        matches = _search_wave(
            index, block_range, valid_queries, k, miss_rate, batch_rows
        )
        pairs = matches.select("query_id", inline(arrays_zip("ids", "scores"))).toDF(
            "query_id", "vec_id", "score"
        )
        pairs = pairs if top_k is None else pairs.union(top_k.drop("rank"))
        top_k = pairs.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= k
        )
        if not (
            block_range := range(
                block_range.stop, min(WAVE_GROWTH * block_range.stop, index.n_blocks)
            )
        ):
            return top_k
        top_k = materialize_table(top_k).df
        min_scores = top_k.filter(col("rank") == k).select(
            col("query_id").alias("id"), col("score").alias("floor")
        )
        valid_queries = materialize_table(
            valid_queries.df.drop("floor")
            .join(min_scores, "id", "left")
            .fillna(-math.inf, "floor"),
            **measures,
        )
