"""Vector compression to one byte per subvector using product quantization (Jégou, Douze and Schmid, 2011).

Vectors are quantized to integers and split into subvectors. Distinct subvectors form a lexicographic trie with one
level per dimension. Each node adds its dimension's term to its parent's squared distances to all centroids, so common
prefixes are computed once. Each leaf is assigned to its nearest centroid and added to that centroid's sums, weighted by
frequency. Integer arithmetic keeps every sum exact, so codebooks don't depend on partitioning or task retries.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    conv,
    flatten,
    floor,
    forall,
    from_json,
    get,
    lit,
    posexplode_outer,
    size,
    substring,
    transform,
)

from keepline.llm.tables import make_temp_column_names, materialize_table
from keepline.llm.workers import make_arrow_udf, limit_arrow_batch_size

MAX_ENTRIES = 256

# Distance matrix cells (nodes x centroids) processed per step, sized to fit in the CPU cache.
_CELLS_PER_STEP = 1 << 15
_TABLE_TYPE = "array<array<array<double>>>"


@dataclass(frozen=True)
class Trie:
    """Node values and parent indices per level, in lexicographic order. ``leaf_of`` maps each row to its leaf."""

    values: list[np.ndarray]
    parents: list[np.ndarray]
    leaf_of: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> Trie:
        """Build a trie from the distinct rows of a matrix."""
        order = np.lexsort(rows.T[::-1])
        node_ids = np.zeros(len(rows), np.intp)
        is_new_node = np.arange(len(rows)) == 0
        values, parents = [], []
        for dimension in rows[order].T:
            is_new_node[1:] |= dimension[1:] != dimension[:-1]
            values.append(dimension[is_new_node])
            parents.append(node_ids[is_new_node])
            node_ids = np.cumsum(is_new_node) - 1
        leaf_of = np.empty_like(node_ids)
        leaf_of[order] = node_ids
        return cls(values, parents, leaf_of)

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's nearest centroid index and squared distance. Ties go to the lowest index.

        Traverses chunks of adjacent nodes depth-first, keeping only one chunk's distances per level in memory.
        """
        nearest_ids, min_distances = (
            np.empty(len(self.values[-1]), np.int64) for _ in range(2)
        )
        chunk_size = max(_CELLS_PER_STEP // len(entries), 1)
        # Each frame holds a level, its unvisited node range, the first parent's index and the parents' distances.
        stack = [(0, 0, len(self.values[0]), 0, np.zeros((1, len(entries)), np.int64))]
        while stack:
            level, start, end, first_parent, parent_distances = stack.pop()
            if end - start > chunk_size:
                stack.append(
                    (level, start + chunk_size, end, first_parent, parent_distances)
                )
                end = start + chunk_size
            diffs = self.values[level][start:end, None] - entries[:, level]
            distances = (
                parent_distances[self.parents[level][start:end] - first_parent]
                + diffs * diffs
            )
            if level + 1 < len(self.values):
                stack.append(
                    (
                        level + 1,
                        *np.searchsorted(self.parents[level + 1], (start, end)),
                        start,
                        distances,
                    )
                )
            else:
                nearest_ids[start:end], min_distances[start:end] = distances.argmin(
                    axis=1
                ), distances.min(axis=1)
        return nearest_ids[self.leaf_of], min_distances[self.leaf_of]


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids in ``entries``, indexed [part, centroid, dimension]. A value x maps to ``floor(scale * x)``."""

    entries: np.ndarray
    scale: int

    @property
    def dimensions(self) -> int:
        """The dimensionality of the vectors these codebooks encode."""
        return self.entries.shape[0] * self.entries.shape[2]

    def assign(self, part: int, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest centroid index and squared distance for each subvector in subspace ``part``."""
        limit = math.isqrt(np.iinfo(np.int64).max // self.dimensions) // 2
        if rows.min(initial=0) < -limit or rows.max(initial=0) > limit:
            raise OverflowError(
                f"components beyond ±{limit / self.scale:g} need a smaller scale for exact distances"
            )
        return Trie.of(rows).nearest(self.entries[part])


def _is_valid_vector(vector_col: str) -> Column:
    return forall(
        vector_col, lambda x: coalesce(F.abs(x.cast("double")) < math.inf, lit(False))
    )


def _quantize_vector(vector_col: str, scale: int, dimensions: int) -> Column:
    """Quantize a vector to integers and zero-pad it to ``dimensions``."""
    quantized = transform(vector_col, lambda x: floor(x.cast("double") * scale))
    return concat(
        quantized, array_repeat(lit(0).cast("long"), dimensions - size(vector_col))
    )


def _to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    values = list_array.flatten().to_numpy()
    if len(values) != len(list_array) * width:
        raise ValueError(f"a vector is longer than the codebooks' {width} dimensions")
    return values.reshape(len(list_array), width)


def _update_codebooks(codebooks: Codebooks, subvectors_df: DataFrame) -> Codebooks:
    """Run one k-means iteration. Each task emits one codebook-sized set of partial sums for Spark to aggregate."""
    parts, entries, width = codebooks.entries.shape

    def sum_by_centroid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            part_ids = batch["part"].to_numpy()
            weights = batch["count"].to_numpy()[:, None]
            rows = _to_matrix(batch["values"], width)
            weighted = np.hstack([rows * weights, weights])
            for part in np.unique(part_ids):
                np.add.at(
                    sums[part],
                    codebooks.assign(part, rows[part_ids == part])[0],
                    weighted[part_ids == part],
                )
        slots = np.flatnonzero(sums)
        yield pa.record_batch({"slot": slots, "total": sums.ravel()[slots]})

    by_slot = subvectors_df.mapInArrow(
        sum_by_centroid, "slot long, total long"
    ).groupBy("slot")
    totals = np.zeros((parts, entries, width + 1), object)
    for slot, total in by_slot.agg(
        F.sum(col("total").cast("decimal(38, 0)"))
    ).collect():
        totals.flat[slot] = int(total)
    sums, counts = totals[..., :-1], totals[..., -1:]
    centroids = np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries)
    return Codebooks(centroids.astype(np.int64), codebooks.scale)


def fit(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Codebooks:
    """Train one codebook per subspace on all vectors, using ``rounds`` iterations of k-means.

    Centroids are initialized from the vectors with the smallest IDs, with nulls last and ties broken by vector value.
    Fewer than ``entries`` vectors yield fewer centroids, and an empty input yields none. Each iteration sets a centroid
    to the floored mean of its assigned subvectors; centroids of empty clusters are unchanged.

    Null vectors and vectors with null or non-finite components are ignored, and every duplicate row counts. All
    vectors, including empty ones, are zero-padded to the smallest multiple of ``parts`` that fits the longest.
    Duplicate subvectors are aggregated map-side before the only shuffle of the vectors, so they don't cause skew.
    """
    if not 1 <= entries <= MAX_ENTRIES or parts < 1:
        raise ValueError(
            f"a code needs at least one part, each with 1 to {MAX_ENTRIES} entries"
        )
    limit_arrow_batch_size(vectors.sparkSession)
    valid_df = vectors.filter(_is_valid_vector(vector_col)).select(
        col(id_col).alias("id"), col(vector_col).alias("vector")
    )
    observation = Observation()
    observed_df = valid_df.observe(observation, F.max(size("vector")).alias("longest"))
    seed_rows = (
        observed_df.orderBy(asc_nulls_last("id"), "vector")
        .select(_quantize_vector("vector", scale, 0))
        .take(entries)
    )
    if not seed_rows:
        return Codebooks(np.zeros((parts, 0, 1), np.int64), scale)
    width = max(math.ceil(observation.get["longest"] / parts), 1)
    padded_seeds = np.array(
        [vector + [0] * (parts * width - len(vector)) for (vector,) in seed_rows],
        np.int64,
    )
    codebooks = Codebooks(padded_seeds.reshape(-1, parts, width).swapaxes(0, 1), scale)

    subvectors = array(
        *[F.slice("whole", part * width + 1, width) for part in range(parts)]
    )
    quantized_df = valid_df.select(
        _quantize_vector("vector", scale, codebooks.dimensions).alias("whole")
    )
    counts_df = (
        quantized_df.select(posexplode_outer(subvectors).alias("part", "values"))
        .groupBy("part", "values")
        .count()
    )
    # Sort so that each batch contains adjacent trie leaves, which maximizes prefix sharing.
    subvectors_df = materialize_table(
        counts_df.sortWithinPartitions("part", "values")
    ).df
    for _ in range(rounds):
        codebooks = _update_codebooks(codebooks, subvectors_df)
    return codebooks


def encode(
    vectors: DataFrame, codebooks: Codebooks, vector_col: str = "embedding"
) -> DataFrame:
    """Add or overwrite each vector's ``code`` (one byte per subvector) and squared ``error`` in quantized units.

    Each subvector maps to its nearest centroid, the first on a tie. Vectors that :func:`fit` ignores are dropped; all
    other rows, including duplicates, are kept without a shuffle. Vectors too long for the codebooks raise an error.
    """
    parts, entries, width = codebooks.entries.shape

    def encode_batch(batch: pa.Array) -> pa.Array:
        if not entries:
            raise ValueError("these codebooks were fitted on no vectors")
        rows = _to_matrix(batch, parts * width).reshape(-1, parts, width)
        centroid_ids, errors = zip(
            *(codebooks.assign(part, rows[:, part]) for part in range(parts))
        )
        packed = pa.py_buffer(np.column_stack(centroid_ids).astype(np.uint8).tobytes())
        codes = pa.Array.from_buffers(pa.binary(parts), len(rows), [None, packed]).cast(
            pa.binary()
        )
        return pa.StructArray.from_arrays(
            [codes, pa.array(sum(errors))], ["code", "error"]
        )

    encode_udf = make_arrow_udf(
        vectors.sparkSession, encode_batch, "struct<code: binary, error: long>"
    )
    [result_col] = make_temp_column_names(vectors, "coded")
    valid_df = vectors.filter(_is_valid_vector(vector_col))
    valid_df = valid_df.withColumn(
        result_col,
        encode_udf(_quantize_vector(vector_col, codebooks.scale, codebooks.dimensions)),
    )
    return valid_df.withColumns(
        {name: col(result_col)[name] for name in ("code", "error")}
    ).drop(result_col)


def decode(code: Column, codebooks: Codebooks) -> Column:
    """Reconstruct a vector from its code, using the midpoint of each quantization step. Nulls are preserved."""
    lookup_table = from_json(
        lit(json.dumps(((codebooks.entries + 0.5) / codebooks.scale).tolist())),
        _TABLE_TYPE,
    )

    def get_centroid(codebook: Column, part: Column) -> Column:
        return get(
            codebook, conv(F.hex(substring(code, part + 1, 1)), 16, 10).cast("int")
        )

    return flatten(transform(lookup_table, get_centroid))


def with_group_error(
    encoded: DataFrame, by: str, out: str = "group_error"
) -> DataFrame:
    """Add or overwrite ``out`` with the sum of ``error`` per ``by`` group. Null keys form a single group."""
    encoded_df = materialize_table(encoded.drop(out)).df
    [group_col] = make_temp_column_names(encoded_df, "group", besides=[out])
    totals = materialize_table(
        encoded_df.groupBy(col(by).alias(group_col)).agg(F.sum("error").alias(out))
    )
    # Both join inputs are plain scans, so adaptive query execution can split skewed partitions.
    return encoded_df.join(totals.for_join(), col(by).eqNullSafe(col(group_col))).drop(
        group_col
    )
