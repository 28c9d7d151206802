"""Per-partition routines for large-scale training: pack binned rows into blocks and build per-leaf histograms.

Each source column has a range of bins. A leaf is a boolean mask over bins, and contains the rows whose bins are all
set in the mask. Adjacent columns are grouped and share one code, so each row needs only one lookup per group.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np

# Sized so that a block's arrays fit in the CPU cache.
BLOCK_ROWS = 65_536
# Residuals are quantised to multiples of 1 / _RESOLUTION so that their sums are exact and order-independent.
_RESOLUTION = 2.0**20
_LEAVES_AT_ONCE = 64
# Object counts above this come from imported libraries, which stay loaded for the worker's lifetime.
_OBJECTS_OF_A_TASK = 20_000

# The bin count of each column in each group.
ColumnGroups = Sequence[Sequence[int]]
# Per row: one code per group, the label as -1 or 1, a random sampling key, and the ensemble's current margin.
RowBlock = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def blocks_of(parts: Iterable[np.ndarray], groups: ColumnGroups) -> Iterator[RowBlock]:
    """Concatenate matrices with code, label and sampling key columns into row blocks."""
    code_dtype = np.min_scalar_type(max(map(math.prod, groups)) - 1)

    def build_block(buffer: list[np.ndarray]) -> RowBlock:
        columns = np.concatenate(buffer).T
        signed_labels = 2 * columns[-2].astype(np.int8) - 1
        return (
            columns[:-2].astype(code_dtype, order="C"),
            signed_labels,
            columns[-1].copy(),
            np.zeros(len(signed_labels), np.float32),
        )

    buffer = []
    for part in parts:
        buffer.append(part)
        if sum(map(len, buffer)) >= BLOCK_ROWS:
            yield build_block(buffer)
            buffer = []
    if buffer:
        yield build_block(buffer)


def _build_leaf_lookups(
    leaf_masks: np.ndarray, groups: ColumnGroups
) -> list[tuple[int, list[np.ndarray]]]:
    """Return each leaf batch's start index and per-group lookup tables from code to a bitmask of matching leaves."""
    lookups = []
    for start in range(0, len(leaf_masks), _LEAVES_AT_ONCE):
        batch = leaf_masks[start : start + _LEAVES_AT_ONCE]
        dtype = np.min_scalar_type(2 ** len(batch) - 1)
        bitmasks = (
            batch.astype(dtype) << np.arange(len(batch), dtype=dtype)[:, None]
        ).sum(axis=0, dtype=dtype)
        column_bitmasks = iter(
            np.split(
                bitmasks,
                np.cumsum([num_bins for group in groups for num_bins in group]),
            )
        )
        lookups.append(
            (
                start,
                [
                    reduce(
                        np.bitwise_and.outer, [next(column_bitmasks) for _ in g]
                    ).ravel()
                    for g in groups
                ],
            )
        )
    return lookups


def _leaf_bitmasks(codes: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
    """Return a bitmask per row with its leaf's bit set, or 0 if no leaf matches."""
    # Skip constant lookup tables, since most groups have no split near the root.
    active_lookups = [
        (table, group_codes)
        for table, group_codes in zip(tables, codes)
        if (table != table[0]).any()
    ]
    initial_bitmasks = np.full(
        codes.shape[1], reduce(np.bitwise_and, map(np.bitwise_or.reduce, tables))
    )
    return reduce(
        np.bitwise_and,
        (table.take(group_codes) for table, group_codes in active_lookups),
        initial_bitmasks,
    )


def _reduce_gc_overhead() -> None:
    """Freeze long-lived objects so the garbage collector skips them.

    Workers run GC after every task, and scanning all loaded libraries takes as long as processing a tree level.
    """
    if len(gc.get_objects()) > _OBJECTS_OF_A_TASK:
        gc.collect()
        gc.freeze()


def _set_bit_index(bitmasks: np.ndarray) -> np.ndarray:
    """Return the index of each value's single set bit, read from its float exponent, or -1 for 0."""
    return np.maximum(
        (bitmasks.astype(np.float32).view(np.int32) >> 23) - 127, -1, dtype=np.intp
    )


def histograms(
    blocks: Iterable[RowBlock],
    groups: ColumnGroups,
    leaf_masks: np.ndarray,
    draw: int,
    share: float,
) -> np.ndarray:
    """Compute the row count (real part) and residual sum (imaginary part) for each leaf and bin.

    A fraction ``share`` of the rows is sampled by hashing their sampling keys with the odd multiplier ``draw``.
    Residuals are the negative gradient of the logistic loss.
    """
    _reduce_gc_overhead()
    lookups = _build_leaf_lookups(leaf_masks, groups)
    cardinalities = list(map(math.prod, groups))
    group_histograms = [
        np.zeros(len(leaf_masks) * cardinality, complex)
        for cardinality in cardinalities
    ]
    for codes, signed_labels, sampling_keys, margins in blocks:
        is_sampled = sampling_keys * np.uint32(draw) <= np.uint32(share * (2**32 - 1))
        for start, tables in lookups:
            bitmasks = _leaf_bitmasks(codes, tables)
            row_indices = np.flatnonzero((bitmasks != 0) & is_sampled)
            leaf_indices = start + _set_bit_index(bitmasks.take(row_indices))
            residuals = 2 * (
                signed_labels.take(row_indices) - np.tanh(margins.take(row_indices))
            )
            values = np.ones(len(row_indices), complex)
            values.imag = np.rint(residuals * _RESOLUTION) / _RESOLUTION
            for histogram, cardinality, group_codes in zip(
                group_histograms, cardinalities, codes
            ):
                np.add.at(
                    histogram,
                    leaf_indices * cardinality + group_codes.take(row_indices),
                    values,
                )
    column_histograms = []
    for histogram, group in zip(group_histograms, groups):
        for num_bins in group:
            histogram = histogram.reshape(len(leaf_masks), num_bins, -1)
            column_histograms.append(histogram.sum(axis=2))
            histogram = histogram.sum(axis=1)
    return np.hstack(column_histograms)


def update_margins(
    blocks: Iterable[RowBlock],
    groups: ColumnGroups,
    leaf_masks: np.ndarray,
    leaf_values: np.ndarray,
) -> Iterator[RowBlock]:
    """Add each row's leaf value to its margin."""
    _reduce_gc_overhead()
    lookups = _build_leaf_lookups(leaf_masks, groups)
    for codes, signed_labels, sampling_keys, margins in blocks:
        for start, tables in lookups:
            increments = np.append(0, leaf_values[start:]).astype(np.float32)
            margins = margins + increments.take(
                _set_bit_index(_leaf_bitmasks(codes, tables)) + 1
            )
        yield codes, signed_labels, sampling_keys, margins


def bin_columns(
    columns: Sequence[np.ndarray], thresholds: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Return the bin indices for each column.

    Numeric columns come first and reserve their last bin for NaN. Categorical columns use category indices as bins.
    """
    numeric_bins = [
        np.searchsorted(edges, values) for edges, values in zip(thresholds, columns)
    ]
    numeric_bins = [
        np.where(np.isnan(v), len(edges) + 1, bins)
        for edges, v, bins in zip(thresholds, columns, numeric_bins)
    ]
    return [*numeric_bins, *columns[len(thresholds) :]]


def pack_rows(
    bins: Sequence[np.ndarray],
    groups: ColumnGroups,
    labels: np.ndarray,
    row_seeds: np.ndarray,
    counts: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield matrices of codes, label and sampling key, repeating each row ``counts`` times with a key per copy."""
    columns = iter(bins)
    codes = [
        np.ravel_multi_index([next(columns) for _ in group], group) for group in groups
    ]
    distinct_rows = np.column_stack([*codes, labels, labels]).astype(np.uint32)
    end_offsets = np.cumsum(counts)
    for start in range(0, end_offsets[-1], BLOCK_ROWS):
        output_indices = np.arange(start, min(start + BLOCK_ROWS, end_offsets[-1]))
        source_indices = np.searchsorted(end_offsets, output_indices, side="right")
        # SplitMix64, initialised with the row's seed and advanced by the copy number.
        hashes = row_seeds.view(np.uint64)[source_indices] + (
            end_offsets[source_indices] - output_indices
        ).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(multiplier)
        matrix = distinct_rows[source_indices]
        matrix[:, -1] = hashes >> np.uint64(32)
        yield matrix
