"""Executor-side inference for stored trees: vectorized traversal of all trees for a block of rows."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Rows times trees per block, chosen so that a block's arrays fit in the CPU cache.
_CELLS_PER_BLOCK = 32_768
# For smaller batches, direct traversal is faster than building the leaf lookup tables.
TABLES_FROM_ROWS = 4_096
_CODES_PER_GROUP = 2_200
_MAX_TABLE_CELLS = 1 << 22
# A tree's leaf bitmask must fit in one integer.
_MAX_TABLE_DEPTH = 6

# A list of feature values per row, or the equivalent matrix.
Inputs = pa.ListArray | np.ndarray


def lists_to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Build a matrix from the first ``width`` elements of each list, with NaN for null or missing elements."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    values = lists.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(len(lists), width).astype(float, copy=False)
    offsets = (lengths.cumsum() - lengths)[:, None]
    indices = np.arange(width)
    return np.append(values.astype(float), np.nan)[
        np.where(indices < lengths[:, None], offsets + indices, -1)
    ]


def build_input_matrix(
    columns: Sequence[pa.Array], feature_specs: Sequence[tuple[int, str | None]]
) -> np.ndarray:
    """Build the feature matrix for a batch.

    Each spec is an index into ``columns`` and a category to one-hot encode, or None for a numeric feature.
    """
    matrix = np.empty((len(columns[0]), len(feature_specs)), order="F")
    categories_by_source = {}
    for feature, (source, category) in enumerate(feature_specs):
        if category is None:
            matrix[:, feature] = columns[source].to_numpy(zero_copy_only=False)
        else:
            categories_by_source.setdefault(source, {})[feature] = category
    for source, levels in categories_by_source.items():
        codes = (
            pc.index_in(
                columns[source], pa.array(levels.values(), columns[source].type)
            )
            .fill_null(-1)
            .to_numpy()
        )
        for code, feature in enumerate(levels):
            matrix[:, feature] = codes == code
    return matrix


@dataclass(frozen=True)
class _LeafLookupTables:
    """Leaf lookup without traversal (Lucchese et al., 2015): each split masks out the leaves of the branch not taken.

    ``thresholds`` divides each feature into bins, with a final bin for missing values. The bins of each feature group
    in ``groups`` combine into one code, and the group's table holds a bitmask of reachable leaves per code and tree.
    ANDing the masks of all groups yields a single set bit, which ``nodes`` maps to the leaf's node index.
    """

    thresholds: dict[int, np.ndarray]
    groups: list[list[int]]
    tables: list[np.ndarray]
    nodes: np.ndarray

    def leaves(
        self, matrix: np.ndarray, step: int
    ) -> Iterator[tuple[slice, np.ndarray]]:
        codes = [np.zeros(len(matrix), np.intp) for _ in self.groups]
        max_float = np.finfo(float).max
        for code, group in zip(codes, self.groups):
            for feature in group:
                values = matrix[:, feature].clip(-max_float, max_float)
                edges = self.thresholds[feature]
                code *= len(edges) + 2
                # An indicator has one threshold, and a comparison is much faster than a binary search.
                code += (
                    ~(values < edges[0])
                    if len(edges) == 1
                    else edges.searchsorted(values, side="right")
                )
                code += np.isnan(values)
        # The float32 exponent field of a single-bit mask is the bit position plus a bias of 127.
        offsets = np.arange(len(self.nodes), dtype=np.intp) * self.nodes.shape[1] - 127
        for start in range(0, len(matrix), step):
            rows = slice(start, start + step)
            bits = reduce(
                np.bitwise_and,
                (
                    table.take(code[rows], axis=0)
                    for table, code in zip(self.tables, codes)
                ),
            )
            yield rows, self.nodes.take(
                (bits.astype(np.float32).view(np.int32) >> 23) + offsets
            )


@dataclass(frozen=True)
class Forest:
    """All nodes as parallel arrays. A right child follows its left sibling; a leaf points to itself.

    ``slot`` indexes two concatenated copies of a row's features, with missing values set to -inf in the
    first and +inf in the second. This reduces a split's missing-value handling to a plain comparison.
    """

    roots: np.ndarray
    left: np.ndarray
    slot: np.ndarray
    threshold: np.ndarray
    depth: int

    def leaves(self, inputs: Inputs) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each block's row slice and the leaf index for every row and tree in that block."""
        if len(inputs) == 0:
            return
        matrix = inputs
        if not isinstance(inputs, np.ndarray):
            matrix = (
                inputs.flatten().to_numpy(zero_copy_only=False).reshape(len(inputs), -1)
            )
        step = max(1, _CELLS_PER_BLOCK // max(1, len(self.roots)))
        if len(matrix) >= TABLES_FROM_ROWS and (
            tables := self._tables(matrix.shape[1])
        ):
            yield from tables.leaves(matrix, step)
            return
        # nan_to_num also clamps infinities to finite values, so only missing values lie beyond every threshold.
        stacked = np.hstack(
            [np.nan_to_num(matrix, nan=-np.inf), np.nan_to_num(matrix, nan=np.inf)]
        )
        for start in range(0, len(stacked), step):
            block = np.ascontiguousarray(stacked[start : start + step])
            row_offsets = np.arange(len(block))[:, None] * block.shape[1]
            nodes = np.tile(self.roots, (len(block), 1))
            for _ in range(self.depth):
                goes_right = block.take(
                    self.slot.take(nodes) + row_offsets
                ) >= self.threshold.take(nodes)
                nodes = self.left.take(nodes) + goes_right
            yield slice(start, start + step), nodes

    def _tables(self, width: int) -> _LeafLookupTables | None:
        if width not in self._built:
            self._built[width] = (
                self._build_tables(width)
                if 0 < self.depth <= _MAX_TABLE_DEPTH
                else None
            )
        return self._built[width]

    @cached_property
    def _built(self) -> dict[int, _LeafLookupTables | None]:
        return {}

    def _build_tables(self, width: int) -> _LeafLookupTables | None:
        """Build the lookup tables for rows of ``width`` features, or return None if they would be too large."""
        max_leaves, splits = 2**self.depth, {}
        nodes = np.zeros((len(self.roots), max_leaves), np.intp)
        mask_dtype = np.min_scalar_type(2**max_leaves - 1)
        # Each node covers a bit range, and each child covers half of it. A leaf sets only the first bit of its range.
        stack = [(tree, root, 0, max_leaves) for tree, root in enumerate(self.roots)]
        leaf_masks = [0] * len(self.roots)
        while stack:
            tree, node, first_bit, num_bits = stack.pop()
            if self.left[node] == node:
                nodes[tree, first_bit] = node
                leaf_masks[tree] |= 1 << first_bit
                continue
            half = num_bits // 2
            child_masks = [
                (2**half - 1) << start for start in (first_bit, first_bit + half)
            ]
            splits.setdefault(int(self.slot[node]) % width, []).append(
                (tree, node, *map(mask_dtype.type, child_masks))
            )
            stack += [
                (tree, self.left[node], first_bit, half),
                (tree, self.left[node] + 1, first_bit + half, half),
            ]

        thresholds, groups, bin_counts = {}, [], []
        for feature, feature_splits in sorted(splits.items()):
            edges = np.unique(self.threshold[[node for _, node, *_ in feature_splits]])
            thresholds[feature] = edges[~np.isnan(edges)]
            if (
                not groups
                or math.prod(bin_counts[-1]) * (len(thresholds[feature]) + 2)
                > _CODES_PER_GROUP
            ):
                groups.append([])
                bin_counts.append([])
            groups[-1].append(feature)
            bin_counts[-1].append(len(thresholds[feature]) + 2)
        if (
            not 0
            < sum(map(math.prod, bin_counts)) * len(self.roots)
            <= _MAX_TABLE_CELLS
        ):
            return None

        def build_table(feature: int) -> np.ndarray:
            low, high = (
                np.array([-np.inf, *thresholds[feature], missing])
                for missing in (-np.inf, np.inf)
            )
            table = np.tile(np.array(leaf_masks, mask_dtype), (len(low), 1))
            for tree, node, left_mask, right_mask in splits[feature]:
                goes_right = (
                    low if self.slot[node] < width else high
                ) >= self.threshold[node]
                table[:, tree] &= ~np.where(goes_right, left_mask, right_mask)
            return table

        def combine(outer: np.ndarray, inner: np.ndarray) -> np.ndarray:
            return (outer[:, None] & inner).reshape(-1, len(self.roots))

        return _LeafLookupTables(
            thresholds,
            groups,
            [reduce(combine, map(build_table, group)) for group in groups],
            nodes,
        )

    def leaf_sums(self, inputs: Inputs, node_values: np.ndarray) -> np.ndarray:
        """For each row, sum ``node_values`` over the leaves it reaches in all trees."""
        sums = np.zeros((len(inputs), *node_values.shape[1:]))
        for rows, nodes in self.leaves(inputs):
            sums[rows] = node_values.take(nodes.T, axis=0).sum(axis=0)
        return sums

    def losses(
        self,
        inputs: pa.ListArray,
        labels: np.ndarray,
        node_values: np.ndarray,
        threshold: float,
        clip: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the total cross-entropy and error count after each boosting iteration."""
        loss = np.zeros(len(self.roots))
        errors = np.zeros(len(self.roots), dtype=np.int64)
        for rows, nodes in self.leaves(inputs):
            with np.errstate(over="ignore"):
                scores = 1 / (1 + np.exp(-node_values.take(nodes).cumsum(axis=1)))
            churned = labels[rows, None] == 1
            loss -= np.log(
                np.where(churned, scores, 1 - scores).clip(clip, 1 - clip)
            ).sum(axis=0)
            errors += ((scores >= threshold) != churned).sum(axis=0)
        return loss, errors
