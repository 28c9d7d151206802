"""Gradient boosting for large datasets, using MLlib's algorithm and model format on compact blocks of bin indices.

MLlib stores several objects per row and scans every one-hot feature of every row at each tree level. Here a row
takes about 20 bytes, a categorical column needs one bin index regardless of cardinality, and histogram subtraction
means only the smaller of two sibling nodes is aggregated. Each level is still one Spark job over all rows, and the
driver receives only per-node histograms.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from keepline.models import row_blocks
from keepline.models.training_rows import TrainingRows
from keepline.operators.features import FeatureList
from keepline.session import (
    checkpoint,
    get_parallelism,
    create_local_dataframe,
    temporary_folder,
)

# Pickle the executor-side code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(row_blocks)

# Sample size for the quantiles used as split thresholds, as in MLlib.
_THRESHOLD_SAMPLE_ROWS = 10_000
_MAX_BINS = 32
_CODES_PER_GROUP = 2_048
# A task's histograms take 16 bytes per (node, code) cell.
_MAX_HISTOGRAM_CELLS = 1 << 23
_MIN_ROWS_PER_TASK = 200_000
_MAX_ROWS_PER_TASK = 8_000_000
_TREE_REDUCE_THRESHOLD = 64

_NODE_DATA_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


@dataclass(frozen=True)
class _BinLayout:
    """Flat layout of all bins: numeric columns, binned by ``thresholds``, followed by categorical columns."""

    thresholds: Sequence[np.ndarray]
    widths: Sequence[int]

    @classmethod
    def learn(
        cls,
        rows: TrainingRows,
        features: FeatureList,
        max_bins: int,
        max_magnitude: float,
    ) -> _BinLayout:
        num_numeric = len(features.numbers)
        thresholds = []
        sample = (
            rows.thinned(_THRESHOLD_SAMPLE_ROWS)
            .distinct.select("input", "copies")
            .collect()
        )
        numeric_values = np.array(
            [values[:num_numeric] for values, _ in sample], float
        ).reshape(len(sample), num_numeric)
        for column in np.repeat(
            numeric_values, [copies for _, copies in sample], axis=0
        ).T:
            values, counts = np.unique(
                column[np.abs(column) < max_magnitude], return_counts=True
            )
            cut_indices = np.arange(len(values) - 1)
            if len(values) > max_bins:
                quantiles = np.searchsorted(
                    counts.cumsum(), np.arange(1, max_bins) * counts.sum() / max_bins
                )
                cut_indices = np.unique(quantiles.clip(max=len(values) - 2))
            # The two outer thresholds separate missing and infinite values from finite ones.
            thresholds.append(
                np.unique(
                    [
                        -max_magnitude / 2,
                        *(values[cut_indices] + values[cut_indices + 1]) / 2,
                        max_magnitude / 2,
                    ]
                )
            )
        return cls(
            thresholds,
            [len(values) for values in features.categories.values() if values],
        )

    @cached_property
    def sizes(self) -> list[int]:
        return [
            *(len(edges) + 2 for edges in self.thresholds),
            *(width + 1 for width in self.widths),
        ]

    @cached_property
    def starts(self) -> np.ndarray:
        return np.cumsum([0, *self.sizes])

    @cached_property
    def groups(self) -> list[list[int]]:
        groups = []
        for size in self.sizes:
            if not groups or math.prod(groups[-1]) * size > _CODES_PER_GROUP:
                groups.append([])
            groups[-1].append(size)
        return groups

    @cached_property
    def splits(self) -> list[tuple[int, float, int, int]]:
        """All candidate splits, as (feature index, threshold, column index, bin index within the column)."""
        num_numeric = len(self.thresholds)
        numeric_splits = [
            (i, t, i % num_numeric, j)
            for i in range(2 * num_numeric)
            for j, t in enumerate(self.thresholds[i % num_numeric])
        ]
        category_bins = [
            (num_numeric + i, bin_idx)
            for i, width in enumerate(self.widths)
            for bin_idx in range(width)
        ]
        return [
            *numeric_splits,
            *(
                (2 * num_numeric + i, 0.5, col_idx, bin_idx)
                for i, (col_idx, bin_idx) in enumerate(category_bins)
            ),
        ]

    def left_sums(self, histogram: np.ndarray) -> np.ndarray:
        """Return the left child's histogram total for each candidate in ``splits``."""
        columns = np.split(histogram, self.starts[1:-1])
        num_numeric = len(self.thresholds)
        prefix_sums = [column[:-2].cumsum() for column in columns[:num_numeric]]
        with_missing = [sums + column[-1] for sums, column in zip(prefix_sums, columns)]
        return np.concatenate(
            [
                *with_missing,
                *prefix_sums,
                *(column.sum() - column[:-1] for column in columns[num_numeric:]),
            ]
        )

    def divide(
        self, bin_mask: np.ndarray, split_idx: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split a node's bin mask into the masks of its left and right children."""
        feature_idx, _, col_idx, bin_idx = self.splits[split_idx]
        num_numeric = len(self.thresholds)
        bins = np.arange(self.sizes[col_idx])
        goes_left = (
            (bins <= bin_idx) | ((bins == bins[-1]) & (feature_idx < num_numeric))
            if col_idx < num_numeric
            else bins != bin_idx
        )
        left = bin_mask.copy()
        right = bin_mask.copy()
        col_slice = slice(self.starts[col_idx], self.starts[col_idx + 1])
        left[col_slice] &= goes_left
        right[col_slice] &= ~goes_left
        return left, right


@dataclass
class _Node:
    """A tree node with its bin mask in ``flags``. Its children are at ``left`` and ``left + 1`` in the node list."""

    flags: np.ndarray
    rows: float = 0.0
    value: float = 0.0
    gain: float = -1.0
    split: int = -1
    left: int = -1


@dataclass(frozen=True)
class BinnedRows:
    """Binned training data, checkpointed in ``parts`` and reusable across model fits.

    ``indicator_rows`` holds the number of rows in which each one-hot feature is set.
    """

    bins: _BinLayout
    parts: DataFrame
    indicator_rows: Sequence[float]

    @classmethod
    def of(
        cls,
        rows: TrainingRows,
        features: FeatureList,
        max_magnitude: float,
        num_tasks: int | None = None,
    ) -> BinnedRows:
        """Bin rows whose ``input`` struct holds numeric values, bounded by ``max_magnitude``, and category indices.

        Fitted models do not depend on ``num_tasks``.
        """
        bins = _BinLayout.learn(rows, features, _MAX_BINS, max_magnitude)
        num_tasks = num_tasks or _choose_num_tasks(
            rows.total, get_parallelism(rows.distinct.sparkSession)
        )
        packed_df = checkpoint(_pack_rows(rows, bins).repartition(num_tasks))
        root = _Node(np.ones(bins.starts[-1], bool))
        [histogram] = _compute_histograms(
            _load_blocks(packed_df, bins.groups), bins.groups, [root], draw=1, share=1.0
        )
        category_counts = np.split(histogram.real, bins.starts[1:-1])[
            len(bins.thresholds) :
        ]
        return cls(
            bins,
            packed_df,
            [count for counts in category_counts for count in counts[:-1]],
        )


def fit_binned(
    rows: BinnedRows, feature_indices: Sequence[int], estimator: GBTClassifier
) -> GBTClassificationModel | None:
    """Fit gradient-boosted trees on the features in ``feature_indices`` using the params of ``estimator``.

    Returns None if a level's histograms could exceed the per-task size limit, in which case MLlib must be used.
    """
    spark = rows.parts.sparkSession
    bins = rows.bins
    groups = rows.bins.groups
    if (
        2 ** estimator.getMaxDepth() * sum(map(math.prod, groups))
        > _MAX_HISTOGRAM_CELLS
    ):
        return None
    block_rdds = [_load_blocks(rows.parts, groups)]
    rng = np.random.default_rng(estimator.getSeed() % 2**64)
    trees = []
    try:
        for iteration in range(estimator.getMaxIter()):
            blocks = block_rdds[-1].persist(StorageLevel.MEMORY_AND_DISK_DESER)
            if iteration and iteration % estimator.getCheckpointInterval() == 0:
                blocks.checkpoint()
            # MLlib fits the first tree to the labels (half the initial residuals) and gives it weight 1.
            scale, weight = (1.0, estimator.getStepSize()) if iteration else (0.5, 1.0)
            nodes = _grow_tree(blocks, bins, feature_indices, estimator, rng, scale)
            trees.append((weight, _to_mllib_nodes(nodes, bins, feature_indices)))
            block_rdds.append(_update_margins(blocks, groups, nodes, weight))
            if len(block_rdds) > 2:
                block_rdds.pop(0).unpersist()
    finally:
        for blocks in block_rdds:
            blocks.unpersist()
    return _to_mllib_model(spark, trees, len(feature_indices), estimator)


def _choose_num_tasks(num_rows: int, parallelism: int) -> int:
    """Use as few full task waves as possible (fewer tasks for small inputs), since every level relaunches them."""
    return min(
        math.ceil(num_rows / _MIN_ROWS_PER_TASK),
        parallelism * math.ceil(num_rows / (parallelism * _MAX_ROWS_PER_TASK)),
    )


def _pack_rows(rows: TrainingRows, bins: _BinLayout) -> DataFrame:
    """Bin the rows and serialize them as small matrices in a binary column."""
    thresholds = bins.thresholds
    groups = bins.groups
    num_columns = len(bins.sizes)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            label, row_hash, copies, *values = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            binned = row_blocks.bin_columns(values[:num_columns], thresholds)
            for matrix in row_blocks.pack_rows(binned, groups, label, row_hash, copies):
                yield pa.record_batch([pa.array([matrix.tobytes()])], ["part"])

    row_hash = xxhash64("label", "input").alias("lot")
    return rows.distinct.select("label", row_hash, "copies", "input.*").mapInArrow(
        pack_partition, "part binary"
    )


def _load_blocks(packed_df: DataFrame, groups: row_blocks.ColumnGroups) -> RDD:
    matrices = packed_df.rdd.map(
        lambda row: np.frombuffer(row.part, np.uint32).reshape(-1, len(groups) + 2)
    )
    return matrices.mapPartitions(
        lambda partition: row_blocks.blocks_of(partition, groups)
    )


def _compute_histograms(
    blocks: RDD,
    groups: row_blocks.ColumnGroups,
    nodes: list[_Node],
    draw: int,
    share: float,
) -> np.ndarray:
    leaf_masks = np.array([node.flags for node in nodes])
    partial_histograms = blocks.mapPartitions(
        lambda partition: [
            row_blocks.histograms(partition, groups, leaf_masks, draw, share)
        ]
    )
    return (
        partial_histograms.treeReduce(add)
        if blocks.getNumPartitions() > _TREE_REDUCE_THRESHOLD
        else sum(partial_histograms.collect())
    )


def _update_margins(
    blocks: RDD, groups: row_blocks.ColumnGroups, nodes: list[_Node], weight: float
) -> RDD:
    leaf_masks = np.array([node.flags for node in nodes if node.left < 0])
    leaf_values = np.array([weight * node.value for node in nodes if node.left < 0])
    return blocks.mapPartitions(
        lambda partition: row_blocks.update_margins(
            partition, groups, leaf_masks, leaf_values
        )
    )


def _grow_tree(
    blocks: RDD,
    bins: _BinLayout,
    feature_indices: Sequence[int],
    estimator: GBTClassifier,
    rng: np.random.Generator,
    scale: float,
) -> list[_Node]:
    """Grow a regression tree level by level on the residuals times ``scale``, maximising variance reduction."""
    sample_seed = int(rng.integers(2**32)) | 1
    subsampling_rate = estimator.getSubsamplingRate()
    min_instances = estimator.getMinInstancesPerNode()
    strategy = estimator.getFeatureSubsetStrategy()
    split_features = np.array([split[0] for split in bins.splits])
    subset_size = (
        len(feature_indices)
        if strategy == "all"
        else math.ceil(float(strategy) * len(feature_indices))
    )

    def make_node(bin_mask: np.ndarray, total: complex) -> _Node:
        return _Node(bin_mask, total.real, scale * total.imag / max(total.real, 1))

    root_mask = np.ones(bins.starts[-1], bool)
    [histogram] = _compute_histograms(
        blocks, bins.groups, [_Node(root_mask)], sample_seed, subsampling_rate
    )
    nodes = [make_node(root_mask, histogram[: bins.sizes[0]].sum())]
    level = [(nodes[0], histogram)]
    for depth in range(1, estimator.getMaxDepth() + 1):
        node_splits = []
        for node, histogram in level:
            total, left = histogram[: bins.sizes[0]].sum(), bins.left_sums(histogram)
            right = total - left
            in_subset = np.isin(
                split_features, rng.choice(feature_indices, subset_size, replace=False)
            )
            mean_diff = scale * (
                left.imag / left.real.clip(1) - right.imag / right.real.clip(1)
            )
            gains = mean_diff**2 * left.real * right.real / max(total.real, 1) ** 2
            gains *= (
                in_subset & (left.real >= min_instances) & (right.real >= min_instances)
            )
            if gains[best := gains.argmax()] > 0:
                node.gain, node.split, node.left = gains[best], best, len(nodes)
                nodes += map(
                    make_node, bins.divide(node.flags, best), (left[best], right[best])
                )
                node_splits.append(
                    (histogram, *sorted(nodes[-2:], key=lambda child: child.rows))
                )
        if not node_splits or depth == estimator.getMaxDepth():
            break
        smaller_hists = _compute_histograms(
            blocks,
            bins.groups,
            [smaller for _, smaller, _ in node_splits],
            sample_seed,
            subsampling_rate,
        )
        level = []
        for (parent_hist, smaller, larger), smaller_hist in zip(
            node_splits, smaller_hists
        ):
            level += [(smaller, smaller_hist), (larger, parent_hist - smaller_hist)]
    return nodes


def _to_mllib_nodes(
    nodes: list[_Node], bins: _BinLayout, feature_indices: Sequence[int]
) -> list[tuple]:
    """Convert nodes to MLlib's saved format. Impurities are NaN because splitting doesn't need squared residuals."""
    node_rows = []
    for node_id, node in enumerate(nodes):
        split_fields = -1, -1, (-1, [], -1)
        if node.left >= 0:
            feature_idx, threshold, *_ = bins.splits[node.split]
            split_fields = (
                node.left,
                node.left + 1,
                (feature_indices.index(feature_idx), [threshold], -1),
            )
        impurity_stats = [node.rows, node.rows * node.value, math.nan]
        node_rows.append(
            (
                node_id,
                node.value,
                math.nan,
                impurity_stats,
                int(node.rows),
                node.gain,
                *split_fields,
            )
        )
    return node_rows


def _to_mllib_model(
    spark: SparkSession,
    trees: list[tuple[float, list[tuple]]],
    width: int,
    estimator: GBTClassifier,
) -> GBTClassificationModel:
    """Write the trees in MLlib's saved format and load them as a model, the only way MLlib accepts external trees."""
    params = {param.name: value for param, value in estimator.extractParamMap().items()}

    def build_metadata(
        class_name: str, uid: str, params: dict, **extra_fields: int
    ) -> str:
        base_fields = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": uid,
        }
        return json.dumps(
            {**base_fields, "paramMap": params, "defaultParamMap": {}, **extra_fields}
        )

    model_metadata = build_metadata(
        "classification.GBTClassificationModel",
        estimator.uid,
        params,
        numFeatures=width,
        numTrees=len(trees),
    )
    trees_metadata = [
        (
            tree_id,
            build_metadata(
                "regression.DecisionTreeRegressionModel",
                f"{estimator.uid}_{tree_id}",
                {},
            ),
            weight,
        )
        for tree_id, (weight, _) in enumerate(trees)
    ]
    node_rows = [
        (tree_id, node) for tree_id, (_, tree) in enumerate(trees) for node in tree
    ]
    with temporary_folder(spark) as model_path:
        create_local_dataframe(spark, [(model_metadata,)], "value string").write.text(
            f"{model_path}/metadata"
        )
        create_local_dataframe(
            spark, trees_metadata, "treeID int, metadata string, weights double"
        ).write.parquet(f"{model_path}/treesMetadata")
        create_local_dataframe(spark, node_rows, _NODE_DATA_SCHEMA).write.parquet(
            f"{model_path}/data"
        )
        return GBTClassificationModel.read().session(spark).load(model_path)
