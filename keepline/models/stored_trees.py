"""Inference for a gradient-boosted tree model stored as a table with one row per node.

Node 1 is the root of a tree and node k has children 2k and 2k+1. Values below a split's threshold
go left, and missing values follow ``missing_left``. Everything else goes right, including when the
threshold or that flag is null. Leaf values sum to the log-odds.

Spark handles cleaning, encoding, partitioning and aggregation; each task traverses the trees for its own
Arrow batches. As a SQL expression, a model with thousands of nodes would be too large for Spark to compile well.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exp,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
)

from keepline.functions.columns import column
from keepline.functions.measures import LOSS_CLIP, THRESHOLD
from keepline.models import tree_walk
from keepline.operators.features import FeatureList
from keepline.operators.predictions import apply_threshold
from keepline.schema import CATEGORICAL_COLUMNS, KEY, NUMERIC_COLUMNS

# Pickle the traversal module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(tree_walk)

# Every executor gets the whole model; at this size that is about 150 MB.
MAX_NODES = 1_000_000


@dataclass(frozen=True)
class StoredTrees:
    """A loaded model. ``credits`` holds each source column's cumulative contribution along the path to each node."""

    tree_numbers: Sequence[int]
    forest: tree_walk.Forest
    values: np.ndarray
    inputs: Column
    sources: Sequence[str]
    credits: np.ndarray

    @classmethod
    def load(
        cls,
        nodes: DataFrame,
        encoded_as: Sequence[str] | None = None,
        fitted_on: FeatureList | None = None,
    ) -> StoredTrees:
        """Load a node table whose features are processed numeric columns or one-hot indicators ``<column>_<value>``.

        ``fitted_on`` is the training feature list, which identifies any additional columns the model reads. If
        ``encoded_as`` is given, the model instead reads a ``features`` array whose elements have those names.
        """
        rows = nodes.orderBy("tree_no", "node_no").take(MAX_NODES + 1)
        if len(rows) > MAX_NODES:
            raise ValueError(f"a stored model may have at most {MAX_NODES} nodes")
        node_index = {
            (row.tree_no, row.node_no): index for index, row in enumerate(rows)
        }
        if len(node_index) < len(rows):
            raise ValueError("a stored model may hold each node only once")
        features = sorted({row.feature for row in rows if row.feature is not None})
        resolved_features = {
            feature: _resolve_feature(feature, encoded_as, fitted_on)
            for feature in features
        }
        sources = sorted({source for source, _ in resolved_features.values()})
        feature_index = {feature: index for index, feature in enumerate(features)}

        values = np.array([row.node_value for row in rows], dtype=float)
        left = np.arange(len(rows))
        slot = np.zeros(len(rows), dtype=np.intp)
        threshold = np.full(len(rows), np.nan)
        contribs = np.zeros((len(rows), len(sources)))
        for index, row in enumerate(rows):
            if row.feature is None:
                continue
            children = [
                node_index.get((row.tree_no, 2 * row.node_no + side)) for side in (0, 1)
            ]
            if None in children:
                raise ValueError(
                    f"node {row.node_no} of tree {row.tree_no} lacks a child"
                )
            left[index] = children[0]
            threshold[index] = (
                np.finfo(float).min if row.threshold is None else row.threshold
            )
            slot[index] = feature_index[row.feature] + (
                0 if row.missing_left else len(features)
            )
            contribs[children] = contribs[index]
            contribs[children, sources.index(resolved_features[row.feature][0])] += (
                values[children] - values[index]
            )

        roots = {
            tree_no: index
            for (tree_no, node_no), index in node_index.items()
            if node_no == 1
        }
        depth = max(
            (row.node_no.bit_length() for row in rows if row.feature is not None),
            default=0,
        )
        forest = tree_walk.Forest(
            np.array(list(roots.values()), dtype=np.intp), left, slot, threshold, depth
        )
        inputs = F.array(
            *[value.cast("double") for _, value in resolved_features.values()]
            or [lit(0.0)]
        )
        return cls(list(roots), forest, values, inputs, sources, contribs)

    def probability(self, inputs: Column | None = None) -> Column:
        """Return the churn probability from the processed customer columns, or from precomputed ``inputs``."""
        forest, values = self.forest, self.values

        @arrow_udf("double")
        def log_odds(rows: pa.Array) -> pa.Array:
            return pa.array(forest.leaf_sums(rows, values))

        return 1 / (1 + exp(-log_odds(self.inputs if inputs is None else inputs)))

    def probability_from(
        self, columns: Sequence[Column], feature_specs: Sequence[tuple[int, str | None]]
    ) -> Column:
        """Compute :meth:`probability` from numeric and string columns.

        Tasks encode them with :func:`tree_walk.build_input_matrix`, so a string column is sent to Python as one
        value per row instead of one per indicator.
        """
        forest, values = self.forest, self.values

        @arrow_udf("double")
        def log_odds(*batch: pa.Array) -> pa.Array:
            return pa.array(
                forest.leaf_sums(
                    tree_walk.build_input_matrix(batch, feature_specs), values
                )
            )

        return 1 / (1 + exp(-log_odds(*columns)))

    def probability_of_array(
        self, array: Column, width: int, places: Sequence[int]
    ) -> Column:
        """Compute :meth:`probability` from arrays of length ``width``; tasks select the feature indices ``places``."""
        forest, values = self.forest, self.values

        @arrow_udf("double")
        def log_odds(lists: pa.Array) -> pa.Array:
            return pa.array(
                forest.leaf_sums(
                    tree_walk.lists_to_matrix(lists, width)[:, places], values
                )
            )

        return 1 / (1 + exp(-log_odds(array)))

    def score(self, processed: DataFrame) -> DataFrame:
        """Add ``score`` and ``prediction`` columns. Also supports streaming DataFrames."""
        return apply_threshold(processed.withColumn("score", self.probability()))

    def explain(self, processed: DataFrame, max_reasons: int = 3) -> DataFrame:
        """Return the columns with the largest positive log-odds contributions along each customer's decision paths."""
        forest = self.forest
        node_contributions = self.credits

        @arrow_udf("array<double>")
        def contributions(inputs: pa.Array) -> pa.Array:
            sums = forest.leaf_sums(inputs, node_contributions)
            return pa.ListArray.from_arrays(
                np.arange(len(sums) + 1, dtype=np.int32) * sums.shape[1], sums.ravel()
            )

        ranked_reasons = sort_array(
            F.array(
                *[
                    struct(
                        (-get("contributions", index)).alias("lowering"),
                        lit(name).alias("name"),
                    )
                    for index, name in enumerate(self.sources or [""])
                ]
            )
        )
        return (
            processed.select(KEY, contributions(self.inputs).alias("contributions"))
            .select(
                KEY,
                posexplode(F.slice(ranked_reasons, 1, max_reasons)).alias(
                    "place", "reason"
                ),
            )
            .filter(col("reason.lowering") < 0)
            .select(
                KEY,
                (col("place") + 1).alias("reason_rank"),
                col("reason.name").alias("source_column"),
                (-col("reason.lowering")).alias("contribution"),
            )
        )

    def loss_by_tree(self, labelled: DataFrame) -> DataFrame:
        """Compute the mean log loss and error count after each boosting iteration, on rows with a ``label``."""
        forest = self.forest
        values = self.values
        tree_numbers = np.array(self.tree_numbers, dtype=np.int64)
        threshold, clip = THRESHOLD, LOSS_CLIP

        def sum_per_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                loss, errors = forest.losses(
                    batch["inputs"], batch["label"].to_numpy(), values, threshold, clip
                )
                row_counts = np.full(len(tree_numbers), batch.num_rows, dtype=np.int64)
                yield pa.record_batch(
                    [tree_numbers, row_counts, loss, errors],
                    ["tree_no", "n", "loss", "errors"],
                )

        return (
            labelled.select(self.inputs.alias("inputs"), "label")
            .mapInArrow(
                sum_per_tree, "tree_no bigint, n bigint, loss double, errors bigint"
            )
            .groupBy("tree_no")
            .agg(
                F.sum("n").alias("n"),
                (F.sum("loss") / F.sum("n")).alias("log_loss"),
                F.sum("errors").alias("errors"),
            )
        )


def _resolve_feature(
    feature: str, encoded_as: Sequence[str] | None, fitted_on: FeatureList | None
) -> tuple[str, Column]:
    """Return a feature's source column and value expression. An indicator matching no categorical column is 0."""
    if encoded_as is not None:
        return feature, get("features", encoded_as.index(feature))
    if feature in (fitted_on.numbers if fitted_on else NUMERIC_COLUMNS):
        return feature, column(feature)
    if fitted_on:
        source, value = fitted_on.indicators[
            fitted_on.names.index(feature) - len(fitted_on.numbers)
        ]
        return source, column(source).eqNullSafe(value)
    for source in CATEGORICAL_COLUMNS:
        if feature.startswith(f"{source}_"):
            return source, column(source).eqNullSafe(feature.removeprefix(f"{source}_"))
    return feature.partition("_")[0], lit(0.0)
