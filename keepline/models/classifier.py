"""Churn classifier: a Spark MLlib gradient-boosted tree model with logistic loss."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    get,
    lit,
    nanvl,
    struct,
    when,
)

from keepline.functions.columns import with_pushdown_barrier, generate_temp_column_names
from keepline.functions.measures import clip
from keepline.models import tree_walk
from keepline.models.binned_boosting import BinnedRows, fit_binned
from keepline.models.stored_trees import StoredTrees
from keepline.models.training_rows import TrainingRows, select_inputs, choose_num_tasks
from keepline.operators.features import FeatureList, number_or_null
from keepline.operators.predictions import apply_threshold
from keepline.operators.vectors import with_vector_from_array, with_vector
from keepline.schema import TREE_NODE_SCHEMA
from keepline.session import (
    checkpoint,
    make_scratch_path,
    limit_codegen_method_size,
    create_local_dataframe,
)
from keepline.sources import files

log = logging.getLogger(__name__)

# Default score for a model with no training data.
EVEN_ODDS = 0.5

# Sentinel for missing numeric values. The midpoint of two sentinels is still finite.
_EXTREME = 1e300

# At or above this row count, per-row work outweighs the overhead of launching Python tasks for each tree level.
BINNED_FROM_ROWS = 250_000
# Models trained on this many rows score large tables, where building MLlib vectors costs more than loading the nodes.
NODES_FROM_ROWS = 250_000


@dataclass(frozen=True)
class BoostingConfig:
    """Training parameters. MLlib doesn't regularise leaf values, so a minimum leaf size limits overfitting.

    ``max_fit_rows`` caps the training set at approximately that many rows, sampled by hash. ``tasks`` sets the
    number of partitions and by default scales with the row count; training is reproducible for a given value.
    ``cache_node_ids`` caches each row's node between tree levels instead of traversing from the root again. It
    never affects the result, and is disabled because caching costs more than traversal at the standard depths.

    At or above ``BINNED_FROM_ROWS`` rows, :mod:`keepline.models.binned_boosting` grows the trees by the same rules.
    It uses its own row and column sampling, and neither ``tasks`` nor ``cache_node_ids`` affects its result.
    """

    rounds: int = 100
    max_depth: int = 5
    learning_rate: float = 0.2
    subsample: float = 0.8
    colsample: float = 0.8
    seed: int = 42
    min_leaf_rows: int = 20
    max_fit_rows: int | None = None
    tasks: int | None = None
    cache_node_ids: bool = False


# Configs for holdout evaluation and for fitting from training files, respectively.
EVALUATION = BoostingConfig()
FROM_CHANNELS = BoostingConfig(
    max_depth=6, learning_rate=0.3, subsample=1.0, colsample=1.0
)


def _impute_low_and_high(numbers: Sequence[Column]) -> list[Column]:
    """Return two copies of each numeric column, with nulls replaced by a low and a high sentinel.

    MLlib doesn't support missing values. By choosing a copy, each split learns a default direction
    for them (Twala, Jones and Hand, 2008), so their actual values are never estimated.
    """
    clipped_cols = [clip(numeric_col, -_EXTREME, _EXTREME) for numeric_col in numbers]
    return [
        coalesce(numeric_col, lit(sentinel))
        for sentinel in (-_EXTREME, _EXTREME)
        for numeric_col in clipped_cols
    ]


def _with_input_vector(
    rows: DataFrame, features: FeatureList, encoded: bool
) -> tuple[DataFrame, str]:
    """Add the sparse input vector, built from the ``features`` array if ``encoded`` or else the processed columns."""
    [vector_col] = generate_temp_column_names(rows, "input", 1)
    if not encoded:
        return (
            with_vector(
                rows,
                vector_col,
                _impute_low_and_high(list(map(number_or_null, features.numbers))),
                features.slots(),
            ),
            vector_col,
        )
    numeric_cols = _impute_low_and_high(
        [nanvl(get("features", i), lit(None)) for i in range(len(features.numbers))]
    )
    indicators = F.slice(
        "features", len(features.numbers) + 1, len(features.indicators)
    )
    values = concat(array(*numeric_cols).cast("array<double>"), indicators)
    return (
        with_vector_from_array(
            rows, vector_col, values, len(numeric_cols) + len(features.indicators)
        ),
        vector_col,
    )


@dataclass(frozen=True)
class ChurnModel:
    """A fitted tree ensemble with its feature list, config and training row count (``rows``).

    ``inputs`` holds the input vector indices used in training, or None if all were used. With no training rows
    there are no trees, and every score is ``EVEN_ODDS``.
    """

    features: FeatureList
    settings: BoostingConfig
    trees: GBTClassificationModel | None = None
    rows: int = 0
    inputs: Sequence[int] | None = None

    def score(self, processed: DataFrame) -> DataFrame:
        """Add ``score``, the probability of churn, and ``prediction`` to processed customers."""
        return self._scored(processed, encoded=False)

    def score_encoded(self, encoded: DataFrame) -> DataFrame:
        """Add ``score`` and ``prediction`` to rows that already have a ``features`` array."""
        return self._scored(encoded, encoded=True)

    def score_with_mllib(self, processed: DataFrame) -> DataFrame:
        """Like :meth:`score`, but always use MLlib. Serves as a reference for validating node table scoring."""
        return self._scored(processed, encoded=False, by_nodes=False)

    def if_learned(self, score: str = "score") -> Column:
        """Return the score column, or null for an untrained model, so reports don't show the default as a result."""
        return when(lit(self.rows > 0), col(score))

    def _scored(
        self, rows: DataFrame, encoded: bool, by_nodes: bool = True
    ) -> DataFrame:
        if self.trees is None:
            return apply_threshold(rows.withColumn("score", lit(EVEN_ODDS)))
        if by_nodes and self.rows >= NODES_FROM_ROWS:
            indexed_trees = _to_indexed_trees(rows.sparkSession, self)
            feature_indices = list(map(int, indexed_trees.sources))
            if not feature_indices:
                score = indexed_trees.probability()
            elif encoded:
                score = indexed_trees.probability_of_array(
                    col("features"), len(self.features.names), feature_indices
                )
            else:
                score = indexed_trees.probability_from(
                    *self.features.columns_behind(feature_indices)
                )
            return apply_threshold(
                rows.withColumn("score", with_pushdown_barrier(score))
            )
        vectorized_df, vector_col = _with_input_vector(rows, self.features, encoded)
        [probability_col] = generate_temp_column_names(rows, "probabilities", 1)
        trees = (
            self.trees.copy()
            .setFeaturesCol(vector_col)
            .setProbabilityCol(probability_col)
            .setRawPredictionCol("")
        )
        scored_df = trees.setPredictionCol("").transform(
            select_inputs(vectorized_df, vector_col, self.inputs)
        )
        return apply_threshold(
            scored_df.withColumn(
                "score", with_pushdown_barrier(vector_to_array(probability_col)[1])
            ).drop(vector_col, probability_col)
        )


def fit_on_customers(
    customers: DataFrame, features: FeatureList, settings: BoostingConfig = EVALUATION
) -> ChurnModel:
    """Fit the classifier on processed customers that have a ``label``."""
    return prepare_trainer(customers, features, settings)(settings)


def train_classifier(
    encoded: DataFrame, features: FeatureList, settings: BoostingConfig = EVALUATION
) -> ChurnModel:
    """Fit the classifier on ``label`` and ``features`` columns, as read from training files."""
    return prepare_trainer(encoded, features, settings, encoded=True)(settings)


def prepare_trainer(
    rows: DataFrame,
    features: FeatureList,
    shared_settings: BoostingConfig = EVALUATION,
    encoded: bool = False,
) -> Callable[[BoostingConfig], ChurnModel]:
    """Prepare the training data once and return a reusable fit function.

    The data is prepared for fits with the ``max_fit_rows`` and ``tasks`` of ``shared_settings``.
    """
    with limit_codegen_method_size(rows.sparkSession):
        compact = TrainingRows.of(_compact(rows, features, encoded))
    if compact.total == 0:
        log.warning("there is nothing to learn from; every score will be %s", EVEN_ODDS)
        return partial(ChurnModel, features)
    if encoded and not compact.distinct.where(~col("input.regular")).isEmpty():
        vectorized_df, vector_col = _with_input_vector(rows, features, encoded)
        training_df = vectorized_df.select(
            col("label").cast("int"), col(vector_col).alias("input")
        )
        return partial(
            _fit_from_vectors,
            TrainingRows.of(training_df, shared_settings.max_fit_rows),
            features,
        )
    max_rows = (
        compact.total
        if shared_settings.max_fit_rows is None
        else shared_settings.max_fit_rows
    )
    if min(compact.total, max_rows) < BINNED_FROM_ROWS or not features.names:
        return partial(
            _fit_from_vectors,
            _to_training_vectors(compact, features).thinned(max_rows),
            features,
        )
    sampled_rows = compact.thinned(max_rows)
    return partial(
        _fit_from_bins,
        sampled_rows,
        BinnedRows.of(sampled_rows, features, _EXTREME, shared_settings.tasks),
        features,
    )


def _compact(rows: DataFrame, features: FeatureList, encoded: bool) -> DataFrame:
    """Select ``label`` and an ``input`` struct of numeric values and one category index per categorical column.

    A value with no matching category gets an index equal to the number of categories. The struct is much cheaper
    than an MLlib vector, but can't represent encoded rows with several indicators set for one column, or with an
    indicator other than 0 or 1. Those rows have ``regular`` set to false.
    """
    num_numeric = len(features.numbers)
    cardinalities = [len(values) for values in features.categories.values() if values]
    label = col("label").cast("int").alias("label")
    if encoded:
        return rows.select(
            label,
            _compact_array(col("features"), num_numeric, cardinalities).alias("input"),
        )
    category_indices = [
        coalesce(index, lit(cardinality))
        for index, cardinality in features.slots()
        if cardinality
    ]
    fields = [
        clip(number_or_null(c), -_EXTREME, _EXTREME).alias(f"number{n}")
        for n, c in enumerate(features.numbers)
    ]
    fields += [
        index.cast("int").alias(f"slot{n}") for n, index in enumerate(category_indices)
    ]
    return rows.select(
        label, struct(*fields, lit(True).alias("regular")).alias("input")
    )


def _compact_array(
    array_col: Column, num_numeric: int, cardinalities: Sequence[int]
) -> Column:
    """Build the :func:`_compact` struct from an array of ``num_numeric`` values followed by one-hot blocks."""
    field_types = {f"number{n}": "double" for n in range(num_numeric)} | {
        f"slot{n}": "int" for n in range(len(cardinalities))
    }
    field_types["regular"], end_offsets = "boolean", np.cumsum(
        [num_numeric, *cardinalities]
    )

    @arrow_udf(", ".join(f"{name} {dtype}" for name, dtype in field_types.items()))
    def to_compact_struct(batch: pa.Array) -> pa.Array:
        numeric_values, *one_hot_blocks = np.split(
            tree_walk.lists_to_matrix(batch, end_offsets[-1]), end_offsets[:-1], axis=1
        )
        fields = [
            pa.array(values, from_pandas=True)
            for values in numeric_values.clip(-_EXTREME, _EXTREME).T
        ]
        is_regular = batch.is_valid().to_numpy(zero_copy_only=False)
        for block in one_hot_blocks:
            is_set = block == 1
            has_category = is_set.any(axis=1)
            fields.append(
                pa.array(
                    np.where(has_category, is_set.argmax(axis=1), block.shape[1]),
                    pa.int32(),
                )
            )
            is_regular = is_regular & (np.count_nonzero(block, axis=1) == has_category)
        return pa.StructArray.from_arrays(
            [*fields, pa.array(is_regular)], list(field_types)
        )

    return to_compact_struct(array_col)


def _to_training_vectors(compact: TrainingRows, features: FeatureList) -> TrainingRows:
    numeric_cols = _impute_low_and_high(
        [col(f"number{n}") for n in range(len(features.numbers))]
    )
    cardinalities = [len(values) for values in features.categories.values() if values]
    category_slots = [
        (col(f"slot{n}"), cardinality) for n, cardinality in enumerate(cardinalities)
    ]
    vectorized_df = with_vector(
        compact.distinct.select("label", "copies", "input.*"),
        "input",
        numeric_cols,
        category_slots,
    )
    return TrainingRows(
        checkpoint(vectorized_df.select("label", "input", "copies")), compact.total
    )


def _fit_from_bins(
    compact: TrainingRows,
    binned: BinnedRows,
    features: FeatureList,
    settings: BoostingConfig,
) -> ChurnModel:
    sums = [*[0.0] * (2 * len(features.numbers)), *binned.indicator_rows]
    selected_indices = _select_input_indices(sums, features, settings)
    if (
        trees := fit_binned(binned, selected_indices, _build_estimator(settings))
    ) is None:
        return _fit_from_vectors(
            _to_training_vectors(compact, features), features, settings
        )
    return ChurnModel(
        features,
        settings,
        trees,
        compact.total,
        selected_indices if len(selected_indices) < len(sums) else None,
    )


def _fit_from_vectors(
    rows: TrainingRows, features: FeatureList, settings: BoostingConfig
) -> ChurnModel:
    if rows.total == 0:
        log.warning("there is nothing to learn from; every score will be %s", EVEN_ODDS)
        return ChurnModel(features, settings)
    sums = rows.sums()
    selected_indices = _select_input_indices(sums, features, settings)
    inputs = selected_indices if len(selected_indices) < len(sums) else None
    trees = _build_estimator(settings).fit(
        rows.laid_out(
            settings.tasks or choose_num_tasks(rows.total, len(selected_indices)),
            inputs,
        )
    )
    return ChurnModel(features, settings, trees, rows.total, inputs)


def _select_input_indices(
    sums: Sequence[float], features: FeatureList, settings: BoostingConfig
) -> list[int]:
    # Drop indicators set in fewer than min_leaf_rows rows: they can never be split on, but cost as much as any other.
    num_required = max(2 * len(features.numbers), 1)
    return [
        index
        for index, total in enumerate(sums)
        if index < num_required or total >= settings.min_leaf_rows
    ]


def _build_estimator(settings: BoostingConfig) -> GBTClassifier:
    return GBTClassifier(
        featuresCol="input",
        maxIter=settings.rounds,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        subsamplingRate=settings.subsample,
        featureSubsetStrategy=(
            "all" if settings.colsample >= 1 else str(settings.colsample)
        ),
        seed=settings.seed,
        minInstancesPerNode=settings.min_leaf_rows,
        cacheNodeIds=settings.cache_node_ids,
    )


def write_model(spark: SparkSession, model: ChurnModel, folder: str) -> None:
    """Write a model's trees, feature list and settings to a folder that doesn't already contain them."""
    if model.trees is not None:
        model.trees.write().session(spark).save(f"{folder}/trees")
    model.features.save(spark, f"{folder}/features.json")
    files.write_json(spark, f"{folder}/settings.json", asdict(model.settings))
    files.write_json(
        spark, f"{folder}/fit.json", {"rows": model.rows, "inputs": model.inputs}
    )


def save_model(spark: SparkSession, model: ChurnModel, folder: str) -> None:
    """Atomically save a model to a new folder."""
    lineage = {"model": model.trees and model.trees.uid}
    files.publish(
        spark,
        folder,
        lambda staging_dir: write_model(spark, model, staging_dir),
        lineage,
    )


def load_model(spark: SparkSession, folder: str) -> ChurnModel:
    """Load a saved model. The folder contains everything needed for scoring."""
    folder = files.resolve_path(spark, folder)
    fit_metadata = files.read_json(spark, f"{folder}/fit.json")
    return ChurnModel(
        FeatureList.load(spark, f"{folder}/features.json"),
        BoostingConfig(**files.read_json(spark, f"{folder}/settings.json")),
        (
            GBTClassificationModel.read().session(spark).load(f"{folder}/trees")
            if fit_metadata["rows"]
            else None
        ),
        **fit_metadata,
    )


def build_node_table(
    spark: SparkSession, model: ChurnModel, names: Sequence[str] | None = None
) -> DataFrame:
    """Convert the model to a node table that :class:`StoredTrees` can score, explain and evaluate per round.

    ``names`` overrides the feature names. A model without trees yields a single zero-valued leaf per round.
    """
    if model.trees is None:
        leaves = [
            (tree_id + 1, 1, None, None, None, 0.0)
            for tree_id in range(model.settings.rounds)
        ]
        return create_local_dataframe(spark, leaves, TREE_NODE_SCHEMA)
    # Python can only access MLlib tree nodes through the saved model. The config bounds the number collected.
    scratch_path = make_scratch_path(spark)
    model.trees.write().session(spark).save(scratch_path)
    nodes = {
        (row.treeID, row.nodeData.id): row.nodeData
        for row in spark.read.parquet(f"{scratch_path}/data").collect()
    }
    names = names or model.features.names
    num_numeric = len(model.features.numbers)
    node_rows = []
    for tree_id, weight in enumerate(model.trees.treeWeights):
        stack = [(0, 1)]
        while stack:
            node_id, node_no = stack.pop()
            node = nodes[tree_id, node_id]
            split = (None, None, None)
            if node.leftChild >= 0:
                # Values equal to the threshold go left in MLlib but right in the node table.
                threshold = math.nextafter(
                    node.split.leftCategoriesOrThreshold[0], math.inf
                )
                input_index = (
                    model.inputs[node.split.featureIndex]
                    if model.inputs
                    else node.split.featureIndex
                )
                missing_left = input_index < num_numeric
                split = (
                    names[input_index if missing_left else input_index - num_numeric],
                    threshold,
                    missing_left,
                )
                stack += [
                    (node.leftChild, 2 * node_no),
                    (node.rightChild, 2 * node_no + 1),
                ]
            # MLlib's margin is half the log-odds.
            node_rows.append(
                (tree_id + 1, node_no, *split, 2 * weight * node.prediction)
            )
    return create_local_dataframe(spark, node_rows, TREE_NODE_SCHEMA)


def _to_indexed_trees(spark: SparkSession, model: ChurnModel) -> StoredTrees:
    """Convert to :class:`StoredTrees` with features keyed by index, as a column and an indicator can share a name."""
    feature_ids = [str(index) for index in range(len(model.features.names))]
    return StoredTrees.load(
        build_node_table(spark, model, feature_ids), encoded_as=feature_ids
    )


def train_with_validation(
    train: DataFrame,
    validation: DataFrame,
    features: FeatureList,
    settings: BoostingConfig = FROM_CHANNELS,
) -> tuple[ChurnModel, DataFrame]:
    """Fit on ``train`` only, and report the training and validation loss after each boosting round."""
    model = train_classifier(train, features, settings)
    indexed_trees = _to_indexed_trees(train.sparkSession, model)

    def compute_round_metrics(rows: DataFrame, prefix: str) -> DataFrame:
        return indexed_trees.loss_by_tree(rows).select(
            col("tree_no").cast("int").alias("round_no"),
            col("n").alias(f"{prefix}_rows"),
            col("log_loss").alias(f"{prefix}_loss"),
            (col("errors") / col("n")).alias(f"{prefix}_error"),
        )

    rounds_df = create_local_dataframe(
        train.sparkSession,
        [(n,) for n in range(1, settings.rounds + 1)],
        "round_no int",
    )
    return model, (
        rounds_df.join(compute_round_metrics(train, "train"), "round_no", "left")
        .join(compute_round_metrics(validation, "validation"), "round_no", "left")
        .fillna(0, ["train_rows", "validation_rows"])
        .select(
            "round_no",
            "train_rows",
            "validation_rows",
            "train_loss",
            "validation_loss",
            "validation_error",
        )
    )
