"""Deterministic partitioning of training data for gradient-boosted trees.

MLlib samples rows by position, so training is reproducible only if every row has a fixed position. Here the position
depends only on the row values and the row count, not on IDs, input partitioning or cluster size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from keepline.functions.columns import generate_temp_column_names
from keepline.session import checkpoint

# Every tree level is one Spark job, so a smaller task costs more to start than it saves.
_MIN_ROWS_PER_TASK = 20_000
# Scheduling overhead per task, expressed as the number of rows a task processes in that time.
_TASK_OVERHEAD_ROWS = 1_000
# MLlib caches a bin index for every row and feature, including zeros. This many take 256 MB.
_MAX_CELLS_PER_TASK = 1 << 26


def choose_num_tasks(num_rows: int, num_features: int) -> int:
    """Return the number of training tasks: 10 for 200,000 rows, 40 for 1.6 million and 1,000 for a billion.

    A tree level costs about ``num_rows / tasks`` in compute plus ``tasks`` in scheduling, so the optimum grows with
    the square root of the row count.
    """
    optimal_tasks = min(
        num_rows / _MIN_ROWS_PER_TASK, math.sqrt(num_rows / _TASK_OVERHEAD_ROWS)
    )
    return max(
        math.ceil(optimal_tasks),
        math.ceil(num_rows * num_features / _MAX_CELLS_PER_TASK),
        1,
    )


def select_inputs(
    df: DataFrame, vector_col: str, indices: Sequence[int] | None
) -> DataFrame:
    """Slice a vector column to the given ascending ``indices``. None keeps all features."""
    if indices is None:
        return df
    [temp_col] = generate_temp_column_names(df, "kept", 1)
    sliced = VectorSlicer(
        inputCol=vector_col, outputCol=temp_col, indices=list(indices)
    ).transform(df)
    return (
        sliced.drop(vector_col)
        .withColumnRenamed(temp_col, vector_col)
        .withMetadata(vector_col, {})
    )


@dataclass(frozen=True)
class TrainingRows:
    """A training set of ``total`` rows, stored as distinct (``label``, ``input``) pairs with counts in ``copies``.

    Duplicates are aggregated map-side before the shuffle, so heavily repeated rows do not cause skew.
    """

    distinct: DataFrame
    total: int

    @classmethod
    def of(cls, df: DataFrame, at_most: int | None = None) -> TrainingRows:
        """Read ``label`` and ``input`` in a single pass, optionally downsampling by hash to about ``at_most`` rows."""
        all_rows = cls._stored(
            df.groupBy("label", "input").agg(count("*").alias("copies"))
        )
        return all_rows if at_most is None else all_rows.thinned(at_most)

    def thinned(self, at_most: int) -> TrainingRows:
        """Downsample deterministically by hash to about ``at_most`` rows."""
        if self.total <= at_most:
            return self
        rounding_offset = xxhash64(lit("kept"), "label", "input") / 2.0**64 + 0.5
        sampled_copies = floor(col("copies") * (at_most / self.total) + rounding_offset)
        return self._stored(
            self.distinct.withColumn("copies", sampled_copies).filter(col("copies") > 0)
        )

    @classmethod
    def _stored(cls, distinct: DataFrame) -> TrainingRows:
        distinct = checkpoint(distinct)
        return cls(distinct, distinct.agg(F.sum("copies")).first()[0] or 0)

    def sums(self) -> np.ndarray:
        """Return each feature's L1 norm, which for an indicator is the number of rows where it is set."""
        return (
            self.distinct.agg(Summarizer.normL1(col("input"), col("copies")))
            .first()[0]
            .toArray()
        )

    def laid_out(self, tasks: int, indices: Sequence[int] | None = None) -> DataFrame:
        """Return all rows in ``tasks`` balanced partitions, checkpointed so their order survives executor loss.

        A row's copies are distributed round-robin, starting at a partition determined by its hash. At most one record
        per distinct row and partition is shuffled, and it is exploded back into its copies after the shuffle.
        """
        copies, offset = col("copies"), col("turn")
        hashed = select_inputs(
            self.distinct.withColumn("lot", xxhash64("label", "input")),
            "input",
            indices,
        )
        salted = hashed.withColumn(
            "turn", explode(sequence(lit(0), least(copies, lit(tasks)) - 1))
        )
        shuffled = salted.repartitionById(
            tasks, ((pmod("lot", lit(tasks)) + offset) % tasks).cast("int")
        )
        replicas = explode(
            array_repeat(lit(0), ceil((copies - offset) / tasks).cast("int"))
        )
        return checkpoint(
            shuffled.sortWithinPartitions("lot")
            .withColumn("copy", replicas)
            .select("label", "input")
        )
