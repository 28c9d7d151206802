"""Shared helpers for corpus operators: materialized intermediate tables, row keys and bounded sampling."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from contextvars import ContextVar
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    create_map,
    lit,
    row_number,
    struct,
    xxhash64,
)

from keepline.functions.columns import with_pushdown_barrier
from keepline.llm.bloom import build_bloom_filter
from keepline.session import make_scratch_path, settings

BROADCAST_BYTES = 16 << 20
MAX_CLASSES = 1_000
_DROP_FINISHED_SHUFFLES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_materialized_paths: ContextVar[list[str]] = ContextVar("written")


@dataclass(frozen=True)
class MaterializedTable:
    """A table in shared scratch storage, with the metrics collected while it was written."""

    df: DataFrame
    rows: int
    measures: dict

    def is_small(self, row_bytes: float = 64) -> bool:
        """Return whether the table is small enough to broadcast, assuming about ``row_bytes`` per row."""
        return self.rows * row_bytes <= BROADCAST_BYTES

    def for_join(self, *columns: str, row_bytes: float = 64) -> DataFrame:
        """Return the table or selected columns with a broadcast hint if :meth:`is_small`, else a sort-merge hint."""
        df = self.df.select(*columns) if columns else self.df
        return broadcast(df) if self.is_small(row_bytes) else df.hint("merge")


def materialize_table(df: DataFrame, **measures: Column) -> MaterializedTable:
    """Compute ``df`` once into shared scratch storage, where it survives executor loss, and clean up its shuffle files.

    ``measures`` are aggregate metrics to collect during the write.
    """
    spark = df.sparkSession
    observation = Observation()
    path = make_scratch_path(spark)
    _materialized_paths.get([]).append(path)
    metric_exprs = [expr.alias(name) for name, expr in measures.items()]
    with settings(spark, _DROP_FINISHED_SHUFFLES):
        df.observe(
            observation, F.count("*").alias("rows"), *metric_exprs
        ).write.parquet(path)
    return MaterializedTable(
        spark.read.schema(df.schema).parquet(path),
        observation.get["rows"],
        observation.get,
    )


def run_steps(
    first: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``steps`` in order, materializing the result of each.

    After each step, all earlier tables that :func:`materialize_table` wrote during this call are deleted, so
    scratch storage holds at most two copies of the corpus regardless of the number of steps.
    """
    paths: list[str] = []
    token = _materialized_paths.set(paths)
    result_df = first
    try:
        for step in steps:
            result_df = materialize_table(step(result_df)).df
            while len(paths) > 1:
                stale_path = first.sparkSession._jvm.org.apache.hadoop.fs.Path(
                    paths.pop(0)
                )
                stale_path.getFileSystem(
                    first.sparkSession._jsparkSession.sessionState().newHadoopConf()
                ).delete(stale_path, True)
    finally:
        _materialized_paths.reset(token)
    return result_df


def make_temp_column_names(
    df: DataFrame, *prefixes: str, besides: Iterable[str] = ()
) -> list[str]:
    """Generate temporary column names that don't collide with those in ``df`` or ``besides``, ignoring case."""
    reserved = {name.lower() for name in (*df.columns, *besides)}
    return [
        next(
            name for suffix in count() if (name := f"_{prefix}{suffix}") not in reserved
        )
        for prefix in prefixes
    ]


def row_key(id_col: str, text_col: str) -> Column:
    """Build a compact key that identifies a document even if its ID is null or duplicated. Identical rows share it."""
    return struct(
        col(id_col).cast("long").alias("id"), xxhash64(text_col).alias("text_hash")
    )


def join_by_row_key(
    docs: DataFrame,
    found: MaterializedTable,
    id_col: str,
    text_col: str,
    how: str,
    row_bytes: float = 64,
) -> DataFrame:
    """Join documents to a lookup table with a ``key`` column of :func:`row_key` values.

    The table's other columns overwrite document columns with the same names. If it is too large to broadcast
    but its keys fit in a Bloom filter, only the documents that pass the filter are shuffled.
    """
    value_cols = [
        name for name in found.df.columns if name != "key" and how in ("inner", "left")
    ]
    left_key, right_key, hash_col = make_temp_column_names(
        docs, "row_key", "found_key", "hashed", besides=value_cols
    )
    keyed_df = docs.withColumn(left_key, row_key(id_col, text_col)).drop(*value_cols)

    def join_on_key(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(
            right.withColumnRenamed("key", right_key),
            col(left_key) == col(right_key),
            how,
        ).drop(left_key, right_key)

    lookup_df = found.for_join("key", *value_cols, row_bytes=row_bytes)
    if found.is_small(row_bytes) or not (
        might_contain := build_bloom_filter(
            found.df.select(xxhash64("key")), found.rows
        )
    ):
        return join_on_key(keyed_df, lookup_df)
    hashed_df = keyed_df.withColumn(hash_col, with_pushdown_barrier(xxhash64(left_key)))
    is_candidate = might_contain(col(hash_col))
    return (
        join_on_key(hashed_df.filter(is_candidate), lookup_df)
        .union(join_on_key(hashed_df.filter(~is_candidate), lookup_df.limit(0)))
        .drop(hash_col)
    )


def bounded_sample(
    df: DataFrame, size: int, draw: Column, per: str | None = None
) -> DataFrame:
    """Sample up to ``size`` rows with the lowest hash of ``draw``, overall or for each non-null value of ``per``.

    The sample is independent of partitioning. Rows are prefiltered by hash and deduplicated before ranking, so no task
    ranks much more than the sample. Raises ``ValueError`` if ``per`` has more than ``MAX_CLASSES`` distinct values.
    """
    strata_df = df.withColumns(
        {"_class": col(per).cast("string") if per else lit(""), "_draw": xxhash64(draw)}
    )
    strata_df = strata_df.filter(col("_class").isNotNull())
    class_counts = strata_df.groupBy("_class").count().take(MAX_CLASSES + 1)
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"{per} has more than {MAX_CLASSES} values")
    if not class_counts:
        return df.limit(0)
    fractions = create_map(
        *[
            lit(v)
            for label, n_rows in class_counts
            for v in (label, (2 * size + 100) / n_rows)
        ]
    )
    candidates_df = strata_df.filter(
        col("_draw") / 2.0**64 + 0.5 <= fractions[col("_class")]
    ).distinct()
    window = Window.partitionBy("_class").orderBy("_draw", *df.columns)
    return (
        candidates_df.withColumn("_rank", row_number().over(window))
        .filter(col("_rank") <= size)
        .select(*df.columns)
    )


def held_out(id_col: str = "doc_id") -> Column:
    """Flag the holdout set: the third of documents excluded from training by ID checksum. Null IDs are not held out."""
    return coalesce(
        crc32(col(id_col).cast("string").cast("binary")) % 3 == 1, lit(False)
    )
