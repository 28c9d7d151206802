"""Deduplication, top-k and join operators that handle key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from keepline.functions.columns import column, generate_temp_column_names
from keepline.session import get_parallelism, get_shuffle_partitions

BROADCAST_ROWS = 100_000
# A key is hot if it has at least this fraction of the rows, so there are at most 1 / HOT_SHARE hot keys.
HOT_SHARE = 0.001
_TOP_K_SALTS = 64
# Sample one in this many rows to detect skewed keys. About this many rows per skewed key remain after pruning.
_ROWS_PER_DRAW = 2_000
_DRAWS_OF_CROWDED_KEY = 10


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few partitions, so expensive per-row work uses every core."""
    parallelism = get_parallelism(df.sparkSession)
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if its row count ``rows`` is small; otherwise it joins by shuffle."""
    return broadcast(df) if rows <= BROADCAST_ROWS else df


def latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row per key by ``order``, using partial aggregation before the shuffle."""
    value_cols = [column(name) for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order)).alias("_row")
    )
    return latest_df.select(*keys, "_row.*").select(*map(column, df.columns))


def get_latest_from_scan(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Variant of :func:`latest` for wide tables that are cheap to scan twice and have few rows for most keys.

    Partial aggregation barely reduces such data, so rows are sorted only after the shuffle. The result is exact,
    and skewed keys are pruned beforehand by :func:`prune_superseded_rows`.
    """
    [rank_col] = generate_temp_column_names(df, "place", 1)
    candidates_df = prune_superseded_rows(df, key, order).repartition(column(key))
    return top_k(
        candidates_df, [key], [desc(name) for name in order], 1, rank_col
    ).drop(rank_col)


def prune_superseded_rows(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Drop rows of skewed keys that precede a sampled row of the same key in ``order``, as they can't be the latest."""
    (skewed_key_col, cutoff_col), sort_key = generate_temp_column_names(
        df, "sampled", 2
    ), struct(*order)
    sample_df = df.select(
        column(key).alias(skewed_key_col), sort_key.alias(cutoff_col)
    ).sample(1 / _ROWS_PER_DRAW, seed=0)
    key_stats_df = sample_df.groupBy(skewed_key_col).agg(
        F.max(cutoff_col).alias(cutoff_col), count("*").alias("draws")
    )
    cutoffs_df = (
        key_stats_df.filter(col("draws") >= _DRAWS_OF_CROWDED_KEY)
        .orderBy(desc("draws"))
        .limit(BROADCAST_ROWS)
    )
    is_superseded = column(key).eqNullSafe(col(skewed_key_col)) & (
        sort_key < col(cutoff_col)
    )
    return df.join(broadcast(cutoffs_df.drop("draws")), is_superseded, "left_anti")


def top_k(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank: str
) -> DataFrame:
    """Return the top ``k`` rows per group by ``order``, with a 1-based row number in the ``rank`` column.

    For ``k`` up to the window group limit threshold, Spark limits each task to ``k`` rows per group before the shuffle.
    Above it, groups are salted and a partial top-k is computed per salt first.
    """

    def limit_per_group(
        input_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        ranked_df = input_df.withColumn(
            rank, row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        )
        return ranked_df.filter(col(rank) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df, *keys, pmod(xxhash64(*map(column, df.columns)), lit(_TOP_K_SALTS))
        )
    return (
        limit_per_group(df, *keys)
        if keys
        else limit_per_group(df.orderBy(*order).limit(k))
    )


def join_dimension(
    fact_df: DataFrame, dim_df: DataFrame, key: str, rows: int, how: str = "inner"
) -> DataFrame:
    """Join facts to a narrow dimension with ``rows`` distinct keys: a broadcast join if small, else a salted join."""
    if rows <= BROADCAST_ROWS:
        return fact_df.join(broadcast(dim_df), key, how)
    return join_hot_keys_salted(fact_df, dim_df, key, how)


def join_hot_keys_salted(
    fact_df: DataFrame, dim_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join facts to a dimension with one row per key, salting hot keys to spread them across tasks.

    Hot keys are detected in one pass over the fact table's join key. Their fact rows are salted by
    input partition ID, which also distributes identical rows. Only the dimension rows of hot keys
    are replicated per salt.
    """
    hot_keys = fact_df.select(key).freqItems([key], HOT_SHARE).first()[0]
    is_hot = col(key).isin([value for value in hot_keys if value is not None])
    num_salts = get_shuffle_partitions(fact_df.sparkSession)
    salted_df = fact_df.withColumn(
        "_salt", when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    )
    replicated_df = dim_df.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")
