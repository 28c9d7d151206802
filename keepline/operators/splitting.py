"""Deterministic hash-based splits.

Rows are assigned by the MD5 hash of a seed and their key, so assignments are independent of row order,
partitioning, labels and retries, and can be reproduced in other systems. No split shuffles the rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    lit,
    md5,
    raise_error,
    substring,
    when,
)

from keepline.schema import KEY

# Default test fraction and seed for all train/test splits.
TEST_SIZE = 0.2
SEED = 42

TRAIN, TEST = "train", "test"

_DIGITS_PER_PASS = 3
_DIGEST_DIGITS = 32
_ROWS_SORTED_AT_ONCE = 10_000

KeyColumns = str | Sequence[str]


def draw(key: KeyColumns, seed: int | str = SEED) -> Column:
    """Return the MD5 hash of ``<seed>:<key>`` as 32 hex digits. A null key raises an error."""
    parts = [
        part
        for name in ([key] if isinstance(key, str) else key)
        for part in (lit(":"), col(name))
    ]
    digest = md5(concat(lit(str(seed)), *parts))
    return coalesce(
        digest, raise_error(lit("a row without a key can't be assigned to a split"))
    )


def _hash_key_to_int(key: KeyColumns, seed: int | str) -> Column:
    return conv(substring(draw(key, seed), 1, 8), 16, 10).cast("bigint")


def assign_split(
    df: DataFrame,
    key: KeyColumns = KEY,
    test_size: float = TEST_SIZE,
    seed: int | str = SEED,
    exact: bool = False,
) -> DataFrame:
    """Add a ``split`` column set to 'train' or 'test'. Rows with the same key always get the same split.

    By default the split depends only on the key, so adding rows never reassigns existing ones, and about
    ``test_size`` of the keys are held out. With ``exact``, the ``ceil(test_size * n)`` rows with the
    lowest hashes are held out, provided that keys are unique.
    """
    if not 0 < test_size < 1:
        raise ValueError("test_size must lie between 0 and 1")
    test_fraction = Fraction(str(test_size))
    if exact:
        is_test = draw(key, seed) <= _find_hash_cutoff(
            df.select(draw(key, seed).alias("lot")), test_fraction
        )
    else:
        is_test = _hash_key_to_int(key, seed) < math.floor(test_fraction * 2**32)
    return df.withColumn("split", when(is_test, TEST).otherwise(TRAIN))


def side(df: DataFrame, name: str) -> DataFrame:
    """Return the rows that :func:`assign_split` assigned to the named split."""
    return df.filter(col("split") == name)


def split_train_test(
    df: DataFrame,
    key: KeyColumns = KEY,
    test_size: float = TEST_SIZE,
    seed: int | str = SEED,
    exact: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into train and test DataFrames using :func:`assign_split`."""
    assigned_df = assign_split(df, key, test_size, seed, exact)
    return side(assigned_df, TRAIN).drop("split"), side(assigned_df, TEST).drop("split")


def assign_fold(
    df: DataFrame, num_folds: int, key: KeyColumns = KEY, seed: int | str = SEED
) -> DataFrame:
    """Add a ``fold`` column, numbered from 1 to ``num_folds``, that depends only on the key."""
    return df.withColumn(
        "fold", (_hash_key_to_int(key, seed) % num_folds + 1).cast("int")
    )


def _find_hash_cutoff(hashes_df: DataFrame, share: Fraction) -> str:
    """Find the hash at rank ``ceil(share * n)`` in ascending order without a global sort.

    Each pass counts the hashes in 4,096 prefix buckets and narrows the search to one bucket. Hashes
    are uniformly distributed, so a trillion rows take three passes and a small final sort.
    """
    prefix, target_rank = "", None
    while True:
        next_prefix = substring("lot", 1, len(prefix) + _DIGITS_PER_PASS)
        prefix_counts = sorted(
            hashes_df.filter(col("lot").startswith(prefix))
            .groupBy(next_prefix)
            .count()
            .collect()
        )
        if not prefix_counts:
            return ""
        if target_rank is None:
            target_rank = math.ceil(
                share * sum(row_count for _, row_count in prefix_counts)
            )
        for prefix, row_count in prefix_counts:
            if target_rank <= row_count:
                break
            target_rank -= row_count
        if len(prefix) == _DIGEST_DIGITS:
            return prefix
        if row_count <= _ROWS_SORTED_AT_ONCE:
            return (
                hashes_df.filter(col("lot").startswith(prefix))
                .orderBy("lot")
                .take(target_rank)[-1]
                .lot
            )
