"""A size-bounded Bloom filter, built and probed with DataFrame functions.

Used to prefilter a join against a table that is too large to broadcast: rows that can't match are dropped before the
shuffle, and the join then removes the false positives. All bits for a key are stored in a single 64-bit word.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    flatten,
    floor,
    get,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
)

from keepline.session import checkpoint

MAX_FILTER_BYTES = 16 << 20

_BITS_SET_PER_KEY = 4
# The false positive rate is about 1 in 1,500 at the target bits per key, and 1 in 6 at the minimum.
_BITS_PER_KEY, _LEAST_BITS_PER_KEY = 32, 4
_WORDS_PER_CHUNK = 4096


def _bit_mask(key: Column) -> Column:
    positions = [
        shiftrightunsigned(key, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_SET_PER_KEY)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def _collect_ordered(order_col: str, value_col: str) -> Column:
    return sort_array(collect_list(struct(order_col, value_col)))[value_col]


def build_bloom_filter(
    hashes: DataFrame, num_keys: int
) -> Callable[[Column], Column] | None:
    """Build a Bloom filter from a single-column DataFrame of ``num_keys`` 64-bit hashes.

    Return a membership predicate with no false negatives and few false positives, or None if there are too many keys
    to fit in ``MAX_FILTER_BYTES``.
    """
    if num_keys * _LEAST_BITS_PER_KEY > 8 * MAX_FILTER_BYTES:
        return None
    num_words = min(num_keys * _BITS_PER_KEY // 64 + 1, MAX_FILTER_BYTES // 8)

    def word_index(key: Column) -> Column:
        return (shiftrightunsigned(key, 6 * _BITS_SET_PER_KEY) % num_words).cast("int")

    masks_df = hashes.toDF("key").select(
        word_index(col("key")).alias("word"), _bit_mask(col("key")).alias("bits")
    )
    zero_words_df = hashes.sparkSession.range(num_words).select("id", lit(0))
    words_df = (
        masks_df.union(zero_words_df).groupBy("word").agg(bit_or("bits").alias("bits"))
    )
    chunks = words_df.groupBy(floor(col("word") / _WORDS_PER_CHUNK).alias("chunk"))
    bitset_df = checkpoint(
        chunks.agg(_collect_ordered("word", "bits").alias("bits")).agg(
            flatten(_collect_ordered("chunk", "bits"))
        )
    )
    return lambda key: get(bitset_df.scalar(), word_index(key)).bitwiseAND(
        _bit_mask(key)
    ) == _bit_mask(key)
