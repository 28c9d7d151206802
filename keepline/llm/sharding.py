"""Size-bounded sharding with extendible hashing, using only DataFrame operations.

A row's address is the hash of its key, and a bucket contains all rows whose addresses share a bit prefix.
Starting from the empty prefix, only buckets over the byte limit are split on their next bit. As the data
grows, only rows in shards that exceed the limit are reassigned.

See Fagin et al., "Extendible hashing: a fast access method for dynamic files" (1979).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from keepline.llm.tables import (
    MaterializedTable,
    make_temp_column_names,
    materialize_table,
)

ADDRESS_BITS = 63
SHARD_BYTES = 16 << 20
# Extra prefix bits beyond what a uniform hash distribution needs, so that one pass is almost always enough.
_HEADROOM_BITS = 3
_BITS_PER_EXTRA_LEVEL = 8
_DIRECTORY_COLUMNS = ("shard", "shard_depth", "shard_bytes", "shard_rows")


@dataclass(frozen=True)
class ShardDirectory:
    """Multi-level hash directory. Each (bits, table) level maps a ``slot``, the top ``bits`` address bits, to a bucket.

    A bucket with a shorter prefix spans several slots. A slot whose bucket needs further splitting has a null
    shard and is resolved in the next level, so that one deep bucket doesn't double the whole directory.
    """

    levels: list[tuple[int, MaterializedTable]]

    def buckets(self) -> DataFrame:
        """Return one row per bucket with its name (``b`` plus its bit prefix), depth, byte size and row count."""
        slots_df = reduce(
            DataFrame.union,
            (table.df.select(*_DIRECTORY_COLUMNS) for _, table in self.levels),
        )
        return slots_df.filter(col("shard").isNotNull()).distinct()

    def look_up(self, df: DataFrame, address_col: str) -> DataFrame:
        """Add the columns of :meth:`buckets` to the rows that the directory was built from."""
        entry_col, slot_col, match_col = make_temp_column_names(
            df, "entry", "slot", "found"
        )
        df = df.withColumn(entry_col, lit(None))
        for bits, table in self.levels:
            slots_df = table.for_join(row_bytes=128).filter(col("shard").isNotNull())
            slots_df = slots_df.select(
                col("slot").alias(slot_col),
                struct(*_DIRECTORY_COLUMNS).alias(match_col),
            )
            df = df.withColumn(
                slot_col, _prefix(col(address_col), ADDRESS_BITS, lit(bits))
            )
            df = df.join(slots_df, slot_col, "left")
            df = df.withColumn(entry_col, coalesce(entry_col, match_col)).drop(
                slot_col, match_col
            )
        return df.withColumns(
            {name: col(entry_col)[name] for name in _DIRECTORY_COLUMNS}
        ).drop(entry_col)


def _hash_address(key: Column) -> Column:
    return shiftrightunsigned(xxhash64(key), 64 - ADDRESS_BITS)


def _prefix(value: Column, bits: int, depth: Column) -> Column:
    """Return the top ``depth`` bits of a value that is ``bits`` bits wide."""
    return call_function("shiftright", value, lit(bits) - depth)


def _resolve_slot_prefixes(
    df: DataFrame, prev_bits: int, bits: int, max_bytes: int
) -> DataFrame:
    """For each slot of ``bits`` bits, find the shortest prefix whose bucket needs no further splitting."""
    aggs = [F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")]
    aggs += [F.min("lowest").alias("lowest"), F.max("highest").alias("highest")]
    slots_df = materialize_table(
        df.groupBy(_prefix(col("lowest"), ADDRESS_BITS, lit(bits)).alias("slot")).agg(
            *aggs
        )
    ).df
    prefixes_df = slots_df.withColumn(
        "depth", explode(sequence(lit(prev_bits + 1), lit(bits)))
    )
    prefixes_df = prefixes_df.withColumn(
        "prefix", _prefix(col("slot"), bits, col("depth"))
    )
    buckets_df = prefixes_df.groupBy("depth", "prefix").agg(*aggs)
    # A bucket whose rows all have the same address cannot be split.
    resolved_df = buckets_df.filter(
        (col("bytes") <= max_bytes) | (col("lowest") == col("highest"))
    )
    joined_df = prefixes_df.select("slot", "depth", "prefix").join(
        resolved_df, ["depth", "prefix"], "left"
    )
    entry = when(col("rows").isNotNull(), struct("depth", "prefix", "bytes", "rows"))
    shortest_prefix_df = (
        joined_df.groupBy("slot")
        .agg(F.min(entry).alias("entry"))
        .select("slot", "entry.*")
    )
    shard_name = concat(lit("b"), lpad(F.bin("prefix"), col("depth"), lit("0")))
    return shortest_prefix_df.select("slot", shard_name, "depth", "bytes", "rows").toDF(
        "slot", *_DIRECTORY_COLUMNS
    )


def build_directory(
    df: DataFrame, address: Column, row_size: Column, max_bytes: int
) -> ShardDirectory:
    """Split buckets until each holds at most ``max_bytes`` or a single address. Only aggregates are shuffled."""
    sizes = materialize_table(
        df.select(address.alias("lowest"), row_size.alias("bytes")),
        total=F.sum("bytes"),
    )
    pending_df = sizes.df.withColumns(
        {"highest": col("lowest"), "rows": lit(1).cast("long")}
    )
    est_shards = min((sizes.measures["total"] or 0) / max_bytes, sizes.rows)
    levels = []
    prev_bits = -1
    bits = min(math.ceil(math.log2(max(est_shards, 1))) + _HEADROOM_BITS, ADDRESS_BITS)
    while True:
        table = materialize_table(
            _resolve_slot_prefixes(pending_df, prev_bits, bits, max_bytes),
            splitting=count_if(col("shard").isNull()),
            overflowing=count_if(_is_oversized(max_bytes)),
        )
        levels.append((bits, table))
        if not table.measures["splitting"]:
            return ShardDirectory(levels)
        slots_to_split_df = table.for_join("slot", "shard", row_bytes=128).filter(
            col("shard").isNull()
        )
        slot = _prefix(col("lowest"), ADDRESS_BITS, lit(bits))
        pending_df = materialize_table(
            pending_df.join(slots_to_split_df, slot == col("slot"), "left_semi")
        ).df
        prev_bits = bits
        bits = min(bits + _BITS_PER_EXTRA_LEVEL, ADDRESS_BITS)


def _is_oversized(max_bytes: int) -> Column:
    return (col("shard_bytes") > max_bytes) & (col("shard_rows") > 1)


def assign_shards(
    docs: DataFrame,
    max_bytes: int = SHARD_BYTES,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add or overwrite the ``shard``, ``shard_depth``, ``shard_bytes`` and ``shard_rows`` columns.

    A row's size is the UTF-8 byte length of its text, or 0 if null. A shard holds at most ``max_bytes``, unless
    it is a single oversized row. All rows are preserved, and an empty input produces no shards. Rows with the
    same key, including null, share a shard if they fit. Otherwise, they are rehashed on generated row IDs and
    split by the same method into overflow shards, whose names start with ``overflow-``.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    row_size = coalesce(octet_length(text_col), lit(0)).cast("long")
    address_col, size_col = make_temp_column_names(docs, "address", "bytes")
    hashed_df = docs.withColumns(
        {address_col: _hash_address(col(key_col)), size_col: row_size}
    )
    directory = build_directory(hashed_df, col(address_col), col(size_col), max_bytes)
    sharded_df = directory.look_up(hashed_df, address_col)

    if any(table.measures["overflowing"] for _, table in directory.levels):
        # Materialize the generated IDs so they stay stable for downstream reads, even after executor loss.
        overflow_df = sharded_df.filter(_is_oversized(max_bytes))
        overflow_df = materialize_table(
            overflow_df.withColumn(
                address_col, _hash_address(monotonically_increasing_id())
            )
        ).df
        overflow_directory = build_directory(
            overflow_df, col(address_col), col(size_col), max_bytes
        )
        resharded_df = overflow_directory.look_up(overflow_df, address_col).withColumn(
            "shard", concat(lit("overflow-"), "shard")
        )
        sharded_df = sharded_df.filter(~_is_oversized(max_bytes)).unionByName(
            resharded_df
        )
    return sharded_df.drop(address_col, size_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new path, with one Parquet file per ``shard=<name>`` partition."""
    sharded_df.repartition("shard").write.partitionBy("shard").parquet(path)
