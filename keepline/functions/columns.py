"""Helpers for safely building column references and literals from data-derived names and values."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Sequence
from itertools import count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    explode,
    from_json,
    get,
    inline,
    lit,
    struct,
    try_element_at,
)


def quote_identifier(name: str) -> str:
    """Quote an identifier so that Spark treats its dots, spaces and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return col(quote_identifier(name))


def generate_temp_column_names(df: DataFrame, prefix: str, num_names: int) -> list[str]:
    """Generate ``num_names`` temporary column names that don't collide with the columns of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    return list(
        islice(
            (name for n in count() if (name := f"_{prefix}{n}") not in existing_names),
            num_names,
        )
    )


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a constant string array, sent to Spark as a single literal rather than one per element."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def index_in_values(text: Column, values: Sequence[str]) -> Column:
    """Return the zero-based index of ``text`` in a list of distinct constants, or null if it is not found.

    Spark scans arrays and maps linearly, so the values are hashed into ``len(values)`` buckets using CRC32, which
    both Python and Spark provide. Each row then searches a single bucket, regardless of the list's length.
    """
    buckets: list[dict[str, int]] = [{} for _ in range(max(len(values), 1))]
    for index, value in enumerate(values):
        buckets[zlib.crc32(value.encode()) % len(buckets)][value] = index
    hash_table = from_json(lit(json.dumps(buckets)), "array<map<string, int>>")
    return try_element_at(
        get(hash_table, (crc32(text.cast("binary")) % len(buckets)).cast("int")), text
    )


def with_pushdown_barrier(expr: Column) -> Column:
    """Prevent predicate pushdown from duplicating an expensive expression into downstream filters.

    Spark pushes filters through a projection by inlining its expressions, but never through a generator.
    A projection can contain only one such column.
    """
    return explode(array(expr))


def stack(**fields: Iterable[Column]) -> Column:
    """Unpivot one row into several, where the n-th output row contains the n-th column of each field."""
    rows = zip(*fields.values(), strict=True)
    return inline(
        array(
            *[
                struct(*[value.alias(name) for name, value in zip(fields, row)])
                for row in rows
            ]
        )
    )
