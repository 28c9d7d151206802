"""Fingerprints for detecting whether a job's input has changed since a previous run."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, concat_ws, count, lit, xxhash64

from keepline.functions.columns import column
from keepline.sources import files, manifest

_PUBLISHED_PATH_PATTERN = f"/{files.VERSIONS}/[0-9a-f]{{32}}/"


def rows_digest(df: DataFrame) -> Column:
    """Return an aggregate checksum over all values, independent of row order and partitioning."""
    # Maps and variants aren't hashable, so cast them to strings. xxhash64 skips nulls, so hash null flags as well.
    values = [
        column(c).cast("string") if re.search("map<|variant", dtype) else column(c)
        for c, dtype in df.dtypes
    ]
    row_hash = xxhash64(*values, *[value.isNull() for value in values])
    return concat_ws(":", count("*"), F.sum(row_hash.cast("decimal(38, 0)")))


def fingerprint_rows(df: DataFrame) -> str:
    """Fingerprint the contents of any DataFrame. Requires one full scan."""
    return df.agg(rows_digest(df)).first()[0]


def fingerprint_files(df: DataFrame) -> str:
    """Fingerprint a table from its schema and its files' paths, sizes and modification times, without reading them.

    Filters on the table are ignored. A table with no input files falls back to a row fingerprint. The files of a
    published version are immutable, so their paths are sufficient.
    """
    input_files = df._jdf.inputFiles()
    if len(input_files) == 0:
        return fingerprint_rows(df)
    table_signature = lit(
        f"{len(input_files)} files of {df.schema.simpleString()}"
    ).alias("table")
    if re.search(_PUBLISHED_PATH_PATTERN, input_files[0]):
        paths = manifest.list_file_paths(df).select("path", table_signature)
        all_published, fingerprint = paths.agg(
            bool_and(col("path").rlike(_PUBLISHED_PATH_PATTERN)), rows_digest(paths)
        ).first()
        if all_published:
            return fingerprint
    return fingerprint_rows(
        manifest.scan_source_files(df).select(
            "path", "length", "modificationTime", table_signature
        )
    )
