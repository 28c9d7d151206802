"""Read, write and validate training files: headerless CSV with a 0/1 label followed by numeric or empty fields."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    raise_error,
    substring_index,
    when,
)

from keepline.functions.columns import with_pushdown_barrier
from keepline.functions.csv import count_commas
from keepline.functions.text import DECIMAL_PATTERN, is_full_match
from keepline.sources import files
from keepline.sources.lake import write_counted

TRAIN, VALIDATION = "train", "validation"
OK = "ok"

_FIELDS_AT_ONCE = 1 << 20

# Feature columns of the files supplied by an upstream team, in file order.
HANDOVER_FEATURES = (
    "tenure",
    "monthlycharges",
    "totalcharges",
    "supportcalls",
    *(f"indicator_{number}" for number in range(1, 13)),
)


def _parse_features(line: Column, width: int, indicators: int = 0) -> Column:
    """Parse the fields after the label of a valid line into an array. A null line yields null.

    Uses Arrow to avoid allocating an object per field. The last ``indicators`` fields are two bytes each (a comma and
    a digit), so they need no splitting or parsing.
    """
    chunk_rows = max(1, _FIELDS_AT_ONCE // (width + 1))
    suffix_len = 2 * indicators

    def parse_chunk(lines: pa.Array) -> pa.Array:
        raw_lines = lines.fill_null("0" + ",0" * width).cast(pa.binary())
        matrix = np.empty((len(lines), width))
        if indicators and len(lines):
            suffixes = np.frombuffer(
                pc.binary_slice(raw_lines, -suffix_len).buffers()[2],
                np.uint8,
                len(lines) * suffix_len,
            )
            matrix[:, -indicators:] = suffixes.reshape(-1, suffix_len)[:, 1::2] == ord(
                "1"
            )
            raw_lines = pc.binary_slice(raw_lines, 0, -suffix_len)
        fields = pc.list_slice(
            pc.split_pattern(raw_lines.cast(pa.string()), ","), 1
        ).flatten()
        parsed = (
            pc.if_else(pc.equal(fields, ""), None, fields)
            .cast(pa.float64())
            .to_numpy(zero_copy_only=False)
        )
        matrix[:, : width - indicators] = parsed.reshape(len(lines), width - indicators)
        offsets = np.arange(len(lines) + 1, dtype=np.int32) * width
        values = matrix.ravel()
        return pa.ListArray.from_arrays(
            offsets, pa.array(values, mask=np.isnan(values)), mask=lines.is_null()
        )

    @arrow_udf("array<double>")
    def parse_batch(lines: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                parse_chunk(lines.slice(i, chunk_rows))
                for i in range(0, max(len(lines), 1), chunk_rows)
            ]
        )

    return parse_batch(line)


def write_training_csv(
    df: DataFrame, path: str, mode: str = files.ERROR_IF_EXISTS
) -> int:
    """Atomically publish CSV part files with no header or index, and return the number of rows written.

    Nulls are written as empty fields. ``mode`` is 'errorifexists', 'append' or 'overwrite'.
    """
    return files.commit(
        df.sparkSession,
        path,
        lambda staging: {"rows": write_counted(df, staging, "csv")},
        mode,
    )["rows"]


def read_training_csv(
    spark: SparkSession, path: str, columns: Sequence[str], indicators: int = 0
) -> DataFrame:
    """Read trusted training files as ``label`` and a ``features`` array, failing on any malformed line.

    The last ``indicators`` columns must be 0 or 1, which is faster to validate than an arbitrary number.
    """
    validated_df = validate_lines(
        read_channel_lines(spark, path, TRAIN), columns, indicators, infinite=True
    )
    malformed_error = raise_error(
        concat(lit("malformed line ("), "status", lit(") in "), "path")
    )
    is_valid = col("status") == OK
    label, line = (
        when(is_valid, col(name)).otherwise(malformed_error)
        for name in ("label", "line")
    )
    # With no enclosing expression, Spark passes the array directly to a downstream training or scoring Arrow UDF.
    return validated_df.select(
        label.alias("label"),
        _parse_features(line, len(columns), indicators).alias("features"),
    )


def read_channel_lines(spark: SparkSession, folder: str, channel: str) -> DataFrame:
    """Read a channel's files as text lines, each with its source file path."""
    return spark.read.text(files.resolve_path(spark, folder)).select(
        lit(channel).alias("channel"),
        col("_metadata.file_path").alias("path"),
        col("value").alias("line"),
    )


def validate_lines(
    lines: DataFrame,
    columns: Sequence[str] = HANDOVER_FEATURES,
    indicators: int = 0,
    infinite: bool = False,
) -> DataFrame:
    """Add a validation ``status`` to every ``line``, and parse ``label`` and ``features`` from the valid ones.

    The CSV parser alone would pad short lines and accept padded or spelt-out numbers, so each line is
    validated against the format first. The status is the first failed check, or 'ok'. The last
    ``indicators`` columns must be 0 or 1. ``infinite`` allows 'Infinity' and '-Infinity', as written by exports.
    """
    number_pattern = f"{DECIMAL_PATTERN}|-?Infinity" if infinite else DECIMAL_PATTERN
    numeric_fields_pattern = (
        rf"(?:,(?:{number_pattern})?+){{{len(columns) - indicators}}}+"
    )
    line_pattern = rf"[^,]*+{numeric_fields_pattern}(?:,[01])*+"
    line = col("line")
    label = substring_index("line", ",", 1)
    status = (
        when(line.isNull() | (line == ""), "empty")
        # Fast path: one regex accepts nearly every line, so only the rest go through the individual checks.
        .when(
            is_full_match(
                line, rf"[01]{numeric_fields_pattern}(?:,[01]){{{indicators}}}+"
            ),
            OK,
        )
        .when(count_commas(line) != len(columns), "field_count")
        .when(
            ~(
                is_full_match(label, DECIMAL_PATTERN)
                & label.try_cast("double").isin(0.0, 1.0)
            ),
            "bad_label",
        )
        .when(~is_full_match(line, line_pattern), "bad_feature")
        .otherwise(OK)
    )
    return parse_valid_lines(
        lines.withColumn("status", with_pushdown_barrier(status)), len(columns)
    )


def parse_valid_lines(validated_df: DataFrame, width: int) -> DataFrame:
    """Parse ``label`` and a ``features`` array of length ``width``. Both are null unless ``status`` is 'ok'."""
    is_valid = col("status") == OK
    line = when(is_valid, col("line"))
    label = substring_index(line, ",", 1).cast("double").cast("int")
    return validated_df.withColumns(
        {"label": label, "features": _parse_features(line, width)}
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines rejected by :func:`validate_lines`, with their status."""
    return validated_df.filter(col("status") != OK).drop("label", "features")


def count_lines_by_status(validated_df: DataFrame) -> DataFrame:
    """Count lines, positive labels and missing values per channel and status in :func:`validate_lines` output."""
    missing_count = array_size("features") - array_size(array_compact("features"))
    return validated_df.groupBy("channel", "status").agg(
        count("*").alias("n_lines"),
        count_if(col("label") == 1).alias("positives"),
        coalesce(F.sum(missing_count), lit(0)).alias("missing_values"),
    )
