"""Read RFC 4180 CSV extracts, which may contain line breaks inside quoted fields.

Spark reads a multiline CSV file in a single task because a split may start inside a quoted field. That happens exactly
when an odd number of quotes precedes the split. This module therefore counts the quotes per split in a first pass, and
parses each split in its own task in a second. Only the lines of multiline records are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    assert_true,
    bool_or,
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    from_csv,
    left,
    length,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    octet_length,
    replace,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from keepline.functions.columns import with_pushdown_barrier, string_array_literal
from keepline.functions.csv import parse_header, has_valid_quoting
from keepline.operators.skew import broadcast_if_small
from keepline.schema import KEY
from keepline.session import (
    checkpoint_and_count,
    to_jvm_string_dataset,
    with_fixed_splits,
)

# Expect a header, quotes escaped by doubling and line breaks inside quotes. Fail on malformed records.
RAW_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
}
# Session config key for the maximum size of a file that is read by a single task.
WHOLE_FILE_BYTES_KEY = "spark.keepline.wholeFileBytes"
DEFAULT_WHOLE_FILE_BYTES = 32 * 1024 * 1024

_RECORD_OPTIONS = {"escape": '"', "mode": "FAILFAST"}


def needs_splitting(spark: SparkSession, path: str) -> bool:
    """Return whether any file exceeds the size limit for a single task."""
    max_bytes = int(spark.conf.get(WHOLE_FILE_BYTES_KEY, str(DEFAULT_WHOLE_FILE_BYTES)))
    return (
        not spark.read.format("binaryFile")
        .load(path)
        .filter(col("length") > max_bytes)
        .isEmpty()
    )


def read_extract(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files that share a layout. Without a schema, infer types from all records but keep the id a string."""
    if needs_splitting(spark, path):
        return read_in_splits(spark, path, schema)
    reader = spark.read.options(**RAW_CSV_OPTIONS, enforceSchema=False)
    return reader.csv(
        path, schema or _with_string_id(reader.csv(path, inferSchema=True).schema)
    )


def read_in_splits(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read like :func:`read_extract`, with one task per split. Fail on unclosed quotes or quotes in unquoted fields."""
    base_schema = schema or spark.read.options(**RAW_CSV_OPTIONS).csv(path).schema
    expected_names = string_array_literal(
        name.strip().lower() for name in base_schema.names
    )
    header_matches = _assert_with_path(
        parse_header(col("record")) == expected_names,
        "a header differs from the schema",
    )
    is_data = when(col("first"), ~header_matches).otherwise(col("record") != "")
    records_df = _read_raw_records(spark, path).filter(is_data).select("record")
    if schema is None:
        reader = spark.read.options(**_RECORD_OPTIONS, inferSchema=True)
        named_fields = zip(
            base_schema.names,
            DataFrame(
                reader._jreader.csv(to_jvm_string_dataset(records_df)), spark
            ).schema
            or base_schema,
        )
        schema = _with_string_id(
            StructType(
                [StructField(name, field.dataType) for name, field in named_fields]
            )
        )
    fields = from_csv("record", schema.toDDL(), _RECORD_OPTIONS)
    return records_df.select(with_pushdown_barrier(fields).alias("fields")).select(
        "fields.*"
    )


def _with_string_id(schema: StructType) -> StructType:
    return StructType(
        [
            StructField(f.name, StringType()) if f.name.strip().lower() == KEY else f
            for f in schema
        ]
    )


def _assert_with_path(condition: Column, message: str) -> Column:
    return assert_true(condition, concat(lit(f"{message} in "), "path")).isNull()


def _running_sum_in_partition(flag_col: str) -> Column:
    """Compute a column's running sum within each partition, avoiding the shuffle and sort of a window function."""

    def running_sum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        total = 0
        for flags in batches:
            yield pc.cumulative_sum(flags, start=total)
            total += pc.sum(flags, min_count=0).as_py()

    # Mark the UDF nondeterministic so the optimiser can't push filters below it and drop rows before they are summed.
    return arrow_udf(running_sum, "bigint").asNondeterministic()(flag_col)


def _read_raw_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``record`` as text, with its file's ``path`` and a ``first`` flag marking the file's first record."""
    lines_df = with_fixed_splits(
        spark.read.text(path, lineSep="\n").select(
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("split"),
            make_valid_utf8("value").alias("line"),
        )
    )
    line = col("line")
    # A line with an odd number of quotes opens or closes a multiline field.
    lines_df = lines_df.withColumns(
        {
            "row": monotonically_increasing_id(),
            "odd": (
                (octet_length(line) - octet_length(replace(line, lit('"')))) % 2
            ).cast("bigint"),
        }
    )
    splits_df, has_multiline = _compute_split_offsets(lines_df)
    counted_df = lines_df.withColumn(
        "odd_so_far", _running_sum_in_partition("odd") if has_multiline else lit(0)
    )
    prior_odd_count = col("odd_so_far") + col("shift") - col("odd")
    starts_in_quotes = prior_odd_count % 2 == 1
    ends_in_quotes = (prior_odd_count + col("odd")) % 2 == 1
    balanced_line = concat_ws(
        "", when(starts_in_quotes, '"'), line, when(ends_in_quotes, '"')
    )
    # Match Spark's reader: keep a trailing CR inside quotes only if the file uses LF line endings.
    should_strip_cr = line.endswith("\r") & (col("crlf") | ~ends_in_quotes)
    stripped_line = when(should_strip_cr, left(line, length(line) - 1)).otherwise(line)
    joined_df = counted_df.join(splits_df, ["path", "split"]).withColumn(
        "line", stripped_line
    )
    joined_df = joined_df.filter(
        _assert_with_path(has_valid_quoting(balanced_line), "broken quoting")
    )
    joined_df = joined_df.withColumn(
        "first", (col("split") == 0) & (col("row") == col("first_row"))
    )
    single_line_df = joined_df.filter(~starts_in_quotes & ~ends_in_quotes).select(
        "path", "first", line.alias("record")
    )
    if not has_multiline:
        return single_line_df
    multiline_groups = joined_df.filter(starts_in_quotes | ends_in_quotes).groupBy(
        "path", floor(prior_odd_count / 2).alias("record_no")
    )
    record = array_join(
        sort_array(collect_list(struct("split", "row", "line")))["line"], "\n"
    )
    return single_line_df.unionByName(
        multiline_groups.agg(
            bool_or("first").alias("first"), record.alias("record")
        ).drop("record_no")
    )


def _compute_split_offsets(lines_df: DataFrame) -> tuple[DataFrame, bool]:
    """Return per-split metadata, and whether any line has an odd number of quotes.

    A split's ``shift`` is the offset that converts a per-task running count of such lines into a per-file one.
    """
    split_stats = lines_df.withColumn("task", spark_partition_id()).groupBy(
        "path", "split", "task"
    )
    is_crlf = min_by(col("line").endswith("\r"), "row")
    split_stats = split_stats.agg(
        F.sum("odd").alias("odd"),
        F.min("row").alias("first_row"),
        is_crlf.alias("crlf"),
    )
    file_window = Window.partitionBy("path")
    task_window = Window.partitionBy("task").orderBy("first_row")
    offset = F.sum("odd").over(file_window.orderBy("split")) - F.sum("odd").over(
        task_window
    )
    file_stats = {
        "in_file": F.sum("odd").over(file_window),
        "crlf": min_by("crlf", "split").over(file_window),
    }
    splits_df, num_splits = checkpoint_and_count(
        split_stats.withColumns({"shift": offset, **file_stats})
    )
    malformed_path, max_odd_count = splits_df.agg(
        F.min(when(col("in_file") % 2 == 1, col("path"))), F.max("odd")
    ).first()
    if malformed_path:
        raise ValueError(f"broken quoting in {malformed_path}")
    return broadcast_if_small(
        splits_df.select("path", "split", "first_row", "shift", "crlf"), num_splits
    ), bool(max_odd_count)
