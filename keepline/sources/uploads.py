"""Read CSV uploads of customer records, parsing each file against its own header.

Uploads are either a directory of optionally compressed ``.csv`` files, or a bundle: a Parquet table with
one row per file. A file must be complete once visible, so prefix its name with a dot while writing it.
Line 1 of each file is its header. Lines end in LF or CRLF and multiline fields are not supported, so a
malformed quote invalidates only that line rather than the rest of the file.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_size,
    arrays_zip,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    first,
    get,
    inline,
    lit,
    make_valid_utf8,
    map_from_entries,
    min_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    posexplode_outer,
    regexp_replace,
    replace,
    sequence,
    split,
    struct,
    substring_index,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from keepline.functions.columns import with_pushdown_barrier
from keepline.functions.csv import count_fields, parse_header, split_fields
from keepline.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN, is_full_match
from keepline.operators.skew import broadcast_if_small
from keepline.schema import CUSTOMER_COLUMNS, UPLOAD_SCHEMA
from keepline.session import checkpoint_and_count, get_parallelism, with_fixed_splits
from keepline.sources import manifest
from keepline.sources.extracts import DEFAULT_WHOLE_FILE_BYTES
from keepline.sources.versions import fingerprint_files, fingerprint_rows

FOLDER_OPTIONS = {"recursiveFileLookup": "true"}

_PLAIN_CSV_PATTERN = r"\.(?i:csv)\z"
_COMPRESSED_CSV_PATTERN = r"\.(?i:csv)\.(?:gz|bz2|deflate)\z"
_LINES_PER_CHUNK = 1000
_BYTE_ORDER_MARK = "\\A\ufeff"
_FILE_COLUMNS = ("path", "landed_at", "names")
_LAYOUT_COLUMNS = (*_FILE_COLUMNS, "known_places", "extra_places")


def is_bundle(location: str) -> bool:
    """Return whether the location is a Parquet table of uploads rather than a directory of CSV files."""
    return location.rstrip("/").endswith(".parquet")


def read_listing(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per file, from a bundle's Parquet table or a recursive directory scan."""
    if is_bundle(location):
        return spark.read.schema(UPLOAD_SCHEMA).parquet(location)
    return spark.read.format("binaryFile").options(**FOLDER_OPTIONS).load(location)


def fingerprint_uploads(spark: SparkSession, location: str) -> str:
    """Return a fingerprint that changes whenever a file is uploaded."""
    listing = read_listing(spark, location)
    return (
        fingerprint_files(listing)
        if is_bundle(location)
        else fingerprint_rows(manifest.describe(listing))
    )


@dataclass(frozen=True)
class Uploads:
    """A set of uploaded files.

    ``files`` holds ``path``, ``landed_at`` and the header's ``names``, with empty or duplicate names
    replaced by null. ``lines`` adds ``line_no`` and ``line`` for every non-empty data line, plus a
    placeholder line 0 for every non-CSV file. ``paths`` lists all files, including those without a header.
    """

    files: DataFrame
    lines: DataFrame
    paths: DataFrame

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, loaded_files: DataFrame | None = None
    ) -> Uploads:
        """Read uploads from a directory or bundle, excluding those whose ``path`` is in ``loaded_files``."""
        if is_bundle(location):
            return cls.from_rows(read_listing(spark, location), loaded_files)
        return cls.from_folder(spark, location, loaded_files)

    @classmethod
    def from_rows(
        cls, uploads: DataFrame, loaded_files: DataFrame | None = None
    ) -> Uploads:
        """Read uploads from a DataFrame with ``path``, ``landed_at`` and ``content`` columns."""
        first_line = substring_index(substring_index("content", "\r\n", 1), "\n", 1)
        header = regexp_replace(first_line, _BYTE_ORDER_MARK, "")
        pending = _exclude_loaded_files(uploads, loaded_files).withColumn(
            "header", header
        )
        all_lines = split(replace("content", lit("\r\n"), lit("\n")), "\n")
        chunks = pending.select(
            "path",
            "landed_at",
            "header",
            lit(1).alias("first_no"),
            all_lines.alias("lines"),
        )
        # With few input partitions, one large file or Parquet row group would leave the other cores idle.
        if uploads.rdd.getNumPartitions() < 2 * get_parallelism(uploads.sparkSession):
            chunks = _chunk_and_repartition(chunks)
        # A non-outer explode makes Spark infer a filter for empty arrays, which would evaluate the array twice.
        lines = (
            _with_column_positions(chunks)
            .select(
                *_LAYOUT_COLUMNS,
                "first_no",
                posexplode_outer("lines").alias("place", "line"),
            )
            .select(
                *_LAYOUT_COLUMNS,
                (col("first_no") + col("place")).cast("bigint").alias("line_no"),
                "line",
            )
        )
        return cls(
            _with_column_positions(pending).select(*_FILE_COLUMNS),
            _filter_data_lines(lines),
            pending.select("path"),
        )

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        loaded_files: DataFrame | None = None,
        whole_bytes: int = DEFAULT_WHOLE_FILE_BYTES,
    ) -> Uploads:
        """Read all files under a directory recursively. Files larger than ``whole_bytes`` are read in splits.

        A manifest of the files not in ``loaded_files`` is checkpointed first. Only the manifest is joined to the
        ledger, and files that arrive later are deferred to the next load. A trailing CR on the last line is
        stripped regardless of file size.
        """
        listing = read_listing(spark, folder)
        pending, n_pending = checkpoint_and_count(
            _exclude_loaded_files(manifest.describe(listing), loaded_files)
        )
        non_empty = pending.filter(col("size") > 0).withColumn(
            "kind", _read_mode(col("path"), col("size"), whole_bytes)
        )
        min_modified_micros, read_modes = non_empty.agg(
            F.min(unix_micros("modified")), collect_set("kind")
        ).first()

        def prune_files(scan: DataFrame, read_mode: str) -> DataFrame:
            # Metadata filters let Spark skip files without opening them, so old files only incur the listing cost.
            is_recent = col("_metadata.file_modification_time") >= timestamp_micros(
                lit(min_modified_micros).cast("bigint")
            )
            file_read_mode = _read_mode(
                col("_metadata.file_path"), col("_metadata.file_size"), whole_bytes
            )
            return scan.filter(is_recent & (file_read_mode == read_mode))

        def filter_pending(files: DataFrame) -> DataFrame:
            return files.join(
                broadcast_if_small(pending.select("path"), n_pending),
                "path",
                "left_semi",
            )

        content = regexp_replace(
            make_valid_utf8(col("content").cast("string")), r"\r\z", ""
        ).alias("content")
        contents = prune_files(listing, "whole").select(
            *_file_metadata_columns(), content
        )
        small_uploads = cls.from_rows(
            contents if loaded_files is None else filter_pending(contents)
        )
        non_csv = non_empty.filter(col("kind") == "foreign").select(
            "path",
            col("modified").alias("landed_at"),
            lit(0).cast("bigint").alias("line_no"),
        )
        headers = small_uploads.files
        lines = small_uploads.lines.unionByName(non_csv, allowMissingColumns=True)
        if "in_splits" in read_modes:
            text_df = spark.read.options(**FOLDER_OPTIONS).text(folder, lineSep="\n")
            split_uploads = cls._from_splits(
                prune_files(text_df, "in_splits"), filter_pending
            )
            headers = headers.unionByName(split_uploads.files)
            lines = lines.unionByName(split_uploads.lines)
        return cls(headers, lines, pending.select("path"))

    @classmethod
    def _from_splits(
        cls, text_df: DataFrame, filter_pending: Callable[[DataFrame], DataFrame]
    ) -> Uploads:
        """Number the lines of large or compressed files. A first pass counts lines per split and extracts headers."""
        line = regexp_replace(make_valid_utf8("value"), r"\r\z", "").alias("line")
        rows = text_df.select(
            *_file_metadata_columns(),
            col("_metadata.file_block_start").alias("split"),
            line,
        )
        rows = with_fixed_splits(rows).withColumn("row", monotonically_increasing_id())
        file_window = Window.partitionBy("path").orderBy("split")
        split_stats = rows.groupBy("path", "landed_at", "split").agg(
            count("*").alias("lines"),
            F.min("row").alias("first_row"),
            min_by("line", "row").alias("first_line"),
        )
        line_offset = (
            F.sum("lines").over(file_window) - col("lines") - col("first_row") + 1
        )
        split_offsets = split_stats.withColumns(
            {"shift": line_offset, "header": first("first_line").over(file_window)}
        )
        splits, n_splits = checkpoint_and_count(
            _with_column_positions(filter_pending(split_offsets)).select(
                *_LAYOUT_COLUMNS, "split", "shift"
            )
        )
        lines = rows.drop("landed_at").join(
            broadcast_if_small(splits, n_splits), ["path", "split"]
        )
        numbered_lines = lines.select(
            *_LAYOUT_COLUMNS, (col("row") + col("shift")).alias("line_no"), "line"
        )
        headers = splits.filter(col("split") == 0).select(*_FILE_COLUMNS)
        return cls(headers, _filter_data_lines(numbered_lines), headers.select("path"))

    def records(self) -> DataFrame:
        """Return the accepted records, with customer fields as strings and any other fields in ``extra_fields``.

        Empty fields and columns missing from the file are null.
        """
        return self._accepted().select(*_record_columns())

    def quarantined(self) -> DataFrame:
        """Return the lines that failed to parse, each with its ``reason``."""
        with_field_counts = self.lines.withColumn(
            "fields", with_pushdown_barrier(count_fields(col("line")))
        )
        validated = with_field_counts.select(
            "path", "line_no", _parse_error(col("fields")).alias("reason"), "line"
        )
        return validated.filter(col("reason").isNotNull())

    def parsed(self) -> DataFrame:
        """Return :meth:`records` and :meth:`quarantined` in one scan. Only the latter have a ``reason`` and ``line``."""
        validated = self._split().withColumn(
            "reason", _parse_error(array_size("fields"))
        )
        is_valid = col("reason").isNull()
        masked = validated.withColumns(
            {
                "fields": when(is_valid, col("fields")),
                "line": when(~is_valid, col("line")),
            }
        )
        return masked.select(*_record_columns(), "reason", "line")

    def detect_schema(self) -> DataFrame:
        """Infer the narrowest type for each header column from the accepted lines of all files."""
        value = col("value")
        is_integer = (
            is_full_match(value, INTEGER_PATTERN) & value.try_cast("bigint").isNotNull()
        )
        # Numbers start with a character from "+" to "9", so a range check skips the regex for most strings.
        is_numeric = (
            (value >= "+") & (value < ":") & is_full_match(value, DECIMAL_PATTERN)
        )
        value_type = (
            when(is_numeric, when(is_integer, "bigint").otherwise("double"))
            .when(
                octet_length(value).isin(4, 5)
                & is_full_match(value, "(?i:true|false)"),
                "boolean",
            )
            .otherwise("string")
        )
        values = (
            self._accepted()
            .select(
                inline(
                    arrays_zip(
                        col("names").alias("column_name"), col("fields").alias("value")
                    )
                )
            )
            .filter(value != "")
            .select("column_name", value_type.alias("kind"))
        )
        headers = self.files.select(
            explode_outer("names").alias("column_name"), lit("header").alias("kind")
        )
        column_types = values.unionByName(headers).filter(
            col("column_name").isNotNull()
        )
        type_counts = column_types.groupBy("column_name", "kind").count()

        def sum_counts(*kinds: str) -> Column:
            return F.sum(when(col("kind").isin(*kinds), col("count")).otherwise(0))

        n_values = sum_counts("bigint", "double", "boolean", "string")
        data_type = (
            when(n_values == 0, "string")
            .when(sum_counts("bigint") == n_values, "bigint")
            .when(sum_counts("bigint", "double") == n_values, "double")
            .when(sum_counts("boolean") == n_values, "boolean")
            .otherwise("string")
        )
        return type_counts.groupBy("column_name").agg(
            data_type.alias("data_type"),
            sum_counts("header").alias("files"),
            n_values.alias("n_values"),
            sum_counts("bigint", "double").alias("n_numeric"),
        )

    def _split(self) -> DataFrame:
        return self.lines.withColumn(
            "fields", with_pushdown_barrier(split_fields(col("line")))
        )

    def _accepted(self) -> DataFrame:
        return self._split().filter(array_size("fields") == array_size("names"))


def _record_columns() -> list[Column | str]:
    """Build the record columns from a line's ``fields`` and its file's column positions."""

    def get_field(position: Column) -> Column:
        return nullif(get("fields", position), lit(""))

    known_columns = [
        get_field(get("known_places", index)).alias(name)
        for index, name in enumerate(CUSTOMER_COLUMNS)
    ]
    extra_entries = transform(
        "extra_places",
        lambda position: struct(get("names", position), get_field(position)),
    )
    return [
        "path",
        "landed_at",
        "line_no",
        *known_columns,
        map_from_entries(extra_entries).alias("extra_fields"),
    ]


def _parse_error(n_fields: Column) -> Column:
    """Return the quarantine reason for a line with ``n_fields`` fields, or null if the line is valid."""
    return (
        when(col("line_no") == 0, "not_csv")
        .when(col("names").isNull(), "broken_header")
        .when(n_fields.isNull(), "broken_quoting")
        .when(n_fields != F.size("names"), "field_count")
    )


def _read_mode(path: Column, size: Column, whole_bytes: int) -> Column:
    """Choose a file's read mode from its extension and size."""
    is_plain = path.rlike(_PLAIN_CSV_PATTERN)
    is_compressed = path.rlike(_COMPRESSED_CSV_PATTERN)
    return (
        when(is_plain & (size <= whole_bytes), "whole")
        .when(is_plain | is_compressed, "in_splits")
        .otherwise("foreign")
    )


def _file_metadata_columns() -> list[Column]:
    return [
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_modification_time").alias("landed_at"),
    ]


def _chunk_and_repartition(files: DataFrame) -> DataFrame:
    """Split each file's ``lines`` into chunks tagged with their first line number, and repartition across all cores."""
    chunk_starts = explode(sequence(lit(1), array_size("lines"), lit(_LINES_PER_CHUNK)))
    chunks = files.withColumn("first_no", chunk_starts).withColumn(
        "lines", F.slice("lines", "first_no", _LINES_PER_CHUNK)
    )
    return chunks.repartition(get_parallelism(files.sparkSession), "path", "first_no")


def _exclude_loaded_files(
    files: DataFrame, loaded_files: DataFrame | None
) -> DataFrame:
    return (
        files
        if loaded_files is None
        else files.join(loaded_files.select("path"), "path", "left_anti")
    )


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter((col("line_no") > 1) & (col("line") != ""))


def _with_column_positions(files: DataFrame) -> DataFrame:
    """Parse each file's ``header`` and add its zero-based column positions, using -1 for missing columns."""
    valid_names = transform(
        "names",
        lambda name, position: when(
            (name != "") & (array_position("names", name) == position + 1), name
        ),
    )
    known_positions = array(
        *[(array_position("names", name) - 1).cast("int") for name in CUSTOMER_COLUMNS]
    )
    extra_positions = array_compact(
        transform(
            "names",
            lambda name, position: when(~name.isin(*CUSTOMER_COLUMNS), position),
        )
    )
    return (
        files.withColumn("names", parse_header(col("header")))
        .withColumn("names", valid_names)
        .withColumns({"known_places": known_positions, "extra_places": extra_positions})
    )
