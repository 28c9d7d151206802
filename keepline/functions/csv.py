"""Strict parsing of individual CSV lines.

Spark's CSV reader applies one header to all files, silently repairs malformed quoting and doesn't expose line numbers.
Uploads need per-file headers, quote validation and line numbers, so they are parsed here instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat,
    lit,
    octet_length,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    trim,
    when,
)

from keepline.functions.text import lower_case, is_full_match

# An RFC 4180 field is either quoted, with embedded quotes doubled, or unquoted.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_FIELD_PATTERN = r'[^",]*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|{_UNQUOTED_FIELD_PATTERN})'


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields, or return null if its quoting is malformed."""
    # A line never contains a line feed, so it is a safe replacement for the comma delimiter.
    delimited = regexp_replace(
        concat(lit(","), line),
        rf'\G,(?:"({_QUOTED_CONTENT_PATTERN})"|({_UNQUOTED_FIELD_PATTERN}))',
        "\n$1$2",
    )
    unquoted = replace(substr(delimited, lit(2)), lit('""'), lit('"'))
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting(line), split(unquoted, "\n")
    )


def has_valid_quoting(line: Column) -> Column:
    """Check whether every quote in a line opens a field, closes a field or is escaped by doubling within one."""
    return ~line.contains('"') | is_full_match(
        line, rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
    )


def count_commas(line: Column) -> Column:
    """Count the commas in a line, including those inside quotes."""
    return octet_length(line) - octet_length(replace(line, lit(",")))


def count_fields(line: Column) -> Column:
    """Count the fields that :func:`split_fields` would return, skipping the split for lines without quotes."""
    return when(line.contains('"'), array_size(split_fields(line))).otherwise(
        count_commas(line) + 1
    )


def parse_header(line: Column) -> Column:
    """Parse a header line into trimmed, lowercase column names, or return null if its quoting is malformed."""
    return transform(split_fields(line), lambda name: lower_case(trim(name)))
