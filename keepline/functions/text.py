"""Parse typed values from untrusted strings."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    nullif,
    octet_length,
    translate,
    trim,
    when,
)

# Possessive quantifiers prevent backtracking, so matching is linear in the input length.
INTEGER_PATTERN = r"[+-]?+[0-9]++"
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_NON_FINITE_PATTERN = r"[+-]?+(?i:nan|infinity|inf)"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing line break, matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def lower_case(text: Column) -> Column:
    """Lowercase a string. ASCII input bypasses Spark's Unicode tables, which take seconds to load per executor."""
    ascii_lower = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), ascii_lower).otherwise(lower(text))


def read_double(text: Column) -> Column:
    """Parse a decimal number, NaN or infinity as a double, returning null for invalid input.

    Validating the format first avoids the cost of the cast throwing an exception for each invalid value.
    """
    return when(
        is_full_match(text, rf"\s*+(?:{DECIMAL_PATTERN}|{_NON_FINITE_PATTERN})\s*+"),
        text.try_cast("double"),
    )


def read_int(text: Column) -> Column:
    """Parse a number and truncate it toward zero, returning null for invalid input or 32-bit overflow."""
    return read_double(text).try_cast("int")


def read_bigint(text: Column) -> Column:
    """Parse an integer, returning null for invalid input or 64-bit overflow."""
    return when(
        is_full_match(text, rf"\s*+{INTEGER_PATTERN}\s*+"), text.try_cast("bigint")
    )


def read_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false`` case-insensitively, returning null for any other value."""
    return when(
        is_full_match(text, r"\s*+(?i:true|false)\s*+"), text.try_cast("boolean")
    )
