"""Cleaning of raw customer records. Each cleaning step is a projection, so it drops no rows and needs no shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnan, lit, nullif, rint, struct, trim, when
from pyspark.sql.types import StringType

from keepline.functions.columns import column
from keepline.functions.text import (
    trim_to_null,
    read_bigint,
    read_boolean,
    read_double,
    read_int,
)
from keepline.schema import CUSTOMER_FIELDS, KEY

# Columns where an empty string means a missing value. In other columns it is a valid value.
BLANK_TO_NULL_COLUMNS = (
    "gender",
    "partner",
    "dependents",
    "contract",
    "paymentmethod",
    "totalcharges",
)

# Inclusive upper bounds (in months) and labels of the tenure bands.
TENURE_EDGES = (12, 24, 48, 60)
TENURE_LABELS = ("0-1yr", "1-2yr", "2-4yr", "4-5yr", "5+yr")

_PARSERS_BY_TYPE = {
    "double": read_double,
    "bigint": read_bigint,
    "boolean": read_boolean,
}


def _transform_columns(
    df: DataFrame, cols: Iterable[str], transform: Callable[[Column], Column]
) -> DataFrame:
    return df.withColumns({name: transform(column(name)) for name in cols})


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from all string columns. Tabs and non-breaking spaces are preserved."""
    return _transform_columns(df, get_string_columns(df), trim)


def to_text(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Cast columns to string so that string cleaning rules apply regardless of the inferred type."""
    return _transform_columns(df, cols, lambda value: value.cast("string"))


def blank_to_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace empty strings with null."""
    return _transform_columns(df, cols, lambda text: nullif(text, lit("")))


def to_int(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Parse columns as integers, truncating toward zero. Unparseable values become null."""
    return _transform_columns(df, cols, lambda value: read_int(value.cast("string")))


def to_double(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Parse columns as doubles. Unparseable values become null."""
    return _transform_columns(df, cols, lambda value: read_double(value.cast("string")))


def fill_nulls(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Replace nulls with per-column defaults. Unlike ``DataFrame.fillna``, this preserves NaN."""
    return df.withColumns(
        {name: coalesce(column(name), lit(value)) for name, value in values.items()}
    )


def band(
    df: DataFrame,
    col: str,
    out: str,
    edges: Sequence[float],
    labels: Sequence[str],
    keep_null: bool = False,
) -> DataFrame:
    """Bucket ``col`` into labelled bands in column ``out``. Edges are inclusive upper bounds.

    Null and NaN fall into the last band, or map to null if ``keep_null`` is set.
    """
    if len(labels) != len(edges) + 1 or list(edges) != sorted(edges):
        raise ValueError("bands need ascending edges and one label more than edges")
    value = column(col)
    has_band = value.isNotNull() & ~isnan(value) if keep_null else lit(True)
    band_cases = [when(value <= edge, label) for edge, label in zip(edges, labels)]
    return df.withColumn(out, coalesce(*band_cases, when(has_band, labels[-1])))


def clean_customers(raw: DataFrame) -> DataFrame:
    """Clean raw customer records into processed records. Unrecognized columns pass through, with strings trimmed.

    Unparseable total charges become 0, which is what a blank total means for a new customer. Missing tenure
    stays null and is assigned to the last band. This function is idempotent.
    """
    return (
        raw.transform(to_text, BLANK_TO_NULL_COLUMNS)
        .transform(trim_strings)
        .transform(blank_to_null, BLANK_TO_NULL_COLUMNS)
        .transform(to_int, ["tenure"])
        .transform(to_double, ["totalcharges"])
        .transform(fill_nulls, {"totalcharges": 0.0})
        .transform(band, "tenure", "tenure_group", TENURE_EDGES, TENURE_LABELS)
    )


def cast_customer_fields(df: DataFrame) -> DataFrame:
    """Cast customer fields from their inferred types to the raw layer schema. Unparseable values become null."""
    casts = {}
    for name, source_type in df.dtypes:
        target_type = CUSTOMER_FIELDS.get(name, source_type)
        if source_type != target_type:
            text = F.col(name).cast("string")
            if (source_type, target_type) == ("double", "bigint"):
                text = when(
                    F.col(name) == rint(name),
                    F.col(name).try_cast("bigint").cast("string"),
                )
            casts[name] = (
                _PARSERS_BY_TYPE[target_type](text)
                if target_type in _PARSERS_BY_TYPE
                else text
            )
    return df.withColumns(casts)


def clean_table(raw: DataFrame) -> DataFrame:
    """Cast and clean a raw table. The source ``path`` column, if present, is left unchanged."""
    if "path" not in raw.columns:
        return clean_customers(cast_customer_fields(raw))
    cleaned = clean_customers(
        cast_customer_fields(raw.withColumn("path", struct("path")))
    )
    return cleaned.withColumn("path", F.col("path.path"))


def filter_valid_customer_ids(df: DataFrame) -> DataFrame:
    """Trim the customer ID and drop rows where it is null or blank."""
    return df.withColumn(KEY, trim_to_null(F.col(KEY))).filter(F.col(KEY).isNotNull())
