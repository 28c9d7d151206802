"""Data quality checks: profiling, cleaning audits, duplicate detection and feature drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    greatest,
    inline,
    lit,
    ln,
    struct,
    to_json,
    trim,
    when,
)
from pyspark.sql.types import IntegralType, NumericType, StringType

from keepline.functions.columns import column, stack
from keepline.functions.measures import churn_label, is_finite
from keepline.functions.text import trim_to_null, read_double, read_int
from keepline.operators.cleaning import (
    clean_customers,
    filter_valid_customer_ids,
    get_string_columns,
)
from keepline.operators.segments import unpivot_columns, fill_missing_summary_rows
from keepline.schema import (
    CATEGORICAL_COLUMNS,
    CHURN,
    CUSTOMER_COLUMNS,
    KEY,
    LEFT,
    STAYED,
)
from keepline.session import create_local_dataframe

_PARSERS_BY_COLUMN = {
    "tenure": read_int,
    "totalcharges": read_double,
    CHURN: churn_label,
}


def describe_schema(df: DataFrame) -> DataFrame:
    """Return each column's position, name, data type and nullability."""
    rows = [
        (position, f.name, f.dataType.simpleString(), f.nullable)
        for position, f in enumerate(df.schema, start=1)
    ]
    return create_local_dataframe(
        df.sparkSession,
        rows,
        "column_no int, column_name string, data_type string, nullable boolean",
    )


def preview(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    n: int = 10,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Return the first ``n`` rows, optionally selecting ``cols``. The rows are arbitrary unless ``order_by`` is set."""
    head_df = (df.orderBy(*order_by) if order_by else df).limit(n)
    return head_df.select(*map(column, cols)) if cols else head_df


def audit_cleaning(raw_df: DataFrame) -> DataFrame:
    """Count the values in each string column that cleaning trims, sets to null, fails to parse or fills with zero."""
    string_cols = get_string_columns(raw_df)
    # Cleaning leaves structs unchanged, so each row keeps both its raw and cleaned values.
    cleaned_df = clean_customers(
        raw_df.withColumn("_raw", struct(*map(column, string_cols)))
    )

    def audit_column(name: str) -> Column:
        raw_value = col("_raw")[name]
        trimmed_value = trim(raw_value)
        parse_failed = (
            _PARSERS_BY_COLUMN[name](trimmed_value).isNull()
            if name in _PARSERS_BY_COLUMN
            else lit(False)
        )
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(raw_value.isNull()).alias("raw_null"),
            count_if(trimmed_value != raw_value).alias("trimmed"),
            count_if(trimmed_value == "").alias("blank"),
            count_if(parse_failed & (trimmed_value != "")).alias("unreadable"),
            count_if(column(name).isNull()).alias("null_after"),
            count_if(parse_failed & lit(name == "totalcharges")).alias("zero_filled"),
        )

    return cleaned_df.agg(
        array(*map(audit_column, string_cols)).alias("columns")
    ).select(inline("columns"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column: null count, exact distinct count, mode for strings, and min, max and mean for numerics.

    All columns are profiled in a single scan by aggregating their value counts.
    """
    fields = df.schema.fields
    non_numeric_fields = [f for f in fields if not isinstance(f.dataType, NumericType)]
    integral_fields = [f for f in fields if isinstance(f.dataType, IntegralType)]
    fractional_fields = [
        f for f in fields if f not in non_numeric_fields and f not in integral_fields
    ]

    def cast_or_null(selected_fields: list, data_type: str) -> list[Column]:
        return [
            (column(f.name) if f in selected_fields else lit(None)).cast(data_type)
            for f in fields
        ]

    unpivot_expr = stack(
        column_name=[lit(f.name) for f in fields],
        text=cast_or_null(non_numeric_fields, "string"),
        whole=cast_or_null(integral_fields, "bigint"),
        real=cast_or_null(fractional_fields, "double"),
    )
    frequency = col("count")
    numeric_value = coalesce("real", col("whole").cast("double"))
    finite_value = when(is_finite(numeric_value), numeric_value)
    is_not_null = col("text").isNotNull() | numeric_value.isNotNull()
    string_cols = [f.name for f in fields if isinstance(f.dataType, StringType)]
    mode_candidate = when(
        is_not_null & col("column_name").isin(string_cols),
        struct((-frequency).alias("rank"), "text"),
    )
    summary_df = (
        df.select(unpivot_expr)
        .groupBy("column_name", "text", "whole", "real")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum(when(~is_not_null, frequency)).alias("n_null"),
            count_if(is_not_null).alias("n_distinct"),
            F.min(mode_candidate)["text"].alias("top_value"),
            (-F.min(mode_candidate)["rank"]).alias("top_count"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            (
                F.sum(finite_value * frequency)
                / F.sum(when(finite_value.isNotNull(), frequency))
            ).alias("mean_value"),
        )
    )
    column_name = col("column_name")
    column_no = array_position(lit(df.columns), column_name).cast("int")
    data_type = element_at(lit([f.dataType.simpleString() for f in fields]), column_no)
    return fill_missing_summary_rows(
        summary_df, df.columns, ["n_null", "n_distinct"]
    ).select(
        column_name,
        column_no.alias("column_no"),
        data_type.alias("data_type"),
        *summary_df.columns[1:],
    )


def find_duplicate_ids(records_df: DataFrame) -> DataFrame:
    """Find customer IDs that appear on multiple uploaded lines and report whether their records conflict.

    ``records_df`` must contain the customer fields as strings, plus each line's ``path`` and ``landed_at``.
    """
    non_key_cols = [name for name in CUSTOMER_COLUMNS if name != KEY]
    record_json = to_json(array(*[trim_to_null(col(name)) for name in non_key_cols]))
    lines_df = filter_valid_customer_ids(records_df).select(
        KEY, "path", "landed_at", trim(CHURN).alias(CHURN), record_json.alias("version")
    )
    return (
        lines_df.groupBy(KEY)
        .agg(
            count("*").alias("n_lines"),
            count_distinct("path").alias("n_files"),
            count_distinct("version").alias("n_versions"),
            (
                bool_or(col(CHURN).eqNullSafe(LEFT))
                & bool_or(col(CHURN).eqNullSafe(STAYED))
            ).alias("label_conflict"),
            F.min(struct("landed_at", "path"))["path"].alias("first_path"),
        )
        .filter(col("n_lines") > 1)
    )


def feature_drift(
    baseline_df: DataFrame,
    current_df: DataFrame,
    columns: Sequence[str] = CATEGORICAL_COLUMNS,
) -> DataFrame:
    """Compute each column's population stability index (PSI) between the baseline and current data.

    Additive smoothing adds 0.5 to every value count in both tables, nulls included, so new values keep the PSI finite.
    """
    combined_df = baseline_df.select(
        *columns, lit(False).alias("_current")
    ).unionByName(current_df.select(*columns, lit(True).alias("_current")))
    value_counts_df = (
        combined_df.select("_current", unpivot_columns(columns))
        .groupBy("column_name", "value")
        .agg(
            count_if(~col("_current")).alias("before"),
            count_if("_current").alias("now"),
        )
    )
    baseline_count = col("before") + 0.5
    current_count = col("now") + 0.5
    # Both distributions sum to one, so the table sizes cancel out of the log ratio.
    log_ratio = ln(current_count / baseline_count)
    psi = F.sum(current_count * log_ratio) / F.sum(current_count) - F.sum(
        baseline_count * log_ratio
    ) / F.sum(baseline_count)
    summary_df = value_counts_df.groupBy("column_name").agg(
        count("*").alias("n_values"),
        count_if(col("before") == 0).alias("n_new"),
        greatest(psi, lit(0.0)).alias("psi"),
    )
    return fill_missing_summary_rows(summary_df, columns, ["n_values", "n_new", "psi"])
