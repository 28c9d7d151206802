"""Churn analysis by customer segment, across combinations of attributes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    grouping,
    lit,
    nullif,
    sqrt,
    try_divide,
    when,
)

from keepline.functions.columns import column, stack, string_array_literal
from keepline.functions.measures import churn_counts, churn_label, churn_rate
from keepline.operators.features import labelled
from keepline.operators.skew import top_k
from keepline.schema import CATEGORICAL_COLUMNS
from keepline.session import checkpoint, get_shuffle_partitions

SEGMENT_COLUMNS = ("contract", "tenure_group", "paymentmethod", "servicearea")


def unpivot_columns(columns: Sequence[str]) -> Column:
    """Unpivot ``columns`` into one ``(column_name, value)`` row each."""
    return stack(column_name=map(lit, columns), value=map(column, columns))


def fill_missing_summary_rows(
    summary_df: DataFrame, columns: Sequence[str], zero_fill_cols: Sequence[str]
) -> DataFrame:
    """Add a row for each column missing from a per-column summary, with ``zero_fill_cols`` set to 0.

    The summary has at most one row per listed column, so it is safe to broadcast.
    """
    names_df = summary_df.sparkSession.range(1, numPartitions=1).select(
        explode(string_array_literal(columns)).alias("column_name")
    )
    return names_df.join(broadcast(summary_df), "column_name", "left").withColumns(
        {name: coalesce(name, lit(0)) for name in zero_fill_cols}
    )


def _sum_exprs(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def build_churn_cube(
    processed_df: DataFrame, by: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Aggregate churn for every grouping set of ``by``, including the grand total. ``grouped_by`` names the set.

    Customers are pre-aggregated at the finest grain, so the cube only expands the aggregated rows.
    """
    base_counts_df = processed_df.groupBy(*by).agg(*churn_counts(churn_label()))
    grouping_label = concat_ws("+", *[when(grouping(name) == 0, name) for name in by])
    return (
        base_counts_df.cube(*by)
        .agg(
            grouping_label.alias("subset"),
            *_sum_exprs("customers", "labelled", "churned"),
        )
        .select(
            coalesce(nullif("subset", lit("")), lit("all")).alias("grouped_by"),
            *by,
            "customers",
            "labelled",
            "churned",
            churn_rate(),
        )
    )


def riskiest_segments(
    processed_df: DataFrame,
    attributes: Sequence[str] = CATEGORICAL_COLUMNS,
    max_attributes: int = 3,
    min_percent: int = 1,
    k: int = 20,
) -> DataFrame:
    """Return the top ``k`` segments by churn rate among those with at least ``min_percent`` percent of customers.

    A segment's support can't exceed that of any of its attribute values. Values below the minimum support are nulled
    out first, which preserves the result and leaves at most ``100 / min_percent`` values per attribute to combine.
    """
    if min_percent <= 0:
        raise ValueError("min_percent must be positive")
    count_exprs = _sum_exprs("customers", "churned")
    base_counts_df = checkpoint(
        labelled(processed_df)
        .groupBy(*attributes)
        .agg(count("*").alias("customers"), F.sum("label").alias("churned"))
    )
    num_customers, num_churned = base_counts_df.agg(*count_exprs).first()
    has_min_support = 100 * col("customers") >= min_percent * (num_customers or 0)

    grouped_by_value = base_counts_df.select(
        "customers", unpivot_columns(attributes)
    ).groupBy("column_name", "value")
    frequent_values = (
        grouped_by_value.agg(*_sum_exprs("customers"))
        .filter(has_min_support & col("value").isNotNull())
        .collect()
    )

    def nullify_infrequent(name: str) -> Column:
        values = string_array_literal(
            row.value for row in frequent_values if row.column_name == name
        )
        return when(array_contains(values, column(name)), column(name)).alias(name)

    # Encode attribute subsets as bitmasks, because grouping sets would generate code for each subset.
    bits = {name: 1 << index for index, name in enumerate(attributes)}
    subset_masks = [
        sum(subset)
        for size in range(1, max_attributes + 1)
        for subset in combinations(bits.values(), size)
    ]
    segment_cols = [
        when(col("subset").bitwiseAND(bit) != 0, column(name)).alias(name)
        for name, bit in bits.items()
    ]
    non_null_mask = sum(
        column(name).isNotNull().cast("int") * bit for name, bit in bits.items()
    )
    label_parts = [concat(lit(f"{name}="), column(name)) for name in attributes]
    segments_df = (
        base_counts_df.groupBy(*map(nullify_infrequent, attributes))
        .agg(*count_exprs)
        .repartition(get_shuffle_partitions(processed_df.sparkSession))
        .withColumns(
            {
                "known": non_null_mask,
                "subset": explode(expr(f"array({', '.join(map(str, subset_masks))})")),
            }
        )
        .filter(col("known").bitwiseAND(col("subset")) == col("subset"))
        .groupBy(*segment_cols)
        .agg(*count_exprs)
        .filter(has_min_support)
        .select(concat_ws(" & ", *label_parts).alias("segment"), "customers", "churned")
        .withColumn("churn_rate", col("churned") / col("customers"))
    )
    ranked_df = top_k(
        segments_df,
        [],
        [desc("churn_rate"), desc("customers"), asc("segment")],
        k,
        "segment_rank",
    )
    lift = try_divide(
        "churn_rate", lit(num_churned / num_customers if num_customers else 0.0)
    )
    return ranked_df.select("segment_rank", *segments_df.columns, lift.alias("lift"))


def compute_churn_association(
    processed_df: DataFrame, attributes: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V between each attribute and the label. Null is its own category."""
    labelled_df = labelled(processed_df)
    num_customers, num_churned = labelled_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    value_counts_df = (
        labelled_df.select("label", unpivot_columns(attributes))
        .groupBy("column_name", "value")
        .agg(
            count("*").cast("double").alias("customers"),
            F.sum("label").cast("double").alias("churned"),
        )
    )
    # With a binary label, both contingency cells of a category deviate equally from their expected counts.
    scaled_residual = col("churned") * float(num_customers) - col("customers") * float(
        num_churned
    )
    class_count_product = lit(float(num_churned * (num_customers - num_churned)))
    chi_square = try_divide(
        F.sum(scaled_residual * scaled_residual / col("customers")), class_count_product
    )
    summary_df = value_counts_df.groupBy("column_name").agg(
        count("*").alias("n_values"), chi_square.alias("chi_square")
    )
    cramers_v = sqrt(
        try_divide("chi_square", greatest("chi_square", lit(float(num_customers))))
    )
    return fill_missing_summary_rows(summary_df, attributes, ["n_values"]).withColumn(
        "cramers_v", cramers_v
    )
