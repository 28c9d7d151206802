"""Sparse MLlib vector assembly, run in the JVM with MLlib's built-in transformers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from keepline.functions.columns import generate_temp_column_names


def with_vector(
    df: DataFrame,
    output_col: str,
    numeric_features: Sequence[Column],
    categorical_features: Sequence[tuple[Column, int]],
) -> DataFrame:
    """Add a vector of ``numeric_features`` (NaN for null), followed by a one-hot block per categorical (index, size).

    Indices are zero-based, and a null index encodes as all zeros. The cost per row is independent of the block sizes.
    """
    blocks = [(index, size) for index, size in categorical_features if size]
    numeric_exprs = dict(
        zip(
            generate_temp_column_names(df, "number", len(numeric_features)),
            numeric_features,
        )
    )
    index_cols, one_hot_cols = (
        generate_temp_column_names(df, prefix, len(blocks))
        for prefix in ("place", "indicators")
    )
    # Nulls map to the last category, which the encoder drops. The size metadata lets fit() skip scanning the data.
    index_exprs = [
        coalesce(index, lit(size)).alias(
            name, metadata={"ml_attr": {"type": "nominal", "num_vals": size + 1}}
        )
        for name, (index, size) in zip(index_cols, blocks)
    ]
    features_df = df.select(
        "*",
        *[value.cast("double").alias(name) for name, value in numeric_exprs.items()],
        *index_exprs,
    )
    if blocks:
        features_df = (
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols)
            .fit(features_df)
            .transform(features_df)
            .drop(*index_cols)
        )
    return _assemble_vector(features_df, [*numeric_exprs, *one_hot_cols], output_col)


def with_vector_from_array(
    df: DataFrame, output_col: str, values: Column, size: int
) -> DataFrame:
    """Add a vector column from an array of ``size`` non-null doubles."""
    [dense_col] = generate_temp_column_names(df, "dense", 1)
    dense_vector = array_to_vector(values).alias(
        dense_col, metadata={"ml_attr": {"num_attrs": size}}
    )
    return _assemble_vector(df.select("*", dense_vector), [dense_col], output_col)


def _assemble_vector(
    df: DataFrame, input_cols: list[str], output_col: str
) -> DataFrame:
    """Replace ``input_cols`` with one vector (sparse or dense, whichever is smaller) without ML attribute metadata."""
    assembled_df = VectorAssembler(
        inputCols=input_cols, outputCol=output_col, handleInvalid="keep"
    ).transform(df.drop(output_col))
    return assembled_df.drop(*input_cols).withMetadata(output_col, {})
