"""Feature engineering: encode processed customer data as numeric model inputs."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    nanvl,
    nullif,
    posexplode,
    posexplode_outer,
    repeat,
    substring,
    try_divide,
    when,
)
from pyspark.sql.types import BooleanType, NumericType

from keepline.functions.columns import (
    column,
    index_in_values,
    stack,
    string_array_literal,
    generate_temp_column_names,
)
from keepline.functions.measures import churn_label
from keepline.operators.cleaning import get_string_columns
from keepline.operators.ordered import add_running_aggregates
from keepline.operators.vectors import with_vector
from keepline.schema import CHURN, LEFT, NON_FEATURE_COLUMNS, STAYED
from keepline.sources import files

# Exported rows have one field per feature. Exceeding this limit indicates an ID column, not a categorical one.
MAX_FEATURES = 100_000
# Sentinel index for a category that is not in the feature list.
_UNLISTED = -1


def encode_label(
    df: DataFrame, col: str = CHURN, positive: str = LEFT, negative: str = STAYED
) -> DataFrame:
    """Encode the string label as 1 (positive), 0 (negative) or null (any other value)."""
    return df.withColumn(col, churn_label(column(col), positive, negative))


def labelled(processed: DataFrame) -> DataFrame:
    """Return customers with a known churn outcome, adding a binary ``label`` column."""
    return processed.withColumn("label", churn_label()).filter(
        F.col(CHURN).isin(LEFT, STAYED)
    )


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop columns, raising ``KeyError`` for unknown names because a typo could leak an ID into the features."""
    cols = list(cols)
    if missing_cols := [name for name in cols if name not in df.columns]:
        raise KeyError(f"no such columns: {missing_cols}")
    return df.drop(*cols)


def move_label_first(df: DataFrame, label: str = CHURN) -> DataFrame:
    """Reorder the columns so that the label comes first."""
    return df.select(
        column(label), *[column(name) for name in df.columns if name != label]
    )


def bools_to_ints(df: DataFrame) -> DataFrame:
    """Cast every boolean column to a 0/1 integer."""
    bool_cols = [
        field.name for field in df.schema if isinstance(field.dataType, BooleanType)
    ]
    return df.withColumns({name: column(name).cast("int") for name in bool_cols})


def number_or_null(name: str) -> Column:
    """Cast a numeric or boolean column to double, replacing NaN with null."""
    return nanvl(column(name).cast("double"), lit(None).cast("double"))


def fit_categories(
    df: DataFrame, exclude: Iterable[str] = NON_FEATURE_COLUMNS
) -> DataFrame:
    """Return one row per feature: numeric columns first, then one indicator per category of each string column.

    ``feature_no`` is deterministic: columns keep their order and categories are sorted by code point.
    ``customers`` counts the rows where the numeric value is present or the category matches.
    """
    numeric_cols, string_cols = _get_feature_columns(df, exclude)
    source_cols = numeric_cols + string_cols
    unpivoted_df = df.select(
        stack(
            column_no=map(lit, range(len(source_cols))),
            category=[lit(None).cast("string")] * len(numeric_cols)
            + [column(name) for name in string_cols],
            present=[
                value.isNotNull()
                for value in [
                    *map(number_or_null, numeric_cols),
                    *map(column, string_cols),
                ]
            ],
        )
    )
    # Numeric columns are features even when all their values are missing.
    numeric_features_df = df.sparkSession.range(
        len(numeric_cols), numPartitions=1
    ).select(F.col("id").cast("int").alias("column_no"))
    counts_df = (
        unpivoted_df.filter("present")
        .unionByName(numeric_features_df, allowMissingColumns=True)
        .groupBy("column_no", "category")
        .agg(count("present").alias("customers"), lit(1).alias("features"))
    )
    source_name = get(string_array_literal(source_cols), "column_no")
    return add_running_aggregates(
        counts_df, [], ["column_no", "category"], sums=["features"]
    ).select(
        (F.col("features_before") + 1).cast("int").alias("feature_no"),
        concat_ws("_", source_name, "category").alias("feature"),
        source_name.alias("source_column"),
        "category",
        "customers",
    )


def _get_feature_columns(
    df: DataFrame, exclude: Iterable[str]
) -> tuple[list[str], list[str]]:
    features_df = df.drop(*exclude)
    numeric_cols = [
        field.name
        for field in features_df.schema
        if isinstance(field.dataType, (NumericType, BooleanType))
    ]
    return numeric_cols, get_string_columns(features_df)


@dataclass(frozen=True)
class FeatureList:
    """Ordered model features: numeric columns, then the one-hot indicators of each categorical column."""

    numbers: Sequence[str]
    categories: Mapping[str, Sequence[str]]

    def __post_init__(self) -> None:
        if self.categories and len(self.names) > MAX_FEATURES:
            max_cardinality_col = max(
                self.categories, key=lambda name: len(self.categories[name])
            )
            raise ValueError(
                f"more than {MAX_FEATURES} features; exclude id-like columns such as {max_cardinality_col}"
            )

    @classmethod
    def learn(
        cls, df: DataFrame, exclude: Iterable[str] = NON_FEATURE_COLUMNS
    ) -> FeatureList:
        """Fit a feature list on all rows of ``df``, using the same feature order as :func:`fit_categories`."""
        numeric_cols, string_cols = _get_feature_columns(df, exclude)
        unpivoted_df = df.select(
            posexplode(array(*map(column, string_cols)).cast("array<string>")).alias(
                "place", "value"
            )
        )
        category_rows = (
            unpivoted_df.filter(F.col("value").isNotNull())
            .distinct()
            .take(MAX_FEATURES + 1)
        )
        categories = {name: [] for name in string_cols}
        for col_index, value in sorted(category_rows):
            categories[string_cols[col_index]].append(value)
        return cls(numeric_cols, categories)

    @classmethod
    def from_table(
        cls, features_df: DataFrame, string_cols: Sequence[str] = ()
    ) -> FeatureList:
        """Build a feature list from the output of :func:`fit_categories`.

        All-null string columns are absent from that output; list them in ``string_cols`` to retain them.
        """
        numeric_cols = []
        categories = {name: [] for name in string_cols}
        for source_col, category in (
            features_df.orderBy("feature_no")
            .select("source_column", "category")
            .take(MAX_FEATURES + 1)
        ):
            if category is None:
                numeric_cols.append(source_col)
            else:
                categories.setdefault(source_col, []).append(category)
        return cls(numeric_cols, categories)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureList:
        """Load a feature list written by :meth:`save`."""
        payload = files.read_json(spark, files.resolve_path(spark, path))
        return cls(payload["numbers"], payload["categories"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the feature list to a new JSON file."""
        files.write_json(
            spark, path, {"numbers": self.numbers, "categories": self.categories}
        )

    @property
    def sources(self) -> list[str]:
        """The names of the source columns that the features are derived from."""
        return [*self.numbers, *self.categories]

    @cached_property
    def indicators(self) -> list[tuple[str, str]]:
        """The ``(column, category)`` pair for each one-hot indicator."""
        return [
            (name, value)
            for name, values in self.categories.items()
            for value in values
        ]

    @cached_property
    def names(self) -> list[str]:
        """The feature names, with indicators named ``<column>_<value>``."""
        return [*self.numbers, *(f"{name}_{value}" for name, value in self.indicators)]

    def numbered(self) -> FeatureList:
        """Return a copy with source columns renamed to ``source0``, ``source1``, etc., in :attr:`sources` order."""
        names = [f"source{i}" for i in range(len(self.sources))]
        num_numeric = len(self.numbers)
        return FeatureList(
            names[:num_numeric],
            dict(zip(names[num_numeric:], self.categories.values())),
        )

    def values(self) -> Column:
        """Return a row's features as an array of doubles, with null for missing numeric values.

        Null and unseen categories are encoded as all zeros.
        """
        feature_arrays = [
            array(*map(number_or_null, self.numbers)).cast("array<double>")
        ]
        for name, values in self.categories.items():
            # Slicing the constant array 0..0 1 0..0 keeps the generated code small at any cardinality.
            zeros = array_repeat(lit(0.0), len(values))
            start = len(values) + 1 - coalesce(self.slot(name), lit(-1))
            feature_arrays.append(
                F.slice(concat(zeros, array(lit(1.0)), zeros), start, len(values))
            )
        return concat(*feature_arrays)

    def value(self, index: int) -> Column:
        """Return the element of :meth:`values` at the given zero-based index."""
        if index < len(self.numbers):
            return number_or_null(self.numbers[index])
        name, category = self.indicators[index - len(self.numbers)]
        return column(name).cast("string").eqNullSafe(category).cast("double")

    def columns_behind(
        self, places: Iterable[int]
    ) -> tuple[list[Column], list[tuple[int, str | None]]]:
        """Resolve the feature indices in ``places`` to their source columns.

        Return the distinct source columns and a ``(column index, category)`` pair per feature.
        The category is None for numeric features.
        """
        num_numeric = len(self.numbers)
        sources = [
            (
                (self.numbers[i], None)
                if i < num_numeric
                else self.indicators[i - num_numeric]
            )
            for i in places
        ]
        names = list(dict.fromkeys(name for name, _ in sources))
        columns = [
            (
                column(name).cast("string")
                if name in self.categories
                else number_or_null(name)
            )
            for name in names
        ]
        return columns, [(names.index(name), category) for name, category in sources]

    def csv_fields(self) -> list[Column]:
        """Format a row's features as CSV fragments, one per source column, to be joined with commas.

        Booleans are written as 0 or 1. Null and NaN numeric values are written as empty fields.
        """

        def format_number(name: str) -> Column:
            text = column(name).cast("string")
            formatted = (
                when(text == "true", "1")
                .when(text == "false", "0")
                .when(text != "NaN", text)
            )
            return coalesce(formatted, lit(""))

        def format_one_hot(name: str, cardinality: int) -> Column:
            # Slice as binary: byte offsets are direct lookups, while character offsets need a scan from the start.
            zeros = repeat(lit("0,"), cardinality)
            template = concat(zeros, lit("1,"), zeros).cast("binary")
            start = 2 * (cardinality - coalesce(self.slot(name), lit(cardinality))) + 1
            return substring(template, start, 2 * cardinality - 1).cast("string")

        cardinalities = {
            name: len(values) for name, values in self.categories.items() if values
        }
        return [
            *map(format_number, self.numbers),
            *(format_one_hot(name, n) for name, n in cardinalities.items()),
        ]

    def unseen(self) -> Column:
        """Count the categorical columns in a row that contain an unseen category."""
        unseen_flags = [
            column(name).isNotNull() & self.slot(name).isNull()
            for name in self.categories
        ]
        return reduce(add, [flag.cast("int") for flag in unseen_flags], lit(0))

    def slot(self, name: str) -> Column:
        """Return the zero-based category index for a column, or null for a null or unseen value."""
        return index_in_values(column(name).cast("string"), self.categories[name])

    def slots(self) -> list[tuple[Column, int]]:
        """Return the category index (see :meth:`slot`) and cardinality of each categorical column."""
        return [
            (self.slot(name), len(values)) for name, values in self.categories.items()
        ]


class _IndexedFeatureList(FeatureList):
    """A feature list for rows whose categorical columns already contain category indices."""

    def slot(self, name: str) -> Column:
        return nullif(column(name), lit(_UNLISTED))


def index_categories(
    df: DataFrame, features: FeatureList
) -> tuple[DataFrame, FeatureList]:
    """Replace each categorical column with its category index, which is much cheaper to shuffle.

    Return the indexed DataFrame and a feature list that produces the same ``values`` and ``unseen``
    for it as ``features`` does for ``df``.
    """
    index_exprs = {
        name: when(
            column(name).isNotNull(), coalesce(features.slot(name), lit(_UNLISTED))
        )
        for name in features.categories
    }
    return df.withColumns(index_exprs), _IndexedFeatureList(
        features.numbers, features.categories
    )


def one_hot(df: DataFrame, features: FeatureList) -> DataFrame:
    """Replace each categorical column with boolean one-hot indicators, placed after the other columns.

    Spark column names are case-insensitive, so colliding names get a ``_2``, ``_3``, etc. suffix. Query planning is
    slow with many thousands of columns; in that case, see :func:`assemble_features` and :meth:`FeatureList.csv_fields`.
    """
    passthrough_cols = [name for name in df.columns if name not in features.categories]
    used_names = {name.lower() for name in passthrough_cols}
    index_cols = dict(
        zip(
            features.categories,
            generate_temp_column_names(df, "slot", len(features.categories)),
        )
    )
    indicators = []
    for source_col, values in features.categories.items():
        for index, value in enumerate(values):
            name, suffix = f"{source_col}_{value}", 1
            while name.lower() in used_names:
                suffix += 1
                name = f"{source_col}_{value}_{suffix}"
            used_names.add(name.lower())
            indicators.append(
                F.col(index_cols[source_col]).eqNullSafe(index).alias(name)
            )
    indexed_df = df.withColumns(
        {
            index_col: features.slot(source_col)
            for source_col, index_col in index_cols.items()
        }
    )
    return indexed_df.select(*map(column, passthrough_cols), *indicators)


def assemble_features(
    df: DataFrame, features: FeatureList, sparse: bool = False
) -> DataFrame:
    """Replace the source columns with a single ``features`` column, keeping the label, key and other columns.

    The result is a dense array or, if ``sparse``, an MLlib vector with NaN for missing numeric values. The vector's
    memory usage scales with the number of source columns rather than their cardinality.
    """
    if sparse:
        assembled_df = with_vector(
            df,
            "features",
            list(map(number_or_null, features.numbers)),
            features.slots(),
        )
    else:
        assembled_df = df.withColumn("features", features.values())
    return assembled_df.drop(*[name for name in features.sources if name != "features"])


def summarize_features(
    encoded: DataFrame, names: Sequence[str], rows: int
) -> DataFrame:
    """Compute the non-null count and the mean of finite values for each element of ``features``.

    ``rows`` is the row count of ``encoded``. It is used to account for zeros, which make up most elements,
    without aggregating them.
    """
    value = F.col("value")
    nonzero_df = encoded.select(
        posexplode_outer("features").alias("place", "value")
    ).filter(~value.eqNullSafe(0))
    all_features_df = encoded.sparkSession.range(len(names), numPartitions=1).select(
        F.col("id").cast("int"), lit(0.0)
    )
    finite_value = when(F.abs(value) < math.inf, value)
    summary_df = (
        nonzero_df.union(all_features_df)
        .groupBy("place")
        .agg(
            (rows - count_if(value.isNull())).alias("n_filled"),
            try_divide(
                F.sum(finite_value), rows - count_if(finite_value.isNull())
            ).alias("mean_value"),
        )
    )
    feature_id_cols = (F.col("place") + 1).alias("feature_no"), get(
        string_array_literal(names), "place"
    ).alias("feature")
    return summary_df.select(*feature_id_cols, "n_filled", "mean_value")
