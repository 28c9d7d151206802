"""An interpretable baseline for the tree model: logistic regression on one-hot encoded categories."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from keepline.operators.features import FeatureList, labelled
from keepline.session import checkpoint, create_local_dataframe

BASELINE_COLUMNS = ("contract", "tenure_group", "paymentmethod", "internetplan")

_ODDS_RATIO_SCHEMA = "term string, customers bigint, odds_ratio double"
_CELLS_PER_TASK = 100_000


def odds_ratios(
    processed_df: DataFrame,
    columns: Sequence[str] = BASELINE_COLUMNS,
    l2_penalty: float = 0.005,
) -> DataFrame:
    """Return the adjusted churn odds ratio for each category value, and the baseline odds.

    The fit minimises mean cross-entropy plus ``l2_penalty`` times the sum of squared coefficients. Customers with
    identical values are first aggregated into weighted rows, so the input is scanned once rather than per iteration.
    The result is empty unless both classes are present.
    """
    spark = processed_df.sparkSession
    counts_df = checkpoint(labelled(processed_df).groupBy(*columns, "label").count())
    num_cells, num_customers, num_churned = counts_df.agg(
        F.count("*"), F.sum("count"), expr("sum(count * label)")
    ).first()
    if not num_churned or num_churned == num_customers:
        return create_local_dataframe(spark, [], _ODDS_RATIO_SCHEMA)
    features = FeatureList.learn(counts_df.select(*columns))
    if not features.names:
        return create_local_dataframe(
            spark,
            [("intercept", num_customers, num_churned / (num_customers - num_churned))],
            _ODDS_RATIO_SCHEMA,
        )

    weighted_df = counts_df.coalesce(math.ceil(num_cells / _CELLS_PER_TASK)).select(
        "label",
        col("count").cast("double").alias("weight"),
        array_to_vector(features.values()).alias("features"),
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=2 * l2_penalty,
        standardization=False,
        tol=1e-13,
        maxIter=1000,
    )
    model = estimator.fit(weighted_df)
    category_counts = weighted_df.select(
        Summarizer.sum(col("features"), col("weight"))
    ).first()[0]
    terms = zip(
        ["intercept", *features.names],
        [num_customers, *category_counts],
        [model.intercept, *model.coefficients.toArray()],
    )
    return create_local_dataframe(
        spark,
        [
            (term, round(count), math.exp(coefficient))
            for term, count, coefficient in terms
        ],
        _ODDS_RATIO_SCHEMA,
    )
