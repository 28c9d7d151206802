"""Model evaluation and selection: holdout, cross-validation, hyperparameter tuning and permutation importance."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    first,
    lead,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from keepline.functions.columns import column
from keepline.models.classifier import (
    EVALUATION,
    BoostingConfig,
    ChurnModel,
    fit_on_customers,
    prepare_trainer,
)
from keepline.operators.features import FeatureList, labelled
from keepline.operators.ranking import compute_overall_auc, roc_auc
from keepline.operators.skew import top_k
from keepline.operators.splitting import (
    TEST,
    TRAIN,
    assign_fold,
    assign_split,
    draw,
    side,
)
from keepline.schema import KEY
from keepline.session import checkpoint, run_concurrently, create_local_dataframe

# Default search grid: the depths and learning rates of the two standard configs.
DEPTHS = (5, 6)
LEARNING_RATES = (0.2, 0.3)

_ROWS_PER_SHUFFLE_GROUP = 10_000


def split_labelled(processed: DataFrame) -> DataFrame:
    """Return the labelled customers with ``label`` and an exact 80/20 train/test ``split``."""
    return assign_split(labelled(processed), exact=True)


def fit_holdout(
    processed: DataFrame, settings: BoostingConfig = EVALUATION
) -> tuple[ChurnModel, DataFrame]:
    """Fit the feature list on all customers and the trees on the training set; return the model and split data."""
    split_df = split_labelled(processed)
    return (
        fit_on_customers(side(split_df, TRAIN), FeatureList.learn(processed), settings),
        split_df,
    )


def cross_validate(
    processed: DataFrame, num_folds: int = 5, settings: BoostingConfig = EVALUATION
) -> DataFrame:
    """Return an out-of-fold score for each labelled customer, along with the fold's ROC AUC."""
    features = FeatureList.learn(processed)
    customers_df = assign_fold(labelled(processed), num_folds)

    def score_fold(fold: int) -> DataFrame:
        model = fit_on_customers(
            customers_df.filter(col("fold") != fold), features, settings
        )
        return model.score(customers_df.filter(col("fold") == fold)).select(
            KEY, "label", "fold", "score"
        )

    fold_dfs = run_concurrently(
        processed.sparkSession,
        [partial(score_fold, fold) for fold in range(1, num_folds + 1)],
    )
    scored_df = checkpoint(reduce(DataFrame.unionByName, fold_dfs))
    # There is one row per fold, so the table is safe to broadcast.
    fold_auc_df = roc_auc(scored_df, ["fold"]).select(
        "fold", col("auc").alias("fold_auc")
    )
    return scored_df.join(broadcast(fold_auc_df), "fold", "left").select(
        *scored_df.columns, "fold_auc"
    )


def tune(
    processed: DataFrame,
    depths: Sequence[int] = DEPTHS,
    learning_rates: Sequence[float] = LEARNING_RATES,
    settings: BoostingConfig = EVALUATION,
) -> tuple[ChurnModel, DataFrame]:
    """Grid search over depth and learning rate; return the best model and the results of all trials.

    Trials are compared on a validation split of the training set, and only the best model is evaluated on the
    test set. Ties are broken by lower depth, then lower learning rate.
    """
    spark = processed.sparkSession
    features = FeatureList.learn(processed)
    split_df = split_labelled(processed)
    inner_split_df = assign_split(
        side(split_df, TRAIN), seed=f"{settings.seed}:validation", exact=True
    )
    train_df = side(inner_split_df, TRAIN)
    validation_df = side(inner_split_df, TEST)
    test_df = side(split_df, TEST)
    fit = prepare_trainer(train_df, features, settings)

    def run_trial(candidate: BoostingConfig) -> tuple[ChurnModel, float | None]:
        model = fit(candidate)
        return model, compute_overall_auc(model.score(validation_df))

    grid = [
        replace(settings, max_depth=d, learning_rate=r)
        for d in sorted(depths)
        for r in sorted(learning_rates)
    ]
    trials = run_concurrently(
        spark, [partial(run_trial, candidate) for candidate in grid]
    )
    best_model, _ = max(trials, key=lambda trial: trial[1] or 0.0)
    count_actions = [df.count for df in (train_df, validation_df, test_df)]
    test_auc, *row_counts = run_concurrently(
        spark, [lambda: compute_overall_auc(best_model.score(test_df)), *count_actions]
    )
    report_rows = [
        (
            m.settings.max_depth,
            m.settings.learning_rate,
            *row_counts,
            auc,
            m is best_model,
            test_auc if m is best_model else None,
        )
        for m, auc in trials
    ]
    return best_model, create_local_dataframe(
        spark,
        report_rows,
        "max_depth int, learning_rate double, fit_rows bigint, validation_rows bigint, test_rows bigint, "
        "validation_auc double, chosen boolean, test_auc double",
    )


def with_permuted_columns(
    rows: DataFrame, columns: Sequence[str], total: int, seed: int
) -> DataFrame:
    """Add a ``donor`` struct holding ``columns`` from another random row, using each row exactly once.

    The ``total`` rows are hashed into small buckets and randomly ordered. Each row takes the values of the next
    row in its bucket, and the last wraps around to the first.
    """
    random_key = draw(KEY, f"{seed}:donor")
    bucket = pmod(
        xxhash64(random_key), lit(max(1, math.ceil(total / _ROWS_PER_SHUFFLE_GROUP)))
    )
    window = Window.partitionBy(bucket).orderBy(random_key)
    row_values = struct(*map(column, columns))
    return rows.withColumn(
        "donor", coalesce(lead(row_values).over(window), first(row_values).over(window))
    )


def permutation_importance(model: ChurnModel, test_df: DataFrame) -> DataFrame:
    """Compute the drop in ROC AUC when each source column is permuted across the test set.

    All variants are scored in one pass. Columns are permuted before encoding, so their one-hot indicators move together.
    """
    source_cols = model.features.sources
    num_rows = test_df.count()
    permuted_col = col("source_column")
    variants_df = (
        with_permuted_columns(test_df, source_cols, num_rows, model.settings.seed)
        .withColumn("source_column", explode(lit([*source_cols, None])))
        .withColumns(
            {
                name: when(permuted_col == name, col("donor")[name]).otherwise(
                    column(name)
                )
                for name in source_cols
            }
        )
    )
    auc_by_column = dict(
        roc_auc(model.score(variants_df), ["source_column"])
        .select(permuted_col, "auc")
        .collect()
    )
    base_auc = auc_by_column.get(None)
    importance_df = create_local_dataframe(
        test_df.sparkSession,
        [
            (
                name,
                num_rows,
                base_auc,
                None if base_auc is None else base_auc - auc_by_column[name],
            )
            for name in source_cols
        ],
        "source_column string, test_rows bigint, base_auc double, auc_drop double",
    )
    return top_k(
        importance_df,
        [],
        [desc("auc_drop"), permuted_col],
        len(source_cols),
        "importance_rank",
    )
