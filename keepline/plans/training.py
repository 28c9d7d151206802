"""Train, evaluate and promote the churn model."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from keepline.functions.columns import column
from keepline.functions.measures import churn_label
from keepline.models.classifier import (
    EVALUATION,
    FROM_CHANNELS,
    BoostingConfig,
    ChurnModel,
    fit_on_customers,
    load_model,
    build_node_table,
    train_with_validation,
    write_model,
)
from keepline.models.registry import ModelRegistry, load_version
from keepline.models.selection import fit_holdout
from keepline.operators.features import FeatureList, labelled
from keepline.operators.predictions import (
    apply_threshold,
    classification_report,
    confusion_counts,
    confusion_matrix,
    log_loss,
)
from keepline.operators.ranking import compute_overall_auc, roc_curve
from keepline.operators.splitting import TEST, assign_split, side
from keepline.schema import CHURN, KEY, LEFT, STAYED
from keepline.session import checkpoint, limit_codegen_method_size, run_concurrently
from keepline.sources import files
from keepline.sources.channels import (
    HANDOVER_FEATURES,
    OK,
    TRAIN,
    VALIDATION,
    count_lines_by_status,
    validate_lines,
    read_channel_lines,
    get_rejected_lines,
    parse_valid_lines,
)
from keepline.sources.lake import publish_table, read_processed, read_published
from keepline.sources.versions import fingerprint_files

log = logging.getLogger(__name__)

# Maximum absolute difference allowed between the saved and fitted models' scores.
SCORE_TOLERANCE = 1e-9

# Any field in an externally supplied training file may be missing, so all features are treated as numeric.
HANDOVER_FEATURE_LIST = FeatureList(list(HANDOVER_FEATURES), {})


def validate_channels(
    lines_df: DataFrame,
    quarantine_folder: str,
    columns: Sequence[str] = HANDOVER_FEATURES,
) -> DataFrame:
    """Quarantine invalid training lines, and count all lines by channel and status."""
    validated_df = validate_lines(lines_df, columns)
    publish_table(get_rejected_lines(validated_df), quarantine_folder)
    return count_lines_by_status(validated_df)


def train_from_channels(
    spark: SparkSession,
    train_folder: str,
    validation_folder: str,
    output: str,
    features: FeatureList = HANDOVER_FEATURE_LIST,
    settings: BoostingConfig = FROM_CHANNELS,
) -> DataFrame:
    """Fit the classifier on training files and return its losses after every boosting round.

    Writes the ``model``, the loss ``history`` and the ``rejected`` lines under ``output``. They are published
    only if the reloaded model reproduces every validation score. When ``features`` comes from an export,
    every exported line is used and the model can also score processed customers. The output is replaced
    when the input files change.
    """
    train_path, validation_path = files.resolve_in_same_version(
        spark, train_folder, validation_folder
    )
    lines_df = read_channel_lines(spark, train_path, TRAIN).unionByName(
        read_channel_lines(spark, validation_path, VALIDATION)
    )

    def train_and_save(staging_dir: str) -> None:
        validated_df = validate_lines(
            lines_df,
            features.names,
            len(features.indicators),
            infinite=features != HANDOVER_FEATURE_LIST,
        )
        # Validate once and checkpoint the raw text, which is smaller and faster to read than the parsed values.
        is_valid = col("status") == OK
        validated_df = checkpoint(
            validated_df.drop("label", "features").withColumn(
                "path", when(~is_valid, col("path"))
            )
        )
        get_rejected_lines(validated_df).write.parquet(f"{staging_dir}/rejected")
        parsed_df = parse_valid_lines(
            validated_df.filter(is_valid), len(features.names)
        ).select("channel", "label", "features")
        train_df, validation_df = (
            parsed_df.filter(col("channel") == channel)
            for channel in (TRAIN, VALIDATION)
        )
        model, history_df = train_with_validation(
            train_df, validation_df, features, settings
        )
        history_df.write.parquet(f"{staging_dir}/history")
        write_model(spark, model, f"{staging_dir}/model")
        _validate_saved_model_scores(
            model, load_model(spark, f"{staging_dir}/model"), validation_df
        )

    lineage = {
        "train": train_folder,
        "validation": validation_folder,
        "settings": asdict(settings),
    }
    files.publish(spark, output, train_and_save, lineage, fingerprint_files(lines_df))
    return read_published(spark, f"{output}/history")


def _validate_saved_model_scores(
    fitted_model: ChurnModel, loaded_model: ChurnModel, encoded_df: DataFrame
) -> None:
    expected_df = fitted_model.score_encoded(encoded_df).select(
        "features", col("score").alias("fitted")
    )
    if (
        not loaded_model.score_encoded(expected_df)
        .filter(col("score") != col("fitted"))
        .isEmpty()
    ):
        raise RuntimeError("the saved model scores differently from the fitted one")


def write_metrics(scored_df: DataFrame, folder: str) -> files.Record:
    """Write the ROC curve, confusion matrix and classification report; return AUC, log loss and confusion counts."""
    auc, loss, counts, *_ = run_concurrently(
        scored_df.sparkSession,
        [
            lambda: compute_overall_auc(scored_df),
            lambda: log_loss(scored_df).first().log_loss,
            lambda: scored_df.agg(*confusion_counts()).first().asDict(),
            lambda: roc_curve(scored_df).write.parquet(f"{folder}/roc_curve"),
            lambda: confusion_matrix(scored_df).write.parquet(
                f"{folder}/confusion_matrix"
            ),
            lambda: classification_report(scored_df).write.parquet(
                f"{folder}/classification_report"
            ),
        ],
    )
    log.info("held-out ROC area %s, log loss %s", auc, loss)
    return {"test_auc": auc, "test_log_loss": loss, **counts}


def train_and_evaluate(
    spark: SparkSession,
    processed_folder: str,
    output: str,
    settings: BoostingConfig = EVALUATION,
) -> files.Record:
    """Fit on 80% of the labelled customers and evaluate on the rest; return the metrics.

    Writes the ``model``, the ``scores`` for both splits and the :func:`write_metrics` tables under ``output``,
    which is replaced when the processed layer changes.
    """
    processed_df = read_processed(spark, processed_folder)

    def train_and_save(staging_dir: str) -> files.Record:
        model, customers_df = fit_holdout(processed_df, settings)
        write_model(spark, model, f"{staging_dir}/model")
        model.score(customers_df).select(
            KEY, "label", "split", "score", "prediction"
        ).write.parquet(f"{staging_dir}/scores")
        return write_metrics(
            side(spark.read.parquet(f"{staging_dir}/scores"), TEST), staging_dir
        )

    lineage = {"processed": processed_folder, "settings": asdict(settings)}
    return files.publish(
        spark, output, train_and_save, lineage, fingerprint_files(processed_df)
    )


def train_on_uploads(
    spark: SparkSession,
    processed_folder: str,
    output: str,
    settings: BoostingConfig = EVALUATION,
) -> files.Record:
    """Fit and evaluate the classifier on processed uploads, including all extra columns as features.

    Uploads may have duplicate or missing ids, so rows are keyed and split by ``path`` and ``line_no``. Writes the
    ``model`` and the reloaded model's ``scores`` for all labelled rows under ``output``. Returns the test ROC AUC.
    """
    processed_df = read_processed(spark, processed_folder)
    row_key = ["path", "line_no"]

    def train_and_save(staging_dir: str) -> files.Record:
        features = FeatureList.learn(processed_df, exclude=[KEY, CHURN, *row_key])
        # Alias source columns by position so that extra columns can't collide with the ones added here.
        aliased_features = features.numbered()
        source_columns = [
            column(name).alias(alias)
            for name, alias in zip(features.sources, aliased_features.sources)
        ]
        labelled_df = processed_df.filter(col(CHURN).isin(LEFT, STAYED))
        split_df = assign_split(
            labelled_df.select(*row_key, churn_label().alias("label"), *source_columns),
            row_key,
            exact=True,
        )
        fitted_model = replace(
            fit_on_customers(side(split_df, TRAIN), aliased_features, settings),
            features=features,
        )
        write_model(spark, fitted_model, f"{staging_dir}/model")
        loaded_model = load_model(spark, f"{staging_dir}/model")
        encoded_df = split_df.select(
            *row_key,
            "label",
            loaded_model.features.numbered().values().alias("features"),
            "split",
        )
        scored_df = apply_threshold(
            loaded_model.score_encoded(encoded_df).withColumn(
                "score", loaded_model.if_learned()
            )
        )
        scored_df.write.parquet(f"{staging_dir}/scores")
        test_df = side(spark.read.parquet(f"{staging_dir}/scores"), TEST)
        _validate_saved_model_scores(
            fitted_model, loaded_model, test_df.select("features")
        )
        return {"test_auc": compute_overall_auc(test_df)}

    lineage = {"processed": processed_folder, "settings": asdict(settings)}
    with limit_codegen_method_size(spark):
        return files.publish(
            spark, output, train_and_save, lineage, fingerprint_files(processed_df)
        )


def train_production_model(
    spark: SparkSession,
    processed_folder: str,
    output: str,
    settings: BoostingConfig = EVALUATION,
) -> None:
    """Fit on all labelled customers and save the model to ``output``, retraining when the processed layer changes."""
    processed_df = read_processed(spark, processed_folder)

    def train_and_save(staging_dir: str) -> None:
        write_model(
            spark,
            fit_on_customers(
                labelled(processed_df), FeatureList.learn(processed_df), settings
            ),
            staging_dir,
        )

    lineage = {"processed": processed_folder, "settings": asdict(settings)}
    files.publish(
        spark, output, train_and_save, lineage, fingerprint_files(processed_df)
    )


def retrain_and_promote(
    processed_df: DataFrame,
    registry: ModelRegistry,
    settings: BoostingConfig = EVALUATION,
) -> files.Record:
    """Fit a challenger model and promote it if its holdout AUC is strictly higher than the champion's.

    Promoted or not, the new version is saved with both models' ``scores`` and the returned decision, provided
    its node table, loaded as it would be for serving, reproduces the fitted model's scores. Promotion is the
    last step, so any earlier failure leaves the champion in production.
    """
    spark = registry.spark
    challenger_version = registry.next_version()
    champion_version = registry.in_service()
    champion_model = registry.load(champion_version)

    def train_and_compare(staging_dir: str) -> files.Record:
        challenger_model, customers_df = fit_holdout(processed_df, settings)
        write_model(spark, challenger_model, f"{staging_dir}/model")
        build_node_table(spark, challenger_model).coalesce(1).write.parquet(
            f"{staging_dir}/nodes"
        )
        score_diff = F.abs(
            load_version(spark, staging_dir).probability() - col("score")
        )
        if (
            not challenger_model.score_with_mllib(side(customers_df, TEST))
            .filter(score_diff > SCORE_TOLERANCE)
            .isEmpty()
        ):
            raise RuntimeError(
                "the node table scores differently from the fitted model"
            )
        challenger_model.score(customers_df).select(
            KEY,
            "label",
            "split",
            champion_model.probability().alias("stored_score"),
            col("score").alias("new_score"),
        ).write.parquet(f"{staging_dir}/scores")
        test_df = side(spark.read.parquet(f"{staging_dir}/scores"), TEST)
        champion_auc, challenger_auc = (
            compute_overall_auc(test_df.withColumn("score", col(name)))
            for name in ("stored_score", "new_score")
        )
        should_promote = challenger_auc is not None and challenger_auc > champion_auc
        return {
            "version": challenger_version,
            "against": champion_version,
            "stored_auc": champion_auc,
            "new_auc": challenger_auc,
            "promoted": should_promote,
        }

    decision = files.publish(
        spark,
        registry.path(challenger_version),
        train_and_compare,
        {"settings": asdict(settings)},
    )
    if decision["promoted"]:
        registry.put_in_service(challenger_version)
    return decision
