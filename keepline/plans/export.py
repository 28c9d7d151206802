"""Export the processed layer as training files."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from keepline.functions.columns import column
from keepline.functions.measures import churn_label
from keepline.operators.features import FeatureList
from keepline.operators.splitting import TEST, TRAIN, assign_split
from keepline.schema import CHURN, KEY, LEFT, NON_FEATURE_COLUMNS, STAYED
from keepline.sources import files
from keepline.sources.channels import read_training_csv
from keepline.sources.lake import read_processed, write_partitioned
from keepline.sources.versions import fingerprint_files

log = logging.getLogger(__name__)


def write_training_sets(
    processed: DataFrame,
    folder: str,
    row_key: Sequence[str] = (KEY,),
    exclude: Sequence[str] = NON_FEATURE_COLUMNS,
    rows: int | None = None,
) -> files.Record:
    """Write an exact 80/20 split as headerless, label-first CSV under ``train`` and ``test`` in a new folder.

    ``row_key`` identifies rows for the split; its columns and those in ``exclude`` are not exported. The column order
    is saved alongside the files. Returns the row count of each split and the number of unlabelled rows skipped.
    Pass the row count of ``processed`` as ``rows`` to avoid an extra count.
    """
    spark = processed.sparkSession
    features = FeatureList.learn(processed, exclude=[*row_key, *exclude])
    key_columns = {f"key_{index}": column(name) for index, name in enumerate(row_key)}
    csv_line = concat_ws(",", churn_label(), *features.csv_fields())
    lines_df = (
        processed.filter(col(CHURN).isin(LEFT, STAYED))
        .select(*key_columns.values(), csv_line)
        .toDF(*key_columns, "line")
    )
    split_df = assign_split(lines_df, list(key_columns), exact=True).drop(*key_columns)
    # Each CSV line is a single string value, so use a tab separator to keep the writer from quoting it.
    row_counts = write_partitioned(
        split_df, folder, "split", [TRAIN, TEST], "csv", sep="\t"
    )
    features.save(spark, f"{folder}/features.json")
    files.write_json(spark, f"{folder}/columns.json", ["label", *features.names])

    train_rows = row_counts[TRAIN]
    test_rows = row_counts[TEST]
    unlabelled_rows = (
        (processed.count() if rows is None else rows) - train_rows - test_rows
    )
    log.info(
        "exported %d train and %d test rows; left out %d without a label",
        train_rows,
        test_rows,
        unlabelled_rows,
    )
    return {
        "train_rows": train_rows,
        "test_rows": test_rows,
        "unlabelled_rows": unlabelled_rows,
    }


def export_training_sets(
    spark: SparkSession,
    processed_folder: str,
    output: str,
    row_key: Sequence[str] = (KEY,),
    exclude: Sequence[str] = NON_FEATURE_COLUMNS,
) -> files.Record:
    """Run :func:`write_training_sets` on the processed layer and publish the result to ``output``.

    When the layer changes, the files and column order are replaced together atomically.
    """
    processed_df = read_processed(spark, processed_folder)
    write_export = partial(
        write_training_sets, processed_df, row_key=row_key, exclude=exclude
    )
    lineage = {"processed": processed_folder, "row_key": row_key, "exclude": exclude}
    return files.publish(
        spark, output, write_export, lineage, fingerprint_files(processed_df)
    )


def read_exported_features(spark: SparkSession, folder: str) -> FeatureList:
    """Load the feature list saved with an export."""
    return FeatureList.load(spark, f"{folder}/features.json")


def read_exported_channel(spark: SparkSession, folder: str, channel: str) -> DataFrame:
    """Read one split of an export as ``label`` and ``features`` columns."""
    folder = files.resolve_path(spark, folder)
    features = read_exported_features(spark, folder)
    return read_training_csv(
        spark, f"{folder}/{channel}", features.names, len(features.indicators)
    )
