"""Streaming ingestion of uploads into the raw layer."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from keepline.schema import UPLOAD_SCHEMA
from keepline.sources.raw_layer import RawLayer
from keepline.sources.uploads import FOLDER_OPTIONS, Uploads, is_bundle
from keepline.streaming.runtime import (
    start_foreach_batch,
    read_parquet_stream,
    source_options,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_uploads(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the rows of a bundle or, for a directory, only a notification row for each new file."""
    if is_bundle(location):
        return read_parquet_stream(spark, location, UPLOAD_SCHEMA, files_per_batch)
    options = {**FOLDER_OPTIONS, **source_options(spark, files_per_batch)}
    new_files = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(location, **options)
    )
    return new_files.select(lit(location).alias("folder"))


def start_ingest(
    uploads: DataFrame, raw_folder: str, every: str | None = None
) -> StreamingQuery:
    """Ingest new uploads into a :class:`RawLayer` on each micro-batch. Paths already in its ledger are never reloaded.

    Directories use the same reader as the batch job, so large files are read in splits.
    """

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        spark = batch_df.sparkSession
        if "folder" not in batch_df.columns:
            RawLayer(spark, raw_folder).load_new(partial(Uploads.from_rows, batch_df))
        elif notification := batch_df.first():
            RawLayer(spark, raw_folder).load_new(
                partial(Uploads.from_folder, spark, notification.folder)
            )

    return start_foreach_batch(uploads, ingest_batch, raw_folder, every, stateful=False)
