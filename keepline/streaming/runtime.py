"""Shared streaming utilities: file sources, deduplication and query startup.

Every stream checkpoints to ``<folder>/progress``, so restarting it with the same folder resumes
where it stopped. No stream uses a watermark, so records are processed however late they arrive.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from keepline.session import get_parallelism, settings
from keepline.sources import files

# Maximum input per core in one micro-batch, which bounds batch size when catching up on a backlog.
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024

# State grows with key cardinality, so keep it on disk in RocksDB unless the session overrides this.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def source_options(
    spark: SparkSession, files_per_batch: int | None
) -> dict[str, int | str]:
    """Return file source options that limit micro-batch size and effectively disable ``maxFileAge``.

    By default, Spark skips files more than a week older than the newest one.
    """
    batch_bytes = BATCH_BYTES_PER_CORE * get_parallelism(spark)
    limit = (
        {"maxBytesPerTrigger": batch_bytes}
        if files_per_batch is None
        else {"maxFilesPerTrigger": files_per_batch}
    )
    return {**limit, "maxFileAge": "36500d"}


def read_parquet_stream(
    spark: SparkSession, location: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream with an explicit schema."""
    if files.is_file(spark, location):
        # The file source requires a directory or glob, so wrap a single file in a glob that matches only that file.
        parent, name = posixpath.split(location)
        location = posixpath.join(parent, f"{{{name}}}")
    return (
        spark.readStream.schema(schema)
        .options(**source_options(spark, files_per_batch))
        .parquet(location)
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each value of a non-null integer key, however far apart the duplicates arrive.

    Streaming deduplication has no map-side step, so all duplicates of a hot key would be shuffled to one
    task. To avoid this skew, each task first deduplicates within its own Arrow batches of keys.
    """

    @arrow_udf("boolean")
    def is_first_in_batch(keys: pa.Array) -> pa.Array:
        is_first = np.zeros(len(keys), dtype=bool)
        is_first[np.unique(keys.to_numpy(), return_index=True)[1]] = True
        return pa.array(is_first)

    return stream.filter(is_first_in_batch.asNondeterministic()(key)).dropDuplicates(
        [key]
    )


def append_to_parquet(
    stream: DataFrame, path: str, folder: str, trigger_interval: str | None
) -> StreamingQuery:
    """Append a stream to a Parquet directory, relying on the file sink's commit log for exactly-once output."""
    return _start_query(
        stream.sparkSession,
        stream.writeStream.format("parquet").option("path", path),
        folder,
        trigger_interval,
    )


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger_interval: str | None,
    mode: str = "append",
    stateful: bool = True,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID. It must be idempotent for replayed batch IDs.

    A ``stateful`` stream commits its state only when a batch is fully evaluated, so each batch is
    materialized once and cached, even if a replay ends up needing none of its rows.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist().count()
        try:
            process_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    writer = stream.writeStream.outputMode(mode).foreachBatch(
        process_cached_batch if stateful else process_batch
    )
    return _start_query(stream.sparkSession, writer, folder, trigger_interval)


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that runs every ``trigger_interval`` or, if that is None, processes available data and stops."""
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    missing_defaults = {
        name: value
        for name, value in _STATE_STORE_DEFAULTS.items()
        if spark.conf.get(name, None) is None
    }
    with settings(spark, missing_defaults):
        return (
            writer.option("checkpointLocation", f"{folder}/progress")
            .trigger(**trigger)
            .start()
        )
