"""Publish the processed layer and its training files as a single version to keep them consistent."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from keepline.plans.export import read_exported_channel, write_training_sets
from keepline.schema import KEY
from keepline.sources import files
from keepline.sources.lake import write_with_version

log = logging.getLogger(__name__)

PROCESSED, TRAINING = "processed", "training"


def publish_release(
    processed_df: DataFrame,
    destination: str,
    row_key: Sequence[str] = (KEY,),
    on_written: Callable[[str], None] = lambda dataset: log.info(
        "wrote the %s files", dataset
    ),
) -> files.Record:
    """Publish processed customers as Parquet, with their train and test CSV, under a storage URI.

    Both datasets replace the previous version atomically once fully written, even on an object store. Until then
    readers see the previous version, and an interrupted job can safely be rerun. Unchanged data is not republished.
    ``on_written`` is called with each dataset's name once it is written. Returns the row counts and ``version_no``.
    """
    spark = processed_df.sparkSession
    last_commit = files.read_record(spark, destination)

    def write_release(staging_dir: str) -> files.Record:
        # The rows may be expensive to compute, so detect changes and write the layer in a single pass.
        write_result = write_with_version(processed_df, f"{staging_dir}/{PROCESSED}")
        if (
            last_commit
            and last_commit["input_version"] == write_result["input_version"]
        ):
            raise files.VersionUnchanged
        on_written(PROCESSED)
        staged_df = spark.read.schema(processed_df.schema).parquet(
            f"{staging_dir}/{PROCESSED}"
        )
        export_result = write_training_sets(
            staged_df, f"{staging_dir}/{TRAINING}", row_key, rows=write_result["rows"]
        )
        on_written(TRAINING)
        return {**write_result, **export_result}

    return (
        files.publish_if_changed(
            spark, destination, write_release, {"row_key": row_key}
        )
        or last_commit
    )


@dataclass(frozen=True)
class Release:
    """An immutable snapshot written by :func:`publish_release`, unaffected by later releases."""

    spark: SparkSession
    version_no: int
    folder: str

    @classmethod
    def open(
        cls, spark: SparkSession, destination: str, version_no: int | None = None
    ) -> Release:
        """Open the given version at ``destination``, defaulting to the current one."""
        if (record := files.read_record(spark, destination, version_no)) is None:
            raise FileNotFoundError(
                f"no such version has been published as {destination}"
            )
        return cls(
            spark, record["version_no"], files.get_data_path(destination, record)
        )

    def processed(self) -> DataFrame:
        """Read the processed customers with all their columns."""
        return self.spark.read.parquet(f"{self.folder}/{PROCESSED}")

    def training_rows(self, channel: str) -> DataFrame:
        """Read the 'train' or 'test' split as ``label`` and ``features`` columns."""
        return read_exported_channel(self.spark, f"{self.folder}/{TRAINING}", channel)
