"""Model registry that stores churn model versions and tracks the active one."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from keepline.models.stored_trees import StoredTrees
from keepline.operators.features import FeatureList
from keepline.schema import TREE_NODE_SCHEMA
from keepline.sources import files


def load_version(spark: SparkSession, folder: str) -> StoredTrees:
    """Load a version's node table, along with its saved feature list unless it was trained externally."""
    folder = files.resolve_path(spark, folder)
    features_path = f"{folder}/model/features.json"
    features = (
        FeatureList.load(spark, features_path)
        if files.exists(spark, features_path)
        else None
    )
    return StoredTrees.load(
        spark.read.schema(TREE_NODE_SCHEMA).parquet(f"{folder}/nodes"),
        fitted_on=features,
    )


@dataclass(frozen=True)
class ModelRegistry:
    """Registry of immutable model versions, each stored as a folder with a node table in ``nodes``.

    Activating a version appends a single log entry, so the switch is atomic. A rollback appends
    another entry.
    """

    spark: SparkSession
    folder: str

    def path(self, version: int) -> str:
        """Return the folder path for a version."""
        return f"{self.folder}/versions/v{version}"

    def next_version(self) -> int:
        """Return the latest saved version number plus one."""
        return (
            files.find_last_published_number(self.spark, f"{self.folder}/versions/v")
            + 1
        )

    def in_service(self) -> int | None:
        """Return the active version that scoring jobs should use, or None if none has been activated."""
        log_entry = files.read_record(self.spark, f"{self.folder}/service")
        return log_entry and log_entry["version"]

    def load(self, version: int | None = None) -> StoredTrees:
        """Load a version, defaulting to the active one."""
        version = self.in_service() if version is None else version
        if version is None:
            raise LookupError(f"no model is in service in {self.folder}")
        return load_version(self.spark, self.path(version))

    def add(self, nodes_df: DataFrame) -> int:
        """Register an externally trained model as a new version and return the version number."""
        version = self.next_version()
        files.publish(
            self.spark,
            self.path(version),
            lambda staging_dir: nodes_df.write.parquet(f"{staging_dir}/nodes"),
        )
        return version

    def put_in_service(self, version: int) -> None:
        """Activate a saved version."""
        if files.read_record(self.spark, self.path(version)) is None:
            raise LookupError(f"there is no version {version} in {self.folder}")
        if self.in_service() != version:
            files.commit(
                self.spark,
                f"{self.folder}/service",
                lambda _: {"version": version},
                files.OVERWRITE,
            )
