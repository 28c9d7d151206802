"""Raw layer storage: accepted upload records, quarantined lines, and a ledger of ingested files."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, trim, when

from keepline.schema import CHURN, CUSTOMER_COLUMNS, LEFT
from keepline.session import create_local_dataframe
from keepline.sources import files
from keepline.sources.lake import (
    describe_table,
    drop_external_table,
    sql_string_literal,
    qualify_table_name,
    write_partitioned,
)
from keepline.sources.uploads import Uploads

_SCHEMAS = {
    "records": "path string, landed_at timestamp, line_no bigint, "
    + "".join(f"{name} string, " for name in CUSTOMER_COLUMNS)
    + "extra_fields map<string, string>",
    "quarantine": "path string, line_no bigint, reason string, line string",
    "ledger": "path string, accepted bigint, quarantined bigint, churned bigint",
}
_COMPACTED_LEDGER = "earlier_ledger"
# Table property that tracks the last load registered as a partition of the catalog table.
_REGISTERED_LOADS_PROPERTY = "keepline.loads"
_PARTITIONS_PER_STATEMENT = 100


@dataclass(frozen=True)
class RawLayer:
    """Stores each load as one directory containing all three tables, so files are ingested atomically.

    Every ``compact_every``-th load also stores a compacted copy of all previous ledgers, so later loads
    don't have to read them individually.
    """

    spark: SparkSession
    folder: str
    compact_every: int = 32

    def loads(self) -> list[int]:
        """Return the sequence numbers of the committed loads."""
        return list(
            range(
                1,
                files.find_last_published_number(self.spark, f"{self.folder}/load-")
                + 1,
            )
        )

    def records(self) -> DataFrame:
        """Return the accepted records from all loads."""
        return self._read("records")

    def quarantine(self) -> DataFrame:
        """Return the lines that failed to parse, with their path, line number and reason."""
        return self._read("quarantine")

    def ledger(self) -> DataFrame:
        """Return one row per loaded file, with its accepted, quarantined and churned line counts."""
        return self._ledger_of(self.loads())

    def load_new(self, open_uploads: Callable[[DataFrame | None], Uploads]) -> None:
        """Ingest any files that are not yet in the ledger as the next load.

        ``open_uploads`` receives the ledger and excludes its paths. The ledger is the single source of truth, so
        batch and streaming runs can alternate. If two runs load concurrently, one fails and can be retried.
        """
        loads = self.loads()
        load_no = max(loads, default=0) + 1
        previous_ledger = self._ledger_of(loads) if loads else None
        uploads = open_uploads(previous_ledger)
        if loads and uploads.paths.isEmpty():
            return

        def write_load(staging_dir: str) -> None:
            table = when(col("reason").isNull(), "records").otherwise("quarantine")
            write_partitioned(
                uploads.parsed().withColumn("table", table),
                staging_dir,
                "table",
                ["records", "quarantine"],
            )
            # Count the written output instead of reparsing the input, so the ledger also serves as a check on the write.
            accepted = self._table("records", staging_dir).select(
                "path", lit(True).alias("good"), CHURN
            )
            quarantined = self._table("quarantine", staging_dir).select(
                "path", lit(False).alias("good")
            )
            lines = accepted.unionByName(quarantined, allowMissingColumns=True)
            lines.unionByName(uploads.paths, allowMissingColumns=True).groupBy(
                "path"
            ).agg(
                count_if("good").alias("accepted"),
                count_if(~col("good")).alias("quarantined"),
                count_if(trim(CHURN) == LEFT).alias("churned"),
            ).write.parquet(
                f"{staging_dir}/ledger"
            )
            if loads and load_no % self.compact_every == 0:
                previous_ledger.write.parquet(f"{staging_dir}/{_COMPACTED_LEDGER}")

        files.publish(
            self.spark,
            f"{self.folder}/load-{load_no}",
            write_load,
            made_from={"run": uuid.uuid4().hex},
        )

    def register(self, database: str, table: str) -> str:
        """Register the accepted records as a catalog table partitioned by load, and return its quoted name.

        The table is created once. Later calls only add missing partitions, so it stays readable throughout.
        """
        spark = self.spark
        name = qualify_table_name(database, table)
        root = files.qualify_path(self.spark, self.folder)
        metadata = describe_table(spark, name)
        if not metadata or (
            metadata.get("location"),
            metadata.get("partition_columns"),
        ) != (root, ["load_no"]):
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {drop_external_table(spark, database, table)} "
                f"({_SCHEMAS['records']}, load_no int) USING parquet PARTITIONED BY (load_no) LOCATION {sql_string_literal(root)}"
            )
            metadata = {}
        unregistered_loads = self.loads()[
            int(
                metadata.get("table_properties", {}).get(_REGISTERED_LOADS_PROPERTY, 0)
            ) :
        ]
        for start in range(0, len(unregistered_loads), _PARTITIONS_PER_STATEMENT):
            loads = unregistered_loads[start : start + _PARTITIONS_PER_STATEMENT]
            locations = {
                n: sql_string_literal(
                    files.qualify_path(spark, f"{self._load(n)}/records")
                )
                for n in loads
            }
            partitions = " ".join(
                f"PARTITION (load_no = {n}) LOCATION {location}"
                for n, location in locations.items()
            )
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partitions}")
            spark.sql(
                f"ALTER TABLE {name} SET TBLPROPERTIES ('{_REGISTERED_LOADS_PROPERTY}' = '{loads[-1]}')"
            )
        return name

    def _load(self, load_no: int) -> str:
        return files.resolve_path(self.spark, f"{self.folder}/load-{load_no}")

    def _ledger_of(self, loads: list[int]) -> DataFrame:
        paths = []
        for load_no in reversed(loads):
            load_dir = self._load(load_no)
            paths.append(f"{load_dir}/ledger")
            if load_no % self.compact_every == 0 and files.exists(
                self.spark, f"{load_dir}/{_COMPACTED_LEDGER}"
            ):
                paths.append(f"{load_dir}/{_COMPACTED_LEDGER}")
                break
        schema = _SCHEMAS["ledger"]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_dataframe(self.spark, [], schema)
        )

    def _read(self, table: str) -> DataFrame:
        load_dirs = list(map(self._load, self.loads()))
        return (
            self._table(table, *load_dirs)
            if load_dirs
            else create_local_dataframe(self.spark, [], _SCHEMAS[table])
        )

    def _table(self, table: str, *load_dirs: str) -> DataFrame:
        return self.spark.read.schema(_SCHEMAS[table]).parquet(
            *[f"{load_dir}/{table}" for load_dir in load_dirs]
        )
