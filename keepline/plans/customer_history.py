"""Incremental maintenance of the SCD Type 2 customer history, including late-arriving updates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros, when

from keepline.operators.cleaning import clean_customers, filter_valid_customer_ids
from keepline.operators.history import to_initial_records, clean_updates
from keepline.operators.skew import join_dimension
from keepline.operators.timeline import assign_versions
from keepline.schema import KEY, PROCESSED_COLUMNS, PROCESSED_SCHEMA, UPDATE_ORDER
from keepline.session import (
    checkpoint,
    checkpoint_and_count,
    settings,
    temporary_folder,
)
from keepline.sources import files
from keepline.sources.lake import write_counted
from keepline.sources.versions import fingerprint_files

_RECORD_COLUMNS = (*PROCESSED_COLUMNS, *UPDATE_ORDER)
_SCHEMAS = {
    "records": f"{PROCESSED_SCHEMA}, changed_at timestamp, update_id bigint, "
    "version_no int, valid_to timestamp, run int",
    "merged": "update_id bigint",
    "owners": f"{KEY} string, owner int",
}
# Records are rewritten often, and IDs and amounts compress poorly with the default codec.
_CODEC = "zstd"
# A run is considered large if it has at least one new update per this many stored records.
_RECORDS_PER_UPDATE = 10


def _write_records(records_df: DataFrame, path: str) -> int:
    with settings(
        records_df.sparkSession, {"spark.sql.parquet.compression.codec": _CODEC}
    ):
        return write_counted(records_df, path)


@dataclass(frozen=True)
class CustomerHistory:
    """A persisted history where each run atomically appends rebuilt records for only the affected customers.

    Each run also stores its update IDs in ``merged``, and an ``owners`` table mapping each customer rebuilt since the
    last compaction to the run holding their current records. After ``compact_every`` runs, the current records are
    compacted into a single part.

    For large runs, looking up the affected customers' records costs more than a full rebuild. The history is rewritten
    as a single part when the new updates number at least ``rebuild_from`` and at least a tenth of the stored records.
    """

    spark: SparkSession
    folder: str
    compact_every: int = 16
    rebuild_from: int = 50_000

    def start(self, raw_df: DataFrame) -> files.Record:
        """Load the cleaned extract as each customer's first version. Reinitializing from a different extract fails."""
        fingerprint = fingerprint_files(raw_df)
        state = files.read_record(self.spark, self.folder)
        if state and state["extract"] == fingerprint:
            return state
        initial_df = to_initial_records(
            clean_customers(filter_valid_customer_ids(raw_df))
        ).select(*_RECORD_COLUMNS)
        records_df = initial_df.withColumns(
            {"version_no": lit(1), "valid_to": lit(None).cast("timestamp")}
        )
        return self._write_whole(
            records_df,
            records_df.select("update_id").limit(0),
            fingerprint,
            files.ERROR_IF_EXISTS,
        )

    def merge(self, updates_df: DataFrame) -> files.Record:
        """Merge new updates into the history. The merge is idempotent and independent of update order and batching."""
        state = self._state()
        with temporary_folder(self.spark) as temp_dir:
            if update_count := _write_records(
                clean_updates(self._unknown(state, updates_df)).select(
                    *_RECORD_COLUMNS
                ),
                temp_dir,
            ):
                is_large_run = (
                    update_count >= self.rebuild_from
                    and update_count * _RECORDS_PER_UPDATE
                    >= self._stored_records(state)
                )
                state = (self._rebuild_all if is_large_run else self._rebuild_touched)(
                    state, self.spark.read.parquet(temp_dir)
                )
        if len(state["data"]) <= self.compact_every:
            return state
        return self._write_whole(
            self._current(state),
            self._read(state, "merged"),
            state["extract"],
            files.OVERWRITE,
            state["version_no"],
        )

    def versions(self) -> DataFrame:
        """Return one row per customer version, valid from ``valid_from`` (null for the extract) until ``valid_to``."""
        versions_df = self._current(self._state()).filter(col("version_no").isNotNull())
        valid_from = col("changed_at").alias("valid_from")
        return versions_df.select(
            *PROCESSED_COLUMNS, "version_no", "update_id", valid_from, "valid_to"
        )

    def _unknown(self, state: files.Record, updates_df: DataFrame) -> DataFrame:
        """Return the updates not yet merged. If only the initial extract is stored, all updates are new.

        New updates are detected by ID alone. Full rows are anti-joined only if an already merged update landed
        at or after the earliest new one.
        """
        valid_df = filter_valid_customer_ids(updates_df)
        if state["version_no"] == 1:
            return valid_df
        merged_ids_df = self._read(state, "merged")
        landed_at = col("landed_at") if "landed_at" in updates_df.columns else lit(None)
        landed_at = coalesce(unix_micros(landed_at.try_cast("timestamp")), lit(0))
        incoming_df = valid_df.select("update_id", landed_at.alias("landed")).alias(
            "offered"
        )
        # Use EXISTS because both sides have duplicate IDs, so an outer join would fan out.
        matches_df = merged_ids_df.alias("merged").filter(
            col("merged.update_id") == col("offered.update_id").outer()
        )
        flagged_df = incoming_df.withColumn("known", matches_df.exists())
        is_merged = col("known")
        landed_micros = col("landed")
        earliest_new = F.min(when(~is_merged, landed_micros))
        latest_merged = F.max(when(is_merged, landed_micros))
        cutoff, has_overlap = flagged_df.agg(
            earliest_new, latest_merged >= earliest_new
        ).first()
        recent_df = valid_df.filter(landed_at >= lit(cutoff))
        return (
            recent_df.join(merged_ids_df, "update_id", "left_anti")
            if has_overlap
            else recent_df
        )

    def _rebuild_touched(
        self, state: files.Record, new_updates_df: DataFrame
    ) -> files.Record:
        run_id = lit(state["version_no"] + 1)

        def write_tables(staging_dir: str) -> files.Record:
            affected_keys_df = new_updates_df.select(KEY).distinct()
            owners_df = self._owners(state)
            existing_df = self._owned(
                state,
                *checkpoint_and_count(affected_keys_df.join(owners_df, KEY, "left")),
                "inner",
            )
            rebuilt_df = assign_versions(
                checkpoint(existing_df.select(*_RECORD_COLUMNS)).unionByName(
                    new_updates_df
                )
            )
            record_count = self._stored_records(state) + _write_records(
                rebuilt_df.withColumn("run", run_id), f"{staging_dir}/records"
            )
            new_updates_df.select("update_id").distinct().write.parquet(
                f"{staging_dir}/merged", compression=_CODEC
            )
            owners_df = (
                owners_df.union(affected_keys_df.withColumn("owner", run_id))
                .groupBy(KEY)
                .agg(F.max("owner").alias("owner"))
            )
            owner_count = write_counted(owners_df, f"{staging_dir}/owners")
            return {
                "extract": state["extract"],
                "records": record_count,
                "owners": owner_count,
            }

        return files.commit(
            self.spark,
            self.folder,
            write_tables,
            files.APPEND,
            after=state["version_no"],
        )

    def _rebuild_all(
        self, state: files.Record, new_updates_df: DataFrame
    ) -> files.Record:
        # Copies of a record from different runs share a timestamp and get deduplicated, so no owners lookup is needed.
        records_df = assign_versions(
            self._read(state, "records")
            .select(*_RECORD_COLUMNS)
            .unionByName(new_updates_df)
        )
        merged_ids_df = self._read(state, "merged").union(
            new_updates_df.select("update_id")
        )
        return self._write_whole(
            records_df,
            merged_ids_df,
            state["extract"],
            files.OVERWRITE,
            state["version_no"],
        )

    def _write_whole(
        self,
        records_df: DataFrame,
        merged_ids_df: DataFrame,
        fingerprint: str,
        mode: str,
        after: int | None = None,
    ) -> files.Record:
        def write_tables(staging_dir: str) -> files.Record:
            record_count = _write_records(
                records_df.withColumn("run", lit(0)), f"{staging_dir}/records"
            )
            merged_ids_df.write.parquet(f"{staging_dir}/merged", compression=_CODEC)
            owner_count = write_counted(
                records_df.select(KEY).limit(0), f"{staging_dir}/owners"
            )
            return {
                "extract": fingerprint,
                "records": record_count,
                "owners": owner_count,
            }

        return files.commit(self.spark, self.folder, write_tables, mode, after=after)

    def _state(self) -> files.Record:
        if (state := files.read_record(self.spark, self.folder)) is None:
            raise FileNotFoundError(f"no history has been started in {self.folder}")
        return state

    def _read(self, state: files.Record, table: str) -> DataFrame:
        return self.spark.read.schema(_SCHEMAS[table]).parquet(
            f"{files.get_data_path(self.folder, state)}/{table}"
        )

    def _stored_records(self, state: files.Record) -> int:
        """Return the record count across all parts, scanning only if the last run didn't record it."""
        return (
            state["records"]
            if "records" in state
            else self._read(state, "records").count()
        )

    def _owners(self, state: files.Record) -> DataFrame:
        return self._read({"data": state["data"][-1:]}, "owners")

    def _current(self, state: files.Record) -> DataFrame:
        return self._owned(state, self._owners(state), state["owners"], "left")

    def _owned(
        self, state: files.Record, owners_df: DataFrame, owner_count: int, how: str
    ) -> DataFrame:
        """Return the stored records that have not been superseded by a later run."""
        joined_df = join_dimension(
            self._read(state, "records"), owners_df, KEY, owner_count, how
        )
        return joined_df.filter(col("run") == coalesce("owner", lit(0))).drop("owner")
