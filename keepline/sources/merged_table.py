"""A Parquet table that is updated incrementally by upserting numbered batches."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keepline.functions.columns import column, quote_identifier
from keepline.session import (
    checkpoint,
    settings,
    get_shuffle_partitions,
    create_local_dataframe,
)
from keepline.sources import files
from keepline.sources.lake import sql_string_literal

MAX_PARTS = 16
LOOKUP_KEYS = 500
# Maximum rows per Parquet page, the smallest unit read to look up one key in a sorted file.
PAGE_ROWS = 1_000


@dataclass(frozen=True)
class UpsertTable:
    """A table that publishes each batch as an immutable dataset, so an interrupted job cannot corrupt it.

    ``combine`` reduces rows to one per key, and its result must not depend on how they were batched.
    The schema evolves: batch columns that are not in ``schema`` are added to the table.

    With a ``key``, the table is merge-on-read: a batch stores only its own reduced rows, in ``changes``.
    All parts are bucketed identically by the key, so they are combined without a shuffle and the cost of
    a batch is proportional to its size. Once there are ``MAX_PARTS`` parts, the next batch also compacts
    them into one, in ``compacted``. The first batch fixes the number of buckets, from
    ``spark.sql.shuffle.partitions``.

    Without a key the table is a summary, and each batch writes a full snapshot as plain Parquet.
    """

    spark: SparkSession
    folder: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]
    key: str | None = None

    def path(self, batch_no: int) -> str:
        """Return the dataset path that a batch is published to."""
        return f"{self.folder}/batch-{batch_no}"

    def newest(self) -> int | None:
        """Return the latest merged batch number, using the hint file if possible to avoid listing all batches."""
        try:
            candidates = (
                files.read_json(self.spark, self._hint)
                if files.exists(self.spark, self._hint)
                else None
            )
        except json.JSONDecodeError:
            candidates = None
        if candidates is None:
            candidates = reversed(
                files.numbered_children(self.spark, self.folder, "batch-")
            )
        return next(
            (
                n
                for n in candidates
                if n is not None and files.read_record(self.spark, self.path(n))
            ),
            None,
        )

    def read(self) -> DataFrame:
        """Read the current table, with one row per key."""
        state = self._state(self.newest())
        return (
            self.combine(self._rows(state))
            if len(state["parts"]) > 1
            else self._rows(state)
        )

    def rows_before(self, batch_no: int) -> DataFrame:
        """Return the rows stored before a batch, uncombined so that callers can filter them first."""
        candidate = self.newest()
        while candidate is not None and candidate >= batch_no:
            candidate = self._state(candidate)["previous"]
        return self._rows(self._state(candidate))

    def look_up(self, keys: DataFrame, batch_no: int) -> DataFrame:
        """Return the rows from :meth:`rows_before` whose key is in ``keys``.

        Up to ``LOOKUP_KEYS`` keys are pushed down to Parquet, which reads about one page per key and part, regardless
        of table size. Larger key sets use a semi join against a single scan of the table, which isn't shuffled.
        """
        stored_df = self.rows_before(batch_no)
        key_rows = keys.select(column(self.key)).take(LOOKUP_KEYS + 1)
        if len(key_rows) > LOOKUP_KEYS:
            return stored_df.join(keys, self.key, "left_semi")
        # Above this threshold, Parquet would read every page between the minimum and maximum key.
        with settings(
            self.spark,
            {"spark.sql.parquet.pushdown.inFilterThreshold": str(LOOKUP_KEYS)},
        ):
            return checkpoint(
                stored_df.filter(column(self.key).isin([key for (key,) in key_rows]))
            )

    def merge(
        self, rows: DataFrame, batch_no: int, made_from: Mapping[str, Any] | None = None
    ) -> None:
        """Upsert a batch, unless ``batch_no`` is already merged. Fail if it was merged with different lineage."""

        def write_batch(staging: str) -> files.Record:
            previous = self.newest()
            if previous is not None and previous > batch_no:
                raise ValueError(
                    f"{self.folder} already holds a batch later than {batch_no}"
                )
            state = self._state(previous)
            stored_schema = StructType.fromJson(state["schema"])
            schema = StructType(
                [
                    *stored_schema,
                    *(
                        f
                        for f in rows.schema.toNullable()
                        if f.name not in stored_schema.names
                    ),
                ]
            )
            batch_df = rows.to(schema)
            relative_path = staging.removeprefix(
                f"{files.qualify_path(self.spark, self.folder)}/"
            )
            if self.key is None:
                snapshot_df = self.combine(
                    self._rows(state).unionByName(batch_df, allowMissingColumns=True)
                )
                snapshot_df.to(schema).write.parquet(staging)
                parts = [relative_path]
            else:
                parts, buckets = state["parts"], state["buckets"]
                if len(parts) >= MAX_PARTS:
                    self._write_buckets(
                        self.combine(self._rows(state)), f"{staging}/compacted", buckets
                    )
                    parts = [f"{relative_path}/compacted"]
                changes_df = (
                    self.combine(batch_df).to(schema).repartition(buckets, self.key)
                )
                self._write_buckets(changes_df, f"{staging}/changes", buckets)
                parts = [*parts, f"{relative_path}/changes"]
            files.write_json(
                self.spark, self._hint, [batch_no, previous], overwrite=True
            )
            return {
                "parts": parts,
                "schema": schema.jsonValue(),
                "buckets": state["buckets"],
                "previous": previous,
            }

        files.publish(self.spark, self.path(batch_no), write_batch, made_from)

    @property
    def _hint(self) -> str:
        return f"{self.folder}/_NEWEST.json"

    def _state(self, batch_no: int | None) -> files.Record:
        if batch_no is not None:
            return files.read_record(self.spark, self.path(batch_no))
        schema = StructType.fromDDL(self.schema).jsonValue()
        return {
            "parts": [],
            "schema": schema,
            "buckets": get_shuffle_partitions(self.spark),
        }

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark supports bucketing only through its catalog. Dropping an external table preserves its files.
        """
        name = f"keepline_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _write_buckets(self, rows: DataFrame, path: str, buckets: int) -> None:
        writer = rows.write.option("parquet.page.row.count.limit", PAGE_ROWS).bucketBy(
            buckets, self.key
        )
        with self._table_name() as name:
            writer.sortBy(self.key).saveAsTable(
                name, "parquet", path=files.qualify_path(self.spark, path)
            )

    def _rows(self, state: files.Record) -> DataFrame:
        schema = StructType.fromJson(state["schema"])
        if not state["parts"]:
            return create_local_dataframe(self.spark, [], self.schema)
        # A single glob reads all parts in one scan, which keeps each bucket's files in the same task.
        parts_glob = f"{files.qualify_path(self.spark, self.folder)}/{{{','.join(state['parts'])}}}"
        if self.key is None:
            return self.spark.read.schema(schema).parquet(parts_glob)
        with self._table_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({quote_identifier(self.key)}) INTO {state['buckets']} BUCKETS LOCATION {sql_string_literal(parts_glob)}"
            )
            return self.spark.table(name)
