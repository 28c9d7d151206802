"""Shared test helpers for building small tables, querying them with DuckDB, and comparing rows."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta, timezone
from functools import partial
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keepline import schema
from keepline.sources import files

SCHEMAS = {
    "raw_customers": schema.CUSTOMER_SCHEMA,
    "customer_updates": schema.UPDATE_SCHEMA,
    "score_log": schema.SCORE_LOG_SCHEMA,
    "landing_files": schema.UPLOAD_SCHEMA,
    "channel_lines": schema.CHANNEL_LINE_SCHEMA,
    "model_nodes": schema.TREE_NODE_SCHEMA,
}


def data_folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def day(offset: float) -> datetime:
    """Return the timestamp ``offset`` days after 2025-01-01 UTC."""
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(days=offset)


def to_arrow_table(ddl: str, records: list[dict]) -> pa.Table:
    """Convert records to an Arrow table, filling missing fields with null."""
    return pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(ddl)))


def create_df(spark, table: str, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(SCHEMAS[table], records))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(ddl, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_uploads(base_dir: Path, uploads: list[dict]) -> None:
    """Write each upload's ``content`` to its ``path`` under ``base_dir``."""
    for upload in uploads:
        target = base_dir / upload["path"]
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes((upload["content"] or "").encode())


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_before_publishing(folder_suffix: str) -> Iterator[None]:
    """Crash the enclosed job after the matching directory's data is staged but before it is published."""

    def publish_with_crash(publish_fn, spark, folder, write_fn, *args, **kwargs):
        def write_then_crash(staging_dir):
            write_fn(staging_dir)
            raise SimulatedCrash(folder)

        return publish_fn(
            spark,
            folder,
            write_then_crash if folder.endswith(folder_suffix) else write_fn,
            *args,
            **kwargs,
        )

    patches = {
        name: partial(publish_with_crash, getattr(files, name))
        for name in ("publish", "commit")
    }
    with mock.patch.multiple(files, **patches), pytest.raises(
        Exception, match=folder_suffix
    ):
        yield


def get_file_mtimes(base_dir: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in base_dir.rglob("*") if path.is_file()
    }


def query_duckdb(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


@contextmanager
def stored_plans() -> Iterator[list[str]]:
    """Capture the plans of DataFrames written or checkpointed in the block, since the final plan omits them."""
    plans = []

    def capture_plan(method):
        def wrapper(df, *args, **kwargs):
            plans.append(df._jdf.queryExecution().simpleString())
            return method(df, *args, **kwargs)

        return wrapper

    write = property(capture_plan(ClassicDataFrame.write.fget))
    checkpoint = capture_plan(ClassicDataFrame.checkpoint)
    with mock.patch.multiple(ClassicDataFrame, write=write, checkpoint=checkpoint):
        yield plans


def _sort_key(value):
    if isinstance(value, list):
        return 1, [_sort_key(item) for item in value]
    if value is None or value != value:
        return 0, value is None
    return 1, value


def _values_equal(left, right, tolerance: float) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _values_equal(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance) or (
            left != left and right != right
        )
    return left == right


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within ``tolerance``."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not actual:
        return
    assert list(actual[0]) == list(expected[0])
    float_cols = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }
    sort_cols = sorted(actual[0], key=lambda name: name in float_cols)

    def sort_rows(records: list[dict]) -> list[dict]:
        return sorted(
            records, key=lambda row: [_sort_key(row[name]) for name in sort_cols]
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            _values_equal(actual_row[name], expected_row[name], tolerance)
            for name in sort_cols
        ), f"{actual_row} != {expected_row}"


def pairwise_auc(samples: list[tuple[int, float]]) -> float | None:
    """Compute ROC AUC from (label, score) samples by comparing every positive-negative pair."""
    positives = [score for label, score in samples if label == 1]
    negatives = [score for label, score in samples if label == 0]
    if not positives or not negatives:
        return None
    return sum((p > n) + (p == n) / 2 for p in positives for n in negatives) / (
        len(positives) * len(negatives)
    )
