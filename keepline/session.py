"""Utilities for Spark sessions and the shared directory that stores checkpoints and intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
_MAX_JIT_METHOD_BYTES = 8_000

_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark removes this session's own checkpoints once no plan refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

T = TypeVar("T")


def build_session(
    app_name: str, master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, making it the checkpoint directory if none is set.

    On a cluster, it must be configured through ``spark.checkpoint.dir``. Only local mode,
    which needs no shared storage, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="keepline-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def make_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory without creating it."""
    return f"{configure_shared_folder(spark)}/keepline-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a path from :func:`make_scratch_path` and delete it on exit."""
    scratch_path = make_scratch_path(spark)
    try:
        yield scratch_path
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_path)
        hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    configure_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Return a :func:`checkpoint` of ``df`` and the row count observed while writing it."""
    observation = Observation()
    return (
        checkpoint(df.observe(observation, count("*").alias("rows"))),
        observation.get["rows"],
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame through Arrow, which embeds the rows in the plan and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def with_fixed_splits(scan_df: DataFrame) -> DataFrame:
    """Pin a scan's input splits so that every later pass reads the same partitions in the same order.

    Otherwise, Spark recomputes file splits on each pass from the current configuration and executor count.
    """
    spark = scan_df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(scan_df._jdf.rdd(), scan_df._jdf.schema()),
        spark,
    )


def to_jvm_string_dataset(df: DataFrame):
    """Convert a DataFrame with one string column to a JVM ``Dataset[String]``, which has no PySpark equivalent."""
    return getattr(df._jdf, "as")(
        df.sparkSession._jvm.org.apache.spark.sql.Encoders.STRING()
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily skip whole-stage codegen for stages whose generated method is too large to JIT-compile.

    Such a method is interpreted, which makes its loops over feature arrays many times slower. An existing limit
    is preserved, so these contexts can nest or overlap.
    """
    return settings(
        spark,
        (
            {}
            if spark.conf.get(HUGE_METHOD_LIMIT_KEY, None)
            else {HUGE_METHOD_LIMIT_KEY: str(_MAX_JIT_METHOD_BYTES)}
        ),
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to improve executor utilization."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
