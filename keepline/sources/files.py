"""Atomic, versioned writes on any Hadoop file system, including object stores.

A published dataset is a folder of immutable versions and numbered pointer files, each holding a commit record::

    <dataset>/_versions/<random id>/...
    <dataset>/_commits/<number>

A job writes a new version and commits it by writing one new pointer. Readers follow the latest complete pointer, so
they always see either the old version or the new one, and a read in progress keeps its snapshot. Only single-file
writes need to be atomic, and a pointer truncated by an interrupted job is skipped. Published data is never deleted or
overwritten.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Mapping
from functools import cache, partial
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

VERSIONS, COMMITS = "_versions", "_commits"
ERROR_IF_EXISTS = "errorifexists"
APPEND = "append"
OVERWRITE = "overwrite"

Record = dict[str, Any]
WriteCallback = Callable[[str], Mapping[str, Any] | None]


class VersionUnchanged(Exception):
    """Signals to :func:`publish_if_changed` that the version being written is already published."""


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def numbered_children(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Return the sorted numbers n for which ``folder/<prefix>n`` exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Join the paths in the JVM to fetch them in one Py4J call instead of several per child.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    prefix_pattern = re.escape(f"{fs.makeQualified(hadoop_path).toString()}/{prefix}")
    return sorted(map(int, re.findall(prefix_pattern + "([0-9]+)[,}]", listing)))


def rename_partition(spark: SparkSession, folder: str, column: str, value: str) -> None:
    """Rename partition ``column=value`` of a staging folder to ``value``, or create an empty folder if it is missing.

    The staging folder is not committed yet, so the rename does not need to be atomic.
    """
    fs, source = _get_filesystem_and_path(spark, f"{folder}/{column}={value}")
    target = _get_filesystem_and_path(spark, f"{folder}/{value}")[1]
    if not (fs.rename(source, target) if fs.exists(source) else fs.mkdirs(target)):
        raise OSError(f"could not create {folder}/{value}")


def write_json(
    spark: SparkSession, path: str, value: Any, overwrite: bool = False
) -> None:
    """Write a small JSON file. Fail if it already exists, unless ``overwrite`` is set."""
    content = json.dumps(value, indent=1).encode()
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, overwrite)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _read_pointer(spark: SparkSession, path: str) -> Record | None:
    """Read a pointer file, or return None if it is partially written. Other errors propagate to prevent stale reads."""
    try:
        return read_json(spark, path)
    except json.JSONDecodeError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in (
            "ChecksumException",
            "EOFException",
        ):
            return None
        raise


def _read_version_record(
    spark: SparkSession, folder: str, version_no: int | None = None
) -> tuple[Record | None, int]:
    """Return the commit record of a version (the latest by default) and the next pointer number."""
    commit_numbers = numbered_children(spark, f"{folder}/{COMMITS}", "")
    records = (
        _read_pointer(spark, f"{folder}/{COMMITS}/{number}")
        for number in reversed(commit_numbers)
    )
    matches = (
        record
        for record in records
        if record and version_no in (None, record["version_no"])
    )
    return next(matches, None), max(commit_numbers, default=0) + 1


def read_record(
    spark: SparkSession, folder: str, version_no: int | None = None
) -> Record | None:
    """Return the commit record of a version (the latest by default), or None if there is none."""
    return _read_version_record(spark, folder, version_no)[0]


def find_last_published_number(spark: SparkSession, prefix: str) -> int:
    """Return the highest n for which ``<prefix>n`` is published, or 0 if there is none.

    Uses exponential search to limit reads, so the datasets must be published consecutively, starting at 1.
    """
    last_published, stride = 0, 1
    while read_record(spark, f"{prefix}{last_published + stride}"):
        last_published = last_published + stride
        stride = 2 * stride
    while (stride := stride // 2) > 0:
        if read_record(spark, f"{prefix}{last_published + stride}"):
            last_published += stride
    return last_published


def get_data_path(folder: str, record: Record) -> str:
    """Return a version's data path. After appends this is a glob pattern, which Spark's readers accept as a path."""
    version_ids = ",".join(record["data"])
    return f"{folder}/{VERSIONS}/" + (
        version_ids if len(record["data"]) == 1 else f"{{{version_ids}}}"
    )


def resolve_in_same_version(spark: SparkSession, *paths: str) -> list[str]:
    """Resolve paths like :func:`resolve_path`, using the same version for all paths within a dataset."""
    read_cached_record = cache(partial(read_record, spark))

    def resolve_one(path: str) -> str:
        root, suffix = path.rstrip("/"), ""
        while root and not root.endswith((":", "/")):
            if exists(spark, root):
                if is_file(spark, root) or not exists(spark, f"{root}/{VERSIONS}"):
                    break
                if read_cached_record(root) is None:
                    raise FileNotFoundError(f"nothing has been published as {root} yet")
                return get_data_path(root, read_cached_record(root)) + suffix
            root, _, segment = root.rpartition("/")
            suffix = f"/{segment}{suffix}"
        return path

    return list(map(resolve_one, paths))


def resolve_path(spark: SparkSession, path: str) -> str:
    """Resolve a published dataset, or a subpath such as ``<dataset>/train``, to its location in the latest version.

    Any other path is returned unchanged.
    """
    return resolve_in_same_version(spark, path)[0]


def _commit(
    spark: SparkSession,
    folder: str,
    fill: WriteCallback,
    earlier: Record | None,
    number: int,
    append: bool,
) -> Record:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if (
        number == 1
        and fs.exists(hadoop_path)
        and not exists(spark, f"{folder}/{VERSIONS}")
    ):
        if fs.listStatusIterator(hadoop_path).hasNext():
            raise FileExistsError(f"{folder} exists but holds no finished result")
    version_id = uuid.uuid4().hex
    record = {
        **(fill(f"{qualify_path(spark, folder)}/{VERSIONS}/{version_id}") or {}),
        "version_no": earlier["version_no"] + 1 if earlier else 1,
        "data": [*earlier["data"], version_id] if earlier and append else [version_id],
    }
    # Check for a concurrent commit. On file systems with exclusive create, the pointer write also catches later races.
    latest, next_number = _read_version_record(spark, folder)
    if next_number != number or (
        latest and latest["version_no"] >= record["version_no"]
    ):
        raise FileExistsError(
            f"could not publish {folder}, because another run has done so meanwhile"
        )
    write_json(spark, f"{folder}/{COMMITS}/{number}", record)
    return record


def commit(
    spark: SparkSession,
    folder: str,
    fill: WriteCallback,
    mode: str = ERROR_IF_EXISTS,
    after: int | None = None,
) -> Record:
    """Publish a new version of the dataset at ``folder`` and return its commit record.

    ``fill`` writes to the staging path it is given and may return metadata for the record. If a version already
    exists, ``mode`` decides whether to fail ('errorifexists'), add to it ('append') or replace it ('overwrite').
    Concurrency is optimistic: of two overlapping runs, the second to finish fails. For a read-modify-write, pass the
    version number that was read as ``after``. A folder that contains unrelated files is rejected.
    """
    if mode not in (ERROR_IF_EXISTS, APPEND, OVERWRITE):
        raise ValueError(f"unknown mode {mode!r}")
    earlier, number = _read_version_record(spark, folder)
    if earlier and mode == ERROR_IF_EXISTS:
        raise FileExistsError(
            f"{folder} is already published; append to it or overwrite it"
        )
    if after is not None and earlier["version_no"] != after:
        raise FileExistsError(
            f"could not publish {folder}, because another run has done so since version {after}"
        )
    return _commit(spark, folder, fill, earlier, number, mode == APPEND)


def publish(
    spark: SparkSession,
    folder: str,
    fill: WriteCallback,
    made_from: Mapping[str, Any] | None = None,
    version: str | None = None,
) -> Record:
    """Idempotently :func:`commit` a job's output, once per input version, and return the commit record.

    ``made_from`` is the job's lineage (its inputs and settings); existing output with different lineage raises an
    error. If the existing output has the same input ``version``, ``fill`` is skipped; otherwise the output is replaced.
    """
    earlier, number = _read_version_record(spark, folder)
    made_from = _validate_lineage(folder, earlier, made_from)
    if earlier and earlier["input_version"] == version:
        return earlier

    def write_with_lineage(path: str) -> Record:
        return {"input_version": version, **(fill(path) or {}), "made_from": made_from}

    return _commit(spark, folder, write_with_lineage, earlier, number, append=False)


def publish_if_changed(
    spark: SparkSession,
    folder: str,
    fill: WriteCallback,
    made_from: Mapping[str, Any] | None = None,
) -> Record | None:
    """Run :func:`publish` for a job that computes its ``input_version`` while writing and returns it from ``fill``.

    If ``fill`` raises :class:`VersionUnchanged`, delete this call's staging folder, which was never committed, and
    return None.
    """

    def write_or_discard(staging: str) -> Mapping[str, Any] | None:
        try:
            return fill(staging)
        except VersionUnchanged:
            fs, hadoop_path = _get_filesystem_and_path(spark, staging)
            fs.delete(hadoop_path, True)
            raise

    try:
        return publish(spark, folder, write_or_discard, made_from)
    except VersionUnchanged:
        return None


def _validate_lineage(
    folder: str, earlier: Record | None, made_from: Mapping[str, Any] | None
) -> Record:
    made_from = json.loads(json.dumps(dict(made_from or {})))
    if earlier and earlier.get("made_from") != made_from:
        raise FileExistsError(
            f"{folder} was made from {earlier.get('made_from')}, not {made_from}"
        )
    return made_from


def list_published_partitions(
    spark: SparkSession, folder: str, prefix: str
) -> dict[int, str]:
    """Map n to the data path of each dataset ``folder/<prefix>n``, in ascending order, skipping uncommitted ones."""
    paths = {
        number: f"{folder}/{prefix}{number}"
        for number in numbered_children(spark, folder, prefix)
    }
    return {
        number: get_data_path(path, record)
        for number, path in paths.items()
        if (record := read_record(spark, path))
    }
