"""Atomic publishing: readers of a folder or catalog table always see one complete version."""

from __future__ import annotations

from functools import partial
from unittest import mock

import pytest

from keepline.plans.release import Release, publish_release
from keepline.session import run_concurrently
from keepline.sources import files, lake
from keepline.sources.channels import read_training_csv, write_training_csv
from keepline.sources.raw_layer import RawLayer
from keepline.sources.uploads import Uploads
from tests.support import (
    SimulatedCrash,
    get_file_mtimes,
    create_df,
    explain_plan,
    stopped_before_publishing,
    stored_plans,
)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


@pytest.fixture
def statements(spark):
    """Yield a function that lists the SQL statements run so far, excluding read-only DESCRIBE calls."""
    with mock.patch.object(spark, "sql", wraps=spark.sql) as sql_spy:
        yield lambda: [
            sql
            for call in sql_spy.call_args_list
            if not (sql := call.args[0]).startswith("DESCRIBE")
        ]


def test_overwrite_does_not_affect_existing_files_or_open_readers(spark, tmp_path):
    path = f"file:{tmp_path}/the layer"
    lake.write_processed(spark.range(3), path)
    snapshot_df = lake.read_processed(spark, path)
    mtimes_before = get_file_mtimes(tmp_path)
    with stopped_before_publishing("the layer"):
        lake.write_processed(spark.range(9), path, "overwrite")
    assert ids(lake.read_processed(spark, path)) == [0, 1, 2]

    assert (
        lake.write_processed(snapshot_df.selectExpr("id + 10 id"), path, "overwrite")
        == 3
    )
    lake.write_processed(spark.range(1), path, "append")
    assert (ids(snapshot_df), ids(lake.read_processed(spark, path))) == (
        [0, 1, 2],
        [0, 10, 11, 12],
    )
    assert ids(lake.read_processed(spark, path, version_no=2)) == [10, 11, 12]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    with pytest.raises(FileNotFoundError, match="no version 4"):
        lake.read_processed(spark, path, version_no=4)
    with pytest.raises(ValueError, match="unknown mode"):
        lake.write_processed(snapshot_df, path, "replace")


def test_training_files_can_be_overwritten(spark, tmp_path):
    path = str(tmp_path / "train")
    write_training_csv(spark.range(2).selectExpr("0", "id"), path)
    with pytest.raises(FileExistsError):
        write_training_csv(spark.range(2).selectExpr("0", "id"), path)
    write_training_csv(spark.range(1).selectExpr("1", "id"), path, "overwrite")
    assert read_training_csv(spark, path, ["x"]).collect() == [(1, [0.0])]


def test_release_publishes_layer_and_training_files_atomically_and_idempotently(
    spark, tmp_path
):
    def create_customers(count: int):
        return spark.range(count).selectExpr(
            "string(id) customerid", "id age", "'No' churn"
        )

    def summarize(release: Release) -> tuple:
        channel_counts = [
            release.training_rows(channel).count() for channel in ("train", "test")
        ]
        return release.version_no, release.processed().count(), *channel_counts

    path = tmp_path.as_uri()
    publish_release(create_customers(5), path)
    with pytest.raises(SimulatedCrash):
        publish_release(
            create_customers(10), path, on_written=mock.Mock(side_effect=SimulatedCrash)
        )
    first_release = Release.open(spark, path)
    for _ in range(2):
        publish_release(create_customers(10), path)
    assert (summarize(first_release), summarize(Release.open(spark, path))) == (
        (1, 5, 4, 1),
        (2, 10, 8, 2),
    )


def test_replacing_release_computes_rows_once(spark, tmp_path):
    rows_computed = spark.sparkContext.accumulator(0)

    def create_customers(count: int):
        id_rdd = spark.sparkContext.parallelize(range(count), 2)
        return spark.createDataFrame(
            id_rdd.map(lambda n: rows_computed.add(1) or (str(n), "Yes")),
            "customerid string, churn string",
        )

    publish_release(create_customers(5), str(tmp_path))
    metadata = publish_release(create_customers(10), str(tmp_path))
    assert (rows_computed.value, metadata["version_no"], metadata["rows"]) == (
        15,
        2,
        10,
    )


def test_replacing_release_writes_layer_once_without_calling_count(spark, tmp_path):
    customers_df = spark.range(10).selectExpr(
        "string(id) customerid", "if(id < 5, 'No', NULL) churn"
    )
    publish_release(customers_df.limit(1), str(tmp_path))
    with stored_plans() as plans, mock.patch.object(
        type(customers_df), "count", side_effect=AssertionError
    ):
        metadata = publish_release(customers_df, str(tmp_path))
    assert [plan.count("FileScan") for plan in plans] == [0, 1]
    assert [
        metadata[key] for key in ("rows", "train_rows", "test_rows", "unlabelled_rows")
    ] == [10, 4, 1, 5]


@pytest.mark.parametrize(
    "records",
    [[], [("A", "Yes", None), ("A", "Yes", None), (None, None, ""), ("B", "", "x")]],
)
def test_republishing_same_rows_leaves_files_unchanged(spark, tmp_path, records):
    schema = "customerid string, churn string, plan string"
    path = str(tmp_path)
    on_written = mock.Mock()
    publish_release(spark.createDataFrame([("C", "No", "y")], schema), path)
    metadata = publish_release(spark.createDataFrame(records, schema), path)
    assert (metadata["version_no"], metadata["rows"], metadata["unlabelled_rows"]) == (
        2,
        len(records),
        len(records) // 2,
    )

    mtimes_before = get_file_mtimes(tmp_path)
    reordered_df = spark.createDataFrame(records[::-1], schema)
    assert publish_release(reordered_df, path, on_written=on_written) == metadata
    with pytest.raises(FileExistsError, match="was made from"):
        publish_release(reordered_df, path, ["plan"])
    assert (
        get_file_mtimes(tmp_path) == mtimes_before
        and len(list((tmp_path / files.VERSIONS).iterdir())) == 2
    )
    on_written.assert_not_called()


def test_concurrent_reader_always_sees_consistent_version(spark, tmp_path):
    path, last_value = str(tmp_path / "pair"), 25

    def publish(value: int) -> None:
        def write_files(staging_dir: str) -> None:
            for filename in ("first", "second"):
                files.write_json(spark, f"{staging_dir}/{filename}", value)

        files.commit(spark, path, write_files, "overwrite")

    def poll_files() -> list[list[int]]:
        reads = []
        while [last_value, last_value] not in reads and len(reads) < 2_000:
            file_paths = files.resolve_in_same_version(
                spark, f"{path}/first", f"{path}/second"
            )
            reads.append(
                [files.read_json(spark, file_path) for file_path in file_paths]
            )
        return reads

    publish(0)
    reads, _ = run_concurrently(
        spark, [poll_files, lambda: [publish(value + 1) for value in range(last_value)]]
    )
    assert (
        reads == sorted(reads)
        and all(first == second for first, second in reads)
        and reads[0] != reads[-1]
    )


@pytest.mark.parametrize("has_checksum", [True, False])
def test_truncated_commit_file_is_ignored(spark, tmp_path, has_checksum):
    path = str(tmp_path)
    for count in (1, 2):
        lake.write_processed(spark.range(count), path, "overwrite")
    # Truncate the commit file to simulate a crash mid-write.
    commit_file = tmp_path / "_commits/2"
    commit_file.write_text(commit_file.read_text()[:20])
    if not has_checksum:
        commit_file.with_name(".2.crc").unlink()
    assert ids(lake.read_processed(spark, path)) == [0]
    lake.write_processed(spark.range(3), path, "overwrite")
    assert (
        ids(lake.read_processed(spark, path)),
        files.read_record(spark, path)["version_no"],
    ) == ([0, 1, 2], 2)


def test_conflicting_append_fails_without_losing_committed_rows(spark, tmp_path):
    path = str(tmp_path)
    lake.write_processed(spark.range(1), path)
    with pytest.raises(FileExistsError, match="another run"):
        files.commit(
            spark,
            path,
            lambda _: {"rows": lake.write_processed(spark.range(2), path, "append")},
            "append",
        )
    with pytest.raises(FileExistsError, match="since version 1"):
        files.commit(spark, path, lambda _: None, "append", after=1)
    assert ids(lake.read_processed(spark, path)) == [0, 0, 1]


def test_find_last_published_number_reads_few_commit_records(spark, tmp_path):
    for count in range(20):
        assert files.find_last_published_number(spark, f"{tmp_path}/load-") == count
        files.commit(spark, f"{tmp_path}/load-{count + 1}", lambda _: None)
    with mock.patch.object(files, "read_record", wraps=files.read_record) as read_spy:
        assert (
            files.find_last_published_number(spark, f"{tmp_path}/load-") == 20
            and read_spy.call_count < 10
        )


def test_read_partitions_returns_only_published_data(spark, tmp_path):
    folder = f"file:{tmp_path}/the parts"
    with stopped_before_publishing("day=2"):
        lake.write_processed(spark.range(9), f"{folder}/day=2")
    with pytest.raises(FileNotFoundError, match="nothing has been published"):
        lake.read_partitions(spark, folder, "day")
    lake.write_processed(spark.range(1), f"{folder}/day=2")
    lake.write_processed(
        spark.range(1).selectExpr("id", "'x' note"), f"{folder}/day=10"
    )
    partitioned_df = lake.read_partitions(spark, folder, "day")
    assert sorted(partitioned_df.select("day", "id", "note").collect()) == [
        (2, 0, None),
        (10, 0, "x"),
    ]
    assert "PartitionFilters: [isnotnull(day" in explain_plan(
        partitioned_df.filter("day = 10")
    )


def test_register_table_picks_up_new_versions_and_columns_without_drop(
    spark, tmp_path, database, statements
):
    def publish_and_read(df) -> list:
        lake.write_processed(df, str(tmp_path / "layer"), "overwrite")
        return spark.table(
            lake.register_table(spark, database, "t", str(tmp_path / "layer"))
        ).collect()

    assert publish_and_read(spark.range(1)) == [(0,)]
    assert publish_and_read(spark.range(5, 6)) == [(5,)]
    assert publish_and_read(spark.range(1).selectExpr("id", "'x' `new column`")) == [
        (0, "x")
    ]
    assert not any(sql.startswith("DROP") for sql in statements())
    assert publish_and_read(spark.range(1).selectExpr("string(id) id")) == [("0",)]


def test_register_table_adds_partitions_without_drop(
    spark, tmp_path, database, statements
):
    for day in (1, 2):
        spark.range(3).write.parquet(f"{tmp_path}/days/day={day}")
        assert (
            spark.table(
                lake.register_table(spark, database, "t", f"{tmp_path}/days")
            ).count()
            == 3 * day
        )
    assert not any(sql.startswith("DROP") for sql in statements())


def test_raw_layer_registers_only_new_partitions(spark, tmp_path, database, statements):
    layer = RawLayer(spark, str(tmp_path / "raw"))

    def load(path: str) -> None:
        uploads_df = create_df(
            spark, "landing_files", [{"path": path, "content": "customerid\nC1\n"}]
        )
        layer.load_new(partial(Uploads.from_rows, uploads_df))

    def register() -> str:
        count_before = len(statements())
        layer.register(database, "raw")
        return " ".join(statements()[count_before:])

    load("a")
    load("b")
    assert register().count("PARTITION (") == 2
    load("c")
    ddl = register()
    assert (
        ddl.count("PARTITION (") == 1 and "load_no = 3" in ddl and "CREATE" not in ddl
    )
    assert register() == "" and not any(sql.startswith("DROP") for sql in statements())
    loaded_df = lake.read_table(spark, database, "raw").select("path", "load_no")
    assert sorted(loaded_df.collect()) == [("a", 1), ("b", 2), ("c", 3)]
