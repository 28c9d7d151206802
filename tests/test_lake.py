from __future__ import annotations

from functools import partial
from types import SimpleNamespace
from unittest import mock

import pytest

from keepline.operators.skew import latest
from keepline.session import configure_shared_folder, create_local_dataframe
from keepline.sources import files, lake, merged_table
from keepline.sources.channels import read_training_csv, write_training_csv
from keepline.sources.merged_table import UpsertTable
from tests.support import get_file_mtimes, explain_plan, stopped_before_publishing


def test_publish_refreshes_stale_output_and_rejects_different_source(spark, tmp_path):
    output_dir = str(tmp_path / "result")
    assert lake.publish_table(spark.range(3), output_dir, {"input": "a"}).count() == 3
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        lake.publish_table(
            spark.range(3, numPartitions=1), output_dir, {"input": "a"}
        ).count()
        == 3
    )
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert lake.publish_table(spark.range(9), output_dir, {"input": "a"}).count() == 9
    with pytest.raises(FileExistsError, match="made from"):
        lake.publish_table(spark.range(9), output_dir, {"input": "b"})


def test_publish_does_not_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="no finished result"):
        files.publish(spark, str(tmp_path), lambda _: None)
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_csv_with_inferred_schema_round_trips_through_catalog(
    spark, tmp_path, database
):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/a.csv").write_text(
        'CustomerId,Tenure,TotalCharges\n"C ""1""",3, \nC2,4,9.5\n'
    )
    raw_df = lake.ingest_raw(spark, str(tmp_path / "raw"))
    assert raw_df.dtypes == [
        ("customerid", "string"),
        ("tenure", "int"),
        ("totalcharges", "string"),
    ]
    lake.register_table(
        spark,
        database,
        "raw",
        str(tmp_path / "raw"),
        "csv",
        raw_df.schema,
        header="true",
        escape='"',
    )
    assert (
        lake.read_table(spark, database, "raw").collect()
        == raw_df.collect()
        == [('C "1"', 3, " "), ("C2", 4, "9.5")]
    )


def test_reregistering_table_updates_location_without_deleting_data(
    spark, tmp_path, database
):
    for count in (2, 5):
        lake.write_processed(spark.range(count), str(tmp_path / str(count)))
        lake.register_table(spark, database, "t", str(tmp_path / str(count)))
        assert lake.read_table(spark, database, "t").count() == count
    assert lake.read_processed(spark, str(tmp_path / "2")).count() == 2

    spark.range(1).write.saveAsTable(f"{database}.managed")
    with pytest.raises(ValueError, match="not an external table"):
        lake.register_table(spark, database, "managed", str(tmp_path / "2"))


def test_writing_to_existing_directory_requires_append_mode(spark, tmp_path):
    path = str(tmp_path / "processed")
    lake.write_processed(spark.range(2), path)
    with pytest.raises(FileExistsError):
        lake.write_processed(spark.range(2), path)
    lake.write_processed(spark.range(2), path, mode="append")
    assert lake.read_processed(spark, path).count() == 4


def test_sql_parameter_binding_prevents_injection(spark):
    names_df = create_local_dataframe(spark, [("a",), ("x' OR '1'='1",)], "name string")
    actual_df = lake.run_sql(
        spark,
        "SELECT * FROM {t} WHERE name = :wanted",
        {"wanted": "x' OR '1'='1"},
        t=names_df,
    )
    assert actual_df.count() == 1


def test_training_csv_round_trips_and_rejects_wrong_field_count(spark, tmp_path):
    records = [(1, 1.23456789e17, None), (0, -0.1, 2.0)]
    assert (
        write_training_csv(
            create_local_dataframe(spark, records, "y int, a double, b double"),
            str(tmp_path / "set"),
        )
        == 2
    )
    actual = read_training_csv(spark, str(tmp_path / "set"), ["a", "b"]).collect()
    assert sorted((y, *x) for y, x in actual) == sorted(records)
    with pytest.raises(Exception, match="(?i)malformed"):
        read_training_csv(spark, str(tmp_path / "set"), ["a"]).collect()


def test_upsert_table_stores_only_batch_changes_and_reads_without_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merged_table, "MAX_PARTS", 3)
    get_latest_records = partial(latest, keys=["id"], order=["version"])
    table = UpsertTable(
        spark,
        str(tmp_path / "a table"),
        "id bigint, version int",
        get_latest_records,
        "id",
    )
    for batch_no, change_count in enumerate([4000, 10, 3500, 20]):
        for _ in range(2):
            table.merge(
                spark.range(change_count).selectExpr("id", f"{batch_no} AS version"),
                batch_no,
            )
        assert (
            lake.read_published(spark, f"{table.path(batch_no)}/changes").count()
            == change_count
        )
        assert "Exchange" not in explain_plan(table.read())
        versions = [row.version for row in table.read().collect()]
        assert (len(versions), versions.count(batch_no)) == (4000, change_count)
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "compacted",
        "changes",
    }
    assert table.rows_before(4).count() == 4020
    assert table.rows_before(1).filter("version > 0").isEmpty()


def test_point_lookups_avoid_full_table_scan(spark, tmp_path):
    def create_customers_df(count: int, step: int, version: int):
        return spark.range(0, count * step, step).selectExpr(
            "'C' || id AS id", f"{version} AS version"
        )

    get_latest_records = partial(latest, keys=["id"], order=["version"])
    table = UpsertTable(
        spark, str(tmp_path), "id string, version int", get_latest_records, "id"
    )
    table.merge(create_customers_df(1_000_000, 1, 0), 0)
    table.merge(create_customers_df(5, 50_000, 1), 1)
    with mock.patch.object(
        merged_table, "checkpoint", wraps=merged_table.checkpoint
    ) as checkpoint_spy:
        actual_df = table.look_up(create_customers_df(21, 50_000, 2), 2)
    assert sorted(actual_df.collect()) == sorted(
        create_customers_df(20, 50_000, 0)
        .union(create_customers_df(5, 50_000, 1))
        .collect()
    )
    scan = (
        checkpoint_spy.call_args.args[0]
        ._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
    )
    assert 25 <= scan.metrics().apply("numOutputRows").value() < 200_000
    for count in (0, merged_table.LOOKUP_KEYS, merged_table.LOOKUP_KEYS + 1):
        assert sorted(
            table.look_up(create_customers_df(count, 7, 1), 1).collect()
        ) == sorted(create_customers_df(count, 7, 0).collect())


def test_latest_batch_is_resolved_without_listing_batches(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "id bigint", lambda df: df.distinct())
    table.merge(spark.range(1), 1)
    with mock.patch.object(
        files, "numbered_children", wraps=files.numbered_children
    ) as listing_spy:
        table.merge(spark.range(2), 2)
        # Simulate a crash after writing the hint file but before publishing batch 3.
        files.write_json(spark, f"{tmp_path}/_NEWEST.json", [3, 2], overwrite=True)
        assert (table.newest(), table.read().count()) == (2, 2)
    assert all(
        call.args[1].endswith(files.COMMITS) for call in listing_spy.call_args_list
    )
    with stopped_before_publishing("batch-3"):
        table.merge(spark.range(3), 3)
    (tmp_path / "._NEWEST.json.crc").unlink()
    (tmp_path / "_NEWEST.json").write_text("")
    assert table.newest() == 2


def test_out_of_order_batch_is_rejected(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "id bigint", lambda df: df.distinct())
    table.merge(spark.range(1), 5)
    with pytest.raises(ValueError, match="later than 4"):
        table.merge(spark.range(1), 4)


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        configure_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
