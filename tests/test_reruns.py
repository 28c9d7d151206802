"""Job reruns are idempotent for unchanged input and never return stale results for new input."""

from __future__ import annotations

import gzip
import json
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from keepline.models.classifier import EVALUATION, load_model
from keepline.models.stored_trees import StoredTrees
from keepline.plans import etl, flow, ingest, scoring
from keepline.plans.open_flow import run_inferred_schema_pipeline
from keepline.plans.refresh import refresh_layers
from keepline.sources import files
from keepline.sources.lake import read_processed, read_published, register_table
from keepline.sources.raw_layer import RawLayer
from keepline.sources.uploads import Uploads
from keepline.streaming.ingest import read_uploads, start_ingest
from tests.support import (
    SCHEMAS,
    to_arrow_table,
    day,
    get_file_mtimes,
    create_df,
    stopped_before_publishing,
    write_uploads,
)


def customers(count: int, contract: str) -> list[dict]:
    return [
        {"customerid": f"{contract}{n}", "contract": contract, "churn": "No"}
        for n in range(count)
    ]


def updates(spark, *ids: int, landed: float = 0):
    records = [
        {
            "update_id": n,
            "customerid": f"C{n}",
            "changed_at": day(0),
            "landed_at": day(landed),
        }
        for n in ids
    ]
    return create_df(spark, "customer_updates", records)


def test_new_extract_replaces_processed_layer_and_training_files(
    spark, tmp_path, database
):
    extract_path = tmp_path / "in [1]" / "raw.parquet"
    processed_dir = tmp_path / "processed"
    training_dir = tmp_path / "sets"
    extract_path.parent.mkdir()

    def write_extract(records: list[dict]) -> None:
        pq.write_table(to_arrow_table(SCHEMAS["raw_customers"], records), extract_path)

    def refresh() -> tuple:
        row_counts = refresh_layers(
            spark, database, "raw", str(processed_dir), str(training_dir)
        )
        version_dir = Path(files.resolve_path(spark, str(training_dir)))
        contracts = json.loads((version_dir / "features.json").read_text())[
            "categories"
        ]["contract"]
        line_counts = [
            spark.read.text(str(version_dir / split)).count()
            for split in ("train", "test")
        ]
        assert [
            read_processed(spark, str(processed_dir)).count(),
            *line_counts,
        ] == list(row_counts.values())
        return *row_counts.values(), contracts

    write_extract(customers(10, "Old"))
    register_table(
        spark,
        database,
        "raw",
        str(extract_path.parent).replace("[", "?").replace("]", "?"),
    )
    assert refresh() == (10, 8, 2, ["Old"])
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        refresh() == (10, 8, 2, ["Old"]) and get_file_mtimes(tmp_path) == mtimes_before
    )
    write_extract(customers(5, "New"))
    with stopped_before_publishing("sets"):
        refresh()
    assert refresh() == (5, 4, 1, ["New"])
    write_extract([])
    assert refresh() == (0, 0, 0, [])
    assert [
        read_processed(spark, str(processed_dir), version_no).count()
        for version_no in (1, 2, 3)
    ] == [10, 5, 0]
    assert [
        files.read_record(spark, str(training_dir), version_no)["train_rows"]
        for version_no in (1, 2, 3)
    ] == [8, 4, 0]


def test_scores_are_rewritten_only_when_customers_or_model_change(spark, tmp_path):
    def predict(count: int, log_odds: float) -> list[int]:
        model = StoredTrees.load(
            create_df(
                spark,
                "model_nodes",
                [{"tree_no": 1, "node_no": 1, "node_value": log_odds}],
            )
        )
        customers_df = create_df(spark, "raw_customers", customers(count, "C"))
        scored_df = scoring.score_customers(
            customers_df, model, str(tmp_path / "scores")
        )
        return [row.prediction for row in scored_df.collect()]

    assert predict(2, -1.0) == [0, 0]
    mtimes_before = get_file_mtimes(tmp_path)
    assert predict(2, -1.0) == [0, 0] and get_file_mtimes(tmp_path) == mtimes_before
    assert predict(2, 1.0) == [1, 1]
    assert predict(3, 1.0) == [1, 1, 1]


def test_append_keeps_backdated_updates_and_rejects_conflicting_run_number(
    spark, tmp_path
):
    folder = str(tmp_path)
    assert etl.append_updates(updates(spark, 1, landed=9_000), folder, 1)["rows"] == 1
    with pytest.raises(FileExistsError, match="run 2"):
        etl.append_updates(updates(spark, 1, 2), folder, 1)
    assert (
        etl.append_updates(
            updates(spark, 1, 2, 3, landed=-9).withColumn("age", lit(7)), folder, 2
        )["rows"]
        == 2
    )
    appended_df = etl.read_appended_updates(spark, folder).select("update_id", "age")
    assert sorted(appended_df.collect()) == [(1, None), (2, 7), (3, 7)]


def test_upsert_keeps_extra_columns_and_rejects_conflicting_run_number(spark, tmp_path):
    folder = str(tmp_path)
    extract_df = create_df(spark, "raw_customers", customers(2, "C")).withColumn(
        "age", lit(1)
    )
    etl.initialize_current_customers(extract_df, folder)
    etl.upsert_customers(updates(spark, 1).withColumn("plan", lit(" x ")), folder, 1)
    with pytest.raises(FileExistsError):
        etl.upsert_customers(updates(spark, 2), folder, 1)
    with pytest.raises(FileExistsError):
        etl.initialize_current_customers(extract_df.limit(1), folder)

    def read_snapshot() -> list:
        snapshot_df = read_processed(spark, etl.resolve_processed_folder(spark, folder))
        return sorted(snapshot_df.select("customerid", "age", "plan").collect())

    assert read_snapshot() == [("C0", 1, None), ("C1", None, "x")]
    etl.upsert_customers(updates(spark, 2), folder, 2)
    assert len(read_snapshot()) == 3


def test_pipeline_rerun_processes_new_upload(spark, tmp_path, database):
    def upload_and_run(path: str) -> tuple:
        write_uploads(
            tmp_path / "inbox", [{"path": path, "content": "churn\nYes\nNo\n"}]
        )
        folders = str(tmp_path / "inbox"), str(tmp_path / "lake")
        summary_df = flow.run_pipeline(
            spark, *folders, database, replace(EVALUATION, rounds=1)
        )
        return summary_df.first()[:2], summary_df.first().train_rows

    assert upload_and_run("a.csv") == ((1, 2), 1)
    assert upload_and_run("b.csv") == ((2, 4), 3)


def test_inferred_schema_pipeline_resumes_and_propagates_new_columns(
    spark, tmp_path, database
):
    lake_dir = tmp_path / "lake"
    config = replace(EVALUATION, rounds=1)

    def run() -> list[tuple]:
        summary_df = run_inferred_schema_pipeline(
            spark, str(tmp_path / "inbox"), str(lake_dir), database, config, config
        )
        return [row[1:6] for row in sorted(summary_df.collect())[5:]]

    write_uploads(
        tmp_path / "inbox",
        [{"path": "a.csv", "content": "churn,split\nYes,1\nNo,\nbad\n"}],
    )
    with stopped_before_publishing("lake/metrics"):
        run()
    stage_mtimes = {
        name: get_file_mtimes(lake_dir / name)
        for name in ("crawl", "processed", "training", "monitored", "model")
    }
    assert run() == [("split", 1, 1.0, 1, 1), ("tenure_group_5+yr", 2, 1.0, 1, 1)]
    assert stage_mtimes == {
        name: get_file_mtimes(lake_dir / name) for name in stage_mtimes
    }

    new_content = "note,churn,split,customerid\n x ,Yes,1e999,\ny,No,4,\nz,,9,\n"
    write_uploads(tmp_path / "inbox", [{"path": "b.csv", "content": new_content}])
    features = [
        ("split", 3, 2.5),
        ("note_x", 4, 0.25),
        ("note_y", 4, 0.25),
        ("note_z", 4, 0.0),
    ]
    assert run() == [
        (*feature, 3, 1) for feature in [*features, ("tenure_group_5+yr", 4, 1.0)]
    ]
    for table in ("raw_customers", "processed_customers"):
        assert (
            spark.table(f"{database}.{table}").filter("note IS NOT NULL").count() == 3
        )
    assert all(
        "note" in load_model(spark, f"{lake_dir}/{name}").features.sources
        for name in ("model", "monitored/model")
    )
    assert read_published(spark, f"{lake_dir}/crawl/quarantine").first()[1:3] == (
        4,
        "field_count",
    )


def test_alternating_batch_and_streaming_ingest_records_each_file_once(
    spark, tmp_path, database
):
    inbox = tmp_path / "in box"
    raw_dir = str(tmp_path / "raw")
    write_uploads(
        inbox,
        [
            {"path": "a.csv", "content": "churn\nYes\n"},
            {"path": "empty file.csv", "content": ""},
        ],
    )
    ingest.ingest_uploads(spark, str(inbox), raw_dir, database, "raw")
    (inbox / "b.csv.gz").write_bytes(gzip.compress(b"churn\r\nNo\r\nYes\r\n"))
    (inbox / "c.xlsx").write_bytes(b"PK")
    start_ingest(read_uploads(spark, str(inbox)), raw_dir).awaitTermination()
    write_uploads(inbox, [{"path": "d.csv", "content": "churn\nNo\n"}])
    ingest.ingest_uploads(spark, str(inbox), raw_dir, database, "raw")
    start_ingest(read_uploads(spark, str(inbox)), raw_dir).awaitTermination()

    layer = RawLayer(spark, raw_dir)
    assert layer.loads() == [1, 2, 3]
    assert sorted(
        (row.path.rpartition("/")[2], *row[1:]) for row in layer.ledger().collect()
    ) == [
        ("a.csv", 1, 0, 1),
        ("b.csv.gz", 2, 0, 1),
        ("c.xlsx", 0, 1, 0),
        ("d.csv", 1, 0, 0),
        ("empty%20file.csv", 0, 0, 0),
    ]
    assert [row.reason for row in layer.quarantine().collect()] == ["not_csv"]


@pytest.mark.parametrize("whole_bytes", [0, 1_000])
def test_last_line_parsing_is_independent_of_file_size(spark, tmp_path, whole_bytes):
    write_uploads(
        tmp_path, [{"path": "a.csv", "content": "customerid\r\nC1\r\r\nC2\r"}]
    )
    records_df = Uploads.from_folder(
        spark, str(tmp_path), whole_bytes=whole_bytes
    ).records()
    assert sorted(row.customerid for row in records_df.collect()) == ["C1\r", "C2"]


def test_recrawl_propagates_new_files_and_schema_changes_to_processed_layer(
    spark, tmp_path, database
):
    def upload_and_run(path: str, content: str):
        write_uploads(tmp_path / "inbox", [{"path": path, "content": content}])
        ingest.crawl_uploads(
            spark, str(tmp_path / "inbox"), str(tmp_path / "crawl"), database, "uploads"
        )
        etl.run_etl(spark, "nightly", database, "uploads", str(tmp_path / "processed"))
        return read_processed(spark, str(tmp_path / "processed"))

    first_df = upload_and_run("a.csv", "customerid,age,supportcalls\n007,3,1\n7,4,2\n")
    assert sorted(first_df.select("customerid", "age", "supportcalls").collect()) == [
        ("007", 3, 1),
        ("7", 4, 2),
    ]
    second_df = upload_and_run(
        "b.csv", "customerid,age,path,supportcalls\n8,1.5, x ,2.5\nbad\n"
    )
    assert dict(second_df.dtypes)["age"] == "double"
    assert sorted(
        second_df.select("customerid", "age", "path_field", "supportcalls").collect()
    ) == [("007", 3.0, None, 1), ("7", 4.0, None, 2), ("8", 1.5, "x", None)]
    assert (
        read_published(spark, str(tmp_path / "crawl/quarantine")).first().line == "bad"
    )


def test_csv_extract_preserves_leading_zeros_and_quoted_newlines(
    spark, tmp_path, database
):
    header = "customerid,gender,partner,dependents,tenure,contract,paymentmethod,totalcharges,churn\n"
    lines = '007,,,,1,,"two\nlines",9.5,Yes\n7,,,,2,,,1,No\n'
    write_uploads(tmp_path, [{"path": "in/a.csv", "content": header + lines}])
    ingest.register_extract(spark, str(tmp_path / "in"), database, "raw")
    etl.run_etl(spark, "nightly", database, "raw", str(tmp_path / "out"))
    cleaned_df = read_processed(spark, str(tmp_path / "out")).select(
        "customerid", "paymentmethod", "churn"
    )
    assert sorted(cleaned_df.collect()) == [
        ("007", "two\nlines", "Yes"),
        ("7", None, "No"),
    ]
