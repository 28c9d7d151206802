"""Tests for batch job outputs, idempotency and recovery after interruption."""

from __future__ import annotations

import json
import math
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pytest

from keepline.models.classifier import EVALUATION
from keepline.operators.history import merge_updates
from keepline.plans import etl, export, flow
from keepline.plans.training import validate_channels
from keepline.queries import lake_sql, streams_sql, tables
from keepline.schema import PROCESSED_COLUMNS
from keepline.sources import files
from keepline.sources.lake import (
    read_processed,
    read_published,
    register_table,
    read_table,
)
from tests.support import (
    assert_same_rows,
    day,
    query_duckdb,
    get_file_mtimes,
    create_df,
    rows,
    stopped_before_publishing,
    write_uploads,
)

SHORT_CONFIG = replace(EVALUATION, rounds=3)


def test_etl_writes_each_row_exactly_once_after_restart(
    spark, odd_dir, tmp_path, database
):
    output = tmp_path / "processed"
    register_table(spark, database, "raw", tables.location(odd_dir, "raw_customers"))
    with stopped_before_publishing("processed"):
        etl.run_etl(spark, "nightly", database, "raw", str(output))
    with pytest.raises(FileNotFoundError, match="nothing has been published"):
        read_processed(spark, str(output))

    summary = etl.run_etl(spark, "nightly", database, "raw", str(output))
    mtimes_before = get_file_mtimes(output)
    etl.run_etl(spark, "nightly", database, "raw", str(output))
    expected = query_duckdb(lake_sql.ETL_RAW_TO_PROCESSED, odd_dir)
    assert_same_rows(rows(read_processed(spark, str(output))), expected)
    assert (summary["rows"], len(summary["preview"]), summary["schema"]["tenure"]) == (
        len(expected),
        10,
        "int",
    )
    assert get_file_mtimes(output) == mtimes_before


def test_incremental_runs_append_only_new_updates(spark, tmp_path):
    def create_update(update_id: int, landed_day: float) -> dict:
        return {
            "update_id": update_id,
            "changed_at": day(-update_id),
            "landed_at": day(landed_day),
        }

    def run_append(run_no: int, *updates: dict) -> int:
        updates_df = create_df(spark, "customer_updates", list(updates))
        return etl.append_updates(updates_df, str(tmp_path), run_no)["rows"]

    first_batch = [create_update(1, 0), create_update(2, 10), create_update(2, 10)]
    assert run_append(1, *first_batch) == 2
    mtimes_before = get_file_mtimes(tmp_path)
    assert run_append(2, *first_batch) == 0
    with stopped_before_publishing(tmp_path.name):
        run_append(3, *first_batch, create_update(3, 10), create_update(4, 11))
    assert etl.read_appended_updates(spark, str(tmp_path)).count() == 2
    for _ in range(2):
        assert (
            run_append(3, *first_batch, create_update(3, 10), create_update(4, 11)) == 2
        )
    assert run_append(4, *first_batch, create_update(5, -50)) == 1
    assert sorted(
        etl.read_appended_updates(spark, str(tmp_path))
        .select("update_id", "run_no")
        .collect()
    ) == [(1, 1), (2, 1), (3, 3), (4, 3), (5, 4)]
    assert mtimes_before and mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_concurrent_appends_load_each_update_once_into_processed_layer(
    spark, tmp_path, database
):
    output_dir = str(tmp_path / "appended")
    write_counted = etl.write_counted

    def run_append(run_no: int, *update_ids: int) -> None:
        etl.append_updates(
            create_df(
                spark, "customer_updates", [{"update_id": n} for n in update_ids]
            ),
            output_dir,
            run_no,
        )

    def write_after_concurrent_run(df, staging: str) -> int:
        with mock.patch.object(etl, "write_counted", write_counted):
            run_append(2, 1, 2)
        return write_counted(df, staging)

    run_append(1, 1)
    with mock.patch.object(
        etl, "write_counted", write_after_concurrent_run
    ), pytest.raises(FileExistsError, match="another run"):
        run_append(3, 1, 2, 3)
    run_append(3, 1, 2, 3)
    for processed_df in (
        read_processed(spark, output_dir),
        spark.table(register_table(spark, database, "appended", output_dir)),
    ):
        assert sorted(processed_df.select("update_id", "run_no").collect()) == [
            (1, 1),
            (2, 2),
            (3, 3),
        ]


def test_upserts_handle_interruptions_replays_and_arbitrary_batching(
    spark, odd, odd_dir, tmp_path
):
    output_dir = str(tmp_path)
    updates = odd["customer_updates"]
    batches = [
        create_df(spark, "customer_updates", updates[start::3])
        for start in (2, 0, 1, 0)
    ]

    def collect_current_customers() -> list[dict]:
        return rows(
            etl.get_current_customers_table(spark, output_dir)
            .read()
            .select(*PROCESSED_COLUMNS, "update_id")
        )

    etl.initialize_current_customers(tables.raw_customers(spark, odd_dir), output_dir)
    initial_rows = collect_current_customers()
    with stopped_before_publishing("customers/batch-1"):
        etl.upsert_customers(batches[0], output_dir, 1)
    assert_same_rows(collect_current_customers(), initial_rows)

    for batch_no in (1, 2, 2, 3):
        etl.upsert_customers(batches[batch_no - 1], output_dir, batch_no)
    missing_id_count = sum(
        not (update["customerid"] or "").strip() for update in updates
    )
    assert etl.read_quarantined(spark, output_dir).count() == missing_id_count
    etl.upsert_customers(batches[3], output_dir, 4)
    expected = query_duckdb(lake_sql.UPSERT_PROCESSED_CUSTOMERS, odd_dir)
    assert_same_rows(collect_current_customers(), expected)
    single_batch_df = merge_updates(
        tables.customers(spark, odd_dir), tables.updates(spark, odd_dir)
    )
    assert_same_rows(rows(single_batch_df.drop("changed_at")), expected)


def test_exported_files_are_headerless_and_label_first(spark, odd, odd_dir, tmp_path):
    output = tmp_path / "sets"
    summary = export.export_training_sets(
        spark, tables.build_processed_layer(spark, odd_dir), str(output)
    )
    output = Path(files.resolve_path(spark, str(output)))
    columns = json.loads((output / "columns.json").read_text())
    labelled_count = sum(
        (row["churn"] or "").strip(" ") in ("Yes", "No") for row in odd["raw_customers"]
    )
    assert columns[:2] == ["label", "tenure"]
    assert (summary["test_rows"], summary["unlabelled_rows"]) == (
        math.ceil(labelled_count / 5),
        len(odd["raw_customers"]) - labelled_count,
    )
    for channel in ("train", "test"):
        lines = [
            line.split(",")
            for part in (output / channel).glob("*.csv")
            for line in part.read_text().splitlines()
        ]
        assert len(lines) == summary[f"{channel}_rows"]
        assert {len(fields) for fields in lines} == {len(columns)}
        assert {field for fields in lines for field in (fields[0], *fields[6:])} == {
            "0",
            "1",
        }
        assert {fields[columns.index("paperless")] for fields in lines} == {
            "",
            "0",
            "1",
        }
        assert not any("NaN" in fields for fields in lines)


def test_invalid_training_lines_are_quarantined_with_line_id(spark, tmp_path):
    # Synthetic lines; all but the first are deliberately malformed.
    lines = ["1.0,,2e1", None, "1,2", "Yes,1,1", "0,True,1"]
    lines_df = create_df(
        spark,
        "channel_lines",
        [
            {"line_id": n, "channel": "train", "line": line}
            for n, line in enumerate(lines)
        ],
    )
    counts_df = validate_channels(lines_df, str(tmp_path / "bad"), ["a", "b"])
    assert tuple(counts_df.filter("status = 'ok'").first()) == ("train", "ok", 1, 1, 1)
    quarantined = dict(
        read_published(spark, str(tmp_path / "bad"))
        .select("line_id", "status")
        .collect()
    )
    assert quarantined == {
        1: "empty",
        2: "field_count",
        3: "bad_label",
        4: "bad_feature",
    }


def test_pipeline_resumes_after_interruption_at_each_stage(
    spark, odd, odd_dir, tmp_path, database
):
    landing_dir = tmp_path / "inbox"
    lake_root = tmp_path / "lake"
    write_uploads(landing_dir, odd["landing_files"])
    mtimes_before = {}
    for stage in (
        "raw/load-1",
        "ingested",
        "processed",
        "findings",
        "training",
        "model",
        "metrics",
    ):
        with stopped_before_publishing(f"lake/{stage}"):
            flow.run_pipeline(
                spark, str(landing_dir), str(lake_root), database, SHORT_CONFIG
            )
        assert files.read_record(spark, str(lake_root / stage)) is None
        assert mtimes_before.items() <= get_file_mtimes(lake_root).items()
        mtimes_before = get_file_mtimes(lake_root)
    summary = flow.run_pipeline(
        spark, str(landing_dir), str(lake_root), database, SHORT_CONFIG
    ).first()

    ingestion_log = query_duckdb(streams_sql.STREAM_INGEST_FILES, odd_dir)
    labels = [
        (row["churn"] or "").strip(" ")
        for row in query_duckdb(lake_sql.INGEST_RAW_FILES, odd_dir)
    ]
    labelled_count = labels.count("Yes") + labels.count("No")
    assert summary.files == len(odd["landing_files"])
    assert (
        summary.processed_rows
        == len(labels)
        == read_table(spark, database, "processed_customers").count()
    )
    assert summary.quarantined_rows == sum(row["quarantined"] for row in ingestion_log)
    assert (summary.labelled_rows, summary.churn_rate) == (
        labelled_count,
        labels.count("Yes") / labelled_count,
    )
    assert (
        summary.test_rows
        == math.ceil(labelled_count / 5)
        == summary.tn + summary.fp + summary.fn + summary.tp
    )
    assert summary.train_rows == labelled_count - summary.test_rows


def test_pipeline_fails_when_stage_drops_rows(
    spark, odd_dir, tmp_path, database, monkeypatch
):
    original_clean_table = flow.clean_table
    monkeypatch.setattr(
        flow,
        "clean_table",
        lambda raw_df: original_clean_table(raw_df).filter("churn = 'Yes'"),
    )
    with pytest.raises(flow.RowCountError, match="cleaning"):
        flow.run_pipeline(
            spark,
            tables.location(odd_dir, "landing_files"),
            str(tmp_path / "lake"),
            database,
            SHORT_CONFIG,
        )
    assert files.read_record(spark, str(tmp_path / "lake/processed")) is None


def test_pipeline_handles_no_uploads(spark, empty_dir, tmp_path, database):
    summary_df = flow.run_pipeline(
        spark,
        tables.location(empty_dir, "landing_files"),
        str(tmp_path / "lake"),
        database,
        SHORT_CONFIG,
    )
    assert tuple(summary_df.first()) == (0, 0, 0, 0, None, 0, 0, 0, 0, 0, 0, None)
