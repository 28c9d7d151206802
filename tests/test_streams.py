"""Each streaming query must match its batch SQL despite out-of-order input, restarts and replays."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from keepline.queries import streams_sql, tables
from keepline.sources.raw_layer import RawLayer
from keepline.streaming import ingest, scores, updates
from tests.support import (
    SCHEMAS,
    to_arrow_table,
    assert_same_rows,
    day,
    query_duckdb,
    rows,
    stopped_before_publishing,
    write_tables,
    write_uploads,
)

# Stream name -> (source table, start function, output reader).
STREAMS = {
    "stream_ingest_files": (
        "landing_files",
        ingest.start_ingest,
        lambda spark, folder: RawLayer(spark, folder).ledger(),
    ),
    "stream_clean_to_processed": (
        "customer_updates",
        updates.start_cleaning,
        updates.read_cleaned,
    ),
    "stream_score_updates": ("customer_updates", None, updates.read_scored),
    "stream_current_churn": (
        "customer_updates",
        updates.start_current_churn,
        lambda *args: updates.current_churn(*args).read(),
    ),
    "stream_weekly_churn": (
        "customer_updates",
        updates.start_weekly_churn,
        lambda *args: updates.weekly_churn(*args).read(),
    ),
    "stream_high_risk_alerts": (
        "score_log",
        scores.start_watch_list,
        lambda *args: scores.watch_list(*args).read(),
    ),
    "stream_model_monitor": (
        "score_log",
        scores.start_model_monitor,
        lambda *args: scores.weekly_metrics(*args).read(),
    ),
}
READERS = {
    "landing_files": ingest.read_uploads,
    "customer_updates": updates.read_updates,
    "score_log": scores.read_scores,
}


def write_input_batch(inbox: Path, table: str, records: list[dict]) -> None:
    inbox.mkdir(exist_ok=True)
    pq.write_table(
        to_arrow_table(SCHEMAS[table], records),
        inbox / f"part-{len(list(inbox.iterdir()))}.parquet",
    )


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a micro-batch and committing it."""
    commits_dir = output_dir / "progress/commits"
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
    (commits_dir / f"{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_sql_across_restarts_and_replays(
    spark, odd, odd_dir, tmp_path, name
):
    table, start_query, read_output = STREAMS[name]
    inbox = tmp_path / "inbox.parquet"
    output_dir = tmp_path / "out"
    records = odd[table]
    model = tables.load_stored_trees(spark, odd_dir)
    start_query = start_query or (
        lambda stream_df, output_path: updates.start_scoring(
            stream_df, model, output_path
        )
    )

    def run_and_compare(data_dir: str) -> None:
        start_query(
            READERS[table](spark, str(inbox), files_per_batch=1), str(output_dir)
        ).awaitTermination()
        assert_same_rows(
            rows(read_output(spark, str(output_dir)).drop("batch_no")),
            query_duckdb(getattr(streams_sql, name.upper()), data_dir),
        )

    write_input_batch(inbox, table, records[2::3])
    write_input_batch(inbox, table, records[0::3])
    run_and_compare(
        write_tables(
            tmp_path,
            **{table: records[2::3] + records[0::3], "model_nodes": odd["model_nodes"]},
        )
    )
    delete_last_commit(output_dir)
    write_input_batch(inbox, table, records[1::3] + records[0::3])
    run_and_compare(odd_dir)


def test_crash_between_table_writes_does_not_double_count_customers(spark, tmp_path):
    inbox = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")

    def run(
        update_id: int | None = None, changed_day: int = 0, contract: str = ""
    ) -> list[tuple]:
        if update_id:
            record = {
                "update_id": update_id,
                "changed_at": day(changed_day),
                "customerid": "C1",
                "contract": contract,
                "churn": "No",
            }
            write_input_batch(inbox, "customer_updates", [record])
        updates.start_current_churn(
            updates.read_updates(spark, str(inbox)), output_dir
        ).awaitTermination()
        return (
            updates.current_churn(spark, output_dir)
            .read()
            .select("contract", "customers")
            .collect()
        )

    assert run(1, 5, "Monthly") == [("Monthly", 1)]
    with stopped_before_publishing("customers/batch-1"):
        run(2, 6, "Annual")
    assert run() == [("Annual", 1)]
    assert run(3, 1, "Older") == [("Annual", 1)]


def test_late_updates_are_stored_in_full_without_duplicates(
    spark, odd, odd_dir, tmp_path
):
    stream_df = updates.read_updates(
        spark, tables.location(odd_dir, "customer_updates")
    )
    updates.start_weekly_churn(stream_df, str(tmp_path)).awaitTermination()
    late_by_id = {
        u["update_id"]: u
        for u in odd["customer_updates"]
        if (u["landed_at"] - u["changed_at"]).total_seconds() > 168 * 3600
    }
    assert_same_rows(
        rows(updates.read_late_updates(spark, str(tmp_path)).drop("batch_no")),
        list(late_by_id.values()),
    )


def test_csv_files_are_ingested_incrementally(spark, tmp_path):
    inbox = tmp_path / "inbox"
    raw_dir = str(tmp_path / "raw")
    # Synthetic uploads; the second has a deliberately malformed line.
    for path, content in {
        "a/1.csv": "churn\nYes\nNo\n",
        "b/2.csv": "churn,customerid\n Yes,C1\nbad\n",
    }.items():
        write_uploads(inbox, [{"path": path, "content": content}])
        ingest.start_ingest(
            ingest.read_uploads(spark, str(inbox)), raw_dir
        ).awaitTermination()
    layer = RawLayer(spark, raw_dir)
    assert sorted(tuple(row)[1:] for row in layer.ledger().collect()) == [
        (1, 1, 1),
        (2, 0, 1),
    ]
    assert (layer.records().count(), layer.quarantine().first().reason) == (
        3,
        "field_count",
    )
