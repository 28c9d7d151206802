"""End-to-end CLI tests that pass each job's output to the next job."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from keepline import cli
from keepline.models.registry import ModelRegistry
from keepline.plans.etl import get_current_customers_table
from keepline.queries.tables import location
from keepline.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from keepline.sources.lake import read_published


@pytest.fixture
def run(spark, capsys):
    def run_job(job: str, **options) -> str:
        flags = [
            arg
            for name, value in options.items()
            for arg in ("--" + name.replace("_", "-"), str(value))
        ]
        cli.main([job, *flags])
        return capsys.readouterr().out

    return run_job


def feature_sources(run, sets_dir) -> tuple[tuple, tuple]:
    feature_list = json.loads(
        Path(json.loads(run("locate", name=sets_dir / "features.json"))).read_text()
    )
    return tuple(feature_list["numbers"]), tuple(feature_list["categories"])


def test_pipeline_from_uploads_to_scores(spark, run, odd_dir, tmp_path, database):
    processed = tmp_path / "processed"
    sets_dir = tmp_path / "sets"
    table_options = {"database": database, "table": "raw"}
    run(
        "load-uploads",
        uploads=location(odd_dir, "landing_files"),
        raw=tmp_path / "raw",
        **table_options,
    )
    assert (
        json.loads(run("clean", job_name="nightly", output=processed, **table_options))[
            "rows"
        ]
        > 0
    )
    assert "tenure_group" in run("report", processed=processed, database=database)
    run("export-sets", processed=processed, output=sets_dir, row_key="path,line_no")
    assert feature_sources(run, sets_dir) == (NUMERIC_COLUMNS, CATEGORICAL_COLUMNS)

    channels = {
        "train": sets_dir / "train",
        "validation": sets_dir / "test",
        "features": sets_dir / "features.json",
    }
    run("train", output=tmp_path / "fit", rounds=2, **channels)
    updates = location(odd_dir, "customer_updates")
    run(
        "score-updates",
        updates=updates,
        model=tmp_path / "fit/model",
        output=tmp_path / "scores",
    )
    assert {
        0 <= row.score <= 1
        for row in read_published(spark, f"{tmp_path}/scores").collect()
    } == {True}


def test_pipeline_from_extract_to_retrained_model(
    spark, run, odd, odd_dir, tmp_path, database
):
    processed = tmp_path / "processed"
    current = tmp_path / "current"
    registry = tmp_path / "models"
    extract_options = {
        "source": location(odd_dir, "raw_customers"),
        "format": "parquet",
        "database": database,
        "table": "raw",
    }
    summary = json.loads(
        run("clean", job_name="nightly", output=processed, **extract_options)
    )
    assert summary["rows"] == len(odd["raw_customers"])
    run("deploy", nodes=location(odd_dir, "model_nodes"), registry=registry)
    run("score", processed=processed, registry=registry, output=tmp_path / "scores")
    assert read_published(spark, f"{tmp_path}/scores").count() == len(
        odd["raw_customers"]
    )

    run(
        "upsert",
        processed=processed,
        updates=location(odd_dir, "customer_updates"),
        output=current,
        batch_no=1,
    )
    run("score", processed=current, registry=registry, output=tmp_path / "scores")
    customer_count = get_current_customers_table(spark, str(current)).read().count()
    assert read_published(spark, f"{tmp_path}/scores").count() == customer_count
    assert (
        json.loads(run("release", processed=current, destination=tmp_path / "release"))[
            "rows"
        ]
        == customer_count
    )
    run(
        "offers",
        processed=tmp_path / "release/processed",
        registry=registry,
        output=tmp_path / "o",
    )
    assert (
        4 * read_published(spark, f"{tmp_path}/o/best").count()
        == read_published(spark, f"{tmp_path}/o/all").count()
    )
    assert "tenure_group" in run("report", processed=current, database=database)
    assert (
        json.loads(
            run("evaluate", processed=current, output=tmp_path / "metrics", rounds=1)
        )["tn"]
        > 0
    )
    decision = json.loads(run("retrain", current=current, registry=registry, rounds=2))
    assert ModelRegistry(spark, str(registry)).in_service() == (
        2 if decision["promoted"] else 1
    )


def test_metadata_columns_are_excluded_from_features(run, odd_dir, tmp_path):
    updates = location(odd_dir, "customer_updates")
    run("append", updates=updates, output=tmp_path / "appended", run_no=1)
    run("stream", name="clean", source=updates, output=tmp_path / "streamed")
    for index, processed in enumerate(
        [tmp_path / "appended", tmp_path / "streamed/processed"]
    ):
        run(
            "export-sets",
            processed=processed,
            output=tmp_path / f"sets-{index}",
            row_key="update_id",
        )
        assert feature_sources(run, tmp_path / f"sets-{index}") == (
            NUMERIC_COLUMNS,
            CATEGORICAL_COLUMNS,
        )


def test_unknown_query_error_lists_available_queries(run, odd_dir):
    with pytest.raises(SystemExit, match="roc_auc"):
        run("query", name="nonsense", data_dir=odd_dir)
