"""Jobs must give the same result when an executor is lost with its shuffle output and cached rows."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace

import pytest

from keepline.models import classifier, selection
from keepline.queries import tables
from tests.support import assert_same_rows, data_folder, rows
from tests.test_queries_against_sql import assert_matches_duckdb


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle output and cached RDD blocks from a local session's only executor."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@contextmanager
def losing_executors(spark) -> Iterator[None]:
    """Simulate repeated executor loss within the context, with exponential backoff so slow stages can finish."""
    stop_event = threading.Event()

    def inject_failures() -> None:
        delay_seconds = 0.3
        while not stop_event.wait(delay_seconds):
            simulate_executor_loss(spark)
            delay_seconds *= 1.25

    with ThreadPoolExecutor() as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize(
    "name",
    [
        "ingest_raw_files",
        "upsert_processed_customers",
        "metrics_by_segment",
        "scores_with_state_at_scoring",
        "stream_weekly_churn",
        "stream_current_churn",
    ],
)
def test_queries_match_duckdb_under_executor_loss(spark, tiny_slices, odd_dir, name):
    with losing_executors(spark):
        assert_matches_duckdb(spark, name, odd_dir)


def test_training_is_deterministic_under_executor_loss(spark):
    def fit_and_score() -> list[dict]:
        customers = tables.customers(spark, data_folder("sf0.001"))
        model, labelled_df = selection.fit_holdout(
            customers, replace(classifier.EVALUATION, rounds=12)
        )
        return rows(model.score(labelled_df).select("customerid", "split", "score"))

    expected = fit_and_score()
    with losing_executors(spark):
        assert_same_rows(fit_and_score(), expected)
