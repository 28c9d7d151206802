"""Command-line interface with one subcommand per job. Each job's parameters become its options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from keepline.models.classifier import EVALUATION, FROM_CHANNELS
from keepline.models.offers import standard_offers
from keepline.models.registry import ModelRegistry
from keepline.operators import timeline
from keepline.operators.features import FeatureList
from keepline.plans import (
    etl,
    export,
    findings,
    flow,
    ingest,
    open_flow,
    refresh,
    scoring,
    training,
)
from keepline.plans.customer_history import CustomerHistory
from keepline.plans.release import publish_release
from keepline.queries import (
    lake,
    modelling,
    reports,
    scores,
    steps,
    streams,
    training_data,
)
from keepline.schema import KEY, PROCESSED_COLUMNS, TREE_NODE_SCHEMA
from keepline.session import build_session
from keepline.sources import files
from keepline.sources.lake import (
    normalize_column_names,
    publish_table,
    read_processed,
    read_published,
)
from keepline.streaming import ingest as upload_stream
from keepline.streaming import scores as score_streams
from keepline.streaming import updates as update_streams

COMMANDS: dict[str, Callable] = {}

_MAX_DISPLAY_ROWS = 100


def command(job: Callable) -> Callable:
    """Register a function as a subcommand. Every parameter after ``spark`` becomes an option."""
    COMMANDS[job.__name__.replace("_", "-")] = job
    return job


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in queries, keyed by name."""
    return {
        name: query_fn
        for module in (lake, reports, scores, training_data, modelling, streams, steps)
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }


def _read_updates(spark: SparkSession, path: str) -> DataFrame:
    return normalize_column_names(spark.read.parquet(path, mergeSchema=True))


@command
def load_uploads(
    spark: SparkSession, uploads: str, raw: str, database: str, table: str
):
    """Load new CSV uploads into the raw layer and register it in the catalog."""
    return {
        "loads": len(
            ingest.ingest_uploads(spark, uploads, raw, database, table).loads()
        )
    }


@command
def crawl(spark: SparkSession, uploads: str, output: str, database: str, table: str):
    """Infer a single schema across all uploads and publish their rows as a catalog table with that schema."""
    return ingest.crawl_uploads(spark, uploads, output, database, table)


@command
def clean(
    spark: SparkSession,
    job_name: str,
    database: str,
    table: str,
    output: str,
    source: str = "",
    format: str = "csv",
):
    """Clean a raw catalog table into the processed Parquet layer.

    If a source is given, its files are first registered as the raw table.
    """
    if source:
        ingest.register_extract(spark, source, database, table, format)
    return etl.run_etl(spark, job_name, database, table, output)


@command
def refresh_sets(
    spark: SparkSession, database: str, table: str, processed: str, output: str
):
    """Rebuild the processed layer and the training files if the raw table has changed."""
    return refresh.refresh_layers(spark, database, table, processed, output)


@command
def release(spark: SparkSession, processed: str, destination: str, row_key: str = KEY):
    """Publish the processed layer and its training files to a storage URI as a single versioned release."""
    customers = read_processed(spark, etl.resolve_processed_folder(spark, processed))
    return publish_release(customers, destination, row_key.split(","))


@command
def locate(spark: SparkSession, name: str):
    """Print the current physical path of a published name or its subpath, for tools that read directories directly."""
    return files.resolve_path(spark, name)


@command
def append(spark: SparkSession, updates: str, output: str, run_no: int):
    """Clean and append updates that previous runs have not loaded."""
    return etl.append_updates(_read_updates(spark, updates), output, run_no)


@command
def upsert(
    spark: SparkSession, processed: str, updates: str, output: str, batch_no: int
):
    """Upsert a batch of updates into the current customers table.

    Batch numbers start at 1. The table is initialized from the processed extract.
    """
    etl.initialize_current_customers(read_processed(spark, processed), output)
    etl.upsert_customers(_read_updates(spark, updates), output, batch_no)


@command
def track_history(spark: SparkSession, processed: str, updates: str, output: str):
    """Merge new updates into the versioned customer history, which is initialized from the processed extract."""
    history = CustomerHistory(spark, output)
    history.start(read_processed(spark, processed))
    return history.merge(_read_updates(spark, updates))


@command
def as_of(spark: SparkSession, history: str, moment: str, output: str):
    """Publish a customer snapshot at an ISO timestamp, such as 2025-06-01T00:00+00:00, as a processed layer."""
    snapshot_df = timeline.as_of(
        CustomerHistory(spark, history).versions(), datetime.fromisoformat(moment)
    )
    return publish_table(
        snapshot_df.select(*PROCESSED_COLUMNS), output, {"history": history}
    )


@command
def report(spark: SparkSession, processed: str, database: str):
    """Report churn by contract, tenure band and monthly charge."""
    return findings.report_churn_findings(
        spark, etl.resolve_processed_folder(spark, processed), database
    )


@command
def sql(
    spark: SparkSession,
    processed: str,
    database: str,
    text: str,
    output: str,
    parameters: str = "{}",
):
    """Run SQL against IDENTIFIER(:customers), with parameters passed as a JSON object, and save the result."""
    processed = etl.resolve_processed_folder(spark, processed)
    return findings.run_adhoc_sql(
        spark, processed, database, text, output, json.loads(parameters)
    )


@command
def export_sets(spark: SparkSession, processed: str, output: str, row_key: str = KEY):
    """Write train and test files from the processed layer. For uploads, which may lack ids, the key is path,line_no."""
    return export.export_training_sets(
        spark,
        etl.resolve_processed_folder(spark, processed),
        output,
        row_key.split(","),
    )


@command
def train(
    spark: SparkSession,
    train: str,
    validation: str,
    output: str,
    features: str = "",
    rounds: int = FROM_CHANNELS.rounds,
):
    """Fit the classifier on training files. Give an export's features.json unless they have the hand-over layout."""
    feature_list = (
        FeatureList.load(spark, features)
        if features
        else training.HANDOVER_FEATURE_LIST
    )
    settings = replace(FROM_CHANNELS, rounds=rounds)
    return training.train_from_channels(
        spark, train, validation, output, feature_list, settings
    ).orderBy("round_no")


@command
def evaluate(
    spark: SparkSession,
    processed: str,
    output: str,
    rounds: int = EVALUATION.rounds,
    max_fit_rows: int = 0,
):
    """Fit the classifier on 80% of the customers and evaluate it on the rest."""
    settings = replace(EVALUATION, rounds=rounds, max_fit_rows=max_fit_rows or None)
    return training.train_and_evaluate(
        spark, etl.resolve_processed_folder(spark, processed), output, settings
    )


@command
def fit(
    spark: SparkSession,
    processed: str,
    output: str,
    rounds: int = EVALUATION.rounds,
    max_fit_rows: int = 0,
):
    """Fit the classifier on all labelled customers and save it."""
    settings = replace(EVALUATION, rounds=rounds, max_fit_rows=max_fit_rows or None)
    training.train_production_model(
        spark, etl.resolve_processed_folder(spark, processed), output, settings
    )


@command
def score_updates(spark: SparkSession, updates: str, model: str, output: str):
    """Score the latest record for each updated customer with a saved classifier."""
    return scoring.score_latest_records(_read_updates(spark, updates), model, output)


@command
def deploy(spark: SparkSession, nodes: str, registry: str):
    """Register a model from a table of tree nodes and make it the active model."""
    model_registry = ModelRegistry(spark, registry)
    model_registry.put_in_service(
        model_registry.add(read_published(spark, nodes, TREE_NODE_SCHEMA))
    )
    return {"in_service": model_registry.in_service()}


@command
def score(spark: SparkSession, processed: str, registry: str, output: str):
    """Score the processed layer with the active model."""
    customers = read_processed(spark, etl.resolve_processed_folder(spark, processed))
    return scoring.score_customers(
        customers, ModelRegistry(spark, registry).load(), output
    )


@command
def offers(
    spark: SparkSession,
    processed: str,
    registry: str,
    output: str,
    bill_factor: float = 0.9,
):
    """Select the highest-value retention offer for each customer who has not churned, using the active model."""
    customers = read_processed(spark, etl.resolve_processed_folder(spark, processed))
    return scoring.choose_offers(
        customers,
        ModelRegistry(spark, registry).load(),
        standard_offers(bill_factor),
        output,
    )


@command
def retrain(
    spark: SparkSession, current: str, registry: str, rounds: int = EVALUATION.rounds
):
    """Retrain on the output of upsert, and promote the new model if it outperforms the active one."""
    customers = etl.get_current_customers_table(spark, current).read()
    return training.retrain_and_promote(
        customers, ModelRegistry(spark, registry), replace(EVALUATION, rounds=rounds)
    )


@command
def run_flow(
    spark: SparkSession,
    uploads: str,
    lake_root: str,
    database: str,
    rounds: int = EVALUATION.rounds,
):
    """Run the restartable end-to-end pipeline, from uploads to holdout metrics."""
    return flow.run_pipeline(
        spark, uploads, lake_root, database, replace(EVALUATION, rounds=rounds)
    )


@command
def run_open_flow(
    spark: SparkSession,
    uploads: str,
    lake_root: str,
    database: str,
    rounds: int = EVALUATION.rounds,
):
    """Run the restartable inferred-schema pipeline, from uploads to both models, using all uploaded columns."""
    channel_settings, eval_settings = (
        replace(settings, rounds=rounds) for settings in (FROM_CHANNELS, EVALUATION)
    )
    return open_flow.run_inferred_schema_pipeline(
        spark, uploads, lake_root, database, channel_settings, eval_settings
    ).orderBy("feature_no")


@command
def stream(
    spark: SparkSession,
    name: str,
    source: str,
    output: str,
    every: str = "",
    registry: str = "",
):
    """Run a stream (ingest, clean, score, current-churn, weekly-churn, watch-list or monitor) until all available
    data is processed, or indefinitely with a trigger interval such as '1 minute'. Scoring requires a registry.
    """

    def start_scoring(updates_df: DataFrame, output_dir: str, interval: str | None):
        return update_streams.start_scoring(
            updates_df, ModelRegistry(spark, registry).load(), output_dir, interval
        )

    read_stream, start_query = _resolve_choice(
        name,
        {
            "ingest": (upload_stream.read_uploads, upload_stream.start_ingest),
            "clean": (update_streams.read_updates, update_streams.start_cleaning),
            "score": (update_streams.read_updates, start_scoring),
            "current-churn": (
                update_streams.read_updates,
                update_streams.start_current_churn,
            ),
            "weekly-churn": (
                update_streams.read_updates,
                update_streams.start_weekly_churn,
            ),
            "watch-list": (score_streams.read_scores, score_streams.start_watch_list),
            "monitor": (score_streams.read_scores, score_streams.start_model_monitor),
        },
    )
    start_query(read_stream(spark, source), output, every or None).awaitTermination()


@command
def query(spark: SparkSession, name: str, data_dir: str, output: str = ""):
    """Run a built-in query against a directory of tables, and save the result if an output directory is given."""
    result = _resolve_choice(name, get_named_queries())(spark, data_dir)
    return (
        publish_table(result, output, {"query": name, "data": data_dir})
        if output
        else result
    )


def _resolve_choice(name: str, choices: dict):
    if name not in choices:
        raise SystemExit(
            f"unknown name {name!r}; choose from {', '.join(sorted(choices))}"
        )
    return choices[name]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="keepline", description="Customer-churn data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.replace("%", "%%"), description=job.__doc__
        )
        for param in list(inspect.signature(job, eval_str=True).parameters.values())[
            1:
        ]:
            flag = "--" + param.name.replace("_", "-")
            required = param.default is param.empty
            subparser.add_argument(
                flag, type=param.annotation, required=required, default=param.default
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print its result: the first rows for a DataFrame, otherwise JSON."""
    args = vars(_build_parser().parse_args(argv))
    name = args.pop("command")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("keepline").setLevel(logging.INFO)
    result = COMMANDS[name](
        build_session(args.get("job_name", f"keepline {name}")), **args
    )
    if isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    elif result is not None:
        print(json.dumps(result, indent=1))
