"""Restartable end-to-end pipeline from uploaded files to holdout metrics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from keepline.models.classifier import (
    EVALUATION,
    BoostingConfig,
    load_model,
    train_classifier,
    write_model,
)
from keepline.operators.cleaning import clean_table
from keepline.operators.splitting import TEST, TRAIN
from keepline.plans.export import (
    export_training_sets,
    read_exported_features,
    read_exported_channel,
)
from keepline.plans.findings import PROCESSED_TABLE, report_churn_findings
from keepline.plans.ingest import ingest_uploads
from keepline.plans.training import write_metrics
from keepline.schema import CUSTOMER_COLUMNS, NON_FEATURE_COLUMNS
from keepline.session import checkpoint, create_local_dataframe
from keepline.sources import files
from keepline.sources.lake import register_table, read_table, write_counted
from keepline.sources.raw_layer import RawLayer
from keepline.sources.uploads import fingerprint_uploads

RAW_TABLE = "raw_customers"

# Uploads may have duplicate or missing customer ids, so rows are keyed by source file and line number.
_ROW_KEY = ("path", "line_no")

_SUMMARY = {
    "files": "bigint",
    "processed_rows": "bigint",
    "quarantined_rows": "bigint",
    "labelled_rows": "bigint",
    "churn_rate": "double",
    "train_rows": "bigint",
    "test_rows": "bigint",
    "tn": "bigint",
    "fp": "bigint",
    "fn": "bigint",
    "tp": "bigint",
    "test_auc": "double",
}


class RowCountError(RuntimeError):
    """Raised when a stage unexpectedly gains or loses rows."""


def validate_row_count(stage: str, found: int, expected: int) -> None:
    """Raise :class:`RowCountError` if a stage's row count differs from the expected count."""
    if found != expected:
        raise RowCountError(
            f"{stage}: {found} rows where the stage before gave {expected}"
        )


def _sum_columns(df: DataFrame, *column_names: str) -> tuple[int, ...]:
    return tuple(
        df.agg(*[coalesce(F.sum(name), lit(0)) for name in column_names]).first()
    )


@dataclass(frozen=True)
class Pipeline:
    """Run the stages downstream of cleaning and collect their metadata and metrics in ``facts``.

    Each stage publishes one dataset under ``lake_root`` once it has finished and its row count matches the upstream
    stage. A stage is skipped if its upstream stage has not published a newer version.
    """

    spark: SparkSession
    raw_folder: str
    lake_root: str
    database: str
    facts: files.Record = field(default_factory=dict)

    @property
    def processed(self) -> str:
        """The path of the processed layer."""
        return f"{self.lake_root}/processed"

    @property
    def training(self) -> str:
        """The path of the training files."""
        return f"{self.lake_root}/training"

    def stage(
        self,
        name: str,
        source: str | None,
        write_output: files.WriteCallback,
        **made_from: object,
    ) -> None:
        """Run a stage unless it is up to date with its input: the ``source`` stage, or the uploads if None."""
        if source is None:
            input_version = fingerprint_uploads(self.spark, self.raw_folder)
        else:
            input_version = files.read_record(self.spark, f"{self.lake_root}/{source}")[
                "data"
            ][-1]
        made_from = {"uploads": self.raw_folder, **made_from}
        self.facts.update(
            files.publish(
                self.spark,
                f"{self.lake_root}/{name}",
                write_output,
                made_from,
                input_version,
            )
        )

    def report(self) -> None:
        """Register the processed layer and publish the standard findings."""

        def write_findings(staging_dir: str) -> files.Record:
            report_churn_findings(
                self.spark, self.processed, self.database
            ).write.parquet(staging_dir)
            by_contract_df = self.spark.read.parquet(staging_dir).filter(
                col("dimension") == "contract"
            )
            total_rows, labelled_rows, churned_rows = _sum_columns(
                by_contract_df, "customers", "labelled", "churned"
            )
            validate_row_count("findings", total_rows, self.facts["processed_rows"])
            return {
                "labelled_rows": labelled_rows,
                "churn_rate": churned_rows / labelled_rows if labelled_rows else None,
            }

        # A restart may run against a fresh catalog, so tables are registered outside the stages too.
        register_table(self.spark, self.database, PROCESSED_TABLE, self.processed)
        self.stage("findings", "processed", write_findings)

    def export(self, exclude: Sequence[str] = NON_FEATURE_COLUMNS) -> None:
        """Publish the training files."""
        self.facts.update(
            export_training_sets(
                self.spark, self.processed, self.training, _ROW_KEY, exclude
            )
        )
        validate_row_count(
            "export",
            self.facts["train_rows"] + self.facts["test_rows"],
            self.facts["labelled_rows"],
        )

    def fit_and_evaluate(self, settings: BoostingConfig) -> None:
        """Publish a model fitted on the train split, then publish its metrics on the test split."""
        spark = self.spark

        def train(staging_dir: str) -> None:
            features = read_exported_features(spark, self.training)
            model = train_classifier(
                read_exported_channel(spark, self.training, TRAIN), features, settings
            )
            if settings.max_fit_rows is None:
                validate_row_count("training", model.rows, self.facts["train_rows"])
            write_model(spark, model, staging_dir)

        def evaluate(staging_dir: str) -> files.Record:
            model = load_model(spark, f"{self.lake_root}/model")
            scored_df = model.score_encoded(
                read_exported_channel(spark, self.training, TEST)
            )
            metrics = write_metrics(
                checkpoint(scored_df.select("label", "score")), staging_dir
            )
            validate_row_count(
                "evaluation",
                sum(metrics[key] for key in ("tn", "fp", "fn", "tp")),
                self.facts["test_rows"],
            )
            return metrics

        self.stage("model", "training", train, settings=asdict(settings))
        self.stage("metrics", "model", evaluate)


def run_pipeline(
    spark: SparkSession,
    raw_folder: str,
    lake_root: str,
    database: str,
    settings: BoostingConfig = EVALUATION,
) -> DataFrame:
    """Ingest, clean, report, export, train and evaluate; return a one-row summary.

    A restart resumes from the first incomplete stage. New uploads are ingested incrementally, and every
    downstream stage is then rebuilt. Only the fourteen customer columns reach the model;
    use :mod:`keepline.plans.open_flow` to include extra columns.
    """
    pipeline = Pipeline(spark, raw_folder, lake_root, database)
    raw_layer_path = f"{lake_root}/raw"

    def ingest(_: str) -> files.Record:
        ledger_df = ingest_uploads(
            spark, raw_folder, raw_layer_path, database, RAW_TABLE
        ).ledger()
        accepted_rows, quarantined_rows = _sum_columns(
            ledger_df, "accepted", "quarantined"
        )
        return {
            "files": ledger_df.count(),
            "accepted_rows": accepted_rows,
            "quarantined_rows": quarantined_rows,
        }

    def clean(staging_dir: str) -> files.Record:
        raw_df = read_table(spark, database, RAW_TABLE).select(
            *CUSTOMER_COLUMNS, *_ROW_KEY
        )
        row_count = write_counted(clean_table(raw_df), staging_dir)
        validate_row_count("cleaning", row_count, pipeline.facts["accepted_rows"])
        return {"processed_rows": row_count}

    pipeline.stage("ingested", None, ingest)
    RawLayer(spark, raw_layer_path).register(database, RAW_TABLE)
    pipeline.stage("processed", "ingested", clean)
    pipeline.report()
    pipeline.export()
    pipeline.fit_and_evaluate(settings)
    schema = ", ".join(f"{name} {data_type}" for name, data_type in _SUMMARY.items())
    return create_local_dataframe(
        spark, [[pipeline.facts[name] for name in _SUMMARY]], schema
    )
