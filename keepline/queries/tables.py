"""Readers for the input tables in a data directory, and scratch storage for query output."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from keepline.models.stored_trees import StoredTrees
from keepline.operators.cleaning import clean_customers
from keepline.plans.etl import run_etl
from keepline.plans.ingest import crawl_uploads
from keepline.schema import SCORE_LOG_SCHEMA, TREE_NODE_SCHEMA, UPDATE_SCHEMA
from keepline.session import make_scratch_path
from keepline.sources.lake import (
    create_database,
    normalize_column_names,
    write_processed,
)


def location(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{table}.parquet"


def raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw customer extract, including any extra columns."""
    return normalize_column_names(
        spark.read.parquet(location(data_dir, "raw_customers"))
    )


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned extract. Column pruning means that unused columns are neither read nor cleaned."""
    return clean_customers(raw_customers(spark, data_dir))


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer change log."""
    return spark.read.schema(UPDATE_SCHEMA).parquet(
        location(data_dir, "customer_updates")
    )


def score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of served scores."""
    return spark.read.schema(SCORE_LOG_SCHEMA).parquet(location(data_dir, "score_log"))


def model_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tree nodes of the deployed model."""
    return spark.read.schema(TREE_NODE_SCHEMA).parquet(
        location(data_dir, "model_nodes")
    )


def load_stored_trees(spark: SparkSession, data_dir: str) -> StoredTrees:
    """Load the deployed model."""
    return StoredTrees.load(model_nodes(spark, data_dir))


def build_processed_layer(spark: SparkSession, data_dir: str) -> str:
    """Write the cleaned extract to a new Parquet directory and return its path."""
    output_path = make_scratch_path(spark)
    write_processed(customers(spark, data_dir), output_path)
    return output_path


def build_processed_uploads(spark: SparkSession, data_dir: str) -> str:
    """Crawl the uploads into a catalog table, write its cleaned rows to Parquet and return the new path."""
    database = create_scratch_database(spark)
    scratch_path = make_scratch_path(spark)
    crawl_uploads(
        spark,
        location(data_dir, "landing_files"),
        f"{scratch_path}/crawl",
        database,
        "uploads",
    )
    run_etl(spark, "clean-uploads", database, "uploads", f"{scratch_path}/processed")
    return f"{scratch_path}/processed"


def create_scratch_database(spark: SparkSession) -> str:
    """Create a catalog database in the shared directory to isolate a query from existing tables."""
    scratch_path = make_scratch_path(spark)
    database = posixpath.basename(scratch_path).replace("-", "_")
    create_database(spark, database, scratch_path)
    return database
