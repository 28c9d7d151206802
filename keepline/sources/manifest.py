"""File manifests: a table's source files as a DataFrame.

Spark lists a table's files when planning a scan. That listing is sent directly to the executors, so the paths never
end up in a Python list or a query plan, and can be compared, counted and stored like any other rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_replace, replace, url_decode

from keepline.session import to_jvm_string_dataset

PATHS_PER_TASK = 5_000


def list_file_paths(df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file of ``df``, formatted as in ``_metadata.file_path``.

    Includes zero-byte files, even though Spark does not scan them.
    """
    spark = df.sparkSession
    input_files = df._jdf.inputFiles()
    num_partitions = max(1, math.ceil(len(input_files) / PATHS_PER_TASK))
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    paths_rdd = spark._jsc.sc().parallelize(
        spark._jvm.scala.Predef.genericWrapArray(input_files).toSeq(),
        num_partitions,
        encoder.clsTag(),
    )
    paths_ds = spark._jsparkSession.createDataset(paths_rdd, encoder)
    return DataFrame(paths_ds.toDF(), spark).select(
        regexp_replace("value", r"\A([^:/]+):///", "$1:/").alias("path")
    )


def describe(binary_files_df: DataFrame) -> DataFrame:
    """Return the ``path``, ``size`` and ``modified`` time of each file in a ``binaryFile`` scan without opening it.

    ``modified`` is null for empty files.
    """
    fields = {
        "path": "file_path",
        "size": "file_size",
        "modified": "file_modification_time",
    }
    metadata_df = binary_files_df.select(
        *[col(f"_metadata.{field}").alias(name) for name, field in fields.items()]
    )
    all_files_df = metadata_df.unionByName(
        list_file_paths(binary_files_df).withColumn("size", lit(0)),
        allowMissingColumns=True,
    )
    return all_files_df.groupBy("path").agg(
        F.max("size").alias("size"), F.max("modified").alias("modified")
    )


def scan_source_files(table: DataFrame) -> DataFrame:
    """Return a ``binaryFile`` scan of a table's input files, regardless of their format."""
    # Disable globbing: these are paths of existing files, so any brackets and asterisks in them are literal.
    reader = table.sparkSession.read.format("binaryFile").option("__globPaths__", False)
    paths_df = list_file_paths(table).select(
        url_decode(replace("path", lit("+"), lit("%2B")))
    )
    return DataFrame(
        reader._jreader.load(to_jvm_string_dataset(paths_df).collect()),
        table.sparkSession,
    )
