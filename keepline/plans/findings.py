"""SQL over the processed layer: the standard churn findings and ad hoc queries."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from keepline.operators.churn import CHARGE_EDGES
from keepline.schema import LEFT, STAYED
from keepline.sources.lake import publish_table, register_table, run_sql

PROCESSED_TABLE = "processed_customers"

# Pre-aggregate customer counts in a single scan, then roll them up into the three breakdowns.
FINDINGS_SQL = """
WITH cells AS (
    SELECT contract,
           tenure_group,
           CASE WHEN monthlycharges <= :low_edge THEN 'low'
                WHEN monthlycharges <= :medium_edge THEN 'medium'
                WHEN monthlycharges IS NOT NULL AND NOT isnan(monthlycharges) THEN 'high'
           END AS charge_band,
           count(*) AS customers,
           count_if(churn IN (:left, :stayed)) AS labelled,
           count_if(churn = :left) AS churned
    FROM IDENTIFIER(:customers)
    GROUP BY ALL
)
SELECT CASE WHEN grouping(contract) = 0 THEN 'contract'
            WHEN grouping(tenure_group) = 0 THEN 'tenure_group'
            ELSE 'monthlycharges'
       END AS dimension,
       coalesce(contract, tenure_group, charge_band) AS segment,
       sum(customers) AS customers,
       sum(labelled) AS labelled,
       sum(churned) AS churned,
       try_divide(sum(churned), sum(labelled)) AS churn_rate
FROM cells
GROUP BY GROUPING SETS (contract, tenure_group, charge_band)
"""


def report_churn_findings(
    spark: SparkSession, processed_folder: str, database: str
) -> DataFrame:
    """Register the processed layer, and report churn by contract, tenure band and monthly-charge band."""
    table = register_table(spark, database, PROCESSED_TABLE, processed_folder)
    low_edge, medium_edge = CHARGE_EDGES
    parameters = {
        "customers": table,
        "low_edge": low_edge,
        "medium_edge": medium_edge,
        "left": LEFT,
        "stayed": STAYED,
    }
    return run_sql(spark, FINDINGS_SQL, parameters)


def run_adhoc_sql(
    spark: SparkSession,
    processed_folder: str,
    database: str,
    query: str,
    output: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register the processed layer, run a query and write its result to a new folder.

    The query can reference the table as ``IDENTIFIER(:customers)`` and named parameters as ``:name``.
    """
    table = register_table(spark, database, PROCESSED_TABLE, processed_folder)
    result_df = run_sql(spark, query, {**(parameters or {}), "customers": table})
    lineage = {
        "processed": processed_folder,
        "query": query,
        "parameters": repr(parameters),
    }
    return publish_table(result_df, output, lineage)
