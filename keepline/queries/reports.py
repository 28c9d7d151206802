"""Reporting queries for churn by segment, churn over time and lost revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keepline.operators import churn, history, segments
from keepline.plans import findings
from keepline.queries import tables
from keepline.session import make_scratch_path
from keepline.sources.lake import publish_table

# Ad hoc analyst query: churn rate by internet plan, support call volume and new-customer status.
CHURN_BY_SUPPORT_LOAD = """
SELECT internetplan,
       supportcalls >= :many_calls AS many_calls,
       tenure <= :new_months AS new_customer,
       count(*) AS customers,
       try_divide(count_if(churn = 'Yes'), count_if(churn IN ('Yes', 'No'))) AS churn_rate
FROM IDENTIFIER(:customers)
GROUP BY ALL
"""


def sql_churn_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report churn by contract, tenure band and charge band using SQL on the registered processed layer."""
    return findings.report_churn_findings(
        spark,
        tables.build_processed_layer(spark, data_dir),
        tables.create_scratch_database(spark),
    )


def adhoc_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterised ad hoc query on the registered processed layer and return the saved result."""
    processed_path = tables.build_processed_layer(spark, data_dir)
    database = tables.create_scratch_database(spark)
    parameters = {"many_calls": 3, "new_months": 12}
    return findings.run_adhoc_sql(
        spark,
        processed_path,
        database,
        CHURN_BY_SUPPORT_LOAD,
        make_scratch_path(spark),
        parameters,
    )


def churn_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn by contract type."""
    return churn.churn_by_contract(tables.customers(spark, data_dir))


def churn_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn by tenure band."""
    return churn.churn_by_tenure(tables.customers(spark, data_dir))


def churn_by_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn by monthly charge band."""
    return churn.compute_churn_by_charges(tables.customers(spark, data_dir))


def churn_by_charge_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn by exact monthly charge decile."""
    column_mapping = {
        "quantile": "decile",
        "min_value": "min_charge",
        "max_value": "max_charge",
    }
    return churn.compute_churn_by_quantile(
        tables.customers(spark, data_dir)
    ).withColumnsRenamed(column_mapping)


def churn_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric column's mean for churned and retained customers, and its correlation with churn."""
    return churn.compute_churn_correlations(tables.customers(spark, data_dir))


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of charges and tenure for churned and retained customers."""
    return churn.compute_quantiles_by_churn(tables.customers(spark, data_dir))


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly Kaplan-Meier retention curve for each contract type."""
    return churn.retention_curve(tables.customers(spark, data_dir))


def revenue_lost_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue lost to churn by contract type and tenure band."""
    return churn.compute_lost_revenue(tables.customers(spark, data_dir))


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a churn cube over contract, tenure band, payment method and service area, with all subtotals."""
    return segments.build_churn_cube(tables.customers(spark, data_dir))


def riskiest_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-churn segments of up to three attributes that meet the minimum segment size."""
    return segments.riskiest_segments(tables.customers(spark, data_dir))


def churn_driver_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each categorical column's association with churn (chi-square and Cramer's V)."""
    return segments.compute_churn_association(tables.customers(spark, data_dir))


def monthly_churn_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month churn by contract type, counting each customer once per month."""
    return history.monthly_churn_trend(tables.updates(spark, data_dir))


def contract_switch_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn by contract transition, including unchanged contracts for comparison."""
    return history.contract_switch_churn(tables.updates(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save monthly sketches and use them to estimate distinct counts of updated and churned customers."""
    sketches_df = publish_table(
        history.build_monthly_sketches(tables.updates(spark, data_dir)),
        make_scratch_path(spark),
    )
    return history.estimate_distinct_customers(sketches_df)
