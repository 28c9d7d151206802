"""Customer-churn data jobs on Spark: ingest, clean, report, train, score and monitor."""

__version__ = "0.1.0"
