"""DuckDB SQL equivalents of the queries in :mod:`keepline.queries.steps`."""

from keepline.queries.tables_sql import (
    CUSTOMERS,
    LABEL,
    TEXT_FIELDS,
    number,
    parse_int_sql,
)
from keepline.queries.training_data_sql import FEATURES, KNOWN_CATEGORIES

_BLANK_TO_NULL_COLUMNS = (
    "gender",
    "partner",
    "dependents",
    "contract",
    "paymentmethod",
    "totalcharges",
)

SCAN_TABLE = "SELECT * FROM raw_customers"

TRIM_STRINGS = f"""SELECT * REPLACE ({", ".join(f"trim({c}, ' ') AS {c}" for c in TEXT_FIELDS)}) FROM raw_customers"""

BLANK_TO_NULL = f"""SELECT * REPLACE ({", ".join(f"nullif({c}, '') AS {c}" for c in _BLANK_TO_NULL_COLUMNS)}) FROM ({TRIM_STRINGS})"""

TYPE_NUMBERS = f"""
SELECT customerid, {parse_int_sql("tenure")} AS tenure, {number("totalcharges")} AS totalcharges FROM raw_customers
"""

BAND_TENURE = f"""
SELECT customerid, tenure,
       CASE WHEN tenure > 60 THEN '5+yr' WHEN tenure > 48 THEN '4-5yr' WHEN tenure > 24 THEN '2-4yr'
            WHEN tenure > 12 THEN '1-2yr' WHEN tenure <= 12 THEN '0-1yr' END AS tenure_group
FROM ({TYPE_NUMBERS})
"""

PREVIEW_PROCESSED = f"""
SELECT customerid, {', '.join(_BLANK_TO_NULL_COLUMNS)}, tenure, tenure_group FROM {CUSTOMERS} ORDER BY customerid LIMIT 10
"""

ASSEMBLE_FEATURES = f"SELECT customerid, {LABEL} AS churn, {FEATURES} AS features FROM {CUSTOMERS}, {KNOWN_CATEGORIES}"

APPLY_THRESHOLD = """
SELECT score_id, score, CASE WHEN NOT isnan(score) THEN (score >= 0.5)::INT END AS prediction FROM score_log
"""
