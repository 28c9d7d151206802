"""DuckDB SQL equivalents of the queries in :mod:`keepline.queries.lake`."""

from keepline.queries.tables_sql import (
    CATEGORY_NAMES,
    CUSTOMERS,
    DECIMAL_PATTERN,
    FIELDS,
    LATEST_UPDATES,
    TEXT_FIELDS,
    UPDATES,
    UPLOAD_CTES,
    unpivot_categories_sql,
    clean_table_sql,
    number,
    parse_int_sql,
)

INGEST_RAW_FILES = f"WITH {UPLOAD_CTES} SELECT * EXCLUDE (landed_at) FROM records"

DETECT_RAW_SCHEMA = f"""
WITH {UPLOAD_CTES},
named AS (SELECT DISTINCT path, unnest(names) AS column_name FROM headers),
cells AS (
    SELECT column_name, fields[list_position(names, column_name)] AS v
    FROM data_lines JOIN named USING (path) WHERE accepted AND v <> ''),
typed AS (
    SELECT column_name, count(*) AS n_values, count(*) FILTER (regexp_full_match(v, '{DECIMAL_PATTERN}')) AS n_numeric,
           CASE WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL) THEN 'bigint'
                WHEN n_numeric = n_values THEN 'double'
                WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean' END AS data_type
    FROM cells GROUP BY column_name)
SELECT column_name, coalesce(data_type, 'string') AS data_type, files,
       coalesce(n_values, 0) AS n_values, coalesce(n_numeric, 0) AS n_numeric
FROM (SELECT column_name, count(*) AS files FROM named WHERE column_name <> '' GROUP BY 1)
LEFT JOIN typed USING (column_name)
"""

_RECORD_VALUES = ", ".join(
    f"coalesce(trim({name}, ' '), '')" for name in FIELDS.split(", ")[1:]
)
DUPLICATE_CUSTOMER_IDS = f"""
WITH {UPLOAD_CTES}
SELECT trim(customerid, ' ') AS customerid, count(*) AS n_lines, count(DISTINCT path) AS n_files,
       count(DISTINCT [{_RECORD_VALUES}]) AS n_versions,
       count(DISTINCT trim(churn, ' ')) FILTER (trim(churn, ' ') IN ('Yes', 'No')) = 2 AS label_conflict,
       first(path ORDER BY landed_at, path) AS first_path
FROM records WHERE trim(customerid, ' ') <> '' GROUP BY 1 HAVING count(*) > 1
"""

ETL_RAW_TO_PROCESSED = f"SELECT * FROM {CUSTOMERS}"

_CRAWLED = f"""(
    SELECT * EXCLUDE (landed_at) REPLACE (
        {number("monthlycharges")} AS monthlycharges,
        CASE lower(trim(paperless)) WHEN 'true' THEN true WHEN 'false' THEN false END AS paperless,
        CASE WHEN regexp_full_match(supportcalls, ' *[+-]?[0-9]+ *') THEN TRY_CAST(supportcalls AS BIGINT) END
            AS supportcalls)
    FROM records)"""
ETL_FROM_CRAWLED_TABLE = f"""
WITH {UPLOAD_CTES},
further AS (
    SELECT coalesce(string_agg(column_name || ':' || data_type, ',' ORDER BY column_name), '') AS further_columns
    FROM ({DETECT_RAW_SCHEMA}) WHERE NOT list_contains({FIELDS.split(", ")}, column_name))
SELECT c.*, {number("fields[list_position(names, 'handsetage')]")} AS handsetage, further_columns
FROM {clean_table_sql(_CRAWLED)} c JOIN data_lines USING (path, line_no), further
"""

ETL_INCREMENTAL_APPEND = f"""
SELECT update_id,
       CASE WHEN landed_at < TIMESTAMPTZ '2025-05-01 00:00:00+00' THEN 1
            WHEN landed_at < TIMESTAMPTZ '2025-09-01 00:00:00+00' THEN 2 ELSE 3 END AS run_no,
       customerid, contract, tenure, tenure_group, totalcharges, churn
FROM {UPDATES}
"""

UPSERT_PROCESSED_CUSTOMERS = f"""
WITH newest AS {LATEST_UPDATES}
SELECT {FIELDS}, tenure_group, update_id FROM newest
UNION ALL
SELECT {FIELDS}, tenure_group, NULL FROM {CUSTOMERS} ANTI JOIN newest USING (customerid)
"""

BUILD_CUSTOMER_HISTORY = f"""
WITH records AS (
    SELECT {FIELDS}, tenure_group, update_id, changed_at FROM {UPDATES} WHERE customerid <> ''
    QUALIFY update_id = max(update_id) OVER (PARTITION BY customerid, changed_at)
    UNION ALL
    SELECT {FIELDS}, tenure_group, NULL, NULL FROM {CUSTOMERS}),
starts AS (
    FROM records QUALIFY row({FIELDS}) IS DISTINCT FROM
        lag(row({FIELDS})) OVER (PARTITION BY customerid ORDER BY changed_at NULLS FIRST))
SELECT {FIELDS}, tenure_group, (row_number() OVER in_time)::INTEGER AS version_no, update_id,
       changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to
FROM starts WINDOW in_time AS (PARTITION BY customerid ORDER BY changed_at NULLS FIRST)
"""

CUSTOMERS_AS_OF = f"""
WITH records AS (
    SELECT {FIELDS}, tenure_group, update_id, changed_at FROM {UPDATES} WHERE customerid <> ''
    UNION ALL
    SELECT {FIELDS}, tenure_group, NULL, NULL FROM {CUSTOMERS}),
moments AS (SELECT ('2025-' || unnest(['01', '04', '07', '10']) || '-01 00:00:00+00')::TIMESTAMPTZ AS as_of)
SELECT as_of, {FIELDS}, tenure_group FROM moments JOIN records ON coalesce(changed_at <= as_of, true)
QUALIFY row_number() OVER (PARTITION BY as_of, customerid ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
"""

_PARSE_FAILURE_CONDITIONS = {
    "tenure": f"{parse_int_sql('raw')} IS NULL",
    "totalcharges": f"{number('raw')} IS NULL",
    "churn": "trim(raw, ' ') NOT IN ('Yes', 'No')",
}
CLEANING_AUDIT = f"WITH processed AS {CUSTOMERS}" + " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count(raw) AS raw_null,
       count(*) FILTER (starts_with(raw, ' ') OR ends_with(raw, ' ')) AS trimmed,
       count(*) FILTER (trim(raw, ' ') = '') AS blank,
       count(*) FILTER (trim(raw, ' ') <> '' AND {_PARSE_FAILURE_CONDITIONS.get(name, "false")}) AS unreadable,
       (SELECT count(*) - count({name}) FROM processed) AS null_after,
       {"raw_null + blank + unreadable" if name == "totalcharges" else "0"} AS zero_filled
FROM (SELECT {name} AS raw FROM raw_customers)""" for name in TEXT_FIELDS)

_COLUMN_TYPES = {
    "tenure": "int",
    "monthlycharges": "double",
    "totalcharges": "double",
    "paperless": "boolean",
    "supportcalls": "bigint",
}


def _column_profile_sql(column_no: int, name: str) -> str:
    data_type = _COLUMN_TYPES.get(name, "string")
    string_expr = name if data_type == "string" else "NULL::VARCHAR"
    finite_expr = f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END"
    numeric_expr = "NULL::DOUBLE" if data_type in ("string", "boolean") else finite_expr
    top_value_sql = f"""(
    SELECT {string_expr} AS v, count(*) AS n FROM processed WHERE v IS NOT NULL GROUP BY v ORDER BY n DESC, v LIMIT 1)"""
    return f"""
SELECT '{name}' AS column_name, {column_no} AS column_no, '{data_type}' AS data_type, count(*) - count({name}) AS n_null,
       count(DISTINCT {name}) AS n_distinct, (SELECT v FROM {top_value_sql}) AS top_value,
       (SELECT n FROM {top_value_sql}) AS top_count, min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value,
       avg({numeric_expr}) AS mean_value
FROM processed"""


PROFILE_PROCESSED_COLUMNS = f"WITH processed AS {CUSTOMERS}" + " UNION ALL ".join(
    _column_profile_sql(column_no, name)
    for column_no, name in enumerate([*FIELDS.split(", "), "tenure_group"], start=1)
)

FEATURE_DRIFT = f"""
WITH both_sets AS (
    SELECT *, 0 AS is_current FROM {CUSTOMERS} UNION ALL BY NAME SELECT *, 1 AS is_current FROM {LATEST_UPDATES}),
counts AS (
    SELECT column_name, sum(1 - is_current) AS old, sum(is_current) AS new
    FROM {unpivot_categories_sql("both_sets", "is_current")} GROUP BY column_name, value),
shares AS (
    SELECT column_name, old, (old + 0.5::DOUBLE) / (sum(old) OVER w + 0.5 * count(*) OVER w) AS b,
           (new + 0.5::DOUBLE) / (sum(new) OVER w + 0.5 * count(*) OVER w) AS c
    FROM counts WINDOW w AS (PARTITION BY column_name))
SELECT column_name, count(b) AS n_values, count(*) FILTER (old = 0) AS n_new,
       coalesce(sum((c - b) * ln(c / b)), 0) AS psi
FROM {CATEGORY_NAMES} LEFT JOIN shares USING (column_name) GROUP BY column_name
"""
