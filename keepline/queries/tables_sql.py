"""DuckDB SQL fragments shared by the other ``*_sql`` modules. Each input table is a view of the same name."""

CATEGORICAL_COLUMNS = (
    "gender",
    "partner",
    "dependents",
    "contract",
    "paymentmethod",
    "internetplan",
    "servicearea",
    "tenure_group",
)
NUMERIC_COLUMNS = (
    "tenure",
    "monthlycharges",
    "totalcharges",
    "paperless",
    "supportcalls",
)
FIELDS = (
    "customerid, gender, partner, dependents, tenure, contract, paymentmethod, monthlycharges, totalcharges, churn, "
    "internetplan, servicearea, paperless, supportcalls"
)
TEXT_FIELDS = tuple(
    name
    for name in FIELDS.split(", ")
    if name not in ("monthlycharges", "paperless", "supportcalls")
)

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
LABEL = "CASE churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END"
CHURN_MEASURES = f"count({LABEL}) AS labelled, count(*) FILTER (churn = 'Yes') AS churned, avg({LABEL}) AS churn_rate"


def number(expr: str) -> str:
    """Return SQL that parses a string as a double, yielding null if it is invalid."""
    pattern = rf"[\s\v]*({DECIMAL_PATTERN}|[+-]?(?i:nan|infinity|inf))[\s\v]*"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS DOUBLE) END"


def parse_int_sql(expr: str) -> str:
    """Return SQL that parses a string as an integer, truncating toward zero and yielding null if it is invalid."""
    return f"TRY_CAST(trunc({number(expr)}) AS INTEGER)"


def utc_date_trunc_sql(period: str, timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the first day of its UTC week or month."""
    return f"date_trunc('{period}', make_timestamp(epoch_us({timestamp})))::DATE"


def clean_table_sql(table: str) -> str:
    """Return a subquery that cleans the customer fields of ``table``."""
    trim_exprs = [
        f"trim({c}, ' ') AS {c}"
        for c in ("customerid", "churn", "internetplan", "servicearea")
    ]
    blank_to_null_exprs = [
        f"nullif(trim({c}, ' '), '') AS {c}" for c in CATEGORICAL_COLUMNS[:5]
    ]
    return f"""(
    SELECT *, CASE WHEN tenure <= 12 THEN '0-1yr' WHEN tenure <= 24 THEN '1-2yr' WHEN tenure <= 48 THEN '2-4yr'
                   WHEN tenure <= 60 THEN '4-5yr' ELSE '5+yr' END AS tenure_group
    FROM (SELECT * REPLACE ({", ".join(trim_exprs + blank_to_null_exprs)},
                            {parse_int_sql("tenure")} AS tenure,
                            coalesce({number("totalcharges")}, 0.0) AS totalcharges)
          FROM {table}))"""


def unpivot_categories_sql(table: str, *passthrough_columns: str) -> str:
    """Return a subquery that unpivots the categorical columns into ``(column_no, column_name, value)`` rows."""
    selects = [
        f"SELECT {', '.join([*passthrough_columns, str(position)])} AS column_no, '{name}' AS column_name, {name} AS value FROM {table}"
        for position, name in enumerate(CATEGORICAL_COLUMNS, start=1)
    ]
    return f"({' UNION ALL '.join(selects)})"


CUSTOMERS = clean_table_sql("raw_customers")
LABELLED_CUSTOMERS = (
    f"(SELECT *, {LABEL} AS label FROM {CUSTOMERS} WHERE churn IN ('Yes', 'No'))"
)
UPDATES = clean_table_sql("(SELECT DISTINCT * FROM customer_updates)")
LATEST_UPDATES = f"""(
    SELECT * FROM {UPDATES} WHERE customerid <> ''
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY changed_at DESC, update_id DESC) = 1)"""
CATEGORY_NAMES = f"(SELECT unnest({list(CATEGORICAL_COLUMNS)}) AS column_name)"

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'


def _parse_csv_line_sql(line: str) -> str:
    return f"""CASE WHEN regexp_full_match({line}, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN
        list_transform(regexp_extract_all(',' || {line}, ',{_CSV_FIELD_PATTERN}', 1),
                       lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END) END"""


# Defines the CTEs headers, data_lines (with an accepted flag) and records (accepted lines parsed into columns).
UPLOAD_CTES = f"""
texts AS (
    SELECT path, landed_at, regexp_split_to_array(regexp_replace(content, '^' || chr(65279), ''), '\\r?\\n') AS lines
    FROM landing_files WHERE content <> ''),
headers AS (
    SELECT path, list_transform({_parse_csv_line_sql("lines[1]")}, lambda name: lower(trim(name, ' '))) AS names FROM texts),
data_lines AS (
    SELECT *, {_parse_csv_line_sql("line")} AS fields, coalesce(len(fields) = len(names), false) AS accepted
    FROM (SELECT path, landed_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM texts)
    JOIN headers USING (path) WHERE line_no > 1 AND line <> ''),
records AS (
    SELECT path, landed_at, line_no::INTEGER AS line_no,
           {", ".join(f"nullif(fields[list_position(names, '{c}')], '') AS {c}" for c in FIELDS.split(", "))}
    FROM data_lines WHERE accepted)"""


def tree_traversal_sql(table: str, key: str) -> str:
    """Return CTEs defining ``walk``: each node visited by each cleaned row, with that step's feature contribution."""
    numeric_cases = " ".join(
        f"WHEN '{name}' THEN r.{name}::DOUBLE" for name in NUMERIC_COLUMNS
    )
    indicators = ", ".join(f"'{name}_' || r.{name}" for name in CATEGORICAL_COLUMNS)
    return f"""
walkers AS MATERIALIZED (SELECT * FROM {table}),
walk AS (
    SELECT {key}, n.*, NULL::VARCHAR AS moved_by, 0::DOUBLE AS credit FROM walkers, model_nodes n WHERE n.node_no = 1
    UNION ALL
    SELECT s.{key}, n.*, s.feature, n.node_value - s.node_value
    FROM (SELECT w.*, CASE w.feature {numeric_cases} ELSE list_contains([{indicators}], w.feature)::DOUBLE END AS x
          FROM walk w JOIN walkers r USING ({key}) WHERE w.feature IS NOT NULL) s
    JOIN model_nodes n ON n.tree_no = s.tree_no
     AND n.node_no = 2 * s.node_no
         + (CASE WHEN x IS NULL OR isnan(x) THEN s.missing_left ELSE x < s.threshold END IS NOT TRUE)::INT)"""
