"""DuckDB SQL equivalents of the queries in :mod:`keepline.queries.training_data`."""

from keepline.queries.tables_sql import (
    CATEGORICAL_COLUMNS,
    CUSTOMERS,
    DECIMAL_PATTERN,
    LABEL,
    LABELLED_CUSTOMERS,
    NUMERIC_COLUMNS,
    UPDATES,
    unpivot_categories_sql,
)

_NUMERIC_FEATURE_COUNTS = " UNION ALL ".join(
    f"SELECT {position - len(NUMERIC_COLUMNS)}, '{name}', NULL, count(*) FILTER (NOT isnan({name}::DOUBLE)) FROM processed"
    for position, name in enumerate(NUMERIC_COLUMNS)
)
FIT_CATEGORIES = f"""
WITH processed AS {CUSTOMERS}
SELECT (row_number() OVER (ORDER BY column_no, value))::INTEGER AS feature_no,
       column_name || coalesce('_' || value, '') AS feature, column_name AS source_column, value AS category, customers
FROM (SELECT column_no, column_name, value, count(*) AS customers FROM {unpivot_categories_sql("processed")}
      WHERE value IS NOT NULL GROUP BY ALL
      UNION ALL {_NUMERIC_FEATURE_COUNTS})
"""

# A single row with the sorted distinct values of each categorical column, used by FEATURES for one-hot encoding.
KNOWN_CATEGORIES = f"""(
    SELECT {", ".join(f"coalesce(list_sort(list_distinct(list({c}))), []) AS known_{c}" for c in CATEGORICAL_COLUMNS)}
    FROM {CUSTOMERS})"""
FEATURES = " || ".join(
    [
        "["
        + ", ".join(
            f"CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}::DOUBLE END"
            for c in NUMERIC_COLUMNS
        )
        + "]",
        *(
            f"list_transform(known_{c}, lambda v: (v IS NOT DISTINCT FROM {c})::DOUBLE)"
            for c in CATEGORICAL_COLUMNS
        ),
    ]
)

ENCODE_WITH_SAVED_CATEGORIES = f"""
SELECT update_id, {LABEL} AS label, {FEATURES} AS features,
       {" + ".join(f"({c} IS NOT NULL AND NOT list_contains(known_{c}, {c}))::INT" for c in CATEGORICAL_COLUMNS)} AS n_unseen
FROM {UPDATES}, {KNOWN_CATEGORIES}
"""

_EXACT_SPLIT = """CASE WHEN 5 * (row_number() OVER (ORDER BY md5('42:' || customerid)) - 1) < count(*) OVER ()
                       THEN 'test' ELSE 'train' END"""

SPLIT_TRAIN_TEST = (
    f"SELECT customerid, {LABEL} AS label, {_EXACT_SPLIT} AS split FROM {CUSTOMERS}"
)

EXPORT_TRAINING_SETS = f"""
SELECT {_EXACT_SPLIT} AS channel, label, {FEATURES} AS features FROM {LABELLED_CUSTOMERS}, {KNOWN_CATEGORIES}
"""

SPLIT_STABLE_BY_KEY = f"""
SELECT customerid, CASE WHEN left(md5('42:' || customerid), 8) < '33333333' THEN 'test' ELSE 'train' END AS split,
       count(*) AS n_records
FROM (SELECT customerid FROM {CUSTOMERS} UNION ALL SELECT customerid FROM {UPDATES})
WHERE customerid <> '' GROUP BY customerid
"""

VALIDATE_TRAINING_CHANNELS = f"""
SELECT channel, status, count(*) AS n_lines,
       count(*) FILTER (status = 'ok' AND TRY_CAST(f[1] AS DOUBLE) = 1) AS positives,
       sum(CASE status WHEN 'ok' THEN len(list_filter(f, lambda v: v = '')) ELSE 0 END)::BIGINT AS missing_values
FROM (SELECT channel, string_split(line, ',') AS f,
             CASE WHEN coalesce(line, '') = '' THEN 'empty'
                  WHEN len(f) <> 17 THEN 'field_count'
                  WHEN NOT (regexp_full_match(f[1], '{DECIMAL_PATTERN}') AND TRY_CAST(f[1] AS DOUBLE) IN (0, 1))
                      THEN 'bad_label'
                  WHEN len(list_filter(f, lambda v: NOT regexp_full_match(v, '({DECIMAL_PATTERN})?'))) > 0 THEN 'bad_feature'
                  ELSE 'ok' END AS status
      FROM channel_lines)
GROUP BY channel, status
"""
