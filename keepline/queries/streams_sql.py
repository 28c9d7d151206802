"""Batch DuckDB SQL that reproduces the final results of :mod:`keepline.queries.streams`."""

from keepline.queries.modelling_sql import stored_scores_sql
from keepline.queries.tables_sql import (
    CHURN_MEASURES,
    FIELDS,
    LABEL,
    LATEST_UPDATES,
    UPDATES,
    UPLOAD_CTES,
    utc_date_trunc_sql,
)

STREAM_INGEST_FILES = f"""
WITH {UPLOAD_CTES}
SELECT path, count(*) FILTER (d.accepted) AS accepted, count(*) FILTER (NOT d.accepted) AS quarantined,
       count(*) FILTER (d.accepted AND trim(fields[list_position(names, 'churn')], ' ') = 'Yes') AS churned
FROM landing_files LEFT JOIN data_lines d USING (path) GROUP BY path
"""

STREAM_CLEAN_TO_PROCESSED = f"""
SELECT update_id, changed_at, {FIELDS}, tenure_group, trim(note, ' ') AS note FROM {UPDATES}
"""

STREAM_CURRENT_CHURN = f"""
SELECT contract, tenure_group, count(*) AS customers, {CHURN_MEASURES} FROM {LATEST_UPDATES}
GROUP BY contract, tenure_group
"""

STREAM_WEEKLY_CHURN = f"""
SELECT {utc_date_trunc_sql("week", "changed_at")} AS week_start, contract, count(*) FILTER (NOT late) AS updates,
       count({LABEL}) FILTER (NOT late) AS labelled, count(*) FILTER (NOT late AND churn = 'Yes') AS churned,
       avg({LABEL}) FILTER (NOT late) AS churn_rate, count(*) FILTER (late) AS late_updates
FROM (SELECT *, epoch_us(landed_at) - epoch_us(changed_at) > 168 * 3600000000 AS late FROM {UPDATES}) GROUP BY 1, 2
"""

STREAM_SCORE_UPDATES = stored_scores_sql(UPDATES, "update_id", "update_id, customerid")

STREAM_HIGH_RISK_ALERTS = """
SELECT trim(customerid, ' ') AS customerid, min(scored_at) FILTER (score >= 0.5) AS first_high_at,
       max(score) AS peak_score,
       last(score ORDER BY scored_at, score_id) AS latest_score, latest_score >= 0.5 AS still_high
FROM score_log WHERE model = 'primary' AND score BETWEEN 0 AND 1 AND trim(customerid, ' ') <> ''
GROUP BY 1 HAVING peak_score >= 0.5
"""

STREAM_MODEL_MONITOR = f"""
SELECT model, {utc_date_trunc_sql("week", "scored_at")} AS week_start, count(*) AS n_scores, count(*) - count(valid) AS n_invalid,
       avg(valid) AS mean_score, count(*) FILTER (valid >= 0.5 AND label = 1) AS tp,
       count(*) FILTER (valid >= 0.5 AND label = 0) AS fp, count(*) FILTER (valid < 0.5 AND label = 1) AS fn,
       count(*) FILTER (valid < 0.5 AND label = 0) AS tn, coalesce(tp / nullif(tp + fn, 0), 0) AS recall
FROM (SELECT DISTINCT *, CASE WHEN score BETWEEN 0 AND 1 THEN score END AS valid FROM score_log) GROUP BY 1, 2
"""
