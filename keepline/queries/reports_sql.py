"""DuckDB SQL equivalents of the queries in :mod:`keepline.queries.reports`."""

from itertools import combinations

from keepline.queries.tables_sql import (
    CATEGORICAL_COLUMNS,
    CATEGORY_NAMES,
    CHURN_MEASURES,
    CUSTOMERS,
    LABEL,
    LABELLED_CUSTOMERS,
    UPDATES,
    unpivot_categories_sql,
    utc_date_trunc_sql,
)

_CHARGE_BAND = """CASE WHEN isnan(monthlycharges) THEN NULL WHEN monthlycharges > 70 THEN 'high'
                       WHEN monthlycharges > 35 THEN 'medium' WHEN monthlycharges <= 35 THEN 'low' END"""
_MEASURES = f"count(*) AS customers, {CHURN_MEASURES}"

CHURN_BY_CONTRACT = f"SELECT contract, {_MEASURES} FROM {CUSTOMERS} GROUP BY 1"
CHURN_BY_TENURE = f"SELECT tenure_group, {_MEASURES} FROM {CUSTOMERS} GROUP BY 1"
CHURN_BY_CHARGES = (
    f"SELECT {_CHARGE_BAND} AS charge_band, {_MEASURES} FROM {CUSTOMERS} GROUP BY 1"
)

SQL_CHURN_FINDINGS = f"""
SELECT 'contract' AS dimension, contract AS segment, * EXCLUDE (contract) FROM ({CHURN_BY_CONTRACT})
UNION ALL SELECT 'tenure_group', * FROM ({CHURN_BY_TENURE})
UNION ALL SELECT 'monthlycharges', * FROM ({CHURN_BY_CHARGES})
"""

ADHOC_SQL = f"""
SELECT internetplan, supportcalls >= 3 AS many_calls, tenure <= 12 AS new_customer, count(*) AS customers,
       avg({LABEL}) AS churn_rate
FROM {CUSTOMERS} GROUP BY 1, 2, 3
"""

CHURN_BY_CHARGE_DECILE = f"""
SELECT decile, min(monthlycharges) AS min_charge, max(monthlycharges) AS max_charge, count(*) AS customers,
       sum(label)::BIGINT AS churned, avg(label) AS churn_rate
FROM (SELECT *, (10 * (rank() OVER (ORDER BY monthlycharges) - 1) // count(*) OVER () + 1)::INTEGER AS decile
      FROM {LABELLED_CUSTOMERS} WHERE isfinite(monthlycharges))
GROUP BY decile
"""

CHURN_CORRELATIONS = f"WITH labelled AS {LABELLED_CUSTOMERS}" + " UNION ALL ".join(
    f"""
SELECT '{name}' AS measure, count(*) AS customers, avg(x) FILTER (label = 1) AS mean_churned,
       avg(x) FILTER (label = 0) AS mean_stayed,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT label) > 1 THEN corr(x, label) END AS correlation
FROM (SELECT {name}::DOUBLE AS x, label FROM labelled) WHERE isfinite(x)"""
    for name in ("monthlycharges", "totalcharges", "tenure", "supportcalls")
)

RETENTION_CURVE = f"""
SELECT *, churned / at_risk AS hazard,
       product(1 - churned / at_risk) OVER (PARTITION BY contract ORDER BY tenure) AS retained
FROM (SELECT contract, tenure, (sum(count(*)) OVER (PARTITION BY contract ORDER BY tenure DESC))::BIGINT AS at_risk,
             sum(label)::BIGINT AS churned
      FROM {LABELLED_CUSTOMERS} WHERE tenure >= 0 GROUP BY contract, tenure)
"""

REVENUE_LOST_BY_CONTRACT = f"""
SELECT contract, tenure_group, count(*) AS customers, sum(label)::BIGINT AS churned,
       sum(monthlycharges) AS monthly_revenue,
       sum(label * monthlycharges) AS lost_revenue, lost_revenue / nullif(monthly_revenue, 0) AS lost_share
FROM {LABELLED_CUSTOMERS} WHERE isfinite(monthlycharges) GROUP BY contract, tenure_group
"""

_CUBE_COLUMNS = ("contract", "tenure_group", "paymentmethod", "servicearea")
CHURN_BY_SEGMENT = f"WITH processed AS {CUSTOMERS}" + " UNION ALL ".join(
    f"""
SELECT '{"+".join(grouping_set) or "all"}' AS grouped_by,
       {", ".join(c if c in grouping_set else f"NULL::VARCHAR AS {c}" for c in _CUBE_COLUMNS)},
       {_MEASURES}
FROM processed GROUP BY 1, 2, 3, 4, 5"""
    for size in range(5)
    for grouping_set in combinations(_CUBE_COLUMNS, size)
)

_SEGMENTS = " UNION ALL ".join(
    f"""
    SELECT {" || ' & ' || ".join(f"'{c}=' || {c}" for c in grouping_set)} AS segment, count(*) AS customers,
           sum(label)::BIGINT AS churned, avg(label) AS churn_rate
    FROM labelled GROUP BY {", ".join(grouping_set)}"""
    for size in (1, 2, 3)
    for grouping_set in combinations(CATEGORICAL_COLUMNS, size)
)
RISKIEST_SEGMENTS = f"""
WITH labelled AS MATERIALIZED {LABELLED_CUSTOMERS}, segments AS ({_SEGMENTS})
SELECT (row_number() OVER (ORDER BY churned / customers DESC, customers DESC, segment))::INTEGER AS segment_rank, *,
       churn_rate / (SELECT nullif(avg(label), 0) FROM labelled) AS lift
FROM segments WHERE segment IS NOT NULL AND 100 * customers >= (SELECT count(*) FROM labelled)
QUALIFY segment_rank <= 20
"""

CHURN_DRIVER_RANKING = f"""
WITH labelled AS {LABELLED_CUSTOMERS},
cells AS (
    SELECT column_name, count(*) AS n, sum(label) AS ones,
           (SELECT CASE WHEN min(label) < max(label) THEN avg(label) END FROM labelled) AS p
    FROM {unpivot_categories_sql("labelled", "label")} GROUP BY column_name, value)
SELECT column_name, count(n) AS n_values,
       sum((ones - n * p) ^ 2 / (n * p) + (n - ones - n * (1 - p)) ^ 2 / (n * (1 - p))) AS chi_square,
       sqrt(chi_square / sum(n)) AS cramers_v
FROM {CATEGORY_NAMES} LEFT JOIN cells USING (column_name) GROUP BY column_name
"""

MONTHLY_CHURN_TREND = f"""
WITH kept AS (
    SELECT *, {utc_date_trunc_sql("month", "changed_at")} AS month_start FROM {UPDATES} WHERE customerid <> ''
    QUALIFY row_number() OVER (PARTITION BY customerid, month_start ORDER BY changed_at DESC, update_id DESC) = 1),
monthly AS (SELECT month_start, contract, {_MEASURES} FROM kept GROUP BY month_start, contract)
SELECT m.*, p.churn_rate AS previous_rate
FROM monthly m LEFT JOIN monthly p
  ON p.contract IS NOT DISTINCT FROM m.contract AND p.month_start + INTERVAL 1 MONTH = m.month_start
"""

CONTRACT_SWITCH_CHURN = f"""
SELECT from_contract, contract AS to_contract, count(*) AS n_steps, count(DISTINCT customerid) AS customers,
       {CHURN_MEASURES}
FROM (SELECT *, lag(contract) OVER w AS from_contract, lag(churn) OVER w AS churn_before
      FROM {UPDATES} WHERE customerid <> '' WINDOW w AS (PARTITION BY customerid ORDER BY changed_at, update_id))
WHERE churn_before = 'No' GROUP BY from_contract, contract
"""
