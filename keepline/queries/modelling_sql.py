"""DuckDB SQL equivalents of the exactly reproducible queries in :mod:`keepline.queries.modelling`."""

from keepline.queries.scores_sql import cross_entropy_sql
from keepline.queries.tables_sql import (
    CATEGORICAL_COLUMNS,
    CUSTOMERS,
    LABELLED_CUSTOMERS,
    tree_traversal_sql,
)


def stored_scores_sql(relation: str, key: str, columns: str) -> str:
    """Build SQL that returns the stored model's score and prediction for each row of the cleaned ``relation``."""
    return f"""
WITH RECURSIVE {tree_traversal_sql(relation, key)},
margins AS (SELECT {key}, sum(node_value) AS margin FROM walk WHERE feature IS NULL GROUP BY {key})
SELECT {columns}, 1 / (1 + exp(-coalesce(margin, 0))) AS score, (score >= 0.5)::INTEGER AS prediction
FROM walkers LEFT JOIN margins USING ({key})
"""


SCORE_WITH_STORED_TREES = stored_scores_sql(CUSTOMERS, "customerid", "customerid")

_OFFER_VARIANTS = f"""(
    SELECT c.* REPLACE (coalesce(offered, contract) AS contract, monthlycharges * factor::DOUBLE AS monthlycharges),
           offer, place, place || customerid AS variant
    FROM {CUSTOMERS} c, (VALUES (1, 'none', NULL, 1), (2, 'annual', 'Annual', 1), (3, 'two_year', 'Two-year', 1),
                                (4, 'discount', NULL, 0.9)) offers (place, offer, offered, factor)
    WHERE churn = 'No' AND isfinite(monthlycharges))"""
SIMULATE_RETENTION_OFFERS = f"""
WITH RECURSIVE {tree_traversal_sql(_OFFER_VARIANTS, "variant")},
margins AS (SELECT variant, sum(node_value ORDER BY tree_no) AS margin FROM walk WHERE feature IS NULL GROUP BY variant)
SELECT customerid, offer, 1 / (1 + exp(-coalesce(margin, 0))) AS score,
       (1 - score) * monthlycharges AS expected_revenue,
       row_number() OVER (PARTITION BY customerid ORDER BY expected_revenue DESC, place) = 1 AS best
FROM walkers LEFT JOIN margins USING (variant)
"""

STORED_TREES_LOSS_BY_ROUND = f"""
WITH RECURSIVE {tree_traversal_sql(LABELLED_CUSTOMERS, "customerid")}
SELECT tree_no, count(*) AS n, avg({cross_entropy_sql("score")}) AS log_loss,
       count(*) FILTER ((score >= 0.5)::INT <> label) AS errors
FROM (SELECT tree_no, label, 1 / (1 + exp(-sum(node_value) OVER (PARTITION BY customerid ORDER BY tree_no))) AS score
      FROM walk JOIN walkers USING (customerid) WHERE feature IS NULL)
GROUP BY tree_no
"""

_INDICATOR_SOURCES = " ".join(
    f"WHEN starts_with(moved_by, '{c}_') THEN '{c}'" for c in CATEGORICAL_COLUMNS
)
_SOURCE_COLUMN = f"CASE {_INDICATOR_SOURCES} ELSE moved_by END"
EXPLAIN_STORED_SCORES = f"""
WITH RECURSIVE {tree_traversal_sql(CUSTOMERS, "customerid")}
SELECT customerid,
       (row_number() OVER (PARTITION BY customerid ORDER BY contribution DESC, source_column))::INTEGER AS reason_rank,
       source_column, contribution
FROM (SELECT customerid, {_SOURCE_COLUMN} AS source_column, sum(credit) AS contribution FROM walk GROUP BY 1, 2)
WHERE contribution > 0 QUALIFY reason_rank <= 3
"""

# Backtest customers and labels, excluding model scores.
BACKTEST_CASES = """
WITH periods (split, cutoff, until, known_until) AS (VALUES
    ('train', TIMESTAMPTZ '2025-04-01 00:00+00', TIMESTAMPTZ '2025-07-01 00:00+00', TIMESTAMPTZ '2025-07-01 00:00+00'),
    ('test', TIMESTAMPTZ '2025-07-01 00:00+00', TIMESTAMPTZ '2025-10-01 00:00+00', TIMESTAMPTZ 'infinity')),
records AS (
    SELECT trim(customerid, ' ') AS customerid, trim(churn, ' ') AS churn, update_id, changed_at, landed_at
    FROM (FROM raw_customers UNION ALL BY NAME FROM customer_updates) WHERE trim(customerid, ' ') <> ''),
known AS (
    SELECT * FROM periods JOIN records ON coalesce(landed_at < cutoff, true)
    QUALIFY row_number() OVER (PARTITION BY split, customerid ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1)
SELECT split, customerid, update_id, EXISTS (
    FROM records r WHERE r.customerid = k.customerid AND r.churn = 'Yes'
    AND r.changed_at >= k.cutoff AND r.changed_at < k.until AND r.landed_at < k.known_until)::INTEGER AS label
FROM known k WHERE churn = 'No'
"""
