"""DuckDB SQL equivalents of the queries in :mod:`keepline.queries.scores`."""

from keepline.queries.tables_sql import CUSTOMERS, UPDATES

_VALID_SCORES = "(SELECT * REPLACE (trim(customerid, ' ') AS customerid) FROM score_log WHERE score BETWEEN 0 AND 1)"
_LABELLED_SCORES = f"(SELECT * FROM {_VALID_SCORES} WHERE label IN (0, 1))"


def _midrank_sql(keys: str, score: str = "score") -> str:
    tie_count = f"count(*) OVER (PARTITION BY {keys}, {score})"
    return f"rank() OVER (PARTITION BY {keys} ORDER BY {score}) + ({tie_count} - 1) / 2"


def _auc_sql(midrank: str = "midrank") -> str:
    """Return SQL that computes ROC AUC from the Mann-Whitney U statistic."""
    return f"(sum(label * {midrank}) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0)"


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


_CLASS_COUNTS = "sum(label)::BIGINT AS positives, sum(1 - label)::BIGINT AS negatives"

ROC_AUC = f"""
SELECT model, {_CLASS_COUNTS}, {_auc_sql()} AS auc FROM (SELECT *, {_midrank_sql("model")} AS midrank FROM {_LABELLED_SCORES})
GROUP BY model
"""

AUC_CONFIDENCE_INTERVAL = f"""
WITH placed AS (
    SELECT model, label, ({_midrank_sql("model")} - ({_midrank_sql("model, label")}))
           / nullif(count(*) OVER (PARTITION BY model) - count(*) OVER (PARTITION BY model, label), 0) AS outscored
    FROM {_LABELLED_SCORES})
SELECT model, {_CLASS_COUNTS}, avg(outscored) FILTER (label = 1) AS auc,
       sqrt(var_samp(outscored) FILTER (label = 1) / positives + var_samp(outscored) FILTER (label = 0) / negatives)
           AS std_error,
       greatest(auc - 1.96 * std_error, 0) AS ci_low, least(auc + 1.96 * std_error, 1) AS ci_high
FROM placed GROUP BY model HAVING positives >= 2 AND negatives >= 2
"""

_CUMULATIVE_COUNTS = f"""(
    SELECT *, sum(p) OVER down AS tp, sum(n) OVER down AS fp, sum(p) OVER whole AS all_p, sum(n) OVER whole AS all_n,
           row_number() OVER down AS place, lead(p) OVER down AS next_p, lead(n) OVER down AS next_n
    FROM (SELECT model, score, sum(label) AS p, sum(1 - label) AS n FROM {_LABELLED_SCORES} GROUP BY model, score)
    WINDOW down AS (PARTITION BY model ORDER BY score DESC), whole AS (PARTITION BY model))"""

ROC_CURVE = f"""
SELECT model, score AS threshold, fp / nullif(all_n, 0) AS fpr, tp / nullif(all_p, 0) AS tpr
FROM {_CUMULATIVE_COUNTS} WHERE place = 1 OR next_p IS NULL OR p <> next_p OR n <> next_n
UNION ALL SELECT DISTINCT model, NULL, 0, 0 FROM {_LABELLED_SCORES}
"""

THRESHOLD_FOR_TARGET_RECALL = f"""
SELECT model, target_pct, score AS threshold, (tp + fp)::BIGINT AS flagged, tp::BIGINT AS tp, tp / all_p AS recall,
       tp / (tp + fp) AS "precision"
FROM {_CUMULATIVE_COUNTS}, (VALUES (60), (70), (80), (90)) targets (target_pct) WHERE all_p > 0 AND 100 * tp >= target_pct * all_p
QUALIFY row_number() OVER (PARTITION BY model, target_pct ORDER BY score DESC) = 1
"""

GAINS_BY_DECILE = f"""
SELECT model, decile, count(*) AS n, sum(label)::BIGINT AS churned, min(score) AS min_score,
       avg(label) / nullif(any_value(base_rate), 0) AS lift,
       sum(sum(label)) OVER (PARTITION BY model ORDER BY decile) / nullif(sum(sum(label)) OVER (PARTITION BY model), 0)
           AS cumulative_gain
FROM (SELECT *, avg(label) OVER (PARTITION BY model) AS base_rate,
             (10 * (rank() OVER (PARTITION BY model ORDER BY score DESC) - 1)
              // count(*) OVER (PARTITION BY model) + 1)::INTEGER AS decile
      FROM {_LABELLED_SCORES})
GROUP BY model, decile
"""

COMPARE_MODELS = f"""
WITH kept AS (
    SELECT *, (score >= 0.5) = (label = 1) AS hit FROM {_LABELLED_SCORES} WHERE customerid <> ''
    QUALIFY row_number() OVER (PARTITION BY model, customerid, scored_at ORDER BY score_id DESC) = 1),
shared AS (
    SELECT a.model AS model_a, b.model AS model_b, label, a.hit AS a_hit, b.hit AS b_hit,
           {_midrank_sql("a.model, b.model", "a.score")} AS a_rank, {_midrank_sql("a.model, b.model", "b.score")} AS b_rank
    FROM kept a JOIN kept b USING (customerid, scored_at, label) WHERE a.model < b.model)
SELECT model_a, model_b, count(*) AS n, count(*) FILTER (a_hit AND b_hit) AS both_right,
       count(*) FILTER (a_hit AND NOT b_hit) AS only_a_right, count(*) FILTER (b_hit AND NOT a_hit) AS only_b_right,
       count(*) FILTER (NOT a_hit AND NOT b_hit) AS both_wrong, {_auc_sql("a_rank")} AS auc_a, {_auc_sql("b_rank")} AS auc_b
FROM shared GROUP BY model_a, model_b
"""

_CLASSES = "(VALUES (0, 'No Churn'), (1, 'Churn'))"

CONFUSION_MATRIX = f"""
SELECT model, actual, predicted, count(*) FILTER (label = a AND (score >= 0.5)::INT = p) AS n
FROM {_LABELLED_SCORES}, {_CLASSES} actuals (a, actual), {_CLASSES} predictions (p, predicted) GROUP BY model, actual, predicted
"""

CLASSIFICATION_REPORT = f"""
WITH counted AS (
    SELECT model, name, count(*) FILTER (label = c) AS support, count(*) FILTER ((score >= 0.5)::INT = c) AS called,
           count(*) FILTER (label = c AND (score >= 0.5)::INT = c) AS hits
    FROM {_LABELLED_SCORES}, {_CLASSES} classes (c, name) GROUP BY model, name),
per_class AS (
    SELECT *, {_safe_divide_sql("hits", "called")} AS p, {_safe_divide_sql("hits", "support")} AS r, {_safe_divide_sql("2 * p * r", "p + r")} AS f
    FROM counted)
SELECT model, name, p AS "precision", r AS recall, f AS f1, support FROM per_class
UNION ALL SELECT model, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT FROM per_class
          GROUP BY model
UNION ALL SELECT model, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM per_class GROUP BY model
UNION ALL SELECT model, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
                 sum(f * support) / sum(support), sum(support)::BIGINT FROM per_class GROUP BY model
"""


def cross_entropy_sql(score: str) -> str:
    """Return SQL for the clipped cross-entropy (natural log) of a score against ``label``."""
    return f"-ln(least(greatest(CASE label WHEN 1 THEN {score} ELSE 1 - {score} END, 1e-15), 1 - 1e-15))"


LOG_LOSS = f"""
SELECT model, count(*) AS n, avg({cross_entropy_sql("score")}) AS log_loss,
       CASE WHEN count(DISTINCT label) = 2 THEN avg({cross_entropy_sql("rate")}) END AS baseline_loss
FROM (SELECT *, avg(label) OVER (PARTITION BY model) AS rate FROM {_LABELLED_SCORES}) GROUP BY model
"""

THRESHOLD_SWEEP = f"""
SELECT *, {_safe_divide_sql("tp", "tp + fp")} AS "precision", {_safe_divide_sql("tp", "tp + fn")} AS recall,
       {_safe_divide_sql("2 * tp", "2 * tp + fp + fn")} AS f1
FROM (SELECT model, k::INTEGER AS threshold_pct,
             count(*) FILTER (score >= k / 100 AND label = 1) AS tp,
             count(*) FILTER (score >= k / 100 AND label = 0) AS fp,
             count(*) FILTER (score < k / 100 AND label = 1) AS fn,
             count(*) FILTER (score < k / 100 AND label = 0) AS tn
      FROM {_LABELLED_SCORES}, range(101) hundredths (k) GROUP BY model, k)
"""

SCORE_CALIBRATION = f"""
SELECT *, sum(n * abs(mean_score - churn_rate)) OVER (PARTITION BY model) / sum(n) OVER (PARTITION BY model)
           AS calibration_error
FROM (SELECT model, {" + ".join(f"(score >= {k} / 10)::INT" for k in range(1, 10))} AS band, count(*) AS n,
             avg(score) AS mean_score, avg(label) AS churn_rate
      FROM {_LABELLED_SCORES} GROUP BY 1, 2)
"""

METRICS_BY_SEGMENT = f"""
SELECT model, contract, tenure_group, count(*) AS n, sum(label)::BIGINT AS positives, {_auc_sql()} AS auc,
       coalesce(avg(label) FILTER (score >= 0.5), 0) AS "precision",
       coalesce(avg((score >= 0.5)::INT) FILTER (label = 1), 0) AS recall
FROM (SELECT *, {_midrank_sql("model, contract, tenure_group")} AS midrank FROM {_LABELLED_SCORES} JOIN {CUSTOMERS} USING (customerid))
GROUP BY model, contract, tenure_group
"""

_NEWEST = f"""(
    SELECT * FROM {_VALID_SCORES} WHERE customerid <> ''
    QUALIFY row_number() OVER (PARTITION BY model, customerid ORDER BY scored_at DESC, score_id DESC) = 1)"""
_ACTIVE_CUSTOMERS = f"""(
    SELECT * FROM {CUSTOMERS}
    LEFT JOIN (SELECT customerid, score FROM {_NEWEST} WHERE model = 'primary') USING (customerid)
    WHERE churn = 'No' AND isfinite(monthlycharges))"""

HIGH_RISK_CUSTOMERS = f"""
SELECT model, (row_number() OVER (PARTITION BY model ORDER BY score DESC, customerid))::INTEGER AS risk_rank,
       customerid, score, scored_at
FROM {_NEWEST} QUALIFY risk_rank <= 100
"""

RETENTION_TARGETS_BY_AREA = f"""
SELECT servicearea,
       (row_number() OVER (PARTITION BY servicearea ORDER BY score * monthlycharges DESC, customerid))::INTEGER
           AS call_rank,
       customerid, score, monthlycharges, score * monthlycharges AS expected_loss
FROM {_ACTIVE_CUSTOMERS} WHERE score IS NOT NULL QUALIFY call_rank <= 25
"""

REVENUE_AT_RISK = f"""
SELECT contract, tenure_group, count(*) AS customers, count(score) AS scored,
       count(*) FILTER (score >= 0.5) AS high_risk,
       sum(monthlycharges) AS monthly_revenue, coalesce(sum(score), 0) AS expected_churners,
       coalesce(sum(score * monthlycharges), 0) AS revenue_at_risk
FROM {_ACTIVE_CUSTOMERS} GROUP BY contract, tenure_group
"""

SCORES_WITH_STATE_AT_SCORING = f"""
WITH states AS (
    SELECT customerid, 'update' AS source, landed_at, changed_at, update_id, contract, tenure_group, monthlycharges
    FROM {UPDATES}
    UNION ALL
    SELECT customerid, 'extract', '-infinity'::TIMESTAMPTZ, NULL, NULL, contract, tenure_group, monthlycharges
    FROM {CUSTOMERS})
SELECT score_id, coalesce(source, 'none') AS state_source, update_id, contract, tenure_group, monthlycharges
FROM (SELECT DISTINCT score_id, nullif(trim(customerid, ' '), '') AS id, scored_at FROM score_log)
LEFT JOIN states ON customerid = id AND landed_at <= scored_at
QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
"""
