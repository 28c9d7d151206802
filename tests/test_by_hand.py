"""Test reports against hand-computed results on small tables, independently of the reference SQL."""

from __future__ import annotations

import math

import pytest

from keepline.cli import get_named_queries
from tests.support import day, write_tables

QUERIES = get_named_queries()

# Model a ranks five of the six (churned, retained) pairs correctly; model b always scores 0.5.
LABELS = [1, 1, 0, 1, 0]
SCORES_OF_A = [0.9, 0.8, 0.6, 0.4, 0.2]
SCORE_LOG = [
    {
        "score_id": start_id + n,
        "customerid": f"C{n}",
        "model": model,
        "scored_at": day(5),
        "score": score,
        "label": label,
    }
    for start_id, model, scores in [(0, "a", SCORES_OF_A), (10, "b", [0.5] * 5)]
    for n, (label, score) in enumerate(zip(LABELS, scores))
]
CUSTOMERS = [
    {"customerid": f"C{n}", "contract": contract, "tenure": tenure, "churn": churn}
    for n, (contract, tenure, churn) in enumerate(
        zip("MMMA", "1233", ["Yes", "No", "Yes", "No"])
    )
]
# C0 changes contract twice; the second change arrives late, after the scoring run.
UPDATES = [
    {
        "update_id": n,
        "customerid": "C0",
        "changed_at": day(n),
        "landed_at": day(landed_day),
        "contract": contract,
        "churn": churn,
    }
    for n, (landed_day, contract, churn) in enumerate(
        [(1, "M", "No"), (2, "A", "No"), (9, "T", "Yes")], start=1
    )
]
# Single tree: short tenure adds 1 to the root value, and a monthly contract then adds another 2.
NODES = [
    {
        "tree_no": 1,
        "node_no": 1,
        "feature": "tenure",
        "threshold": 2.5,
        "missing_left": True,
        "node_value": 0.0,
    },
    {
        "tree_no": 1,
        "node_no": 2,
        "feature": "contract_M",
        "threshold": 0.5,
        "missing_left": True,
        "node_value": 1.0,
    },
    *(
        {"tree_no": 1, "node_no": node, "node_value": value}
        for node, value in [(3, -1.0), (4, 0.0), (5, 3.0)]
    ),
]

# DeLong placement values are 1, 1 and 1/2 for churned customers, and 2/3 and 1 for retained customers.
EXPECTED_STANDARD_ERROR = math.sqrt((1 / 12) / 3 + (1 / 18) / 2)
# Smoothed proportions of contracts A, M and T in the baseline extract and in the latest updates.
EXPECTED_PSI = sum(
    (c - b) * math.log(c / b)
    for b, c in [(1.5 / 5.5, 0.2), (3.5 / 5.5, 0.2), (0.5 / 5.5, 0.6)]
)

CASES = {
    "compare_models": ("true", [("a", "b", 5, 2, 1, 1, 1, 5 / 6, 0.5)]),
    "auc_confidence_interval": (
        "model = 'a'",
        [
            (
                "a",
                3,
                2,
                5 / 6,
                EXPECTED_STANDARD_ERROR,
                5 / 6 - 1.96 * EXPECTED_STANDARD_ERROR,
                1.0,
            )
        ],
    ),
    "gains_by_decile": (
        "model = 'b' OR decile IN (3, 5)",
        [
            ("a", 3, 1, 1, 0.8, 5 / 3, 2 / 3),
            ("a", 5, 1, 0, 0.6, 0.0, 2 / 3),
            ("b", 1, 5, 3, 0.5, 1.0, 1.0),
        ],
    ),
    "threshold_for_target_recall": (
        "model = 'a' AND target_pct <= 70",
        [("a", 60, 0.8, 2, 2, 2 / 3, 1.0), ("a", 70, 0.4, 4, 3, 1.0, 0.75)],
    ),
    "riskiest_segments": (
        "segment_rank <= 3",
        [
            (1, "contract=M", 3, 2, 2 / 3, 4 / 3),
            (2, "contract=M & tenure_group=0-1yr", 3, 2, 2 / 3, 4 / 3),
            (3, "tenure_group=0-1yr", 4, 2, 0.5, 1.0),
        ],
    ),
    "churn_driver_ranking": (
        "column_name IN ('contract', 'gender')",
        [("contract", 2, 4 / 3, math.sqrt(1 / 3)), ("gender", 1, 0.0, 0.0)],
    ),
    "feature_drift": ("column_name = 'contract'", [("contract", 3, 1, EXPECTED_PSI)]),
    "retention_curve": (
        "contract = 'M'",
        [
            ("M", 1, 3, 1, 1 / 3, 2 / 3),
            ("M", 2, 2, 0, 0.0, 2 / 3),
            ("M", 3, 1, 1, 1.0, 0.0),
        ],
    ),
    "contract_switch_churn": (
        "true",
        [("A", "T", 1, 1, 1, 1, 1.0), ("M", "A", 1, 1, 1, 0, 0.0)],
    ),
    "scores_with_state_at_scoring": (
        "score_id IN (0, 1, 4)",
        [
            (0, "update", 2, "A", "5+yr", None),
            (1, "extract", None, "M", "0-1yr", None),
            (4, "none", *[None] * 4),
        ],
    ),
    "explain_stored_scores": (
        "customerid > 'C0'",
        [("C1", 1, "contract", 2.0), ("C1", 2, "tenure", 1.0)],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_report_matches_hand_computed_result(spark, tmp_path, name):
    tables = {
        "raw_customers": CUSTOMERS,
        "customer_updates": UPDATES,
        "score_log": SCORE_LOG,
        "model_nodes": NODES,
    }
    data_dir = write_tables(tmp_path, **tables)
    predicate, expected = CASES[name]
    actual = sorted(
        map(tuple, QUERIES[name](spark, data_dir).filter(predicate).collect())
    )
    assert actual == [pytest.approx(row) for row in expected]
