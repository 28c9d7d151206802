"""Test that lookup-table leaf assignment matches tree traversal."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from keepline.models import tree_walk

NUM_FEATURES = 9
EDGE_CASE_VALUES = np.array(
    [
        -np.inf,
        np.finfo(float).min,
        -1.5,
        -0.0,
        0.0,
        0.5,
        1.0,
        7.0,
        np.finfo(float).max,
        np.inf,
        np.nan,
    ]
)


def random_forest(rng: np.random.Generator, depth: int) -> tree_walk.Forest:
    """Build a forest of randomly shaped trees, including a single-leaf tree and a full tree.

    Thresholds are drawn from the same values as the test rows to exercise boundary comparisons.
    """
    roots, left = [], []
    for tree_idx in range(20):
        roots.append(len(left))
        left.append(len(left))
        queue = [(roots[-1], 0)]
        for node, level in queue:
            if tree_idx and level < depth and (tree_idx == 1 or rng.random() < 0.8):
                left[node] = len(left)
                left += [len(left), len(left) + 1]
                queue += [(left[node], level + 1), (left[node] + 1, level + 1)]
    left = np.array(left)
    thresholds = np.where(
        left == np.arange(len(left)), np.nan, rng.choice(EDGE_CASE_VALUES, len(left))
    )
    return tree_walk.Forest(
        np.array(roots),
        left,
        rng.integers(2 * NUM_FEATURES, size=len(left)),
        thresholds,
        depth,
    )


@pytest.mark.parametrize("depth", [0, 1, 3, 5, 6, 7])
def test_leaf_lookup_matches_tree_traversal(monkeypatch, depth):
    rng = np.random.default_rng(depth)
    forest = random_forest(rng, depth)
    rows = pa.array(rng.choice(EDGE_CASE_VALUES, (5_000, NUM_FEATURES)).tolist())
    lookup_leaves = np.vstack([nodes for _, nodes in forest.leaves(rows)])
    assert (forest._tables(NUM_FEATURES) is not None) == (0 < depth < 7)
    monkeypatch.setattr(tree_walk, "TABLES_FROM_ROWS", 10_000)
    assert (
        lookup_leaves == np.vstack([nodes for _, nodes in forest.leaves(rows)])
    ).all()
