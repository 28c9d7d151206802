"""Test that processing a tree level adds little garbage collection overhead between worker tasks."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

LEVEL_SCRIPT = """
import gc
import numpy as np
from keepline.models import row_blocks

library = [[] for _ in range(50_000)]
blocks = row_blocks.blocks_of([np.array([[0, 1, 5], [1, 0, 6], [1, 0, 7]], np.uint32)], [[2]])
print(row_blocks.histograms(blocks, [[2]], np.ones((1, 2), bool), 1, 1.0).tolist(), len(gc.get_objects()) < 20_000)
"""


def test_gc_skips_loaded_libraries_after_each_level():
    repo_root = Path(__file__).parents[1]
    worker = subprocess.run(
        [sys.executable, "-c", LEVEL_SCRIPT],
        cwd=repo_root,
        capture_output=True,
        text=True,
    )
    assert worker.stdout.strip() == "[[(1+2j), (2-4j)]] True", worker.stderr
