"""Connected components by per-partition edge contraction, followed by large-star and small-star steps.

See Kiveris et al., "Connected components in MapReduce and beyond" (2014). Both star steps are implemented as a
partial aggregate and a join, so the neighbours of a high-degree node are never collected in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least

from keepline.llm.tables import MaterializedTable, materialize_table

EDGES_PER_TASK = 1_000_000


def _contract_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into star graphs with the same connectivity."""
    endpoints = np.hstack(
        [
            np.zeros((2, 0), np.int64),
            *(np.array([*map(np.asarray, batch.columns)]) for batch in batches),
        ]
    )
    nodes, node_indices = np.unique(endpoints.ravel(), return_inverse=True)
    edges = node_indices.reshape(endpoints.shape)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(ancestors := roots[roots], roots):
            roots = ancestors
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = roots != np.arange(len(nodes))
    yield pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )


def _run_star_contraction(edges: MaterializedTable) -> MaterializedTable:
    """Alternate large-star and small-star steps until the edges, directed from larger to smaller id, form stars."""
    while True:
        # Converged when every node with a smaller neighbour has no other neighbour.
        bidirectional_edges = edges.df.union(edges.df.select("root", "node"))
        neighbourhoods = bidirectional_edges.groupBy("node").agg(
            F.min("root").alias("least"), count("*").alias("n")
        )
        node_stats = materialize_table(
            neighbourhoods,
            tangled=count_if((col("least") < col("node")) & (col("n") > 1)),
        )
        if not node_stats.measures["tangled"]:
            return edges
        # Large star: connect each node's larger neighbours to the minimum id in its neighbourhood.
        min_ids = node_stats.for_join().select(
            col("node").alias("root"), least("node", "least").alias("least")
        )
        large_star = materialize_table(
            edges.df.join(min_ids, "root")
            .select("node", col("least").alias("root"))
            .distinct()
        )
        # Small star: connect each node and its smaller neighbours to the minimum id among them.
        min_ids = materialize_table(
            large_star.df.groupBy("node").agg(F.min("root").alias("least"))
        )
        reassigned = large_star.df.join(min_ids.for_join(), "node").filter(
            col("root") != col("least")
        )
        edges = materialize_table(
            min_ids.df.union(reassigned.select("root", "least"))
            .toDF("node", "root")
            .distinct()
        )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> MaterializedTable:
    """Map each ``node`` to ``root``, the smallest id in its component, given edges as two columns of long ids.

    Root nodes have no row of their own. Self-loops and edges with a null endpoint are ignored.
    """
    valid_edges = materialize_table(edges.toDF("a", "b").filter(col("a") != col("b")))
    num_partitions = max(math.ceil(valid_edges.rows / edges_per_task), 1)
    stars = materialize_table(
        valid_edges.df.repartition(num_partitions).mapInArrow(
            _contract_partition_edges, "node long, root long"
        )
    )
    return stars if num_partitions == 1 else _run_star_contraction(stars)
