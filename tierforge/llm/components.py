"""Connected components via large-star and small-star steps (Kiveris et al., 2014), interleaved with local contraction."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGE_SCHEMA = "node long, parent long"
# Number of edges that a task buffers before contracting them.
EDGES_PER_BATCH = 1 << 20


def connected_components(
    edges: DataFrame, save: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Map each node in the ``(node, parent)`` edges to its component's minimum node, which has no row of its own.

    The iteration count is logarithmic in component size, and ``save`` materializes each iteration. Adjacency lists are
    never collected, so a high-degree node only goes through a partial min aggregation and a join.
    """
    while True:
        edges = save(
            edges.hint("rebalance", "node").mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        if _is_star_forest(edges):
            return edges
        grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
        relinked = save(
            edges.join(grandparents, "parent", "left").select(
                "node", F.coalesce("least", "parent").alias("parent")
            )
        )
        new_node = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
            F.col("parent")
        )
        edges = relinked.join(_get_min_parents(relinked), "node").select(
            new_node.alias("node"), F.col("least").alias("parent")
        )


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return edges from each non-root node to the minimum node in its component, preserving connectivity."""
    node_ids, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    parents = np.arange(len(node_ids))
    while ((roots := parents[endpoints])[0] != roots[1]).any():
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
    has_parent = node_ids[parents] < node_ids
    return pa.record_batch(
        {"node": node_ids[has_parent], "parent": node_ids[parents[has_parent]]}
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_edges = [np.empty((2, 0), np.int64)], 0
    for batch in batches:
        buffer.append(np.stack([batch["node"], batch["parent"]]))
        if (n_edges := n_edges + len(batch)) >= EDGES_PER_BATCH:
            yield build_star_edges(*np.hstack(buffer))
            buffer, n_edges = buffer[:1], 0
    yield build_star_edges(*np.hstack(buffer))


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one parent and every parent is a root."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (node, upward)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("upward").alias("parents"), F.count("*").alias("links")
    )
    return degrees.filter("parents > 0 AND links > 1").count() == 0
