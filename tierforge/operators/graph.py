"""Cycle-safe recursive graph queries with no depth limit.

Both queries double the path length in each iteration, so a chain of a million edges takes twenty iterations. Each
iteration is materialized to the shared checkpoint directory and checks for convergence in the same job.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierforge.functions.basic import all_of
from tierforge.operators.fan_out import join_many_to_many
from tierforge.operators.lookups import join_lookup
from tierforge.tables.scratch import materialize, materialize_with_metrics


def resolve_hierarchy(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """Compute the ``root_id``, ``depth`` and ``descendant_count`` of each node.

    A node whose parent is null or unknown is a root. All three columns are null for a node that is part of a cycle
    or descends from one.
    """
    edges = materialize(
        nodes.select(F.col(node).alias("node"), F.col(parent).alias("parent"))
    )
    parent_lookup = edges.select(
        F.col("node").alias("parent"), F.col("node").alias("ancestor")
    )
    with_ancestors = join_lookup(
        edges.filter("parent IS NOT NULL"), parent_lookup, ["parent"]
    )
    is_root = F.col("ancestor").isNull()
    state = with_ancestors.unionByName(
        edges.filter("parent IS NULL"), allowMissingColumns=True
    ).select(
        "node",
        "ancestor",
        F.when(is_root, F.col("node")).alias("root_id"),
        F.when(is_root, 0).alias("depth"),
        F.lit(1).cast("bigint").alias("covered"),
    )
    span, prev_unresolved_count = 1, None
    while True:
        state, metrics = materialize_with_metrics(state, climbing=F.count("ancestor"))
        # If an iteration resolves no new nodes, the remaining ones must be in a cycle or descend from one.
        if metrics["climbing"] in (0, prev_unresolved_count):
            break
        state = _double_ancestor_span(state, span)
        span = 2 * span
        prev_unresolved_count = metrics["climbing"]
    descendant_count = F.when(F.col("root_id").isNotNull(), F.col("covered") - 1)
    return state.select(
        F.col("node").alias(node),
        "root_id",
        "depth",
        descendant_count.alias("descendant_count"),
    )


def transitive_closure(
    edges: DataFrame, source: str, target: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Return every ``target`` reachable from each ``source`` within its ``scope``, with the shortest ``distance``."""
    path_keys = [*scope, source, target]
    paths = materialize(
        edges.select(*path_keys).distinct().withColumn("distance", F.lit(1))
    )
    join_keys = [(F.col(f"head.{name}"), F.col(f"tail.{name}")) for name in scope]
    join_keys.append((F.col(f"head.{target}"), F.col(f"tail.{source}")))
    span, frontier = 1, paths
    while True:
        # Any shortest path longer than the span has a prefix that is a shortest path of exactly that length.
        prefixes = frontier.filter(F.col("distance") == span).alias("head")
        extended_paths = join_many_to_many(
            prefixes,
            paths.alias("tail"),
            join_keys,
            all_of(head_key == tail_key for head_key, tail_key in join_keys),
        )
        paths_by_endpoints = extended_paths.groupBy(
            *(f"head.{name}" for name in (*scope, source)), f"tail.{target}"
        )
        new_paths = paths_by_endpoints.agg(
            (F.min("tail.distance") + span).alias("distance")
        ).join(paths, path_keys, "left_anti")
        span *= 2
        frontier, metrics = materialize_with_metrics(
            new_paths, open=F.count_if(F.col("distance") == span)
        )
        paths = paths.unionByName(frontier)
        if not metrics["open"]:
            return paths


def _double_ancestor_span(state: DataFrame, span: int) -> DataFrame:
    """Run one pointer-jumping step, doubling the span.

    ``ancestor`` is the node ``span`` levels up, or null if the root is closer; only then are ``root_id`` and
    ``depth`` set. ``covered`` counts the node itself and its descendants fewer than ``span`` levels below.
    """
    unresolved = state.filter("ancestor IS NOT NULL").select(
        "node", F.col("ancestor").alias("via"), "covered"
    )
    ancestors = state.select(
        F.col("node").alias("via"),
        "ancestor",
        "root_id",
        (F.col("depth") + span).alias("depth"),
    )
    next_state = (
        unresolved.join(ancestors, "via")
        .drop("via")
        .unionByName(state.filter("ancestor IS NULL"))
    )
    count_increments = unresolved.groupBy(F.col("via").alias("node")).agg(
        F.sum("covered").alias("gain")
    )
    joined = next_state.join(count_increments, "node", "left")
    return joined.withColumn("covered", F.col("covered") + F.zeroifnull("gain")).drop(
        "gain"
    )
