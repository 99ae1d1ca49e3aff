import random

from tests.support import assert_rows, create_df
from tierforge.operators.graph import resolve_hierarchy, transitive_closure


def test_resolve_hierarchy_handles_deep_chains_cycles_and_unknown_parents(spark):
    rng = random.Random(1)
    parents = {node: node - 1 for node in range(1, 140)} | {
        0: None,
        200: 999,
        201: 201,
        202: 203,
        203: 202,
    }
    parents |= {
        node: rng.choice([*parents, *range(300, node), *[202] * 20])
        for node in range(300, 380)
    }

    def get_path_to_root(node):
        path = [node]
        while parents[path[-1]] in parents:
            if parents[path[-1]] in path:
                return None
            path.append(parents[path[-1]])
        return path

    paths = {node: get_path_to_root(node) for node in parents}
    descendant_counts = {
        node: sum(node in path[1:] for path in paths.values() if path)
        for node in parents
    }
    expected = [
        (
            (node, path[-1], len(path) - 1, descendant_counts[node])
            if path
            else (node, None, None, None)
        )
        for node, path in paths.items()
    ]
    assert_rows(
        resolve_hierarchy(
            create_df(spark, "id int, parent int", parents.items()), "id", "parent"
        ),
        expected,
    )


def test_transitive_closure_matches_breadth_first_search_per_scope(spark):
    rng = random.Random(2)
    edges = [("chain", node, node + 1) for node in range(20)]
    edges += [("tangle", rng.randrange(15), rng.randrange(15)) for _ in range(25)]

    expected = []
    for scope, start in {edge[:2] for edge in edges}:
        distances, frontier = {}, {start}
        for depth in range(1, len(edges)):
            frontier = {
                dst
                for edge_scope, src, dst in edges
                if edge_scope == scope and src in frontier
            } - set(distances)
            distances |= dict.fromkeys(frontier, depth)
        expected += [
            (scope, start, *node_distance) for node_distance in distances.items()
        ]

    assert_rows(
        transitive_closure(
            create_df(spark, "scope string, a int, b int", edges), "a", "b", ["scope"]
        ),
        expected,
    )
