"""Test the hierarchy traversal operators against a pure Python reference implementation."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, nullifzero

from millbook.operators import hierarchy
from tests.support import collect_rows


def make_cyclic_hierarchy():
    """Build chains and cycles sized around each pass's depth limit, plus tails, a wide tree and a random graph."""
    rng, parents = random.Random(5), {}
    for length in (1, 2, 3, 4, 5, 12, 15, 16, 17, 48, 64, 65):
        for shape, head_parent in {
            "chain": None,
            "orphan": "lost",
            "loop": f"loop{length}-{length - 1}",
        }.items():
            parents |= {
                f"{shape}{length}-{n}": f"{shape}{length}-{n - 1}" if n else head_parent
                for n in range(length)
            }
        parents |= {
            f"a-tail{length}-{n}": f"a-tail{length}-{n - 1}" if n else f"loop{length}-0"
            for n in range(7)
        }
    parents |= {f"wide-{n}": "chain5-3" for n in range(100)}
    return parents | {f"tangle-{n}": f"tangle-{rng.randrange(200)}" for n in range(200)}


HIERARCHIES = {
    "tangled": make_cyclic_hierarchy(),
    "deep chain": {f"n{n}": f"n{n - 1}" if n else None for n in range(1100)},
    "only a loop": {f"n{n}": f"n{(n + 1) % 20}" for n in range(20)},
    "only roots": {"a": None, "b": None},
}


def get_ancestor_path(parents, node):
    """Return the node and its distinct ancestors, nearest first."""
    path = {}
    while node in parents and node not in path:
        path[node] = None
        node = parents[node]
    return list(path)


@pytest.fixture(params=HIERARCHIES, scope="module")
def forest(request, spark):
    parents = HIERARCHIES[request.param]
    weights = {node: position for position, node in enumerate(parents)}
    rows = [(node, parent, weights[node]) for node, parent in parents.items()]
    return (
        parents,
        weights,
        spark.createDataFrame(
            rows, "node string, parent string, weight bigint"
        ).coalesce(2),
    )


def test_find_roots(forest):
    parents, _, nodes_df = forest

    def build_expected_row(node):
        path = get_ancestor_path(parents, node)
        if parents[path[-1]] is None:
            return node, "ROOTED", path[-1], len(path) - 1
        return node, "LOOP" if parents[path[-1]] in parents else "ORPHAN", None, None

    assert collect_rows(hierarchy.find_roots(nodes_df, col("node"))) == sorted(
        map(build_expected_row, parents)
    )


def test_propagate_to_descendants(forest):
    parents, weights, nodes_df = forest
    seeds = {
        node: weight % 3 or None for node, weight in weights.items() if weight % 37 == 0
    }
    nodes_df = nodes_df.withColumn("mark", nullifzero(col("weight") % 3))
    inherited = collect_rows(
        hierarchy.propagate_to_descendants(nodes_df, col("weight") % 37 == 0, "mark")
    )
    assert len(inherited) == len(set(inherited))
    assert set(inherited) == {
        (node, seeds[ancestor])
        for node in parents
        for ancestor in get_ancestor_path(parents, node)
        if ancestor in seeds
    }


def test_aggregate_subtrees(forest):
    parents, weights, nodes_df = forest
    subtree_weights = defaultdict(list)
    for node, weight in weights.items():
        for ancestor in get_ancestor_path(parents, node):
            subtree_weights[ancestor].append(weight)
    totals_df = hierarchy.aggregate_subtrees(
        nodes_df.withColumn("heaviest", col("weight")), ["weight"], ["heaviest"]
    )
    assert collect_rows(totals_df, "node", "weight", "heaviest") == sorted(
        (n, sum(w), max(w)) for n, w in subtree_weights.items()
    )


def test_self_referencing_node_is_not_a_leaf_and_is_expanded_once(spark):
    nodes_df = spark.createDataFrame(
        [("a", "a"), ("b", "a"), ("c", "b"), ("d", None)], "node string, parent string"
    )
    seeds_df = spark.createDataFrame([("a", 1), ("b", 2)], "node string, plan int")
    assert collect_rows(hierarchy.find_leaves(nodes_df, nodes_df), "node") == [
        ("c",),
        ("d",),
    ]
    assert collect_rows(
        hierarchy.expand_to_children(seeds_df, nodes_df), "plan", "node"
    ) == [(1, "a"), (1, "b"), (2, "b"), (2, "c")]
