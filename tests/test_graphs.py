"""Tests comparing graph operators with pure-Python reference implementations."""

import random
from collections import defaultdict

import pytest

from ledgerloom.operators.graphs import connected_components, paths_to_root
from tests.support import assert_same_rows, frame


@pytest.mark.parametrize("edges_per_task", [1_000_000, 150])
def test_connected_components_of_chain_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(11)
    nodes = [f"n{i}" for i in range(1300)] + ["", "é", " "]
    rng.shuffle(nodes)
    chain = nodes[:500]
    star = nodes[500:1000]
    random_nodes = nodes[1000:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    edges += [(rng.choice(random_nodes), rng.choice(random_nodes)) for _ in range(170)]

    component_by_node = {name: {name} for name in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = {
        frozenset(members) for members in component_by_node.values() if len(members) > 1
    }

    edges_df = frame(
        spark, "src string, dst string", edges + edges[:50] + [(chain[0], None)]
    )
    labels = connected_components(edges_df, edges_per_task).collect()
    actual = defaultdict(set)
    for node, component in labels:
        actual[component].add(node)
    assert {frozenset(members) for members in actual.values()} == expected
    assert len(labels) == sum(map(len, expected))


def test_final_pass_runs_as_single_task_regardless_of_shuffle_partitioning(
    spark, monkeypatch
):
    edges_df = spark.range(200, numPartitions=4).selectExpr(
        "id AS src", "id + 1 AS dst"
    )
    monkeypatch.setattr(
        type(edges_df), "repartitionByRange", lambda df, *_: df.repartition(5)
    )
    labels = connected_components(edges_df).collect()
    assert (len(labels), len({row.component for row in labels})) == (201, 1)


@pytest.mark.parametrize("depth", [3, 4, 5, 24, 25, 700])
def test_paths_to_root_handles_arbitrary_depth_and_cycles(spark, depth):
    parents = {node: node - 1 for node in range(1, depth + 1)}
    parents |= {leaf: 1 for leaf in range(2000, 2100)}
    parents |= {3000: 3001, 3001: 3002, 3002: 3000, 3003: 3000, 3004: 3003}

    expected = []
    for node in parents:
        path = [node]
        while path[-1] in parents and len(path) <= len(parents):
            path.append(parents[path[-1]])
        result = (
            (None,) * 3
            if path[-1] in parents
            else (path[-1], len(path) - 1, sum(path[:-1]))
        )
        expected.append((node, node, *result))

    edges = [(node, parent, node) for node, parent in parents.items()]
    paths_df = paths_to_root(
        frame(spark, "node bigint, parent bigint, weight bigint", edges)
    )
    assert_same_rows(paths_df.collect(), expected)
