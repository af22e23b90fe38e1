"""Validate terminal nodes, connected components, nearest targets and descendant aggregates against brute force."""

from collections import defaultdict
from decimal import Decimal
from random import Random
from unittest.mock import Mock, create_autospec

import pytest

from nightload.operators.graph import (
    connected_components,
    find_terminal_nodes,
    find_nearest_target,
)
from nightload.operators.hierarchy import aggregate_descendants
from nightload.sources.scratch import Scratch
from tests.support import count_rows, frame

EDGE_SCHEMA = "node bigint, target bigint"


def _generate_parent_map(seed: int, cycle_lengths: list[int]) -> dict[int, int]:
    """Build a parent map with shuffled IDs: a 70-node chain, cycles of the given lengths, and trees attached to both."""
    rng = Random(seed)
    nodes = rng.sample(range(-50, 250), 300)
    parents, offset = dict(zip(nodes[1:70], nodes)), 70
    for length in cycle_lengths:
        cycle, offset = nodes[offset : offset + length], offset + length
        parents.update(zip(cycle, cycle[1:] + cycle[:1]))
    parents.update((nodes[i], rng.choice(nodes[:i])) for i in range(offset, 280))
    return parents


def _get_ancestors(parents: dict[int, int], node: int) -> list[int]:
    path = [node]
    while path[-1] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path[1:]


@pytest.mark.parametrize(
    "loops", [[], [1, 2, 3, 8, 21]], ids=["without loops", "with loops"]
)
def test_terminal_node_is_first_node_without_outgoing_edge(spark, loops):
    parents = _generate_parent_map(1, loops)

    def get_terminal_and_hops(node):
        path = [node, *_get_ancestors(parents, node)]
        return (None, None) if path[-1] in parents else (path[-1], len(path) - 1)

    assert count_rows(
        find_terminal_nodes(frame(spark, EDGE_SCHEMA, parents.items()))
    ) == count_rows((node, *get_terminal_and_hops(node)) for node in parents)


@pytest.fixture
def passes(monkeypatch) -> Mock:
    materialize_spy = create_autospec(
        Scratch.materialize_and_count, side_effect=Scratch.materialize_and_count
    )
    monkeypatch.setattr(Scratch, "materialize_and_count", materialize_spy)
    return materialize_spy


@pytest.mark.parametrize("steps", [(1, 2), (1, 2, 3), (1, 5)])
def test_nearest_target_converges_quickly_on_chain_with_skip_edges(
    spark, passes, steps
):
    edges = [
        (node, node - step, node == step)
        for node in range(256)
        for step in steps
        if node >= step
    ]
    hops = [0]
    for node in range(1, 256):
        hops.append(1 + min(hops[node - step] for step in steps if node >= step))
    result_df = find_nearest_target(
        frame(spark, f"{EDGE_SCHEMA}, is_goal boolean", edges)
    )
    assert count_rows(result_df) == count_rows(
        (node, 0, hops[node]) for node in range(1, 256)
    )
    assert passes.call_count <= 12


def test_nearest_target_converges_quickly_on_bidirectional_chain(spark, passes):
    edges_df = spark.range(1, 500).selectExpr(
        "id AS node", "explode(array(id - 1, id + 1)) AS target"
    )
    result_df = find_nearest_target(edges_df.selectExpr("*", "target = 0 AS is_goal"))
    assert count_rows(result_df) == count_rows(
        (node, 0, node) for node in range(1, 500)
    )
    assert passes.call_count <= 10


def test_terminal_nodes_converge_quickly_on_long_chain(spark, passes):
    result_df = find_terminal_nodes(
        spark.range(1, 4000).selectExpr("id AS node", "id - 1 AS target")
    )
    assert count_rows(result_df) == count_rows(
        (node, 0, node) for node in range(1, 4000)
    )
    assert passes.call_count <= 7


@pytest.mark.parametrize(
    "loops",
    [[], [1, 2, 3, 8, 21], [130]],
    ids=["without loops", "short loops", "long loop"],
)
def test_descendants_are_counted_once_even_in_cycles(spark, loops):
    parents = _generate_parent_map(2, loops)
    amounts = {node: Decimal(node) / 4 for node in range(-50, 250)}
    descendant_depths = defaultdict(dict)
    for node in parents:
        for distance, ancestor in enumerate(_get_ancestors(parents, node), start=1):
            descendant_depths[ancestor][node] = distance
    rows = [(node, parents.get(node), amount) for node, amount in amounts.items()]
    totals_df = aggregate_descendants(
        frame(spark, "node bigint, parent bigint, amount decimal(28,4)", rows)
    )
    assert count_rows(totals_df) == count_rows(
        (
            node,
            sum(amounts[descendant] for descendant in depths),
            len(depths),
            max(depths.values()),
        )
        for node, depths in descendant_depths.items()
    )


def test_components_are_labeled_with_minimum_node_id(spark):
    rng = Random(3)
    path = rng.sample(range(120), 120)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 540)),
        (700, 700),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    components = {node: {node} for edge in edges for node in edge}
    for node, target in edges:
        merged = components[node] | components[target]
        components.update(dict.fromkeys(merged, merged))
    assert count_rows(
        connected_components(frame(spark, EDGE_SCHEMA, edges))
    ) == count_rows(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


@pytest.mark.parametrize("shortcuts", [15, 200])
def test_nearest_target_minimizes_hops_and_breaks_ties_by_lowest_id(spark, shortcuts):
    rng = Random(shortcuts)
    edges = list(_generate_parent_map(4, [2, 3, 9]).items())
    goals = {edges[0][1], *rng.sample(range(-50, 250), 6)}
    edges += [
        (rng.randrange(-50, 250), rng.randrange(-50, 250)) for _ in range(shortcuts)
    ]
    edges = [(node, target) for node, target in edges + edges[:9] if node not in goals]
    nearest = {goal: (0, goal) for goal in goals}
    for _ in range(300):
        for node, target in edges:
            if target in nearest:
                nearest[node] = min(
                    nearest.get(node, (999, 0)),
                    (nearest[target][0] + 1, nearest[target][1]),
                )
    result_df = find_nearest_target(
        frame(
            spark,
            f"{EDGE_SCHEMA}, is_goal boolean",
            [(*edge, edge[1] in goals) for edge in edges],
        )
    )
    assert count_rows(result_df) == count_rows(
        (node, goal, hops) for node, (hops, goal) in nearest.items() if hops
    )
