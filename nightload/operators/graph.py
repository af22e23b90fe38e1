"""Iterative graph traversal to arbitrary depth.

Edges are DataFrames with non-null ``node`` and ``target`` columns. Each iteration uses pointer jumping,
so a chain of n edges takes about log n iterations. Every iteration is materialized, which truncates
the query plan and lets progress survive executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from nightload.operators.joins import lookup
from nightload.operators.sets import union_all
from nightload.sources.scratch import Scratch, materialize, materialize_and_count

_JUMPS_PER_PASS = 3

# Pointer jumping within a cycle doubles the path length indefinitely. No acyclic path is this long.
_MAX_PATH_LENGTH = 2**60

# Fan-out limit that bounds per-node state: a node jumps over a branching node only if both are within it.
_FEW_WAYS = 8

# Number of most recently visited nodes tracked for each path.
_TRAIL = 16

_IS_SETTLED = "ways IS NOT NULL AND size(ways) = 0"


def find_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Return each node's terminal node (``target``) and distance to it (``hops``), given one outgoing edge per node.

    A terminal node has no outgoing edge. Both columns are null if the path enters a cycle.
    """
    active = edges.selectExpr("node", "target", "1L AS hops", "false AS has_ended")
    finished, prev_unfinished_count = [], None
    while True:
        paths, counts = materialize_and_count(
            _jump_pointers(active, union_all([active, *finished])),
            unfinished="NOT has_ended",
        )
        active = paths.where("NOT has_ended")
        finished.append(paths.where("has_ended"))
        # The shortest unfinished path always ends in the next iteration, so no progress means only cycles remain.
        if counts["unfinished"] in (0, prev_unfinished_count):
            return (
                union_all(finished)
                .drop("has_ended")
                .unionByName(active.select("node"), allowMissingColumns=True)
            )
        prev_unfinished_count = counts["unfinished"]


def _jump_pointers(active: DataFrame, paths: DataFrame) -> DataFrame:
    """Extend each active path by the path starting at its current target, ``_JUMPS_PER_PASS`` times."""
    next_paths = paths.selectExpr(
        "node AS target", "struct(target, hops, has_ended) AS onward"
    )
    for _ in range(_JUMPS_PER_PASS):
        active = lookup(active, next_paths, "target").selectExpr(
            "node",
            "coalesce(onward.target, target) AS target",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.has_ended, true) AS has_ended",
        )
    return active


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``: the smallest node connected to it, ignoring edge direction.

    The smallest node itself is omitted. Each iteration contracts nodes into their smallest neighbors and keeps
    only the edges between the remaining nodes; two iterations at least halve the nodes that still have edges.
    """
    mappings, superseded = [], []
    with Scratch() as scratch:
        while True:
            oriented_edges = edges.selectExpr(
                "greatest(node, target) AS node", "least(node, target) AS target"
            )
            edges, counts = scratch.materialize_and_count(
                oriented_edges.where("node <> target").distinct(), links="true"
            )
            scratch.release(*superseded)
            superseded = [edges]
            if not counts["links"]:
                components = mappings.pop() if mappings else materialize(edges)
                break
            mapping = find_terminal_nodes(
                edges.groupBy("node").agg(expr("min(target) AS target"))
            ).drop("hops")
            mappings.append(mapping)
            edges = _remap_edge_endpoint(
                _remap_edge_endpoint(edges, "node", mapping), "target", mapping
            )

    while mappings:
        components = _remap_edge_endpoint(mappings.pop(), "target", components).union(
            components
        )
        if len(mappings) > 1:
            components = materialize(components)
    return components.withColumnRenamed("target", "component")


def _remap_edge_endpoint(
    edges: DataFrame, endpoint_col: str, mapping: DataFrame
) -> DataFrame:
    """Replace one endpoint of each edge with the node it was contracted into, if any."""
    joined = lookup(
        edges,
        mapping.selectExpr(f"node AS {endpoint_col}", "target AS _new"),
        endpoint_col,
    )
    return joined.withColumn(endpoint_col, coalesce("_new", endpoint_col)).drop("_new")


def find_nearest_target(edges: DataFrame) -> DataFrame:
    """Return the nearest goal (``target``) and distance to it (``hops``) for each ``node`` that can reach a goal.

    A node may have many edges, and ``is_goal`` marks those whose target is a goal. Ties go to the smallest goal.
    Each node tracks its best goal so far and the candidate paths (``ways``) that could improve on it. Each iteration
    doubles the length of those paths and prunes suboptimal ones, so chains, ladders and other narrow graphs take
    about log n iterations. Where there are many shortest paths, each iteration still makes incremental progress.
    """
    with Scratch() as scratch:
        edges = scratch.materialize(edges.where("node <> target").distinct())
        state, high_fanout_paths = _init_paths(edges)
        state, high_fanout_paths, converged = (
            scratch.materialize(state),
            scratch.materialize(high_fanout_paths),
            [],
        )
        while True:
            converged.append(state.where(_IS_SETTLED))
            active = state.where(f"NOT ({_IS_SETTLED})")
            next_state = _extend_paths(
                active, high_fanout_paths, union_all([active, *converged])
            )
            state, counts = scratch.materialize_and_count(
                next_state, improved="is_new", open=f"NOT ({_IS_SETTLED})"
            )
            if not (counts["improved"] and counts["open"]):
                nodes_with_goal = union_all([state, *converged]).where(
                    "goal IS NOT NULL"
                )
                return materialize(
                    nodes_with_goal.select("node", "goal.target", "goal.hops")
                )


def _init_paths(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each node's initial ``goal`` and ``ways``, plus one row per path for high-fan-out nodes (null ``ways``)."""
    nodes = edges.groupBy("node").agg(
        expr("min(struct(1L AS hops, target)) FILTER (WHERE is_goal) AS goal"),
        expr(f"count_if(NOT is_goal) > {_FEW_WAYS} AS is_crowded"),
    )
    paths = edges.where("NOT is_goal").selectExpr(
        "node", "struct(target, 1L AS hops, array(node) AS trail) AS way"
    )
    high_fanout_paths, low_fanout_paths = (
        lookup(paths, nodes.where("is_crowded"), "node", how)
        for how in ("semi", "anti")
    )
    joined = nodes.join(
        low_fanout_paths.groupBy("node").agg(expr("collect_list(way) AS ways")),
        "node",
        "left",
    )
    state = joined.selectExpr(
        "node",
        "goal",
        "if(is_crowded, NULL, coalesce(ways, array())) AS ways",
        "true AS is_new",
    )
    return state, high_fanout_paths


def _extend_paths(
    state: DataFrame, high_fanout_paths: DataFrame, full_state: DataFrame
) -> DataFrame:
    """Propagate the goal of each path's target, and extend the path by that target's paths if fan-out is low."""
    low_fanout_paths = state.where("ways IS NOT NULL").selectExpr(
        "node", "size(ways) AS width", "explode(ways) AS way"
    )
    paths = low_fanout_paths.unionByName(
        high_fanout_paths, allowMissingColumns=True
    ).selectExpr("*", "way.target")
    extended_paths_sql = f"""transform(ways, next -> struct(
        next.target, way.hops + next.hops AS hops, slice(concat(next.trail, way.trail), 1, {_TRAIL}) AS trail))"""
    can_jump_sql = f"ways IS NOT NULL AND (size(ways) <= 1 OR greatest(width, size(ways)) <= {_FEW_WAYS})"
    candidates = lookup(
        paths,
        full_state.selectExpr("node AS target", "goal", "ways"),
        "target",
        "inner",
    ).selectExpr(
        "node",
        "if(goal IS NULL, NULL, struct(way.hops + goal.hops AS hops, goal.target)) AS goal",
        f"CASE WHEN width IS NULL THEN NULL WHEN {can_jump_sql} THEN {extended_paths_sql} ELSE array(way) END AS ways",
    )
    prev_state = state.selectExpr(
        "node", "goal", "goal AS old_goal", "ways IS NULL AS is_crowded"
    )
    aggregated = (
        candidates.unionByName(prev_state, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            expr("min(goal) AS goal"),
            expr("NOT (min(goal) <=> min(old_goal)) AS is_new"),
            expr(
                "if(bool_or(is_crowded), NULL, sort_array(flatten(collect_list(ways)))) AS ways"
            ),
        )
    )
    pruned_paths_sql = f"""filter(ways, (way, place) ->
        way.hops < coalesce(goal.hops, {_MAX_PATH_LENGTH}) AND way.target <> node
        AND NOT (get(ways, place - 1).target <=> way.target)
        AND NOT exists(ways, other -> array_contains(other.trail, way.target)
            AND other.hops - array_position(other.trail, way.target) < way.hops))"""
    return aggregated.selectExpr(
        "node", "goal", f"{pruned_paths_sql} AS ways", "is_new"
    )
