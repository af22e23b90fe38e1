"""Rollups over all descendants in a parent-child table, without building the transitive closure."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nightload.operators.joins import lookup
from nightload.operators.sequences import Sequences, preceding_max
from nightload.operators.sets import union_all
from nightload.sources.scratch import materialize_and_count


def aggregate_descendants(nodes: DataFrame) -> DataFrame:
    """Return the ``total`` amount, count (``size``) and maximum ``depth`` of each non-leaf node's descendants.

    ``nodes`` has one row per ``node``, with its ``parent`` and ``amount``, and is scanned more than once.
    Each descendant is counted once, and a node is never its own descendant, even in a cycle.

    Each node starts with the totals of its children. In each iteration, a node that has aggregated k levels
    sends its partial totals to the ancestor k levels up, doubling the depth covered (pointer jumping).
    """
    children = nodes.where("node <> parent")
    child_totals = _sum_partial_totals(
        children.selectExpr(
            "parent AS node", "amount AS total", "1L AS size", "1L AS depth"
        )
    )
    state = child_totals.join(
        children.selectExpr("node", "parent AS ancestor"), "node", "left"
    )
    state, counts = materialize_and_count(
        state.selectExpr("*", "node AS least_node", "0L AS least_hops"),
        climbing="ancestor IS NOT NULL",
    )
    converged = []
    jump_distance = 1
    prev_receiver_count = None
    while counts["climbing"]:
        next_state, counts = materialize_and_count(
            _pointer_jump(state, jump_distance),
            climbing="ancestor IS NOT NULL",
            receivers="received",
            lowered="lowered",
        )
        converged.append(next_state.where("ancestor IS NULL AND NOT received"))
        state = next_state.where("ancestor IS NOT NULL OR received")
        # If the same nodes receive totals in two consecutive iterations, they are exactly the nodes on cycles.
        if counts["receivers"] == prev_receiver_count and not counts["lowered"]:
            acyclic_totals = union_all(
                [state.where("NOT received"), *converged]
            ).select(*child_totals.columns)
            return acyclic_totals.unionByName(
                _aggregate_cycles(state.where("received"), children, acyclic_totals)
            )
        jump_distance = 2 * jump_distance
        prev_receiver_count = counts["receivers"]
    return union_all([state, *converged]).select(*child_totals.columns)


def _sum_partial_totals(partial_totals: DataFrame, *extra_aggregates: str) -> DataFrame:
    aggregates = (
        "sum(total) AS total",
        "sum(size) AS size",
        "max(depth) AS depth",
        *extra_aggregates,
    )
    return partial_totals.groupBy("node").agg(*map(expr, aggregates))


def _pointer_jump(state: DataFrame, jump_distance: int) -> DataFrame:
    """Return the state after one iteration. Each node also tracks the smallest node on its ancestor path so far."""
    ancestor_state = state.selectExpr(
        "node AS ancestor", "struct(ancestor, least_node, least_hops) AS above"
    )
    advanced = lookup(
        state.where("ancestor IS NOT NULL"), ancestor_state, "ancestor"
    ).selectExpr(
        "node",
        "total",
        "size",
        "depth",
        "above.ancestor",
        "least(least_node, above.least_node) AS least_node",
        f"if(above.least_node < least_node, above.least_hops + {jump_distance}, least_hops) AS least_hops",
        "above.least_node < least_node AS lowered",
    )
    inactive = state.where("ancestor IS NULL").drop("received", "lowered")
    propagated = state.where("ancestor IS NOT NULL").selectExpr(
        "ancestor AS node",
        "total",
        "size",
        f"depth + {jump_distance} AS depth",
        "true AS received",
    )
    partial_totals = advanced.unionByName(
        inactive, allowMissingColumns=True
    ).unionByName(propagated, allowMissingColumns=True)
    state_aggregates = (
        f"max({column}) AS {column}"
        for column in ("ancestor", "least_node", "least_hops", "lowered")
    )
    return _sum_partial_totals(
        partial_totals, *state_aggregates, "count(received) > 0 AS received"
    )


def _aggregate_cycles(
    cycle_nodes: DataFrame, children: DataFrame, acyclic_totals: DataFrame
) -> DataFrame:
    """Compute totals for nodes on cycles, whose descendants are the rest of the cycle and all attached subtrees.

    A cycle is identified by its smallest node, and ``place`` is a node's distance in hops to that node. A subtree
    attached at an earlier position reaches a node only by wrapping around the cycle.
    """
    positions = cycle_nodes.selectExpr(
        "node", "least_node AS loop", "least_hops AS place"
    )
    cycle_children = lookup(
        children, positions.selectExpr("node AS parent"), "parent", "semi"
    )
    subtree_roots = cycle_children.join(positions, "node", "anti").join(
        acyclic_totals, "node", "left"
    )
    subtree_totals = _sum_partial_totals(
        subtree_roots.selectExpr(
            "parent AS node",
            "amount + coalesce(total, 0) AS total",
            "1 + coalesce(size, 0) AS size",
            "1 + coalesce(depth, 0) AS depth",
        )
    )
    members = (
        positions.join(children, "node")
        .join(subtree_totals, "node", "left")
        .selectExpr(
            "node",
            "loop",
            "place",
            "amount",
            "total",
            "size",
            "place + coalesce(depth, 0) AS farthest",
        )
    )
    cycle_totals = members.groupBy("loop").agg(
        expr("sum(amount) + coalesce(sum(total), 0) AS loop_total"),
        expr("count(*) + coalesce(sum(size), 0) AS loop_size"),
        expr("count(*) AS loop_length"),
        expr("max(farthest) AS loop_farthest"),
    )
    with_preceding_max = (
        Sequences.of(members, "loop", "place")
        .add(earlier_farthest=preceding_max("farthest"))
        .rows()
    )
    return lookup(with_preceding_max, cycle_totals, "loop").selectExpr(
        "node",
        "loop_total - amount AS total",
        "loop_size - 1 AS size",
        "greatest(loop_farthest, earlier_farthest + loop_length) - place AS depth",
    )
