"""Product transfer lineage and plan membership, traversed to any depth. The product job follows only one hop."""

from pyspark.sql import DataFrame, SparkSession

from nightload.operators.graph import find_terminal_nodes, find_nearest_target
from nightload.operators.joins import lookup
from nightload.plans.product.kinds import with_plan_flag
from nightload.sources.staging import Staging

_OUTCOME_SQL = "CASE WHEN target IS NULL THEN 'loop' WHEN is_original THEN 'complete' ELSE 'broken' END"


def plan_transfer_lineage(spark: SparkSession, source: str) -> DataFrame:
    """Trace each transferred product back to its origin.

    The outcome is 'complete' if the chain ends at a product that was not transferred, 'broken' if it ends at one
    whose predecessor is missing, and 'loop', with a null origin, if it enters a cycle.
    """
    products = Staging(spark, source).extract("prod")
    transfers = products.where("trans_prod_id IS NOT NULL").selectExpr(
        "prod_id AS node", "trans_prod_id AS target"
    )
    origins = products.selectExpr(
        "prod_id AS target",
        "prod_ofr_id",
        "frst_actv_date",
        "trans_prod_id IS NULL AS is_original",
    )
    terminal_nodes = find_terminal_nodes(lookup(transfers, origins, "target", "semi"))
    orphans = lookup(transfers, origins, "target", "anti").selectExpr(
        "node", "node AS target", "0L AS hops"
    )
    return lookup(terminal_nodes.union(orphans), origins, "target").selectExpr(
        "node AS prod_id",
        "target AS origin_prod_id",
        "prod_ofr_id AS origin_ofr_id",
        "frst_actv_date AS origin_actv_date",
        "int(hops) AS hops",
        f"{_OUTCOME_SQL} AS outcome",
    )


def product_nearest_plan(spark: SparkSession, source: str) -> DataFrame:
    """Return each product's nearest plan via parent and relation edges, and the hop count. Plans map to themselves."""
    staging = Staging(spark, source)
    products = with_plan_flag(staging.extract("prod"), staging).withColumnRenamed(
        "prod_id", "node"
    )
    non_plans = products.where("NOT is_plan")
    relations = staging.source("prod_rel").selectExpr(
        "prod_id2 AS node", "prod_id1 AS target"
    )
    edges = non_plans.selectExpr("node", "prnt_prod_id AS target").union(
        lookup(relations, non_plans, "node", "semi")
    )
    targets = products.selectExpr("node AS target", "is_plan AS is_goal")
    nearest_plans = find_nearest_target(
        lookup(edges.where("target IS NOT NULL"), targets, "target", "inner")
    )
    return products.join(nearest_plans, "node", "left").selectExpr(
        "node AS prod_id",
        "if(is_plan, node, target) AS plan_prod_id",
        "if(is_plan, 0, int(hops)) AS hops",
    )
