"""Quarantine items rejected from the sales fact table so they can be investigated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, when

from nightload.operators.joins import lookup, with_exists_flags
from nightload.plans.sales.lines import ITEM_KEY, REQUIRED_CODE_LOOKUPS, is_sale
from nightload.plans.sales.prices import get_prices_with_charge_type
from nightload.sources.staging import Staging
from nightload.sources.warehouse import Warehouse


def get_rejection_reasons(items: DataFrame, staging: Staging) -> DataFrame:
    """Return the first failed validation check for each item that the sales job drops."""
    orders = staging.source("cust_ord").selectExpr(
        "cust_ord_id", "bsn_flow_spec_id", "ord_st_id", "true AS has_order"
    )
    interactions = staging.source("bsn_inter").selectExpr(
        "*", "true AS has_interaction"
    )
    flagged = (
        items.select(
            ITEM_KEY,
            "cust_ord_id",
            "bsn_inter_id",
            "prod_id",
            "ord_item_actn_tp_id",
            "ord_item_st_id",
        )
        .transform(
            with_exists_flags, "prod_id", has_price=get_prices_with_charge_type(staging)
        )
        .transform(lookup, orders, "cust_ord_id")
        .transform(lookup, interactions, "bsn_inter_id")
    )
    for table in REQUIRED_CODE_LOOKUPS:
        flagged = staging.look_up(flagged, table, **{f"has_{table}": "true"})
    reason = (
        when(isnull("has_order"), "no_order")
        .when(isnull("has_interaction"), "no_interaction")
        .when(~is_sale().eqNullSafe(True), "not_a_sale")
        .when(
            expr(
                " OR ".join(f"has_{table} IS NULL" for table in REQUIRED_CODE_LOOKUPS)
            ),
            "unknown_code",
        )
        .when(col("has_price") == 0, "no_price")
    )
    return flagged.select(ITEM_KEY, reason.alias("reason")).where("reason IS NOT NULL")


def sales_rejected_items(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Write the full rejected records with their reason, and return their item ID, order ID and reason.

    All other items are included in the sales fact table.
    """
    staging = Staging(spark, source)
    staging.verify("cust_ord_item", "ord_head", "prod_detail", "ref_data")
    items = staging.latest("cust_ord_item")
    rejected = items.join(get_rejection_reasons(items, staging), ITEM_KEY)
    return (
        Warehouse(spark, warehouse)
        .store("dwf_rejected_sales", rejected)
        .select(ITEM_KEY, "cust_ord_id", "reason")
    )
