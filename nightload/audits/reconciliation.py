"""Reconciliation of orders against their items and against the installed base."""

from pyspark.sql import DataFrame, SparkSession

from nightload.operators.counts import count_per_key
from nightload.operators.sets import multiset_difference, set_difference
from nightload.plans.product.kinds import plans
from nightload.sources.staging import Staging

_DISCREPANCY_TYPE_SQL = """CASE
    WHEN has_head IS NULL THEN 'no_head'
    WHEN found_count IS NULL THEN 'no_items'
    WHEN item_cnt IS NULL THEN 'undeclared'
    WHEN item_cnt <> found_count THEN 'count_differs'
END"""


def order_item_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Return orders whose declared item count does not match the items received, with the discrepancy type."""
    staging = Staging(spark, source)
    headers = staging.source("cust_ord").selectExpr(
        "cust_ord_id", "item_cnt", "true AS has_head"
    )
    items = staging.latest("cust_ord_item").where("cust_ord_id IS NOT NULL")
    return (
        headers.join(
            count_per_key(items, "cust_ord_id", "found_count"), "cust_ord_id", "full"
        )
        .selectExpr(
            "cust_ord_id",
            "item_cnt",
            "coalesce(found_count, 0) AS found_count",
            f"{_DISCREPANCY_TYPE_SQL} AS finding",
        )
        .where("finding IS NOT NULL")
    )


def ordered_installed_difference(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per unit of an offer that an account has 'ordered' but not 'installed', or vice versa."""
    staging = Staging(spark, source)
    ordered = staging.latest("cust_ord_item").selectExpr(
        "cust_bill_acct_id AS bill_acct_id", "prod_ofr_id"
    )
    unmatched = multiset_difference(ordered, staging.extract("prod"))
    return unmatched.selectExpr(
        "if(in_left, 'ordered', 'installed') AS side", "bill_acct_id", "prod_ofr_id"
    )


def accounts_without_plan(spark: SparkSession, source: str) -> DataFrame:
    """Return billing accounts that have any order or product but no plan. A null id counts as an account."""
    staging = Staging(spark, source)
    order_accounts = staging.extract("cust_ord_item").selectExpr(
        "cust_bill_acct_id AS bill_acct_id"
    )
    return set_difference(
        order_accounts.union(staging.extract("prod").select("bill_acct_id")),
        plans(staging),
    )
