"""Item activation prices. A bundle without its own price falls back to the sum of its children's prices."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from nightload import codes
from nightload.functions.flags import is_in
from nightload.functions.money import total
from nightload.operators.joins import lookup, lookup_all
from nightload.plans.sales.lines import ITEM_KEY
from nightload.sources.staging import Staging


def get_activation_prices(staging: Staging) -> DataFrame:
    """Return price rows with an activation charge type, with the amount renamed to ``own_prc``."""
    prices = staging.source("prod_prc").where(
        is_in("prc_chrg_tp_id", codes.ACTIVATION_CHARGES)
    )
    return prices.withColumnsRenamed(
        {"prod_prc_id": "price_rec_id", "calc_prod_ofr_prc_val": "own_prc"}
    )


def get_prices_with_charge_type(staging: Staging) -> DataFrame:
    """Inner join activation prices to their charge type name. An item needs such a price to count as a sale."""
    return staging.look_up(
        get_activation_prices(staging),
        "prc_chrg_tp",
        how="inner",
        prc_chrg_tp_name="name",
    )


def compute_bundle_totals(
    items: DataFrame, parents: DataFrame, staging: Staging
) -> DataFrame:
    """Compute ``bundle_prc`` per parent product: the sum of its children's prices, weighted by order item count.

    ``parents`` maps ``prod_id`` to ``prnt_prod_id``. Items and prices are aggregated per product before the join.
    """
    combined = get_prices_with_charge_type(staging).selectExpr(
        "prod_id", "own_prc", "false AS is_item"
    )
    combined = combined.union(items.selectExpr("prod_id", "NULL", "true"))
    totals = combined.groupBy("prod_id").agg(
        total("own_prc").alias("price"),
        expr("count_if(is_item) AS items"),
        expr("bool_and(is_item) AS is_free"),
    )
    ordered_products = totals.where("items > 0 AND NOT is_free")
    children = lookup(
        parents.where("prnt_prod_id IS NOT NULL"), ordered_products, "prod_id", "inner"
    )
    return (
        children.groupBy("prnt_prod_id")
        .agg(total("price * items"))
        .toDF("prod_id", "bundle_prc")
    )


def activation_price() -> Column:
    """Return ``own_prc``, falling back to ``bundle_prc`` when it is null and the offer's ``is_bndl`` is 1."""
    return expr(
        "if(own_prc IS NULL AND is_bndl = 1, bundle_prc, own_prc) AS activation_prc"
    )


def item_activation_price(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per item and activation price of its product. Items without a price row are dropped."""
    staging = Staging(spark, source)
    items = staging.latest("cust_ord_item").select(ITEM_KEY, "prod_id", "prod_ofr_id")
    parents = staging.extract("prod").select("prod_id", "prnt_prod_id")
    lookup_dfs = (
        get_prices_with_charge_type(staging),
        parents,
        compute_bundle_totals(items, parents, staging),
    )
    return (
        lookup_all(
            items,
            *lookup_dfs,
            on="prod_id",
            how="inner",
            sized_by=[get_activation_prices(staging)]
        )
        .transform(staging.look_up, "prod_ofr", is_bndl="is_bndl")
        .select(
            ITEM_KEY,
            "price_rec_id",
            "prod_id",
            "prnt_prod_id",
            "prc_chrg_tp_name",
            activation_price(),
        )
    )
