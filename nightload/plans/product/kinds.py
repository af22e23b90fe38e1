"""Product classification. A product is live unless it has a closed status, and its offer determines its kind."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from nightload import codes
from nightload.functions.flags import is_in
from nightload.sources.staging import Staging


def _is_live() -> Column:
    return ~is_in("st_id", codes.CLOSED_PRODUCT_STATUSES)


def get_live_products(staging: Staging) -> DataFrame:
    """Return products whose status is neither null nor closed."""
    return staging.extract("prod").where(_is_live())


def get_plan_offers(staging: Staging) -> DataFrame:
    """Return the offers whose products are plans."""
    return staging.source("prod_ofr").where("is_quote_tmplt = 1")


def plans(staging: Staging) -> DataFrame:
    """Return live plans, the subscriptions that other products attach to."""
    plan_offers = get_plan_offers(staging).select("prod_ofr_id")
    return staging.join_catalog(
        get_live_products(staging), plan_offers, "prod_ofr_id", "inner"
    )


def with_plan_flag(products: DataFrame, staging: Staging) -> DataFrame:
    """Add ``is_plan``: true for the products that ``plans`` returns, false for all others."""
    plan_offers = get_plan_offers(staging).selectExpr("prod_ofr_id", "true AS is_plan")
    flagged_products = staging.join_catalog(products, plan_offers, "prod_ofr_id")
    return flagged_products.withColumn(
        "is_plan", (col("is_plan") & _is_live()).eqNullSafe(True)
    )


def classify_products(staging: Staging) -> DataFrame:
    """Return live products with a matching offer, flagged ``is_plan``, ``is_sim_card`` or, if neither, ``is_add_on``."""
    is_sim_card = is_in("prod_ofr_id", codes.SIM_OFFERS)
    offer_flags = staging.source("prod_ofr").select(
        "prod_ofr_id",
        expr("is_quote_tmplt <=> 1 AS is_plan"),
        is_sim_card.alias("is_sim_card"),
        (expr("coalesce(is_quote_tmplt, 0) = 0") & ~is_sim_card).alias("is_add_on"),
    )
    return staging.join_catalog(
        get_live_products(staging), offer_flags, "prod_ofr_id", "inner"
    )
