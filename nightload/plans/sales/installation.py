"""Phone number (MSISDN) and condo unit lookups for sold subscriber lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from nightload import codes
from nightload.operators.joins import lookup, lookup_all
from nightload.operators.ranking import top_ties_per_key
from nightload.plans.sales.lines import ITEM_KEY
from nightload.sources.staging import Staging


def with_phone_number(items: DataFrame, staging: Staging) -> DataFrame:
    """Return one row per item and current phone number of its line (the parent product, else the item's product)."""
    current_records = staging.source("msisdn_change_hstr").where(
        "is_current_record = 1"
    )
    phone_numbers = current_records.selectExpr(
        "bill_acct_id AS cust_bill_acct_id",
        "prod_id AS line_prod_id",
        "msisdn_number",
        "msisdn_change_hstr_id",
    )
    items_with_line = items.withColumn(
        "line_prod_id", coalesce("prnt_prod_id", "prod_id")
    )
    return lookup_all(
        items_with_line, phone_numbers, on=["line_prod_id", "cust_bill_acct_id"]
    ).drop("msisdn_change_hstr_id")


def get_installation_addresses(staging: Staging) -> DataFrame:
    """Return ``prod_id``, ``condo_unit_id`` and ``udate`` for installation addresses with a non-null condo unit."""
    addresses = staging.extract("addr").where(
        f"addr_tp_id = {codes.INSTALLATION_ADDRESS} AND data_tp_id = {codes.PRODUCT_ADDRESS}"
    )
    return addresses.where("condo_unit_id IS NOT NULL").selectExpr(
        "row_id AS prod_id", "condo_unit_id", "udate"
    )


def get_condo_units(addresses: DataFrame, *, all_addresses: bool = False) -> DataFrame:
    """Return the condo unit of each product's most recently updated installation address, keeping ties.

    With ``all_addresses``, also include units from older addresses, with one row per unit and update time.
    """
    return (
        addresses
        if all_addresses
        else top_ties_per_key(addresses, "prod_id", "udate", greatest=True)
    ).distinct()


def _join_products_to_condo_units(staging: Staging, all_addresses: bool) -> DataFrame:
    products = staging.extract("prod").select("prod_id")
    addresses = get_installation_addresses(staging)
    condo_units = get_condo_units(addresses, all_addresses=all_addresses)
    return lookup_all(
        products, condo_units, on="prod_id", even=True, sized_by=[addresses]
    )


def item_current_msisdn(spark: SparkSession, source: str) -> DataFrame:
    """Return every item with the current phone numbers of its subscriber line."""
    staging = Staging(spark, source)
    items = staging.latest("cust_ord_item").select(
        ITEM_KEY, "cust_bill_acct_id", "prod_id"
    )
    items_with_parent = lookup(
        items, staging.extract("prod").select("prod_id", "prnt_prod_id"), "prod_id"
    )
    return with_phone_number(items_with_parent, staging).select(
        ITEM_KEY, "cust_bill_acct_id", "line_prod_id", "msisdn_number"
    )


def product_latest_condo_unit(spark: SparkSession, source: str) -> DataFrame:
    """Return every product with the condo unit of its latest installation address."""
    return _join_products_to_condo_units(Staging(spark, source), all_addresses=False)


def product_condo_units(spark: SparkSession, source: str) -> DataFrame:
    """Return every product with each condo unit it has been installed in and that address's update time."""
    return _join_products_to_condo_units(Staging(spark, source), all_addresses=True)
