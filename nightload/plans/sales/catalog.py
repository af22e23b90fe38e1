"""Enrich order items with catalog and buyer attributes. Unmatched lookups yield nulls and never drop an item."""

from pyspark.sql import DataFrame, SparkSession

from nightload.operators.joins import lookup
from nightload.plans.sales.lines import ITEM_KEY
from nightload.sources.staging import Staging

CATALOG_COLUMNS = """
    prod_spec_id prod_ofr_tp_id is_bndl prod_ofr_st_id is_bill is_chrg is_inst_rqrd is_shpmt_rqrd
    prod_spec_st_id srvc_spec_id srvc_spec_name
""".split()
BUYER_COLUMNS = ["party_role_id", "party_id", "cust_tp_id"]


def with_catalog(items: DataFrame, staging: Staging) -> DataFrame:
    """Add the offer and its product specification, with one row per active service link of that specification."""
    offers = (
        staging.source("prod_ofr")
        .withColumnRenamed("st_id", "prod_ofr_st_id")
        .drop("is_quote_tmplt")
    )
    specifications = staging.source("prod_spec").withColumnRenamed(
        "st_id", "prod_spec_st_id"
    )
    service_links = (
        staging.source("prod_spec_srvc_spec")
        .where("is_actv = 1")
        .select("prod_spec_id", "srvc_spec_id")
    )
    return (
        items.transform(staging.join_catalog, offers, "prod_ofr_id")
        .transform(staging.join_catalog, specifications, "prod_spec_id")
        .transform(staging.join_catalog, service_links, "prod_spec_id")
        .transform(staging.look_up, "srvc_spec", srvc_spec_name="name")
    )


def with_buyer(items: DataFrame, staging: Staging) -> DataFrame:
    """Add the party, role and type of the ordering customer."""
    return lookup(
        items, staging.extract("cust").select("cust_id", *BUYER_COLUMNS), "cust_id"
    )


def item_catalog_enrichment(spark: SparkSession, source: str) -> DataFrame:
    """Return every item with its catalog and buyer attributes."""
    staging = Staging(spark, source)
    items = staging.latest("cust_ord_item").select(ITEM_KEY, "prod_ofr_id", "cust_id")
    return with_catalog(with_buyer(items, staging), staging).selectExpr(
        ITEM_KEY, *CATALOG_COLUMNS, *BUYER_COLUMNS
    )
