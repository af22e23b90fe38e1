"""Descriptive product attributes: names, status, category, services and resources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from nightload import codes
from nightload.operators.joins import full_outer_merge, lookup
from nightload.operators.pivot import pivot_aggregates
from nightload.sources.staging import Staging

LABEL_COLUMNS = [
    "prod_name_en",
    "prod_name_fr",
    "is_plan",
    "prod_status",
    "product_category",
]

_NAME_LANGUAGES = {"prod_name_en": "en", "prod_name_fr": "fr"}


def with_category(products: DataFrame, staging: Staging) -> DataFrame:
    """Add ``product_category``, the subtype of the product's billing account (e.g. broadband)."""
    subtypes = staging.source("gnl_tp").where(
        f"ent_code_name = '{codes.ACCOUNT_SUBTYPES}'"
    )
    categories = subtypes.selectExpr(
        "gnl_tp_id AS acct_sub_tp_id", "shrt_code AS product_category"
    )
    billing_accounts = staging.extract("cust_acct").where(
        f"acct_tp_id = {codes.BILLING_ACCOUNT}"
    )
    accounts = staging.join_catalog(
        billing_accounts, categories, "acct_sub_tp_id", "inner"
    )
    return lookup(
        products,
        accounts.selectExpr("cust_acct_id AS bill_acct_id", "product_category"),
        "bill_acct_id",
    )


def with_catalog_labels(products: DataFrame, staging: Staging) -> DataFrame:
    """Add the status name, plan flag and localized offer names. Missing offer names fall back to the product name."""
    translations = staging.source("prod_ofr_lang").groupBy("prod_ofr_id")
    offer_names = translations.agg(
        *pivot_aggregates("max(name)", "lang", _NAME_LANGUAGES)
    )
    return (
        products.transform(staging.join_catalog, offer_names, "prod_ofr_id")
        .transform(staging.look_up, "prod_ofr", is_plan="is_quote_tmplt")
        .transform(staging.look_up, "gnl_st", on="st_id", prod_status="name")
        .withColumns({column: coalesce(column, "name") for column in _NAME_LANGUAGES})
        .fillna(0, "is_plan")
    )


def get_raw_links(staging: Staging) -> list[DataFrame]:
    """Return the product-service and product-resource link tables, including orphaned rows."""
    return [staging.source("prod_srvc"), staging.source("prod_rsrc")]


def get_specification_links(staging: Staging) -> list[DataFrame]:
    """Return the product-service and product-resource links with their specifications, dropping orphaned rows."""
    service_links, resource_links = get_raw_links(staging)
    return [
        lookup(service_links, staging.source("srvc"), "srvc_id", "inner"),
        lookup(resource_links, staging.source("rsrc"), "rsrc_id", "inner"),
    ]


def product_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return labels for all products, live or not. Unmatched lookups yield nulls and never drop a product."""
    staging = Staging(spark, source)
    labeled_products = with_catalog_labels(
        with_category(staging.extract("prod"), staging), staging
    )
    return labeled_products.select("prod_id", *LABEL_COLUMNS)


def product_service_resource_specs(spark: SparkSession, source: str) -> DataFrame:
    """Return each combination of service and resource specification per product, with null for a missing side."""
    staging = Staging(spark, source)
    product_specs = full_outer_merge(
        *get_specification_links(staging), on="prod_id", sized_by=get_raw_links(staging)
    )
    return product_specs.select("prod_id", "srvc_spec_id", "rsrc_spec_id")
