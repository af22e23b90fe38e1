"""Referral and number porting attributes, stored in the source as key-value rows on orders and items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, when

from nightload import codes
from nightload.functions.flags import is_in
from nightload.functions.text import blank_to_null, try_parse_int
from nightload.operators.joins import lookup, lookup_all
from nightload.operators.pivot import pivot_aggregates
from nightload.operators.ranking import top_ties_per_key
from nightload.plans.product.labels import with_category
from nightload.plans.sales.lines import ITEM_KEY
from nightload.sources.staging import Staging

REFERRAL_COLUMNS = ["gnl_char_id", "refer_val", "refer_shrt_code"]
PORTING_COLUMNS = ["mnp_provider", "mnp_new_provider"]


def get_order_attributes(staging: Staging, *attribute_ids: int) -> DataFrame:
    """Return the active order attribute rows for the given attribute IDs."""
    return (
        staging.source("cust_ord_char_val")
        .where("is_actv = 1")
        .where(is_in("char_id", attribute_ids))
    )


def get_item_attributes(staging: Staging, *attribute_ids: int) -> DataFrame:
    """Return the active item attribute rows for the given attribute IDs."""
    return (
        staging.source("cust_ord_item_char_val")
        .where("is_actv = 1")
        .where(is_in("char_id", attribute_ids))
    )


def get_latest_order_values(staging: Staging) -> DataFrame:
    """Return the latest referral code and porting flag per order. ``gnl_char_id`` is set if a referral row exists."""
    attribute_ids_by_column = {
        "refer_val": codes.REFERRAL_CODE,
        "mnp_val": codes.NUMBER_IS_PORTED,
    }
    return (
        get_order_attributes(staging, *attribute_ids_by_column.values())
        .groupBy("cust_ord_id")
        .agg(
            *pivot_aggregates(
                "max(char_id)", "char_id", {"gnl_char_id": codes.REFERRAL_CODE}
            ),
            *pivot_aggregates(
                "max_by(val, cust_ord_char_val_id)", "char_id", attribute_ids_by_column
            ),
        )
    )


def with_referral_code_name(rows: DataFrame, staging: Staging) -> DataFrame:
    """Add the short code of the referral attribute."""
    return staging.look_up(rows, "gnl_char", refer_shrt_code="shrt_code")


def get_first_broadband_providers(staging: Staging) -> DataFrame:
    """Return each order's earliest recorded former broadband provider, keeping ties. Blanks are kept as null."""
    providers = get_order_attributes(staging, codes.BROADBAND_PROVIDER).withColumn(
        "at", coalesce("udate", "cdate")
    )
    earliest = top_ties_per_key(providers, "cust_ord_id", "at", greatest=False)
    return earliest.select(
        "cust_ord_char_val_id",
        "cust_ord_id",
        blank_to_null(col("val")).alias("bb_provider"),
    )


def get_carrier_values(staging: Staging, *columns: str) -> list[DataFrame]:
    """Return one DataFrame per given carrier attribute, containing the active item values and their record IDs."""
    return [
        get_item_attributes(staging, codes.CARRIER_ATTRIBUTES[column]).selectExpr(
            ITEM_KEY,
            f"val AS {column}",
            f"cust_ord_item_char_val_id AS {column}_rec_id",
        )
        for column in columns
    ]


def with_order_values(items: DataFrame, staging: Staging) -> DataFrame:
    """Add the order's referral code, porting flag and earliest broadband provider. Ties yield one row per provider."""
    lookup_dfs = get_latest_order_values(staging), get_first_broadband_providers(
        staging
    )
    return lookup_all(
        items,
        *lookup_dfs,
        on="cust_ord_id",
        sized_by=[get_order_attributes(staging, codes.BROADBAND_PROVIDER)],
    )


def with_portability(items: DataFrame) -> DataFrame:
    """Add ``provider`` (the former provider) and ``is_mnp`` (whether the sale is a port-in).

    Broadband items fall back to the order's broadband provider and count as port-ins whenever they have a provider.
    Otherwise ``is_mnp`` is the order's porting flag, if it parses as an integer.
    """
    is_broadband = col("product_category") == codes.BROADBAND
    provider = coalesce("mobile_provider", when(is_broadband, col("bb_provider")))
    is_port_in = when(is_broadband & provider.isNotNull(), 1).otherwise(
        try_parse_int(col("mnp_val"))
    )
    return items.withColumns({"provider": provider, "is_mnp": is_port_in})


def order_latest_attributes(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest active referral code and porting flag for every order."""
    staging = Staging(spark, source)
    orders = staging.source("cust_ord").join(
        get_latest_order_values(staging), "cust_ord_id", "left"
    )
    return with_referral_code_name(orders, staging).select(
        "cust_ord_id", *REFERRAL_COLUMNS, "mnp_val"
    )


def order_first_broadband_provider(spark: SparkSession, source: str) -> DataFrame:
    """Return the attribute rows for each order's earliest broadband provider."""
    return get_first_broadband_providers(Staging(spark, source)).withColumnRenamed(
        "cust_ord_char_val_id", "rec_id"
    )


def item_porting_attributes(spark: SparkSession, source: str) -> DataFrame:
    """Return every item with each combination of its former and new carriers."""
    staging = Staging(spark, source)
    item_keys = staging.extract("cust_ord_item").select(ITEM_KEY).distinct()
    item_carriers = lookup_all(
        item_keys,
        *get_carrier_values(staging, *PORTING_COLUMNS),
        on=ITEM_KEY,
        even=True,
    )
    return item_carriers.select(ITEM_KEY, *PORTING_COLUMNS)


def item_attribute_pivot(spark: SparkSession, source: str) -> DataFrame:
    """Pivot carrier attributes to one row per item, with each attribute's maximum value and the source row count."""
    attribute_rows = get_item_attributes(
        Staging(spark, source), *codes.CARRIER_ATTRIBUTES.values()
    ).where(f"{ITEM_KEY} IS NOT NULL")
    carrier_aggs = pivot_aggregates("max(val)", "char_id", codes.CARRIER_ATTRIBUTES)
    return attribute_rows.groupBy(ITEM_KEY).agg(
        *carrier_aggs, expr("count(*) AS value_count")
    )


def item_provider_portability(spark: SparkSession, source: str) -> DataFrame:
    """Return every item's former provider and whether it counts as a port-in."""
    staging = Staging(spark, source)
    categories = with_category(staging.extract("prod"), staging).select(
        "prod_id", "product_category"
    )
    return (
        staging.latest("cust_ord_item")
        .select(ITEM_KEY, "cust_ord_id", "prod_id")
        .transform(
            lookup_all,
            *get_carrier_values(staging, "mobile_provider"),
            on=ITEM_KEY,
            even=True,
        )
        .transform(lookup, categories, "prod_id")
        .transform(with_order_values, staging)
        .transform(with_portability)
        .select(ITEM_KEY, "product_category", "provider", "is_mnp")
    )
