"""Sales reports by offer type, channel and acquisition source. Amounts are exact and ignore quantity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from nightload import codes
from nightload.functions.dates import month_start
from nightload.functions.money import AMOUNT, total
from nightload.functions.text import blank_to_null, fold
from nightload.operators.counts import count_per_key
from nightload.operators.joins import lookup
from nightload.operators.pivot import pivot_aggregates
from nightload.operators.ranking import first_per_key
from nightload.plans.customer.details import ACQUISITION_COLUMNS, with_acquisition
from nightload.plans.sales.attributes import get_item_attributes, get_order_attributes
from nightload.plans.sales.lines import (
    ITEM_KEY,
    filter_sold_items,
    with_sale_interaction,
)
from nightload.sources.staging import Staging
from nightload.sources.warehouse import Warehouse

_CUSTOMER_COUNT = "count(DISTINCT cust_id) AS customer_count"

# Log2 of the number of HyperLogLog buckets; this value gives a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def monthly_sales_by_channel(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate item, order and customer counts and amounts by order month, sales channel and offer type."""
    staging = Staging(spark, source)
    sales = staging.look_up(
        filter_sold_items(staging.latest("cust_ord_item"), staging),
        "prod_ofr",
        prod_ofr_tp_id="prod_ofr_tp_id",
    )
    return sales.groupBy(
        month_start("cdate").alias("sale_month"), "sale_cnl_id", "prod_ofr_tp_id"
    ).agg(
        expr("count(*) AS item_count"),
        expr("count(DISTINCT cust_ord_id) AS order_count"),
        expr(_CUSTOMER_COUNT),
        total("bs_prc_init").alias("one_time_amount"),
        total("bs_prc_prd").alias("recurring_amount"),
    )


def portability_flows(spark: SparkSession, source: str) -> DataFrame:
    """Count number ports by month and carrier pair. Carrier names are trimmed and case-normalized."""
    staging = Staging(spark, source)
    carrier_columns = {
        "from_provider": codes.CARRIER_ATTRIBUTES["mnp_provider"],
        "to_provider": codes.CARRIER_ATTRIBUTES["mnp_new_provider"],
    }
    ports = (
        get_item_attributes(staging, *carrier_columns.values())
        .groupBy(ITEM_KEY)
        .agg(
            *pivot_aggregates(
                "max_by(val, cust_ord_item_char_val_id)", "char_id", carrier_columns
            )
        )
        .withColumns(
            {column: blank_to_null(fold(column)) for column in carrier_columns}
        )
        .dropna(how="all", subset=list(carrier_columns))
    )
    return (
        staging.latest("cust_ord_item")
        .join(ports, ITEM_KEY)
        .groupBy(month_start("cdate").alias("port_month"), *carrier_columns)
        .agg(expr("count(*) AS item_count"), expr(_CUSTOMER_COUNT))
    )


def campaign_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate customers and their sales by latest web acquisition campaign. Nulls mean no campaign."""
    staging = Staging(spark, source)
    sales = with_sale_interaction(staging.latest("cust_ord_item"), staging)
    sales_per_customer = count_per_key(
        sales, "cust_id", "items", total("bs_prc_prd").alias("amount")
    )
    customers = with_acquisition(staging.extract("cust"), staging).join(
        sales_per_customer, "cust_id", "left"
    )
    return customers.groupBy(*ACQUISITION_COLUMNS).agg(
        expr("count(*) AS customer_count"),
        expr("count(items) AS buyer_count"),
        expr("coalesce(sum(items), 0) AS item_count"),
        total("amount").alias("recurring_amount"),
    )


def referral_code_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return order, item and customer counts and the recurring amount for each party's referral code.

    Orders are pre-aggregated by code to avoid join fan-out when several parties share a code.
    """
    staging = Staging(spark, source)
    referrals = get_order_attributes(staging, codes.REFERRAL_CODE).where(
        "cust_ord_id IS NOT NULL"
    )
    latest_referrals = first_per_key(
        referrals, "cust_ord_id", "cust_ord_char_val_id DESC"
    )
    orders = latest_referrals.where("val <> ''").selectExpr(
        "cust_ord_id", "val AS refer_code"
    )
    items = lookup(staging.latest("cust_ord_item"), orders, "cust_ord_id", "inner")
    measures = expr(_CUSTOMER_COUNT), total("bs_prc_prd").alias("amount")
    sales_per_code = count_per_key(items, "refer_code", "item_count", *measures)
    totals_per_code = count_per_key(orders, "refer_code", "order_count").join(
        sales_per_code, "refer_code", "left"
    )
    return lookup(
        staging.latest("party"), totals_per_code, "refer_code", "inner"
    ).selectExpr(
        "party_id",
        "refer_code",
        "order_count",
        "coalesce(item_count, 0) AS item_count",
        "coalesce(customer_count, 0) AS customer_count",
        f"CAST(coalesce(amount, 0) AS {AMOUNT}) AS recurring_amount",
    )


def build_buyer_sketches(items: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of buyers per month. Sketches are mergeable and unaffected by duplicate rows."""
    by_month = items.dropna(subset=["cust_id", "cdate"]).groupBy(
        month_start("cdate").alias("order_month")
    )
    return by_month.agg(hll_sketch_agg("cust_id", _HLL_LG_CONFIG_K).alias("buyers"))


def approx_monthly_buyers(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Publish the buyer sketches, then estimate monthly and cumulative distinct buyers from the sketches alone."""
    items = Staging(spark, source).extract("cust_ord_item")
    monthly_sketches = Warehouse(spark, warehouse).store(
        "dwa_monthly_buyers", build_buyer_sketches(items)
    )
    # An unpartitioned window is safe here: there is one row per calendar month regardless of item volume.
    running_window = Window.orderBy("order_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly_sketches.select(
        "order_month",
        hll_sketch_estimate("buyers").alias("buyer_estimate"),
        hll_sketch_estimate(hll_union_agg("buyers").over(running_window)).alias(
            "cumulative_estimate"
        ),
    )
