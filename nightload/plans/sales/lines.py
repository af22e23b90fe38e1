"""Filter order items to sales and enrich them with order and interaction columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from nightload import codes
from nightload.functions.flags import is_in
from nightload.operators.joins import lookup
from nightload.sources.staging import Staging

ITEM_KEY = "cust_ord_item_id"

# Lookup tables that every sale must match, each with its mapping of output column to source column.
REQUIRED_CODE_LOOKUPS = {
    "ord_item_actn_tp": {
        "ord_item_actn_tp_name": "name",
        "ord_item_actn_tp_shrt_code": "shrt_code",
    },
    "bsn_flow_spec": {"bsn_flow_spec": "shrt_code"},
    "bsn_inter_spec": {"bsn_inter_spec": "name"},
    "bsn_inter_st": {"bsn_inter_st": "name"},
    "ord_item_st": {"ord_item_st": "name"},
    "ord_st": {"ord_st": "name"},
}
CODE_NAME_COLUMNS = [
    name for column_map in REQUIRED_CODE_LOOKUPS.values() for name in column_map
]

# Order line columns, which are also the leading columns of the sales fact table.
LINE_COLUMNS = """
    cust_ord_item_id cust_ord_id bsn_inter_id ord_st_id bsn_flow_spec_id sale_cnl_id item_cnt ord_item_st_id
    new_cust_bill_acct_id cust_bill_acct_id cust_acct_id new_cust_acct_id prod_id prod_ofr_id
    cust_ord_item_tp_id coi_prod_spec_id cust_id new_cust_id ord_trans_tp_id ord_item_actn_tp_id ofr_name
    prod_num coi_cdate coi_cuser coi_udate coi_uuser actvt_date inst_addr_id new_inst_addr_id bill_addr_id
    new_bill_addr_id qty bs_prc_init bs_prc_prd bs_prc_usg tax_bs_prc_init tax_bs_prc_prd tax_bs_prc_usg
    req_dlv_date actl_dlv_date is_need_shpmt dlv_st dlv_trk_link dlv_trk_num is_slct prod_name
    bsn_inter_spec_id bsn_inter_st_id bsn_inter_rsn_tp_id bi_sale_cnl_id ord_item_actn_tp_name
    ord_item_actn_tp_shrt_code bsn_flow_spec bsn_inter_spec bsn_inter_st ord_item_st ord_st
""".split()

# Item columns that are prefixed with coi_ to avoid name collisions with other entities.
_PREFIXED_COLUMNS = ("prod_spec_id", "cdate", "cuser", "udate", "uuser")


def is_sale() -> Column:
    """Return a condition that is true for sale interaction types."""
    return is_in("bsn_inter_spec_id", codes.SALE_INTERACTIONS)


def delivery_status() -> Column:
    """Return the item's delivery status, defaulting to the initial status when null."""
    return coalesce("dlv_st", lit(codes.INITIAL_DELIVERY_STATUS))


def with_sale_interaction(items: DataFrame, staging: Staging) -> DataFrame:
    """Inner join items to sale interactions, adding the interaction columns."""
    sales = (
        staging.source("bsn_inter")
        .where(is_sale())
        .withColumnRenamed("sale_cnl_id", "bi_sale_cnl_id")
    )
    return lookup(items, sales, "bsn_inter_id", "inner")


def filter_sold_items(items: DataFrame, staging: Staging) -> DataFrame:
    """Keep items that match both a sale interaction and an order, adding the columns of each."""
    return lookup(
        with_sale_interaction(items, staging),
        staging.source("cust_ord"),
        "cust_ord_id",
        "inner",
    )


def with_code_names(sales: DataFrame, staging: Staging) -> DataFrame:
    """Add the names of the item, order and interaction codes. Rows with an unmatched code are dropped."""
    for table, column_map in REQUIRED_CODE_LOOKUPS.items():
        sales = staging.look_up(sales, table, how="inner", **column_map)
    return sales


def to_fact_schema(items: DataFrame) -> DataFrame:
    """Map extracted item columns to the fact table schema."""
    renamed = items.withColumnsRenamed(
        {name: f"coi_{name}" for name in _PREFIXED_COLUMNS}
    )
    return renamed.withColumn("dlv_st", delivery_status()).drop("etl_date")


def get_latest_fact_items(staging: Staging) -> DataFrame:
    """Return the latest record for each item, mapped to the fact table schema."""
    return to_fact_schema(staging.latest("cust_ord_item"))


def sales_order_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per sold item that matches an order, an interaction and all required code lookups."""
    staging = Staging(spark, source)
    return with_code_names(
        filter_sold_items(get_latest_fact_items(staging), staging), staging
    ).selectExpr(*LINE_COLUMNS)
