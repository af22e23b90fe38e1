"""Sales job: enrich sold items, upsert them into the sales fact table and maintain its SCD2 history.

The grain is one row per item and combination of plan, price, service, carrier, phone number and condo unit.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from nightload import codes
from nightload.defaults import RUN_TIME
from nightload.operators.history import LOAD_DATE_COLUMN, VersionedEntity
from nightload.operators.joins import lookup, lookup_all
from nightload.operators.positions import POSITION, split_by_positions
from nightload.plans.product.summary import PRODUCT_JOB, join_products_to_plans
from nightload.plans.runs import HistorySpec, Job, Run, replay_runs
from nightload.plans.sales import attributes, catalog, installation, lines, prices
from nightload.plans.sales.lines import ITEM_KEY
from nightload.sources.scratch import materialize, materialize_concurrently
from nightload.sources.staging import Staging

SALE_ENTITY = VersionedEntity(ITEM_KEY, updated="coi_udate", created="coi_cdate")

FACT_COLUMNS = [
    *lines.LINE_COLUMNS,
    *catalog.CATALOG_COLUMNS,
    *catalog.BUYER_COLUMNS,
    *attributes.REFERRAL_COLUMNS,
    *attributes.PORTING_COLUMNS,
    "product_category",
    "prnt_prod_id",
    "msisdn_number",
    "provider",
    "is_mnp",
    "condo_unit_id",
    "prc_chrg_tp_name",
    "activation_prc",
]

# Item columns used as join keys, and those used only to filter for sales.
_JOIN_KEYS = ["cust_ord_id", "prod_id", "cust_id", "cust_bill_acct_id"]
_SALE_FILTER_COLUMNS = ["bsn_inter_id", "ord_item_actn_tp_id", "ord_item_st_id"]

# Columns joined in from the item's product, subscriber line and order.
_DETAIL_COLUMNS = """
    own_prc bundle_prc prc_chrg_tp_name prnt_prod_id product_category condo_unit_id msisdn_number
    gnl_char_id refer_val mnp_val bb_provider
""".split()

# Operational columns that are stored in the tables but dropped from the results returned below.
_EXCLUDED_COLUMNS = """
    ord_st_id bsn_flow_spec_id item_cnt ord_item_st_id new_cust_bill_acct_id cust_acct_id new_cust_acct_id
    cust_ord_item_tp_id coi_prod_spec_id new_cust_id ord_trans_tp_id ord_item_actn_tp_id ofr_name prod_num
    coi_cuser coi_uuser actvt_date inst_addr_id new_inst_addr_id bill_addr_id new_bill_addr_id
    tax_bs_prc_init tax_bs_prc_prd tax_bs_prc_usg req_dlv_date actl_dlv_date is_need_shpmt dlv_trk_link
    dlv_trk_num is_slct prod_name bsn_inter_spec_id bsn_inter_st_id bsn_inter_rsn_tp_id
""".split()


def build_fact_rows(
    staging: Staging, product_summary: DataFrame, *, all_addresses: bool = False
) -> DataFrame:
    """Build the sales batch, taking each product's plans and category from ``product_summary``.

    With ``all_addresses``, emit a row for every condo unit of the sold product instead of only the latest.

    The joins use six different keys, so only the item's key columns go through their shuffles. The remaining
    columns are shuffled once, at the end, and only for the latest row of each sold item. Name lookups come after that.
    """
    item_keys = staging.latest("cust_ord_item", positions=True).select(
        ITEM_KEY, *_JOIN_KEYS, *_SALE_FILTER_COLUMNS, *POSITION
    )
    sales = lines.with_code_names(
        lines.filter_sold_items(item_keys, staging), staging
    ).drop(*lines.CODE_NAME_COLUMNS, *_SALE_FILTER_COLUMNS)
    plans = product_summary.selectExpr(
        "prod_id", "plan_prod_id AS prnt_prod_id", "product_category"
    ).distinct()
    sales, plans = materialize_concurrently(sales, plans)
    sold_items, _ = split_by_positions(staging.extract("cust_ord_item"), sales)
    details = materialize(_build_sale_details(sales, plans, staging, all_addresses))
    # A sort-merge join leaves the rows sorted by key, which minimizes the size of the stored tables.
    order_lines = lines.to_fact_schema(sold_items).join(
        sales.drop(*_JOIN_KEYS, *POSITION).hint("merge"), ITEM_KEY
    )
    carrier_dfs = attributes.get_carrier_values(staging, *codes.CARRIER_ATTRIBUTES)
    return (
        lookup_all(
            order_lines, details, *carrier_dfs, on=ITEM_KEY, how="inner", even=True
        )
        .transform(attributes.with_portability)
        .transform(lines.with_code_names, staging)
        .transform(catalog.with_catalog, staging)
        .transform(attributes.with_referral_code_name, staging)
        .select("*", prices.activation_price())
        .selectExpr(*FACT_COLUMNS)
    )


def _build_sale_details(
    sales: DataFrame, plans: DataFrame, staging: Staging, all_addresses: bool
) -> DataFrame:
    """Join sold items to their buyer, product, phone number and order details, with one row per combination."""
    addresses = installation.get_installation_addresses(staging)
    matched_addresses = lookup(addresses, staging.extract("prod"), "prod_id", "semi")
    product_lookups = (
        prices.get_prices_with_charge_type(staging),
        plans,
        installation.get_condo_units(matched_addresses, all_addresses=all_addresses),
        prices.compute_bundle_totals(sales, plans, staging),
    )
    sizing_dfs = prices.get_activation_prices(staging), plans, addresses
    return (
        sales.select(ITEM_KEY, *_JOIN_KEYS)
        .transform(catalog.with_buyer, staging)
        .transform(
            lookup_all, *product_lookups, on="prod_id", how="inner", sized_by=sizing_dfs
        )
        .transform(installation.with_phone_number, staging)
        .transform(attributes.with_order_values, staging)
        .select(ITEM_KEY, *catalog.BUYER_COLUMNS, *_DETAIL_COLUMNS)
    )


SALES_JOB = Job(
    name="sales",
    extracts=(
        "cust_ord_item",
        "ord_head",
        "char_val",
        "cust",
        "addr",
        *PRODUCT_JOB.extracts,
    ),
    batch=lambda run: build_fact_rows(
        run.staging, run.published(PRODUCT_JOB.current_table)
    ),
    key=ITEM_KEY,
    landing_table="dwf_pre_sales",
    current_table="dwf_sales",
    history=HistorySpec("dwf_hstr_sales", SALE_ENTITY),
)


def sales_fact_rows(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write one run's sales batch to the landing table and return it. Plans come from extracts, not a stored summary.

    The batch uses a separate load name, so the regular sales job never mistakes it for its own batch.
    """
    standalone_job = replace(
        SALES_JOB,
        batch=lambda run: build_fact_rows(
            run.staging, join_products_to_plans(run.staging, run.run_time)
        ),
    )
    run = Run(spark, source, warehouse, run_time, series="standalone")
    return run.land(standalone_job).drop(LOAD_DATE_COLUMN, *_EXCLUDED_COLUMNS)


def sales_fact_job(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Execute the product and sales jobs for the last two runs and return the resulting sales history."""
    latest_run = replay_runs(spark, source, warehouse, PRODUCT_JOB, SALES_JOB)
    return latest_run.published(SALES_JOB.history.table).drop(
        LOAD_DATE_COLUMN, *_EXCLUDED_COLUMNS
    )
