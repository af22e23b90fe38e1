"""Load raw order items, sold or not, from all historical extracts."""

from contextlib import suppress
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nightload.functions.dates import moment
from nightload.functions.flags import flag
from nightload.operators.history import (
    LOAD_DATE_COLUMN,
    VERSION_COLUMNS,
    VersionedEntity,
    build_history_from_snapshots,
)
from nightload.operators.intervals import join_periods
from nightload.operators.merge import deduplicate_latest
from nightload.plans.journal import Journal, Stopped
from nightload.plans.sales.lines import ITEM_KEY
from nightload.sources.staging import Staging
from nightload.sources.warehouse import Table, Warehouse

ITEM_ENTITY = VersionedEntity(ITEM_KEY, updated="udate", created="cdate")
ITEM_TABLE = "dwf_item"

_ITEM_TABLE_COLUMNS = [
    ITEM_KEY,
    "cust_ord_id",
    "cust_id",
    "prod_id",
    "ord_item_st_id",
    "dlv_st",
    "bs_prc_prd",
    "udate",
    LOAD_DATE_COLUMN,
]


def get_extract_years(staging: Staging) -> list[int]:
    """Return the calendar years in which items were extracted, in ascending order."""
    years = staging.extract("cust_ord_item").select(F.year(LOAD_DATE_COLUMN)).distinct()
    return sorted(year for (year,) in years.collect())


def catch_up_items(
    staging: Staging,
    warehouse: Warehouse,
    years: list[int],
    stop_after: str | None = None,
) -> None:
    """Upsert the extracts into the item table, one year per batch, skipping batches that were already applied."""
    journal = Journal(warehouse, ITEM_TABLE, stop_after)
    for year in years:
        journal.step(
            str(year), partial(_merge_year, staging, warehouse.table(ITEM_TABLE), year)
        )


def _get_staged_items(staging: Staging) -> DataFrame:
    """Project all extracted rows to the item table schema, with ``load_count = 0`` marking them as not yet loaded."""
    batch_year_expr = f"year({LOAD_DATE_COLUMN})"
    return staging.extract("cust_ord_item").selectExpr(
        *_ITEM_TABLE_COLUMNS,
        f"{batch_year_expr} AS first_batch",
        f"{batch_year_expr} AS last_batch",
        "0L AS load_count",
    )


def _merge_year(staging: Staging, table: Table, year: int) -> None:
    in_year = col(LOAD_DATE_COLUMN).between(
        moment(datetime.min.replace(year)), moment(datetime.max.replace(year))
    )
    batch = _get_staged_items(staging).where(in_year)
    merged = deduplicate_latest(
        table.read(or_empty=batch).unionByName(batch),
        ITEM_KEY,
        LOAD_DATE_COLUMN,
        first_batch=F.min("first_batch"),
        last_batch=F.max("last_batch"),
        load_count=F.max("load_count") + F.max(flag("load_count = 0")),
    )
    table.replace(merged, str(year))


def item_fact_restartable_load(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load the item table with a simulated failure and restart, then return it.

    The catch-up load is interrupted after its second batch is written but before the journal records it, then rerun.
    """
    staging = Staging(spark, source)
    target = Warehouse(spark, warehouse)
    staging.verify("cust_ord_item")
    years = get_extract_years(staging)
    with suppress(Stopped):
        catch_up_items(
            staging, target, years, stop_after=str(years[1]) if len(years) > 1 else None
        )
    catch_up_items(staging, target, years)
    return target.table(ITEM_TABLE).read(or_empty=_get_staged_items(staging))


def item_history_backfill(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Backfill the item history as if all past extracts had been loaded nightly, and return its main columns."""
    staging = Staging(spark, source)
    staging.verify("cust_ord_item")
    snapshots = staging.extract("cust_ord_item")
    tracked_columns = [
        column
        for column in snapshots.columns
        if column not in (ITEM_KEY, LOAD_DATE_COLUMN)
    ]
    history = Warehouse(spark, warehouse).store(
        "dwf_hstr_item",
        build_history_from_snapshots(snapshots, ITEM_ENTITY, tracked_columns),
    )
    return history.select(
        ITEM_KEY,
        "cust_id",
        "prod_id",
        "ord_item_st_id",
        "dlv_st",
        "bs_prc_prd",
        *VERSION_COLUMNS,
    )


def item_customer_point_in_time(spark: SparkSession, source: str) -> DataFrame:
    """Join each item to the customer version valid at its creation time. If several match, use the last loaded."""
    staging = Staging(spark, source)
    items_with_customer = join_periods(
        staging.latest("cust_ord_item").select(ITEM_KEY, "cust_id", "cdate"),
        staging.extract("dwd_hstr_customer"),
        "cust_id",
        at="cdate",
        start="effective_from_date",
        end="effective_to_date",
        take=[
            "sys_effective_from_date",
            "effective_from_date",
            "st_id_cust",
            "cust_tp_id",
        ],
    )
    return items_with_customer.select(
        ITEM_KEY,
        "cust_id",
        "cdate",
        "st_id_cust",
        "cust_tp_id",
        "effective_from_date",
        "sys_effective_from_date",
    )
