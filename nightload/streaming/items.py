"""Streaming jobs for order items. Results are independent of batch boundaries, arrival order and restarts."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nightload import codes
from nightload.functions.flags import is_in
from nightload.operators.history import LOAD_DATE_COLUMN
from nightload.operators.intervals import join_within_tolerance
from nightload.operators.merge import deduplicate_latest
from nightload.plans.sales.lines import ITEM_KEY, delivery_status, filter_sold_items
from nightload.session import run_concurrently
from nightload.sources.staging import Staging
from nightload.sources.warehouse import Warehouse
from nightload.streaming.batches import MicroBatch, start

CURRENT_ITEMS_TABLE = "dwf_item_current"
SALE_STATES_TABLE = "dwf_pre_sale_state"
DAILY_CHANGES_TABLE = "dwa_daily_item_changes"
ITEM_CARRIERS_TABLE = "dwf_item_carrier"

# Maximum difference in extraction time, in either direction, for joining an attribute to a state of its item.
ATTRIBUTE_TOLERANCE = timedelta(days=30)

_STATE_KEY = [ITEM_KEY, LOAD_DATE_COLUMN]
_CURRENT_COLUMNS = """
    cust_ord_id cust_id prod_id prod_ofr_id ord_item_st_id dlv_st actl_dlv_date bs_prc_prd cdate udate
""".split()
_SALE_COLUMNS = ["cust_ord_id", "cust_id", "prod_ofr_id", "bs_prc_prd", "dlv_st"]


def keep_items_current(
    items: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each item's latest state and first extraction date. Late-arriving rows never overwrite newer ones."""
    table = warehouse.table(CURRENT_ITEMS_TABLE)

    def upsert_latest_states(batch: MicroBatch) -> None:
        combined_df = batch.stored(table, like=batch.rows).unionByName(batch.rows)
        batch.upsert(
            table,
            deduplicate_latest(
                combined_df,
                ITEM_KEY,
                LOAD_DATE_COLUMN,
                first_etl_date=F.min("first_etl_date"),
            ),
        )

    states = items.selectExpr(
        ITEM_KEY,
        *_CURRENT_COLUMNS,
        LOAD_DATE_COLUMN,
        f"{LOAD_DATE_COLUMN} AS first_etl_date",
    )
    return start(states, ITEM_KEY, table, upsert_latest_states, every)


def land_sale_states(
    items: DataFrame, source: str, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated states of sold items, enriched with channel, status name and bundle flag.

    Orders, interactions and codes are reread from the staging folder ``source`` for each batch.
    """
    table = warehouse.table(SALE_STATES_TABLE)

    def append_sale_states(batch: MicroBatch) -> None:
        staging = Staging(warehouse.spark, source)
        sales = (
            filter_sold_items(batch.unseen(table, batch.rows, _STATE_KEY), staging)
            .transform(staging.look_up, "ord_item_st", ord_item_st="name")
            .transform(staging.look_up, "prod_ofr", is_bndl="is_bndl")
            .withColumn("dlv_st", delivery_status())
            .select(
                *_STATE_KEY,
                *_SALE_COLUMNS,
                "sale_cnl_id",
                "bsn_inter_spec_id",
                "ord_item_st",
                "is_bndl",
            )
        )
        batch.append(table, sales)

    states = items.select(*_STATE_KEY, *_SALE_COLUMNS, "bsn_inter_id", "ord_item_st_id")
    return start(states, ITEM_KEY, table, append_sale_states, every)


def count_daily_changes(
    items: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Count status changes per business day and status. Duplicate changes are counted once."""
    table = warehouse.table(DAILY_CHANGES_TABLE)
    seen_table = warehouse.table(f"{DAILY_CHANGES_TABLE}_seen")

    def update_counts(batch: MicroBatch) -> None:
        new_changes = batch.remember(
            seen_table, batch.rows, batch.rows.columns
        ).selectExpr(
            "date(changed) AS change_day",
            "ord_item_st_id",
            "1L AS change_count",
            "changed AS last_change_date",
        )
        grouped = (
            table.read(or_empty=new_changes)
            .union(new_changes)
            .groupBy("change_day", "ord_item_st_id")
        )
        table.replace(
            grouped.agg(F.sum("change_count"), F.max("last_change_date")).toDF(
                *new_changes.columns
            ),
            batch.load,
        )

    changes = items.selectExpr(
        ITEM_KEY, "coalesce(udate, cdate) AS changed", "ord_item_st_id"
    )
    return start(
        changes.where("changed IS NOT NULL"), ITEM_KEY, table, update_counts, every
    )


def match_item_carriers(
    items: DataFrame,
    attributes: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Join item states to active carrier attributes within ``ATTRIBUTE_TOLERANCE``, regardless of arrival order."""
    table = warehouse.table(ITEM_CARRIERS_TABLE)
    states_table = warehouse.table(f"{ITEM_CARRIERS_TABLE}_states")
    carriers_table = warehouse.table(f"{ITEM_CARRIERS_TABLE}_values")
    states = items.selectExpr(
        f"{LOAD_DATE_COLUMN} AS item_etl_date", ITEM_KEY, "cust_id", "ord_item_st_id"
    )
    carriers = (
        attributes.where(
            f"src_table = 'cust_ord_item_char_val' AND is_actv = 1 AND {ITEM_KEY} IS NOT NULL"
        )
        .where(is_in("char_id", codes.CARRIER_ATTRIBUTES.values()))
        .selectExpr(
            "rec_id",
            ITEM_KEY,
            "char_id",
            "val",
            f"{LOAD_DATE_COLUMN} AS attribute_etl_date",
        )
    )

    def append_matches(batch: MicroBatch) -> None:
        batch_states = batch.rows.where("rec_id IS NULL").select(*states.columns)
        batch_carriers = batch.rows.where("rec_id IS NOT NULL").select(
            *carriers.columns
        )
        new_states, new_carriers = run_concurrently(
            warehouse.spark,
            [
                partial(
                    batch.remember,
                    states_table,
                    batch_states,
                    [ITEM_KEY, "item_etl_date"],
                ),
                partial(batch.remember, carriers_table, batch_carriers, ["rec_id"]),
            ],
        )
        all_states = batch.stored(states_table).union(new_states)
        existing_carriers = batch.stored(carriers_table)
        matches = _join_states_to_carriers(all_states, new_carriers).union(
            _join_states_to_carriers(new_states, existing_carriers)
        )
        batch.append(
            table,
            matches.select(
                "rec_id", *states.columns, "char_id", "val", "attribute_etl_date"
            ),
        )

    return start(
        states.unionByName(carriers, allowMissingColumns=True),
        ITEM_KEY,
        table,
        append_matches,
        every,
    )


def _join_states_to_carriers(states: DataFrame, carriers: DataFrame) -> DataFrame:
    return join_within_tolerance(
        states,
        carriers,
        ITEM_KEY,
        "item_etl_date",
        "attribute_etl_date",
        ATTRIBUTE_TOLERANCE,
    )
