"""Maintenance of the legacy customer history table, which tracks contact data only.

Years of loads have left data quality issues: customers may have zero or multiple current rows, versions may
overlap or be redundant, and rows may be duplicated. This module tolerates all of these.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from nightload.defaults import REPORT_BUSINESS_TIME, REPORT_SYSTEM_TIME, RUN_TIME
from nightload.functions.dates import moment
from nightload.operators.history import (
    IS_CURRENT,
    LOAD_DATE_COLUMN,
    apply_changes,
    as_of,
)
from nightload.operators.joins import with_exists_flags
from nightload.operators.merge import (
    insert_only,
    require_unique_key,
    update_only,
    upsert,
    upsert_with_actions,
)
from nightload.operators.periods import merge_periods
from nightload.operators.sets import set_difference
from nightload.plans.customer.dimension import CUSTOMER_ENTITY
from nightload.plans.customer.profile import join_customers_to_parties
from nightload.sources.scratch import materialize
from nightload.sources.staging import Staging
from nightload.sources.warehouse import Warehouse

HISTORY_TABLE = "dwd_hstr_customer"
CONTACTS = "dwd_contact"
CONTACT_HISTORY = "dwd_hstr_contact"
CONTACT_DELTA = "dwd_hstr_contact_delta"
CONTACT_COLUMNS = """
    cust_id party_id st_id_cust cust_tp_id frst_name lst_name email mobile_phone cdate_party udate_party
""".split()


def get_staged_contacts(staging: Staging) -> DataFrame:
    """Return each customer's contact data from the staging extracts."""
    return join_customers_to_parties(staging).selectExpr(*CONTACT_COLUMNS)


def get_current_contacts(staging: Staging) -> DataFrame:
    """Return the current rows of the legacy history table."""
    return staging.extract(HISTORY_TABLE).where(IS_CURRENT)


def get_changed_contacts(staging: Staging, current_df: DataFrame) -> DataFrame:
    """Return staged rows that match none of the customer's current rows, ignoring load and validity timestamps."""
    return set_difference(get_staged_contacts(staging), current_df)


def customer_changed_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return the rows that the next load would create versions for, labeled 'new' or 'changed'."""
    staging = Staging(spark, source)
    current_df = get_current_contacts(staging)
    flagged_df = with_exists_flags(
        get_changed_contacts(staging, current_df),
        CUSTOMER_ENTITY.key,
        even=True,
        is_known=current_df,
    )
    return flagged_df.selectExpr(
        *CONTACT_COLUMNS, "if(is_known = 1, 'changed', 'new') AS change_kind"
    )


def _build_validated_batch(staging: Staging, run_time: datetime) -> DataFrame:
    staging.verify("cust", "party", HISTORY_TABLE)
    batch_df = materialize(get_staged_contacts(staging))
    require_unique_key(batch_df, CUSTOMER_ENTITY.key)
    return batch_df.withColumn(LOAD_DATE_COLUMN, moment(run_time))


def customer_upsert(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert the staged contacts into the contact table and return the result with each row's merge action.

    The first upsert is seeded from the current rows of the legacy history.
    """
    staging = Staging(spark, source)
    table = Warehouse(spark, warehouse).table(CONTACTS)
    batch_df = _build_validated_batch(staging, run_time)
    existing_df = table.read() if table.exists() else get_current_contacts(staging)
    table.replace(upsert(existing_df, batch_df, CUSTOMER_ENTITY.key))
    return upsert_with_actions(existing_df, batch_df, CUSTOMER_ENTITY.key)


def customer_update_only(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the current contacts with existing customers updated, for corrections that must not insert rows."""
    staging = Staging(spark, source)
    return update_only(
        get_current_contacts(staging),
        _build_validated_batch(staging, run_time),
        CUSTOMER_ENTITY.key,
    )


def customer_insert_only(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the current contacts with new customers inserted, for loads that must not update existing rows."""
    staging = Staging(spark, source)
    return insert_only(
        get_current_contacts(staging),
        _build_validated_batch(staging, run_time),
        CUSTOMER_ENTITY.key,
    )


def customer_history_apply(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Close the current SCD2 versions of changed customers, open new ones, and return the full history.

    The legacy history only seeds the warehouse table. Closed and opened rows are also published to a delta table
    for CDC consumers. That table is published first, so a failure between the two writes cannot lose changes.
    """
    staging = Staging(spark, source)
    target = Warehouse(spark, warehouse)
    staging.verify("cust", "party", HISTORY_TABLE)
    table = target.table(CONTACT_HISTORY)
    existing_df = (
        table.read().drop("row_action")
        if table.exists()
        else staging.extract(HISTORY_TABLE)
    )
    changed_df = materialize(
        get_changed_contacts(staging, existing_df.where(IS_CURRENT))
    )

    def publish_delta(written_df: DataFrame) -> None:
        target.table(CONTACT_DELTA).replace(written_df.where("row_action <> 'kept'"))

    table.replace(
        apply_changes(existing_df, changed_df, CUSTOMER_ENTITY, run_time),
        inspect=publish_delta,
    )
    return table.read()


def customer_history_compaction(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Publish the history with identical versions merged where they overlap or are adjacent in system time.

    Identical versions separated by a gap are not merged. An end time before its start is clamped to the start.
    """
    start_col = "sys_effective_from_date"
    end_col = "sys_effective_to_date"
    staging = Staging(spark, source)
    staging.verify(HISTORY_TABLE)
    versions_df = staging.extract(HISTORY_TABLE).withColumn(
        end_col, expr(f"if({end_col} < {start_col}, {start_col}, {end_col})")
    )
    merged_df = merge_periods(
        versions_df, CONTACT_COLUMNS, start_col, end_col, earliest="effective_from_date"
    )
    compacted_df = merged_df.selectExpr(
        *CONTACT_COLUMNS, "effective_from_date", start_col, end_col, "merged_rows"
    )
    return Warehouse(spark, warehouse).store("dwd_hstr_contact_compact", compacted_df)


def customer_as_of_snapshot(
    spark: SparkSession,
    source: str,
    business_time: datetime = REPORT_BUSINESS_TIME,
    system_time: datetime = REPORT_SYSTEM_TIME,
) -> DataFrame:
    """Return the contacts valid at ``business_time`` as known at ``system_time``, to reproduce a past report."""
    versions_df = as_of(
        Staging(spark, source).extract(HISTORY_TABLE), business_time, system_time
    )
    return versions_df.selectExpr(
        *CONTACT_COLUMNS, "effective_from_date", "sys_effective_from_date"
    ).distinct()
