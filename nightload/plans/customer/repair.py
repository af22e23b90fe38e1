"""Repair of the legacy customer history, so that every customer has one contiguous timeline."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from nightload.audits.histories import find_scd2_violations
from nightload.functions.dates import moment
from nightload.functions.flags import flag
from nightload.operators.history import LOAD_DATE_COLUMN, VERSION_COLUMNS
from nightload.operators.ranking import first_per_key
from nightload.operators.sequences import Sequences, preceding_min
from nightload.operators.sets import multiset_difference
from nightload.plans.customer.contacts import CONTACT_COLUMNS, HISTORY_TABLE
from nightload.sources.scratch import materialize, releasing_scratch
from nightload.sources.staging import Staging
from nightload.sources.warehouse import Warehouse

REPAIRED = "dwd_hstr_contact_repaired"
QUARANTINE = "dwd_hstr_contact_quarantine"

_KEY, *_TRACKED = CONTACT_COLUMNS
_START = "effective_from_date"
_LOADED = "sys_effective_from_date"


class HistoryRepairError(RuntimeError):
    """Raised when the repaired history still violates an SCD2 rule and is therefore not published."""


def repair_history(history_df: DataFrame) -> DataFrame:
    """Deduplicate to one version per customer and load, then recompute end dates and current flags.

    The last loaded version is current. A null start falls back to the party's update time, its creation time, then
    the load time. Among duplicates, the row with the latest start is kept. Later loads override earlier ones: a
    version ends at the earliest start of any later-loaded version, but never before its own start.
    """
    filled_df = history_df.withColumn(
        _START, coalesce(_START, "udate_party", "cdate_party", _LOADED)
    )
    sort_columns = dict.fromkeys(
        [_START, LOAD_DATE_COLUMN, *_TRACKED, *history_df.columns]
    )
    deduped_df = first_per_key(
        filled_df,
        [_KEY, _LOADED],
        ", ".join(f"{name} DESC NULLS LAST" for name in sort_columns),
    )
    with_age_df = materialize(
        deduped_df.withColumn("_age", moment(datetime.max) - col(_LOADED))
    )
    newest_first = Sequences.of(with_age_df, _KEY, "_age")
    with_next_df = newest_first.add(
        _next_load=preceding_min(_LOADED), _next_start=preceding_min(_START)
    ).rows()
    validity_columns = {
        "effective_to_date": expr(f"if(_next_start < {_START}, {_START}, _next_start)"),
        "is_current_record": flag("_next_load IS NULL"),
        "sys_effective_to_date": col("_next_load"),
    }
    return with_next_df.withColumns(validity_columns).select(*history_df.columns)


def customer_history_repair(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Publish the repaired history if it passes the SCD2 audit. Dropped and modified rows are quarantined first."""
    staging = Staging(spark, source)
    target = Warehouse(spark, warehouse)
    staging.verify(HISTORY_TABLE)
    history_df = staging.extract(HISTORY_TABLE)
    table = target.table(REPAIRED)

    def audit_and_quarantine(written_df: DataFrame) -> None:
        if violation := find_scd2_violations(written_df).first():
            raise HistoryRepairError(str(violation))
        target.table(QUARANTINE).replace(
            multiset_difference(history_df, written_df).where("in_left").drop("in_left")
        )

    with releasing_scratch():
        table.replace(repair_history(history_df), inspect=audit_and_quarantine)
    return table.read().select(*CONTACT_COLUMNS, LOAD_DATE_COLUMN, *VERSION_COLUMNS)
