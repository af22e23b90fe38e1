"""Bitemporal SCD Type 2 history, tracked in business time and system time.

``effective_from_date`` and ``effective_to_date`` record when a version was valid, based on source
timestamps. ``sys_effective_from_date`` and ``sys_effective_to_date`` record when a load opened and
closed it. Rows are compared column by column, using null-safe equality and exact string matching.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from nightload.functions.dates import moment
from nightload.operators.joins import lookup
from nightload.operators.sequences import Sequences, lead_scan, lag_scan
from nightload.operators.sets import count_row_occurrences
from nightload.operators.skew import find_hot_keys

LOAD_DATE_COLUMN = "etl_date"
IS_CURRENT = "is_current_record = 1"
VERSION_COLUMNS = [
    "effective_from_date",
    "effective_to_date",
    "is_current_record",
    "sys_effective_from_date",
    "sys_effective_to_date",
]

# Values of these types are equal if and only if their string forms are, and those are never empty or contain commas.
_HASHABLE_TYPES = (IntegralType, DecimalType, BooleanType, DateType, TimestampNTZType)


class VersionedEntity(NamedTuple):
    """The key column and the source update and creation timestamp columns of a versioned entity."""

    key: str
    updated: str
    created: str


def find_changed_keys(
    incoming_df: DataFrame, current_df: DataFrame, key: str
) -> DataFrame:
    """Return the keys whose incoming rows differ, as a multiset, from their current versions, ignoring load dates.

    Strings and ``_HASHABLE_TYPES`` columns are compared through one SHA-256 digest per row to avoid shuffling them.
    """
    compare_cols = [
        column
        for column in incoming_df.columns
        if column not in (key, LOAD_DATE_COLUMN)
    ]
    fingerprint = _row_fingerprint_sql(
        incoming_df.selectExpr(*compare_cols)
        .union(current_df.selectExpr(*compare_cols))
        .schema
    )
    no_skew = (
        find_hot_keys(key, incoming_df.select(key).union(current_df.select(key)))
        is None
    )
    counts_df = count_row_occurrences(
        incoming_df.selectExpr(key, fingerprint),
        current_df.selectExpr(key, fingerprint),
        within=key if no_skew else None,
    )
    return counts_df.where("left_rows <> right_rows").select(key).distinct()


def _row_fingerprint_sql(schema: StructType) -> str:
    """Build SQL for a struct with a digest of the columns that serialize unambiguously, plus the rest unhashed."""
    serialized_exprs, unhashed_cols = [], []
    for field in schema:
        if field.dataType == StringType():
            serialized_exprs.append(
                f"concat(octet_length({field.name}), ':', {field.name})"
            )
        elif isinstance(field.dataType, _HASHABLE_TYPES):
            serialized_exprs.append(
                f"string(CAST({field.name} AS {field.dataType.simpleString()}))"
            )
        else:
            unhashed_cols.append(field.name)
    # The lambda disables whole-stage codegen, which for wide rows emits a method too large for the JVM to compile.
    hash_input = f"array_join(transform(array({', '.join(serialized_exprs)}), _value -> coalesce(_value, '')), ',')"
    return f"struct({', '.join([f'unhex(sha2({hash_input}, 256)) AS _digest', *unhashed_cols])}) AS state"


def open_versions(
    changes_df: DataFrame, entity: VersionedEntity, run_time: datetime
) -> DataFrame:
    """Add the SCD Type 2 columns that mark each row as a current version."""
    return changes_df.withColumns(
        {
            LOAD_DATE_COLUMN: moment(run_time),
            "effective_from_date": coalesce(entity.updated, entity.created),
            "effective_to_date": moment(None),
            "is_current_record": lit(1),
            "sys_effective_from_date": moment(run_time),
            "sys_effective_to_date": moment(None),
        }
    )


def close_versions(
    history_df: DataFrame,
    changes_df: DataFrame,
    entity: VersionedEntity,
    run_time: datetime,
) -> DataFrame:
    """Expire the current versions of changed keys. ``row_action`` is 'closed' for those rows and 'kept' otherwise."""
    end_dates_df = changes_df.groupBy(entity.key).agg(
        expr(f"struct(max({entity.updated}) AS at) AS _ending")
    )
    should_close = expr(f"_ending IS NOT NULL AND {IS_CURRENT}")
    closed_values = {
        "effective_to_date": col("_ending.at"),
        "is_current_record": lit(0),
        "sys_effective_to_date": moment(run_time),
    }
    updates = {
        name: when(should_close, value).otherwise(col(name))
        for name, value in closed_values.items()
    }
    action = when(should_close, "closed").otherwise("kept")
    return (
        lookup(history_df, end_dates_df, entity.key)
        .withColumns({**updates, "row_action": action})
        .drop("_ending")
    )


def apply_changes(
    history_df: DataFrame,
    changes_df: DataFrame,
    entity: VersionedEntity,
    run_time: datetime,
) -> DataFrame:
    """Merge changes into the history, setting each row's ``row_action`` to 'kept', 'closed' or 'opened'.

    ``changes_df`` must hold all new rows for the changed keys. Columns found only in the history are dropped.
    """
    opened_df = open_versions(changes_df, entity, run_time).withColumn(
        "row_action", lit("opened")
    )
    return (
        close_versions(history_df, changes_df, entity, run_time)
        .selectExpr(*opened_df.columns)
        .union(opened_df)
    )


def build_history_from_snapshots(
    snapshots_df: DataFrame, entity: VersionedEntity, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build, in a single pass, the history that loading each snapshot in order would produce.

    A snapshot row opens a version if it is the first for its key or differs from the previous one in a
    tracked column. Rows with the same key and load date must be exact duplicates.
    """
    versions = (
        Sequences.of(snapshots_df, entity.key, LOAD_DATE_COLUMN, ignore_copies=True)
        .add(_before=lag_scan(*tracked_cols))
        .where(f"NOT (_before <=> struct({', '.join(tracked_cols)}))")
        .add(_next=lead_scan(entity.updated, LOAD_DATE_COLUMN))
    )
    return versions.rows().selectExpr(
        *snapshots_df.columns,
        f"coalesce({entity.updated}, {entity.created}) AS effective_from_date",
        f"_next.{entity.updated} AS effective_to_date",
        "if(_next IS NULL, 1, 0) AS is_current_record",
        f"{LOAD_DATE_COLUMN} AS sys_effective_from_date",
        f"_next.{LOAD_DATE_COLUMN} AS sys_effective_to_date",
    )


def as_of(
    history_df: DataFrame, business_time: datetime, system_time: datetime
) -> DataFrame:
    """Return the versions valid at ``business_time``, as recorded in the warehouse at ``system_time``."""
    business_ts = moment(business_time)
    system_ts = moment(system_time)
    has_started = (col("sys_effective_from_date") <= system_ts) & (
        col("effective_from_date") <= business_ts
    )
    has_ended = (col("sys_effective_to_date") <= system_ts) & (
        col("effective_to_date") <= business_ts
    )
    return history_df.where(has_started & ~has_ended.eqNullSafe(True))
