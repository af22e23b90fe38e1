"""Streaming job that maintains an SCD Type 2 history of party contact data."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from nightload.operators.history import (
    LOAD_DATE_COLUMN,
    VERSION_COLUMNS,
    VersionedEntity,
    build_history_from_snapshots,
)
from nightload.operators.joins import lookup
from nightload.sources.warehouse import Warehouse
from nightload.streaming.batches import MicroBatch, start

PARTY_ENTITY = VersionedEntity("party_id", updated="udate", created="cdate")
PARTY_HISTORY_TABLE = "dwd_hstr_party"
TRACKED_COLUMNS = ["st_id", "lst_name", "email", "mobile_phone"]


def keep_party_history(
    parties: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain one version per change in a party's tracked columns.

    A late-arriving row may fall between two identical states and split their version. All states are therefore
    stored, not only those that start a version, and each batch rebuilds the history of the affected parties.
    """
    table = warehouse.table(PARTY_HISTORY_TABLE)
    states_table = warehouse.table(f"{PARTY_HISTORY_TABLE}_states")

    def rebuild_history(batch: MicroBatch) -> None:
        new_states = batch.remember(
            states_table, batch.rows, [PARTY_ENTITY.key, LOAD_DATE_COLUMN]
        )
        affected_keys = new_states.select(PARTY_ENTITY.key).distinct()
        states = new_states.union(
            lookup(batch.stored(states_table), affected_keys, PARTY_ENTITY.key, "semi")
        )
        versions = build_history_from_snapshots(states, PARTY_ENTITY, TRACKED_COLUMNS)
        batch.upsert(
            table, versions.select(PARTY_ENTITY.key, *TRACKED_COLUMNS, *VERSION_COLUMNS)
        )

    states = parties.select(
        PARTY_ENTITY.key,
        *TRACKED_COLUMNS,
        PARTY_ENTITY.updated,
        PARTY_ENTITY.created,
        LOAD_DATE_COLUMN,
    )
    return start(states, PARTY_ENTITY.key, table, rebuild_history, every)
