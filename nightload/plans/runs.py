"""Shared warehouse job steps: append a batch to the landing table, upsert the current table, update the history."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from nightload.defaults import PREVIOUS_RUN_TIME, RUN_TIME
from nightload.functions.dates import moment
from nightload.functions.flags import flag
from nightload.operators.history import (
    IS_CURRENT,
    LOAD_DATE_COLUMN,
    VERSION_COLUMNS,
    VersionedEntity,
    apply_changes,
    find_changed_keys,
    open_versions,
)
from nightload.operators.merge import require_unique_key, upsert
from nightload.operators.positions import split_by_keys
from nightload.plans.journal import Journal, Timing, run_timed
from nightload.sources.database import Database
from nightload.sources.schemas import SchemaMismatchError, conform_to_schema
from nightload.sources.scratch import materialize, releasing_scratch
from nightload.sources.staging import Staging
from nightload.sources.warehouse import Table, Warehouse

# Partition values of a history table.
_CLOSED, _CURRENT = 0, 1

# Name of the load that seeds a table from the predecessor database. It belongs to a separate load series.
_SEED_LOAD_NAME = "predecessor-rows"


class HistorySpec(NamedTuple):
    """A job's SCD Type 2 history table and the entity it tracks."""

    table: str
    entity: VersionedEntity


@dataclass(frozen=True)
class Job:
    """A warehouse job definition: its input extracts, batch builder and target tables."""

    name: str
    extracts: tuple[str, ...]
    batch: Callable[["Run"], DataFrame]
    key: str
    landing_table: str
    current_table: str
    history: HistorySpec | None = None
    key_is_unique: bool = False

    @property
    def tables(self) -> list[str]:
        """The job's target tables, in publish order."""
        return [
            self.landing_table,
            self.current_table,
            *([self.history.table] if self.history else []),
        ]


class Run:
    """A single run of the jobs. The run time is the timestamp of all its writes and identifies its load in each table.

    Runs are idempotent: restarting with the same run time only completes the unfinished steps.
    ``until`` excludes later extracts, and ``stop_after`` names a table after which to raise ``Stopped``.
    ``predecessor`` is the legacy warehouse database: a current or history table that does not yet exist
    in this warehouse is seeded from it. ``series`` prefixes the load name to distinguish this run's loads from
    the nightly ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        warehouse: str | None,
        run_time: datetime,
        *,
        until: datetime | None = None,
        stop_after: str | None = None,
        predecessor: Database | None = None,
        series: str | None = None,
    ):
        self.staging = Staging(spark, source, until)
        self.warehouse = Warehouse(spark, warehouse)
        self.run_time = run_time
        self.load = "-".join(filter(None, [series, f"{run_time:%Y%m%dT%H%M%S}"]))
        self.journal = Journal(self.warehouse, self.load, stop_after)
        self._predecessor = predecessor

    def execute(self, job: Job) -> Timing:
        """Update all of the job's tables for this run."""
        return run_timed(job.name, partial(self._execute, job))

    def land(self, job: Job) -> DataFrame:
        """Idempotently append the job's batch to its landing table and read it back."""
        self._step(job.landing_table, partial(self._append_batch, job))
        return self.warehouse.table(job.landing_table).read_batch(self.load)

    def published(self, table: str) -> DataFrame:
        """Read a table's snapshot as of this run. Fails if the run has not published it yet."""
        return self.warehouse.table(table).read_as_of(self.load)

    def _execute(self, job: Job) -> None:
        self._step(job.landing_table, partial(self._append_batch, job))
        self._step(job.current_table, partial(self._merge_batch, job))
        if job.history:
            self._step(job.history.table, partial(self._keep_history, job))

    def _step(self, table_name: str, write_fn: Callable[[Table], None]) -> None:
        self.journal.step(
            table_name,
            partial(self._write_once, self.warehouse.table(table_name), write_fn),
        )

    def _write_once(self, table: Table, write_fn: Callable[[Table], None]) -> None:
        if table.is_due(self.load):
            with releasing_scratch():
                write_fn(table)

    def _append_batch(self, job: Job, table: Table) -> None:
        self.staging.verify(*job.extracts)
        table.append(
            job.batch(self).withColumn(LOAD_DATE_COLUMN, moment(self.run_time)),
            self.load,
        )

    def _merge_batch(self, job: Job, table: Table) -> None:
        batch = self.warehouse.table(job.landing_table).read_batch(self.load)
        if job.key_is_unique:
            require_unique_key(batch, job.key)
        if self._predecessor and not table.exists():
            table.append(
                self._inherited(job.current_table, job.key, like=batch), _SEED_LOAD_NAME
            )
        table.replace(
            (
                upsert(table.read(), batch, job.key, stored=True)
                if table.exists()
                else batch
            ),
            self.load,
        )

    def _keep_history(self, job: Job, table: Table) -> None:
        """Update the SCD2 history. Closed versions are immutable, so only the current partition is read and rewritten."""
        entity = job.history.entity
        snapshot = self.published(job.current_table)
        partition_col = flag(IS_CURRENT)
        initial_versions = open_versions(snapshot, entity, self.run_time)
        if self._predecessor and not table.exists():
            table.append(
                self._inherited(job.history.table, job.key, like=initial_versions),
                _SEED_LOAD_NAME,
                partition_col,
            )
        if not table.exists():
            table.replace_partitions(
                [_CURRENT], initial_versions, self.load, partition_col
            )
            return
        current_versions = table.read([_CURRENT])
        changed_rows, _ = split_by_keys(
            snapshot, find_changed_keys(snapshot, current_versions, job.key), job.key
        )
        expiring_versions, unchanged_versions = split_by_keys(
            current_versions, changed_rows, job.key
        )
        updates = apply_changes(expiring_versions, changed_rows, entity, self.run_time)
        closed, opened = (
            updates.where(f"row_action = '{action}'").drop("row_action")
            for action in ("closed", "opened")
        )
        partitions = {
            _CLOSED: closed,
            _CURRENT: opened.union(unchanged_versions.selectExpr(*opened.columns)),
        }
        table.replace_with_parts([_CURRENT], partitions, self.load)

    def _inherited(self, table_name: str, key: str, like: DataFrame) -> DataFrame:
        """Read a predecessor table with ``like``'s schema. Key and version columns are required; others default to null."""
        source_columns = self._predecessor.columns(table_name)
        if missing := [
            column
            for column in like.columns
            if column in (key, *VERSION_COLUMNS) and column not in source_columns
        ]:
            raise SchemaMismatchError(
                f"the predecessor's {table_name} lacks {', '.join(missing)}"
            )
        return conform_to_schema(
            self._predecessor.read(table_name, split_by=key), like.schema
        )


def replay_runs(
    spark: SparkSession, source: str, warehouse: str | None, *jobs: Job
) -> Run:
    """Execute the jobs for the previous run on the extracts available then, and for the latest run on all extracts."""
    previous_run = Run(
        spark, source, warehouse, PREVIOUS_RUN_TIME, until=PREVIOUS_RUN_TIME
    )
    latest_run = Run(spark, source, previous_run.warehouse.path, RUN_TIME)
    for run in (previous_run, latest_run):
        for job in jobs:
            run.execute(job)
    return latest_run
