"""Intermediate tables stored in the cluster's shared checkpoint folder, so they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from nightload.session import run_concurrently
from nightload.sources.files import TemporaryFolder


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted when the Spark application exits, and return its path."""
    return TemporaryFolder(spark, _get_shared_folder(spark)).path


class Scratch:
    """Context manager that tracks intermediate tables and deletes any unreleased ones on exit."""

    def __init__(self):
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.release(*self._folders)

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Write the DataFrame to Parquet and read it back, truncating its lineage.

        Unlike a checkpoint, a written table gives Spark accurate size statistics for planning downstream joins.
        """
        spark = rows.sparkSession
        folder = TemporaryFolder(spark, _get_shared_folder(spark))
        rows.write.parquet(f"{folder.path}/rows")
        materialized = spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
        self._folders[materialized] = folder
        return materialized

    def materialize_and_count(
        self, rows: DataFrame, /, **conditions: str
    ) -> tuple[DataFrame, dict[str, int]]:
        """Materialize the DataFrame and count the rows matching each SQL condition during the write."""
        observation = Observation()
        count_exprs = (
            expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        )
        materialized = self.materialize(rows.observe(observation, *count_exprs))
        return materialized, observation.get

    def release(self, *tables: DataFrame) -> None:
        """Delete tables materialized by this instance. They must not be read afterwards."""
        for table in tables:
            self._folders.pop(table).remove()


_active_scratch: ContextVar[Scratch | None] = ContextVar("scratch", default=None)


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """On exit, delete all tables that ``materialize`` created in the block. Use for jobs that write their own output."""
    with Scratch() as scratch:
        token = _active_scratch.set(scratch)
        try:
            yield
        finally:
            _active_scratch.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame until the enclosing ``releasing_scratch`` block, or else the application, exits."""
    return (_active_scratch.get() or Scratch()).materialize(rows)


def materialize_concurrently(*tables: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        tables[0].sparkSession, (partial(materialize, rows) for rows in tables)
    )


def materialize_and_count(
    rows: DataFrame, /, **conditions: str
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize the DataFrame and count the rows matching each SQL condition during the write."""
    return (_active_scratch.get() or Scratch()).materialize_and_count(
        rows, **conditions
    )
