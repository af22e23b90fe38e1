"""Warehouse tables stored as Parquet folders with atomic commits.

A load writes its rows to a new folder and then commits a small numbered manifest that lists the
table's folders. Readers use the latest manifest, so they never see a partial load, a table can be
rebuilt from its own data, and retrying a committed load is idempotent.
Files are never overwritten or deleted. Each table supports one writer at a time.
"""

from collections.abc import Callable, Collection, Iterator, Mapping
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from nightload.operators.merge import upsert_sequentially
from nightload.session import run_concurrently
from nightload.sources.files import Location
from nightload.sources.schemas import require_columns
from nightload.sources.scratch import create_scratch_folder

_PARTITION_COLUMN = "table_partition"

# Parquet v2 uses delta encoding for IDs and timestamps.
_FILE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

Step = Callable[[DataFrame], DataFrame]


class NotPublishedError(LookupError):
    """Raised when the requested table or load has not been published."""


class OutOfOrderLoadError(ValueError):
    """Raised when a load targets a table that already contains a later load of the same series."""


class _Folder(NamedTuple):
    path: str
    partition: int | None
    load: str | None
    size: int


class _Manifest(NamedTuple):
    """Metadata for one table version.

    ``marks`` holds the latest load ID of each series. If ``key`` is set, rows in later folders override
    rows with the same key in earlier ones.
    """

    number: int = 0
    load: str | None = None
    marks: dict[str, str] = {}
    folders: list[_Folder] = []
    schema: dict | None = None
    key: str | None = None


class Table:
    """A versioned table, optionally split into numbered partitions that can be read and replaced individually.

    A write with a load ID is a no-op if that load is already published. The prefix before the ID's last hyphen is
    its series. IDs must increase within a series, so a manifest only needs each series' high-water mark.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._lists = Location(spark, f"{path}/_published")

    def exists(self) -> bool:
        """Return whether the table has a published version."""
        return bool(self._lists.names())

    def loads(self) -> list[str]:
        """Return the load IDs of the retained manifests, oldest first."""
        return [manifest.load for manifest in self._versions() if manifest.load][::-1]

    def is_due(self, load_id: str) -> bool:
        """Return whether a load is still unpublished. Raise if a later load was published without it."""
        latest_load_id = self._newest().marks.get(_get_load_series(load_id), "")
        if load_id < latest_load_id and load_id not in self.loads():
            raise OutOfOrderLoadError(
                f"{self.path} already holds load {latest_load_id}, which is later than {load_id}"
            )
        return load_id > latest_load_id

    def read(
        self,
        partitions: Collection[int] | None = None,
        *,
        without_load: str | None = None,
        or_empty: DataFrame | None = None,
        narrow: Step | None = None,
    ) -> DataFrame:
        """Read the table, optionally selecting partitions or excluding the rows written by one load.

        Before the first load, return an empty DataFrame with the schema of ``or_empty``, or raise if it is not given.
        ``narrow`` is a key filter applied before rows from different folders are merged.
        """
        manifest = self._newest()
        if not manifest.number:
            if or_empty is None:
                raise NotPublishedError(self.path)
            return self.spark.read.schema(or_empty.schema).parquet().where("false")
        folders = [
            folder
            for folder in manifest.folders
            if partitions is None or folder.partition in partitions
        ]
        return self._scan(
            manifest,
            [
                folder
                for folder in folders
                if not without_load or folder.load != without_load
            ],
            narrow,
        )

    def read_as_of(self, load_id: str) -> DataFrame:
        """Read the table snapshot as of the given load."""
        manifest = self._after(load_id)
        return self._scan(manifest, manifest.folders)

    def read_batch(self, load_id: str) -> DataFrame:
        """Read only the rows written by the given load."""
        manifest = self._after(load_id)
        return self._scan(
            manifest, [folder for folder in manifest.folders if folder.load == load_id]
        )

    def append(
        self, df: DataFrame, load_id: str, partition_by: Column | None = None
    ) -> None:
        """Append rows. They must include all existing columns and may add new ones."""
        self._publish(df, load_id, lambda folder: True, partition_by)

    def upsert(self, df: DataFrame, load_id: str, key: str) -> None:
        """Upsert rows, superseding all earlier rows with the same key. Only new rows are written (merge-on-read)."""
        self._publish(df, load_id, lambda folder: True, key=key)

    def replace(
        self,
        df: DataFrame,
        load_id: str | None = None,
        inspect: Callable[[DataFrame], object] | None = None,
    ):
        """Replace all rows. ``inspect`` receives the written data before the commit and may raise to abort it."""
        self._publish(df, load_id, lambda folder: False, inspect=inspect)

    def replace_partitions(
        self,
        partitions: Collection[int],
        df: DataFrame,
        load_id: str,
        partition_by: Column,
    ) -> None:
        """Clear the given partitions and append the rows, which may also belong to other partitions."""
        self._publish(
            df, load_id, lambda folder: folder.partition not in partitions, partition_by
        )

    def replace_with_parts(
        self, partitions: Collection[int], parts: Mapping[int, DataFrame], load_id: str
    ) -> None:
        """Like ``replace_partitions``, but avoid a sort by taking one DataFrame per partition, all with one schema."""
        self._publish(
            next(iter(parts.values())),
            load_id,
            lambda folder: folder.partition not in partitions,
            parts=parts,
        )

    def compact(self, min_folders: int, apply_layout: Step) -> None:
        """Compact the newest folders of an unpartitioned table.

        A merge needs at least ``min_folders`` folders, the oldest being no larger than the rest combined. Each merge
        at least doubles that folder, so a row is rewritten O(log n) times and O(log n) folders remain.
        """
        manifest = self._newest()
        candidates = manifest.folders
        while candidates and candidates[0].size > sum(
            folder.size for folder in candidates[1:]
        ):
            candidates = candidates[1:]
        if len(candidates) >= min_folders:
            self._publish(
                apply_layout(self._scan(manifest, candidates)),
                None,
                lambda folder: folder not in candidates,
                key=manifest.key,
            )

    def unused_paths(self, keep_lists: int = 1) -> list[str]:
        """Return expired manifests and folders of replaced or incomplete loads. Only delete them between writes."""
        manifest_names = self._lists.names()
        expired_names = manifest_names[:-keep_lists]
        retained_manifests = map(self._version, manifest_names[-keep_lists:])
        referenced = {
            folder.path.partition("/")[0]
            for manifest in retained_manifests
            for folder in manifest.folders
        }
        orphaned_paths = [
            f"{self.path}/{name}"
            for name in Location(self.spark, self.path).names()
            if name not in referenced
        ]
        return [*((self._lists / name).path for name in expired_names), *orphaned_paths]

    def _publish(
        self,
        df: DataFrame,
        load_id: str | None,
        should_retain: Callable[[_Folder], bool],
        partition_by: Column | None = None,
        *,
        key: str | None = None,
        parts: Mapping[int, DataFrame] | None = None,
        inspect: Callable[[DataFrame], object] | None = None,
    ) -> None:
        if load_id and not self.is_due(load_id):
            return
        previous = self._newest()
        retained_folders = [
            folder for folder in previous.folders if should_retain(folder)
        ]
        if retained_folders:
            require_columns(
                df, StructType.fromJson(previous.schema), f"rows for {self.path}"
            )
            key = key or previous.key
        new_folders = (
            self._write_parts(parts, load_id)
            if parts
            else self._write(df, load_id, partition_by, dense=not key)
        )
        latest_load_ids = previous.marks | (
            {_get_load_series(load_id): load_id} if load_id else {}
        )
        manifest = _Manifest(
            previous.number + 1,
            load_id,
            latest_load_ids,
            retained_folders + new_folders,
            df.schema.jsonValue(),
            key,
        )
        if inspect:
            inspect(self._scan(manifest, new_folders))
        (self._lists / f"{manifest.number:010d}.json").create_json(manifest._asdict())

    def _write(
        self,
        df: DataFrame,
        load_id: str | None,
        partition_by: Column | None,
        dense=True,
    ) -> list[_Folder]:
        """Write rows to a new folder, using zstd and Parquet v2 encoding if ``dense`` is set.

        Upserts disable ``dense`` because compaction relies on folder size as a proxy for row count.
        """
        options = _FILE_OPTIONS if dense else {}
        table_dir = Location(self.spark, self.path)
        folder_name = uuid4().hex
        if partition_by is None:
            df.write.options(**options).parquet((table_dir / folder_name).path)
            partitions = {folder_name: None}
        else:
            writer = df.withColumn(_PARTITION_COLUMN, partition_by).write.options(
                **options
            )
            writer.parquet(
                (table_dir / folder_name).path, partitionBy=_PARTITION_COLUMN
            )
            partitions = {
                f"{folder_name}/{subdir}": int(subdir.rpartition("=")[2])
                for subdir in (table_dir / folder_name).names()
            }
        return [
            _Folder(path, partition, load_id, (table_dir / path).size())
            for path, partition in partitions.items()
        ]

    def _write_parts(
        self, parts: Mapping[int, DataFrame], load_id: str | None
    ) -> list[_Folder]:
        write_results = run_concurrently(
            self.spark,
            (partial(self._write, df, load_id, None) for df in parts.values()),
        )
        folders = (
            folder._replace(partition=partition)
            for partition, (folder,) in zip(parts, write_results)
        )
        return [
            folder
            for folder in folders
            if self.spark.read.parquet(f"{self.path}/{folder.path}").count()
        ]

    def _scan(
        self, manifest: _Manifest, folders: list[_Folder], narrow: Step | None = None
    ) -> DataFrame:
        def read_folders(*selected_folders: _Folder) -> DataFrame:
            reader = self.spark.read.schema(StructType.fromJson(manifest.schema))
            df = reader.parquet(
                *(f"{self.path}/{folder.path}" for folder in selected_folders)
            )
            return narrow(df) if narrow else df

        return (
            upsert_sequentially(list(map(read_folders, folders)), manifest.key)
            if manifest.key and folders
            else read_folders(*folders)
        )

    def _newest(self) -> _Manifest:
        return next(self._versions(), _Manifest())

    def _after(self, load_id: str) -> _Manifest:
        for manifest in self._versions():
            if manifest.load == load_id:
                return manifest
        raise NotPublishedError(f"{self.path} has no load {load_id}")

    def _versions(self) -> Iterator[_Manifest]:
        return map(self._version, reversed(self._lists.names()))

    def _version(self, name: str) -> _Manifest:
        manifest = _Manifest(**(self._lists / name).read_json())
        return manifest._replace(
            folders=[_Folder(*folder) for folder in manifest.folders]
        )


def _get_load_series(load_id: str) -> str:
    return load_id.rpartition("-")[0]


class Warehouse:
    """A folder of tables. Defaults to a scratch folder that lasts until the application exits."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path or create_scratch_folder(spark))

    def table(self, name: str) -> Table:
        """Return the named table, whether or not it has been published."""
        return Table(self.spark, f"{self.path}/{name}")

    def tables(self) -> dict[str, Table]:
        """Return the published tables, keyed by name."""
        return {
            name: table
            for name in Location(self.spark, self.path).names()
            if (table := self.table(name)).exists()
        }

    def create_views(self) -> None:
        """Register the current snapshot of each published table as a temporary view for ``spark.sql``."""
        for name, table in self.tables().items():
            table.read().createOrReplaceTempView(name)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table's contents with ``df`` and read it back."""
        table = self.table(name)
        table.replace(df)
        return table.read()
