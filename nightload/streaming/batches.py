"""Read extracts as streams and apply each micro-batch to warehouse tables exactly once."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64
from pyspark.sql.streaming import StreamingQuery

from nightload.operators.joins import lookup
from nightload.sources.schemas import SCHEMAS
from nightload.sources.scratch import releasing_scratch
from nightload.sources.warehouse import Table

# Number of equal-width buckets over a batch's key range. Each bucket's min and max key are pushed down to Parquet.
_STRETCHES = 64

# Minimum number of folders, from batches or earlier compactions, to compact into one.
FOLDERS_PER_MERGE = 8


def read_extract_stream(
    spark: SparkSession, inbox: str, extract: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, using the extract's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[extract]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(inbox))


class MicroBatch:
    """A micro-batch whose processing cost scales with batch size rather than table size.

    Writes contain only the batch's rows, sorted by key. Reads scan only the Parquet pages that overlap the batch's
    key ranges and keep only rows with matching keys. Every write is tagged with the batch ID, so it is a no-op
    if Spark replays the batch after a restart.
    """

    def __init__(self, rows: DataFrame, number: int, key: str):
        self.rows = rows
        self.load = f"batch-{number:012d}"
        self._key = key

    def stored(self, table: Table, like: DataFrame | None = None) -> DataFrame:
        """Read earlier batches' rows for this batch's keys. A new table yields no rows, with the schema of ``like``."""
        return table.read(
            without_load=self.load, or_empty=like, narrow=self._of_own_keys
        )

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to the table."""
        self._compact(table)
        table.append(rows.sortWithinPartitions(self._key), self.load)

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Upsert rows, replacing all stored rows with the same key."""
        self._compact(table)
        table.upsert(rows.sortWithinPartitions(self._key), self.load, self._key)

    def unseen(
        self, table: Table, rows: DataFrame, dedup_keys: Sequence[str]
    ) -> DataFrame:
        """Return distinct rows not yet in the table. Rows that match on ``dedup_keys`` must be exact duplicates."""
        return lookup(
            rows.distinct(),
            self.stored(table, like=rows),
            dedup_keys,
            "anti",
            null_safe=True,
        )

    def remember(
        self, table: Table, rows: DataFrame, dedup_keys: Sequence[str]
    ) -> DataFrame:
        """Append and return the rows not yet in the table. A replayed batch returns the same rows."""
        self.append(table, self.unseen(table, rows, dedup_keys))
        return table.read_batch(self.load)

    def _of_own_keys(self, stored: DataFrame) -> DataFrame:
        return lookup(
            stored.where(self._in_key_ranges),
            self.rows.select(self._key).distinct(),
            self._key,
            "semi",
        )

    @cached_property
    def _in_key_ranges(self) -> str:
        key = self._key
        min_key, max_key = self.rows.agg(F.min(key), F.max(key)).first()
        if min_key is None:
            return "false"
        linear_bucket = expr(f"{key} DIV {(max_key - min_key) // _STRETCHES + 1}")
        # Also split at powers of two so that an outlier key does not widen every range.
        log_bucket = expr(f"floor(log2(abs(double({key})) + 1))")
        ranges = (
            self.rows.dropna(subset=key)
            .groupBy(linear_bucket, log_bucket)
            .agg(F.min(key), F.max(key))
            .collect()
        )
        return " OR ".join(
            f"{key} >= {lower}L AND {key} <= {upper}L"
            for *_, lower, upper in sorted(ranges)
        )

    def _compact(self, table: Table) -> None:
        def cluster_by_key(rows: DataFrame) -> DataFrame:
            return rows.repartitionByRange(
                self._key, xxhash64(*rows.columns)
            ).sortWithinPartitions(self._key)

        # Skip compaction on replay: the batch's rows must remain in a separate folder.
        if table.is_due(self.load):
            table.compact(FOLDERS_PER_MERGE, cluster_by_key)


def start(
    stream_df: DataFrame,
    key: str,
    table: Table,
    process_batch: Callable[[MicroBatch], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that processes each micro-batch, resuming from the table's checkpoint.

    ``every`` is a trigger interval such as '5 minutes'. Without one, the query processes the available data and stops.
    The checkpoint is stored in the table's folder because the table identifies batches only by batch ID.
    """

    def apply_batch(rows: DataFrame, number: int) -> None:
        with releasing_scratch():
            process_batch(MicroBatch(rows, number, key))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", f"{table.path}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
