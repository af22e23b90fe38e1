"""Utilities for shuffling per-word corpus entries in a packed binary format.

One Spark row per n-gram would be several times larger than the n-gram itself. Instead, each task packs a slice's
entries into one compressed row per shard, and Spark shuffles those rows. Entries are stored as the columns of an
int64 matrix with one row per field. They are pre-aggregated within each slice and aggregated incrementally as a
shard is read, so a hot key costs only one entry per slice and no more memory than any other key.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from nightload.llm.batches import Columns, map_slices
from nightload.llm.words import combine_hashes

PACKED = "shard int, entries binary"

_ENTRIES_PER_PART = 1_000_000


def group_by_shard(shard_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard ID with the indices at which it occurs."""
    if len(shard_ids):
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(shard_ids.max())), kind="stable"
        )
        for indices in np.split(order, np.flatnonzero(np.diff(shard_ids[order])) + 1):
            yield int(shard_ids[indices[0]]), indices


def pack(entries: np.ndarray, shard_ids: np.ndarray) -> Columns:
    """Group entries by shard and compress each group into one row with the ``PACKED`` schema."""
    compress = zstandard.ZstdCompressor(level=1).compress
    rows = {
        shard: compress(entries.take(indices, axis=1).tobytes())
        for shard, indices in group_by_shard(shard_ids)
    }
    return {"shard": list(rows), "entries": list(rows.values())}


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def sum_by_key(entries: np.ndarray, num_key_fields: int) -> np.ndarray:
    """Group entries by their first ``num_key_fields`` fields and sum the remaining fields."""
    hashes = combine_hashes(entries[:num_key_fields])
    order = np.argsort(hashes)
    group_starts = np.flatnonzero(run_start_mask(hashes[order]))
    totals = entries.take(order[group_starts], axis=1)
    for field in range(num_key_fields, len(entries)):
        totals[field] = np.add.reduceat(entries[field, order], group_starts)
    return totals


def sum_parts_by_key(parts: Iterator[np.ndarray], num_key_fields: int) -> np.ndarray:
    """Apply ``sum_by_key`` across one or more parts, holding only the running totals and one part in memory."""
    totals = sum_by_key(next(parts), num_key_fields)
    for part in parts:
        totals = sum_by_key(np.hstack([totals, part]), num_key_fields)
    return totals


def map_shards(
    packed: DataFrame,
    shard_ids: range,
    num_fields: int,
    func: Callable[[int, Iterator[np.ndarray]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call ``func`` once per shard, including empty shards, with the shard ID and its entries in one or more parts."""
    markers = packed.sparkSession.range(
        shard_ids.start, shard_ids.stop, numPartitions=1
    ).selectExpr("int(id) AS shard")
    padded_df = packed.unionByName(markers, allowMissingColumns=True)

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        first_batch = next(batches)
        yield from func(
            first_batch["shard"][0].as_py(),
            _unpack(chain([first_batch], batches), num_fields),
        )

    return map_slices(
        padded_df.repartitionById(len(shard_ids), padded_df["shard"] - shard_ids.start),
        process_shard,
        schema,
    )


def sum_shards(
    packed: DataFrame,
    num_shards: int,
    key_cols: Sequence[str],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate packed entries into a regular DataFrame with one row per distinct key, summing ``sum_cols``."""
    columns = [*key_cols, *sum_cols]

    def sum_shard(shard: int, parts: Iterator[np.ndarray]) -> Iterator[Columns]:
        yield dict(zip(columns, sum_parts_by_key(parts, len(key_cols))))

    return map_shards(
        packed,
        range(num_shards),
        len(columns),
        sum_shard,
        ", ".join(f"{name} long" for name in columns),
    )


def _unpack(batches: Iterable[pa.RecordBatch], num_fields: int) -> Iterator[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    empty = np.empty((num_fields, 0), np.int64)
    buffered, num_entries = [empty], 0
    for batch in batches:
        for payload in batch["entries"].drop_null().to_pylist():
            buffered.append(
                np.frombuffer(decompress(payload), np.int64).reshape(num_fields, -1)
            )
            num_entries += buffered[-1].shape[1]
            if num_entries >= _ENTRIES_PER_PART:
                part = np.hstack(buffered)
                buffered = [empty]
                num_entries = 0
                yield part
    yield np.hstack(buffered)
