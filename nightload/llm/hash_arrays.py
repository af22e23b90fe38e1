"""Read-only lookup tables from 64-bit hashes to rows of counts, stored as sorted arrays that workers memory-map.

A table is a folder with one Arrow file per shard. The high bits of a hash select a slot in the shard's directory,
and within each slot the stored low bits are sorted for binary search. There are few distinct rows of counts, so they
are dictionary-encoded and each entry stores only a row index (Pauls and Klein, 2011). An n-gram takes about six bytes.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from nightload.llm.shards import group_by_shard
from nightload.llm.shared_files import create_file, memory_map_file
from nightload.llm.words import offsets_from_counts, combine_hashes

_KEYS_PER_SLOT = 16


class _Shard(NamedTuple):
    directory: np.ndarray
    remainders: np.ndarray
    row_numbers: np.ndarray
    rows: np.ndarray


def write_shard(
    folder: str,
    shard_id: int,
    entries: np.ndarray,
    remainder_dtype: type[np.unsignedinteger],
) -> None:
    """Write one shard. The first field of each entry is a unique hash and the remaining fields are counts.

    With 32-bit remainders, the false positive rate is one in 250 million lookups; with 64-bit ones, lookups are exact.
    """
    slot_count = 2 << (entries.shape[1] // (2 * _KEYS_PER_SLOT)).bit_length()
    slots = _slot_indices(entries[0], slot_count)
    remainders = entries[0].astype(remainder_dtype)
    order = np.argsort(remainders)
    order = order[
        np.argsort(
            slots[order].astype(np.min_scalar_type(slot_count - 1)), kind="stable"
        )
    ]
    encoded = pa.array(combine_hashes(entries[1:])).dictionary_encode()
    row_numbers = encoded.indices.to_numpy()
    representatives = np.empty(len(encoded.dictionary), np.int64)
    representatives[row_numbers] = np.arange(len(row_numbers))
    # Row 0 holds the zero counts for missing keys. A trailing sentinel entry points to it and keeps searches in bounds.
    arrays = _Shard(
        offsets_from_counts(np.bincount(slots, minlength=slot_count)).astype(np.uint32),
        np.append(remainders[order], remainder_dtype(0)),
        np.append(row_numbers[order] + 1, 0).astype(
            np.min_scalar_type(len(representatives))
        ),
        np.pad(entries[1:, representatives].T, ((1, 0), (0, 0))).ravel(),
    )
    batch = pa.record_batch(
        [pa.LargeListArray.from_arrays([0, len(array)], array) for array in arrays],
        _Shard._fields,
    )
    with create_file(f"{folder}/{shard_id}.arrow") as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)


class ShardedHashTable:
    """A lookup table with ``width`` counts per row. Shards are memory-mapped lazily on first access."""

    def __init__(self, folder: str, width: int):
        self._folder, self._width = folder, width
        self._mapped: dict[int, _Shard] = {}

    def __reduce__(self):
        return ShardedHashTable, (self._folder, self._width)

    def look_up(self, keys: np.ndarray, shard_ids: np.ndarray) -> np.ndarray:
        """Return one array per count field, with zeros for keys that are missing from their shard."""
        counts = np.empty((len(keys), self._width), np.int64)
        for shard_id, indices in group_by_shard(shard_ids):
            shard = self._shard(shard_id)
            counts[indices] = shard.rows.reshape(-1, self._width).take(
                _search_shard(shard, keys[indices]), axis=0
            )
        return counts.T

    def _shard(self, shard_id: int) -> _Shard:
        if shard_id not in self._mapped:
            batch = pa.ipc.open_file(
                memory_map_file(f"{self._folder}/{shard_id}.arrow")
            ).get_batch(0)
            self._mapped[shard_id] = _Shard(
                *(column.values.to_numpy() for column in batch.columns)
            )
        return self._mapped[shard_id]


def _slot_indices(keys: np.ndarray, slot_count: int) -> np.ndarray:
    return (keys.view(np.uint64) >> 65 - slot_count.bit_length()).view(np.int64)


def _search_shard(shard: _Shard, keys: np.ndarray) -> np.ndarray:
    """Return each key's row number, or 0 if it is missing, using a vectorized binary search within the slots."""
    slots = _slot_indices(keys, len(shard.directory) - 1)
    targets = keys.astype(shard.remainders.dtype)
    positions = shard.directory[slots].astype(np.int64)
    ends = shard.directory[slots + 1].astype(np.int64)
    for bit in reversed(range(int((ends - positions).max() - 1).bit_length())):
        probes = positions + (1 << bit)
        positions += (
            (probes < ends) & (shard.remainders.take(probes, mode="clip") <= targets)
        ) << bit
    return shard.row_numbers[positions] * (
        (positions < ends) & (shard.remainders[positions] == targets)
    )
