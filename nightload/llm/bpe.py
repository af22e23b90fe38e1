"""Byte-level BPE encoding and decoding with a two-tier lookup.

A vectorized minimal perfect hash lookup resolves the pre-tokens in a batch that are already in the vocabulary.
Each remaining pre-token becomes a linked list of bytes, and a heap merges adjacent pairs in rank order, taking
O(n log n) time in the pre-token's length. Texts are never shuffled, and only the vocabulary is broadcast.
"""

import base64
from collections.abc import Mapping
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nightload.llm.batches import Columns, with_computed_columns
from nightload.llm.perfect_hash import PerfectHash
from nightload.llm.pieces import (
    SPLIT_PATTERN,
    EncodingCache,
    encode_by_piece,
    to_id_lists,
    concat_lists,
    pack_ids,
)
from nightload.llm.words import offsets_from_counts, hash_spans, text_bytes

_PRE_TOKEN = regex.compile(SPLIT_PATTERN)


class Vocabulary:
    """A mapping from byte strings to ranks. A rank is both the token id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary must have every single byte")
        self._ranks = dict(ranks)
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)],
            pa.large_binary(),
        )
        token_hashes = _hash_strings(pa.array(list(ranks), pa.large_binary()))
        self._perfect_hash = PerfectHash(token_hashes)
        self._rank_in_slot = np.empty(len(ranks), np.int32)
        self._rank_in_slot[self._perfect_hash.slots(token_hashes)] = list(
            ranks.values()
        )

    @classmethod
    def from_rank_file(cls, path: str) -> "Vocabulary":
        """Load a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def whole_tokens(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token id of each pre-token, or -1 if it is not in the vocabulary (first tier)."""
        candidates = self._rank_in_slot[
            self._perfect_hash.slots(_hash_strings(pre_tokens))
        ]
        is_hit = pc.equal(
            self._tokens.take(candidates), pre_tokens.cast(pa.large_binary())
        )
        return np.where(is_hit, candidates, -1)

    def merge(self, pre_token: bytes) -> list[int]:
        """Merge the lowest-ranked adjacent pair, leftmost on ties, until no pair forms a token (second tier)."""
        get_rank, size = self._ranks.get, len(pre_token)
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        pairs = (
            (get_rank(pre_token[start : start + 2]), start, start + 2)
            for start in range(size - 1)
        )
        heap = [pair for pair in pairs if pair[0] is not None]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            right_start = ends[start]
            if right_start >= end or ends[right_start] != end:
                continue
            ends[start], prev_starts[end] = end, start
            # Mark the right node as deleted with an out-of-range end, invalidating heap entries that include it.
            ends[right_start] = size + 1
            if (
                start
                and (rank := get_rank(pre_token[prev_starts[start] : end])) is not None
            ):
                heappush(heap, (rank, prev_starts[start], end))
            if (
                end < size
                and (rank := get_rank(pre_token[start : ends[end]])) is not None
            ):
                heappush(heap, (rank, start, ends[end]))
        return [
            get_rank(pre_token[start:end])
            for start, end in enumerate(ends)
            if end <= size
        ]

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, or to null if the list is null or has an out-of-vocabulary id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        offsets = offsets_from_counts(pc.list_value_length(ids).fill_null(0).to_numpy())
        token_lists = pa.LargeListArray.from_arrays(offsets, tokens, mask=ids.is_null())
        return pc.binary_join(token_lists, pa.scalar(b"", pa.large_binary())).cast(
            pa.binary()
        )


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    packed: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize ``text`` without special tokens, adding ``ids`` and ``n_tokens``. Null or empty text has no tokens.

    ``packed`` returns the ids as one binary value of little-endian unsigned 32-bit integers instead of an array.
    ``decoded`` also adds the output of ``decode``, avoiding the second Python worker per task that it would need.
    """
    encoder = _Encoder(
        documents.sparkSession.sparkContext.broadcast(vocabulary), packed, decoded
    )
    output_fields = [
        f"ids {'binary' if packed else 'array<int>'}",
        "n_tokens long",
        *["decoded binary"] * decoded,
    ]
    return with_computed_columns(
        documents, col("text"), encoder, ", ".join(output_fields)
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, which is null if ``ids`` is null or has an unknown id."""
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    return with_computed_columns(
        df,
        col("ids"),
        lambda ids: {"decoded": broadcast_vocab.value.decode(ids)},
        "decoded binary",
    )


class _Encoder:
    """Per-task encoder. Caches both pieces and pre-tokens, since pieces repeat and different pieces share pre-tokens."""

    def __init__(self, vocabulary: Broadcast, packed: bool, decoded: bool):
        self._vocabulary = vocabulary
        self._packed = packed
        self._decoded = decoded

    def __call__(self, texts: pa.Array) -> Columns:
        ids = encode_by_piece(texts, self._piece_ids)
        offsets = ids.offsets.to_numpy()
        return {
            "ids": pack_ids(ids.values.to_numpy(), offsets) if self._packed else ids,
            "n_tokens": np.diff(offsets),
            **(
                {"decoded": self._vocabulary.value.decode(ids)} if self._decoded else {}
            ),
        }

    @cached_property
    def _piece_ids(self) -> EncodingCache:
        return EncodingCache(self._encode_pieces)

    @cached_property
    def _merged_ids(self) -> EncodingCache:
        return EncodingCache(self._merge_all)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        pre_token_lists = [
            _PRE_TOKEN.findall(piece) for piece in pieces.to_numpy(zero_copy_only=False)
        ]
        pre_tokens = pa.array(
            list(chain.from_iterable(pre_token_lists)), pa.large_string()
        )
        lookup_ids = self._vocabulary.value.whole_tokens(pre_tokens)
        misses = np.flatnonzero(lookup_ids < 0)
        ids_by_tier = [
            to_id_lists(lookup_ids, np.arange(len(lookup_ids) + 1)),
            self._merged_ids(pre_tokens.take(misses)),
        ]
        indices = np.arange(len(lookup_ids))
        indices[misses] = len(lookup_ids) + np.arange(len(misses))
        return concat_lists(
            pa.concat_arrays(ids_by_tier).take(indices),
            offsets_from_counts(list(map(len, pre_token_lists))),
        )

    def _merge_all(self, pre_tokens: pa.Array) -> pa.ListArray:
        pre_token_bytes = pre_tokens.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return pa.array(
            map(self._vocabulary.value.merge, pre_token_bytes), pa.list_(pa.int32())
        )


def _hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(strings)
    return hash_spans(data, offsets[:-1], np.diff(offsets))
