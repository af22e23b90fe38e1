"""Split texts into pieces and cache their encodings, so a task tokenizes each distinct piece only once.

The byte-level BPE split pattern never merges a space or newline with the preceding non-whitespace character. A
text can therefore be split at those positions and its pieces encoded independently without changing any token id.
"""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from nightload.llm.words import text_bytes

# The pre-tokenization regex used by byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The last two UTF-8 bytes of each non-ASCII whitespace character. The highest is the ideographic space, U+3000.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:])
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace()
]

_REMEMBERED_BYTES = 6 * 1024 * 1024


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over UTF-8 byte offsets, including the end, marking where a pre-token is guaranteed to start."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_boundary[2:] & (data[1:] >= 0x80)) + 2
    suffixes = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    is_boundary[after_multibyte[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)]] = False
    return is_boundary


def to_id_lists(
    ids: np.ndarray | pa.Array | list[int], offsets: np.ndarray
) -> pa.ListArray:
    """Split a flat array of token ids into lists at the given offsets."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())
    )


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack the ids between each pair of consecutive offsets into one binary value of little-endian uint32s."""
    buffers = [
        None,
        pa.py_buffer(4 * offsets.astype(np.int64)),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets into one list."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


class EncodingCache:
    """Calls ``encode`` only on cache misses. Only the first few megabytes of distinct strings are cached."""

    def __init__(self, encode: Callable[[pa.LargeStringArray], pa.ListArray]):
        self._encode = encode
        self._known = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, strings: pa.LargeStringArray) -> pa.ListArray:
        n_cached = len(self._known)
        dict_encoded = pa.concat_arrays([self._known, strings]).dictionary_encode()
        distinct, ids = dict_encoded.dictionary, self._ids
        if len(distinct) > n_cached:
            ids = pa.concat_arrays([ids, self._encode(distinct[n_cached:])])
        n_to_cache = np.searchsorted(text_bytes(distinct)[1][1:], _REMEMBERED_BYTES)
        self._known, self._ids = distinct[:n_to_cache], ids[:n_to_cache]
        return ids.take(dict_encoded.indices[n_cached:])


def encode_by_piece(
    texts: pa.Array, encode: Callable[[pa.LargeStringArray], pa.ListArray]
) -> pa.ListArray:
    """Return each text's token ids by applying ``encode`` to its pieces. A null text yields an empty list."""
    data, text_offsets = text_bytes(texts)
    is_boundary = find_safe_boundaries(data)
    is_boundary[text_offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    return concat_lists(
        encode(strings_from_offsets(data, piece_offsets)),
        np.searchsorted(piece_offsets, text_offsets),
    )


def strings_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build a zero-copy string array from UTF-8 bytes and their offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
