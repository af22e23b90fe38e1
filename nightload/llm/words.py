"""Vectorised word splitting and hashing for batches of texts, without creating a Python object per word."""

import string
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def _build_translation_table(separators: str, fold_case: bool = False) -> bytes:
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if fold_case else table


# Translation tables for word splitting: each maps its separator bytes to a space.
CASE_SENSITIVE = _build_translation_table(string.whitespace)
ASCII_LOWER = _build_translation_table(string.whitespace, fold_case=True)
_WITHOUT_PUNCTUATION = _build_translation_table(string.whitespace + string.punctuation)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_VECTORISED_SPAN = 32


class Words(NamedTuple):
    """64-bit word hashes for a batch of texts. The words of text i are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def positions(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return np.arange(len(self.hashes)) - np.repeat(self.bounds[:-1], self.counts())

    def of(self, text_index: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.hashes[self.bounds[text_index] : self.bounds[text_index + 1]]

    def padded(self, pad_widths: np.ndarray | int, fill_value: int) -> "Words":
        """Right-pad each text with ``pad_widths`` copies of ``fill_value``."""
        pad_widths = np.broadcast_to(pad_widths, len(self.bounds) - 1)
        hashes = np.insert(
            self.hashes, np.repeat(self.bounds[1:], pad_widths), fill_value
        )
        return Words(hashes, offsets_from_counts(self.counts() + pad_widths))

    def preceding(self, fill_value: int) -> "Words":
        """Return the previous word at each position, or ``fill_value`` at the start of a text."""
        hashes = np.roll(self.hashes, 1)
        hashes[self.bounds[:-1][self.counts() > 0]] = fill_value
        return Words(hashes, self.bounds)

    def windows(self, length: int) -> "Words":
        """Return one hash for each sliding window of ``length`` words within a text."""
        num_windows = max(len(self.hashes) - length + 1, 0)
        hashes = combine_hashes(
            self.hashes[offset : offset + num_windows] for offset in range(length)
        )
        in_bounds = (
            np.arange(num_windows) + length
            <= np.repeat(self.bounds[1:], self.counts())[:num_windows]
        )
        return Words(
            hashes[in_bounds],
            offsets_from_counts(np.maximum(self.counts() - length + 1, 0)),
        )


def split_words(texts: pa.Array, translation_table: bytes = CASE_SENSITIVE) -> Words:
    """Split each text into hashed words. A null text has no words."""
    data, offsets = _normalized_text_bytes(texts, translation_table)
    starts, lengths = _word_spans(data)
    return Words(hash_spans(data, starts, lengths), np.searchsorted(starts, offsets))


def split_terms(texts: pa.Array) -> Words:
    """Return terms for content comparison: Unicode-lowercased and split on whitespace and ASCII punctuation."""
    return split_words(pc.utf8_lower(texts), _WITHOUT_PUNCTUATION)


def term_byte_ngrams(texts: pa.Array, length: int) -> Words:
    """Return the within-term n-gram of up to ``length`` bytes ending at each term byte and at its trailing space.

    N-grams are not hashed: their bytes (at most eight) are packed into an integer, last byte least significant.
    """
    data, offsets = _normalized_text_bytes(pc.utf8_lower(texts), _WITHOUT_PUNCTUATION)
    starts, lengths = _word_spans(data)
    term_offsets = offsets_from_counts(lengths + 1)
    byte_positions = np.arange(term_offsets[-1], dtype=np.int32) - np.repeat(
        term_offsets[:-1].astype(np.int32), lengths + 1
    )
    trailing_windows = np.ndarray(
        len(data), ">u8", np.concatenate([np.zeros(7, np.uint8), data]), strides=(1,)
    )
    packed_ngrams = trailing_windows[
        np.repeat(starts.astype(np.int32), lengths + 1) + byte_positions
    ].astype(np.uint64)
    packed_ngrams &= _LOW_BYTE_MASKS[np.minimum(byte_positions + 1, length)]
    return Words(
        packed_ngrams.view(np.int64), term_offsets[np.searchsorted(starts, offsets)]
    )


def _normalized_text_bytes(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``text_bytes``, but append a space to each text and apply ``translation_table``."""
    data, offsets = text_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    )
    return np.frombuffer(data.tobytes().translate(translation_table), np.uint8), offsets


def _word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(data != ord(" "), prepend=False))
    return boundaries[0::2], boundaries[1::2] - boundaries[0::2]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def offsets_from_counts(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to offsets: their cumulative sum with a leading zero."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Hashing is vectorised across spans, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    first_block = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = _mix_hash(first_block + lengths.astype(np.uint64) * _GOLDEN)
    pending_spans = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORISED_SPAN, 8):
        remaining_bytes = lengths[pending_spans] - offset
        next_block = (
            blocks[starts[pending_spans] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending_spans] = _mix_hash(hashes[pending_spans] + next_block)
        pending_spans = pending_spans[remaining_bytes > 8]
    for span in pending_spans:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes.view(np.int64)


def combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine several 64-bit integer columns into one 64-bit hash per row."""
    combined = None
    for column in columns:
        combined = _mix_hash(
            (_GOLDEN if combined is None else combined) + column.view(np.uint64)
        )
    return combined.view(np.int64)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values ^= values >> 30
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values
