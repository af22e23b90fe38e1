"""A latent semantic index of benchmark items, used to find similar passages in a corpus.

Passages are represented as TF-IDF vectors. Only terms that occur in the items can contribute to similarity, so
they form the columns of the decomposed matrix; other terms only affect a passage's norm. The rows are the item
passages plus every corpus passage, with the corpus scaled to the same total weight as the items. The items' leading
singular directions are a good starting point for the decomposition, so a single corpus scan completes it.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from nightload.llm import svd
from nightload.llm.batches import Columns, map_slices
from nightload.llm.documents import total_text_bytes
from nightload.llm.shards import PACKED, map_shards, pack
from nightload.llm.words import Words, offsets_from_counts, split_terms

# Corpus passages are two strides long and overlap by one. Item passages are four strides long and don't overlap.
STRIDE_WORDS = 16
_ITEM_PASSAGE_WORDS = 4 * STRIDE_WORDS

_BUCKETS = 1 << 20
_COUNTING_SHARDS = 8
_STRIDES_PER_TILE = 512
_PADDING_TERM = 0


class Rarity(NamedTuple):
    """Inverse document frequencies (IDF) of terms, hashed into a fixed number of buckets."""

    by_bucket: np.ndarray

    @classmethod
    def in_corpus(cls, documents: DataFrame) -> "Rarity":
        """Compute IDF weights over a corpus, treating each stride as a document."""

        def count_document_frequencies(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Columns]:
            # One extra bucket at the end holds the total number of strides.
            counts = np.zeros(_BUCKETS + 1, np.int64)
            for batch in batches:
                strides, _ = _chunk_terms(split_terms(batch["text"]), STRIDE_WORDS)
                strides.sort(axis=1)
                is_first_occurrence = (np.diff(strides, prepend=_PADDING_TERM) != 0) & (
                    strides != _PADDING_TERM
                )
                counts += np.bincount(
                    strides[is_first_occurrence] & _BUCKETS - 1, minlength=len(counts)
                )
                counts[-1] += len(strides)
            nonzero_buckets = np.flatnonzero(counts)
            yield pack(
                np.stack([nonzero_buckets, counts[nonzero_buckets]]),
                nonzero_buckets % _COUNTING_SHARDS,
            )

        def merge_counts(shard: int, parts: Iterator[np.ndarray]) -> Iterator[Columns]:
            totals = sum(
                np.bincount(buckets, partial_counts, _BUCKETS + 1)
                for buckets, partial_counts in parts
            )
            yield {
                "shard": [shard],
                "totals": [
                    totals[shard::_COUNTING_SHARDS].astype(np.float32).tobytes()
                ],
            }

        packed = map_slices(
            documents.select("text"), count_document_frequencies, PACKED
        )
        counts = np.zeros(_BUCKETS + 1)
        for shard, totals in map_shards(
            packed, range(_COUNTING_SHARDS), 2, merge_counts, "shard int, totals binary"
        ).collect():
            counts[shard::_COUNTING_SHARDS] = np.frombuffer(totals, np.float32)
        return cls(np.log((counts[-1] + 2) / (counts[:-1] + 1)).astype(np.float32))

    def of(self, terms: np.ndarray) -> np.ndarray:
        """Return the IDF weight of each term, or zero for padding."""
        return self.by_bucket[terms & _BUCKETS - 1] * (terms != _PADDING_TERM)

    def lengths(self, passages: np.ndarray) -> np.ndarray:
        """Return the L2 norm of the TF-IDF vector for each row of terms."""
        frequencies = (passages[:, :, None] == passages[:, None, :]).sum(axis=2)
        return np.sqrt((frequencies * self.of(passages) ** 2).sum(axis=1))


class Candidate(NamedTuple):
    """A candidate match between an item and the passage of a text centered on word offset ``middle``."""

    text: int
    middle: int
    item: int
    cosine: float | None


class Outline(NamedTuple):
    """The state of an index before the corpus scan: its items, their vocabulary, and the sketch basis."""

    items: pa.Array
    terms: pd.Index
    directions: np.ndarray

    @classmethod
    def of(cls, items: pa.Array, rarity: Rarity, rank: int) -> "Outline":
        """Build the vocabulary and sketch basis from item texts, each of which must contain at least one word."""
        terms = pd.Index(np.unique(split_terms(items).hashes))
        rows = _Passages.of(items, rarity).matrix_rows(terms)
        return cls(items, terms, svd.build_sketch_basis(rows, len(terms), rank))

    def share(self, passages: "_Passages") -> np.ndarray:
        """Compute the passages' contribution to the Gram product from which the latent space is derived."""
        return svd.partial_gram_product(
            passages.matrix_rows(self.terms).to_batches(), self.directions
        )


def compute_partial_gram_products(
    outlines: Mapping[int, Outline], rarity: Rarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield a partition's partial Gram product for each outline id, as ``svd.BAND_SCHEMA`` rows."""
    partial_products = {}
    for batch in batches:
        passages = _Passages.of(batch["text"], rarity)
        for outline_id, outline in outlines.items():
            partial_products[outline_id] = partial_products.get(
                outline_id, 0
            ) + outline.share(passages)
    for outline_id, product in partial_products.items():
        yield from svd.to_bands(product, outline_id)


@dataclass(frozen=True)
class LatentIndex:
    """IDF-weighted latent term vectors, with a final zero row for unknown terms, and item passage query vectors."""

    terms: pd.Index
    term_vectors: np.ndarray
    queries: np.ndarray
    item_of_query: np.ndarray
    rarity: Rarity

    @classmethod
    def fit(
        cls, items: pa.Array, corpus: DataFrame, rarity: Rarity, rank: int
    ) -> "LatentIndex":
        """Fit a latent space to the items and corpus, and index the items. Each item needs at least one word."""
        outline = Outline.of(items, rarity, rank)
        broadcast = corpus.sparkSession.sparkContext.broadcast(({0: outline}, rarity))
        partial_products = map_slices(
            corpus.select("text"),
            lambda batches: compute_partial_gram_products(*broadcast.value, batches),
            svd.BAND_SCHEMA,
        )
        bands = svd.sum_bands(partial_products).toArrow()
        broadcast.destroy()
        return cls.of(outline, bands, total_text_bytes(corpus), rarity, rank)

    @classmethod
    def of(
        cls,
        outline: Outline,
        bands: pa.Table,
        corpus_bytes: int,
        rarity: Rarity,
        rank: int,
    ) -> "LatentIndex":
        """Build an index from an outline and the summed output of ``compute_partial_gram_products``.

        Does not use Spark, so it can run inside a task.
        """
        items, terms, sketch_basis = outline
        corpus_product = min(1.0, items.nbytes / (corpus_bytes or 1)) * svd.from_bands(
            bands, sketch_basis.shape
        )
        basis = svd.nystrom_singular_vectors(
            sketch_basis,
            corpus_product + outline.share(_Passages.of(items, rarity)),
            rank,
        )
        passages, item_of_query = _chunk_terms(split_terms(items), _ITEM_PASSAGE_WORDS)
        basis = np.pad(basis, ((0, 1), (0, 0))).astype(np.float32)
        vectors = zip(*_unit_vectors(passages, terms, rarity))
        queries = np.stack([values @ basis[columns] for columns, values in vectors])
        # Divide by the squared norm of the projection so that a verbatim copy gets its full cosine at any rank.
        queries /= np.maximum((queries**2).sum(axis=1, keepdims=True), 1e-12)
        weights = rarity.of(np.append(terms, _PADDING_TERM))
        return cls(
            terms,
            basis * weights[:, None],
            queries.astype(np.float32),
            item_of_query,
            rarity,
        )

    def search(self, words: Words, min_cosine: float) -> Iterator[Candidate]:
        """Compare every text passage with every item passage and yield the pairs that reach ``min_cosine``."""
        # Append a stride of padding to each text so that no passage spans two texts.
        strides, text_indices = _chunk_terms(
            words.padded(STRIDE_WORDS, _PADDING_TERM), STRIDE_WORDS
        )
        word_offsets = STRIDE_WORDS * (
            np.arange(len(text_indices)) - np.searchsorted(text_indices, text_indices)
        )
        columns = self.terms.get_indexer(strides.ravel()).reshape(strides.shape)
        sum_squares = (self.rarity.of(strides) ** 2).sum(axis=1)
        # Repeated terms can only increase the norm, so prefilter on this lower bound and compute few exact norms.
        min_products = np.where(
            word_offsets[1:] > 0,
            min_cosine * np.sqrt(sum_squares[:-1] + sum_squares[1:]),
            np.inf,
        )
        for start in range(0, len(strides) - 1, _STRIDES_PER_TILE):
            tile = columns[start : start + _STRIDES_PER_TILE + 1]
            stride_vectors = np.zeros(
                (len(tile), self.term_vectors.shape[1]), np.float32
            )
            for term_indices in tile.T:
                stride_vectors += self.term_vectors[term_indices]
            products = (stride_vectors[:-1] + stride_vectors[1:]) @ self.queries.T
            candidate_rows = np.flatnonzero(
                products.max(axis=1) >= min_products[start : start + len(products)]
            )
            norms = self.rarity.lengths(
                np.hstack(
                    [
                        strides[start + candidate_rows],
                        strides[start + candidate_rows + 1],
                    ]
                )
            )
            cosines = products[candidate_rows] / norms[:, None]
            for row, query in zip(*np.nonzero(cosines >= min_cosine)):
                second_stride = start + candidate_rows[row] + 1
                yield Candidate(
                    text_indices[second_stride],
                    word_offsets[second_stride],
                    self.item_of_query[query],
                    cosines[row, query],
                )


class _Passages(NamedTuple):
    """L2-normalized TF-IDF vectors in sparse form: one (passage index, term, value) entry per distinct term."""

    owners: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, rarity: Rarity) -> "_Passages":
        passages, _ = _chunk_terms(split_terms(texts), _ITEM_PASSAGE_WORDS)
        passages.sort(axis=1)
        run_starts = np.flatnonzero(np.diff(passages, prepend=~passages[:, :1]))
        passage_indices = run_starts // _ITEM_PASSAGE_WORDS
        terms = passages.ravel()[run_starts]
        weights = rarity.of(terms) * np.diff(run_starts, append=passages.size)
        return cls(
            passage_indices,
            terms,
            weights
            / np.sqrt(np.bincount(passage_indices, weights**2))[passage_indices],
        )

    def matrix_rows(self, terms: pd.Index) -> pa.Table:
        """Return the vectors restricted to the given vocabulary, as ``svd.SPARSE_ROW_SCHEMA`` rows."""
        columns = terms.get_indexer(self.terms)
        offsets = offsets_from_counts(np.bincount(self.owners[columns >= 0]))
        lists = [
            pa.ListArray.from_arrays(offsets, array[columns >= 0])
            for array in (columns, self.values)
        ]
        return pa.table(lists, ["columns", "values"])


def _chunk_terms(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into rows of ``length`` terms, padding each text's last row. Also return each row's text index."""
    padded = words.padded(-words.counts() % length, _PADDING_TERM)
    return padded.hashes.reshape(-1, length), np.repeat(
        np.arange(len(words.counts())), padded.counts() // length
    )


def _unit_vectors(
    passages: np.ndarray, terms: pd.Index, rarity: Rarity
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's column index (-1 if unknown) and its contribution to its passage's unit vector."""
    columns = terms.get_indexer(passages.ravel()).reshape(passages.shape)
    return columns, rarity.of(passages) / rarity.lengths(passages)[:, None]
