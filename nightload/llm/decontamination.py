"""Detect documents that quote or paraphrase benchmark items.

Each passage is compared against a latent semantic index of the items within the document's own partition,
so texts are not shuffled. Candidates are verified by the longest common subsequence (LCS) of the item and the
words around the passage. A looser paraphrase also counts if it contains the item's answer.
Verbatim quotes are detected independently, by looking up every word n-gram of a document in the items' n-grams.

The benchmark is partitioned into blocks of bounded size. Tasks index the blocks in parallel and write them to the
shared folder for the search tasks to read, so one search of the corpus handles a benchmark of any size.
The blocks' latent spaces are also fitted on all documents, which takes one extra scan per pass over the blocks.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace
from functools import cache, lru_cache, partial
from itertools import batched, chain
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    inline_outer,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from nightload.llm import svd
from nightload.llm.batches import Columns, map_groups, map_slices
from nightload.llm.documents import (
    join_as_struct,
    let,
    deduplicate_by_id,
    total_text_bytes,
)
from nightload.llm.latent import (
    STRIDE_WORDS,
    Candidate,
    LatentIndex,
    Outline,
    Rarity,
    compute_partial_gram_products,
)
from nightload.llm.shared_files import create_file, open_file
from nightload.llm.words import Words, offsets_from_counts, split_terms
from nightload.operators.sets import union_all
from nightload.sources.scratch import Scratch, materialize, create_scratch_folder

_CLOSING_WORDS = 5
_MIN_QUOTE_WORDS = 3
_MATCH_SCHEMA = (
    "doc_id long, item_id long, cosine double, overlap double, has_answer boolean"
)


class ContaminationConfig(NamedTuple):
    """Match thresholds and index sizes for contamination detection.

    A passage is a candidate if its cosine similarity is at least ``min_cosine``. Its overlap with an item is the
    minimum of two fractions of the item: the words in their LCS, and the weight of their shared words. The
    weighting prevents matches on stop words alone. An item longer than ``max_item_words`` is split into equal
    chunks, and a match on any chunk counts as a match on the item.

    Regardless of overlap, quoting ``min_run_words`` consecutive words of an item, or all of a shorter item, is a
    match. An item with fewer than ``min_item_words`` words matches only this way. A quote needs at least three
    words, so a one- or two-word item must be followed by its answer and reach that length with it.

    Each latent space has ``rank`` dimensions and is fitted on all documents plus one block of items totaling about
    ``block_characters`` characters. A task keeps ``blocks_per_pass`` blocks in memory at a time.
    """

    min_cosine: float = 0.3
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    min_item_words: int = 6
    max_item_words: int = 200
    rank: int = 192
    block_characters: int = 80_000
    blocks_per_pass: int = 16
    min_run_words: int = 13


class _Runs(NamedTuple):
    """Inverted index of hashed ``length``-word n-grams. N-gram i occurs in items ``owners[bounds[i]:bounds[i + 1]]``."""

    length: int
    hashes: pd.Index
    bounds: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, quotable: Words, max_length: int) -> Iterator["_Runs"]:
        """Build one index per n-gram length: ``max_length`` words, or the full length of a shorter item."""
        lengths = np.minimum(quotable.counts(), max_length)
        for length in np.unique(lengths[lengths >= _MIN_QUOTE_WORDS]).tolist():
            ngrams = quotable.windows(length)
            pairs = np.unique(
                np.stack([ngrams.hashes, ngrams.owners()])[
                    :, lengths[ngrams.owners()] == length
                ],
                axis=1,
            )
            hashes, counts = np.unique(pairs[0], return_counts=True)
            yield cls(length, pd.Index(hashes), offsets_from_counts(counts), pairs[1])

    def search(self, ngrams: Words) -> Iterator[Candidate]:
        """Yield the surrounding passage for each document n-gram that also occurs in an item."""
        ngram_indices = self.hashes.get_indexer(ngrams.hashes)
        positions = np.flatnonzero(ngram_indices >= 0)
        doc_indices = np.searchsorted(ngrams.bounds, positions, side="right") - 1
        centers = (
            (positions - ngrams.bounds[doc_indices]) // STRIDE_WORDS * STRIDE_WORDS
        )
        for doc_index, center, ngram_index in zip(
            doc_indices, centers, ngram_indices[positions]
        ):
            for item_index in self.owners[
                self.bounds[ngram_index] : self.bounds[ngram_index + 1]
            ]:
                yield Candidate(doc_index, center, item_index, None)


class _Block(NamedTuple):
    item_ids: list[int]
    items: Words
    answers: Words
    index: LatentIndex
    runs: list[_Runs]

    @classmethod
    def of(
        cls, chunks: pa.Table, index: LatentIndex, settings: ContaminationConfig
    ) -> "_Block":
        items, answers, quotable = (
            chunks[name].combine_chunks() for name in ("text", "answer", "quotable")
        )
        ngram_indexes = list(_Runs.of(split_terms(quotable), settings.min_run_words))
        return cls(
            chunks["item_id"].to_pylist(),
            split_terms(items),
            split_terms(answers),
            index,
            ngram_indexes,
        )

    def write(self, uri: str) -> str:
        """Serialize the block without the ``rarity`` term weights, which all blocks share."""
        return _write_pickle(self._replace(index=replace(self.index, rarity=None)), uri)

    @classmethod
    def read(cls, uri: str, rarity: Rarity) -> "_Block":
        block = _read_pickle(uri)
        return block._replace(index=replace(block.index, rarity=rarity))

    def matches(
        self,
        words: Words,
        get_ngrams: Callable[[int], Words],
        doc_ids: np.ndarray,
        settings: ContaminationConfig,
    ) -> Iterator[tuple]:
        """Yield verbatim quotes and verified semantic candidates in the documents as ``_MATCH_SCHEMA`` rows."""
        quotes = {
            quote
            for ngram_index in self.runs
            for quote in ngram_index.search(get_ngrams(ngram_index.length))
        }
        for doc_index, center, item_index, cosine in chain(
            quotes, self.index.search(words, settings.min_cosine)
        ):
            item = self.items.of(item_index)
            answer = self.answers.of(item_index)
            is_quote = cosine is None
            if not is_quote and len(item) < settings.min_item_words:
                continue
            radius = STRIDE_WORDS + len(item) + len(answer)
            region = words.of(doc_index)[max(center - radius, 0) : center + radius]
            overlap = _overlap_score(item, region, self.index.rarity)
            has_answer = (
                answer if len(answer) else item[-_CLOSING_WORDS:]
            ).tobytes() in region.tobytes()
            if is_quote:
                yield doc_ids[doc_index], self.item_ids[
                    item_index
                ], None, overlap, has_answer
            elif overlap >= (
                settings.min_overlap_with_answer if has_answer else settings.min_overlap
            ):
                yield doc_ids[doc_index], self.item_ids[item_index], min(
                    float(cosine), 1.0
                ), overlap, has_answer


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return each matching ``doc_id`` and ``item_id`` pair with its ``cosine``, ``overlap`` and ``has_answer``.

    The benchmark has an integer ``item_id``, a ``text`` and an optional ``answer``, which defaults to the item's
    last words. Matching ignores case and ASCII punctuation. Items with a null id or no words are ignored, and null
    or empty documents match nothing. Documents with a null id are dropped and the rest are deduplicated by id.
    ``cosine`` is null for pairs matched only by a verbatim n-gram.
    """
    texts = deduplicate_by_id(documents).select(col("doc_id").cast("long"), "text")
    rarity = documents.sparkSession.sparkContext.broadcast(Rarity.in_corpus(texts))
    with Scratch() as scratch:
        files = _write_index_blocks(
            scratch.materialize(_chunk_benchmark_items(benchmark, settings)),
            texts,
            rarity,
            settings,
        )
    matches = map_slices(
        texts, partial(_match_documents, files, rarity, settings), _MATCH_SCHEMA
    )
    max_scores = (
        F.max(name).alias(name) for name in ("cosine", "overlap", "has_answer")
    )
    result = materialize(matches.groupBy("doc_id", "item_id").agg(*max_scores))
    rarity.destroy()
    return result


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the documents not flagged by ``find_contamination``, preserving the input schema."""
    documents = deduplicate_by_id(documents)
    joined, match_col = join_as_struct(
        documents,
        find_contamination(documents, benchmark, settings).select("doc_id").distinct(),
    )
    return joined.where(col(match_col).isNull()).drop(match_col)


def common_subsequence_length(first: Sequence[int], second: Iterable[int]) -> int:
    """Return the LCS length, using a bit-parallel algorithm that packs a row of the DP table into one integer."""
    position_masks = {}
    for position, word in enumerate(first):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(first)) - 1
    for mask in filter(None, map(position_masks.get, second)):
        matched = row & mask
        row = ((row + matched) | (row - matched)) & full_mask
    return len(first) - row.bit_count()


def _chunk_benchmark_items(
    benchmark: DataFrame, settings: ContaminationConfig
) -> DataFrame:
    """Split items into chunks of bounded length. A chunk's ``quotable`` text covers every n-gram starting in it."""

    def tokenize(text: Column) -> Column:
        return regexp_extract_all(text, lit(r"[^\s\p{Punct}]+"), 0)

    def split_into_chunks(words: Column) -> Column:
        chunk_size = F.ceil(
            size(words) / F.ceil(size(words) / settings.max_item_words)
        ).cast("int")

        def build_chunk(start: Column) -> Column:
            text = array_join(F.slice(words, start, chunk_size), " ")
            extended_text = array_join(
                F.slice(words, start, chunk_size + settings.min_run_words - 1), " "
            )
            quotable = when(
                size(words) < _MIN_QUOTE_WORDS, concat_ws(" ", text, answer)
            ).otherwise(extended_text)
            return struct(text.alias("text"), quotable.alias("quotable"))

        return transform(
            when(size(words) > 0, sequence(lit(1), size(words), chunk_size)),
            build_chunk,
        )

    answer = (col("answer") if "answer" in benchmark.columns else lit(None)).cast(
        "string"
    )
    exploded_chunks = inline_outer(let(tokenize(col("text")), split_into_chunks))
    items = benchmark.select(
        col("item_id").cast("long"), exploded_chunks, answer.alias("answer")
    )
    return items.dropna(subset=["item_id", "text"]).distinct()


def _write_index_blocks(
    chunks: DataFrame,
    texts: DataFrame,
    rarity: Broadcast,
    settings: ContaminationConfig,
) -> list[str]:
    """Index the chunks and return the block file URIs. Multiple blocks are built in parallel on the executors."""
    spark = chunks.sparkSession
    total_chars = chunks.agg(F.sum(F.length("text"))).first()[0]
    if not total_chars:
        return []
    folder = create_scratch_folder(spark)
    n_blocks = ceil(total_chars / settings.block_characters)
    if n_blocks == 1:
        block_chunks = _sort_chunks(chunks.toArrow())
        index = LatentIndex.fit(
            block_chunks["text"].combine_chunks(), texts, rarity.value, settings.rank
        )
        return [_Block.of(block_chunks, index, settings).write(f"{folder}/0.block")]
    corpus_bytes = total_text_bytes(texts)

    def write_outline(group: pa.Table) -> Columns:
        block_chunks = _sort_chunks(group)
        block_id = group["block"][0].as_py()
        outline = Outline.of(
            block_chunks["text"].combine_chunks(), rarity.value, settings.rank
        )
        _write_pickle((block_chunks, outline), f"{folder}/{block_id}.outline")
        return {"matrix": [block_id]}

    def compute_gram_products(
        block_ids: Sequence[int], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        outlines = {
            block_id: _read_pickle(f"{folder}/{block_id}.outline")[1]
            for block_id in block_ids
        }
        return compute_partial_gram_products(outlines, rarity.value, batches)

    def finalize_block(bands: pa.Table) -> Columns:
        block_id = bands["matrix"][0].as_py()
        block_chunks, outline = _read_pickle(f"{folder}/{block_id}.outline")
        index = LatentIndex.of(
            outline, bands, corpus_bytes, rarity.value, settings.rank
        )
        return {
            "file": [
                _Block.of(block_chunks, index, settings).write(
                    f"{folder}/{block_id}.block"
                )
            ]
        }

    partitioned = chunks.withColumn(
        "block", pmod(xxhash64(*chunks.columns), n_blocks)
    ).repartition(n_blocks, "block")
    outlined_blocks = map_groups(
        partitioned, ["block"], write_outline, "matrix long"
    ).toArrow()
    passes = batched(outlined_blocks["matrix"].to_pylist(), settings.blocks_per_pass)
    partial_products = union_all(
        map_slices(
            texts.select("text"),
            partial(compute_gram_products, block_ids),
            svd.BAND_SCHEMA,
        )
        for block_ids in passes
    )
    # Add a row with a null band per block so that blocks with no contribution from the corpus are not dropped.
    sums = svd.sum_bands(partial_products).unionByName(
        spark.createDataFrame(outlined_blocks), allowMissingColumns=True
    )
    files = map_groups(
        sums.repartition(n_blocks, "matrix"), ["matrix"], finalize_block, "file string"
    )
    return sorted(row.file for row in files.collect())


def _sort_chunks(chunks: pa.Table) -> pa.Table:
    return chunks.sort_by([(name, "ascending") for name in chunks.column_names])


def _write_pickle(content: object, uri: str) -> str:
    with create_file(uri) as file:
        file.write(pickle.dumps(content))
    return uri


def _read_pickle(uri: str):
    with open_file(uri) as file:
        return pickle.loads(file.read())


def _match_documents(
    files: list[str],
    rarity: Broadcast,
    settings: ContaminationConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    read_block = lru_cache(settings.blocks_per_pass)(
        partial(_Block.read, rarity=rarity.value)
    )
    for batch in batches:
        words = split_terms(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        get_ngrams = cache(words.windows)
        # Alternate the scan direction so that each batch starts with the blocks still in the LRU cache.
        files = files[::-1]
        for file in files:
            if matches := list(
                read_block(file).matches(words, get_ngrams, doc_ids, settings)
            ):
                yield dict(
                    zip(
                        ("doc_id", "item_id", "cosine", "overlap", "has_answer"),
                        zip(*matches),
                    )
                )


def _overlap_score(item: np.ndarray, region: np.ndarray, rarity: Rarity) -> float:
    item_words = item.tolist()
    region_words = region.tolist()
    weights = rarity.of(item)
    region_vocab = set(region_words)
    shared_weight = (
        weights[[word in region_vocab for word in item_words]].sum() / weights.sum()
    )
    return min(
        float(shared_weight),
        common_subsequence_length(item_words, region_words) / len(item_words),
    )
