"""Exact substring deduplication using suffix automata built over reference shards.

Streaming every document through every shard would be quadratic. Instead, texts are split into overlapping segments,
and window hashes identify the earlier segments that each one may duplicate. Only these candidates form the
reference, and each segment is streamed only through the shards containing its candidates. The automata compare
actual words to find maximal spans, so a hash collision can cause an extra comparison but never an incorrect removal.
"""

import re
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    inline_outer,
    lit,
    struct,
    transform,
)

from nightload.llm.batches import Columns, map_groups, map_slices, with_computed_columns
from nightload.llm.documents import (
    join_as_struct,
    let,
    deduplicate_by_id,
    prompt_shuffle_cleanup,
    shard_count,
    split_on_whitespace,
)
from nightload.llm.shards import (
    PACKED,
    sum_by_key,
    map_shards,
    pack,
    run_start_mask,
    sum_shards,
)
from nightload.llm.suffix_automaton import SuffixAutomaton
from nightload.llm.words import combine_hashes, split_words
from nightload.operators.joins import lookup
from nightload.sources.scratch import Scratch, materialize

_WINDOWS_PER_SEGMENT = 256
_TEXT_BYTES_PER_HASH_SHARD = 12 * 1024 * 1024
_SEGMENTS_PER_SHARD = 256
_SEGMENTS_KEPT_TOGETHER = 16
_SEGMENTS_PER_STREAM = 2048

_SPANS = "doc_id long, start int, end int"
_WORD = re.compile(r"\S+", re.ASCII)


def deduplicate_substrings(
    documents: DataFrame, min_words: int = 20, *, broadcast_shards: int = 2
) -> DataFrame:
    """Remove from ``text`` every sequence of at least ``min_words`` words that also occurs earlier in the corpus.

    Occurrences are ordered by document ID, then by start offset, and are matched against the original input. Words
    are split on ASCII whitespace and compared exactly. Adds ``n_words``, ``n_removed`` and ``removed_spans``, which
    holds half-open ``[start, end)`` ranges of word offsets. Null or empty text has no words and is left unchanged.
    Rows with a null ID are dropped, and the rest are deduplicated by ID.

    The reference is broadcast if it has at most ``broadcast_shards`` shards of about 70,000 words each. Otherwise,
    each shard is shuffled only to the tasks that need it. Both strategies produce the same results.
    """
    documents = deduplicate_by_id(documents)
    spans_df = find_repeated_spans(
        documents, min_words, broadcast_shards=broadcast_shards
    )
    joined_df, struct_col = join_as_struct(documents, spans_df)
    schema = "text string, n_words long, n_removed long, removed_spans array<struct<start: int, end: int>>"
    return with_computed_columns(
        joined_df,
        struct("text", col(struct_col)["spans"].alias("spans")),
        _remove_spans_from_batch,
        schema,
    ).drop(struct_col)


def find_repeated_spans(
    documents: DataFrame, min_words: int = 20, *, broadcast_shards: int = 2
) -> DataFrame:
    """Return ``doc_id`` and the sorted, possibly overlapping ``spans`` to remove. Document IDs must be unique."""
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = documents.select(col("doc_id").cast("long"), "text")
    with Scratch() as scratch, prompt_shuffle_cleanup(texts.sparkSession):
        links = scratch.materialize(_find_candidate_links(texts, min_words))
        num_shards = (
            1
            + links.select("source_id", "source_segment").distinct().count()
            // _SEGMENTS_PER_SHARD
        )
        shard_expr = f"pmod(xxhash64(source_id, source_segment DIV {_SEGMENTS_KEPT_TOGETHER}), {num_shards}) AS shard"
        streamed = links.selectExpr("doc_id", "segment", shard_expr).distinct()
        reference = links.selectExpr(
            "source_id AS doc_id", "source_segment AS segment", shard_expr
        ).distinct()
        match_func = (
            _match_by_broadcast if num_shards <= broadcast_shards else _match_by_shard
        )
        spans_df = match_func(texts, reference, streamed, min_words)
        return materialize(
            spans_df.groupBy("doc_id").agg(
                expr("sort_array(collect_set(struct(start, end))) AS spans")
            )
        )


def _find_candidate_links(texts: DataFrame, min_words: int) -> DataFrame:
    """Link each segment to earlier segments (or itself) that together contain all of its duplicate windows."""
    num_shards = shard_count(texts, _TEXT_BYTES_PER_HASH_SHARD)

    def pack_links(links: np.ndarray) -> Columns:
        return pack(links, combine_hashes(links[:2]) % num_shards)

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            windows = split_words(batch["text"]).windows(min_words)
            doc_ids = batch["doc_id"].to_numpy()[windows.owners()]
            segments = windows.positions() // _WINDOWS_PER_SEGMENT
            first_occurrences, links = _link_to_first_occurrences(
                np.stack([windows.hashes, doc_ids, segments])
            )
            yield _pack_window_entries(first_occurrences, links, num_shards)

    def link_windows(shard: int, parts: Iterator[np.ndarray]) -> Iterator[Columns]:
        first_occurrences = np.empty((3, 0), np.int64)
        for part in parts:
            first_occurrences, links = _link_to_first_occurrences(
                np.hstack([first_occurrences, part])
            )
            yield pack_links(links)

    # Sort for determinism, so that a retried task produces the same slices and emits the same entries.
    windows = map_slices(texts.sortWithinPartitions("doc_id"), hash_windows, PACKED)
    links = map_shards(windows, range(num_shards), 3, link_windows, PACKED)
    return sum_shards(
        links, num_shards, ["doc_id", "segment", "source_id", "source_segment"]
    )


def _link_to_first_occurrences(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first (hash, doc_id, segment) entry for each hash, and distinct links to it from later entries."""
    windows = windows.take(np.argsort(windows[0]), axis=1)
    is_first = run_start_mask(windows[0])
    repeated_indices = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
    windows[:, repeated_indices] = windows[
        :, repeated_indices[np.lexsort(windows[::-1, repeated_indices])]
    ]
    first_occurrences = windows.compress(is_first, axis=1)
    later_indices = np.flatnonzero(~is_first)
    sources = first_occurrences[1:, np.cumsum(is_first)[later_indices] - 1]
    return first_occurrences, sum_by_key(
        np.vstack([windows[1:, later_indices], sources]), 4
    )


def _pack_window_entries(
    first_occurrences: np.ndarray, links: np.ndarray, num_shards: int
) -> Columns:
    """Pack a slice's distinct windows, encoding each local link as a synthetic window shared only by its endpoints.

    This limits skew: even a passage found in a third of all documents sends its shard one entry per slice rather
    than one per document.
    """
    link_hashes = combine_hashes(links)
    entries = np.hstack(
        [
            first_occurrences,
            np.vstack([link_hashes, links[:2]]),
            np.vstack([link_hashes, links[2:]]),
        ]
    )
    return pack(entries, entries[0] % num_shards)


def _match_by_broadcast(
    texts: DataFrame, reference: DataFrame, streamed: DataFrame, min_words: int
) -> DataFrame:
    automata = texts.sparkSession.sparkContext.broadcast(
        _build_automata(_with_segment_words(texts, reference, min_words).toArrow())
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (_match_segments(automata.value, batch, min_words) for batch in batches)

    return map_slices(
        _with_segment_words(texts, streamed, min_words), match_batches, _SPANS
    )


def _match_by_shard(
    texts: DataFrame, reference: DataFrame, streamed: DataFrame, min_words: int
) -> DataFrame:
    """Match segments by shard, salting streamed rows and replicating hot shards to bound the work per group."""
    stream_counts = streamed.groupBy("shard").agg(
        expr(f"ceil(count(*) / {_SEGMENTS_PER_STREAM}) AS streams")
    )
    tagged_df = reference.withColumn("is_reference", lit(True)).union(
        streamed.withColumn("is_reference", lit(False))
    )
    salt_expr = "array(pmod(xxhash64(doc_id, segment), streams))"
    salted_df = _with_segment_words(
        texts, lookup(tagged_df, stream_counts, "shard", "inner"), min_words
    ).selectExpr(
        "*",
        f"explode(if(is_reference, sequence(0, streams - 1), {salt_expr})) AS stream",
    )

    def match_group(group: pa.Table) -> Columns:
        is_reference = group["is_reference"]
        return _match_segments(
            _build_automata(group.filter(is_reference)),
            group.filter(pc.invert(is_reference)),
            min_words,
        )

    return map_groups(salted_df, ["shard", "stream"], match_group, _SPANS)


def _with_segment_words(
    texts: DataFrame, segments: DataFrame, min_words: int
) -> DataFrame:
    """Add a ``words`` column containing each segment's space-separated words. Each text is split only once."""

    def add_words(words: Column, row: Column) -> Column:
        segment_words = F.slice(
            words,
            row["segment"] * _WINDOWS_PER_SEGMENT + 1,
            _WINDOWS_PER_SEGMENT + min_words - 1,
        )
        return row.withField("words", array_join(segment_words, " ").cast("binary"))

    segments_by_doc = segments.groupBy("doc_id").agg(
        collect_list(struct(*segments.columns)).alias("wanted")
    )
    rows = let(
        split_on_whitespace(col("text")),
        lambda words: transform("wanted", partial(add_words, words)),
    )
    return texts.join(segments_by_doc.hint("shuffle_hash"), "doc_id").select(
        inline_outer(rows)
    )


def _iter_passages(
    segments: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, list[bytes]]]:
    """Yield each segment's corpus position (document ID in the high bits, word offset in the low 32) and words."""
    for doc_id, segment, words in zip(
        *(segments[name].to_pylist() for name in ("doc_id", "segment", "words"))
    ):
        yield (doc_id << 32) + segment * _WINDOWS_PER_SEGMENT, words.split()


def _build_automata(reference: pa.Table) -> dict[int, SuffixAutomaton]:
    shard_ids = pc.unique(reference["shard"]).to_pylist()
    return {
        shard: SuffixAutomaton(
            _iter_passages(reference.filter(pc.field("shard") == shard))
        )
        for shard in shard_ids
    }


def _match_segments(
    automata: Mapping[int, SuffixAutomaton],
    segments: pa.Table | pa.RecordBatch,
    min_words: int,
) -> Columns:
    spans = {"doc_id": [], "start": [], "end": []}
    for shard, (position, words) in zip(
        segments["shard"].to_pylist(), _iter_passages(segments)
    ):
        doc_id, word_offset = divmod(position, 1 << 32)
        match_lengths = np.fromiter(
            automata[shard].matching_statistics(position, words), np.int64, len(words)
        )
        is_maximal = np.diff(match_lengths, append=0) < 1
        for last_index in np.flatnonzero(is_maximal & (match_lengths >= min_words)):
            spans["doc_id"].append(doc_id)
            spans["start"].append(
                word_offset + last_index + 1 - match_lengths[last_index]
            )
            spans["end"].append(word_offset + last_index + 1)
    return spans


def _remove_spans_from_batch(documents: pa.StructArray) -> Columns:
    texts = documents.field("text")
    merged_spans = [
        _merge_spans(spans or []) for spans in documents.field("spans").to_pylist()
    ]
    return {
        "text": [
            _remove_spans(text, spans) if spans else text
            for text, spans in zip(texts.to_pylist(), merged_spans)
        ],
        "n_words": split_words(texts).counts(),
        "n_removed": [
            sum(end - start for start, end in spans) for spans in merged_spans
        ],
        "removed_spans": merged_spans,
    }


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], span["end"]))
        else:
            merged.append((span["start"], span["end"]))
    return merged


def _remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """Remove each span and its trailing whitespace, preserving all other whitespace."""
    offsets = [*(word.start() for word in _WORD.finditer(text)), len(text)]
    boundaries = [
        0,
        *(offsets[word_index] for span in spans for word_index in span),
        len(text),
    ]
    return "".join(
        text[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
    )
