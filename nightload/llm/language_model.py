"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), counted in Spark without pruning.

Only the highest-order n-grams are shuffled, partitioned by the hash of their last two words. Each shard can then
derive the lower-order n-grams and their continuation counts locally, and no single frequent word causes skew.
Word and context statistics are aggregated across shards in a second, smaller shuffle. Both results are stored as
sorted hash arrays that the scoring tasks memory-map, so scoring needs no shuffle.

Texts are tokenized by splitting on ASCII whitespace, lowercasing A to Z, and appending one end token.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nightload.llm.batches import Columns, map_slices, with_computed_columns
from nightload.llm.documents import prompt_shuffle_cleanup, shard_count
from nightload.llm.hash_arrays import ShardedHashTable, write_shard
from nightload.llm.shards import PACKED, sum_by_key, sum_parts_by_key, map_shards, pack
from nightload.llm.words import ASCII_LOWER, Words, combine_hashes, split_words
from nightload.operators.sets import union_all
from nightload.sources.files import Location
from nightload.sources.scratch import Scratch, create_scratch_folder

START, END = 1, 2

_TEXT_BYTES_PER_SHARD = 8 * 1024 * 1024

# Discounts for counts of 1, 2, and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Summary fields. For a word: its raw count and continuation count. For a context (which may be a single word):
# the number of n-grams extending it with a count of 1, 2, and 3+, and the sum of their counts.
_SUMMARY_FIELDS = 6

# Per n-gram length and count (5 means 5+): the number of n-grams, their summed counts and their summed raw counts.
_COUNT_STATS_SCHEMA = "length int, count int, ngrams long, total long, occurrences long"

_SCORE_SCHEMA = "n_tokens long, n_known long, log_probability double, perplexity double, unigram_log_probability double"


@dataclass(frozen=True)
class LanguageModel:
    """A stored model's location and totals. ``counts_of_counts`` is a histogram of counts 1 to 5+ per n-gram length."""

    folder: str
    shards: int
    counts_of_counts: list[list[int]]
    continuations: int
    n_tokens: int
    n_texts: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a model saved by ``train_language_model``."""
        location = Location(spark, folder)
        return cls(**(location / "model.json").read_json() | {"folder": location.uri()})

    def score(self, documents: DataFrame) -> DataFrame:
        """Score each ``text``, adding base-10 ``log_probability``, ``perplexity``, ``n_tokens`` and ``n_known``.

        Also adds ``unigram_log_probability``, a unigram baseline with add-one smoothing. A null or empty text is
        scored as just the end token. A model trained on an empty corpus assigns every text probability 1.
        """
        return with_computed_columns(
            documents, col("text"), self._score_texts, _SCORE_SCHEMA
        )

    def probabilities(self, tokens: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's probability given the preceding tokens, and its count in the training data."""
        history = _lagged_tokens(tokens, len(self.counts_of_counts))
        word_counts, continuations, *_ = self._summaries_of(history[:1])
        discounts = _discounts(self.counts_of_counts[0])
        # All out-of-vocabulary words share one extra vocabulary entry.
        backoff_mass = np.dot(discounts[[1, 2, 3, 3, 3]], self.counts_of_counts[0]) / (
            self._vocabulary_size + 1
        )
        discounted = continuations - discounts[np.minimum(continuations, 3)]
        probabilities = (
            (discounted + backoff_mass) / self.continuations
            if self.n_tokens
            else np.ones(len(discounted))
        )

        shard_ids = _assign_shards(history, self.shards)
        raw_counts = word_counts
        for length in range(2, len(history) + 1):
            _, _, n1, n2, n3_plus, total = self._summaries_of(history[1:length])
            if length == len(history):
                # Context summaries omit highest-order singletons, so derive those from the context's own count.
                context_counts = (
                    Words(raw_counts, tokens.bounds).preceding(self.n_texts).hashes
                )
                n1 = np.maximum(context_counts - total, 0)
                total = np.maximum(context_counts, total)
            raw_counts, counts = self._ngrams.look_up(
                combine_hashes(history[:length]), shard_ids
            )
            discounts = _discounts(self.counts_of_counts[length - 1])
            backoff_mass = (
                discounts[1] * n1 + discounts[2] * n2 + discounts[3] * n3_plus
            )
            interpolated = (
                counts - discounts[np.minimum(counts, 3)] + backoff_mass * probabilities
            )
            np.divide(interpolated, total, out=probabilities, where=total > 0)
        return probabilities, word_counts

    def _score_texts(self, texts: pa.Array) -> Columns:
        tokens = tokenize(texts)
        probabilities, counts = self.probabilities(tokens)
        sum_per_text = partial(np.add.reduceat, indices=tokens.bounds[:-1])
        log_probability = sum_per_text(np.log10(probabilities))
        return {
            "n_tokens": tokens.counts(),
            "n_known": sum_per_text(np.sign(counts)),
            "log_probability": log_probability,
            "perplexity": 10 ** (-log_probability / tokens.counts()),
            "unigram_log_probability": sum_per_text(
                np.log10((counts + 1) / (self.n_tokens + self._vocabulary_size + 1))
            ),
        }

    def _summaries_of(self, words: Sequence[np.ndarray]) -> np.ndarray:
        keys = combine_hashes(words)
        return self._summaries.look_up(keys, keys % self.shards)

    @property
    def _vocabulary_size(self) -> int:
        return sum(self.counts_of_counts[0])

    @cached_property
    def _ngrams(self) -> ShardedHashTable:
        return ShardedHashTable(f"{self.folder}/ngrams", 2)

    @cached_property
    def _summaries(self) -> ShardedHashTable:
        return ShardedHashTable(f"{self.folder}/summaries", _SUMMARY_FIELDS)


def train_language_model(
    documents: DataFrame, order: int = 3, folder: str | None = None, *, passes: int = 4
) -> LanguageModel:
    """Train on the ``text`` of every row, including duplicates, and save the model to a new shared folder.

    If no folder is given, the model lasts for the lifetime of the application. Each of the ``passes`` scans all
    texts and builds a subset of the shards. More passes need less shuffle disk space and produce the same model.
    """
    if order < 2 or passes < 1:
        raise ValueError("the order must be 2 or more, and passes positive")
    spark = documents.sparkSession
    texts = documents.select("text")
    location = Location(spark, folder or create_scratch_folder(spark))
    if (location / "model.json").exists():
        raise FileExistsError(f"{location.path} already holds a model")
    uri = location.uri()
    shards = shard_count(texts, _TEXT_BYTES_PER_SHARD)

    def build_ngram_shards(share: range) -> DataFrame:
        packed = map_slices(
            texts, partial(_count_highest_order_ngrams, order, shards, share), PACKED
        )
        return map_shards(
            packed,
            share,
            order + 1,
            partial(_write_ngram_shard, uri, order, shards),
            f"{PACKED}, {_COUNT_STATS_SCHEMA}",
        )

    with Scratch() as scratch, prompt_shuffle_cleanup(spark):
        shard_ranges = (
            range(shards * i // passes, shards * (i + 1) // passes)
            for i in range(passes)
        )
        shard_outputs = union_all(
            scratch.materialize(build_ngram_shards(shard_range))
            for shard_range in shard_ranges
            if shard_range
        )
        summaries = shard_outputs.where("shard IS NOT NULL").select("shard", "entries")
        unigram_stats = map_shards(
            summaries,
            range(shards),
            1 + _SUMMARY_FIELDS,
            partial(_write_summary_shard, uri),
            _COUNT_STATS_SCHEMA,
        )
        count_stats = unigram_stats.union(
            shard_outputs.where("shard IS NULL").select(*unigram_stats.columns)
        )
        totals = np.zeros((order, 5, 3), np.int64)
        for length, count, *sums in (
            count_stats.groupBy("length", "count")
            .sum("ngrams", "total", "occurrences")
            .collect()
        ):
            totals[length - 1, count - 1] = sums
    _, continuations, n_tokens = totals[0].sum(axis=0).tolist()
    model = LanguageModel(
        uri, shards, totals[:, :, 0].tolist(), continuations, n_tokens, texts.count()
    )
    (location / "model.json").create_json(asdict(model))
    return model


def tokenize(texts: pa.Array) -> Words:
    """Split each text into ASCII-lowercased words and append the end token."""
    return split_words(texts, ASCII_LOWER).padded(1, END)


def _lagged_tokens(tokens: Words, order: int) -> list[np.ndarray]:
    """Return the token hashes at lags 0 to ``order - 1``, padded with the start token."""
    columns = [tokens]
    while len(columns) < order:
        columns.append(columns[-1].preceding(START))
    return [column.hashes for column in columns]


def _assign_shards(history: Sequence[np.ndarray], shards: int) -> np.ndarray:
    return combine_hashes(history[1::-1]) % shards


def _discounts(counts_of_counts: Sequence[int]) -> np.ndarray:
    """Return the Kneser-Ney discounts for counts of 0, 1, 2, and 3+."""
    discounts = _FALLBACK_DISCOUNTS
    if all(counts_of_counts[:4]):
        counts = np.arange(1, 4)
        ngrams = np.array(counts_of_counts)
        estimated = (
            counts
            - (counts + 1)
            * ngrams[0]
            / (ngrams[0] + 2 * ngrams[1])
            * ngrams[1:4]
            / ngrams[:3]
        )
        if (estimated > 0).all():
            discounts = estimated
    return np.array([0.0, *discounts])


def _count_highest_order_ngrams(
    order: int, shards: int, share: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        history = _lagged_tokens(tokenize(batch["text"]), order)
        shard_ids = _assign_shards(history, shards)
        selected = np.flatnonzero((share.start <= shard_ids) & (shard_ids < share.stop))
        entries = sum_by_key(
            np.stack(
                [*(column[selected] for column in history), np.ones_like(selected)]
            ),
            order,
        )
        yield pack(entries, _assign_shards(entries, shards))


def _write_ngram_shard(
    folder: str, order: int, shards: int, shard: int, parts: Iterator[np.ndarray]
) -> Iterator[Columns]:
    """Write a shard's n-grams of two or more words, and yield their count statistics and partial summaries."""
    *words, raw_counts = sum_parts_by_key(parts, order)
    counts = raw_counts
    ngram_entries = []
    summaries = []
    for length in range(order, 1, -1):
        ngram_entries.append(np.stack([combine_hashes(words), raw_counts, counts]))
        yield _pad_output_columns(_compute_count_stats(length, counts, raw_counts))
        summaries.append(
            _summarize_contexts(
                combine_hashes(words[1:]), counts, least=2 if length == order else 1
            )
        )
        *words, raw_counts, continuations = sum_by_key(
            np.stack([*words[:-1], raw_counts, np.ones_like(counts)]), length - 1
        )
        # Nothing can precede the start token, so n-grams that begin with it keep their raw counts.
        counts = np.where(words[-1] == START, raw_counts, continuations)
    summaries.append(
        np.pad([combine_hashes(words), raw_counts, counts], ((0, 4), (0, 0)))
    )
    merged = sum_by_key(np.hstack(summaries), 1)
    yield _pad_output_columns(pack(merged, merged[0] % shards))
    write_shard(f"{folder}/ngrams", shard, np.hstack(ngram_entries), np.uint32)


def _summarize_contexts(
    contexts: np.ndarray, counts: np.ndarray, least: int
) -> np.ndarray:
    keys, key_indices = np.unique(contexts[counts >= least], return_inverse=True)
    counts = counts[counts >= least]
    summaries = np.zeros((1 + _SUMMARY_FIELDS, len(keys)), np.int64)
    summaries[0] = keys
    for field, weights in enumerate([counts == 1, counts == 2, counts > 2, counts], 3):
        summaries[field] = np.bincount(key_indices, weights)
    return summaries


def _write_summary_shard(
    folder: str, shard: int, parts: Iterator[np.ndarray]
) -> Iterator[Columns]:
    summaries = sum_parts_by_key(parts, 1)
    write_shard(f"{folder}/summaries", shard, summaries, np.uint64)
    raw_counts, continuations = summaries[1:3, summaries[1] > 0]
    yield _compute_count_stats(1, continuations, raw_counts)


def _compute_count_stats(
    length: int, counts: np.ndarray, raw_counts: np.ndarray
) -> Columns:
    masks = [np.minimum(counts, 5) == count for count in range(1, 6)]
    return {
        "length": [length] * len(masks),
        "count": range(1, 6),
        "ngrams": [mask.sum() for mask in masks],
        "total": [counts[mask].sum() for mask in masks],
        "occurrences": [raw_counts[mask].sum() for mask in masks],
    }


def _pad_output_columns(columns: Columns) -> Columns:
    """Fill missing columns with nulls so that packed summaries and count statistics share one output schema."""
    names = (
        column.split()[0] for column in f"{PACKED}, {_COUNT_STATS_SCHEMA}".split(",")
    )
    return dict.fromkeys(names, [None] * len(next(iter(columns.values())))) | columns
