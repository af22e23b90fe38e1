"""Toxicity scoring with two class-conditional Kneser-Ney models over byte n-grams.

Within-word byte n-grams generalize from an insult to its inflections and compounds, in any language. Each class
retains a fraction of its discounted count for each n-gram, which grows smoothly with the statistical significance
and effect size of the difference between the classes. The remainder goes to a Kneser-Ney backoff model shared by
both classes. As a result, a rare insult still contributes a little, while sampling noise and the size or language
mix of a class barely affect a score. The per-byte log-likelihood ratio is calibrated to a probability with a
logistic curve fitted on held-out texts.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    expr,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    transform,
    try_divide,
    xxhash64,
)

from nightload.llm.batches import Columns, map_groups, map_slices, with_computed_columns
from nightload.llm.calibration import Curve
from nightload.llm.documents import (
    let,
    deduplicate_by_id,
    prompt_shuffle_cleanup,
    text_or_empty,
    split_on_whitespace,
)
from nightload.llm.words import term_byte_ngrams
from nightload.sources.scratch import Scratch

_ORDER = 8
_DISCOUNT = 0.75
_FOLDS = 4
# N-grams that correlate with a class by chance far outnumber the insults, so confidence weights must decay quickly.
_STEEPNESS = 4

# Per-class occurrence count and document frequency of an n-gram.
_COUNTS = ["ordinary", "toxic"]
_TEXTS = ["ordinary_texts", "toxic_texts"]
# The part of the occurrence count that each class retains rather than passes to the shared backoff model.
_RETAINED_COUNT_COLUMNS = ["ordinary_kept", "toxic_kept"]


class _Level(NamedTuple):
    """One interpolation level. Each table has a column per class (or one shared) and a last row for unseen keys."""

    length: int
    ngrams: np.ndarray
    probabilities: np.ndarray
    contexts: np.ndarray
    backoff_weights: np.ndarray

    @classmethod
    def of(
        cls,
        length: int,
        df: DataFrame,
        counts: list[Column],
        discounted_counts: list[Column],
    ) -> "_Level":
        """Build a level from each ``ngram``'s counts before and after discounting."""
        context_window = Window.partitionBy(shiftrightunsigned("ngram", 8))
        prob_columns = (
            try_divide(discounted, F.sum(count).over(context_window))
            for count, discounted in zip(counts, discounted_counts)
        )
        table = (
            df.select(
                "ngram",
                *(prob.alias(name) for prob, name in zip(prob_columns, _COUNTS)),
            )
            .fillna(0.0)
            .toArrow()
        )
        ngrams, sort_order = np.unique(
            table["ngram"].to_numpy().view(np.uint64), return_index=True
        )
        probabilities = np.column_stack(
            [column.to_numpy()[sort_order] for column in table.columns[1:]]
        )
        contexts, context_indices = np.unique(ngrams >> 8, return_inverse=True)
        weights = np.ones((len(contexts) + 1, len(counts)))
        np.subtract.at(weights, context_indices, probabilities)
        return cls(
            length, ngrams, np.pad(probabilities, ((0, 1), (0, 0))), contexts, weights
        )

    def interpolate(
        self, packed_ngrams: np.ndarray, backoff_probs: np.ndarray
    ) -> np.ndarray:
        """Interpolate this level's probabilities with those of the level below."""
        ngrams, inverse = np.unique(
            packed_ngrams.view(np.uint64) & (1 << 8 * self.length) - 1,
            return_inverse=True,
        )
        level_probs = self.probabilities[_places(self.ngrams, ngrams)]
        return (
            level_probs[inverse]
            + self.backoff_weights[_places(self.contexts, ngrams >> 8)][inverse]
            * backoff_probs
        )

    def __reduce__(self) -> tuple:
        """Compress when pickling, since every executor stores a copy of a broadcast variable on disk."""
        return _deserialize_level, (zstandard.compress(pickle.dumps(tuple(self))),)


def _deserialize_level(packed: bytes) -> _Level:
    return _Level(*pickle.loads(zstandard.decompress(packed)))


@dataclass(frozen=True)
class ToxicityModel:
    """Shared backoff levels in ascending n-gram order, then the class-specific level, plus a calibration curve."""

    levels: list[_Level]
    curve: Curve = Curve()

    def score(self, documents: DataFrame) -> DataFrame:
        """Add each ``text``'s per-byte ``log_likelihood_ratio`` and its ``toxicity`` score from 0 to 1.

        Only the text column is read. A null text, or one without words, has a ratio of 0.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)

        def score_batch(texts: pa.Array) -> Columns:
            non_toxic, toxic = broadcast_model.value.log_likelihoods(texts)
            return {
                "log_likelihood_ratio": toxic - non_toxic,
                "toxicity": broadcast_model.value.curve(toxic - non_toxic),
            }

        return with_computed_columns(
            documents,
            col("text"),
            score_batch,
            "log_likelihood_ratio double, toxicity double",
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the mean per-byte log-likelihood (natural log) for each class and text."""
        ngrams = term_byte_ngrams(texts, _ORDER)
        inverse, unique_ngrams = pd.factorize(ngrams.hashes, size_hint=1024)
        non_empty = np.flatnonzero(ngrams.counts())
        means = np.zeros((len(_COUNTS), len(texts)))
        for class_means, log_probs in zip(
            means, np.log(self.probabilities(unique_ngrams)).T
        ):
            class_means[non_empty] = (
                np.add.reduceat(log_probs[inverse], ngrams.bounds[non_empty])
                / ngrams.counts()[non_empty]
            )
        return means

    def probabilities(self, packed_ngrams: np.ndarray) -> np.ndarray:
        """Return, for each n-gram and class, the probability of the last byte given the preceding bytes."""
        probabilities = np.full((len(packed_ngrams), 1), 1 / 256)
        for level in self.levels:
            probabilities = level.interpolate(packed_ngrams, probabilities)
        return probabilities


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    rows_per_class: int = 10_000,
    half_evidence: float = 20.0,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    At most ``rows_per_class`` labelled rows per class are sampled by id hash. Other label values are ignored, a
    document with both labels is toxic, and exact and near-duplicate texts are deduplicated. The model stores every
    n-gram of the sampled texts, so the sample size bounds the data collected and broadcast. ``half_evidence`` is
    the G statistic (on document frequencies) at which a class retains half its count of an n-gram exclusive to it;
    the default corresponds to a p-value of about 1e-5. If either class has no texts, every text is scored with the
    smoothed proportion of toxic examples.
    """
    schema = ", ".join(f"{name} long" for name in ["ngram", "fold", *_COUNTS, *_TEXTS])
    with Scratch() as scratch, prompt_shuffle_cleanup(documents.sparkSession):
        examples = scratch.materialize(
            _sample_examples(documents, labels, rows_per_class)
        )
        counts = scratch.materialize(map_slices(examples, _count_ngrams, schema))
        fit = partial(_fit_model, half_evidence=half_evidence)
        scored_holdout = fit(
            examples.where("fold > 0"), counts.where("fold > 0")
        ).score(examples.where("fold = 0"))
        calibration_data = (
            scored_holdout.select("log_likelihood_ratio", "label")
            .toArrow()
            .sort_by("log_likelihood_ratio")
        )
        return replace(
            fit(examples, counts),
            curve=Curve.fit(
                *(column.to_numpy() for column in calibration_data.columns)
            ),
        )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, rows_per_class: int
) -> DataFrame:
    """Sample texts with their ``label`` and ``fold``. Fold 0 is held out for calibration."""

    def compute_minhash(words: Column) -> Column:
        return array_min(
            transform(words, lambda word, index: xxhash64(F.slice(words, index + 1, 5)))
        )

    valid_labels = labels.select("doc_id", col("toxic").cast("int")).where(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    class_dfs = (doc_labels.where(col("label") == label) for label in (0, 1))
    non_toxic, toxic = (
        df.orderBy(xxhash64("doc_id")).limit(rows_per_class) for df in class_dfs
    )
    texts = deduplicate_by_id(documents).select("doc_id", text_or_empty().alias("text"))
    labelled = texts.join(broadcast(non_toxic.union(toxic)), "doc_id")
    duplicate_groups = labelled.groupBy(
        let(split_on_whitespace(col("text")), compute_minhash).alias("family"), "label"
    )
    return duplicate_groups.agg(F.max("text").alias("text")).selectExpr(
        "text", "label", f"least(pmod(xxhash64(family), {_FOLDS}), 1) AS fold"
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for fold in (0, 1):
            fold_batch = batch.filter(batch["fold"].to_numpy() == fold)
            ngrams = term_byte_ngrams(fold_batch["text"], _ORDER)
            inverse, unique_ngrams = pd.factorize(ngrams.hashes, size_hint=1024)
            counts, doc_freqs = np.zeros(
                (2, len(_COUNTS), len(unique_ngrams)), np.int64
            )
            for label, ngram_indices in zip(
                fold_batch["label"].to_numpy(), np.split(inverse, ngrams.bounds[1:-1])
            ):
                np.add.at(counts[label], ngram_indices, 1)
                doc_freqs[label, ngram_indices] += 1
            count_columns = dict(zip([*_COUNTS, *_TEXTS], [*counts, *doc_freqs]))
            yield {
                "ngram": unique_ngrams,
                "fold": np.full_like(unique_ngrams, fold),
                **count_columns,
            }


def _fit_model(
    examples: DataFrame, counts: DataFrame, half_evidence: float
) -> ToxicityModel:
    class_sizes = np.array(
        examples.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    )
    ngram_totals = counts.groupBy("ngram").agg(
        *(F.sum(name).alias(name) for name in [*_COUNTS, *_TEXTS])
    )
    # Grouping by first byte keeps each word prefix in the same group as the n-grams that extend it.
    first_byte = expr(
        "shiftrightunsigned(ngram, 8 * int((length(hex(ngram)) - 1) div 2))"
    )
    schema = ", ".join(
        [
            "ngram long",
            *(f"{name} double" for name in [*_COUNTS, *_RETAINED_COUNT_COLUMNS]),
        ]
    )

    def compute_retained_counts(group: pa.Table) -> Columns:
        ngrams = group["ngram"].to_numpy()
        class_counts, doc_freqs = (
            np.column_stack([group[name].to_numpy() for name in names])
            for names in (_COUNTS, _TEXTS)
        )
        retained = _weighted_class_counts(
            ngrams.view(np.uint64),
            class_counts,
            _confidence_weights(doc_freqs, class_sizes, half_evidence),
        )
        return {
            "ngram": ngrams,
            **dict(
                zip(
                    [*_COUNTS, *_RETAINED_COUNT_COLUMNS],
                    np.vstack([class_counts.T, retained.T]),
                )
            ),
        }

    with Scratch() as scratch:
        ngram_counts = map_groups(
            ngram_totals.withColumn("first_byte", first_byte),
            ["first_byte"],
            compute_retained_counts,
            schema,
        )
        return ToxicityModel(_build_levels(scratch.materialize(ngram_counts), scratch))


def _build_levels(ngram_counts: DataFrame, scratch: Scratch) -> list[_Level]:
    residuals = [
        col(count) - col(retained)
        for count, retained in zip(_COUNTS, _RETAINED_COUNT_COLUMNS)
    ]
    totals = [
        total or 0.0 for total in ngram_counts.agg(*map(F.sum, residuals)).first()
    ]
    shared_count = residuals[0] + residuals[1]
    counts = [
        col(retained) + shared_count * (total / max(sum(totals), 1))
        for retained, total in zip(_RETAINED_COUNT_COLUMNS, totals)
    ]
    discounted = [
        col(retained) * (1 - _DISCOUNT / greatest(count, lit(1)))
        for count, retained in zip(_COUNTS, _RETAINED_COUNT_COLUMNS)
    ]
    levels = [_Level.of(_ORDER, ngram_counts, counts, discounted)]
    backoff_df = ngram_counts.select("ngram", shared_count.alias("shared")).where(
        "shared > 0"
    )
    capped_count = least("shared", lit(1))
    for length in range(_ORDER, 0, -1):
        if length < _ORDER:
            # Lower orders use continuation counts: each distinct preceding byte adds its shared count, capped at 1.
            suffix = col("ngram").bitwiseAND((1 << 8 * length) - 1).alias("ngram")
            backoff_df = scratch.materialize(
                backoff_df.groupBy(suffix).agg(F.sum(capped_count).alias("shared"))
            )
        levels.append(
            _Level.of(
                length,
                backoff_df,
                [col("shared")],
                [col("shared") - _DISCOUNT * capped_count],
            )
        )
    return levels[::-1]


def _places(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the sorted ``keys``, or -1 if it is missing."""
    indices = np.searchsorted(keys, values, side="right") - 1
    return np.where(keys[indices] == values, indices, -1) if len(keys) else indices


def _weighted_class_counts(
    ngrams: np.ndarray, counts: np.ndarray, confidence: np.ndarray
) -> np.ndarray:
    """Weight class counts by confidence, then propagate them to word prefixes, capped at each prefix's raw count."""
    retained = counts * confidence[:, None]
    prefix_indices = pd.Index(ngrams).get_indexer(ngrams >> 8)
    extension_indices = np.flatnonzero(prefix_indices >= 0)
    for _ in range(_ORDER - 1):
        propagated = np.zeros_like(retained)
        np.add.at(
            propagated, prefix_indices[extension_indices], retained[extension_indices]
        )
        retained = np.clip(propagated, retained, counts)
    return retained


def _confidence_weights(
    doc_freqs: np.ndarray, class_sizes: np.ndarray, half_evidence: float
) -> np.ndarray:
    """Weight each n-gram from 0 to 1 by the significance and effect size of the difference in its class rates."""
    rates = doc_freqs / class_sizes.clip(1)
    effect_size = np.ptp(rates, axis=1) / rates.sum(axis=1)
    odds = (_g_statistic(doc_freqs, class_sizes) / half_evidence) ** _STEEPNESS
    return odds / (1 + odds) * effect_size**_STEEPNESS


def _g_statistic(doc_freqs: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Return the G statistic of each n-gram's contingency table (texts with and without it, by class)."""
    observed = np.stack([doc_freqs, class_sizes - doc_freqs])
    expected = (
        observed.sum(axis=2, keepdims=True) * class_sizes / max(class_sizes.sum(), 1)
    )
    ratios = np.divide(
        observed, expected, out=np.ones(observed.shape), where=observed > 0
    )
    return 2 * (observed * np.log(ratios)).sum(axis=(0, 2))
