from collections import Counter
from math import log10
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from nightload.llm.language_model import LanguageModel, tokenize, train_language_model
from tests.llm.brute_force import KneserNey, words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    assign_random_ids,
    generate_words,
    make_dirty_documents,
)

_random = Random(5)
_PHRASES = [generate_words(_random, 6) for _ in range(150)]
TRAINING_TEXTS = [
    " ".join(sum(_random.choices(_PHRASES, k=5), []) + generate_words(_random, 9))
    for _ in range(70)
] + EDGE_CASE_TEXTS * 2
HELD_OUT_TEXTS = [
    " ".join(
        apply_random_edits(_random, sum(_random.choices(_PHRASES, k=count), []), 3)
    )
    for count in (1, 5, 900)
]


@pytest.fixture(
    scope="module",
    params=[(2, 1), (3, 4), (4, 2)],
    ids=["bigrams", "trigrams", "4-grams"],
)
def model(request, spark, tmp_path_factory):
    (order, passes), model_dir = request.param, tmp_path_factory.mktemp(
        "language model"
    )
    train_language_model(
        documents(spark, assign_random_ids(TRAINING_TEXTS)),
        order,
        model_dir,
        passes=passes,
    )
    return LanguageModel.load(spark, model_dir)


def test_scores_match_reference_kneser_ney(spark, model):
    reference_model = KneserNey(TRAINING_TEXTS, order=len(model.counts_of_counts))
    counts = Counter(
        token for text in TRAINING_TEXTS for token in [*words(text, lower=True), "end"]
    )
    scored_df = model.score(
        make_dirty_documents(spark, assign_random_ids(HELD_OUT_TEXTS + TRAINING_TEXTS))
    )
    rows = scored_df.collect()
    assert (
        len(rows) == len(HELD_OUT_TEXTS + TRAINING_TEXTS) + 3
        and model.n_tokens == counts.total()
    )
    for row in rows:
        token_counts = [
            counts[token] for token in [*words(row.text, lower=True), "end"]
        ]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.log_probability == pytest.approx(
            reference_model.log_probability(row.text)
        )
        assert row.perplexity == pytest.approx(
            10 ** (-row.log_probability / len(token_counts))
        )
        laplace_log_probability = sum(
            log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert row.unigram_log_probability == pytest.approx(laplace_log_probability)
    assert_extra_columns_preserved(scored_df)


@pytest.mark.parametrize(
    "context", ["", "never seen", " ".join(_PHRASES[0][:3]), "one"]
)
def test_conditional_probabilities_sum_to_one(model, context):
    vocabulary = {
        word.decode() for text in TRAINING_TEXTS for word in words(text, lower=True)
    }
    tokens = tokenize(
        pa.array([f"{context} {word}" for word in [*vocabulary, "unheard-of", ""]])
    )
    probabilities, _ = model.probabilities(tokens)
    assert probabilities[
        tokens.bounds[:-1] + len(words(context))
    ].sum() == pytest.approx(1)


def test_saved_model_is_not_overwritten(spark, tmp_path):
    empty_model = train_language_model(documents(spark, {}), folder=tmp_path, passes=1)
    assert empty_model.score(documents(spark, {})).isEmpty()
    assert empty_model.score(documents(spark, {1: "any words"})).first()[2:] == (
        3,
        0,
        0.0,
        1.0,
        0.0,
    )
    with pytest.raises(FileExistsError):
        train_language_model(documents(spark, {}), folder=tmp_path)
