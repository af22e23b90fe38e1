"""Tests for the toxicity classifier. All insults are made-up words."""

from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from nightload.llm.toxicity import train_toxicity_model
from nightload.llm.words import term_byte_ngrams
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    assign_random_ids,
    generate_words,
    make_dirty_documents,
)
from tests.support import frame

LABEL_SCHEMA = "doc_id long, toxic int"


def _generate_text(rng: Random, insults: list[str]) -> str:
    words = generate_words(rng, rng.randrange(40, 400))
    for position in rng.sample(range(len(words)), len(words) // 20) if insults else []:
        words[position] = rng.choice(insults)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(3)
    insults = ["snarkwit", "Snarkwits!", "glorbish", "glorbface"]
    texts = {
        doc_id: _generate_text(rng, insults * (doc_id % 5 == 0))
        for doc_id in range(400)
    } | {400: None, 401: ""}
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in texts]
    labels += [(0, 0), (1, 0), (2, None), (None, 1), (3, 7), (999, 1)]
    return train_toxicity_model(
        make_dirty_documents(spark, texts), frame(spark, LABEL_SCHEMA, labels)
    )


def test_generalizes_to_unseen_texts_and_inflections(spark, model):
    rng = Random(4)
    texts = {
        doc_id: _generate_text(rng, ["SNARKWITTED", "glorbishly"] * (doc_id % 2))
        for doc_id in range(100)
    }
    assert all(
        (row.toxicity >= 0.5) == row.doc_id % 2
        for row in model.score(documents(spark, texts)).collect()
    )


@pytest.mark.parametrize(
    "context", [b"", b"s", b"snark", b"glorbfa", b"baba", b"unknown"]
)
def test_conditional_probabilities_sum_to_one_per_class(model, context):
    packed_ngrams = np.array(
        [int.from_bytes(context + bytes([value])) for value in range(256)]
    )
    assert model.probabilities(packed_ngrams).sum(axis=0) == pytest.approx([1, 1])


def test_out_of_vocabulary_terms_favor_neither_class(model):
    non_toxic, toxic = model.log_likelihoods(pa.array(["wxyzzy qwjxk", "snarkwit"]))
    assert abs(toxic[0] - non_toxic[0]) < 0.05 < toxic[1] - non_toxic[1]


def test_rare_insult_weight_increases_with_document_frequency(spark):
    rng = Random(5)
    rare_insults = ["vexwump"] * 3 + ["jyxwolt"] * 5
    texts = {
        doc_id: _generate_text(rng, rare_insults[doc_id : doc_id + 1])
        for doc_id in range(200)
    }
    labels_df = frame(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id < 40)) for doc_id in texts]
    )
    model = train_toxicity_model(documents(spark, texts), labels_df)
    non_toxic, toxic = model.log_likelihoods(pa.array(["vexwump", "jyxwolt"]))
    assert 0.01 < toxic[0] - non_toxic[0] < toxic[1] - non_toxic[1]


def test_backoff_model_retains_all_ngrams_for_large_vocabulary(spark):
    rng = Random(6)
    texts = [
        " ".join("".join(rng.choices(ascii_lowercase, k=8)) for _ in range(1000))
        for _ in range(50)
    ]
    labels_df = frame(
        spark, LABEL_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(len(texts))]
    )
    model = train_toxicity_model(documents(spark, dict(enumerate(texts))), labels_df)
    assert (
        len(model.levels[-2].ngrams)
        == len(np.unique(term_byte_ngrams(pa.array(texts), 8).hashes))
        > 300_000
    )


def test_scores_every_edge_case_row(spark, model):
    scored_df = model.score(
        make_dirty_documents(spark, assign_random_ids(EDGE_CASE_TEXTS))
    )
    assert [0 <= row.toxicity < 0.5 for row in scored_df.collect()] == [True] * (
        len(EDGE_CASE_TEXTS) + 3
    )
    assert_extra_columns_preserved(scored_df)
    assert model.score(documents(spark, {})).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, 0)]], ids=["no labels", "one class"]
)
def test_scores_are_constant_when_a_class_is_missing(spark, labels):
    docs_df = documents(spark, {1: "some words", 2: "other words", 3: None})
    scores = {
        row.toxicity
        for row in train_toxicity_model(docs_df, frame(spark, LABEL_SCHEMA, labels))
        .score(docs_df)
        .collect()
    }
    assert len(scores) == 1 and 0 < scores.pop() <= 0.5
