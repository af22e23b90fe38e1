"""Tests for benchmark decontamination. All benchmark items are synthetic."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightload.llm.decontamination import (
    ContaminationConfig,
    common_subsequence_length,
    drop_contaminated,
    find_contamination,
)
from nightload.llm.latent import STRIDE_WORDS, LatentIndex, Rarity
from nightload.llm.svd import SPARSE_ROW_SCHEMA, right_singular_vectors
from nightload.llm.words import split_terms
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    format_lines,
    assign_random_ids,
    generate_words,
    make_dirty_documents,
)
from tests.support import count_rows, frame

BENCHMARK_SCHEMA = "item_id long, text string"
_random = Random(11)
BENCHMARK_ITEMS = [
    generate_words(_random, _random.randrange(15, 60)) for _ in range(350)
]


def _embed_in_random_text(rng: Random, passage: list[str]) -> str:
    return format_lines(
        generate_words(rng, rng.randrange(150))
        + passage
        + generate_words(rng, rng.randrange(150))
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 5), max_size=80)
)
def test_lcs_length_matches_dynamic_programming(left, right):
    dp = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, x in enumerate(left):
        for j, y in enumerate(right):
            dp[i + 1, j + 1] = max(dp[i, j] + (x == y), dp[i, j + 1], dp[i + 1, j])
    assert common_subsequence_length(left, right) == dp[-1, -1]


def test_randomized_svd_finds_top_singular_vectors(spark):
    rng = np.random.default_rng(0)
    matrix = (
        rng.standard_normal((60, 40))
        * 0.7 ** np.arange(40)
        @ rng.standard_normal((40, 1500))
    )
    matrix_df = frame(spark, SPARSE_ROW_SCHEMA, [(range(1500), row) for row in matrix])
    vectors = right_singular_vectors(matrix_df.repartition(3), 1500, rank=5)
    assert np.abs(
        np.linalg.svd(matrix, full_matrices=False).Vh[:5] @ vectors
    ) == pytest.approx(np.eye(5), abs=1e-3)


def test_latent_search_has_high_recall_against_exact_cosine_similarity(spark):
    rng, config = Random(12), ContaminationConfig()
    texts = [
        _embed_in_random_text(rng, apply_random_edits(rng, item, len(item) // 3))
        for item in BENCHMARK_ITEMS
    ]
    corpus_df = documents(spark, dict(enumerate(texts)))
    items = pa.array(map(" ".join, BENCHMARK_ITEMS))
    index = LatentIndex.fit(items, corpus_df, Rarity.in_corpus(corpus_df), config.rank)
    doc_terms = split_terms(pa.array(texts))
    item_terms = split_terms(items)

    def to_tfidf_vector(terms: np.ndarray) -> np.ndarray:
        counts = Counter(terms.tolist())
        weights = index.rarity.of(np.array(list(counts))) * list(counts.values())
        vector = np.zeros(len(index.terms) + 1)
        vector[index.terms.get_indexer(list(counts))] = weights / np.linalg.norm(
            weights
        )
        return vector[:-1]

    expected = set()
    item_vectors = np.array(
        [to_tfidf_vector(item_terms.of(i)) for i in range(len(BENCHMARK_ITEMS))]
    )
    for doc_id in range(len(texts)):
        for start in range(0, len(doc_terms.of(doc_id)), STRIDE_WORDS):
            cosines = item_vectors @ to_tfidf_vector(
                doc_terms.of(doc_id)[start : start + 2 * STRIDE_WORDS]
            )
            expected.update(
                (doc_id, item_id)
                for item_id in np.flatnonzero(cosines >= config.min_cosine)
            )
    actual = {
        (candidate.text, candidate.item)
        for candidate in index.search(doc_terms, config.min_cosine)
    }
    assert len(expected) > 300 and len(actual & expected) >= 0.95 * len(expected)


def test_finds_quotes_and_paraphrases_across_blocks_without_false_positives(spark):
    rng = Random(13)
    long_item = generate_words(Random(14), 2000)
    items = [*BENCHMARK_ITEMS[:60], long_item]
    injected_passages = {
        item_id: [
            item,
            [f"{word.upper()}," for word in item],
            apply_random_edits(rng, item, len(item) // 5),
        ][item_id % 3]
        for item_id, item in enumerate(items)
    }
    texts = {
        doc_id: _embed_in_random_text(rng, passage)
        for doc_id, passage in injected_passages.items()
    }
    texts |= {
        100: format_lines(generate_words(rng, 30_000) + items[0]),
        101: " ".join(items[1]),
    }
    texts[102] = _embed_in_random_text(rng, long_item[700:1100])
    shuffled_texts = [
        _embed_in_random_text(rng, rng.sample(item, len(item)))
        for item in items
        if len(item) > 40
    ]
    texts |= assign_random_ids(
        [
            *EDGE_CASE_TEXTS,
            *shuffled_texts,
            *(_embed_in_random_text(rng, item[:5]) for item in items),
        ]
    )
    benchmark_rows = [
        *enumerate(map(" ".join, items)),
        (0, " ".join(items[0])),
        *enumerate(EDGE_CASE_TEXTS[:6], 70),
    ]
    benchmark_df = frame(
        spark, BENCHMARK_SCHEMA, [*benchmark_rows, (None, shuffled_texts[0])]
    )
    matches_df = find_contamination(
        make_dirty_documents(spark, texts),
        benchmark_df,
        ContaminationConfig(block_characters=9000, blocks_per_pass=2),
    )
    assert count_rows(matches_df, "doc_id", "item_id") == count_rows(
        [*zip(injected_passages, injected_passages), (100, 0), (101, 1), (102, 60)]
    )


@pytest.mark.parametrize(
    "block_characters", [80_000, 4000], ids=["one_block", "several_blocks"]
)
def test_latent_space_is_fit_on_all_documents_regardless_of_order(
    spark, block_characters
):
    rng, items = Random(20), BENCHMARK_ITEMS[:30]
    texts = [
        _embed_in_random_text(rng, apply_random_edits(rng, item, len(item) // 5))
        for item in items * 20
    ]
    benchmark_df = frame(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))

    def compute_cosines(rows: list[tuple[int, str]]) -> dict:
        low_rank_config = ContaminationConfig(
            rank=12, block_characters=block_characters
        )
        matches_df = find_contamination(
            frame(spark, "doc_id long, text string", rows),
            benchmark_df,
            low_rank_config,
        )
        return {
            (row.doc_id, row.item_id): row.cosine
            for row in matches_df.dropna(subset="cosine").collect()
        }

    forward_cosines = compute_cosines(list(enumerate(texts)))
    reverse_cosines = compute_cosines(list(enumerate(texts))[::-1])
    assert len(forward_cosines) >= 0.9 * len(
        texts
    ) and forward_cosines == pytest.approx(reverse_cosines, abs=1e-3)


def test_loose_paraphrase_matches_only_when_answer_is_present(spark):
    rng = Random(15)
    question = generate_words(Random(16), 40)
    paraphrase = [
        *question[:7],
        "so",
        *question[7:14],
        "then",
        *question[14:21],
        *generate_words(rng, 10),
    ]
    texts = {
        1: _embed_in_random_text(rng, [*paraphrase, "Forty-two", "kelvin"]),
        2: _embed_in_random_text(rng, paraphrase),
        3: "forty two kelvin",
    }
    docs_df = make_dirty_documents(spark, texts | {4: None})
    benchmark_df = frame(
        spark,
        f"{BENCHMARK_SCHEMA}, answer string",
        [(1, " ".join(question), "forty-two Kelvin")],
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and count_rows(
        clean_df, "doc_id"
    ) == count_rows(zip([2, 3, 4]))
    assert_extra_columns_preserved(clean_df)


def test_long_verbatim_span_matches_regardless_of_item_coverage(spark):
    rng = Random(18)
    items = [generate_words(rng, count) for count in (59, 200, 40, 400)]
    # The last quote crosses the boundary between the two chunks of its item.
    quotes = [items[0][:30], items[1][50:150], items[2][:21], items[3][194:207]]
    texts = {
        doc_id: _embed_in_random_text(rng, quote) for doc_id, quote in enumerate(quotes)
    } | {9: " ".join(items[1][:12])}
    matches_df = find_contamination(
        documents(spark, texts),
        frame(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items))),
    )
    assert count_rows(matches_df, "doc_id", "item_id") == count_rows(
        zip(range(4), range(4))
    )


def test_short_item_matches_only_when_quoted_in_full(spark):
    items = [(1, "Who rules Upper Zorbia?", None), (2, "Define flurb", "a wet stone")]
    texts = {
        1: "ask who rules upper\nZorbia today",
        2: "who rules in Upper Zorbia",
        3: "define flurb: a wet stone.",
    }
    benchmark_df = frame(spark, f"{BENCHMARK_SCHEMA}, answer string", items)
    matches_df = find_contamination(
        documents(spark, texts | {4: "define flurb"}), benchmark_df
    )
    assert count_rows(matches_df, "doc_id", "item_id") == count_rows([(1, 1), (3, 2)])


def test_large_benchmark_blocks_are_indexed_on_executors(spark, monkeypatch):
    # Python workers re-import the library, so the method is only removed on the driver.
    monkeypatch.delattr(LatentIndex, "fit")
    rng, items = Random(19), BENCHMARK_ITEMS[:40]
    texts = {
        doc_id: _embed_in_random_text(
            rng, apply_random_edits(rng, item, len(item) // 5)
        )
        for doc_id, item in enumerate(items)
    }
    benchmark_df = frame(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    matches_df = find_contamination(
        documents(spark, texts),
        benchmark_df,
        ContaminationConfig(block_characters=2000, blocks_per_pass=2),
    )
    assert count_rows(
        matches_df.dropna(subset="cosine"), "doc_id", "item_id"
    ) == count_rows(zip(texts, texts))


@pytest.mark.parametrize(
    ("texts", "items"),
    [({}, [(1, " ".join(BENCHMARK_ITEMS[0]))]), ({1: "some text"}, [])],
)
def test_empty_corpus_or_benchmark_returns_no_matches(spark, texts, items):
    assert find_contamination(
        documents(spark, texts), frame(spark, BENCHMARK_SCHEMA, items)
    ).isEmpty()
