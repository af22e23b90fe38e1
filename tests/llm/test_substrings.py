from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightload.llm import substrings
from nightload.llm.substrings import deduplicate_substrings
from nightload.llm.suffix_automaton import SuffixAutomaton
from tests.llm import brute_force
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


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=25),
        min_size=1,
        max_size=4,
    )
)
def test_matching_statistics_count_only_earlier_occurrences(passages):
    automaton = SuffixAutomaton((100 * i, words) for i, words in enumerate(passages))
    seen = {()}
    for i, words in enumerate(passages):
        for end, match_length in enumerate(
            automaton.matching_statistics(100 * i, words), 1
        ):
            suffixes = {tuple(words[start:end]) for start in range(end + 1)}
            assert match_length == max(map(len, suffixes & seen))
            seen |= suffixes


def _build_corpus() -> brute_force.Texts:
    rng = Random(1)
    passage = generate_words(rng, 60)
    long_doc = generate_words(rng, 6000)
    return assign_random_ids(
        [
            format_lines(long_doc),
            *EDGE_CASE_TEXTS,
            " ".join(apply_random_edits(rng, long_doc, 150)),
            " ".join(
                long_doc[3000:3500] + generate_words(rng, 300) + long_doc[245:265]
            ),
            "again " * 700,
            " ".join(generate_words(rng, 30) * 2),
            " ".join(generate_words(rng, 280) * 2),
            *(
                " ".join(
                    generate_words(rng, length)
                    + passage[:length]
                    + generate_words(rng, 3)
                )
                for length in range(17, 60)
            ),
            *[" ".join(passage)] * 30,
        ]
    )


@pytest.mark.parametrize(
    "broadcast_shards", [100, 0], ids=["broadcast", "sent to streams"]
)
def test_removes_exactly_the_words_in_later_duplicate_windows(
    spark, monkeypatch, broadcast_shards
):
    monkeypatch.setattr(substrings, "_SEGMENTS_PER_SHARD", 8)
    monkeypatch.setattr(substrings, "_SEGMENTS_PER_STREAM", 8)
    texts = _build_corpus()
    result_df = deduplicate_substrings(
        make_dirty_documents(spark, texts), broadcast_shards=broadcast_shards
    )
    rows = result_df.collect()
    expected = brute_force.get_retained_words(texts, 20)
    assert sorted((row.doc_id, brute_force.words(row.text)) for row in rows) == sorted(
        expected.items()
    )
    assert all(row.n_words == len(brute_force.words(texts[row.doc_id])) for row in rows)
    assert all(row.n_words - row.n_removed == len(expected[row.doc_id]) for row in rows)
    assert_extra_columns_preserved(result_df)


def test_preserves_whitespace_outside_removed_spans(spark):
    texts = {1: "a b c d", 2: "x\n\ny a\tb c d  z\n", 3: None, 4: "A b c"}
    rows = (
        deduplicate_substrings(documents(spark, texts), min_words=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == ["a b c d", "x\n\ny z\n", None, "A b c"]
    assert [row.removed_spans for row in rows] == [[], [(2, 6)], [], []]


def test_empty_input_returns_empty_result(spark):
    assert deduplicate_substrings(documents(spark, {})).isEmpty()
