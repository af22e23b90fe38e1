from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightload.llm.bpe import Vocabulary, decode, encode
from nightload.llm.perfect_hash import PerfectHash
from nightload.llm.pieces import EncodingCache, vocabulary_path
from nightload.llm.queries import RANK_FILE
from tests.llm.brute_force import build_tiktoken_encoding
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    format_lines,
    assign_random_ids,
    generate_words,
    make_dirty_documents,
)
from tests.support import frame

BYTE_VOCAB = {bytes([value]): value for value in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_rank_file(vocabulary_path(RANK_FILE))


@pytest.mark.parametrize("size", [1, 2, 7, 10_000])
def test_perfect_hash_assigns_unique_slots(size):
    keys = np.random.default_rng(size).integers(-(2**63), 2**63, size)
    assert sorted(PerfectHash(keys).slots(keys)) == list(range(size))


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
    st.text("ab", max_size=30),
)
def test_heap_merge_matches_naive_lowest_rank_scan(merges, text):
    ranks = BYTE_VOCAB | {
        token.encode(): rank for rank, token in enumerate(merges, 256)
    }
    parts = [character.encode() for character in text]
    while pairs := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, index = min(pairs)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    assert Vocabulary(ranks).merge(text.encode()) == [ranks[part] for part in parts]


def test_whole_token_lookup_finds_tokens_unreachable_by_merges():
    assert Vocabulary(BYTE_VOCAB | {b"abc": 300}).whole_tokens(
        pa.array(["abc", "abd", "a"])
    ).tolist() == [300, -1, 97]


def test_full_cache_recomputes_uncached_entries(monkeypatch):
    monkeypatch.setattr("nightload.llm.pieces._REMEMBERED_BYTES", 4)
    calls = []

    def encode_as_lengths(strings):
        calls.append(strings.to_pylist())
        return pa.array([[len(string)] for string in calls[-1]], pa.list_(pa.int32()))

    cache = EncodingCache(encode_as_lengths)
    for _ in range(2):
        assert cache(
            pa.array(["a", "bb", "a", "ccc"], pa.large_string())
        ).to_pylist() == [[1], [2], [1], [3]]
    assert calls == [["a", "bb", "ccc"], ["ccc"]]


def test_encoding_matches_tiktoken_and_round_trips(spark, vocabulary):
    rng = Random(10)
    reference = build_tiktoken_encoding(RANK_FILE)
    random_texts = [
        "".join(rng.choices("ab1'lls.é😀漢  \n\t\r\u00a0\u2009\x1c\x85", k=length))
        for length in range(200)
    ]
    texts = assign_random_ids(
        [
            format_lines(generate_words(rng, 30_000)),
            "ab" * 20_000,
            " " * 3000,
            *EDGE_CASE_TEXTS,
            *random_texts,
        ]
    )
    result = decode(encode(make_dirty_documents(spark, texts), vocabulary), vocabulary)
    rows = result.collect()
    assert len(rows) == len(texts) + 3
    for row in rows:
        assert (row.ids, row.decoded) == (
            reference.encode_ordinary(row.text or ""),
            (row.text or "").encode(),
        )
    assert_extra_columns_preserved(result)


def test_packed_encoding_with_single_pass_decode_matches_reference(spark, vocabulary):
    df = documents(spark, assign_random_ids(EDGE_CASE_TEXTS))
    reference = build_tiktoken_encoding(RANK_FILE)
    for row in encode(df, vocabulary, packed=True, decoded=True).collect():
        ids = reference.encode_ordinary(row.text or "")
        assert row[2:] == (
            np.array(ids, "<u4").tobytes(),
            len(ids),
            (row.text or "").encode(),
        )


def test_unknown_ids_decode_to_null(spark):
    df = frame(
        spark,
        "ids array<int>",
        [([104, 105],), ([],), (None,), ([104, None],), ([256],), ([-1],), ([301],)],
    )
    decoded = decode(df, Vocabulary(BYTE_VOCAB | {b"abc": 300}))
    assert [row.decoded for row in decoded.collect()] == [b"hi", b"", *[None] * 5]


@pytest.mark.parametrize("texts", [{}, {1: None}], ids=["no rows", "no text"])
def test_empty_or_null_input_produces_no_ids(spark, vocabulary, texts):
    assert [
        row.ids for row in encode(documents(spark, texts), vocabulary).collect()
    ] == [[]] * len(texts)
