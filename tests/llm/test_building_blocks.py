"""Tests for word hashing, packed shuffles, sharded hash tables and shared files."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs

from nightload.llm import shards
from nightload.llm.calibration import Curve
from nightload.llm.hash_arrays import ShardedHashTable, write_shard
from nightload.llm.shared_files import _fetch_to_cache, create_file, memory_map_file
from nightload.llm.words import ASCII_LOWER, term_byte_ngrams, split_words
from tests.llm.brute_force import runs, words

TEXT_LISTS = st.lists(
    st.none() | st.text("aAé \n\t\x00\u00a0", max_size=90) | st.text(max_size=20),
    max_size=6,
)


def _assert_same_grouping(actual: list, expected: list) -> None:
    assert len(actual) == len(expected)
    assert len(set(actual)) == len(set(expected)) == len(set(zip(actual, expected)))


@settings(deadline=None, database=None)
@given(TEXT_LISTS, st.integers(1, 4))
def test_window_hashes_match_iff_words_match(texts, length):
    windows = split_words(
        pa.array(["skipped", *texts], pa.string())[1:], ASCII_LOWER
    ).windows(length)
    expected = [runs(words(text, lower=True), length) for text in texts]
    assert windows.counts().tolist() == list(map(len, expected))
    _assert_same_grouping(
        windows.hashes.tolist(),
        [ngram for doc_ngrams in expected for ngram in doc_ngrams],
    )


def test_long_word_hash_depends_on_every_byte():
    variants = [
        "x" * position + "y" + "x" * (length - position)
        for length in range(70)
        for position in range(length + 1)
    ]
    _assert_same_grouping(
        split_words(pa.array(variants * 2)).hashes.tolist(), variants * 2
    )


def test_byte_ngrams_do_not_overlap_previous_word():
    ngrams = term_byte_ngrams(pa.array(["Abcd, e", None]), 3)
    expected = [b"a", b"ab", b"abc", b"bcd", b"cd ", b"e", b"e "]
    assert ngrams.hashes.tolist() == list(map(int.from_bytes, expected))
    assert ngrams.counts().tolist() == [7, 0]


def test_sum_by_key_is_independent_of_packing_and_chunking(monkeypatch):
    monkeypatch.setattr(shards, "_ENTRIES_PER_PART", 50)
    keys = np.random.default_rng(0).integers(-20, 20, 1000)
    packed = [
        shards.pack(np.stack([chunk, np.ones_like(chunk)]), chunk % 3)
        for chunk in np.split(keys, 10)
    ]
    totals = shards.sum_parts_by_key(shards._unpack(map(pa.record_batch, packed), 2), 1)
    assert dict(totals.T.tolist()) == Counter(keys.tolist())


@pytest.mark.parametrize("remainder", [np.uint32, np.uint64])
@pytest.mark.parametrize("size", [0, 1, 33, 5000])
def test_sharded_hash_table_finds_only_stored_keys(tmp_path, remainder, size):
    rng = np.random.default_rng(size)
    keys = rng.integers(-(2**63), 2**63, size + 500)
    counts = rng.integers(0, 400, (2, size))
    for shard in range(3):
        write_shard(
            tmp_path.as_uri(),
            shard,
            np.vstack([keys[:size], counts])[:, keys[:size] % 3 == shard],
            remainder,
        )
    assert (
        ShardedHashTable(tmp_path.as_uri(), 2).look_up(keys, keys % 3)
        == np.pad(counts, ((0, 0), (0, 500)))
    ).all()


def test_create_file_is_atomic(tmp_path):
    path = tmp_path / "with space" / "part"
    with pytest.raises(OSError, match="lost"), create_file(path.as_uri()) as stream:
        stream.write(b"half")
        raise OSError("lost")
    assert not path.exists()
    for _ in range(2):
        with create_file(path.as_uri()) as stream:
            stream.write(b"whole")
    assert memory_map_file(path.as_uri()).to_pybytes() == b"whole"


def test_remote_file_is_cached_after_first_fetch(tmp_path):
    (tmp_path / "cache").mkdir()
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    for content in (b"first", b"second"):
        (tmp_path / "part").write_bytes(content)
        assert (
            pa.memory_map(_fetch_to_cache(remote_fs, "part", tmp_path / "cache")).read()
            == b"first"
        )


def test_calibration_curve_separates_classes_despite_outliers():
    scores = np.array([*np.linspace(-0.1, 0.1, 90), *np.linspace(1, 2, 9), 50])
    labels = np.repeat([0, 1], [90, 10])
    assert ((Curve.fit(scores, labels)(scores) >= 0.5) == labels).all()
    assert Curve.fit(scores[:0], labels[:0])(np.zeros(1)) == pytest.approx(0.5)
