import io
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from nightload.llm.pieces import vocabulary_path
from nightload.llm.plane_format import PlaneLayout, PlaneReader, write_planes
from nightload.llm.token_files import read_id_range, read_token_files, write_token_files
from tests.llm.brute_force import get_reference_token_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    format_lines,
    assign_random_ids,
    generate_words,
    make_dirty_documents,
)


def _serialize(layout: PlaneLayout, id_lists: list[list[int]]) -> bytes:
    stream = io.BytesIO()
    batches = (
        (np.array([doc_id]), pa.array([ids], pa.list_(pa.int32())))
        for doc_id, ids in enumerate(id_lists)
    )
    write_planes(stream, layout, batches)
    return stream.getvalue()


@settings(deadline=None, database=None)
@given(
    st.builds(
        PlaneLayout, st.integers(1, 40), st.integers(3, 4), st.sampled_from([1, 8])
    ),
    st.lists(st.lists(st.integers(0, 2**24 - 1), max_size=50), max_size=5),
    st.integers(0, 60),
    st.integers(0, 300),
)
def test_any_id_range_round_trips(layout, id_lists, start, stop):
    reader = PlaneReader(pa.BufferReader(_serialize(layout, id_lists)))
    assert reader.documents().tolist() == [
        list(range(len(id_lists))),
        list(map(len, id_lists)),
    ]
    assert reader.ids(start, stop).tolist() == sum(id_lists, [])[start:stop]


def test_planes_compress_better_than_raw_ids():
    ids = np.minimum(np.random.default_rng(0).zipf(1.2, 200_000), 50_000).astype("<u4")
    assert len(_serialize(PlaneLayout(), [ids.tolist()])) < 0.9 * len(
        zstandard.compress(ids.tobytes(), 1)
    )


def test_corruption_is_detected_and_isolated_to_its_chunk():
    # Deliberately corrupt the file by flipping one bit.
    content = bytearray(_serialize(PlaneLayout(chunk_ids=100), [list(range(300))]))
    content[20] ^= 1
    reader = PlaneReader(pa.BufferReader(bytes(content)))
    assert reader.ids(100, 300).tolist() == list(range(100, 300))
    with pytest.raises(zstandard.ZstdError):
        reader.ids(0, 1)
    with pytest.raises(ValueError, match="complete"):
        PlaneReader(pa.BufferReader(bytes(content[:-1])))
    with pytest.raises(ValueError, match="fit"):
        _serialize(PlaneLayout(id_bytes=2), [[65536]])


@pytest.mark.parametrize(
    ("name", "plane_bits", "escape"),
    [
        ("byte_bpe_50k.json", 8, False),
        ("byte_bpe_50k.json", 1, True),
        ("word_bpe_49k.json", 8, False),
    ],
)
def test_token_files_match_reference_tokenizer_in_document_order(
    spark, tmp_path, name, plane_bits, escape
):
    rng = Random(9)
    output_dir = f"{tmp_path}/token files"
    noise = [
        "".join(rng.choices("ab1's.é😀  \n\t\u00a0\u3000\x1c", k=length))
        for length in range(80)
    ]
    texts = assign_random_ids(
        [format_lines(generate_words(rng, 30_000)), *EDGE_CASE_TEXTS, *noise]
    )
    options = {
        "plane_bits": plane_bits,
        "chunk_ids": 1000,
        "escape_special_tokens": escape,
    }
    write_token_files(
        make_dirty_documents(spark, texts),
        output_dir,
        vocabulary_path(name),
        2,
        **options,
    )
    (tmp_path / "token files" / "of-a-lost-task.planes").write_bytes(b"unlisted")
    rows = read_token_files(spark, output_dir).orderBy("start").collect()
    expected_ids = []
    for row, (doc_id, ids) in zip(
        rows, get_reference_token_ids(name, texts, escape).items(), strict=True
    ):
        assert row == (
            doc_id,
            len(expected_ids),
            len(ids) + 1,
            np.array([*ids, 2], "<u4").tobytes(),
        )
        expected_ids += [*ids, 2]
    assert (
        read_id_range(spark, output_dir, 50, len(expected_ids) - 50).tolist()
        == expected_ids[50:-50]
    )


def test_empty_input_writes_no_documents(spark, tmp_path):
    write_token_files(
        documents(spark, {}), str(tmp_path), vocabulary_path("byte_bpe_50k.json"), 2
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
