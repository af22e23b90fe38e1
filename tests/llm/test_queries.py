"""Validate reports on the sample corpus against reference SQL, Python implementations and held-out labels."""

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from nightload.llm import queries, sql
from nightload.llm.documents import read_table
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assign_random_ids,
    read_texts,
    write_corpus,
)
from tests.support import assert_matches_sql, count_rows


def _sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def source(sample, tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        read_texts(sample) | assign_random_ids(EDGE_CASE_TEXTS * 2),
    )


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (queries.substring_dedup, sql.SUBSTRING_DEDUP),
        (queries.ngram_jaccard_join, sql.NGRAM_JACCARD_JOIN),
        (queries.line_dedup, sql.LINE_DEDUP),
        (queries.quality_rules, sql.QUALITY_RULES),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_report_matches_reference_sql(spark, source, report, statement):
    assert_matches_sql(report(spark, source), statement, source)


def test_token_files_store_each_document_at_expected_offset(spark, source):
    reference_ids = brute_force.get_reference_token_ids(
        queries.TOKENIZER_FILE, read_texts(source)
    )
    ids_by_doc = {
        doc_id: [*token_ids, 2] for doc_id, token_ids in reference_ids.items()
    }
    offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    assert count_rows(queries.token_plane_files(spark, source)) == count_rows(
        (doc_id, offset, len(token_ids), zlib.crc32(_packed(token_ids)))
        for (doc_id, token_ids), offset in zip(ids_by_doc.items(), offsets)
    )


def test_bpe_round_trip_hashes_token_ids_and_text(spark, source):
    encoding = brute_force.build_tiktoken_encoding(queries.RANK_FILE)
    encoded = (
        (doc_id, text or "", encoding.encode_ordinary(text or ""))
        for doc_id, text in read_texts(source).items()
    )
    assert count_rows(queries.bpe_round_trip(spark, source)) == count_rows(
        (doc_id, len(ids), _sha256(_packed(ids)), _sha256(text.encode()))
        for doc_id, text, ids in encoded
    )


def test_toxicity_model_classifies_held_out_documents(spark, sample):
    scored_pdf = (
        queries.toxicity_scores(spark, sample)
        .join(read_table(spark, sample, "labels"), "doc_id")
        .toPandas()
    )
    assert scored_pdf["held_out"].tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored_pdf["doc_id"]
    ]
    held_out_pdf = scored_pdf[scored_pdf["held_out"]]
    non_toxic_scores, toxic_scores = (
        held_out_pdf["score"][held_out_pdf["toxic"] == label].to_numpy()
        for label in (0, 1)
    )
    assert (toxic_scores[:, None] > non_toxic_scores).mean() > 0.85
    assert (held_out_pdf["predicted"] == held_out_pdf["toxic"]).mean() > 0.95


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample
):
    scored_pdf = queries.language_model_scores(spark, sample).toPandas()
    assert scored_pdf["held_out"].tolist() == [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in scored_pdf["doc_id"]
    ]
    assert set(scored_pdf["train_tokens"]) == {
        scored_pdf["n_tokens"][~scored_pdf["held_out"]].sum()
    }
    assert (scored_pdf["score"] > scored_pdf["base_score"])[
        scored_pdf["held_out"]
    ].mean() > 0.9


def test_flags_all_documents_quoting_benchmark_items(spark, sample):
    items = pq.read_table(f"{sample}/benchmark.parquet")["text"].to_pylist()
    texts = read_texts(sample)
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    rows = queries.benchmark_contamination(spark, sample).collect()
    flagged_ids = {row.doc_id for row in rows if row.contaminated}
    assert (
        len(rows) == len(texts)
        and expected_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(expected_ids)
    )
