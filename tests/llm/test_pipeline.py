from random import Random

import corpus_pipeline
from nightload.llm.documents import read_table
from nightload.llm.queries import RANK_FILE
from tests.llm.brute_force import build_tiktoken_encoding
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    format_lines,
    generate_words,
    make_dirty_documents,
    write_corpus,
)
from tests.support import count_rows

_random = Random(17)
ORIGINAL, OTHER, ITEM, NOTICE = (
    generate_words(_random, count) for count in (400, 90, 30, 27)
)
BENCHMARK = {"item_id": [1], "text": [" ".join(ITEM)]}
TEXTS = {
    1: f"{format_lines(ORIGINAL)}\n{format_lines(NOTICE)}",
    2: f"{format_lines(OTHER)}\n{format_lines(NOTICE)}",
    3: format_lines(ORIGINAL),
    4: " ".join(ORIGINAL[5:] + NOTICE),
    5: format_lines(generate_words(_random, 70) + ITEM),
    6: " | ".join(OTHER),
    **dict(enumerate(EDGE_CASE_TEXTS, 10)),
}


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, tmp_path):
    source = write_corpus(tmp_path, {}, benchmark=BENCHMARK)
    docs_df = make_dirty_documents(spark, TEXTS)
    ids_per_stage = []
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        stage(spark, docs_df, source).write.parquet(f"{source}/{name}.parquet")
        assert read_table(spark, source, name).dtypes == docs_df.dtypes
        docs_df = read_table(spark, source, name)
        ids_per_stage.append(count_rows(docs_df, "doc_id"))
    assert ids_per_stage == [
        count_rows(zip(ids))
        for ids in ([1, 1, None, 2, 3, 4, 5], [1, 2, 4, 5], [1, 2, 5], [1, 2])
    ]
    rows = encode(spark, docs_df, source).orderBy("doc_id").collect()
    encoding = build_tiktoken_encoding(RANK_FILE)
    assert [encoding.decode(row.ids) for row in rows] == [TEXTS[1], format_lines(OTHER)]
    assert all(row.round_trips and row.n_tokens == len(row.ids) for row in rows)


def test_removes_duplicate_paragraph_from_later_document(spark, tmp_path):
    first, second, third, shared = (
        " ".join(generate_words(Random(seed), 60)) for seed in range(4)
    )
    docs_df = documents(
        spark, {1: f"{first}\n{shared}", 2: f"{second}\n{shared}\n{third}", 3: shared}
    )
    deduplicated_df = dict(corpus_pipeline.STAGES)["line_dedup"](
        spark, docs_df, str(tmp_path)
    )
    assert count_rows(deduplicated_df) == count_rows(
        [(1, f"{first}\n{shared}"), (2, f"{second}\n{third}")]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, {}, benchmark=BENCHMARK)
    )
    assert result_df.isEmpty() and result_df.columns == [
        "doc_id",
        "ids",
        "n_tokens",
        "round_trips",
    ]
