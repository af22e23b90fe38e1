from random import Random

import pytest

from nightload.llm.lines import deduplicate_lines, drop_repeated_lines
from nightload.llm.queries import line_dedup
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    documents,
    format_lines,
    assign_random_ids,
    generate_words,
    make_dirty_documents,
    write_corpus,
)
from tests.support import count_rows


@pytest.mark.parametrize(("min_run", "group_lines"), [(3, 2), (5, 2), (1, 1)])
def test_winnowing_finds_all_duplicate_runs(spark, min_run, group_lines):
    rng = Random(min_run)
    lines = ["a", "b", "c", " c\r", "d d", "e", "", " \t"]
    short_texts = [
        "\n".join(rng.choices(lines, k=rng.randrange(30))) for _ in range(60)
    ]
    long_text = "\n".join(f"line {i % 3000}" for i in range(5000))
    texts = assign_random_ids(
        [long_text, *short_texts, *short_texts[:3], "same\n" * 9, *EDGE_CASE_TEXTS]
    )
    result_df = deduplicate_lines(
        make_dirty_documents(spark, texts), min_run, group_lines
    )
    assert count_rows(result_df, "doc_id", "text") == count_rows(
        brute_force.remove_repeated_lines(texts, min_run).items()
    )
    assert_extra_columns_preserved(result_df)
    assert_no_python_udfs(result_df)


def test_extends_runs_in_both_directions_and_keeps_short_duplicates(spark):
    texts = {1: "a\nb\nc\nd\ne", 2: "x\nb\n\nc\nd\ne\ny", 3: "a\nb\nz\nd\ne"}
    rows = deduplicate_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [texts[1], "x\ny", texts[3]]
    assert [row.removed_lines for row in rows] == [[], [1, 2, 3, 4, 5], []]


def test_line_dedup_report_removes_one_and_two_line_duplicates(spark, tmp_path):
    one_line = format_lines(generate_words(Random(1), 60), 60)
    two_lines = format_lines(generate_words(Random(2), 60), 30)
    texts = {
        1: one_line,
        2: two_lines,
        3: f"a\n{one_line}\nb",
        4: f"c\n\n{two_lines}\nd",
        5: one_line,
        6: "e\n a\r\ne",
    }
    assert count_rows(line_dedup(spark, write_corpus(tmp_path, texts))) == count_rows(
        [
            (1, 0, one_line),
            (2, 0, two_lines),
            (3, 1, "a\nb"),
            (4, 2, "c\n\nd"),
            (5, 1, ""),
            (6, 2, "e"),
        ]
    )


def test_drops_only_documents_emptied_by_deduplication(spark):
    texts = {1: "a\nb\nc", 2: "a\nb\nc\n", 3: "a\nb\nc\nd", 4: "", 5: None}
    assert count_rows(drop_repeated_lines(documents(spark, texts))) == count_rows(
        [(1, "a\nb\nc"), (3, "d"), (4, ""), (5, None)]
    )


def test_empty_input_returns_empty_result(spark):
    assert deduplicate_lines(documents(spark, {})).isEmpty()
