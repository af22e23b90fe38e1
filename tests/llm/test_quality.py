"""Tests for document quality filtering. All low-quality texts are synthetic."""

from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true

from nightload.llm.documents import read_table
from nightload.llm.quality import (
    REPETITIVE,
    RULES,
    TOO_SHORT,
    Rule,
    apply_cascade,
    estimate_rules,
    evaluate_quality,
    filter_by_quality,
)
from tests.llm.brute_force import compute_quality_counts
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

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORDS = generate_words(Random(6), 100)
LOW_QUALITY_TEXTS = {
    "too_short": " ".join(WORDS[:49]),
    "repetitive": " ".join(WORDS[:26] + WORDS[:74]),
    "many_symbols": " | ".join(WORDS),
    "odd_word_length": " ".join(word * 6 for word in WORDS),
    "mostly_repeated_lines": "\nmenu\n\nhome\n".join(format_lines(WORDS).split("\n")),
    "shouting": format_lines(WORDS).upper(),
    "mostly_not_letters": " ".join(str(10_000 + i) for i in range(100)),
}
CLEAN_TEXTS = [
    format_lines(WORDS),
    " ".join(WORDS[:50]),
    " ".join(WORDS[:25] + WORDS[:75]),
    format_lines(generate_words(Random(7), 30_000)),
]


def test_quality_counts_match_brute_force(spark):
    rng = Random(8)
    noise = [
        "".join(rng.choices("ab#é😀  \n\t\r", k=length)) for length in range(0, 300, 5)
    ]
    texts = assign_random_ids(
        [*CLEAN_TEXTS, *LOW_QUALITY_TEXTS.values(), *EDGE_CASE_TEXTS, *noise, "a " * 4]
    )
    evaluated_df = evaluate_quality(
        make_dirty_documents(spark, texts), report=COUNT_COLUMNS
    )
    rows = evaluated_df.select("text", "kept", *COUNT_COLUMNS).collect()
    assert all(row[2:] == compute_quality_counts(row.text) for row in rows)
    assert count_rows(zip(row.text for row in rows if row.kept)) == count_rows(
        zip([*CLEAN_TEXTS, CLEAN_TEXTS[0], CLEAN_TEXTS[0]])
    )
    assert_extra_columns_preserved(evaluated_df)
    assert_no_python_udfs(evaluated_df)


def test_each_rule_rejects_expected_text_and_filtering_is_order_independent(spark):
    docs_df = documents(
        spark, assign_random_ids([*LOW_QUALITY_TEXTS.values(), *CLEAN_TEXTS])
    )
    expected = count_rows(
        [*LOW_QUALITY_TEXTS.items(), *((None, text) for text in CLEAN_TEXTS)]
    )
    assert count_rows(apply_cascade(docs_df, RULES), "rejected_by", "text") == expected
    filtered_df = filter_by_quality(docs_df, RULES[::-1])
    assert filtered_df.columns == docs_df.columns and count_rows(
        filtered_df, "text"
    ) == count_rows(zip(CLEAN_TEXTS))


def test_cascade_short_circuits_after_first_rejection(spark):
    fails_if_short = Rule(
        "fails", lambda cols: assert_true(F.length(cols["text"]) > 20).isNotNull()
    )
    evaluated_df = apply_cascade(
        documents(spark, {1: "short", 2: CLEAN_TEXTS[0]}), [TOO_SHORT, fails_if_short]
    )
    assert count_rows(evaluated_df, "doc_id", "rejected_by") == count_rows(
        [(1, "too_short"), (2, None)]
    )


def test_word_and_line_splits_are_computed_once(spark, tmp_path):
    docs_df = read_table(
        spark, write_corpus(tmp_path, assign_random_ids(CLEAN_TEXTS)), "documents"
    )
    assert (
        filter_by_quality(docs_df)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("split(")
        == 2
    )


def test_rules_are_ordered_by_rejections_per_cost(spark):
    noop_rule = Rule("idle", lambda cols: F.length(cols["text"]) < 0)
    cheap_rule = Rule("cheap", lambda cols: cols["text"].startswith("spam"))
    texts = [f"{'spam' if i % 2 else 'ham'} {' '.join(WORDS * 80)}" for i in range(40)]
    estimates = estimate_rules(
        documents(spark, assign_random_ids(texts)), [noop_rule, REPETITIVE, cheap_rule]
    )
    assert [(estimate.rule, estimate.rejection_rate) for estimate in estimates] == [
        (cheap_rule, 0.5),
        (REPETITIVE, 1),
        (noop_rule, 0),
    ]


def test_empty_input_returns_empty_result(spark):
    assert evaluate_quality(documents(spark, {})).isEmpty()
