"""Tests for the count, ranking, pivot and set operators."""

from nightload.operators.counts import (
    count_via_bridge,
    find_duplicate_keys,
    find_unique_keys,
)
from nightload.operators.pivot import pivot_aggregates, fill_defaults
from nightload.operators.ranking import first_per_key, top_ties_per_key
from nightload.operators.sets import (
    multiset_difference,
    set_difference,
    union_all,
    union_distinct,
)
from tests.support import count_rows, frame

SCORES = [
    (1, 5, "a"),
    (1, 5, "b"),
    (1, 3, "c"),
    (1, None, "d"),
    (2, None, "e"),
    (2, None, "f"),
    (None, 1, "g"),
]


def _create_scores_df(spark):
    return frame(spark, "key bigint, score int, name string", SCORES)


def test_first_per_key_keeps_exactly_one_row(spark):
    assert count_rows(
        first_per_key(_create_scores_df(spark), "key", "score DESC, name DESC"), "name"
    ) == count_rows("bfg")


def test_first_per_key_applies_window_group_limit_before_shuffle(spark, capsys):
    first_per_key(
        spark.range(9).selectExpr("id div 3 AS key", "id"), "key", "id"
    ).explain()
    pre_shuffle_plan = capsys.readouterr().out.partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_top_ties_per_key_ranks_nulls_last_in_both_directions(spark, both_paths):
    assert count_rows(
        top_ties_per_key(_create_scores_df(spark), "key", "score", greatest=True),
        "name",
    ) == count_rows("abefg")
    assert count_rows(
        top_ties_per_key(_create_scores_df(spark), "key", "score", greatest=False),
        "name",
    ) == count_rows("cefg")


def test_every_key_is_either_duplicate_or_unique(spark):
    assert count_rows(
        find_duplicate_keys(_create_scores_df(spark), "key", "rows")
    ) == count_rows([(1, 4), (2, 2)])
    assert count_rows(find_unique_keys(_create_scores_df(spark), "key")) == count_rows(
        [(None,)]
    )


def test_count_via_bridge_returns_null_when_no_children(spark):
    accounts_df = frame(
        spark, "account bigint, owner bigint", [(10, 1), (11, 1), (20, 2)]
    )
    cards_df = frame(spark, "account bigint", [(10,), (10,), (11,), (99,), (None,)])
    assert count_rows(
        count_via_bridge(cards_df, accounts_df, via="account", owner="owner")
    ) == count_rows([(1, 2, 3), (2, 1, None)])


def test_pivot_aggregates_creates_one_column_per_value(spark):
    pivoted_df = (
        _create_scores_df(spark)
        .groupBy("key")
        .agg(*pivot_aggregates("max(name)", "score", {"five": 5, "one": 1}))
    )
    assert count_rows(pivoted_df) == count_rows(
        [(1, "b", None), (2, None, None), (None, None, "g")]
    )


def test_fill_defaults_replaces_only_nulls_and_allows_missing_defaults(spark):
    df = frame(spark, "a int, b int", [(0, None), (None, None)])
    assert count_rows(fill_defaults(df, frame(spark, "a int", [(7,)]))) == count_rows(
        [(0, None), (7, None)]
    )
    assert count_rows(fill_defaults(df, frame(spark, "a int"))) == count_rows(df)


def test_set_operations_match_columns_by_name_and_are_null_safe(spark):
    left_df = frame(spark, "a int, b int", [(1, None)] * 3 + [(2, 2)] * 2 + [(3, 4)])
    right_df = frame(spark, "b int, a int", [(None, 1), (4, 3), (1, None)])
    assert count_rows(union_all([left_df, right_df])).total() == 9
    assert count_rows(union_distinct([left_df, right_df])) == count_rows(
        [(1, None), (2, 2), (3, 4), (None, 1)]
    )
    assert count_rows(set_difference(left_df, right_df)) == count_rows([(2, 2)])
    assert count_rows(multiset_difference(left_df, right_df)) == count_rows(
        [(1, None, True)] * 2 + [(2, 2, True)] * 2 + [(None, 1, False)]
    )


def test_multiset_difference_returns_all_copies_of_heavily_duplicated_row(spark):
    left_df = spark.range(25_003).selectExpr("1 AS a")
    right_df = spark.range(2).selectExpr("1 AS a")
    assert count_rows(multiset_difference(left_df, right_df)) == {(1, True): 25_001}
