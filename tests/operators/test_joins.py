from itertools import product
from math import prod
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nightload.operators.counts import count_per_key
from nightload.operators.joins import (
    _compute_salt_grids,
    full_outer_merge,
    lookup,
    lookup_all,
    with_exists_flags,
)
from nightload.operators.skew import find_hot_keys
from tests.support import count_rows, frame, get_max_task_share, settings

FACT_ROWS = [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
DIMENSION_ROWS = [(1, "one"), (3, "three"), (None, "none")]


@pytest.mark.parametrize(
    ("how", "null_safe", "expected"),
    [
        (
            "left",
            False,
            [(1, "a", "one"), (1, "b", "one"), (2, "c", None), (None, "d", None)],
        ),
        ("inner", False, [(1, "a", "one"), (1, "b", "one")]),
        ("inner", True, [(1, "a", "one"), (1, "b", "one"), (None, "d", "none")]),
        ("semi", False, [(1, "a"), (1, "b")]),
        ("anti", False, [(2, "c"), (None, "d")]),
        ("anti", True, [(2, "c")]),
    ],
)
@pytest.mark.parametrize("even", [False, True])
def test_lookup(spark, how, null_safe, expected, even):
    fact_df = frame(spark, "key bigint, fact string", FACT_ROWS)
    dim_df = frame(spark, "key bigint, name string", DIMENSION_ROWS)
    assert count_rows(
        lookup(fact_df, dim_df, "key", how, null_safe=null_safe, even=even)
    ) == count_rows(expected)


def test_aqe_skew_join_applies_to_lookup_between_aggregations_on_join_key(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }
    fact_df = spark.range(100_000, numPartitions=8).selectExpr(
        "if(id < 80000, 0, id) AS key", "hash(id) AS amount"
    )
    counts_df = count_per_key(spark.range(100_000).toDF("key"), "key", "rows")
    with settings(spark, skew_join_conf):
        totals_df = (
            lookup(fact_df, counts_df, "key")
            .groupBy("key")
            .agg(F.sum(col("amount") * col("rows")))
        )
        totals_df.collect()
        assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


def _generate_skewed_rows(rng: Random, num_rows: int) -> list[tuple]:
    return [
        (rng.choice([7] * 5 + [None, *range(10)]), rng.choice([None, 1, 2, 3]))
        for _ in range(num_rows)
    ]


def _values(rows: list[tuple], key: int | None) -> list:
    return [value for row_key, value in rows if row_key == key and key is not None] or [
        None
    ]


@pytest.mark.parametrize("even", [False, True])
def test_lookup_all_returns_all_combinations_and_keeps_unmatched_facts(
    spark, both_paths, even
):
    rng = Random(1)
    fact_rows = [*_generate_skewed_rows(rng, 12), (99, 1)]
    skewed_rows = _generate_skewed_rows(rng, 40)
    rows_without_hot_key = [
        row for row in _generate_skewed_rows(rng, 10) if row[0] != 7
    ]
    joined_df = lookup_all(
        frame(spark, "key bigint, fact int", fact_rows),
        frame(spark, "key bigint, many int", skewed_rows),
        frame(spark, "key bigint, few int", rows_without_hot_key),
        on="key",
        even=even,
    )
    assert count_rows(joined_df) == count_rows(
        (key, fact, *pair)
        for key, fact in fact_rows
        for pair in product(
            _values(skewed_rows, key), _values(rows_without_hot_key, key)
        )
    )


def test_inner_lookup_all_requires_match_only_in_first_lookup_table(spark, both_paths):
    rng = Random(3)
    fact_rows = [*_generate_skewed_rows(rng, 20), (99, 1)]
    required_rows = _generate_skewed_rows(rng, 12)
    optional_rows = _generate_skewed_rows(rng, 9)
    dfs = (
        frame(spark, f"key bigint, {name} int", rows)
        for name, rows in zip("abc", (fact_rows, required_rows, optional_rows))
    )
    assert count_rows(lookup_all(*dfs, on="key", how="inner")) == count_rows(
        (key, fact, required_value, optional_value)
        for (key, fact), (lookup_key, required_value) in product(
            fact_rows, required_rows
        )
        if key == lookup_key and key is not None
        for optional_value in _values(optional_rows, key)
    )


@pytest.mark.parametrize("sizes", [(1, 30_000), (30_000, 40), (500, 500), (60, 60, 60)])
def test_hot_key_fan_out_is_spread_across_tasks_with_default_settings(spark, sizes):
    dfs = [
        spark.range(size + 100).selectExpr(
            f"greatest(id - {size - 1}, 0) AS key", f"id AS value_{index}"
        )
        for index, size in enumerate(sizes)
    ]
    assert get_max_task_share(lookup_all(*dfs, on="key"), prod(sizes) + 100) < 0.3


def test_many_low_fan_out_keys_are_not_coalesced_into_one_task(spark):
    fact_df, detail_df = (
        spark.range(10_000).selectExpr("id % 200 AS key", f"id AS {name}")
        for name in ("fact", "detail")
    )
    assert (
        get_max_task_share(lookup_all(fact_df, detail_df, on="key"), 200 * 50 * 50)
        < 0.3
    )


def test_hot_key_gets_one_salt_bucket_in_table_where_it_has_one_row(spark, splitting):
    skewed_df = spark.range(900).selectExpr("id div 900 AS key")
    sparse_df = spark.range(3).toDF("key")
    ((key, (skewed_buckets, sparse_buckets)),) = _compute_salt_grids(
        find_hot_keys("key", skewed_df, sparse_df)
    ).collect()
    assert (key, sparse_buckets) == (0, 1) and skewed_buckets > 8


def test_full_outer_merge_keeps_keys_from_both_sides_and_drops_null_keys(
    spark, both_paths
):
    rng = Random(2)
    left_rows = [*_generate_skewed_rows(rng, 30), (50, 1)]
    right_rows = [*_generate_skewed_rows(rng, 20), (60, 2)]
    merged_df = full_outer_merge(
        frame(spark, "key bigint, a int", left_rows),
        frame(spark, "key bigint, b int", right_rows),
        on="key",
    )
    keys = {key for key, _ in left_rows + right_rows} - {None}
    assert count_rows(merged_df) == count_rows(
        (key, *pair)
        for key in keys
        for pair in product(_values(left_rows, key), _values(right_rows, key))
    )


def test_full_outer_merge_keeps_all_rows_when_key_is_hot_only_in_sized_by_table(
    spark, splitting
):
    raw_df = spark.range(40).selectExpr("id div 40 AS key", "id AS a")
    merged_df = full_outer_merge(
        raw_df.where("a < 0"),
        raw_df.toDF("key", "b"),
        on="key",
        sized_by=[raw_df, raw_df],
    )
    assert count_rows(merged_df) == count_rows((0, None, value) for value in range(40))


def test_exists_flags_do_not_duplicate_rows(spark):
    flagged_df = with_exists_flags(
        frame(spark, "key bigint, fact string", FACT_ROWS),
        "key",
        is_member=frame(spark, "key bigint", [(1,), (1,), (None,)]),
        is_giver=frame(spark, "key bigint", [(2,)]),
    )
    assert count_rows(flagged_df) == count_rows(
        [(1, "a", 1, 0), (1, "b", 1, 0), (2, "c", 0, 1), (None, "d", 0, 0)]
    )


def test_only_keys_above_skew_threshold_are_hot(spark, splitting):
    uniform_df = spark.range(400).selectExpr("id div 10 AS key")
    assert find_hot_keys("key", uniform_df) is None
    assert find_hot_keys("key", uniform_df.where("false")) is None
    assert count_rows(
        find_hot_keys("key", uniform_df.selectExpr("if(key < 14, NULL, key) AS key")),
        "key",
    ) == count_rows([(None,)])


def test_join_fan_out_alone_can_make_key_hot(spark, splitting):
    df = spark.range(400).selectExpr("if(id < 20, 0, id) AS key")
    assert find_hot_keys("key", df) is None
    assert count_rows(find_hot_keys("key", df, df), "key") == count_rows([(0,)])
