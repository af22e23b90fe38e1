"""Tests for sequence scans, period operators and temporal joins against brute-force reference implementations."""

from datetime import timedelta
from itertools import groupby
from random import Random

import pytest

from nightload.operators.intervals import (
    MAX_ARRAY_PERIODS,
    join_periods,
    join_within_tolerance,
)
from nightload.operators.periods import count_overlaps, merge_periods
from nightload.operators.sequences import (
    Sequences,
    lead_scan,
    preceding_max,
    lag_scan,
    preceding_sum,
    group_sum,
)
from tests.support import count_rows, day, frame

PERIOD_SCHEMA = "key bigint, since timestamp_ntz, until timestamp_ntz, mark int"
FAR_FUTURE = day(10_000)


def test_scans_process_entire_group_in_order(spark, both_paths):
    rng = Random(3)
    keys = [1, 1, 1, None, None, *range(6)]
    rows = [
        (rng.choice(keys), position, rng.choice([None, 1, 5, 9]))
        for position in range(200)
    ]
    sequences = Sequences.of(
        frame(spark, "key bigint, turn int, value int", rows), "key", "turn"
    ).add(
        last=lag_scan("value"),
        next=lead_scan("turn"),
        highest=preceding_max("value"),
        so_far=preceding_sum("value"),
        total=group_sum("turn"),
    )

    def compute_expected_row(key, position):
        preceding = [
            value
            for row_key, row_position, value in rows
            if row_key == key and row_position < position
        ]
        following = [
            (row_position,)
            for row_key, row_position, _ in rows
            if row_key == key and row_position > position
        ]
        non_null = [value for value in preceding if value is not None]
        total = sum(row_position for row_key, row_position, _ in rows if row_key == key)
        return (
            position,
            tuple(preceding[-1:]) or None,
            min(following, default=None),
            max(non_null, default=None),
            sum(non_null),
            total,
        )

    assert count_rows(sequences.rows().drop("key", "value")) == count_rows(
        compute_expected_row(key, position) for key, position, _ in rows
    )


def test_hot_group_is_split_into_ranges_and_later_scans_skip_empty_ranges(
    spark, splitting
):
    sequences = Sequences.of(spark.range(640).selectExpr("1 AS key", "id"), "key", "id")
    assert max(count_rows(sequences.frame, "_range").values()) < 64
    endpoints_df = sequences.where("id IN (0, 639)").add(next=lead_scan("id")).rows()
    assert count_rows(endpoints_df, "id", "next.id") == count_rows(
        [(0, 639), (639, None)]
    )


def _generate_periods(
    rng: Random, count: int, lengths: list[int | None]
) -> list[tuple]:
    periods = []
    for _ in range(count):
        start = rng.randrange(300)
        length = rng.choice(lengths)
        key = rng.choice([1] * 6 + [None, 2, 3, 4])
        periods.append(
            (
                key,
                day(start),
                None if length is None else day(start + length),
                rng.randrange(1000),
            )
        )
    return periods


@pytest.mark.parametrize(
    "count", [40, 3 * MAX_ARRAY_PERIODS], ids=["few periods", "many periods"]
)
@pytest.mark.parametrize("every", [False, True], ids=["greatest", "every"])
def test_join_periods_matches_events_to_covering_periods(
    spark, splitting, count, every
):
    rng = Random(count)
    periods = _generate_periods(rng, count, [-1, 0, 1, 1, 2, 3, 5, 8, 17])
    periods += [(1, day(290), None, 500), (1, None, day(9), 999), *periods[:9]]
    events = [
        (key, day(half_days / 2))
        for key in (1, 2, 9, None)
        for half_days in range(-2, 640, 3)
    ] + [(1, None)] * 2
    joined_df = join_periods(
        frame(spark, "key bigint, at timestamp_ntz", events),
        frame(spark, PERIOD_SCHEMA, periods),
        "key",
        at="at",
        start="since",
        end="until",
        take=["mark"],
        every=every,
    )

    def get_expected_marks(key, event_time):
        key_periods = [
            period
            for period in periods
            if key and event_time and period[0] == key and period[1]
        ]
        covering_marks = sorted(
            mark
            for _, start, end, mark in key_periods
            if start <= event_time < (end or FAR_FUTURE)
        ) or [None]
        return covering_marks if every else covering_marks[-1:]

    assert count_rows(joined_df) == count_rows(
        (key, event_time, mark)
        for key, event_time in events
        for mark in get_expected_marks(key, event_time)
    )


def test_merge_periods_combines_overlapping_and_adjacent_periods(spark, both_paths):
    periods = _generate_periods(Random(4), 150, [0, 1, 2, 4, 9]) + [
        (1, day(250), None, 3)
    ]
    periods += periods[:5]
    expected = []
    for key, key_periods in groupby(
        sorted(periods, key=lambda period: (period[0] or 0, period[1])),
        lambda period: period[0],
    ):
        merged = []
        for _, start, end, mark in key_periods:
            if not merged or start > merged[-1]["until"]:
                merged.append({"since": start, "until": start, "marks": []})
            merged[-1]["until"] = max(merged[-1]["until"], end or FAR_FUTURE)
            merged[-1]["marks"].append(mark)
        for start, end, marks in (merged_period.values() for merged_period in merged):
            expected.append(
                (key, start, None if end == FAR_FUTURE else end, min(marks), len(marks))
            )
    assert count_rows(
        merge_periods(
            frame(spark, PERIOD_SCHEMA, periods), ["key"], "since", "until", "mark"
        )
    ) == count_rows(expected)


def test_count_overlaps_includes_duplicates_and_excludes_adjacent_periods(
    spark, both_paths
):
    periods = [
        period
        for period in _generate_periods(Random(5), 150, [-2, 0, 1, 2, 4])
        if period[0]
    ] + [(2, day(280), None, 0)]
    periods += periods[:5]
    non_empty_periods = [
        (key, start, end or FAR_FUTURE)
        for key, start, end, _ in periods
        if start < (end or FAR_FUTURE)
    ]
    expected_counts = count_rows(
        (key,)
        for key, start, end in non_empty_periods
        if sum(
            key == other_key and start < other_end and other_start < end
            for other_key, other_start, other_end in non_empty_periods
        )
        > 1
    )
    counts_df = count_overlaps(
        frame(spark, PERIOD_SCHEMA, periods), "key", "since", "until"
    )
    assert count_rows(counts_df) == count_rows(
        (key, count) for (key,), count in expected_counts.items()
    )


def test_join_within_tolerance_has_inclusive_bounds_before_and_after_epoch(spark):
    offsets = [*range(-19730, -19715), 67.999, 68, 69, 70, 70.001]
    rows = [(key, day(offset)) for key in (1, None) for offset in offsets] + [(1, None)]
    left_df = frame(spark, "key int, a timestamp_ntz", rows)
    right_df = frame(spark, "key int, b timestamp_ntz", rows)
    assert count_rows(
        join_within_tolerance(left_df, right_df, "key", "a", "b", timedelta(days=2))
    ) == count_rows(
        (1, day(a), day(b)) for a in offsets for b in offsets if abs(a - b) <= 2
    )
