"""Range joins on a key and a timestamp that avoid a per-key Cartesian product.

Periods are half-open intervals, ``[start, end)``. A null end means the period is open-ended.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    explode,
    explode_outer,
    expr,
    floor,
    sequence,
)

from nightload.functions.dates import moment, seconds_between
from nightload.operators.counts import count_per_key
from nightload.operators.joins import lookup, lookup_all
from nightload.operators.periods import drop_empty_periods
from nightload.operators.sequences import Sequences, preceding_sum
from nightload.sources.scratch import materialize

# Keys with at most this many periods are matched by collecting the periods into an array.
MAX_ARRAY_PERIODS = 128


def join_periods(
    events_df: DataFrame,
    periods_df: DataFrame,
    key: str,
    *,
    at: str,
    start: str,
    end: str,
    take: Sequence[str],
    every: bool = False,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Left join each event to the period with the same key that contains ``at``, adding the ``take`` columns.

    If several periods match, the greatest by the ``take`` columns, in order, is used; nulls sort lowest. With
    ``every``, one row is returned per match instead. Periods are counted per key first, unless ``counts``
    provides a cheaper count or upper bound in its ``periods`` column.

    Keys with more than ``MAX_ARRAY_PERIODS`` periods, which may also have many events, are matched
    in O(n log n) using a segment tree over numbered time slots.
    """
    valid_df = drop_empty_periods(periods_df, start, end).where(f"{key} IS NOT NULL")
    valid_df = valid_df.selectExpr(
        key,
        f"{start} AS since",
        f"{end} AS until",
        f"struct({', '.join(take)}) AS value",
    )
    hot_keys_df = (counts or count_per_key(valid_df, key, "periods")).where(
        f"periods > {MAX_ARRAY_PERIODS}"
    )
    (max_periods,) = hot_keys_df.agg(F.max("periods")).first()
    if max_periods is None:
        return _match_periods_by_array(events_df, valid_df, key, at, every).selectExpr(
            *events_df.columns, "_found.*"
        )

    hot_keys_df = materialize(hot_keys_df.select(key))
    non_hot_df = lookup(valid_df, hot_keys_df, key, "anti")
    hot_df = lookup(valid_df, hot_keys_df, key, "semi")
    slots_df = _assign_slots(
        lookup(events_df.selectExpr(key, f"{at} AS moment"), hot_keys_df, key, "semi"),
        hot_df,
        key,
    )
    slot_values_df = _aggregate_slot_values(
        slots_df, hot_df, key, slot_count=2 * max_periods, every=every
    )
    matches_df = lookup(
        slots_df.where("has_event"), slot_values_df, [key, "slot"], "inner"
    )
    matches_df = matches_df.selectExpr(key, f"moment AS {at}", "value AS _answer")
    joined_df = (lookup_all if every else lookup)(
        _match_periods_by_array(events_df, non_hot_df, key, at, every),
        matches_df,
        on=[key, at],
    )
    return joined_df.withColumn("_found", coalesce("_found", "_answer")).selectExpr(
        *events_df.columns, "_found.*"
    )


def _match_periods_by_array(
    events_df: DataFrame, periods_df: DataFrame, key: str, at: str, every: bool
) -> DataFrame:
    """Add the matching period's value as ``_found``. Each key must have at most ``MAX_ARRAY_PERIODS`` periods."""
    arrays_df = periods_df.groupBy(key).agg(
        expr("collect_list(struct(value, since, until)) AS _periods")
    )
    matches = expr(
        f"filter(_periods, p -> p.since <= {at} AND (p.until IS NULL OR {at} < p.until)).value"
    )
    return lookup(events_df, arrays_df, key).withColumn(
        "_found", (explode_outer if every else array_max)(matches)
    )


def _assign_slots(
    event_times_df: DataFrame, periods_df: DataFrame, key: str
) -> DataFrame:
    """Split each key's timeline at its period boundaries and assign a ``slot`` to each boundary and event time.

    Slots are numbered from 1; timestamps before the first boundary get slot 0.
    """
    boundaries_df = periods_df.selectExpr(
        key, "explode(array(since, until)) AS moment", "true AS is_border"
    )
    timeline_df = materialize(
        boundaries_df.unionByName(event_times_df.selectExpr("*", "false AS is_border"))
        .where("moment IS NOT NULL")
        .groupBy(key, "moment")
        .agg(
            expr("bool_or(is_border) AS is_border"),
            expr("bool_or(NOT is_border) AS has_event"),
        )
    )
    numbered_df = (
        Sequences.of(timeline_df, key, "moment")
        .add(passed=preceding_sum("int(is_border)"))
        .rows()
    )
    return materialize(
        numbered_df.selectExpr(*timeline_df.columns, "passed + int(is_border) AS slot")
    )


def _aggregate_slot_values(
    slots_df: DataFrame, periods_df: DataFrame, key: str, slot_count: int, every: bool
) -> DataFrame:
    """Return the maximum value, or all values with ``every``, of the periods covering each slot that has an event.

    Uses a segment tree: each period's slot range decomposes into at most two aligned blocks of each size
    1, 2, 4, ... Its value is stored in those blocks, and each slot looks up the block containing it at each level.
    """

    def reduce_values(values_df: DataFrame, *group_cols: str) -> DataFrame:
        return (
            values_df
            if every
            else values_df.groupBy(key, *group_cols).agg(expr("max(value) AS value"))
        )

    boundaries_df = slots_df.where("is_border")
    ranges_df = lookup(
        periods_df,
        boundaries_df.selectExpr(key, "moment AS since", "slot AS first_slot"),
        [key, "since"],
    )
    ranges_df = lookup(
        ranges_df,
        boundaries_df.selectExpr(key, "moment AS until", "slot AS end_slot"),
        [key, "until"],
    )
    level_expr = f"explode(sequence(0, {slot_count.bit_length() - 1})) AS level"
    blocks_df = (
        ranges_df.fillna({"end_slot": slot_count + 1})
        .selectExpr("*", level_expr)
        .selectExpr(
            "*",
            "shiftright(first_slot - 1, level) + 1 AS low",
            "shiftright(end_slot, level) AS high",
        )
        .where("low < high")
        .selectExpr(
            "*",
            "explode(array(if(low & 1 = 1, low, NULL), if(high & 1 = 1, high - 1, NULL))) AS block",
        )
        .where("block IS NOT NULL")
        .select(key, "level", "block", "value")
    )
    event_slots_df = slots_df.where("has_event").select(key, "slot").distinct()
    probes_df = event_slots_df.selectExpr("*", level_expr).selectExpr(
        "*", "shiftright(slot, level) AS block"
    )
    join_fn = lookup_all if every else lookup
    return reduce_values(
        join_fn(
            probes_df,
            reduce_values(blocks_df, "level", "block"),
            on=[key, "level", "block"],
            how="inner",
        ),
        "slot",
    )


def join_within_tolerance(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    tolerance: timedelta,
) -> DataFrame:
    """Inner join rows that share a key and whose timestamps are at most ``tolerance`` apart.

    Timestamps are bucketed at twice the tolerance, so each right row is compared with left rows in only two buckets.
    """
    seconds_per_bucket = max(ceil(2 * tolerance.total_seconds()), 1)

    def to_bucket(timestamp: Column) -> Column:
        return floor(
            seconds_between(moment(datetime.min), timestamp).cast("bigint")
            / seconds_per_bucket
        )

    lower_bound = col(right_time) - tolerance
    upper_bound = col(right_time) + tolerance
    joined_df = lookup_all(
        left_df.withColumn("_bucket", to_bucket(col(left_time))),
        right_df.withColumn(
            "_bucket", explode(sequence(to_bucket(lower_bound), to_bucket(upper_bound)))
        ),
        on=[key, "_bucket"],
        how="inner",
    )
    return joined_df.where(col(left_time).between(lower_bound, upper_bound)).drop(
        "_bucket"
    )
