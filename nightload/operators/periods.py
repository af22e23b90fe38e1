"""Operators for merging periods and detecting overlaps per key without a self-join.

Periods are half-open intervals, ``[start, end)``. A null end means the period is open-ended.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from nightload.operators.sequences import Sequences, lead_scan, preceding_max


def drop_empty_periods(periods_df: DataFrame, start: str, end: str) -> DataFrame:
    """Drop periods that have a null start or a zero or negative duration."""
    return periods_df.where(
        f"{start} IS NOT NULL AND ({end} IS NULL OR {end} > {start})"
    )


def merge_periods(
    periods_df: DataFrame, keys: Sequence[str], start: str, end: str, earliest: str
) -> DataFrame:
    """Merge overlapping or adjacent periods per key. Each must have a non-null start and must not end before it.

    Each merged period has the minimum of the ``earliest`` column and its input row count in ``merged_rows``.
    """
    min_earliest = F.min(earliest).alias(earliest)
    island_start = f"if(_reached_forever OR _reached >= {start}, NULL, {start})"
    islands_df = (
        _group_by_start(periods_df, keys, start, end, min_earliest)
        .add(_last_opening=preceding_max(island_start))
        .rows()
    )
    return islands_df.groupBy(
        *keys, expr(f"coalesce({island_start}, _last_opening) AS {start}")
    ).agg(
        expr(f"if(bool_or(_endless), NULL, max({end})) AS {end}"),
        min_earliest,
        expr("sum(_rows) AS merged_rows"),
    )


def count_overlaps(periods_df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Count each key's periods that overlap another as ``overlapping_rows``, omitting keys without overlaps."""
    starts_df = _group_by_start(
        drop_empty_periods(periods_df, start, end), [key], start, end
    ).rows()
    overlaps_earlier = f"_reached_forever OR _reached > {start}"
    overlaps_later = f"_next IS NOT NULL AND (_endless OR {end} > _next.{start})"
    overlapping_df = starts_df.where(
        f"_rows > 1 OR {overlaps_earlier} OR {overlaps_later}"
    )
    return overlapping_df.groupBy(key).agg(expr("sum(_rows) AS overlapping_rows"))


def _group_by_start(
    periods_df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    *aggregates: Column,
) -> Sequences:
    """Aggregate to one row per key and start, with the maximum end of its own periods and of all earlier ones."""
    starts_df = periods_df.groupBy(*keys, start).agg(
        expr(f"max({end}) AS {end}"),
        expr(f"bool_or({end} IS NULL) AS _endless"),
        expr("count(*) AS _rows"),
        *aggregates,
    )
    return Sequences.of(starts_df, keys, start).add(
        _reached=preceding_max(end),
        _reached_forever=preceding_max("_endless"),
        _next=lead_scan(start),
    )
