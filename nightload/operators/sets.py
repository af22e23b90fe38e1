"""Set operations on DataFrames. Columns are matched by name and comparisons are null-safe.

Differences pre-aggregate identical rows before the shuffle, so heavily duplicated rows do not cause skew.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nightload.session import get_shuffle_partitions

_COPIES_PER_CHUNK = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_distinct(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames and remove duplicate rows."""
    return union_all(dfs).distinct()


def count_row_occurrences(
    left_df: DataFrame, right_df: DataFrame, within: str | None = None
) -> DataFrame:
    """Count each distinct row on both sides as ``left_rows`` and ``right_rows``, using the columns of ``left_df``.

    ``within`` names a column with no skew. If given, rows are repartitioned by that column alone before aggregation.
    """
    columns = left_df.columns
    combined_df = left_df.selectExpr("*", "true AS _left").union(
        right_df.selectExpr(*columns, "false")
    )
    combined_df = combined_df.repartition(within) if within else combined_df
    return combined_df.groupBy(*columns).agg(
        expr("count_if(_left) AS left_rows"), expr("count_if(NOT _left) AS right_rows")
    )


def set_difference(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``left_df`` that are not in ``right_df``, like SQL's EXCEPT."""
    return (
        count_row_occurrences(left_df, right_df)
        .where("right_rows = 0")
        .drop("left_rows", "right_rows")
    )


def multiset_difference(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the symmetric multiset difference. Rows flagged ``in_left`` are the result of SQL's EXCEPT ALL."""
    mismatched_df = count_row_occurrences(left_df, right_df).where(
        "left_rows <> right_rows"
    )
    diff_counts_df = mismatched_df.selectExpr(
        *left_df.columns,
        "left_rows > right_rows AS in_left",
        "abs(left_rows - right_rows) AS _copies",
    )
    return _replicate_rows(diff_counts_df, "_copies")


def _replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, distributing large counts across tasks. Counts must be positive."""
    chunks_df = df.selectExpr(
        "*", f"explode(sequence(0L, {count_col} - 1, {_COPIES_PER_CHUNK}L)) AS _offset"
    )
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks_df.columns
    )
    replicated_df = repartitioned_df.selectExpr(
        "*",
        f"explode(sequence(1L, least({count_col} - _offset, {_COPIES_PER_CHUNK}))) AS _copy",
    )
    return replicated_df.drop(count_col, "_offset", "_copy")
