"""Row counts per key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from nightload.operators.skew import Keys, as_key_list


def count_per_key(
    df: DataFrame, keys: Keys, count_col: str, *aggregates: Column
) -> DataFrame:
    """Return one row per key, with its row count in ``count_col`` and any extra aggregates. Null keys are included."""
    return df.groupBy(*as_key_list(keys)).agg(
        expr(f"count(*) AS {count_col}"), *aggregates
    )


def count_via_bridge(
    children: DataFrame, bridge: DataFrame, *, via: str, owner: str
) -> DataFrame:
    """Count bridge rows (``bridge_count``) and their children (``child_count``, null if none) per ``owner``.

    ``via`` is the bridge table's unique key. Children are pre-aggregated, so the join has no hot keys.
    """
    bridge_with_counts = bridge.join(
        count_per_key(children, via, "_children"), via, "left"
    )
    return count_per_key(
        bridge_with_counts, owner, "bridge_count", expr("sum(_children) AS child_count")
    )


def find_duplicate_keys(
    df: DataFrame, keys: Keys, count_col: str, *aggregates: Column
) -> DataFrame:
    """Like ``count_per_key``, but return only keys with more than one row."""
    return count_per_key(df, keys, count_col, *aggregates).where(f"{count_col} > 1")


def find_unique_keys(df: DataFrame, keys: Keys, *aggregates: Column) -> DataFrame:
    """Return the keys that have exactly one row, along with any requested aggregates."""
    return (
        count_per_key(df, keys, "_rows", *aggregates).where("_rows = 1").drop("_rows")
    )
