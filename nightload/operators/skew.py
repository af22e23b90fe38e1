"""Skew detection: finding hot keys that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, ceil, col, desc, expr

from nightload.operators.sets import union_all
from nightload.session import get_shuffle_partitions

# Session config for the minimum row count of a hot key. Smaller keys are never split.
HOT_KEY_ROWS_CONF = "spark.nightload.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 20_000

# Below this many matches per key, input size is still a good estimate of join cost for adaptive query execution.
_FAN_OUT_THRESHOLD = 32

# Splits are hash-partitioned across tasks, which balances load only if each is much smaller than a task's share.
_SPLITS_PER_TASK = 4

Keys = str | Sequence[str]


def as_key_list(keys: Keys) -> list[str]:
    """Normalize one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def find_hot_keys(keys: Keys, *dfs: DataFrame) -> DataFrame | None:
    """Return the keys with more rows than the average shuffle partition, or None if there are none.

    With multiple tables, a key's size is the product of its row counts in those that contain it. The result has
    the per-table row counts in ``_rows`` and the number of splits in ``_pieces``. Only the key columns are read.

    With P shuffle partitions, fewer than P keys can exceed 1/P of the total. The result is therefore
    always small and carries a broadcast hint.
    """
    keys = as_key_list(keys)
    spark = dfs[0].sparkSession
    num_partitions = get_shuffle_partitions(spark)
    min_rows = _get_hot_key_threshold(spark)
    observation = Observation()
    top_keys_df = (
        _sizes(keys, dfs)
        .observe(observation, expr("sum(_size) AS size"))
        .where(f"_size >= {min_rows}")
        .orderBy(desc("_size"))
        .limit(num_partitions)
    )
    candidates = top_keys_df.toArrow()
    if not candidates:
        return None
    avg_partition_size = observation.get["size"] / num_partitions
    hot_keys = candidates.filter(candidates["_size"].to_numpy() > avg_partition_size)
    if not hot_keys:
        return None
    split_size = max(avg_partition_size, min_rows) / _SPLITS_PER_TASK
    num_splits = ceil(col("_size") / split_size).alias("_pieces")
    return broadcast(
        spark.createDataFrame(hot_keys, top_keys_df.schema).select(
            *keys, "_rows", num_splits
        )
    )


def has_fan_out(keys: Keys, *dfs: DataFrame) -> bool:
    """Return whether any non-null key has enough row combinations to cause significant join fan-out."""
    threshold = min(_FAN_OUT_THRESHOLD, _get_hot_key_threshold(dfs[0].sparkSession))
    return (
        not _sizes(as_key_list(keys), dfs)
        .dropna()
        .where(f"_size >= {threshold}")
        .isEmpty()
    )


def _sizes(keys: list[str], dfs: Sequence[DataFrame]) -> DataFrame:
    tagged_df = union_all(
        df.selectExpr(*keys, f"{index} AS _table") for index, df in enumerate(dfs)
    )
    counts = [f"count_if(_table = {index})" for index in range(len(dfs))]
    size_expr = " * ".join(f"greatest({count}, 1D)" for count in counts)
    return tagged_df.groupBy(*keys).agg(
        expr(f"array({', '.join(counts)}) AS _rows"), expr(f"{size_expr} AS _size")
    )


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))
