"""Operators for selecting the top-ranked rows per key. Null keys form their own group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from nightload.operators.joins import lookup
from nightload.operators.skew import Keys, find_hot_keys, as_key_list


def first_per_key(df: DataFrame, keys: Keys, order_by: str) -> DataFrame:
    """Return exactly one row per key: the first according to ``order_by``, a SQL ``ORDER BY`` list.

    Spark also applies the limit before the shuffle (``WindowGroupLimit ... Partial`` in the plan), so
    even a hot key shuffles only one row per input partition.
    """
    return _filter_top_ranked(df, "row_number", keys, order_by)


def top_ties_per_key(
    df: DataFrame, keys: Keys, column: str, *, greatest: bool
) -> DataFrame:
    """Return all rows with their key's maximum or minimum ``column`` value. Nulls qualify only if all values are null.

    Any number of rows may tie, and a window would sort them all in one task. If there is a hot key, the
    maximum or minimum is therefore aggregated and joined back instead.
    """
    keys = as_key_list(keys)
    if find_hot_keys(keys, df) is None:
        return _filter_top_ranked(
            df, "rank", keys, f"{column} {'DESC' if greatest else 'ASC'} NULLS LAST"
        )
    top_value = F.max(column) if greatest else F.min(column)
    return lookup(
        df,
        df.groupBy(*keys).agg(top_value.alias(column)),
        [*keys, column],
        "semi",
        null_safe=True,
    )


def _filter_top_ranked(
    df: DataFrame, rank_function: str, keys: Keys, order_by: str
) -> DataFrame:
    rank = expr(
        f"{rank_function}() OVER (PARTITION BY {', '.join(as_key_list(keys))} ORDER BY {order_by})"
    )
    return df.withColumn("_place", rank).where("_place = 1").drop("_place")
