"""Approximate aggregations using mergeable, bounded-size sketches built in a single pass."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from nightload.session import get_shuffle_partitions

# A frequent-items sketch that tracks m values has a count error below 3.5 / m of the total row count.
_SKETCH_SIZE_FACTOR = 20


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find each column's non-null values that occur in at least a ``min_support`` fraction of the rows.

    Returns ``column_name``, ``value`` and ``row_estimate``. The estimation error is below a fifth of the
    threshold, and no value with a frequency below half of it is returned. All columns must have the
    same type. Sketches are merged in two stages so that no single task receives them all.
    """
    max_items_tracked = ceil(_SKETCH_SIZE_FACTOR / min_support)
    bucket = spark_partition_id() % get_shuffle_partitions(df.sparkSession)
    sketches = (
        expr(f"approx_top_k_accumulate({name}, {max_items_tracked}) AS {name}")
        for name in columns
    )
    partial_df = (
        df.withColumn("_lane", bucket)
        .groupBy("_lane")
        .agg(expr("count(*) AS _rows"), *sketches)
    )
    merged_df = (
        partial_df.unpivot("_rows", list(columns), "column_name", "summary")
        .groupBy("column_name")
        .agg(
            expr("sum(_rows) AS rows"),
            expr(f"approx_top_k_combine(summary, {max_items_tracked}) AS summary"),
        )
    )
    return (
        merged_df.selectExpr(
            "column_name",
            "rows",
            f"inline(approx_top_k_estimate(summary, {ceil(2 / min_support)}))",
        )
        .where(f"item IS NOT NULL AND count >= 0.75 * {min_support} * rows")
        .selectExpr("column_name", "item AS value", "count AS row_estimate")
    )
