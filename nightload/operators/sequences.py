"""Skew-tolerant ordered window functions for groups of any size.

A regular window sorts an entire group in one task. Here, hot groups are range-partitioned on the
order column. The window runs within each range, and values carried across ranges come from a
second window over one summary row per range. Without hot groups, the plan is a regular window.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lag,
    lead,
    least,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from nightload.operators.joins import lookup
from nightload.operators.ranking import first_per_key
from nightload.operators.skew import Keys, find_hot_keys, as_key_list
from nightload.sources.scratch import materialize


class Scan(NamedTuple):
    """A window function that can be computed per range and then merged.

    ``window`` applies the function to a value. ``summary`` computes a range's partial aggregate, given the
    order column. ``merge`` combines the within-range result with the value carried from other ranges.
    """

    value: Column
    window: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, str], Column]
    merge: Callable[[Column, Column], Column]


def lag_scan(*columns: str) -> Scan:
    """Build a scan for a struct of the previous row's ``columns``; null for the first row."""
    return Scan(
        struct(*columns), lambda value, spec: lag(value).over(spec), max_by, coalesce
    )


def lead_scan(*columns: str) -> Scan:
    """Build a scan for a struct of the next row's ``columns``; null for the last row."""
    return Scan(
        struct(*columns), lambda value, spec: lead(value).over(spec), min_by, coalesce
    )


def preceding_max(expression: str) -> Scan:
    """Build a scan for the maximum of a SQL expression over all preceding rows; null if there are none."""
    return Scan(
        expr(expression),
        window=lambda value, spec: F.max(value).over(_preceding_frame(spec)),
        summary=lambda value, order_col: F.max(value),
        merge=greatest,
    )


def preceding_min(expression: str) -> Scan:
    """Build a scan for the minimum of a SQL expression over all preceding rows; null if there are none."""
    return Scan(
        expr(expression),
        window=lambda value, spec: F.min(value).over(_preceding_frame(spec)),
        summary=lambda value, order_col: F.min(value),
        merge=least,
    )


def preceding_sum(expression: str) -> Scan:
    """Build a scan for the sum of a SQL expression over all preceding rows; 0 if there are none."""
    return Scan(
        expr(expression),
        window=lambda value, spec: zeroifnull(
            F.sum(value).over(_preceding_frame(spec))
        ),
        summary=lambda value, order_col: F.sum(value),
        merge=lambda range_sum, carry: range_sum + zeroifnull(carry),
    )


def group_sum(expression: str) -> Scan:
    """Build a scan for the sum of a SQL expression over the entire group."""
    return Scan(
        expr(expression),
        window=lambda value, spec: F.sum(value).over(_unbounded_frame(spec)),
        summary=lambda value, order_col: F.sum(value),
        merge=lambda range_sum, carry: coalesce(carry, range_sum),
    )


def _unbounded_frame(spec: WindowSpec) -> WindowSpec:
    return spec.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _preceding_frame(spec: WindowSpec) -> WindowSpec:
    return spec.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Sequences:
    """Builder for windows over ordered groups. Start with ``of``, chain ``add`` and ``where``, then call ``rows``."""

    frame: DataFrame
    keys: list[str]
    order: str
    is_split: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Keys, order_col: str, *, ignore_copies: bool = False
    ) -> "Sequences":
        """Group by ``keys``, including nulls, and order by a column that is non-null and unique within each group.

        With ``ignore_copies``, duplicate rows are allowed but their count is not preserved: hot groups
        are deduplicated before being repartitioned.
        """
        keys = as_key_list(keys)
        hot_keys_df = find_hot_keys(keys, df)
        if hot_keys_df is None:
            return cls(df, keys, order_col)
        hot_df = lookup(df, hot_keys_df, keys, "semi", null_safe=True)
        if ignore_copies:
            hot_df = first_per_key(hot_df, [*keys, order_col], order_col)
        num_ranges = sum(row["_pieces"] for row in hot_keys_df.collect())
        partitioned_df = hot_df.repartitionByRange(num_ranges, *keys, order_col)
        # Spark resamples the range boundaries on every evaluation, so materialize to keep them stable.
        numbered_df = materialize(
            partitioned_df.withColumn("_range", spark_partition_id())
        )
        non_hot_df = lookup(df, hot_keys_df, keys, "anti", null_safe=True)
        return cls(
            numbered_df.unionByName(non_hot_df, allowMissingColumns=True),
            keys,
            order_col,
            is_split=True,
        )

    def add(self, **scans: Scan) -> "Sequences":
        """Add one column per scan."""
        partition_cols = [*self.keys, "_range"] if self.is_split else self.keys
        spec = Window.partitionBy(*partition_cols).orderBy(self.order)
        df = self.frame.withColumns(
            {name: scan.window(scan.value, spec) for name, scan in scans.items()}
        )
        if self.is_split:
            merged = {
                name: scan.merge(col(name), col(f"_carried.{name}"))
                for name, scan in scans.items()
            }
            df = (
                lookup(df, self._carried(scans), partition_cols, null_safe=True)
                .withColumns(merged)
                .drop("_carried")
            )
        return replace(self, frame=df)

    def where(self, condition: str) -> "Sequences":
        """Filter the rows; subsequent scans see only those that match."""
        return replace(self, frame=self.frame.where(condition))

    def rows(self) -> DataFrame:
        """Return the DataFrame with the columns added so far."""
        return self.frame.drop("_range")

    def _carried(self, scans: dict[str, Scan]) -> DataFrame:
        """Compute the scan values carried into each range of a hot group from the group's other ranges.

        Safe to broadcast: the shuffle partition count, not the data size, bounds the number of hot groups and ranges.
        """
        summaries = (
            scan.summary(scan.value, self.order).alias(name)
            for name, scan in scans.items()
        )
        ranges_df = (
            self.frame.where("_range IS NOT NULL")
            .groupBy(*self.keys, "_range")
            .agg(*summaries)
        )
        cross_range_spec = Window.partitionBy(*self.keys).orderBy("_range")
        carry = struct(
            *(
                scan.window(col(name), cross_range_spec).alias(name)
                for name, scan in scans.items()
            )
        )
        return broadcast(
            ranges_df.select(*self.keys, "_range", carry.alias("_carried"))
        )
