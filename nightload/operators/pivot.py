"""Helpers for pivoting entity-attribute-value rows into one column per attribute."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def pivot_aggregates(
    agg_expr: str, pivot_col: str, pivot_values: Mapping[str, int | str]
) -> list[Column]:
    """Build one aggregate column per ``pivot_values`` entry, filtered to rows where ``pivot_col`` has that value.

    Unlike ``GroupedData.pivot``, this needs only one aggregation and can be combined with other aggregates::

        names.groupBy("offer").agg(*pivot_aggregates("max(name)", "lang", {"english": "en", "french": "fr"}))
    """
    return [
        expr(f"{agg_expr} FILTER (WHERE {pivot_col} = {value!r}) AS {name}")
        for name, value in pivot_values.items()
    ]


def fill_defaults(df: DataFrame, defaults_df: DataFrame) -> DataFrame:
    """Fill nulls from the same-named columns of ``defaults_df``, which must have at most one row.

    The defaults are read through a scalar subquery, so the result stays lazy and needs no join.
    """
    fill_exprs = {
        name: expr(f"coalesce({name}, _defaults.{name})")
        for name in defaults_df.columns
    }
    return (
        df.withColumn("_defaults", defaults_df.selectExpr("struct(*)").scalar())
        .withColumns(fill_exprs)
        .drop("_defaults")
    )
