"""Column expressions for flags and code mappings."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, when


def flag(condition: str) -> Column:
    """Return 1 if the SQL condition is true, and 0 if it is false or null."""
    return expr(f"if({condition}, 1, 0)")


def range_flag(column: str, lower: int, upper: int) -> Column:
    """Return 1 if the column is between ``lower`` and ``upper`` inclusive, otherwise 0."""
    return flag(f"{column} BETWEEN {lower} AND {upper}")


def is_in(column: str, codes: Iterable[int]) -> Column:
    """Return whether the column value is in ``codes``, or null if the value is null."""
    return col(column).isin(*codes)


def decode(column: str, mapping: Mapping[int, int | str]) -> Column:
    """Map the codes in a column to values. Unmapped codes become null."""
    code = col(column)
    return coalesce(*(when(code == key, value) for key, value in mapping.items()))
