"""Date and timestamp helpers. All results are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

_SECONDS_PER_DAY = 86_400


def moment(value: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal, or a typed null if ``value`` is None."""
    return expr(
        f"TIMESTAMP_NTZ '{value.isoformat()}'"
        if value
        else "CAST(NULL AS timestamp_ntz)"
    )


def month_start(column: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return expr(f"trunc(CAST({column} AS date), 'month')")


def next_month_index_sql(timestamp: str, origin: datetime) -> str:
    """Build SQL for the index of the first month start at or after ``timestamp``, with ``origin``'s month as 0."""
    just_before = f"{timestamp} - INTERVAL 1 MICROSECOND"
    return f"12 * (year({just_before}) - {origin.year}) + month({just_before}) - {origin.month} + 1"


def calendar_months_between(start: datetime, end: datetime) -> int:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return 12 * (end.year - start.year) + end.month - start.month


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds between two timestamps. ``timestamp_diff`` would apply the session time zone."""
    return (end - start).cast("interval second").cast("decimal(18,6)")


def days_between(start: Column, end: Column) -> Column:
    """Return the time between two timestamps in fractional days."""
    return seconds_between(start, end).cast("double") / _SECONDS_PER_DAY
