"""Date and time arithmetic on wall-clock (``timestamp_ntz``) timestamps.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone,
which shifts timestamps that fall in a daylight saving gap. These functions avoid that conversion.
"""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import expr

from meterhouse.functions.quoting import full_match_sql
from meterhouse.months import MONTH_PATTERN

Period = Literal["day", "week", "month"]

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def truncate_to_day(timestamp: str) -> Column:
    """Truncate a timestamp to midnight."""
    return expr(f"CAST(CAST({timestamp} AS date) AS timestamp_ntz)")


def truncate_to_period(timestamp: str, period: Period) -> Column:
    """Return the start date of the day, week or month containing a timestamp."""
    day = f"CAST({timestamp} AS date)"
    period_starts = {
        "day": day,
        "week": f"trunc({day}, 'week')",
        "month": f"trunc({day}, 'month')",
    }
    return expr(period_starts[period])


def truncate_to_month(timestamp: str) -> Column:
    """Return the first day of a timestamp's month."""
    return truncate_to_period(timestamp, "month")


def seconds_between(start: str, end: str) -> Column:
    """Return the wall-clock difference between two timestamps in whole seconds."""
    return expr(_seconds_sql(start, end))


def trip_seconds() -> Column:
    """Return the trip duration in seconds."""
    return seconds_between("pickup_datetime", "dropoff_datetime")


def epoch_seconds(timestamp: str) -> Column:
    """Convert a timestamp to seconds since the Unix epoch."""
    return seconds_between(EPOCH, timestamp)


def time_bucket_start(timestamp: str, bucket_seconds: int) -> Column:
    """Floor a timestamp to the start of its fixed-width bucket of ``bucket_seconds``."""
    elapsed = _seconds_sql(EPOCH, timestamp)
    return expr(
        f"{EPOCH} + ({elapsed} - pmod({elapsed}, {bucket_seconds})) * INTERVAL '1' SECOND"
    )


def month_index(day: str) -> Column:
    """Return a sequential month index for computing differences in months."""
    return expr(_month_index_sql(day))


def month_key(day: str) -> Column:
    """Format a date or timestamp as ``YYYY-MM``."""
    return expr(f"concat(lpad(year({day}), 4, '0'), '-', lpad(month({day}), 2, '0'))")


def parse_month(text: str) -> Column:
    """Parse ``YYYY-MM`` as the first day of the month, returning null for any other input."""
    return expr(
        f"if({full_match_sql(text, MONTH_PATTERN)}, try_cast({text} AS date), NULL)"
    )


def month_range(start: str, end: str) -> Column:
    """Return the array of months from ``start`` to ``end`` inclusive; empty if they are reversed."""
    month_diff = f"{_month_index_sql(end)} - {_month_index_sql(start)}"
    first_month = f"trunc(CAST({start} AS date), 'month')"
    months = (
        f"transform(sequence(0, {month_diff}), step -> add_months({first_month}, step))"
    )
    return expr(f"if({month_diff} >= 0, {months}, array())")


def day_range(start: str, end: str) -> Column:
    """Return the array of dates from ``start`` to ``end`` inclusive; empty if they are reversed."""
    day_diff = f"datediff({end}, {start})"
    days = f"transform(sequence(0, {day_diff}), step -> date_add({start}, step))"
    return expr(f"if({day_diff} >= 0, {days}, array())")


def _seconds_sql(start: str, end: str) -> str:
    return f"CAST(({end}) - ({start}) AS bigint)"


def _month_index_sql(day: str) -> str:
    return f"(year({day}) * 12 + month({day}))"
