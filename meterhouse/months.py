"""Helpers for month job parameters. A month is represented by the date of its first day."""

import re
from datetime import date

# A four-digit year from 0001, a hyphen, and a month from 1 to 12 with optional zero padding.
MONTH_PATTERN = "(?!0000)([0-9]{4})-(0?[1-9]|1[0-2])"


def as_month(value: date | str) -> date:
    """Convert a date, datetime or ``YYYY-MM`` string to the first day of its month."""
    if isinstance(value, date):
        return date(value.year, value.month, 1)
    match = re.fullmatch(MONTH_PATTERN, value) if isinstance(value, str) else None
    if match is None:
        raise ValueError(f"Invalid month {value!r}: expected YYYY-MM")
    return date(int(match[1]), int(match[2]), 1)


def format_month(month: date) -> str:
    """Format a month as ``YYYY-MM``."""
    return f"{month.year:04d}-{month.month:02d}"


def months_in_range(start: date | str, end: date | str) -> list[date]:
    """List the months from ``start`` to ``end`` inclusive; empty if the start is after the end."""
    first, last = (
        month.year * 12 + month.month - 1 for month in map(as_month, (start, end))
    )
    return [date(index // 12, index % 12 + 1, 1) for index in range(first, last + 1)]
