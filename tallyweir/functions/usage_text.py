"""Strict parsers for the dates, times and durations in phone logs.

Validation of times and durations is separate from conversion, so a query only converts the
values it uses.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats. In these patterns \d matches an ASCII digit and \z the absolute end of input.
DAY_FIRST_DATE_PATTERN = r"^\d\d\D\d\d\D(?!0000)\d{4}\z"
YEAR_FIRST_DATE_PATTERN = r"^(?!0000)\d{4}\D\d\d\D\d\d\z"
TIME_OF_DAY_PATTERN = r"^(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
DURATION_PATTERN = r"^\d{1,5}:\d{1,5}:\d{1,5}(?::|\z)"


def is_day_first(text: str) -> Column:
    """Check whether a date string is in day-month-year order."""
    return _matches(text, DAY_FIRST_DATE_PATTERN)


def parse_date(text: str) -> Column:
    """Parse a dd?MM?yyyy or yyyy?MM?dd date (? is any single non-digit); return null if invalid."""

    def build_iso_sql(year_pos: int, month_pos: int, day_pos: int) -> str:
        return (
            f"concat(substr({text}, {year_pos}, 4), '-', "
            f"substr({text}, {month_pos}, 2), '-', substr({text}, {day_pos}, 2))"
        )

    return F.expr(
        f"try_cast(CASE WHEN {text} RLIKE r'{DAY_FIRST_DATE_PATTERN}' THEN {build_iso_sql(7, 4, 1)} "
        f"WHEN {text} RLIKE r'{YEAR_FIRST_DATE_PATTERN}' THEN {build_iso_sql(1, 6, 9)} END AS DATE)"
    )


def is_time_of_day(text: str) -> Column:
    """Check whether a string is a valid HH:mm:ss time before 24:00:00."""
    return _matches(text, TIME_OF_DAY_PATTERN)


def second_of_day(text: str) -> Column:
    """Convert a string that passes :func:`is_time_of_day` to seconds since midnight."""
    return _to_seconds(f"substr({text}, {start}, 2)" for start in (1, 4, 7))


def is_duration(text: str) -> Column:
    """Check for hours:minutes:seconds format. Parts may exceed 59; extra parts are ignored."""
    return _matches(text, DURATION_PATTERN)


def duration_seconds(text: str) -> Column:
    """Convert a string that passes :func:`is_duration` to seconds."""
    prefixes = (f"substring_index({text}, ':', {num_parts})" for num_parts in (1, 2, 3))
    return _to_seconds(f"substring_index({prefix}, ':', -1)" for prefix in prefixes)


def _matches(text: str, pattern: str) -> Column:
    return F.expr(f"coalesce({text} RLIKE r'{pattern}', false)")


def _to_seconds(parts: Iterable[str]) -> Column:
    hours, minutes, seconds = (f"try_cast({part} AS INT)" for part in parts)
    return F.expr(f"3600L * {hours} + 60L * {minutes} + {seconds}")
