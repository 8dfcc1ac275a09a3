"""Expressions for bucketing timestamps into day parts and aggregating by day part."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweir.functions.clock import DAY, HOUR, MINUTE

# Day parts in chronological order, mapped to [start hour, end hour).
DAY_PARTS = {"night": (0, 4), "morning": (4, 12), "day": (12, 17), "evening": (17, 24)}


def day_part(timestamp: str) -> Column:
    """Return the day part of a timestamp in UTC."""
    second_of_day = f"pmod(unix_seconds({timestamp}), {DAY})"
    cases = (
        f"WHEN {second_of_day} < {end * HOUR} THEN '{part}'"
        for part, (_, end) in DAY_PARTS.items()
    )
    return F.expr(f"CASE {' '.join(cases)} END")


def twelve_hour_day_part(timestamp: str) -> Column:
    """Return the day part as legacy reports define it, so their figures can be reproduced.

    They use a 12-hour clock with minute precision and exclusive bounds: 04:01 to 11:59 is
    morning, 12:01 to 12:59 is day and everything else is night, regardless of AM or PM.
    """
    minute = f"pmod(unix_seconds({timestamp}), {12 * HOUR}) DIV {MINUTE}"
    return F.expr(
        f"CASE WHEN {minute} > 240 THEN 'morning' "
        f"WHEN {minute} BETWEEN 1 AND 59 THEN 'day' ELSE 'night' END"
    )


def count_per_part() -> list[Column]:
    """Return one row-count aggregate per ``day_part`` value, aliased to that value."""
    return [F.expr(f"count_if(day_part = '{part}') AS {part}") for part in DAY_PARTS]


def total_day_part_count() -> Column:
    """Return the sum of the :func:`count_per_part` columns."""
    return F.expr(" + ".join(DAY_PARTS))


def peak_count() -> Column:
    """Return the maximum of the :func:`count_per_part` columns."""
    return F.greatest(*DAY_PARTS)


def peak_part() -> Column:
    """Return the day part with the highest count; ties go to the earliest part."""
    cases = " ".join(f"WHEN {part} THEN '{part}'" for part in DAY_PARTS)
    return F.expr(f"CASE greatest({', '.join(DAY_PARTS)}) {cases} END")
