"""UTC date, hour and window expressions based on epoch arithmetic."""

from __future__ import annotations

from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400

# 9999-12-31 23:59:59.999 UTC. Larger values are usually epoch microseconds.
LAST_EPOCH_MS = 253_402_300_799_999


def is_epoch_ms(value: str) -> Column:
    """Check whether a number is a time in epoch milliseconds within the years 1970 to 9999."""
    return F.expr(f"{value} BETWEEN 0 AND {LAST_EPOCH_MS}")


def local_epoch_ms_sql(epoch_ms: str, zone: str) -> str:
    """Build SQL that shifts epoch milliseconds to wall-clock time in ``zone`` when read as UTC.

    Out-of-range values become null, unless ``zone`` is UTC.
    """
    if zone == "UTC":
        return epoch_ms
    local_ts = (
        f"from_utc_timestamp(timestamp_millis({epoch_ms}), '{ZoneInfo(zone).key}')"
    )
    return f"IF({epoch_ms} BETWEEN 0 AND {LAST_EPOCH_MS + 1000 * DAY}, unix_millis({local_ts}), NULL)"


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / {DAY}) AS INT))"
    )


def utc_hour(timestamp: str) -> Column:
    """Return the UTC hour (0-23) of a timestamp."""
    return F.expr(f"CAST(pmod(unix_seconds({timestamp}), {DAY}) DIV {HOUR} AS INT)")


def window_start(timestamp: str, window_seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window containing a timestamp."""
    epoch_seconds = f"unix_seconds({timestamp})"
    return F.expr(
        f"timestamp_seconds({epoch_seconds} - pmod({epoch_seconds}, {window_seconds}))"
    )


def add_seconds(timestamp: str, seconds: int) -> Column:
    """Add a fixed number of seconds to a timestamp."""
    return F.expr(
        f"timestamp_micros(unix_micros({timestamp}) + {seconds * 1_000_000}L)"
    )


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date, "week")
