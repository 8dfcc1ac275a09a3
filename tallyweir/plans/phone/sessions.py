"""Parse raw usage rows and CSV lines into typed sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions import evaluate_once, usage_text
from tallyweir.functions.clock import DAY, HOUR, window_start
from tallyweir.sources.csv_files import parse_csv_fields

# The usage file schema in column order, the marker that identifies screen-state rows, and the
# inclusive bounds in seconds of the target session duration band.
CSV_SCHEMA = "app_name STRING, usage_date STRING, usage_time STRING, duration STRING"
SCREEN_MARKER = "Screen"
BAND_SECONDS = (1800, 3600)

IS_SCREEN = f"contains(app_name, '{SCREEN_MARKER}')"
IS_IN_BAND = f"duration_seconds BETWEEN {BAND_SECONDS[0]} AND {BAND_SECONDS[1]}"


def parse_usage(usage: DataFrame) -> DataFrame:
    """Add a validation ``status`` and typed columns, which are only valid when the status is ok.

    The status is the first match among screen, bad_date, bad_time, bad_duration and ok.
    """
    typed = usage.withColumns(
        {
            "app_name": F.expr("coalesce(app_name, '')"),
            "start_date": evaluate_once(usage_text.parse_date("usage_date")),
            "has_time": usage_text.is_time_of_day("usage_time"),
            "start_second": usage_text.second_of_day("usage_time"),
            "has_duration": usage_text.is_duration("duration"),
            "duration_seconds": usage_text.duration_seconds("duration"),
        }
    )
    return typed.selectExpr(
        "*",
        f"timestamp_seconds({DAY}L * unix_date(start_date) + start_second) AS start_time",
        f"""CASE WHEN {IS_SCREEN} THEN 'screen'
                 WHEN start_date IS NULL THEN 'bad_date'
                 WHEN NOT has_time THEN 'bad_time'
                 WHEN NOT has_duration THEN 'bad_duration'
                 ELSE 'ok' END AS status""",
    )


def parse_usage_lines(lines: DataFrame) -> DataFrame:
    """Apply :func:`parse_usage` to CSV lines. Malformed lines get the status bad_shape."""
    parsed = parse_usage(parse_csv_fields(lines, CSV_SCHEMA))
    validated = parsed.withColumn(
        "status", F.expr("IF(is_record, status, 'bad_shape')")
    )
    return validated.drop("is_record", "has_time", "has_duration", "start_second")


def sessions(usage: DataFrame) -> DataFrame:
    """Return the valid app sessions, with ``start_time`` and ``duration_seconds``."""
    is_valid = (
        f"NOT {IS_SCREEN} AND has_time AND has_duration AND start_date IS NOT NULL"
    )
    return parse_usage(usage).filter(is_valid)


def hour_start() -> Column:
    """Return the session start time truncated to the hour."""
    return window_start("start_time", HOUR).alias("hour_start")
