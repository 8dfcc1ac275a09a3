"""Parse raw comment rows and CSV lines into mentions, one row per acronym occurrence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.clock import (
    is_epoch_ms,
    local_epoch_ms_sql,
    utc_date,
    utc_hour,
)
from tallyweir.functions.day_parts import day_part, twelve_hour_day_part
from tallyweir.sources.csv_files import parse_csv_fields

# The topic tracked by the activity reports, and the comment CSV fields in file order.
HARDWARE = "Hardware"
CSV_SCHEMA = (
    "comment_id STRING, time_ms BIGINT, user_name STRING, topic STRING, acronym STRING"
)

TEXT_FIELDS = ["comment_id", "user_name", "topic", "acronym"]
POSTED_AT_SQL = "timestamp_millis(time_ms)"


def is_hardware() -> Column:
    """Return a predicate for rows whose topic exactly matches ``HARDWARE``."""
    return F.col("topic") == HARDWARE


def parse_comment_lines(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """Parse CSV lines into typed columns and add a ``status``: ok, bad_shape or bad_time."""
    status = (
        F.when(~F.col("is_record"), "bad_shape")
        .when(is_epoch_ms(local_epoch_ms_sql("time_ms", zone)), "ok")
        .otherwise("bad_time")
    )
    return (
        parse_csv_fields(lines, CSV_SCHEMA)
        .withColumn("status", status)
        .drop("is_record")
    )


def mentions(comments: DataFrame, zone: str = "UTC") -> DataFrame:
    """Filter to valid timestamps and add ``comment_date``, ``hour_of_day`` and ``day_part``.

    Null text fields become empty strings, matching CSV input. Rows are not deduplicated.
    """
    local_ms_expr = local_epoch_ms_sql("time_ms", zone)
    posted_at_expr = f"timestamp_millis({local_ms_expr})"
    time_columns = {
        "comment_date": utc_date(posted_at_expr),
        "hour_of_day": utc_hour(posted_at_expr),
        "day_part": day_part(posted_at_expr),
    }
    return (
        comments.filter(is_epoch_ms(local_ms_expr))
        .fillna("", TEXT_FIELDS)
        .withColumns(time_columns)
    )


def hardware_mentions(comments: DataFrame, zone: str = "UTC") -> DataFrame:
    """Return Hardware mentions with both the actual day part and the 12-hour clock label."""
    label = twelve_hour_day_part(
        f"timestamp_millis({local_epoch_ms_sql('time_ms', zone)})"
    )
    return mentions(comments.filter(is_hardware()), zone).withColumn(
        "day_part_as_coded", label
    )
