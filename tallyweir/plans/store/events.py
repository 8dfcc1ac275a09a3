"""Validation, filtering and routing of store events.

String comparisons are exact throughout: ``'Install'`` and ``'error '`` are distinct event types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.clock import utc_date
from tallyweir.operators.routing import Routes, route_to_side_output

# Maps each required field to the rejection reason used when it is null.
REQUIRED_FIELDS = {
    "store_name": "missing_store",
    "app_id": "missing_app",
    "event_type": "missing_type",
    "event_time": "missing_time",
}
IS_COMPLETE = " AND ".join(f"{field} IS NOT NULL" for field in REQUIRED_FIELDS)

# The only columns that the leaderboard and error jobs need from a replay.
COUNTING_COLUMNS = ("seq", *REQUIRED_FIELDS)

# Deliveries that match on all of these columns are duplicates of the same event.
DEDUP_KEYS = ("event_id", "store_name", "app_id", "event_type", "event_time")


def filter_complete_events(events: DataFrame) -> DataFrame:
    """Return the events that have every required field."""
    return events.filter(IS_COMPLETE)


def filter_incomplete_events(events: DataFrame) -> DataFrame:
    """Return incomplete events, with a ``reason`` identifying the first missing field."""
    cases = " ".join(
        f"WHEN {field} IS NULL THEN '{reason}'"
        for field, reason in REQUIRED_FIELDS.items()
    )
    return events.filter(f"NOT ({IS_COMPLETE})").withColumn(
        "reason", F.expr(f"CASE {cases} END")
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return one row per event, with the ``seq`` of its first delivery."""
    return events.groupBy(*DEDUP_KEYS).agg(F.min("seq").alias("seq"))


def filter_action_events(events: DataFrame) -> DataFrame:
    """Return complete events, excluding page views."""
    return filter_complete_events(events).filter("event_type != 'page_view'")


def route_events(events: DataFrame) -> Routes:
    """Split action events into a side output of errors and a main output for the leaderboards."""
    return route_to_side_output(
        filter_action_events(events), F.expr("event_type = 'error'")
    )


def filter_error_events(events: DataFrame) -> DataFrame:
    """Return complete error events."""
    return filter_complete_events(events).filter("event_type = 'error'")


def filter_installs_and_uninstalls(events: DataFrame) -> DataFrame:
    """Return complete install and uninstall events."""
    return filter_complete_events(events).filter(
        "event_type IN ('install', 'uninstall')"
    )


def truncate_before_latest_day(events: DataFrame) -> DataFrame:
    """Return the events strictly before the first ``seq`` of the latest arrival day."""
    first_seq_by_day = events.groupBy(utc_date("arrival_time").alias("day")).agg(
        F.min("seq").alias("seq")
    )
    (cutoff_seq,) = first_seq_by_day.agg(F.max_by("seq", "day")).first()
    return events.filter(F.col("seq") < cutoff_seq)
