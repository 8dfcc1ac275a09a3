"""Error counts per store in ten-second tumbling windows, and the reports built on them.

After aggregation, a store has at most 8,640 rows per day, regardless of event volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions import named_columns
from tallyweir.functions.clock import HOUR, add_seconds, window_start
from tallyweir.plans.store.events import filter_complete_events, filter_error_events
from tallyweir.workspace import materialize

WINDOW_SECONDS = 10

# A spike must reach the minimum error count and exceed SPIKE_FACTOR times the lookback mean.
SPIKE_MIN_ERRORS = 3
SPIKE_FACTOR = 3
SPIKE_LOOKBACK_SECONDS = 300


def error_window(time_column: str) -> Column:
    """Return the ten-second ``window_start`` for a timestamp column."""
    return window_start(time_column, WINDOW_SECONDS).alias("window_start")


def window_counts(events: DataFrame, time_column: str = "arrival_time") -> DataFrame:
    """Count total ``events`` and ``errors`` per store and window."""
    return events.groupBy("store_name", error_window(time_column)).agg(
        *named_columns(events="count(*)", errors="count_if(event_type = 'error')")
    )


def with_window_ends(counts: DataFrame) -> DataFrame:
    """Return the error counts from :func:`window_counts` with each window's start and end."""
    window_end = add_seconds("window_start", WINDOW_SECONDS).alias("window_end")
    return counts.select("store_name", "window_start", window_end, "errors")


def errors_by_event_time(events: DataFrame) -> DataFrame:
    """Count errors per store and event-time window."""
    return with_window_ends(window_counts(filter_error_events(events), "event_time"))


def errors_of_store(events: DataFrame, store_name: str) -> DataFrame:
    """Count errors for one store and for all stores in each arrival window that has errors."""
    store_errors = F.count_if(F.col("store_name") == store_name).alias("store_errors")
    grouped = filter_error_events(events).groupBy(error_window("arrival_time"))
    return grouped.agg(store_errors, *named_columns(all_errors="count(*)"))


def errors_zero_filled(events: DataFrame) -> DataFrame:
    """Return zero-filled error counts for every known store in each arrival window with traffic.

    Stores are joined to hourly arrays of at most 360 windows, which are only exploded into report
    rows in the last step. The list of active hours is bounded by the data's time range.
    """
    counts = materialize(
        window_counts(filter_complete_events(events)).withColumn(
            "hour", window_start("window_start", HOUR)
        )
    )
    windows_by_hour = counts.groupBy("hour").agg(
        *named_columns(windows="collect_set(window_start)")
    )
    active_hours = counts.agg(F.collect_set("hour")).scalar()
    store_hours = (
        counts.groupBy("store_name")
        .agg(*named_columns(first_hour="min(hour)", first_window="min(window_start)"))
        .withColumn("hours", active_hours)
        .selectExpr(
            "store_name", "first_hour", "first_window", "explode(hours) AS hour"
        )
        .filter("hour >= first_hour")
    )
    errors_by_store_hour = (
        counts.filter("errors > 0")
        .groupBy("store_name", "hour")
        .agg(
            *named_columns(
                errors_at="map_from_entries(collect_list(struct(window_start, errors)))"
            )
        )
    )
    return (
        store_hours.join(errors_by_store_hour, ["store_name", "hour"], "left")
        .join(windows_by_hour, "hour")
        .withColumn("window_start", F.explode("windows"))
        .filter("window_start >= first_window")
        .selectExpr(
            "window_start",
            "store_name",
            "coalesce(errors_at[window_start], 0) AS errors",
        )
    )


def hourly_error_rates(counts: DataFrame) -> DataFrame:
    """Roll up :func:`window_counts` to each store's hourly error rate and peak errors per window."""
    return counts.groupBy(
        "store_name", window_start("window_start", HOUR).alias("hour_start")
    ).agg(
        *named_columns(
            events="sum(events)",
            errors="sum(errors)",
            error_rate="sum(errors) / sum(events)",
            worst_window="max(errors)",
        )
    )


def error_spikes(counts: DataFrame) -> DataFrame:
    """Filter :func:`window_counts` to error spikes relative to the trailing five-minute mean."""
    lookback = (
        Window.partitionBy("store_name")
        .orderBy(F.unix_seconds("window_start"))
        .rangeBetween(-SPIKE_LOOKBACK_SECONDS, -1)
    )
    num_lookback_windows = SPIKE_LOOKBACK_SECONDS // WINDOW_SECONDS
    return (
        counts.withColumn(
            "previous_errors", F.zeroifnull(F.sum("errors").over(lookback))
        )
        .filter(f"errors >= {SPIKE_MIN_ERRORS}")
        .filter(f"{num_lookback_windows} * errors > {SPIKE_FACTOR} * previous_errors")
    )


def error_incidents(events: DataFrame) -> DataFrame:
    """Find incidents per store and app: two or more consecutive event-time windows with errors."""
    incident_window = F.session_window("window_start", f"{WINDOW_SECONDS} seconds")
    return (
        filter_error_events(events)
        .groupBy("store_name", "app_id", error_window("event_time"))
        .count()
        .groupBy("store_name", "app_id", incident_window)
        .agg(
            *named_columns(
                windows="count(*)", errors="sum(count)", peak_errors="max(count)"
            )
        )
        .filter("windows > 1")
        .selectExpr(
            "store_name",
            "app_id",
            "session_window.start AS start_time",
            "session_window.end AS end_time",
            "errors",
            "peak_errors",
        )
    )
