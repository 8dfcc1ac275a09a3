"""Batch reports on stored sessions. Each pre-aggregates its input before any shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions import named_columns
from tallyweir.functions.clock import HOUR, add_seconds
from tallyweir.functions.day_parts import day_part
from tallyweir.functions.usage_text import is_day_first
from tallyweir.operators.quantiles import approx_quantiles
from tallyweir.operators.ranking import top_k
from tallyweir.plans.phone.sessions import (
    BAND_SECONDS,
    IS_IN_BAND,
    IS_SCREEN,
    hour_start,
    parse_usage,
    sessions,
)
from tallyweir.workspace import materialize

USAGE_AGGREGATES = {"sessions": "count(*)", "total_seconds": "sum(duration_seconds)"}
# Message format for an app's hourly session count.
HOURLY_FORMAT = "%s: %d"


def quality_report(usage: DataFrame) -> DataFrame:
    """Count each app's raw rows with an invalid date, time or duration."""
    return (
        parse_usage(usage)
        .filter(f"NOT {IS_SCREEN}")
        .withColumn("is_day_first", is_day_first("usage_date"))
        .groupBy("app_name")
        .agg(
            *named_columns(
                row_count="count(*)",
                bad_dates="count_if(start_date IS NULL)",
                day_first_dates="count_if(start_date IS NOT NULL AND is_day_first)",
                bad_times="count_if(NOT has_time)",
                bad_durations="count_if(NOT has_duration)",
                bad_rows="count_if(status != 'ok')",
                first_bad_seq="min(IF(status != 'ok', seq, NULL))",
            )
        )
    )


def hourly_sessions(usage: DataFrame) -> DataFrame:
    """Count sessions per app and start hour, including late arrivals."""
    counts = (
        sessions(usage)
        .groupBy("app_name", hour_start())
        .agg(*named_columns(sessions="count(*)"))
    )
    hour_end = add_seconds("hour_start", HOUR).alias("hour_end")
    return counts.select("app_name", "hour_start", hour_end, "sessions")


def hourly_messages(counts: DataFrame) -> DataFrame:
    """Format hourly session counts as text lines for console output."""
    message = F.format_string(HOURLY_FORMAT, "app_name", "sessions").alias("message")
    return counts.select("app_name", "hour_start", message)


def app_totals(usage: DataFrame) -> DataFrame:
    """Return each app's total usage seconds and the start time of its first session to arrive."""
    aggregates = named_columns(
        first_time="min_by(start_time, seq)", total_seconds="sum(duration_seconds)"
    )
    return sessions(usage).groupBy("app_name").agg(*aggregates)


def app_summary(usage: DataFrame) -> DataFrame:
    """Summarize each app's total usage, sessions below/in/above the target band and peak hour."""
    aggregates = {
        "total_seconds": "sum(duration_seconds)",
        "short_sessions": f"count_if(duration_seconds < {BAND_SECONDS[0]})",
        "band_sessions": f"count_if({IS_IN_BAND})",
        "long_sessions": f"count_if(duration_seconds > {BAND_SECONDS[1]})",
    }
    hourly_totals = (
        sessions(usage)
        .groupBy("app_name", hour_start())
        .agg(*named_columns(starts="count(*)", **aggregates))
    )
    return hourly_totals.groupBy("app_name").agg(
        *named_columns(
            **{name: f"sum({name})" for name in aggregates},
            peak_hour="min(struct(-starts AS minus, hour_start)).hour_start",
            peak_sessions="max(starts)",
        )
    )


def daily_usage(usage: DataFrame) -> DataFrame:
    """Aggregate session count and duration per app and start date."""
    return (
        sessions(usage)
        .groupBy("app_name", "start_date")
        .agg(*named_columns(**USAGE_AGGREGATES))
    )


def daily_top_three(usage: DataFrame) -> DataFrame:
    """Return each day's top three apps by usage time, with their share of the daily total."""
    daily_app_usage = materialize(daily_usage(usage))
    daily_totals = daily_app_usage.groupBy("start_date").agg(
        *named_columns(day_seconds="sum(total_seconds)")
    )
    return (
        top_k(daily_app_usage, ["start_date"], "total_seconds", "app_name")
        .join(daily_totals, "start_date")
        .selectExpr(
            "start_date",
            "place",
            "app_name",
            "total_seconds",
            "sessions",
            "try_divide(total_seconds, day_seconds) AS time_share",
        )
    )


def day_part_usage(usage: DataFrame) -> DataFrame:
    """Aggregate session count and duration per app and day part, based on start time."""
    grouped = sessions(usage).groupBy(
        "app_name", day_part("start_time").alias("day_part")
    )
    return grouped.agg(
        *named_columns(**USAGE_AGGREGATES, band_sessions=f"count_if({IS_IN_BAND})")
    )


def usage_rollup(usage: DataFrame) -> DataFrame:
    """Aggregate usage per app and day, per app, per day and overall, labeled by ``grain``."""
    return (
        daily_usage(usage)
        .cube("app_name", "start_date")
        .agg(
            *named_columns(
                grain="elt(int(grouping_id()) + 1, 'app_day', 'app', 'day', 'all')",
                sessions="sum(sessions)",
                total_seconds="sum(total_seconds)",
            )
        )
        .selectExpr(
            "grain", "* EXCEPT (grain)", "total_seconds / sessions AS mean_seconds"
        )
    )


def hourly_busy_seconds(usage: DataFrame) -> DataFrame:
    """Compute usage seconds per app and hour, allocating sessions across the hours they overlap.

    Each session emits only two boundary rows, for its first and last hour. A running sum over them
    fills in the hours between, so a multi-day session costs no more than a short one.
    """
    boundaries_sql = f"""stack(2,
        floor(opens / {HOUR}), 1, 0, pmod(opens, {HOUR}),
        ceil(closes / {HOUR}) - 1, 0, 1, pmod(-closes, {HOUR})) AS (hour, begun, ended, idle)"""
    app_window = Window.partitionBy("app_name").orderBy("hour")
    return (
        sessions(usage)
        .filter("duration_seconds > 0")
        .selectExpr(
            "app_name",
            "unix_seconds(start_time) AS opens",
            "opens + duration_seconds AS closes",
        )
        .selectExpr("app_name", boundaries_sql)
        .groupBy("app_name", "hour")
        .agg(*named_columns(begun="sum(begun)", ended="sum(ended)", idle="sum(idle)"))
        .withColumn("going_on", F.expr("sum(begun - ended)").over(app_window))
        .withColumn("next_mark", F.lead("hour").over(app_window))
        .selectExpr("*", "IF(going_on > 0, next_mark - 1, hour) AS last_covered")
        .selectExpr("*", "explode(sequence(hour, last_covered)) AS covered")
        .selectExpr("*", "going_on + IF(covered = hour, ended, 0) AS open_sessions")
        .selectExpr(
            "app_name",
            f"timestamp_seconds(covered * {HOUR}) AS hour_start",
            f"open_sessions * {HOUR} - IF(covered = hour, idle, 0) AS busy_seconds",
            "open_sessions",
        )
    )


def duration_quantiles(usage: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 session durations per app."""
    probabilities = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    quantiles = approx_quantiles(
        sessions(usage), "app_name", "duration_seconds", probabilities, rank_error=0.001
    )
    return quantiles.withColumnRenamed("count", "sessions")
