"""Measure how many late sessions a watermark would drop, and backfill them into hourly counts.

A session is late if a previously received session, for any app, started at or after the end of its
hourly window plus the watermark delay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.functions import named_columns
from tallyweir.functions.clock import DAY, HOUR, MINUTE, utc_date, week_start
from tallyweir.operators.lateness import flag_late
from tallyweir.operators.routing import route_to_side_output
from tallyweir.plans.phone.sessions import hour_start, sessions
from tallyweir.sinks import AppendTable, KeyedTable
from tallyweir.workspace import precomputed, run_concurrently

WATERMARK_DELAY_SECONDS = 1
CANDIDATE_WATERMARK_DELAYS = (WATERMARK_DELAY_SECONDS, MINUTE, HOUR, DAY)

HOURLY_SCHEMA = (
    "app_name STRING, hour_start TIMESTAMP, on_time BIGINT, late_sessions BIGINT, "
    "sessions BIGINT, week DATE"
)
LATE_SCHEMA = "seq BIGINT, app_name STRING, start_time TIMESTAMP"


def flag_late_sessions(
    df: DataFrame, order_by: str, prev_max_event_time: int | None = None
) -> DataFrame:
    """Add an ``is_late`` column.

    ``prev_max_event_time`` is the latest start time in any previous input, in epoch seconds.
    """
    return flag_late(
        df,
        order_by,
        "start_time",
        HOUR,
        {"is_late": WATERMARK_DELAY_SECONDS},
        prev_max_event_time,
    )


def watermark_loss(
    usage: DataFrame, delays: Sequence[int] = CANDIDATE_WATERMARK_DELAYS
) -> DataFrame:
    """Count the late sessions and undercounted hourly windows for each watermark delay."""
    delay_by_flag = {f"late_{delay}": delay for delay in delays}
    hourly_counts = (
        flag_late(sessions(usage), "seq", "start_time", HOUR, delay_by_flag)
        .groupBy("app_name", hour_start())
        .agg(
            *named_columns(
                starts="count(*)",
                **{flag: f"count_if({flag})" for flag in delay_by_flag},
            )
        )
    )
    metric_structs = ", ".join(f"""struct({delay} AS wait_seconds,
                   zeroifnull(sum(starts)) AS sessions,
                   zeroifnull(sum(late_{delay})) AS late_sessions,
                   count_if(late_{delay} > 0) AS affected_hours)""" for delay in delays)
    return hourly_counts.agg(
        *named_columns(outcomes=f"array({metric_structs})")
    ).selectExpr("inline(outcomes)")


class HourlyCountsTable:
    """A table of on-time, late and total session counts per app and hour."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, HOURLY_SCHEMA, "week")

    def add(self, flagged_sessions: DataFrame, batch_id: int | str) -> None:
        """Merge sessions with an ``is_late`` flag into the counts. Idempotent per ``batch_id``."""
        increments = flagged_sessions.select(
            "app_name",
            hour_start(),
            *named_columns(
                on_time="bigint(NOT is_late)",
                late_sessions="bigint(is_late)",
                sessions="1L",
            ),
            week_start(utc_date("start_time")).alias("week"),
        )
        aggregates = {
            name: f"sum({name})" for name in ("on_time", "late_sessions", "sessions")
        }
        self.table.merge(
            increments, batch_id, ["app_name", "hour_start", "week"], **aggregates
        )

    def read(self) -> DataFrame:
        """Return the current counts, including windows that are still open."""
        return self.table.read().drop("week")


class LateCorrection:
    """Writes on-time counts to ``hourly`` and late sessions to ``late``, then merges the two."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark = spark
        self.hourly = HourlyCountsTable(spark, f"{output}/hourly")
        self.late = AppendTable(spark, f"{output}/late", LATE_SCHEMA)

    def publish(self, usage: DataFrame, batch_id: int | str = 0) -> None:
        """Count on-time sessions and route late sessions to the ``late`` side output."""
        with precomputed(
            sessions(usage).select("seq", "app_name", "start_time")
        ) as session_starts:
            on_time, late = route_to_side_output(
                flag_late_sessions(session_starts, "seq"), F.col("is_late")
            )
            run_concurrently(
                self._spark,
                lambda: self.hourly.add(on_time, f"on-time-{batch_id}"),
                lambda: self.late.append(late, batch_id),
            )

    def merge_late(self) -> None:
        """Merge late sessions into the hourly counts, skipping batches that are already merged."""
        for batch_id in self.late.batches():
            self.hourly.add(
                self.late.read(batch_id).withColumn("is_late", F.lit(True)),
                f"late-{batch_id}",
            )
