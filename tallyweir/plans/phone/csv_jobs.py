"""Streaming jobs that read phone usage CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions import named_columns
from tallyweir.functions.clock import HOUR
from tallyweir.plans.phone.jobs import RunningUsageJob
from tallyweir.plans.phone.late_sessions import (
    WATERMARK_DELAY_SECONDS,
    HourlyCountsTable,
    flag_late_sessions,
)
from tallyweir.plans.phone.sessions import IS_IN_BAND, hour_start, parse_usage_lines
from tallyweir.plans.phone.usage import hourly_messages
from tallyweir.streaming.closing import WindowClosingJob
from tallyweir.streaming.lines import LineParsingJob
from tallyweir.workspace import run_concurrently

LOADED_SCHEMA = (
    "line_id BIGINT, file_name STRING, app_name STRING, start_time TIMESTAMP, "
    "duration_seconds BIGINT, start_date DATE"
)
DROPPED_SCHEMA = "line_id BIGINT, file_name STRING"
BAND_SCHEMA = (
    "line_id BIGINT, app_name STRING, usage_date STRING, usage_time STRING, duration STRING, "
    "start_time TIMESTAMP, duration_seconds BIGINT"
)
TOTALS_SCHEMA = (
    "app_name STRING, total_seconds BIGINT, first_line BIGINT, first_time TIMESTAMP, "
    "latest_time TIMESTAMP"
)


class PhoneUsageJob(LineParsingJob):
    """Parses CSV lines into hourly counts, totals per app and sessions of 30 to 60 minutes.

    ``hourly`` stores session counts per app and hour, including the latest hour. A session is late
    if event time was already at least one second past the end of its window when it arrived.
    ``totals`` stores each app's usage in seconds, ``band`` the raw rows for sessions of 30 to 60
    minutes, and ``quarantine`` the malformed lines. Every band row, and every count and total
    updated by a batch, is also written to ``text``.
    """

    needs_order = True
    writes_text = True

    def declare_tables(self) -> None:
        super().declare_tables()
        self.hourly = HourlyCountsTable(self.spark, f"{self.output}/hourly")
        self.totals = self.keyed_table("totals", TOTALS_SCHEMA)
        self.band = self.append_table("band", BAND_SCHEMA)

    def parse(self, lines: DataFrame) -> DataFrame:
        return parse_usage_lines(lines)

    def publish(self, parsed: DataFrame, batch_id: int) -> None:
        sessions = parsed.filter("status = 'ok'")
        run_concurrently(
            self.spark,
            lambda: self._count_hours(sessions, batch_id),
            lambda: self._add_to_totals(sessions, batch_id),
            lambda: self.band.append(sessions.filter(IS_IN_BAND), batch_id),
            lambda: self.check_order(parsed, batch_id, "line_id"),
        )

    def result(self) -> DataFrame:
        """Return on-time hourly counts, totals and band sessions, tagged by ``kind``."""
        hourly_counts = self.hourly.read().filter("on_time > 0")
        return (
            _to_update_rows(hourly_counts, "hourly", "hour_start", "NULL", "on_time")
            .union(
                _to_update_rows(
                    self.totals.read(), "total", "first_time", "NULL", "total_seconds"
                )
            )
            .union(
                _to_update_rows(
                    self.band.read(),
                    "band",
                    "start_time",
                    "line_id",
                    "duration_seconds",
                )
            )
        )

    def news(self, batch_id: int) -> DataFrame:
        updated_windows = self.hourly.table.rows_changed_by(batch_id).filter(
            "on_time > 0"
        )
        updated_totals = self.totals.rows_changed_by(batch_id)
        hourly_counts = updated_windows.withColumn("sessions", F.col("on_time"))
        return _format_messages(hourly_counts, updated_totals, self.band.read(batch_id))

    def _count_hours(self, sessions: DataFrame, batch_id: int) -> None:
        prev_totals = self.totals.read(before=batch_id)
        (prev_max_event_time,) = prev_totals.selectExpr(
            "unix_seconds(max(latest_time))"
        ).first()
        self.hourly.add(
            flag_late_sessions(sessions, "line_id", prev_max_event_time), batch_id
        )

    def _add_to_totals(self, sessions: DataFrame, batch_id: int) -> None:
        totals_columns = named_columns(
            total_seconds="duration_seconds",
            first_line="line_id",
            first_time="start_time",
            latest_time="start_time",
        )
        self.totals.merge(
            sessions.select("app_name", *totals_columns),
            batch_id,
            keys=["app_name"],
            total_seconds="sum(total_seconds)",
            first_line="min(first_line)",
            first_time="min_by(first_time, first_line)",
            latest_time="max(latest_time)",
        )


class PhoneLiveJob(WindowClosingJob, LineParsingJob):
    """Emits a changelog row for each session and a final count for each hourly window.

    ``changes`` stores the app's running total for each session, using the line ID as ``seq``.
    ``closed_windows`` stores on-time session counts per app and hour, written when the window
    closes. ``band`` and ``quarantine`` are the same as in ``PhoneUsageJob``. Every update, hourly
    count and band row is also written to ``text``.
    """

    key = "app_name"
    start_column = "hour_start"
    count_column = "sessions"

    def declare_tables(self) -> None:
        super().declare_tables()
        self.running = RunningUsageJob(self.spark, self.output, self.progress)
        self.band = self.append_table("band", BAND_SCHEMA)
        self.clock = self.state_table("clock", "second BIGINT")

    def parse(self, lines: DataFrame) -> DataFrame:
        return parse_usage_lines(lines)

    def publish(self, parsed: DataFrame, batch_id: int) -> None:
        sessions = parsed.filter("status = 'ok'")
        usage = sessions.selectExpr(
            "line_id AS seq", "app_name", "start_time", "duration_seconds"
        )
        run_concurrently(
            self.spark,
            lambda: self._count_hours(sessions, batch_id),
            lambda: self.running.apply(usage, batch_id),
            lambda: self.band.append(sessions.filter(IS_IN_BAND), batch_id),
        )

    def window_messages(self, windows: DataFrame) -> DataFrame:
        return hourly_messages(windows).orderBy("hour_start", "app_name")

    def news(self, batch_id: int) -> DataFrame:
        changes = self.running.changes.read(batch_id).orderBy("seq")
        return _format_messages(
            self.closed.read(batch_id).orderBy("hour_start", "app_name"),
            changes.withColumnRenamed("running_seconds", "total_seconds"),
            self.band.read(batch_id).orderBy("line_id"),
        )

    def result(self) -> DataFrame:
        """Return all updates, hourly counts and band sessions so far, tagged by ``kind``."""
        changes = self.running.result()
        return (
            _to_update_rows(changes, "running", "first_time", "seq", "running_seconds")
            .union(
                _to_update_rows(
                    self.closed.read(), "hourly", "hour_start", "NULL", "sessions"
                )
            )
            .union(
                _to_update_rows(
                    self.band.read(),
                    "band",
                    "start_time",
                    "line_id",
                    "duration_seconds",
                )
            )
        )

    def _count_hours(self, sessions: DataFrame, batch_id: int) -> None:
        prev_state = self.clock.read(before=batch_id)
        event_times = prev_state.union(sessions.select(F.unix_seconds("start_time")))
        self.clock.replace(event_times.selectExpr("max(second) AS second"), batch_id)
        (prev_max_event_time,), (max_event_time,) = (
            prev_state.first() or [None],
            self.clock.read().first(),
        )
        on_time = flag_late_sessions(sessions, "line_id", prev_max_event_time).filter(
            "NOT is_late"
        )
        first_open_window = (
            None
            if max_event_time is None
            else (max_event_time - WATERMARK_DELAY_SECONDS) // HOUR * HOUR
        )
        self.count_in(
            on_time.select("app_name", hour_start()), batch_id, first_open_window
        )


class PhoneIngestJob(LineParsingJob):
    """Loads CSV lines into ``sessions``, partitioned by date, and quarantines malformed lines.

    Screen events are filtered out and recorded in ``dropped``, so every line is accounted for.
    """

    def declare_tables(self) -> None:
        super().declare_tables()
        self.sessions = self.append_table(
            "sessions", LOADED_SCHEMA, partition_by="start_date", rebalance=False
        )
        self.dropped = self.append_table("dropped", DROPPED_SCHEMA)

    def parse(self, lines: DataFrame) -> DataFrame:
        return parse_usage_lines(lines)

    def publish(self, parsed: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.sessions.append(parsed.filter("status = 'ok'"), batch_id),
            lambda: self.dropped.append(parsed.filter("status = 'screen'"), batch_id),
        )

    def result(self) -> DataFrame:
        """Return each line's ``status``, with its parsed fields if it was loaded."""
        value_columns = ["app_name", "start_time", "duration_seconds"]
        loaded = self.sessions.read().selectExpr(
            "line_id", "'ok' AS status", *value_columns
        )
        dropped = self.dropped.read().selectExpr("line_id", "'screen' AS status")
        excluded = dropped.union(self.quarantine.read().select("line_id", "reason"))
        return loaded.unionByName(excluded, allowMissingColumns=True)


def _format_messages(
    hourly_counts: DataFrame, totals: DataFrame, band_sessions: DataFrame
) -> DataFrame:
    return (
        hourly_messages(hourly_counts)
        .select("message")
        .union(
            totals.selectExpr(
                "format_string('%s: %d s in all', app_name, total_seconds)"
            )
        )
        .union(
            band_sessions.select(
                F.concat_ws(" ", "app_name", "usage_date", "usage_time", "duration")
            )
        )
    )


def _to_update_rows(
    df: DataFrame, kind: str, start_time_expr: str, line_id_expr: str, amount_expr: str
) -> DataFrame:
    value_columns = named_columns(
        start_time=start_time_expr,
        line_id=f"bigint({line_id_expr})",
        amount=amount_expr,
    )
    return df.select(F.lit(kind).alias("kind"), "app_name", *value_columns)
