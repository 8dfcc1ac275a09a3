"""Streaming jobs over the usage log.

Order-sensitive jobs process batches in arrival order, and rows within a batch in ``seq`` order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions import named_columns
from tallyweir.functions.clock import HOUR
from tallyweir.operators.lookup import lookup_join
from tallyweir.operators.routing import copy_to_side_output
from tallyweir.operators.running import with_running_aggregates
from tallyweir.operators.slicing import slice_hot_keys
from tallyweir.operators.trigger import Trigger
from tallyweir.plans.phone.sessions import IS_IN_BAND, parse_usage, sessions
from tallyweir.plans.phone.usage import USAGE_AGGREGATES
from tallyweir.sources.csv_files import IS_BAD
from tallyweir.sources.tables import PHONE_USAGE
from tallyweir.streaming.job import AggregatingJob, StreamJob
from tallyweir.streaming.windows import WindowCountJob
from tallyweir.workspace import cached, precomputed, run_concurrently

QUOTA_SECONDS = HOUR

SESSION_SCHEMA = (
    "seq BIGINT, app_name STRING, start_time TIMESTAMP, duration_seconds BIGINT"
)
REJECTED_SCHEMA = f"{PHONE_USAGE.schema}, reason STRING"
TOTALS_SCHEMA = (
    "app_name STRING, total_seconds BIGINT, sessions BIGINT, last_seq BIGINT"
)
CHANGES_SCHEMA = (
    "seq BIGINT, app_name STRING, first_time TIMESTAMP, running_seconds BIGINT"
)
RUNNING_STATE_SCHEMA = "app_name STRING, start_time TIMESTAMP, duration_seconds BIGINT"
QUOTA_STATE_SCHEMA = (
    "app_name STRING, duration_seconds BIGINT, sessions BIGINT, alerts BIGINT"
)
ALERTS_SCHEMA = "app_name STRING, alert_no BIGINT, alert_seq BIGINT, total_seconds BIGINT, sessions BIGINT"


class NormalizeJob(StreamJob):
    """Writes typed rows to ``sessions`` and invalid rows to ``quarantine``; drops screen events."""

    def declare_tables(self) -> None:
        self.sessions = self.append_table("sessions", SESSION_SCHEMA, rebalance=False)
        self.quarantine = self.append_table("quarantine", REJECTED_SCHEMA)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        rejected = (
            parse_usage(batch).filter(IS_BAD).withColumnRenamed("status", "reason")
        )
        run_concurrently(
            self.spark,
            lambda: self.sessions.append(sessions(batch), batch_id),
            lambda: self.quarantine.append(rejected, batch_id),
        )

    def result(self) -> DataFrame:
        return self.sessions.read()


class TargetBandJob(StreamJob):
    """Writes all sessions to ``sessions``, and raw rows for 30-60 minute sessions to ``band``."""

    def declare_tables(self) -> None:
        self.sessions = self.append_table("sessions", SESSION_SCHEMA, rebalance=False)
        self.band = self.append_table("band", PHONE_USAGE.schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return sessions(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        all_sessions, band_sessions = copy_to_side_output(batch, F.expr(IS_IN_BAND))
        run_concurrently(
            self.spark,
            lambda: self.sessions.append(all_sessions, batch_id),
            lambda: self.band.append(band_sessions, batch_id),
        )

    def result(self) -> DataFrame:
        return self.band.read()


class HourlySessionsJob(WindowCountJob):
    """Counts sessions per app in hourly tumbling windows, closed by the watermark."""

    key = "app_name"
    start_column = "hour_start"
    count_column = "sessions"
    window_seconds = HOUR

    def ticks(self, stream: DataFrame) -> DataFrame:
        return sessions(stream).selectExpr("app_name", "start_time AS time")


class AppTotalsJob(AggregatingJob):
    """Upserts each app's total usage in seconds into ``totals``. The state is one row per app."""

    def declare_tables(self) -> None:
        self.totals = self.keyed_table("totals", TOTALS_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            sessions(stream)
            .groupBy("app_name")
            .agg(*named_columns(**USAGE_AGGREGATES, last_seq="max(seq)"))
        )

    def has(self, batch_id: int) -> bool:
        return self.totals.has(batch_id)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.totals.upsert(batch, batch_id, ["app_name"], newest="sessions")

    def result(self) -> DataFrame:
        return self.totals.read()


class RunningUsageJob(StreamJob):
    """Appends an app's running total to ``changes`` for each session.

    The state aggregates each app's history into one session row that sorts before the next batch.
    """

    needs_order = True

    def declare_tables(self) -> None:
        self.changes = self.append_table("changes", CHANGES_SCHEMA, rebalance=False)
        self.so_far = self.state_table("so_far", RUNNING_STATE_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return sessions(stream).select(
            "seq", "app_name", "start_time", "duration_seconds"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with precomputed(batch):
            combined = batch.unionByName(
                self.so_far.read(before=batch_id), allowMissingColumns=True
            )
            first_time_expr = "coalesce(max(IF(seq IS NULL, start_time, NULL)), min_by(start_time, seq))"
            aggregates = named_columns(
                start_time=first_time_expr, duration_seconds="sum(duration_seconds)"
            )
            run_concurrently(
                self.spark,
                lambda: self.so_far.replace(
                    combined.groupBy("app_name").agg(*aggregates), batch_id
                ),
                lambda: self.check_order(batch, batch_id),
            )

            sliced = slice_hot_keys(combined, ["app_name"], ["seq"])
            running_totals = with_running_aggregates(
                sliced, running_seconds=("sum", "duration_seconds")
            )
            first_times = self.so_far.read().selectExpr(
                "app_name", "start_time AS first_time"
            )
            changes = lookup_join(
                running_totals.filter("seq IS NOT NULL"),
                first_times,
                ["app_name"],
                "seq",
            )
            self.changes.append(changes, batch_id)

    def result(self) -> DataFrame:
        return self.changes.read()


@dataclass
class QuotaAlertsJob(StreamJob):
    """Appends to ``alerts`` each time an app accumulates another ``quota_seconds`` of usage."""

    needs_order = True

    quota_seconds: int = QUOTA_SECONDS

    def declare_tables(self) -> None:
        self.alerts = self.append_table("alerts", ALERTS_SCHEMA)
        self.gathered = self.state_table("gathered", QUOTA_STATE_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return sessions(stream).selectExpr(
            "seq", "app_name", "duration_seconds", "1L AS sessions"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        combined = batch.unionByName(
            self.gathered.read(before=batch_id), allowMissingColumns=True
        )
        with cached(combined):
            numbered = Trigger(
                slice_hot_keys(combined, ["app_name"], ["seq"]),
                {"duration_seconds": self.quota_seconds},
                earlier_firings="alerts",
            ).numbered("duration_seconds", "sessions")
            quota_windows = numbered.groupBy("app_name", "fire_no", "firings").agg(
                *named_columns(
                    seq="max(seq)",
                    seconds="sum(duration_seconds)",
                    sessions="sum(sessions)",
                )
            )
            with precomputed(quota_windows):
                run_concurrently(
                    self.spark,
                    lambda: self._publish(quota_windows, batch_id),
                    lambda: self.check_order(combined, batch_id),
                )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _publish(self, quota_windows: DataFrame, batch_id: int) -> None:
        alerts = quota_windows.filter("fire_no <= firings").withColumnsRenamed(
            {"fire_no": "alert_no", "seq": "alert_seq", "seconds": "total_seconds"}
        )
        new_state = quota_windows.groupBy("app_name").agg(
            *named_columns(
                duration_seconds="sum(IF(fire_no > firings, seconds, 0))",
                sessions="sum(IF(fire_no > firings, sessions, 0))",
                alerts="max(firings)",
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.alerts.append(alerts, batch_id),
            lambda: self.gathered.replace(new_state, batch_id),
        )
