"""End-to-end app-store metrics jobs, using either recorded arrival time or processing time."""

from __future__ import annotations

import time
from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions import named_columns
from tallyweir.plans.store.error_jobs import ArrivalWindowsTable
from tallyweir.plans.store.errors import WINDOW_SECONDS
from tallyweir.plans.store.event_jobs import QUARANTINE_SCHEMA
from tallyweir.plans.store.events import (
    IS_COMPLETE,
    filter_error_events,
    filter_incomplete_events,
)
from tallyweir.plans.store.firing_jobs import TopThreeJob
from tallyweir.plans.store.firings import COUNTER_KEYS
from tallyweir.plans.store.messages import (
    format_error_messages,
    format_leaderboard_messages,
)
from tallyweir.streaming.closing import WindowClosingJob
from tallyweir.workspace import precomputed, run_concurrently


class StoreMetricsJob(TopThreeJob):
    """Reads each batch once to refresh leaderboards, count errors and quarantine invalid events."""

    writes_text = True
    reads = ("*",)

    def declare_tables(self) -> None:
        super().declare_tables()
        self.quarantine = self.append_table("quarantine", QUARANTINE_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        relevant_events = stream.filter(
            f"NOT ({IS_COMPLETE}) OR event_type != 'page_view'"
        )
        return relevant_events.withColumn(
            "event_id", F.expr(f"IF({IS_COMPLETE}, NULL, event_id)")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with precomputed(batch):
            leaderboard_events = super().prepare(batch)
            run_concurrently(
                self.spark,
                lambda: self.refresh(leaderboard_events, batch_id),
                lambda: self.count_errors(filter_error_events(batch), batch_id),
                lambda: self.quarantine.append(
                    filter_incomplete_events(batch), batch_id
                ),
            )

    @abstractmethod
    def count_errors(self, errors: DataFrame, batch_id: int) -> None:
        """Add one batch's errors to the windowed counts."""


class AppStoreMetricsJob(StoreMetricsJob):
    """Computes top-three refreshes and ten-second error counts from one event stream.

    ``top_three`` receives each store's top three counters after every 100 installs or 50
    uninstalls. ``errors`` holds each store's error counts per ten-second arrival-time window, up
    to the latest window. ``quarantine`` receives events missing a required field, and ``text``
    receives every refresh and every count updated by a batch. A missing arrival time defaults to
    the batch start time.
    """

    def declare_tables(self) -> None:
        super().declare_tables()
        self.errors = ArrivalWindowsTable(self.spark, f"{self.output}/errors")

    def prepare(self, stream: DataFrame) -> DataFrame:
        arrival_time = F.coalesce("arrival_time", F.current_timestamp())
        return super().prepare(stream).withColumn("arrival_time", arrival_time)

    def count_errors(self, errors: DataFrame, batch_id: int) -> None:
        self.errors.add(errors, batch_id)

    def result(self) -> DataFrame:
        """Return the union of refreshes and error counts, labeled by ``kind``."""
        rankings = self.refreshes.read().selectExpr("'top3' AS kind", "*")
        errors = self.errors.read().selectExpr(
            "'errors' AS kind", "errors AS total", "*"
        )
        return rankings.unionByName(errors, allowMissingColumns=True).select(
            "kind",
            "store_name",
            "window_start",
            "fire_no",
            "place",
            *COUNTER_KEYS,
            "total",
        )

    def news(self, batch_id: int) -> DataFrame:
        leaderboard_messages = format_leaderboard_messages(
            self.refreshes.read(batch_id)
        )
        return _sort_messages(
            leaderboard_messages.union(
                format_error_messages(self.errors.table.rows_changed_by(batch_id))
            )
        )


class AppStoreLiveJob(WindowClosingJob, StoreMetricsJob):
    """Computes metrics for events without an arrival time, windowing errors by processing time.

    ``top_three`` and ``quarantine`` are the same as in :class:`AppStoreMetricsJob`.
    ``closed_windows`` receives each store's error count per ten-second window, emitted once after
    the window closes. ``text`` receives every refresh and every closed window.
    """

    key = "store_name"
    start_column = "window_start"
    count_column = "errors"

    _open_until = float("inf")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return super().prepare(stream.drop("arrival_time"))

    def count_errors(self, errors: DataFrame, batch_id: int) -> None:
        flushed_windows = self.closed.read(f"{batch_id - 1}-end")
        (window_start,) = flushed_windows.selectExpr(
            "unix_seconds(max(window_start))"
        ).first()
        # Don't reopen a window that was closed early when a previous run ended.
        earliest_start = 0 if window_start is None else window_start + WINDOW_SECONDS
        time.sleep(min(max(earliest_start - time.time(), 0), WINDOW_SECONDS))
        window_start = max(
            int(time.time()) // WINDOW_SECONDS * WINDOW_SECONDS, earliest_start
        )
        windowed_errors = errors.withColumn(
            "window_start", F.timestamp_seconds(F.lit(window_start))
        )
        self.count_in(windowed_errors, batch_id, window_start)
        self._open_until = window_start + WINDOW_SECONDS

    def while_idle(self) -> None:
        if time.time() >= self._open_until:
            self._open_until = float("inf")
            self.finish()

    def window_messages(self, windows: DataFrame) -> DataFrame:
        return format_error_messages(windows)

    def news(self, batch_id: int) -> DataFrame:
        leaderboard_messages = format_leaderboard_messages(
            self.refreshes.read(batch_id)
        )
        return _sort_messages(
            leaderboard_messages.union(
                format_error_messages(self.closed.read(batch_id))
            )
        )

    def result(self) -> DataFrame:
        """Return one message per refresh and each store's total errors across closed windows."""
        leaderboard_messages = format_leaderboard_messages(
            self.refreshes.read()
        ).withColumnRenamed("tick", "fire_no")
        errors = (
            self.closed.read()
            .groupBy("store_name")
            .agg(*named_columns(errors="sum(errors)"))
        )
        return leaderboard_messages.unionByName(
            errors.withColumn("kind", F.lit("errors")), True
        )


def _sort_messages(messages: DataFrame) -> DataFrame:
    return messages.orderBy(F.desc("kind"), "tick", "store_name")
