"""Streaming and incremental jobs that count errors."""

from __future__ import annotations

import uuid
from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.functions import named_columns
from tallyweir.functions.clock import utc_date
from tallyweir.plans.store.errors import (
    WINDOW_SECONDS,
    error_spikes,
    error_window,
    hourly_error_rates,
    window_counts,
    with_window_ends,
)
from tallyweir.plans.store.events import filter_action_events, filter_error_events
from tallyweir.sinks import KeyedTable
from tallyweir.streaming.job import StreamJob
from tallyweir.streaming.windows import WindowCountJob
from tallyweir.workspace import materialize, run_concurrently

WINDOWS_SCHEMA = (
    "store_name STRING, window_start TIMESTAMP, events BIGINT, errors BIGINT"
)
RATES_SCHEMA = (
    "store_name STRING, hour_start TIMESTAMP, events BIGINT, errors BIGINT, "
    "error_rate DOUBLE, worst_window BIGINT"
)
SPIKES_SCHEMA = (
    "store_name STRING, window_start TIMESTAMP, errors BIGINT, previous_errors BIGINT"
)
ARRIVALS_SCHEMA = "store_name STRING, event_date DATE, window_start TIMESTAMP, arrival_date DATE, errors BIGINT"
DAYS_SCHEMA = (
    "store_name STRING, event_date DATE, errors BIGINT, late_errors BIGINT, "
    "error_windows BIGINT, last_arrival_date DATE"
)


class WatermarkedErrorsJob(WindowCountJob):
    """Counts errors per store and 10s event-time window. All action events advance the watermark."""

    key = "store_name"
    start_column = "window_start"
    count_column = "errors"
    window_seconds = WINDOW_SECONDS

    def ticks(self, stream: DataFrame) -> DataFrame:
        store_if_error = "IF(event_type = 'error', store_name, NULL)"
        return filter_action_events(stream).select(
            *named_columns(store_name=store_if_error, time="event_time")
        )


class ArrivalWindowsTable:
    """A table of event and error counts per store and arrival window, updated on every batch.

    Windows are never closed, so no late data is dropped and no state is held in memory.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = _table_by_arrival_date(spark, path, WINDOWS_SCHEMA)

    def add(self, events: DataFrame, batch_id: int) -> set[str]:
        """Merge a batch's counts into the table and return the affected date partitions."""
        self.table.merge(
            window_counts(events).withColumn("arrival_date", utc_date("window_start")),
            batch_id,
            keys=["store_name", "window_start", "arrival_date"],
            events="sum(events)",
            errors="sum(errors)",
        )
        return self.table.changed_by(batch_id)

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the counts for the given dates, or for all dates by default."""
        return self.table.read(dates)


class WallClockErrorsJob(StreamJob):
    """Maintains error counts per store and ten-second processing-time window in ``errors``.

    An error's arrival time is its micro-batch's start time. Spark checkpoints that timestamp, so a
    retried batch uses the same window. Counts appear immediately, even if the stream goes idle.
    """

    def declare_tables(self) -> None:
        self.errors = ArrivalWindowsTable(self.spark, f"{self.output}/errors")

    def prepare(self, stream: DataFrame) -> DataFrame:
        processing_time = F.current_timestamp().alias("arrival_time")
        return filter_error_events(stream).select(
            "store_name", "event_type", processing_time
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.errors.add(batch, batch_id)

    def result(self) -> DataFrame:
        return with_window_ends(self.errors.read())


class ErrorRateJob(StreamJob):
    """Maintains each store's hourly error rate and peak ten-second error count in ``hourly``."""

    def declare_tables(self) -> None:
        self.windows = ArrivalWindowsTable(self.spark, f"{self.progress}/windows")
        self.hourly = _table_by_arrival_date(
            self.spark, f"{self.output}/hourly", RATES_SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_action_events(stream).select(
            "store_name", "event_type", "arrival_time"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        rates = hourly_error_rates(self.windows.read(self.windows.add(batch, batch_id)))
        self.hourly.replace(
            rates.withColumn("arrival_date", utc_date("hour_start")), batch_id
        )

    def result(self) -> DataFrame:
        return self.hourly.read().drop("arrival_date")


class ErrorSpikesJob(StreamJob):
    """Maintains each store's error spike windows in ``spikes``.

    A late error raises the baseline for later windows and may retract their alerts, even across
    midnight. Each batch therefore recomputes its affected dates and the day after each.
    """

    def declare_tables(self) -> None:
        self.windows = ArrivalWindowsTable(self.spark, f"{self.progress}/windows")
        self.spikes = _table_by_arrival_date(
            self.spark, f"{self.output}/spikes", SPIKES_SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_error_events(stream).select(
            "store_name", "event_type", "arrival_time"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        affected_dates = _with_adjacent_dates(self.windows.add(batch, batch_id), +1)
        spikes = error_spikes(
            self.windows.read(_with_adjacent_dates(affected_dates, -1))
        )
        is_affected_date = F.col("arrival_date").isin(affected_dates)
        self.spikes.replace(spikes.filter(is_affected_date), batch_id, affected_dates)

    def result(self) -> DataFrame:
        return self.spikes.read().drop("arrival_date")


class DailyErrorLoad:
    """Loads errors one arrival date at a time into ``days``, a table partitioned by event date.

    Late errors update the partitions of their event dates. ``arrivals`` stores each load's counts
    per window, so distinct window counts stay exact and a rerun can replace its own rows.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.arrivals = KeyedTable(
            spark, f"{output}/arrivals", ARRIVALS_SCHEMA, "event_date"
        )
        self.days = KeyedTable(spark, f"{output}/days", DAYS_SCHEMA, "event_date")

    def load(self, events: DataFrame, arrival_date: date) -> None:
        """Load the errors that arrived on one UTC date. The load is idempotent."""
        day_start = datetime.combine(arrival_date, time(), UTC)
        arrival_time = F.col("arrival_time")
        self.backfill(
            events.filter(
                (arrival_time >= day_start)
                & (arrival_time < day_start + timedelta(days=1))
            )
        )

    def backfill(self, events: DataFrame) -> None:
        """Load every arrival date, oldest first, scanning the events only once."""
        counts = materialize(
            filter_error_events(events)
            .groupBy(
                "store_name",
                utc_date("event_time").alias("event_date"),
                error_window("event_time"),
                utc_date("arrival_time").alias("arrival_date"),
            )
            .agg(*named_columns(errors="count(*)"))
        )
        for (arrival_date,) in sorted(
            counts.select("arrival_date").distinct().collect()
        ):
            self._load(counts, arrival_date)

    def _load(self, counts: DataFrame, arrival_date: date) -> None:
        load_id = f"{arrival_date}-{uuid.uuid4().hex}"
        is_current_load = F.col("arrival_date") == arrival_date
        new_counts = counts.filter(is_current_load)
        affected_partitions = self.arrivals.partitions_of(new_counts)
        merged_counts = (
            self.arrivals.read(affected_partitions)
            .filter(~is_current_load)
            .unionByName(new_counts)
        )
        daily_totals = merged_counts.groupBy("store_name", "event_date").agg(
            *named_columns(
                errors="sum(errors)",
                late_errors="sum(IF(arrival_date > event_date, errors, 0))",
                error_windows="count(DISTINCT window_start)",
                last_arrival_date="max(arrival_date)",
            )
        )
        run_concurrently(
            counts.sparkSession,
            lambda: self.arrivals.replace(merged_counts, load_id),
            lambda: self.days.replace(daily_totals, load_id),
        )


def _table_by_arrival_date(spark: SparkSession, path: str, schema: str) -> KeyedTable:
    return KeyedTable(spark, path, f"{schema}, arrival_date DATE", "arrival_date")


def _with_adjacent_dates(dates: Collection[str], offset_days: int) -> set[str]:
    return {*dates, *(str(np.datetime64(day) + offset_days) for day in dates)}
