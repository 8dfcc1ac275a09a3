"""Streaming jobs driven by the threshold trigger.

Counters are persisted in a state table between batches, and each batch uses the same operators as
the batch queries. Spark's keyed state store would send all of an app store's events through one
task; this design distributes the work even when a single store has a third of the traffic.

Events within a batch are processed in ``seq`` order. Batches are processed in arrival order, with
a warning if that differs from ``seq`` order.
"""

from __future__ import annotations

from abc import abstractmethod
from contextlib import nullcontext
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.plans.store.events import (
    COUNTING_COLUMNS,
    filter_installs_and_uninstalls,
    route_events,
)
from tallyweir.plans.store.firings import (
    COUNTER_KEYS,
    COUNTERS_SCHEMA,
    PER_TYPE_LIST_FILTERS,
    SINGLE_LIST_FILTERS,
    THRESHOLDS,
    app_alerts,
    app_counters,
    app_segment_counts,
    final_counters,
    filter_active_counters,
    build_tally,
    trigger,
    upsert_counters,
)
from tallyweir.streaming.job import ProgressMismatch, StreamJob
from tallyweir.workspace import cached, precomputed, run_concurrently

TRIGGER_COLUMNS = ("seq", "store_name", *COUNTER_KEYS)

TOP_THREE_SCHEMA = (
    "store_name STRING, fire_no BIGINT, place INT, fire_seq BIGINT, "
    "app_id STRING, event_type STRING, total BIGINT"
)
BY_TYPE_SCHEMA = "store_name STRING, fire_no BIGINT, event_type STRING, place INT, app_id STRING, total BIGINT"
LEADERBOARD_SCHEMA = (
    "store_name STRING, event_type STRING, place INT, app_id STRING, total BIGINT, "
    "fire_no BIGINT, fire_seq BIGINT"
)
APP_ALERTS_SCHEMA = (
    "app_id STRING, alert_no BIGINT, alert_seq BIGINT, cause STRING, "
    "top_store STRING, top_store_events BIGINT"
)


class CounterSnapshot:
    """A snapshot of backfilled counters that lets a live job start without replaying history."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def save(self, history: DataFrame) -> None:
        """Backfill the counters. The maximum ``seq`` is written last and acts as the commit marker."""
        final_counters(history).write.parquet(f"{self._path}/counters")
        history.selectExpr("max(seq) AS last_seq").write.parquet(
            f"{self._path}/position"
        )

    def counters(self) -> DataFrame:
        """Read the saved counters."""
        return self._spark.read.schema(COUNTERS_SCHEMA).parquet(
            f"{self._path}/counters"
        )

    def unseen(self, events: DataFrame) -> DataFrame:
        """Return events after the snapshot's last ``seq``, so a live feed can safely overlap it."""
        (last_seq,) = self._spark.read.parquet(f"{self._path}/position").first()
        return events if last_seq is None else events.filter(f"seq > {last_seq}")


@dataclass
class ThresholdJob(StreamJob):
    """A job that fires at the ``installs`` or ``uninstalls`` threshold and persists its counters.

    Counters are hash-partitioned on ``trigger_key`` into ``state_parts`` partitions. A batch reads
    and rewrites only the partitions that contain its keys.
    """

    needs_order = True
    reads = COUNTING_COLUMNS
    trigger_key: ClassVar[str] = "store_name"
    state_parts: ClassVar[int] = 4096

    installs: int = THRESHOLDS["install"]
    uninstalls: int = THRESHOLDS["uninstall"]

    @property
    def thresholds(self) -> dict[str, int]:
        """The trigger thresholds by event type."""
        return {"install": self.installs, "uninstall": self.uninstalls}

    def declare_tables(self) -> None:
        schema = f"{COUNTERS_SCHEMA}, part BIGINT"
        self.counters = self.state_table("counters", schema, partition_by="part")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_installs_and_uninstalls(stream).select(*TRIGGER_COLUMNS)

    def with_part(self, df: DataFrame) -> DataFrame:
        """Add a ``part`` column with each row's state partition."""
        return df.withColumn(
            "part", F.pmod(F.xxhash64(self.trigger_key), self.state_parts)
        )

    def _saved_for(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Read the state partitions that a batch touches, as of the previous batch."""
        partitions = (
            self.counters.partitions_of(self.with_part(events)) if batch_id else ()
        )
        return self.counters.read(partitions, before=batch_id).drop("part")


class RefreshJob(ThresholdJob):
    """Refreshes each store's leaderboards (``lists``), persisting counters between batches."""

    lists = PER_TYPE_LIST_FILTERS

    def first_counters(self) -> DataFrame | None:
        """Return the initial counters for the first batch, if any."""
        return None

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.refresh(batch, batch_id)

    def refresh(self, events: DataFrame, batch_id: int) -> None:
        """Publish the refreshes triggered by a cached batch and save the updated counters."""
        saved_counters = (
            self._saved_for(events, batch_id) if batch_id else self.first_counters()
        )
        with (
            nullcontext()
            if saved_counters is None
            else cached(filter_active_counters(saved_counters, events))
        ) as active_counters:
            tally = build_tally(
                trigger(events, active_counters, self.thresholds), self.lists
            )
            with tally.outcome(fire_seq="seq") as outcome:
                counters = self.with_part(
                    upsert_counters(saved_counters, tally.counters(outcome))
                )
                run_concurrently(
                    self.spark,
                    lambda: self.publish(outcome.filter("place IS NOT NULL"), batch_id),
                    lambda: self.counters.replace(counters, batch_id),
                    lambda: self.check_order(events, batch_id),
                )

    @abstractmethod
    def publish(self, rankings: DataFrame, batch_id: int) -> None:
        """Write the leaderboard refreshes for one batch."""


class TopThreeByTypeJob(RefreshJob):
    """Appends the most installed and most uninstalled apps at each refresh to ``top_three``."""

    def declare_tables(self) -> None:
        super().declare_tables()
        self.refreshes = self.append_table("top_three", BY_TYPE_SCHEMA)

    def publish(self, rankings: DataFrame, batch_id: int) -> None:
        self.refreshes.append(rankings, batch_id)

    def result(self) -> DataFrame:
        return self.refreshes.read()


@dataclass
class TopThreeJob(RefreshJob):
    """Appends a store's top three counters across event types to ``top_three`` at each refresh.

    Set ``snapshot`` to the path of a :class:`CounterSnapshot` to resume from that snapshot.
    """

    lists = SINGLE_LIST_FILTERS

    snapshot: str | None = None

    def __post_init__(self) -> None:
        if self.snapshot and self.thresholds != THRESHOLDS:
            raise ProgressMismatch(
                "a snapshot holds counters for the standard thresholds"
            )
        super().__post_init__()

    def declare_tables(self) -> None:
        super().declare_tables()
        self.history = (
            CounterSnapshot(self.spark, self.snapshot) if self.snapshot else None
        )
        self.refreshes = self.append_table("top_three", TOP_THREE_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = self.history.unseen(stream) if self.history else stream
        return route_events(events).main.select(*TRIGGER_COLUMNS)

    def first_counters(self) -> DataFrame | None:
        return self.history and self.history.counters()

    def publish(self, rankings: DataFrame, batch_id: int) -> None:
        self.refreshes.append(rankings, batch_id)

    def result(self) -> DataFrame:
        return self.refreshes.read()


class LeaderboardJob(RefreshJob):
    """Upserts each store's latest install and uninstall rankings into ``leaderboard`` for serving."""

    def declare_tables(self) -> None:
        super().declare_tables()
        self.leaderboard = self.keyed_table("leaderboard", LEADERBOARD_SCHEMA)

    def publish(self, rankings: DataFrame, batch_id: int) -> None:
        latest = rankings.filter("fire_no = firings")
        merge_keys = ["store_name", "event_type", "place"]
        self.leaderboard.upsert(latest, batch_id, merge_keys, newest="fire_no")

    def result(self) -> DataFrame:
        return self.leaderboard.read()


class AppAlertsJob(ThresholdJob):
    """Runs the trigger per app, across all stores, and appends each alert to ``alerts``."""

    trigger_key = "app_id"
    state_parts = 32

    def declare_tables(self) -> None:
        super().declare_tables()
        self.alerts = self.append_table("alerts", APP_ALERTS_SCHEMA)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            saved_counters = self._saved_for(batch, batch_id)
            app_ids = batch.select("app_id").distinct()
            active_counters = (
                saved_counters.join(app_ids, "app_id", "left_semi")
                if batch_id
                else None
            )
            alert_trigger = trigger(
                batch, active_counters, self.thresholds, self.trigger_key
            )
            with precomputed(app_segment_counts(alert_trigger)) as segment_counts:
                unchanged_counters = saved_counters.join(app_ids, "app_id", "left_anti")
                counters = self.with_part(
                    unchanged_counters.unionByName(app_counters(segment_counts))
                )
                run_concurrently(
                    self.spark,
                    lambda: self.alerts.append(app_alerts(segment_counts), batch_id),
                    lambda: self.counters.replace(counters, batch_id),
                    lambda: self.check_order(batch, batch_id),
                )

    def result(self) -> DataFrame:
        return self.alerts.read()
