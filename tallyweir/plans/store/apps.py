"""Per-app and per-store reports that are not threshold-triggered."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions import named_columns
from tallyweir.functions.clock import HOUR, utc_date, window_start
from tallyweir.operators.lookup import lookup_join
from tallyweir.operators.ranking import frequent_items, top_k
from tallyweir.plans.store.events import (
    filter_action_events,
    filter_complete_events,
    filter_installs_and_uninstalls,
)
from tallyweir.streaming.job import StreamJob
from tallyweir.workspace import materialize

LEADERBOARD_KEYS = ("store_name", "event_type")

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
SKETCH_BITS = 14

# Tracking this many apps per leaderboard bounds the estimation error at 0.1% of its event count.
TRACKED_APPS = 999
SUMMARY_SCHEMA = (
    "store_name STRING, event_type STRING, app_id STRING, "
    "estimate BIGINT, events BIGINT, slack BIGINT"
)


def all_time_top_three(events: DataFrame) -> DataFrame:
    """Return each store's three most installed and three most uninstalled apps."""
    totals = (
        filter_installs_and_uninstalls(events)
        .groupBy(*LEADERBOARD_KEYS, "app_id")
        .agg(*named_columns(total="count(*)"))
    )
    return top_k(totals, LEADERBOARD_KEYS, "total", "app_id").select(
        *LEADERBOARD_KEYS, "place", "app_id", "total"
    )


def daily_top_three(events: DataFrame) -> DataFrame:
    """Return each leaderboard's daily top three with their previous-day rank, even if below third.

    To avoid ranking a full leaderboard, the previous rank is one plus the number of apps ahead.
    """
    daily_keys = ["store_name", "event_date", "event_type"]
    totals = materialize(
        filter_installs_and_uninstalls(events)
        .withColumn("event_date", utc_date("event_time"))
        .groupBy(*daily_keys, "app_id")
        .agg(*named_columns(total="count(*)"))
    )
    previous_day_totals = totals.selectExpr(
        "store_name",
        "date_add(event_date, 1) AS event_date",
        "event_type",
        "app_id AS rival",
        "total AS rival_total",
    )
    previous_app_totals = previous_day_totals.withColumnsRenamed(
        {"rival": "app_id", "rival_total": "before"}
    )
    top_apps = materialize(
        top_k(totals, daily_keys, "total", "app_id").join(
            previous_app_totals, [*daily_keys, "app_id"], "left"
        )
    )
    entry_columns = [*daily_keys, "place", "app_id", "total"]
    previously_ranked = (
        lookup_join(previous_day_totals, top_apps, daily_keys, spread_by="rival")
        .filter("rival_total > before OR (rival_total = before AND rival <= app_id)")
        .groupBy(*entry_columns)
        .agg(*named_columns(previous_place="int(count(*))"))
    )
    new_entries = top_apps.filter("before IS NULL").select(*entry_columns)
    return previously_ranked.unionByName(new_entries, allowMissingColumns=True)


def app_funnel(events: DataFrame) -> DataFrame:
    """Count events by type per store and app, with installs per view and uninstall rate."""
    event_counts = (
        filter_complete_events(events)
        .groupBy("store_name", "app_id")
        .agg(
            *named_columns(
                page_views="count_if(event_type = 'page_view')",
                installs="count_if(event_type = 'install')",
                uninstalls="count_if(event_type = 'uninstall')",
                errors="count_if(event_type = 'error')",
                events="count(*)",
            )
        )
    )
    return event_counts.selectExpr(
        "* EXCEPT (events)",
        "events - page_views - installs - uninstalls - errors AS other_events",
        "try_divide(installs, page_views) AS install_rate",
        "try_divide(uninstalls, installs) AS uninstall_rate",
    )


def net_installs(events: DataFrame) -> DataFrame:
    """Compute the hourly running total of installs minus uninstalls per store and app."""
    hourly_counts = (
        filter_installs_and_uninstalls(events)
        .groupBy(
            "store_name", "app_id", window_start("event_time", HOUR).alias("hour_start")
        )
        .agg(
            *named_columns(
                installs="count_if(event_type = 'install')",
                uninstalls="count_if(event_type = 'uninstall')",
            )
        )
    )
    cumulative_window = Window.partitionBy("app_id", "store_name").orderBy("hour_start")
    return hourly_counts.withColumn(
        "net_total", F.expr("sum(installs - uninstalls)").over(cumulative_window)
    )


def estimate_distinct_apps(events: DataFrame) -> DataFrame:
    """Estimate distinct apps per store, day and event type, to size the persisted counter state."""
    # Hash the app ID because the sketch ignores empty strings.
    distinct_apps_sql = (
        f"hll_sketch_estimate(hll_sketch_agg(xxhash64(app_id), {SKETCH_BITS}))"
    )
    return (
        filter_action_events(events)
        .groupBy("store_name", utc_date("event_time").alias("event_date"), "event_type")
        .agg(*named_columns(events="count(*)", apps=distinct_apps_sql))
    )


@dataclass
class FrequentAppsJob(StreamJob):
    """Estimates a stream's all-time top three apps from a fixed-size frequent-items ``summary``."""

    tracked_apps: int = TRACKED_APPS

    def declare_tables(self) -> None:
        self.summary = self.keyed_table("summary", SUMMARY_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_installs_and_uninstalls(stream).select(
            *LEADERBOARD_KEYS, "app_id"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        previous_summary = self.summary.read(before=batch_id)
        summary = frequent_items(
            previous_summary, batch, LEADERBOARD_KEYS, "app_id", self.tracked_apps
        )
        self.summary.replace(summary, batch_id)

    def result(self) -> DataFrame:
        top_apps = top_k(self.summary.read(), LEADERBOARD_KEYS, "estimate", "app_id")
        return top_apps.select(
            *LEADERBOARD_KEYS, "place", "app_id", "estimate", "events"
        )
