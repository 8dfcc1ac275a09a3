"""App-store reports and jobs that run on the ``store_events`` table in a data directory.

Events missing a store, app, type or event time are skipped unless a query says otherwise. Jobs
write to a new directory in the cluster's shared storage, and results are read back from there.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyweir.plans.store import (
    anomalies,
    apps,
    delivery,
    errors,
    firings,
    messages,
    spellings,
)
from tallyweir.plans.store.error_jobs import (
    DailyErrorLoad,
    ErrorRateJob,
    ErrorSpikesJob,
    WallClockErrorsJob,
    WatermarkedErrorsJob,
)
from tallyweir.plans.store.event_jobs import (
    EventIngestJob,
    EventMergeJob,
    EventRoutingJob,
)
from tallyweir.plans.store.events import (
    COUNTING_COLUMNS,
    filter_action_events,
    truncate_before_latest_day,
    filter_error_events,
)
from tallyweir.plans.store.firing_jobs import (
    AppAlertsJob,
    CounterSnapshot,
    LeaderboardJob,
    TopThreeByTypeJob,
    TopThreeJob,
)
from tallyweir.plans.store.metrics_job import AppStoreLiveJob, AppStoreMetricsJob
from tallyweir.plans.store.retention import RetentionJob
from tallyweir.sinks.text import write_messages
from tallyweir.sources.tables import STORE_EVENTS
from tallyweir.streaming.replay import (
    load_in_batches,
    replay,
    stream_in_order,
    stream_table,
)
from tallyweir.workspace import unique_folder_path


def app_store_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job: top-three refreshes and ten-second error counts from one stream."""
    return stream_table(AppStoreMetricsJob, spark, STORE_EVENTS, data_dir)


def app_store_live_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job on processing time and return its refreshes and reported error totals."""
    events = STORE_EVENTS.read(spark, data_dir).drop("arrival_time")
    return stream_in_order(
        AppStoreLiveJob.in_new_folder(spark), events, "seq", least_batches=2
    )


def store_events_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream by event date, quarantine incomplete events, and report row counts."""
    return stream_table(EventIngestJob, spark, STORE_EVENTS, data_dir)


def store_events_routed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop page views and route the remaining events to the error or main output."""
    return stream_table(EventRoutingJob, spark, STORE_EVENTS, data_dir)


def store_events_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally deduplicate the feed into one row per event, with its delivery count."""
    return load_in_batches(EventMergeJob, STORE_EVENTS.read(spark, data_dir), "seq")


def store_events_retention(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 2, 29)
) -> DataFrame:
    """Ingest the feed in batches, rolling up events before ``cutoff`` into counters."""
    return load_in_batches(
        RetentionJob, STORE_EVENTS.read(spark, data_dir), "seq", cutoff=cutoff
    )


def store_fire_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the events at which a store reaches the threshold of 100 installs or 50 uninstalls."""
    return firings.fire_points(STORE_EVENTS.read(spark, data_dir))


def store_fire_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the increments and running totals of each store's counters per refresh."""
    return firings.fire_histogram(STORE_EVENTS.read(spark, data_dir))


def store_top_three_on_fire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's top three counters at every refresh from stored events."""
    return firings.top_three(STORE_EVENTS.read(spark, data_dir))


def store_top_three_event_time_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the refreshes in event-time order to remove the effect of network delay."""
    return firings.top_three_by_event_time(STORE_EVENTS.read(spark, data_dir))


def store_top_three_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the refreshes after deduplication, so duplicates don't affect counts or triggers."""
    return firings.top_three_deduplicated(STORE_EVENTS.read(spark, data_dir))


def store_top_three_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the refreshes into a feed of rank changes."""
    return firings.top_three_changes(STORE_EVENTS.read(spark, data_dir))


def store_errors_per_firing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the elapsed time and error count between consecutive refreshes."""
    return firings.errors_per_firing(STORE_EVENTS.read(spark, data_dir))


def store_top_three_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the refreshes over three runs, stopping and restarting the job between them."""
    return replay(
        TopThreeJob, STORE_EVENTS.read(spark, data_dir).select(*COUNTING_COLUMNS), "seq"
    )


def store_top_three_by_type_on_fire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the three most installed and three most uninstalled apps at every refresh."""
    return stream_table(TopThreeByTypeJob, spark, STORE_EVENTS, data_dir)


def store_leaderboard_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each store's install and uninstall rankings into a serving table over three runs."""
    return replay(
        LeaderboardJob,
        STORE_EVENTS.read(spark, data_dir).select(*COUNTING_COLUMNS),
        "seq",
    )


def store_counter_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and save a counter snapshot for bootstrapping a live top-three job."""
    snapshot = CounterSnapshot(spark, unique_folder_path(spark, "counter-snapshot"))
    snapshot.save(STORE_EVENTS.read(spark, data_dir))
    return snapshot.counters()


def store_top_three_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill up to the latest arrival day, and stream that day's refreshes from the snapshot."""
    path = unique_folder_path(spark, "counter-snapshot")
    CounterSnapshot(spark, path).save(
        truncate_before_latest_day(STORE_EVENTS.read(spark, data_dir))
    )
    return stream_table(TopThreeJob, spark, STORE_EVENTS, data_dir, snapshot=path)


def app_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on every 100 installs or 50 uninstalls of an app, with the top contributing store."""
    return stream_table(AppAlertsJob, spark, STORE_EVENTS, data_dir)


def store_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the refreshes and error counts as text files, and return the messages."""
    lines = messages.report_lines(STORE_EVENTS.read(spark, data_dir))
    return write_messages(lines, unique_folder_path(spark, "store-report"))


def store_errors_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each store's errors per ten-second event-time window, including late events."""
    return errors.errors_by_event_time(STORE_EVENTS.read(spark, data_dir))


def store_errors_for_store(
    spark: SparkSession, data_dir: str, store: str = "ZorvaStore"
) -> DataFrame:
    """Compute one store's share of the errors in each ten-second arrival-time window."""
    return errors.errors_of_store(STORE_EVENTS.read(spark, data_dir), store)


def store_errors_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each store's errors per ten-second window, zero-filling windows with no errors."""
    return errors.errors_zero_filled(STORE_EVENTS.read(spark, data_dir))


def store_errors_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream error counts per ten-second event-time window, with a one-second watermark delay."""
    events = filter_action_events(STORE_EVENTS.read(spark, data_dir)).select(
        *COUNTING_COLUMNS
    )
    return stream_in_order(WatermarkedErrorsJob.in_new_folder(spark), events, "seq")


def store_errors_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream error counts per ten-second processing-time window."""
    events = filter_error_events(STORE_EVENTS.read(spark, data_dir)).select(
        *COUNTING_COLUMNS
    )
    return stream_in_order(WallClockErrorsJob.in_new_folder(spark), events, "seq")


def store_error_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each store's hourly error rate and peak ten-second window."""
    return stream_table(ErrorRateJob, spark, STORE_EVENTS, data_dir)


def store_error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream alerts for windows whose error count spikes above the trailing five-minute baseline."""
    return stream_table(ErrorSpikesJob, spark, STORE_EVENTS, data_dir)


def store_error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent error windows into incidents per store and app."""
    return errors.error_incidents(STORE_EVENTS.read(spark, data_dir))


def store_error_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each error window against the expected count for the store's traffic and the hour."""
    return anomalies.error_anomalies(STORE_EVENTS.read(spark, data_dir))


def store_errors_day_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily error counts by arrival day, correcting earlier days for late-arriving errors."""
    daily_load = DailyErrorLoad(spark, unique_folder_path(spark, "daily-errors"))
    daily_load.backfill(STORE_EVENTS.read(spark, data_dir))
    return daily_load.days.read()


def store_top_three_all_time_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's all-time most installed and most uninstalled apps."""
    return apps.all_time_top_three(STORE_EVENTS.read(spark, data_dir))


def store_top_three_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream approximate install and uninstall rankings with a fixed number of counters per store."""
    return stream_table(apps.FrequentAppsJob, spark, STORE_EVENTS, data_dir)


def store_top_three_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily install and uninstall rankings, with each app's rank on the previous day."""
    return apps.daily_top_three(STORE_EVENTS.read(spark, data_dir))


def store_app_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot event counts by type for each store and app, and compute funnel rates."""
    return apps.app_funnel(STORE_EVENTS.read(spark, data_dir))


def store_app_net_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly net installs per store and app."""
    return apps.net_installs(STORE_EVENTS.read(spark, data_dir))


def store_distinct_apps_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct apps per store, day and event type."""
    return apps.estimate_distinct_apps(STORE_EVENTS.read(spark, data_dir))


def store_arrival_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far out of order each store's events arrive."""
    return delivery.event_time_lag(STORE_EVENTS.read(spark, data_dir))


def store_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each store's delivery delay."""
    return delivery.delay_quantiles(STORE_EVENTS.read(spark, data_dir))


def store_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List misspelled store names and event types that the metrics treat as distinct values."""
    return spellings.find_spelling_variants(STORE_EVENTS.read(spark, data_dir))
