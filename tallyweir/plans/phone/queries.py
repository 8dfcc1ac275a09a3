"""Phone reports and jobs that read ``phone_usage`` or ``phone_lines`` from a data directory.

Screen rows and rows with an invalid date, time or duration do not count as sessions. Jobs write to
a new directory on the cluster's shared storage, and their results are read back from there.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyweir.plans.phone import late_sessions, models, usage
from tallyweir.plans.phone.csv_jobs import PhoneIngestJob, PhoneLiveJob, PhoneUsageJob
from tallyweir.plans.phone.jobs import (
    AppTotalsJob,
    HourlySessionsJob,
    NormalizeJob,
    QuotaAlertsJob,
    RunningUsageJob,
    TargetBandJob,
)
from tallyweir.sinks.text import write_messages
from tallyweir.sources.tables import PHONE_LINES, PHONE_USAGE
from tallyweir.streaming.replay import load_once, replay, stream_in_order, stream_table
from tallyweir.workspace import unique_folder_path


def phone_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from CSV lines to hourly counts, totals and target-band sessions."""
    return stream_table(PhoneUsageJob, spark, PHONE_LINES, data_dir)


def phone_usage_live_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full pipeline, emitting updated totals, closed hours and target-band sessions."""
    lines = PHONE_LINES.read(spark, data_dir)
    return stream_in_order(
        PhoneLiveJob.in_new_folder(spark), lines, "line_id", least_batches=2
    )


def phone_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV lines into a sessions table and return the status of each line."""
    return stream_table(PhoneIngestJob, spark, PHONE_LINES, data_dir)


def phone_usage_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw text into typed sessions and quarantine invalid rows."""
    return load_once(NormalizeJob, PHONE_USAGE.read(spark, data_dir))


def phone_usage_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check data quality before a run by counting invalid rows per app and rejection reason."""
    return usage.quality_report(PHONE_USAGE.read(spark, data_dir))


def phone_target_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all sessions to the main output and return raw rows for 30 to 60 minute sessions."""
    return load_once(TargetBandJob, PHONE_USAGE.read(spark, data_dir))


def phone_usage_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per app and hour, including late arrivals."""
    return usage.hourly_sessions(PHONE_USAGE.read(spark, data_dir))


def phone_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly counts as text files and return the messages."""
    lines = usage.hourly_messages(phone_usage_hourly(spark, data_dir))
    return write_messages(lines, unique_folder_path(spark, "phone-report"))


def phone_usage_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream hourly session counts with a one-second watermark delay."""
    job = HourlySessionsJob.in_new_folder(spark)
    return stream_in_order(job, PHONE_USAGE.read(spark, data_dir), "seq")


def phone_hourly_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the on-time hourly counts, then merge in late-arriving sessions."""
    correction = late_sessions.LateCorrection(
        spark, unique_folder_path(spark, "late-correction")
    )
    correction.publish(PHONE_USAGE.read(spark, data_dir))
    correction.merge_late()
    return correction.hourly.read()


def phone_watermark_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly stream's potential data loss at watermark delays of 1s, 1m, 1h and 1d."""
    return late_sessions.watermark_loss(PHONE_USAGE.read(spark, data_dir))


def phone_usage_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each app's usage in seconds over the whole log."""
    return usage.app_totals(PHONE_USAGE.read(spark, data_dir))


def phone_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert app totals over three incremental loads, restarting the job between them."""
    return replay(AppTotalsJob, PHONE_USAGE.read(spark, data_dir), "seq")


def phone_usage_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a changelog with the app's running total after each session."""
    return stream_table(RunningUsageJob, spark, PHONE_USAGE, data_dir)


def phone_usage_quota_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert each time an app accumulates another hour of usage."""
    return stream_table(QuotaAlertsJob, spark, PHONE_USAGE, data_dir)


def phone_app_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per app with total usage, session counts by duration and peak hour."""
    return usage.app_summary(PHONE_USAGE.read(spark, data_dir))


def phone_daily_top_three(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top three apps by usage time."""
    return usage.daily_top_three(PHONE_USAGE.read(spark, data_dir))


def phone_day_part_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each app's usage by day part."""
    return usage.day_part_usage(PHONE_USAGE.read(spark, data_dir))


def phone_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate session count and duration per app and day, with all subtotals."""
    return usage.usage_rollup(PHONE_USAGE.read(spark, data_dir))


def phone_hourly_busy_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each session's duration across the hours it overlaps."""
    return usage.hourly_busy_seconds(PHONE_USAGE.read(spark, data_dir))


def phone_duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p90 and p99 session durations per app."""
    return usage.duration_quantiles(PHONE_USAGE.read(spark, data_dir))


def phone_app_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster apps by their hour-of-day usage profiles."""
    return models.cluster_usage_profiles(PHONE_USAGE.read(spark, data_dir))


def phone_hourly_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 3, 11),
    half_life_weeks: int = models.HALF_LIFE_WEEKS,
) -> DataFrame:
    """Return forecast and actual hourly sessions per app for the week starting at ``cutoff``."""
    return models.forecast_hourly_sessions(
        PHONE_USAGE.read(spark, data_dir), cutoff, half_life_weeks
    )
