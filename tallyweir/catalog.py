"""Registry of the batch queries and streaming jobs that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyweir.plans.comments import jobs as comment_jobs
from tallyweir.plans.comments import queries as comment_queries
from tallyweir.plans.phone import csv_jobs as phone_csv_jobs
from tallyweir.plans.phone import jobs as phone_jobs
from tallyweir.plans.phone import queries as phone_queries
from tallyweir.plans.store import (
    apps,
    error_jobs,
    event_jobs,
    firing_jobs,
    metrics_job,
    retention,
)
from tallyweir.plans.store import queries as store_queries
from tallyweir.plans.strict_load import queries as load_queries
from tallyweir.sources.tables import (
    COMMENT_LINES,
    FORUM_COMMENTS,
    PHONE_LINES,
    PHONE_USAGE,
    STORE_EVENTS,
    Table,
)
from tallyweir.streaming.job import StreamJob

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (store_queries, comment_queries, phone_queries, load_queries)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
}


class JobSpec(NamedTuple):
    """A streaming job class and its source table."""

    job: type[StreamJob]
    reads: Table


JOBS = {
    "app-store": JobSpec(metrics_job.AppStoreMetricsJob, STORE_EVENTS),
    "app-store-live": JobSpec(metrics_job.AppStoreLiveJob, STORE_EVENTS),
    "store-ingest": JobSpec(event_jobs.EventIngestJob, STORE_EVENTS),
    "store-routing": JobSpec(event_jobs.EventRoutingJob, STORE_EVENTS),
    "store-merge": JobSpec(event_jobs.EventMergeJob, STORE_EVENTS),
    "store-retention": JobSpec(retention.RetentionJob, STORE_EVENTS),
    "store-top-three": JobSpec(firing_jobs.TopThreeJob, STORE_EVENTS),
    "store-top-three-by-type": JobSpec(firing_jobs.TopThreeByTypeJob, STORE_EVENTS),
    "store-leaderboard": JobSpec(firing_jobs.LeaderboardJob, STORE_EVENTS),
    "store-app-alerts": JobSpec(firing_jobs.AppAlertsJob, STORE_EVENTS),
    "store-frequent-apps": JobSpec(apps.FrequentAppsJob, STORE_EVENTS),
    "store-errors": JobSpec(error_jobs.WatermarkedErrorsJob, STORE_EVENTS),
    "store-errors-wall-clock": JobSpec(error_jobs.WallClockErrorsJob, STORE_EVENTS),
    "store-error-rate": JobSpec(error_jobs.ErrorRateJob, STORE_EVENTS),
    "store-error-spikes": JobSpec(error_jobs.ErrorSpikesJob, STORE_EVENTS),
    "comments": JobSpec(comment_jobs.AcronymCommentsJob, COMMENT_LINES),
    "comments-live": JobSpec(comment_jobs.CommentsLiveJob, COMMENT_LINES),
    "comments-ingest": JobSpec(comment_jobs.CommentIngestJob, COMMENT_LINES),
    "comments-daily-counts": JobSpec(comment_jobs.AcronymCountsJob, FORUM_COMMENTS),
    "comments-running-counts": JobSpec(comment_jobs.RunningCountsJob, FORUM_COMMENTS),
    "comments-hardware": JobSpec(comment_jobs.HardwareCopyJob, FORUM_COMMENTS),
    "comments-hardware-peaks": JobSpec(comment_jobs.HardwarePeaksJob, FORUM_COMMENTS),
    "phone": JobSpec(phone_csv_jobs.PhoneUsageJob, PHONE_LINES),
    "phone-live": JobSpec(phone_csv_jobs.PhoneLiveJob, PHONE_LINES),
    "phone-ingest": JobSpec(phone_csv_jobs.PhoneIngestJob, PHONE_LINES),
    "phone-normalize": JobSpec(phone_jobs.NormalizeJob, PHONE_USAGE),
    "phone-band": JobSpec(phone_jobs.TargetBandJob, PHONE_USAGE),
    "phone-hourly": JobSpec(phone_jobs.HourlySessionsJob, PHONE_USAGE),
    "phone-totals": JobSpec(phone_jobs.AppTotalsJob, PHONE_USAGE),
    "phone-running-totals": JobSpec(phone_jobs.RunningUsageJob, PHONE_USAGE),
    "phone-quota-alerts": JobSpec(phone_jobs.QuotaAlertsJob, PHONE_USAGE),
}
