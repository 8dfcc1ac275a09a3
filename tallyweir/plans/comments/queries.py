"""Comment reports and jobs that read ``forum_comments`` or ``comment_lines`` from a data directory.

Rows without a valid timestamp are skipped unless a query states otherwise. Jobs write to a new
directory on the cluster's shared storage, and their results are read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.plans.comments import acronyms, activity, leaders
from tallyweir.plans.comments.jobs import (
    AcronymCommentsJob,
    AcronymCountsJob,
    CommentIngestJob,
    CommentsLiveJob,
    HardwareCopyJob,
    HardwarePeaksJob,
    RunningCountsJob,
)
from tallyweir.plans.comments.purge import CommentArchive
from tallyweir.sources.tables import COMMENT_LINES, FORUM_COMMENTS
from tallyweir.streaming.replay import load_in_batches, stream_in_order, stream_table
from tallyweir.workspace import unique_folder_path


def acronym_comments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end job from CSV lines to daily acronym counts and Hardware activity."""
    return stream_table(AcronymCommentsJob, spark, COMMENT_LINES, data_dir)


def acronym_comments_live_job(
    spark: SparkSession, data_dir: str, zone: str = "Europe/Berlin"
) -> DataFrame:
    """Run the end-to-end job in local time, emitting a changelog row for each valid line."""
    job = CommentsLiveJob.in_new_folder(spark, zone=zone)
    return stream_in_order(
        job, COMMENT_LINES.read(spark, data_dir), "line_id", least_batches=2
    )


def comments_account_purge(
    spark: SparkSession, data_dir: str, suffix: str = "_bot"
) -> DataFrame:
    """Store and count all mentions, then purge the accounts whose names end in ``suffix``."""
    archive = CommentArchive(spark, unique_folder_path(spark, "comment-archive"))
    archive.add(FORUM_COMMENTS.read(spark, data_dir))
    archive.purge(F.col("user_name").endswith(suffix))
    return archive.counts.read()


def comments_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV lines into a typed table and return each line's ingestion status."""
    return stream_table(CommentIngestJob, spark, COMMENT_LINES, data_dir)


def acronym_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each acronym's mentions per day."""
    return acronyms.daily_counts(FORUM_COMMENTS.read(spark, data_dir))


def acronym_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily counts table incrementally, with one upsert per batch of comments."""
    return load_in_batches(
        AcronymCountsJob, FORUM_COMMENTS.read(spark, data_dir), "time_ms"
    )


def acronym_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a changelog with the acronym's running daily count for each mention."""
    return stream_table(RunningCountsJob, spark, FORUM_COMMENTS, data_dir)


def acronym_counts_local_time(
    spark: SparkSession, data_dir: str, zone: str = "Europe/Berlin"
) -> DataFrame:
    """Count mentions by date and day part in the given time zone."""
    return acronyms.counts_in_zone(FORUM_COMMENTS.read(spark, data_dir), zone)


def acronym_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each acronym's mentions by hour of day."""
    return acronyms.hour_profile(FORUM_COMMENTS.read(spark, data_dir))


def acronym_daily_top_three(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three acronyms per day and their share of mentions."""
    return acronyms.daily_top_three(FORUM_COMMENTS.read(spark, data_dir))


def acronym_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily time series for charting the top ten acronyms."""
    return acronyms.chart_series(FORUM_COMMENTS.read(spark, data_dir))


def acronym_weekly_risers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three acronyms with the largest growth in each week."""
    return acronyms.weekly_top_gainers(FORUM_COMMENTS.read(spark, data_dir))


def acronym_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write user sketches per day and acronym, then estimate weekly distinct users from them."""
    path = unique_folder_path(spark, "acronym-user-sketches")
    sketches = acronyms.daily_user_sketches(FORUM_COMMENTS.read(spark, data_dir))
    sketches.write.parquet(path)
    return acronyms.weekly_users(spark.read.schema(sketches.schema).parquet(path))


def hardware_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all rows to a main output and return the side output of unmodified Hardware rows."""
    return stream_table(HardwareCopyJob, spark, FORUM_COMMENTS, data_dir)


def hardware_day_part_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each Hardware mention with its day part on the 24-hour and 12-hour clocks."""
    return activity.hardware_labels(FORUM_COMMENTS.read(spark, data_dir))


def hardware_day_part_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Hardware mentions by day part to show when the topic is most active."""
    return activity.hardware_by_part(FORUM_COMMENTS.read(spark, data_dir))


def hardware_day_part_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Hardware mentions by 12-hour and 24-hour label to reconcile old and new figures."""
    return activity.hardware_label_agreement(FORUM_COMMENTS.read(spark, data_dir))


def hardware_daily_peak_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each date's peak day part for the Hardware topic."""
    return stream_table(HardwarePeaksJob, spark, FORUM_COMMENTS, data_dir)


def hardware_acronyms_by_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three Hardware acronyms per day part."""
    return activity.hardware_top_acronyms(FORUM_COMMENTS.read(spark, data_dir))


def hardware_user_peak_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the day part in which each user posts the most Hardware comments."""
    return activity.hardware_user_peaks(FORUM_COMMENTS.read(spark, data_dir))


def topic_peak_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare activity across all topics by day part."""
    return activity.topic_peaks(FORUM_COMMENTS.read(spark, data_dir))


def topic_top_three_on_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each topic's top three acronyms after every 100 mentions."""
    return leaders.topic_top_three(FORUM_COMMENTS.read(spark, data_dir))
