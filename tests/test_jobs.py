"""Tests for streaming jobs across multiple batches, including crash recovery and restarts."""

from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.compute as pc
import pytest
from pyspark.errors import StreamingQueryException

from tallyweir.catalog import JOBS
from tallyweir.plans.comments.jobs import AcronymCountsJob, HardwareCopyJob
from tallyweir.plans.phone.csv_jobs import PhoneUsageJob
from tallyweir.plans.phone.jobs import NormalizeJob, TargetBandJob
from tallyweir.plans.phone.late_sessions import LateCorrection
from tallyweir.plans.store.error_jobs import DailyErrorLoad, ErrorSpikesJob
from tallyweir.plans.store.event_jobs import EventMergeJob
from tallyweir.plans.store.firing_jobs import CounterSnapshot, TopThreeJob
from tallyweir.plans.store.metrics_job import AppStoreMetricsJob
from tallyweir.sinks.folder import Folder
from tallyweir.sources.tables import (
    FORUM_COMMENTS,
    PHONE_LINES,
    PHONE_USAGE,
    STORE_EVENTS,
)
from tallyweir.streaming.job import ProgressMismatch
from tallyweir.streaming.replay import load_in_batches
from tests import odd_tables
from tests.odd_tables import as_arrow
from tests.support import (
    assert_matches_definition,
    write_input_file,
    rows_of,
    sql_to_pandas,
)

DEFINITIONS = {
    "app-store": "app_store_metrics_job",
    "app-store-live": "app_store_live_job",
    "store-ingest": "store_events_ingest",
    "store-routing": "store_events_routed",
    "store-merge": "store_events_merge",
    "store-top-three-by-type": "store_top_three_by_type_on_fire",
    "store-leaderboard": "store_leaderboard_upsert",
    "store-app-alerts": "app_threshold_alerts",
    "store-error-rate": "store_error_rate_hourly",
    "store-error-spikes": "store_error_spikes",
    "comments": "acronym_comments_job",
    "comments-live": "acronym_comments_live_job",
    "comments-ingest": "comments_csv_ingest",
    "comments-running-counts": "acronym_running_counts",
    "comments-hardware": "hardware_comments",
    "comments-hardware-peaks": "hardware_daily_peak_part",
    "phone": "phone_usage_job",
    "phone-live": "phone_usage_live_job",
    "phone-ingest": "phone_csv_ingest",
    "phone-normalize": "phone_usage_normalized",
    "phone-band": "phone_target_band",
    "phone-totals": "phone_totals_upsert",
    "phone-running-totals": "phone_usage_running",
    "phone-quota-alerts": "phone_usage_quota_alerts",
}
SETTINGS = {"comments-live": {"zone": "Europe/Berlin"}}


def crash_after_first_commit(monkeypatch):
    """Let one table commit the batch, then simulate a process crash."""
    original_rename = Folder.rename
    allowed_commits = iter([True])

    def rename_then_fail(folder, *names):
        if next(allowed_commits, False):
            original_rename(folder, *names)
        raise OSError("crash made up for the test")

    monkeypatch.setattr(Folder, "rename", rename_then_fail)


def data_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


@pytest.mark.parametrize("name", DEFINITIONS)
def test_job_recovers_from_crash_between_commits(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    job_class, table = JOBS[name]
    rows = odd_tables.build()[table.name]
    input_dir = tmp_path / "inbox"
    first_split = len(rows) // 4
    second_split = 2 * len(rows) // 3

    def run_job():
        job = job_class(
            spark, tmp_path / "output", tmp_path / "progress", **SETTINGS.get(name, {})
        )
        return job.run(table.watch(spark, str(input_dir), max_files=1))

    write_input_file(input_dir, rows[:first_split])
    run_job()
    # Processed input is never reread, so corrupting it must not affect the result.
    (input_dir / "0.parquet").write_text("no longer Parquet")
    write_input_file(input_dir, rows[first_split:second_split])
    write_input_file(input_dir, rows[second_split:])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        crash_after_first_commit(patch)
        run_job()
    assert_matches_definition(run_job().finish().result(), DEFINITIONS[name], odd_dir)


@pytest.mark.parametrize("lost", ["output/top_three", "progress/counters"])
def test_output_and_counters_can_commit_in_either_order(
    spark, odd_dir, tmp_path, monkeypatch, lost
):
    job = TopThreeJob(spark, tmp_path / "output", tmp_path / "progress")
    tables = odd_tables.build()
    batches = [
        job.prepare(spark.createDataFrame(tables["store_events"][start : start + 1100]))
        for start in (0, 1100, 2200)
    ]
    original_rename = Folder.rename

    def skip_one_table_commit(folder, *names):
        if not folder.path.endswith(lost):
            original_rename(folder, *names)

    job.apply(batches[0], 0)
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "rename", skip_one_table_commit)
        job.apply(batches[1], 1)
    job.apply(batches[1], 1)
    job.apply(batches[2], 2)
    assert_matches_definition(job.result(), "store_top_three_restart", odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "store-top-three-by-type",
        "store-app-alerts",
        "phone-running-totals",
        "phone-quota-alerts",
    ],
)
def test_restores_state_for_sliced_hot_keys(spark, odd_dir, rows_per_task, name):
    rows_per_task(30)
    job_class, table = JOBS[name]
    result_df = load_in_batches(job_class, table.read(spark, odd_dir), "seq")
    assert_matches_definition(result_df, DEFINITIONS[name], odd_dir)


def test_streaming_job_resumes_from_snapshot(spark, odd_dir, tmp_path):
    events = odd_tables.build()["store_events"]
    history = events[:1700]
    CounterSnapshot(spark, tmp_path / "snapshot").save(spark.createDataFrame(history))
    write_input_file(tmp_path / "inbox", events[1500:2200])
    write_input_file(tmp_path / "inbox", events[2200:])
    job = TopThreeJob.in_new_folder(spark, snapshot=tmp_path / "snapshot")
    job.run(STORE_EVENTS.watch(spark, str(tmp_path / "inbox"), max_files=1))

    refreshes = sql_to_pandas(odd_dir, "FROM ${store_top_three_restart}")
    expected = refreshes[refreshes.fire_seq > pc.max(history["seq"]).as_py()]
    assert 0 < len(expected) < len(refreshes)
    assert sorted(rows_of(job.result()).elements()) == sorted(
        expected.itertuples(index=False)
    )


def test_running_job_processes_new_files(spark, odd_dir, tmp_path):
    rows = odd_tables.build()["forum_comments"]
    input_dir = tmp_path / "inbox"
    write_input_file(input_dir, rows[:100])
    job = HardwareCopyJob.in_new_folder(spark)
    query = job.start(FORUM_COMMENTS.watch(spark, str(input_dir)), every_seconds=0.1)
    try:
        query.processAllAvailable()
        write_input_file(input_dir, rows[100:])
        # The first call may return after a file listing that began before the new file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_definition(job.result(), "hardware_comments", odd_dir)
    assert rows_of(job.main.read()) == rows_of(spark.createDataFrame(rows))


def test_rejects_existing_output_with_new_checkpoint(spark, odd_dir, tmp_path):
    stream_df = FORUM_COMMENTS.stream(spark, odd_dir)
    HardwareCopyJob(spark, tmp_path / "output", tmp_path / "progress").run(stream_df)
    with pytest.raises(ProgressMismatch, match="holds no progress"):
        HardwareCopyJob(spark, tmp_path / "output", tmp_path / "elsewhere").run(
            stream_df
        )


def test_rejects_restart_with_different_settings(spark, tmp_path):
    installs = [(seq, None, "shop", "app", "install", 0, 0) for seq in range(7)]
    write_input_file(tmp_path / "inbox", as_arrow(STORE_EVENTS, installs))
    stream_df = STORE_EVENTS.watch(spark, str(tmp_path / "inbox"))
    job = TopThreeJob(
        spark, tmp_path / "output", tmp_path / "progress", installs=3
    ).run(stream_df)
    assert rows_of(job.result(), "fire_seq", "total") == {(2, 3): 1, (5, 6): 1}
    with pytest.raises(ProgressMismatch, match="installs=3"):
        TopThreeJob(spark, tmp_path / "output", tmp_path / "progress").run(stream_df)


def test_rejects_checkpoint_with_older_layout(spark, odd_dir, tmp_path):
    (tmp_path / "job").write_text("HardwareCopyJob()")
    job = HardwareCopyJob(spark, tmp_path / "output", tmp_path)
    with pytest.raises(ProgressMismatch, match="in layout"):
        job.run(FORUM_COMMENTS.stream(spark, odd_dir))


def test_quarantines_incomplete_events_with_reason(spark, odd_dir):
    job = AppStoreMetricsJob.in_new_folder(spark).run(
        STORE_EVENTS.stream(spark, odd_dir)
    )
    statuses = sql_to_pandas(
        odd_dir, "FROM ${store_events_ingest} WHERE status != 'loaded'"
    )
    expected = statuses.groupby("status").events.sum().to_dict()
    assert dict(job.quarantine.read().groupBy("reason").count().collect()) == expected


def test_every_usage_row_is_a_session_a_screen_row_or_quarantined(spark, odd_dir):
    usage_df = PHONE_USAGE.read(spark, odd_dir)
    normalize_job = NormalizeJob.in_new_folder(spark)
    band_job = TargetBandJob.in_new_folder(spark)
    for job in (normalize_job, band_job):
        job.apply(job.prepare(usage_df), 0)
    screen_df = usage_df.where("contains(app_name, 'Screen')")
    valid, quarantined = (
        rows_of(t.read(), "seq")
        for t in (normalize_job.sessions, normalize_job.quarantine)
    )
    assert valid + quarantined + rows_of(screen_df, "seq") == rows_of(usage_df, "seq")
    assert_matches_definition(
        band_job.sessions.read(), "phone_usage_normalized", odd_dir
    )


def test_unaffected_date_partitions_are_not_rewritten(spark):
    def make_batch(*days):
        rows = [("1", day * 86_400_000, "ann", "Hardware", "CPU") for day in days]
        return job.prepare(spark.createDataFrame(as_arrow(FORUM_COMMENTS, rows)))

    job = AcronymCountsJob.in_new_folder(spark)
    job.apply(make_batch(0, 1), 0)
    job.apply(make_batch(1, 2), 1)
    assert job.counts.changed_by(1) == {"1970-01-02", "1970-01-03"}
    job.apply(make_batch(0, 1), 0)
    assert rows_of(job.result(), "comment_date", "mentions").keys() == {
        (date(1970, 1, 1), 1),
        (date(1970, 1, 2), 2),
        (date(1970, 1, 3), 1),
    }


def test_deduplicates_arbitrarily_late_redeliveries_without_rewriting_events(
    spark, tmp_path
):
    def make_batch(seq, event_id, day):
        timestamps = datetime(2024, 3, 1, tzinfo=UTC), datetime(
            2024, 3, day, tzinfo=UTC
        )
        rows = as_arrow(
            STORE_EVENTS, [(seq, event_id, "shop", "app", "install", *timestamps)]
        )
        return job.prepare(spark.createDataFrame(rows))

    job = EventMergeJob(spark, tmp_path, tmp_path / "progress")
    job.apply(make_batch(20, None, day=2), 0)
    job.apply(make_batch(30, "", day=3), 1)
    event_mtimes = data_file_mtimes(tmp_path / "events")
    job.apply(make_batch(90, "", day=30), 2)
    job.apply(make_batch(10, None, day=1), 3)
    all_mtimes = data_file_mtimes(tmp_path)
    job.apply(make_batch(10, None, day=1), 3)
    assert (
        data_file_mtimes(tmp_path) == all_mtimes
        and data_file_mtimes(tmp_path / "events") == event_mtimes
    )
    delay_expr = "unix_seconds(first_arrival) - unix_seconds(event_time)"
    merged_df = job.result().selectExpr(
        "event_id", "first_seq", "deliveries", delay_expr
    )
    assert rows_of(merged_df) == {(None, 10, 2, 0): 1, ("", 30, 2, 2 * 86_400): 1}


def test_late_errors_retract_spike_across_date_boundary(spark):
    def make_error_batch(count, timestamp):
        rows = [
            (seq, None, "shop", "app", "error", timestamp, timestamp)
            for seq in range(count)
        ]
        return spark.createDataFrame(as_arrow(STORE_EVENTS, rows))

    job = ErrorSpikesJob.in_new_folder(spark)
    job.apply(make_error_batch(3, datetime(2024, 3, 2, 0, 4, 50, tzinfo=UTC)), 0)
    assert rows_of(job.result(), "errors", "previous_errors") == {(3, 0): 1}
    job.apply(make_error_batch(30, datetime(2024, 3, 1, 23, 59, 50, tzinfo=UTC)), 1)
    assert rows_of(job.result(), "errors", "previous_errors") == {(30, 0): 1}


def test_daily_load_is_idempotent_and_backfills_partial_day(spark, odd_dir, tmp_path):
    events_df = STORE_EVENTS.read(spark, odd_dir)
    loader = DailyErrorLoad(spark, tmp_path)
    loader.load(events_df, date(2024, 2, 28))
    oldest_partition_location = loader.days.locations()["1969-12-31"]
    loader.load(events_df.where("app_id = 'a'"), date(2024, 2, 29))
    for _ in range(2):
        loader.load(events_df, date(2024, 2, 29))
        assert_matches_definition(
            loader.days.read(), "store_errors_day_backfill", odd_dir
        )
    assert loader.days.locations()["1969-12-31"] == oldest_partition_location


def test_hourly_window_closed_by_earlier_batch_stays_closed(spark):
    job = PhoneUsageJob.in_new_folder(spark)
    for batch_id, start_time in enumerate(
        ["11:00:00", "10:59:59", "11:00:01", "10:59:59"]
    ):
        line = (batch_id, "usage.csv", f"Chat,01.03.2024,{start_time},0:0:5")
        job.apply(spark.createDataFrame(as_arrow(PHONE_LINES, [line])), batch_id)
    assert rows_of(job.hourly.read(), "on_time", "late_sessions") == {
        (1, 1): 1,
        (2, 0): 1,
    }


def test_late_session_merge_is_idempotent(spark, odd_dir, tmp_path):
    correction = LateCorrection(spark, tmp_path)
    correction.publish(PHONE_USAGE.read(spark, odd_dir))
    assert correction.hourly.read().where("late_sessions > 0 OR on_time = 0").isEmpty()
    assert not correction.late.read().isEmpty()
    correction.merge_late()
    mtimes = data_file_mtimes(tmp_path)
    LateCorrection(spark, tmp_path).merge_late()
    assert data_file_mtimes(tmp_path) == mtimes
    assert_matches_definition(
        correction.hourly.read(), "phone_hourly_late_merge", odd_dir
    )
