"""Tests for live job text output and exactly-once window emission, using synthetic input."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from types import SimpleNamespace

import pytest

from tallyweir.plans.comments.jobs import CommentsLiveJob
from tallyweir.plans.phone.csv_jobs import PhoneLiveJob
from tallyweir.plans.store import metrics_job
from tallyweir.plans.store.metrics_job import AppStoreLiveJob, AppStoreMetricsJob
from tallyweir.sources.tables import COMMENT_LINES, PHONE_LINES, STORE_EVENTS
from tests.odd_tables import as_arrow
from tests.support import write_input_file, rows_of, sql_to_pandas


def count_batch_lines(job, batch_id=None):
    return Counter(line for (line,) in job.text.read(batch_id).collect())


def write_error_events(input_dir, *stores):
    rows = [(0, None, store, "app", "error", 0, 0) for store in stores]
    write_input_file(
        input_dir, as_arrow(STORE_EVENTS, rows).drop_columns("arrival_time")
    )


@pytest.fixture
def clock(monkeypatch):
    """Patch the live job with a fake clock that advances only when set or on sleep()."""
    fake_clock = SimpleNamespace(now=1_000.0, time=lambda: fake_clock.now)
    fake_clock.sleep = lambda seconds: setattr(
        fake_clock, "now", fake_clock.now + seconds
    )
    monkeypatch.setattr(metrics_job, "time", fake_clock)
    return fake_clock


def test_writes_all_messages_once_when_batch_is_replayed(spark, sample_dir, tmp_path):
    messages = sql_to_pandas(sample_dir, "FROM ${store_report_lines}").message
    for _ in range(2):
        job = AppStoreMetricsJob(spark, tmp_path / "output", tmp_path / "progress")
        job.run(STORE_EVENTS.stream(spark, sample_dir))
        assert count_batch_lines(job) == Counter("\n".join(messages).split("\n"))
        # Clear the commit log so Spark treats the batch as failed and replays it.
        for commit_file in (tmp_path / "progress/checkpoint/commits").iterdir():
            commit_file.unlink()


def test_missing_arrival_time_defaults_to_now_across_restarts(spark, tmp_path):
    start_time = time.time()
    for _ in range(2):
        write_error_events(tmp_path / "inbox", "a")
        job = AppStoreMetricsJob(spark, tmp_path / "output", tmp_path / "progress")
        job.run(STORE_EVENTS.watch(spark, str(tmp_path / "inbox")))
    total, earliest = (
        job.result().selectExpr("sum(total)", "unix_seconds(min(window_start))").first()
    )
    assert total == 2 and start_time - 10 < earliest <= time.time()


def test_each_wall_clock_window_is_emitted_once(spark, tmp_path, clock):
    def run_at(epoch_seconds, *stores):
        clock.now = epoch_seconds
        write_error_events(tmp_path / "inbox", *stores)
        job = AppStoreLiveJob(spark, tmp_path / "output", tmp_path / "progress")
        return job.run(STORE_EVENTS.watch(spark, str(tmp_path / "inbox")))

    assert not count_batch_lines(run_at(1_000, "a", "b"))
    assert not count_batch_lines(run_at(1_009.9, "a"))
    job = run_at(1_010, "a", "a", "a")
    assert count_batch_lines(job) == {"a 2": 1, "b 1": 1}
    assert count_batch_lines(job.finish().finish()) == {"a 2": 1, "b 1": 1, "a 3": 1}
    job = run_at(1_011, "a").finish()
    windows_df = job.closed.read().selectExpr(
        "store_name", "unix_seconds(window_start)", "errors"
    )
    expected = [("a", 1_000, 2), ("b", 1_000, 1), ("a", 1_010, 3), ("a", 1_020, 1)]
    assert rows_of(windows_df) == Counter(expected)
    assert rows_of(job.result(), "store_name", "errors") == {("a", 6): 1, ("b", 1): 1}


def test_window_closes_while_stream_is_idle(spark, tmp_path, clock):
    write_error_events(tmp_path / "inbox", "a")
    job = AppStoreLiveJob.in_new_folder(spark)
    query = job.start(
        STORE_EVENTS.watch(spark, str(tmp_path / "inbox")), every_seconds=0.1
    )
    with ThreadPoolExecutor(1) as pool:
        follow_future = pool.submit(job.follow, query)
        try:
            query.processAllAvailable()
            assert not count_batch_lines(job)
            clock.now, deadline = 1_010, time.monotonic() + 60
            while not job.text.has("0-end") and time.monotonic() < deadline:
                time.sleep(0.1)
        finally:
            query.stop()
        follow_future.result()
    assert count_batch_lines(job) == {"a 1": 1}


def test_hourly_window_is_emitted_one_second_after_window_end(spark, tmp_path):
    def run_with(*sessions):
        lines = [
            (n, "f", f"Chat,01.03.2024,{start},{duration}")
            for n, start, duration in sessions
        ]
        write_input_file(tmp_path / "inbox", as_arrow(PHONE_LINES, lines))
        job = PhoneLiveJob(spark, tmp_path / "output", tmp_path / "progress")
        return job.run(PHONE_LINES.watch(spark, str(tmp_path / "inbox")))

    job = run_with((1, "10:00:00", "0:0:5"), (2, "11:00:00", "0:30:0"))
    assert set(count_batch_lines(job)) == {
        "Chat: 5 s in all",
        "Chat: 1805 s in all",
        "Chat 01.03.2024 11:00:00 0:30:0",
    }
    job = run_with(
        (3, "10:59:59", "0:0:1"), (4, "11:00:01", "0:0:0"), (5, "10:30:00", "0:0:1")
    )
    assert count_batch_lines(job, 1) == {
        "Chat: 1806 s in all": 2,
        "Chat: 1807 s in all": 1,
        "Chat: 2": 1,
    }
    assert count_batch_lines(job.finish(), "1-end") == {"Chat: 2": 1}


@pytest.mark.parametrize(
    ("zone", "expected"),
    [
        ("Europe/Berlin", {(0, date(1970, 1, 1), "night", "night")}),
        (
            "America/Lima",
            {(n, date(9999, 12, 31), "evening", "morning") for n in (1, 2)},
        ),
    ],
)
def test_quarantines_timestamps_with_out_of_range_local_year(spark, zone, expected):
    timestamps = [0, 253_402_300_799_999, 253_402_300_800_000, 2**63 - 1]
    lines = [
        (n, "f", f"1,{time_ms},ann,Hardware,CPU")
        for n, time_ms in enumerate(timestamps)
    ]
    job = CommentsLiveJob.in_new_folder(spark, zone=zone)
    job.apply(spark.createDataFrame(as_arrow(COMMENT_LINES, lines)), 0)
    actual = rows_of(
        job.result(), "line_id", "local_date", "day_part", "day_part_as_coded"
    )
    assert actual.keys() == expected and job.quarantine.read().count() == len(
        timestamps
    ) - len(expected)
