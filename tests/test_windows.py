"""Tests for windowed aggregations with watermarks."""

import threading
import time

import pytest
from pyspark.sql.streaming import StreamingQueryListener

from tallyweir.catalog import JOBS, QUERIES
from tallyweir.plans.definitions import expand_sql_references
from tallyweir.plans.phone.jobs import HourlySessionsJob
from tallyweir.plans.store.error_jobs import WallClockErrorsJob, WatermarkedErrorsJob
from tallyweir.sources.tables import PHONE_USAGE, STORE_EVENTS
from tallyweir.streaming.replay import replay, stream_once
from tests.odd_tables import as_arrow
from tests.support import (
    to_pandas_utc,
    assert_same_table,
    connect_duckdb,
    write_input_file,
    sql_to_pandas,
)

HOUR_BOUNDS_SQL = """
    SELECT app_name, hour_start, on_time, sessions AS everything FROM ${phone_hourly_late_merge}
"""
ERROR_BOUNDS_SQL = """
    SELECT store_name, event_window AS window_start, count(*) AS everything,
           count(*) FILTER (latest < event_window + INTERVAL 11 SECOND) AS on_time
    FROM (
        SELECT *, max(event_time) OVER (ORDER BY seq) AS latest
        FROM ${complete_events} WHERE event_type != 'page_view'
    )
    WHERE event_type = 'error'
    GROUP BY ALL
"""


class StateSizeTracker(StreamingQueryListener):
    """Track the peak number of state rows updated or retained in any micro-batch."""

    def __init__(self):
        self.peak, self.ended = 0, threading.Event()

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        for state in event.progress.stateOperators:
            self.peak = max(self.peak, state.numRowsTotal, state.numRowsUpdated)

    def onQueryTerminated(self, event):
        self.ended.set()


def count_dropped_late_rows(result_pdf, job_type, data_dir, bounds_sql):
    """Return the number of rows missing from the counts, asserting that late rows explain them."""
    join_keys = [job_type.key, job_type.start_column]
    joined_pdf = (
        sql_to_pandas(data_dir, bounds_sql)
        .merge(result_pdf, "outer", join_keys, validate="1:1")
        .fillna(0)
    )
    actual_counts = joined_pdf[job_type.count_column]
    assert actual_counts.between(joined_pdf.on_time, joined_pdf.everything).all()
    assert (result_pdf[job_type.count_column] > 0).all()
    return joined_pdf.everything.sum() - actual_counts.sum()


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("store-errors", "SELECT * EXCLUDE window_end FROM ${store_errors_tumbling}"),
        ("phone-hourly", "SELECT * EXCLUDE hour_end FROM ${phone_usage_hourly}"),
    ],
)
def test_single_batch_drops_no_rows_as_late(spark, data_dir, name, statement):
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(expand_sql_references(statement)).to_arrow_table()
    job_type, table = JOBS[name]
    assert_same_table(
        stream_once(job_type, table.stream(spark, data_dir)).toArrow(), expected
    )


@pytest.mark.parametrize(
    ("job_type", "table", "bounds"),
    [
        (HourlySessionsJob, PHONE_USAGE, HOUR_BOUNDS_SQL),
        (WatermarkedErrorsJob, STORE_EVENTS, ERROR_BOUNDS_SQL),
    ],
    ids=["hours", "errors"],
)
def test_only_late_rows_are_dropped_across_batches(
    spark, odd_dir, job_type, table, bounds
):
    result_pdf = to_pandas_utc(replay(job_type, table.read(spark, odd_dir), "seq"))
    assert count_dropped_late_rows(result_pdf, job_type, odd_dir, bounds) > 0


@pytest.mark.parametrize(
    ("name", "job_type", "bounds"),
    [
        ("phone_usage_hourly_stream", HourlySessionsJob, HOUR_BOUNDS_SQL),
        ("store_errors_watermarked", WatermarkedErrorsJob, ERROR_BOUNDS_SQL),
    ],
    ids=["hours", "errors"],
)
def test_watermark_bounds_state_size(spark, data_dir, name, job_type, bounds):
    tracker = StateSizeTracker()
    spark.streams.addListener(tracker)
    try:
        result_pdf = to_pandas_utc(QUERIES[name](spark, data_dir))
        assert tracker.ended.wait(30)
    finally:
        spark.streams.removeListener(tracker)
    count_dropped_late_rows(result_pdf, job_type, data_dir, bounds)
    assert 0 < tracker.peak < len(result_pdf) / 2


def test_hourly_windows_close_once_and_open_windows_resume_after_restart(
    spark, tmp_path
):
    def run_with(*start_times):
        rows = [(0, "Chat", "2024-03-01", start, "0:0:5") for start in start_times]
        write_input_file(tmp_path / "inbox", as_arrow(PHONE_USAGE, rows))
        job = HourlySessionsJob(spark, tmp_path / "output", tmp_path / "progress")
        job.run(PHONE_USAGE.watch(spark, str(tmp_path / "inbox")))
        tables = to_pandas_utc(job.closed.read()), to_pandas_utc(job.open.read())
        assert job.result().count() == sum(map(len, tables))
        return [
            sorted(zip(table.hour_start.dt.hour, table.sessions)) for table in tables
        ]

    assert run_with("00:10:00", "01:00:00") == [[], [(0, 1), (1, 1)]]
    assert run_with("00:59:59", "01:00:01") == [[(0, 2)], [(1, 2)]]
    assert run_with("00:30:00", "01:30:00", "05:00:00") == [[(0, 2), (1, 3)], [(5, 1)]]


def test_non_error_events_advance_watermark_without_retaining_state(spark, tmp_path):
    event_times_us = {"error": 0, "install": 11_000_000}
    rows = [
        (ts, None, "shop", "app", event_type, ts, 0)
        for event_type, ts in event_times_us.items()
    ]
    write_input_file(tmp_path / "inbox", as_arrow(STORE_EVENTS, rows))
    job = WatermarkedErrorsJob.in_new_folder(spark)
    job.run(STORE_EVENTS.watch(spark, str(tmp_path / "inbox")))
    assert job.closed.read().count() == 1
    assert spark.read.format("statestore").load(job.checkpoint).isEmpty()


def test_wall_clock_counts_resume_after_restart(spark, odd_dir):
    result_df = replay(
        WallClockErrorsJob, STORE_EVENTS.read(spark, odd_dir), "seq", count=2
    )
    counts_pdf = to_pandas_utc(result_df)
    assert not counts_pdf.duplicated(["store_name", "window_start"]).any()
    assert (
        counts_pdf.errors.sum()
        == sql_to_pandas(odd_dir, "FROM ${arrival_errors}").errors.sum()
    )


def test_wall_clock_windows_count_all_errors_by_processing_time(
    spark, odd_dir, monkeypatch
):
    start_time = time.time()
    original_apply = WallClockErrorsJob.apply

    def apply_and_wait_for_first_window_end(job, batch_df, batch_id):
        window_end = (time.time() // 10 + 1) * 10
        original_apply(job, batch_df, batch_id)
        time.sleep(0 if batch_id else max(window_end - time.time(), 0))

    monkeypatch.setattr(
        WallClockErrorsJob, "apply", apply_and_wait_for_first_window_end
    )
    result_pdf = to_pandas_utc(QUERIES["store_errors_wall_clock"](spark, odd_dir))
    assert result_pdf.window_start.nunique() > 1
    for window_start in result_pdf.window_start:
        assert (
            window_start.timestamp() % 10 == 0
            and start_time - 10 < window_start.timestamp() <= time.time()
        )
    expected_pdf = sql_to_pandas(odd_dir, "FROM ${arrival_errors}")
    totals = [
        pdf.groupby("store_name").errors.sum().to_dict()
        for pdf in (result_pdf, expected_pdf)
    ]
    assert totals[0] == totals[1]
