"""Test that each batch is read once and its cost scales with affected data, not total state."""

from datetime import UTC, datetime, timedelta
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyweir.catalog import JOBS, QUERIES
from tallyweir.plans.store import event_jobs
from tallyweir.plans.store.firing_jobs import TopThreeJob
from tallyweir.plans.store.firings import filter_active_counters
from tallyweir.sources.tables import FORUM_COMMENTS, STORE_EVENTS
from tallyweir.streaming.replay import load_in_batches
from tallyweir.workspace import precomputed, run_concurrently
from tests import odd_tables
from tests.odd_tables import as_arrow
from tests.support import assert_matches_definition, physical_plan


def count_written_rows(output_dir):
    return sum(
        pq.read_metadata(path).num_rows for path in output_dir.rglob("part-*.parquet")
    )


@pytest.mark.parametrize(
    ("name", "task_rows"),
    [
        ("app-store", 1_000_000),
        ("app-store", 200),
        ("store-leaderboard", 200),
        ("store-app-alerts", 100),
    ],
)
def test_each_row_is_read_once(spark, odd_dir, rows_per_task, name, task_rows):
    rows_per_task(task_rows)
    query = (
        JOBS[name]
        .job.in_new_folder(spark)
        .start(STORE_EVENTS.stream(spark, odd_dir), 0.1)
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    rows_read = sum(progress.numInputRows for progress in query.recentProgress)
    assert rows_read == len(odd_tables.build()["store_events"])


def test_shared_dataframe_is_materialized_once_before_concurrent_actions(spark):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    with precomputed(spark.range(100).mapInArrow(count_rows, "id LONG")) as df:
        assert rows_computed.value == 100
        run_concurrently(spark, df.collect, df.collect)
    assert rows_computed.value == 100 and not df.is_cached


@pytest.mark.parametrize("name", ["phone_usage_running", "acronym_running_counts"])
def test_large_table_is_streamed_in_multiple_batches(
    spark, odd_dir, monkeypatch, caplog, name
):
    monkeypatch.setattr("tallyweir.sources.tables.BATCH_BYTES_PER_CORE", 1)
    monkeypatch.setattr("tallyweir.streaming.replay._rows_per_batch", lambda spark: 400)
    with caplog.at_level("INFO", "tallyweir"):
        assert_matches_definition(QUERIES[name](spark, odd_dir), name, odd_dir)
    assert "finished batch 1" in caplog.text


@pytest.mark.parametrize("name", ["comments-daily-counts", "comments-running-counts"])
def test_count_jobs_prune_unused_columns(spark, odd_dir, name):
    prepared_df = (
        JOBS[name].job.in_new_folder(spark).prepare(FORUM_COMMENTS.read(spark, odd_dir))
    )
    assert "ReadSchema: struct<time_ms:bigint,acronym:string>" in physical_plan(
        prepared_df
    )


def test_single_event_does_not_rewrite_state_of_other_stores(spark, sample_dir):
    job = TopThreeJob.in_new_folder(spark)
    job.apply(job.prepare(STORE_EVENTS.read(spark, sample_dir)), 0)
    event = as_arrow(
        STORE_EVENTS, [(2**62, None, "ZorvaStore", "new", "install", 0, 0)]
    )
    batch_df = job.prepare(spark.createDataFrame(event))
    job.apply(batch_df, 1)
    rewritten_df = job.counters.read(job.counters.changed_by(1)).drop("part")
    assert rewritten_df.agg(F.collect_set("store_name")).first() == (["ZorvaStore"],)
    assert filter_active_counters(rewritten_df, batch_df).count() < min(
        200, rewritten_df.count() / 5
    )
    assert (
        physical_plan(filter_active_counters(rewritten_df, batch_df)).count("FileScan")
        == 1
    )


def test_out_of_order_events_across_batches_are_counted_and_kept(spark, caplog):
    job = TopThreeJob.in_new_folder(spark, installs=4)
    for batch_id, sequence_numbers in enumerate([(5, 9), (7, 12)]):
        rows = [(seq, None, "shop", "app", "install", 0, 0) for seq in sequence_numbers]
        job.apply(
            job.prepare(spark.createDataFrame(as_arrow(STORE_EVENTS, rows))), batch_id
        )
    assert job.order_of(1) == {"reached": 12, "behind": 1}
    assert (
        "1 rows of batch 1 belong before 9" in caplog.text
        and job.result().first().total == 4
    )


def test_same_day_batches_have_low_write_amplification(spark, tmp_path):
    rng = Random(4)
    midnight = datetime(2024, 3, 1, tzinfo=UTC)
    rows = []
    for seq in range(4_000):
        now = midnight + timedelta(seconds=20 * seq)
        event = (
            rng.choice(rows)[1:6]
            if seq % 50 == 49
            else ("0", "shop", "app", "install", now)
        )
        rows.append((seq, *event, now))
    events = as_arrow(STORE_EVENTS, rows)
    for batch_id in range(20):
        # Create a new job per batch: a reused one would delete superseded versions we need to count.
        job = event_jobs.EventMergeJob(
            spark, tmp_path / "output", tmp_path / "progress"
        )
        job.apply(
            job.prepare(spark.createDataFrame(events.slice(200 * batch_id, 200))),
            batch_id,
        )
    assert count_written_rows(tmp_path / "output") < 1.3 * len(rows)
    data_dir = odd_tables.write(tmp_path, {"store_events": events})
    assert_matches_definition(job.result(), "store_events_merge", data_dir)


def test_merges_batches_too_large_to_broadcast(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(event_jobs, "MAX_BROADCAST_HASHES", 0)
    result_df = load_in_batches(
        event_jobs.EventMergeJob, STORE_EVENTS.read(spark, odd_dir), "seq"
    )
    assert_matches_definition(result_df, "store_events_merge", odd_dir)
