"""Scalability tests: worker memory, copied data and shuffles stay small as the input grows."""

from random import Random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyweir.catalog import QUERIES
from tallyweir.operators import slicing
from tallyweir.plans.store import firings
from tallyweir.plans.store.firing_jobs import AppAlertsJob
from tallyweir.sinks.folder import Folder
from tallyweir.sources.tables import STORE_EVENTS
from tests import odd_tables
from tests.support import assert_matches_definition, physical_plan, rows_of

TRIGGER_QUERIES = [
    "store_leaderboard_upsert",
    "store_report_lines",
    "topic_top_three_on_count",
    "app_store_metrics_job",
    "store_top_three_restart",
    "app_store_live_job",
    "store_top_three_event_time_replay",
]
COPYING_QUERIES = [
    "store_top_three_from_snapshot",
    "store_top_three_by_type_on_fire",
    "app_threshold_alerts",
]
EVENT_COUNT = 20_000


def installs(directory, stores, apps):
    """Write synthetic install events about one second apart and return the data directory."""
    rng = Random(5)
    micros = 1_700_000_000_000_000
    rows = []
    for seq in range(EVENT_COUNT):
        micros += 1_000 * rng.randrange(2_000)
        store = f"shop {rng.randrange(stores)}"
        app = f"app {rng.randrange(apps)}"
        rows.append((seq, None, store, app, "install", micros, micros))
    return odd_tables.write(
        directory, {"store_events": odd_tables.as_arrow(STORE_EVENTS, rows)}
    )


@pytest.mark.parametrize("name", TRIGGER_QUERIES)
def test_rows_per_bundle_are_bounded(spark, odd_dir, monkeypatch, name):
    monkeypatch.setattr(slicing, "BUNDLE_ROWS", 40, raising=False)
    monkeypatch.setattr(slicing, "MIN_HOT_ROWS", 80)
    original_bundled = slicing.SlicedFrame.bundled
    max_sizes = []

    def record_max_bundle_size(sliced, df):
        bundled_df = original_bundled(sliced, df)
        if sliced.order[0] in df.columns:
            max_sizes.append(
                bundled_df.groupBy(slicing.BUNDLE_COLUMN)
                .count()
                .agg(F.max("count"))
                .first()[0]
            )
        return bundled_df

    monkeypatch.setattr(slicing.SlicedFrame, "bundled", record_max_bundle_size)
    assert assert_matches_definition(QUERIES[name](spark, odd_dir), name, odd_dir) > 0
    assert max(max_sizes) <= 120


@pytest.mark.parametrize("name", COPYING_QUERIES)
def test_ordered_copy_of_large_table_prunes_columns_and_avoids_shuffle(
    spark, odd_dir, monkeypatch, caplog, name
):
    monkeypatch.setattr(
        "tallyweir.streaming.replay._rows_per_batch", lambda spark: 1000
    )
    original_parquet = DataFrameWriter.parquet
    copied_dfs = []

    def record_ordered_copy(writer, path, **options):
        if "/ordered-" in path:
            copied_dfs.append(writer._df)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_ordered_copy)
    with caplog.at_level("INFO", "tallyweir"):
        assert (
            assert_matches_definition(QUERIES[name](spark, odd_dir), name, odd_dir) > 0
        )
    assert "finished batch 2" in caplog.text and "belong before" not in caplog.text
    (copied_df,) = copied_dfs
    assert "Exchange" not in physical_plan(copied_df)
    assert not {"event_id", "arrival_time"} & set(copied_df.columns)


def test_ordered_copy_uses_under_ten_bytes_per_event(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "tallyweir.streaming.replay._rows_per_batch", lambda spark: EVENT_COUNT // 2
    )
    original_remove = Folder.remove_own
    copy_sizes = []

    def record_size_and_remove(folder, name):
        if name.startswith("ordered-"):
            copy_sizes.append(folder.size(name))
        original_remove(folder, name)

    monkeypatch.setattr(Folder, "remove_own", record_size_and_remove)
    name = "store_top_three_by_type_on_fire"
    data_dir = installs(tmp_path, stores=4, apps=200)
    assert assert_matches_definition(QUERIES[name](spark, data_dir), name, data_dir) > 0
    (size_bytes,) = copy_sizes
    assert size_bytes / EVENT_COUNT < 10


def test_sliced_batch_aggregates_totals_once(
    spark, tmp_path, monkeypatch, rows_per_task
):
    rows_per_task(2_000)
    get_hot_rows = slicing.SlicedFrame.hot_rows.fget
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    hot_rows_spy = property(
        lambda sliced: get_hot_rows(sliced).mapInArrow(count_rows, sliced.rows.schema)
    )
    monkeypatch.setattr(slicing.SlicedFrame, "hot_rows", hot_rows_spy)
    name = "store_top_three_by_type_on_fire"
    data_dir = installs(tmp_path, stores=1, apps=200)
    assert assert_matches_definition(QUERIES[name](spark, data_dir), name, data_dir) > 0
    # Expect two scans: one for the trigger summaries and one for the totals.
    assert rows_read.value == 2 * EVENT_COUNT


def test_app_alerts_and_counters_add_no_extra_shuffle(spark, tmp_path, rows_per_task):
    rows_per_task(5_000)
    events_df = STORE_EVENTS.read(spark, installs(tmp_path, stores=4, apps=20))
    segments_df = firings.app_segment_counts(firings.trigger(events_df, key="app_id"))
    for df in (
        segments_df,
        firings.app_alerts(segments_df),
        firings.app_counters(segments_df),
    ):
        assert physical_plan(df).count("Exchange") == 2


def test_alerts_job_evicts_consumed_counters_and_continues_counting(spark):
    job = AppAlertsJob.in_new_folder(spark, installs=3)
    batches = [
        ("abcdef", {("f", 0, 2): 1}),
        ("g", {("g", 1, 2): 1}),
        ("ag", {("g", 0, 3): 1}),
    ]
    for batch_id, (stores, expected_state) in enumerate(batches):
        events = enumerate(stores, 10 * batch_id)
        rows = [(seq, None, store, "app", "install", 0, 0) for seq, store in events]
        batch_df = spark.createDataFrame(odd_tables.as_arrow(STORE_EVENTS, rows))
        job.apply(job.prepare(batch_df), batch_id)
        assert (
            rows_of(job.counters.read(), "store_name", "pending", "firings")
            == expected_state
        )
    alerts = rows_of(
        job.result(), "alert_no", "alert_seq", "top_store", "top_store_events"
    )
    assert alerts == {(1, 2, "a", 1): 1, (2, 5, "d", 1): 1, (3, 21, "g", 2): 1}
