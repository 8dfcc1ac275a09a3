"""Tests for hot-key slicing, running aggregates, late data, routing and joins."""

import random
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyweir.operators import running, slicing
from tallyweir.operators.lateness import flag_late
from tallyweir.operators.lookup import lookup_join
from tallyweir.operators.routing import copy_to_side_output, route_to_side_output
from tallyweir.operators.running import (
    explode_ranges,
    assign_row_numbers,
    with_running_aggregates,
)
from tallyweir.operators.slicing import SLICE_COLUMN, slice_hot_keys
from tallyweir.plans.comments.leaders import topic_top_three
from tallyweir.sources.tables import FORUM_COMMENTS
from tallyweir.streaming.replay import split_into_batches
from tests import odd_tables
from tests.support import assert_matches_definition, physical_plan, rows_of


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_hot_key_is_balanced_across_partitions(spark, rows_per_task):
    rows_per_task(10_000)
    df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id % 500)) AS key",
        "IF(id = 0, 9000000000000000000, id * id) AS seq",
    )
    sliced = slice_hot_keys(df, ["key"], ["seq"])
    assert rows_of(sliced.hot_rows.select("key").distinct()) == {("hot",): 1}
    assert max_partition_rows(sliced.bundled(sliced.rows)) < 20_000
    slice_ids = sliced.hot_rows.orderBy("seq").toArrow()[SLICE_COLUMN].to_pylist()
    assert slice_ids == sorted(slice_ids)


@pytest.mark.parametrize(
    "order",
    [["IF(id < 20000, 25000, id)", "id"], ["IF(id < 20000, NULL, id)"]],
    ids=["one time for many rows", "much saved state"],
)
def test_slices_rows_with_tied_or_null_sort_keys(spark, rows_per_task, order):
    rows_per_task(2000)
    sort_cols = ["time", "seq"][: len(order)]
    df = spark.range(40_000).selectExpr(
        "id", *(f"{v} AS {n}" for v, n in zip(order, sort_cols))
    )
    sliced = slice_hot_keys(df, [], sort_cols)
    assert (
        not sliced.has_large_ties
        and max_partition_rows(sliced.bundled(sliced.rows)) < 6000
    )
    slice_ids = (
        sliced.rows.orderBy(*sort_cols, SLICE_COLUMN)
        .toArrow()[SLICE_COLUMN]
        .to_pylist()
    )
    assert slice_ids == sorted(slice_ids)


@pytest.mark.parametrize(
    "key", ["id % 200", "id DIV 1000"], ids=["all along", "in bursts"]
)
def test_many_hot_keys_are_sliced_by_per_key_row_count(spark, rows_per_task, key):
    rows_per_task(500)
    sliced = slice_hot_keys(
        spark.range(200_000).selectExpr("id", f"{key} AS key"), ["key"], ["id"]
    )
    slice_counts = sliced.hot_rows.groupBy("key", SLICE_COLUMN).count().toPandas()
    assert (
        slice_counts.key.nunique() == 200 and len(slice_counts) <= sliced.bundles + 200
    )
    assert slice_counts.groupby(SLICE_COLUMN)["count"].sum().max() < 2 * 500


def test_small_keys_are_not_sliced(spark):
    sliced = slice_hot_keys(
        spark.range(5000).selectExpr("id", "id % 2 AS key"), ["key"], ["id"]
    )
    assert not sliced.has_hot_keys and sliced.group == ("key",)


def test_large_unsliced_keys_are_balanced_across_partitions(spark, rows_per_task):
    rows_per_task(200)
    sliced = slice_hot_keys(
        spark.range(1600).selectExpr("id", "id % 16 AS key"), ["key"], ["id"]
    )
    assert (
        not sliced.has_hot_keys
        and max_partition_rows(sliced.bundled(sliced.rows)) == 200
    )


def test_size_estimates_stay_accurate_after_downsampling(
    spark, rows_per_task, monkeypatch
):
    monkeypatch.setattr(slicing, "MAX_SAMPLE_ROWS", 1000)
    rows_per_task(5000)
    assert slice_hot_keys(spark.range(100_000), [], ["id"]).bundles == pytest.approx(
        20, abs=3
    )


def test_rejects_string_as_leading_sort_column(spark):
    with pytest.raises(TypeError, match="number or a timestamp"):
        slice_hot_keys(spark.range(1).selectExpr("string(id) AS id"), [], ["id"])


@pytest.mark.parametrize("task_rows", [25, 1000])
def test_running_aggregates_match_sequential_reference(spark, rows_per_task, task_rows):
    rng = random.Random(2)
    keys = [rng.choice([None, None, "hot", "hot", f"cold {n % 9}"]) for n in range(400)]
    values = [rng.randint(-50, 50) for _ in keys]
    df = spark.createDataFrame(
        pa.table({"key": keys, "seq": range(400), "value": values})
    )
    rows_per_task(task_rows)
    sliced = slice_hot_keys(df, ["key"], ["seq"])
    result_df = with_running_aggregates(
        sliced, total=("sum", "value"), most=("max", "value")
    ).orderBy("seq")
    actual = result_df.collect()
    assert (
        result_df.columns == ["key", "seq", "value", "total", "most"]
        and len(actual) == 400
    )
    for key in set(keys):
        group_values = [value for row_key, value in zip(keys, values) if row_key == key]
        expected = list(zip(accumulate(group_values), accumulate(group_values, max)))
        assert [(row.total, row.most) for row in actual if row.key == key] == expected


def test_long_ranges_are_exploded_across_partitions(spark, rows_per_task, monkeypatch):
    monkeypatch.setattr(running, "COUNTS_PER_BLOCK", 10)
    rows_per_task(100)
    ranges_df = spark.sql("VALUES (3L, 1002L), (7L, 7L)").toDF("low", "high")
    exploded_df = explode_ranges(ranges_df, "low", "high", "number", total=1001)
    assert sorted(row.number for row in exploded_df.collect()) == sorted(
        [*range(3, 1003), 7]
    )
    assert max_partition_rows(exploded_df) < 250


def test_duplicates_get_consecutive_row_numbers(spark):
    df = spark.sql("VALUES ('k', 2), ('k', 1), ('k', 2), ('j', 2)").toDF("key", "time")
    assert sorted(rows_of(assign_row_numbers(df, ["key"], ["time"])).elements()) == [
        ("j", 2, 1),
        ("k", 1, 1),
        ("k", 2, 2),
        ("k", 2, 3),
    ]


def test_top_three_is_exact_with_many_duplicate_comments(
    spark, rows_per_task, tmp_path
):
    duplicate_rows = [("1", 500, "bot", "Hardware", "B")] * 450
    unique_rows = [
        ("2", time, "ann", "Hardware", "ABCD"[time % 4]) for time in range(900)
    ]
    table = odd_tables.as_arrow(FORUM_COMMENTS, duplicate_rows + unique_rows)
    comments_df = FORUM_COMMENTS.read(
        spark, odd_tables.write(tmp_path, {"forum_comments": table})
    )
    rows_per_task(200)
    assert slice_hot_keys(comments_df, ["topic"], ["time_ms", "acronym"]).has_large_ties
    assert_matches_definition(
        topic_top_three(comments_df), "topic_top_three_on_count", tmp_path
    )


@pytest.mark.parametrize("reached", [None, -47])
def test_late_flags_match_row_by_row_watermark(spark, reached):
    rng = random.Random(4)
    delays = {"at_once": 0, "soon": 1, "later": 25}
    seconds = [
        n - 100 + rng.choice([0, 0, 1, -1, -9, -10, -11, -40, -500]) for n in range(300)
    ]
    df = spark.createDataFrame(pa.table({"seq": range(300), "second": seconds}))
    events_df = df.withColumn("time", F.timestamp_seconds("second"))
    flagged = (
        flag_late(events_df, "seq", "time", 10, delays, reached)
        .orderBy("seq")
        .collect()
    )
    max_event_times = accumulate(
        seconds, max, initial=float("-inf") if reached is None else reached
    )
    assert len(flagged) == 300
    for row, max_event_time in zip(flagged, max_event_times):
        window_end = row.second // 10 * 10 + 10
        assert [row[flag] for flag in delays] == [
            max_event_time >= window_end + delay for delay in delays.values()
        ]


def test_routes_and_copies_rows_to_side_output(spark):
    df = spark.sql("VALUES ('error'), ('install'), (NULL)").toDF("kind")
    main_df, side_df = route_to_side_output(df, df.kind == "error")
    assert (rows_of(main_df), rows_of(side_df)) == (
        {("install",): 1, (None,): 1},
        {("error",): 1},
    )
    main_df, side_df = copy_to_side_output(df, df.kind == "error")
    assert (rows_of(main_df), rows_of(side_df)) == (rows_of(df), {("error",): 1})


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookups_too_large_to_broadcast_are_salted(spark, how):
    df = spark.range(600).selectExpr("IF(id < 300, 0, id % 7) AS key", "id")
    lookup_df = spark.range(4).selectExpr("id % 3 AS key", "id AS value")
    broadcast_df = lookup_join(df, lookup_df, ["key"], "id", how)
    salted_df = lookup_join(df, lookup_df, ["key"], "id", how, max_broadcast_bytes=10)
    assert "BroadcastHashJoin" in physical_plan(
        broadcast_df
    ) and "Broadcast" not in physical_plan(salted_df)
    assert (
        rows_of(broadcast_df)
        == rows_of(salted_df)
        == rows_of(df.join(lookup_df, "key", how))
    )


@pytest.mark.parametrize("count", [1, 2, 5])
def test_split_into_batches_preserves_rows_and_order(spark, count):
    df = spark.range(100).selectExpr("IF(id < 5, NULL, id DIV 3) AS seq")
    batches = [
        batch_df.orderBy("seq").collect()
        for batch_df in split_into_batches(df, "seq", count)
    ]
    assert len(batches) == count and all(batches)
    assert sum(batches, []) == df.orderBy("seq").collect()
