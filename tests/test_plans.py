"""Tests for the physical plan properties that most affect performance on large inputs."""

import re

import pytest

from tallyweir.catalog import QUERIES
from tallyweir.operators.slicing import MAX_ROWS_SETTING
from tests.support import physical_plan


@pytest.fixture
def plan_of(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return lambda name: physical_plan(QUERIES[name](session, sample_dir))


def test_error_counts_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("store_errors_tumbling")
    assert "EqualTo(event_type,error)" in plan and "partial_count" in plan
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "store_name",
        "app_id",
        "event_type",
        "event_time",
    ]


def test_hardware_filter_is_pushed_down(plan_of):
    assert "EqualTo(topic,Hardware)" in plan_of("hardware_day_part_counts")


@pytest.mark.parametrize(
    "name",
    [
        "store_top_three_on_fire",
        "store_fire_histogram",
        "acronym_daily_counts",
        "phone_usage_hourly",
    ],
)
def test_plan_has_one_scan_and_one_shuffle(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 1
    assert "event_id" not in plan


def test_sliced_top_three_prunes_all_scans_and_avoids_joins(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    session.conf.set(MAX_ROWS_SETTING, "2000")
    plan = physical_plan(QUERIES["store_top_three_on_fire"](session, sample_dir))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert "FlatMapCoGroupsInArrow" in plan and len(scans) <= 4
    assert all("Not(EqualTo(event_type,page_view))" in scan for scan in scans)
    assert not re.search("event_id|arrival_time|Join|SinglePartition", plan)


def test_top_k_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit.*Partial", plan_of("store_top_three_all_time_by_type")
    )


def test_each_regex_check_is_evaluated_once_per_row(plan_of):
    plan_lines = [
        line
        for line in plan_of("phone_usage_total").splitlines()
        if "FileScan" not in line
    ]
    assert "".join(plan_lines).count("RLIKE") == 4


def test_late_data_detection_does_not_sort_sessions(plan_of):
    assert "Sort" not in plan_of("phone_watermark_loss")
