"""Edge-case tests for column expressions."""

from datetime import UTC, date, datetime

import pyarrow as pa
from pyspark.sql import functions as F

from tallyweir.functions import clock, usage_text
from tallyweir.functions.day_parts import day_part, twelve_hour_day_part


def assert_expression_results(spark, expression, cases):
    df = spark.createDataFrame(pa.table({"value": list(cases)}))
    assert dict(zip(cases, df.select(expression).toArrow()[0].to_pylist())) == cases


def utc_timestamp(text):
    return datetime.fromisoformat(
        text if "-" in text else f"2024-03-31 {text}"
    ).replace(tzinfo=UTC)


def test_parses_day_first_and_year_first_dates_with_any_separator(spark):
    valid = [
        "29.02.2024",
        "29/02-2024",
        "2024-02-29",
        "2024·02 29",
        "29\U0001f60002\n2024",
    ]
    invalid = [
        "29.02.2023",
        "2024-13-01",
        "2024-1-1",
        "07.02.24",
        "20240229",
        "2024-02-29\n",
    ]
    invalid += [" 2024-02-29", "2024102129", "٢٩.02.2024", "0000-01-01", "", None]
    cases = dict.fromkeys(valid, date(2024, 2, 29)) | dict.fromkeys(invalid)
    assert_expression_results(spark, usage_text.parse_date("value"), cases)


def test_parses_time_of_day_to_seconds(spark):
    cases = {"00:00:00": 0, "07:05:09": 25_509, "23:59:59": 86_399}
    cases |= dict.fromkeys(
        ["24:00:00", "7:05:09", "10:60:00", "10:00:60", "10:00:00\n", "", None]
    )
    seconds = F.when(
        usage_text.is_time_of_day("value"), usage_text.second_of_day("value")
    )
    assert_expression_results(spark, seconds, cases)


def test_parses_duration_to_seconds(spark):
    cases = {
        "25:00:00": 90_000,
        "0:5:7": 307,
        "00:75:00": 4500,
        "00:31:10:250": 1870,
        "0:0:1:": 1,
    }
    cases |= {"99999:99999:99999": 99_999 * 3661}
    cases |= dict.fromkeys(
        ["10:00", "00::12", "0:0:100000", "0:40:0.5", "+1:0:0", " 0:1:0", None]
    )
    seconds = F.when(
        usage_text.is_duration("value"), usage_text.duration_seconds("value")
    )
    assert_expression_results(spark, seconds, cases)


def test_day_part_boundaries(spark):
    times = {
        "night": ["00:00", "03:59:59.999"],
        "morning": ["04:00", "11:59:59"],
        "day": ["12:00", "16:59:59"],
        "evening": ["17:00", "23:59:59", "1969-12-31 23:00"],
    }
    cases = {utc_timestamp(time): part for part in times for time in times[part]}
    assert_expression_results(spark, day_part("value"), cases)


def test_twelve_hour_day_part_boundaries(spark):
    times = {
        "night": ["00:00:59", "01:00", "04:00:59", "12:00", "13:00", "16:00:59"],
        "day": ["00:01", "00:59:59", "12:01"],
        "morning": ["04:01", "11:59:59", "16:01", "23:59"],
    }
    cases = {utc_timestamp(time): part for part in times for time in times[part]}
    assert_expression_results(spark, twelve_hour_day_part("value"), cases)


def test_windows_and_dates_round_down_before_and_after_epoch(spark):
    before = utc_timestamp("1969-12-31 23:59:59.999999")
    after = utc_timestamp("9999-12-31 23:59:59.999999")
    window_starts = {
        before: utc_timestamp("1969-12-31 23:59:50"),
        after: utc_timestamp("9999-12-31 23:59:50"),
    }
    assert_expression_results(
        spark,
        clock.window_start("value", 10),
        window_starts | {utc_timestamp("01:00"): utc_timestamp("01:00")},
    )
    assert_expression_results(
        spark, clock.utc_date("value"), {before: before.date(), after: after.date()}
    )
    assert_expression_results(
        spark, clock.utc_hour("value"), {before: 23, utc_timestamp("00:59:59"): 0}
    )


def test_weeks_start_on_monday(spark):
    cases = {date(2024, 3, 31): date(2024, 3, 25), date(2024, 4, 1): date(2024, 4, 1)}
    cases[date(1970, 1, 1)] = date(1969, 12, 29)
    assert_expression_results(spark, clock.week_start(F.col("value")), cases)


def test_valid_epoch_milliseconds_range_from_1970_to_9999(spark):
    max_epoch_ms = clock.LAST_EPOCH_MS
    cases = {-1: False, 0: True, max_epoch_ms: True, max_epoch_ms + 1: False}
    assert_expression_results(spark, clock.is_epoch_ms("value"), cases)
