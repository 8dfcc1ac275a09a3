"""Test report boundary cases on small synthetic datasets against hand-computed results."""

from collections import Counter
from datetime import UTC, date, datetime, timedelta

import pytest

from tallyweir.catalog import QUERIES
from tallyweir.sources.tables import FORUM_COMMENTS, PHONE_USAGE, STORE_EVENTS
from tests import odd_tables


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query_name, table, rows, expected):
        data_dir = odd_tables.write(
            tmp_path, {table.name: odd_tables.as_arrow(table, rows)}
        )
        actual = QUERIES[query_name](spark, data_dir).toArrow().to_pylist()
        assert Counter(tuple(row.values()) for row in actual) == Counter(expected)

    return assert_query_result


def timestamp_at(seconds):
    """Return the timestamp offset by ``seconds`` from 2024-03-01 00:00 UTC."""
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def make_event(event_type, app="a", time=0, store="s", arrival=0, event_id=None):
    return [
        (event_id, store, app, event_type, timestamp_at(time), timestamp_at(arrival))
    ]


def make_event_log(*event_lists):
    """Concatenate event lists in arrival order, assigning ``seq`` starting at 1."""
    return [(seq, *fields) for seq, fields in enumerate(sum(event_lists, []), 1)]


def make_mention(utc_time, acronym="CPU", topic="Games"):
    time_ms = round(datetime.fromisoformat(f"{utc_time}Z").timestamp() * 1000)
    return [("1", time_ms, "ann", topic, acronym)]


def test_local_time_handles_both_dst_transitions(check):
    times = ["03-30 22:59:59.999", "03-30 23:00", "03-31 01:59:59", "03-31 02:00"]
    times += [
        "10-27 00:30",
        "10-27 01:30",
        "10-27 02:59:59",
        "10-27 03:00",
        "10-27 22:59",
    ]
    rows = [make_mention(f"2024-{time}")[0] for time in times]
    rows += make_mention("2024-03-31 02:00", topic="Hardware")
    expected = [
        (date(2024, 3, 30), "evening", "CPU", 1, 0),
        (date(2024, 3, 31), "night", "CPU", 2, 0),
        (date(2024, 3, 31), "morning", "CPU", 2, 1),
        (date(2024, 10, 27), "night", "CPU", 3, 0),
        (date(2024, 10, 27), "morning", "CPU", 1, 0),
        (date(2024, 10, 27), "evening", "CPU", 1, 0),
    ]
    check("acronym_counts_local_time", FORUM_COMMENTS, rows, expected)


def test_incident_spans_midnight_and_ends_at_first_empty_window(check):
    rows = make_event_log(
        *(
            make_event("error", time=second)
            for second in (19.999, -0.001, 0, 9, 30, 50, 60)
        ),
        make_event("error", "b", time=20),
        make_event("install", time=40),
    )
    expected = [
        ("s", "a", timestamp_at(-10), timestamp_at(20), 4, 2),
        ("s", "a", timestamp_at(50), timestamp_at(70), 2, 1),
    ]
    check("store_error_incidents", STORE_EVENTS, rows, expected)


def test_zero_fill_starts_at_first_store_event_and_skips_empty_windows(check):
    rows = make_event_log(
        make_event("error", arrival=0) + make_event("error", arrival=9.999),
        make_event("page_view", store="t", arrival=10),
        make_event("error", app=None, store="u", arrival=20),
        make_event("error", store="t", arrival=30),
    )
    expected = [
        (timestamp_at(0), "s", 2),
        (timestamp_at(10), "s", 0),
        (timestamp_at(10), "t", 0),
    ]
    expected += [(timestamp_at(30), "s", 0), (timestamp_at(30), "t", 1)]
    check("store_errors_zero_filled", STORE_EVENTS, rows, expected)


def test_previous_rank_uses_prior_calendar_day_even_outside_top_three(check):
    rows = make_event_log(
        *(make_event("install", app, time=-1) for app in "aaBcd"),
        make_event("install", "d") + make_event("uninstall", "a"),
        make_event("install", "d", time=2 * 86_400),
    )
    expected = [
        ("s", date(2024, 2, 29), "install", 1, "a", 2, None),
        ("s", date(2024, 2, 29), "install", 2, "B", 1, None),
        ("s", date(2024, 2, 29), "install", 3, "c", 1, None),
        ("s", date(2024, 3, 1), "install", 1, "d", 1, 4),
        ("s", date(2024, 3, 1), "uninstall", 1, "a", 1, None),
        ("s", date(2024, 3, 3), "install", 1, "d", 1, None),
    ]
    check("store_top_three_daily", STORE_EVENTS, rows, expected)


def test_rank_changes_list_entries_moves_and_exits_and_skip_unchanged_refreshes(check):
    rows = make_event_log(
        make_event("update", "b") * 2
        + make_event("update", "c")
        + make_event("uninstall") * 100,
        make_event("install", "d") * 3 + make_event("uninstall") * 50,
        make_event("install", "e") * 99,
    )
    expected = [
        ("s", 1, "a", "uninstall", None, 1),
        ("s", 1, "b", "update", None, 2),
        ("s", 1, "c", "update", None, 3),
        ("s", 3, "d", "install", None, 2),
        ("s", 3, "b", "update", 2, 3),
        ("s", 3, "c", "update", 3, None),
    ]
    check("store_top_three_changes", STORE_EVENTS, rows, expected)


def test_errors_count_toward_next_trigger_firing_and_gaps_are_signed(check):
    rows = make_event_log(
        make_event("error") * 2
        + make_event("uninstall") * 49
        + make_event("error", "b"),
        make_event("uninstall", arrival=5),
        make_event("error", store="t") + make_event("install", arrival=4.5) * 100,
        make_event("error"),
    )
    expected = [("s", 1, 3, 2, None), ("s", 2, 0, 0, -500_000)]
    check("store_errors_per_firing", STORE_EVENTS, rows, expected)


def test_lags_are_measured_across_all_stores_with_exclusive_thresholds(check):
    lags = (0, 1, 1.000001, 60, 3600, 3600.000001)
    rows = make_event_log(
        make_event("install", store="t") + make_event("page_view", time=9_999),
        *(make_event("error", time=-lag) for lag in lags),
    )
    expected = [("t", 1, 0, 0, 0, 0, 0), ("s", 6, 5, 4, 2, 1, 3_600_000_001)]
    check("store_arrival_disorder", STORE_EVENTS, rows, expected)


def test_duplicate_events_are_not_counted_and_do_not_fire_trigger(check):
    rows = make_event_log(
        make_event("uninstall") * 60,
        *(make_event("uninstall", "b", time=second) for second in range(48)),
        make_event("uninstall", event_id=""),
    )
    expected = [("s", 1, 1, "b", "uninstall", 48), ("s", 1, 2, "a", "uninstall", 2)]
    check("store_top_three_deduplicated", STORE_EVENTS, rows, expected)


def test_spelling_variants_differ_only_in_case_or_surrounding_spaces(check):
    rows = make_event_log(
        make_event("error", store="Shop") * 2 + make_event("er ror", store="Other"),
        make_event("error ", store="shop") + make_event("Error", store="shop"),
    )
    expected = [
        ("store_name", "shop", 2, "Shop", 2),
        ("event_type", "error ", 1, "error", 2),
        ("event_type", "Error", 1, "error", 2),
    ]
    check("store_spelling_variants", STORE_EVENTS, rows, expected)


def test_sessions_split_into_hourly_buckets_with_exclusive_end(check):
    sessions = [("23:59:59", "1:0:1"), ("23:00:00", "1:0:0"), ("05:00:00", "0:0:0")]
    rows = [
        (seq, "Chat", "29.02.2024", *session) for seq, session in enumerate(sessions)
    ]
    expected = [
        ("Chat", timestamp_at(-3600), 3601, 2),
        ("Chat", timestamp_at(0), 3600, 1),
    ]
    check("phone_hourly_busy_seconds", PHONE_USAGE, rows, expected)


def test_rolling_mean_spans_seven_calendar_days_and_non_top_ten_acronyms_only_add_dates(
    check,
):
    rows = (
        make_mention("2024-03-01 12:00", "A") * 7
        + make_mention("2024-03-08 00:00", "A") * 14
    )
    rows += make_mention("2024-03-07 23:59", "K") * 7
    rows += [
        make_mention("2024-03-08 12:00", acronym)[0] for acronym in "BCDEFGHIJ" * 7
    ]
    mar_1, mar_7, mar_8 = (date(2024, 3, day) for day in (1, 7, 8))
    expected = [("A", mar_1, 7, 1, 7), ("A", mar_7, 0, 1, 7), ("A", mar_8, 14, 2, 21)]
    for acronym in "BCDEFGHIJ":
        expected += [
            (acronym, mar_1, 0, 0, 0),
            (acronym, mar_7, 0, 0, 0),
            (acronym, mar_8, 7, 1, 7),
        ]
    check("acronym_chart_series", FORUM_COMMENTS, rows, expected)


def test_weekly_risers_compare_calendar_weeks_starting_on_monday(check):
    rows = make_mention("2024-03-03 23:59:59.999", "A") * 2 + make_mention(
        "2024-03-01 00:00", "B"
    )
    rows += [
        make_mention("2024-03-04 00:00", acronym)[0] for acronym in [*"AABBBCD", None]
    ]
    rows += make_mention("2024-03-18 00:00", "B")
    expected = [
        (date(2024, 2, 26), 1, "A", 2, 0),
        (date(2024, 2, 26), 2, "B", 1, 0),
        (date(2024, 3, 4), 1, "B", 3, 1),
        (date(2024, 3, 4), 2, "", 1, 0),
        (date(2024, 3, 4), 3, "C", 1, 0),
        (date(2024, 3, 18), 1, "B", 1, 0),
    ]
    check("acronym_weekly_risers", FORUM_COMMENTS, rows, expected)
