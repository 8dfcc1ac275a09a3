"""Tests for approximate queries and models: error bounds vs. exact results, held-out accuracy."""

import random
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tallyweir.catalog import QUERIES
from tallyweir.plans.phone.models import forecast_hourly_sessions
from tallyweir.plans.phone.sessions import sessions
from tallyweir.plans.store import anomalies
from tallyweir.plans.store.apps import FrequentAppsJob
from tallyweir.sources.tables import PHONE_USAGE, STORE_EVENTS
from tallyweir.streaming.replay import split_into_batches
from tests.odd_tables import as_arrow
from tests.support import to_pandas_utc, rows_of, sql_to_pandas

APP_COUNTS_SQL = """
    SELECT store_name, event_type, app_id, count(*) AS exact FROM ${complete_events}
    WHERE event_type IN ('install', 'uninstall') GROUP BY ALL
"""


def join_with_expected(result_df, expected, join_keys):
    joined = to_pandas_utc(result_df).merge(
        expected, "outer", join_keys, validate="1:1", indicator=True
    )
    assert len(joined) > 0 and (joined["_merge"] == "both").all()
    return joined


def assert_close_counts(estimates, exact):
    assert ((estimates - exact).abs() <= np.maximum(3, 0.05 * exact)).all()
    assert ((estimates == 0) == (exact == 0)).all()


def assert_quantiles(joined, size, quantiles, rank_error):
    for row in joined.to_dict("records"):
        values = row["observed"]
        assert row[size] == len(values)
        for column, probability in quantiles.items():
            assert row[column] in values
            assert (values <= row[column]).sum() >= (probability - rank_error) * len(
                values
            )
            assert (values < row[column]).sum() <= (probability + rank_error) * len(
                values
            )


def test_approx_distinct_apps(spark, data_dir):
    expected = sql_to_pandas(
        data_dir,
        """SELECT store_name, event_time::DATE AS event_date, event_type, count(*) AS events,
                  count(DISTINCT app_id) AS exact
           FROM ${complete_events} WHERE event_type != 'page_view' GROUP BY ALL""",
    )
    result_df = QUERIES["store_distinct_apps_approx"](spark, data_dir)
    joined = join_with_expected(
        result_df, expected, ["store_name", "event_date", "event_type", "events"]
    )
    assert_close_counts(joined.apps, joined.exact)


def test_approx_weekly_users(spark, data_dir):
    expected = sql_to_pandas(
        data_dir,
        """SELECT date_trunc('week', comment_date)::DATE AS week_start, acronym,
                  count(*) AS mentions, count(DISTINCT nullif(user_name, '')) AS exact
           FROM ${mentions} GROUP BY ALL""",
    )
    result_df = QUERIES["acronym_users_approx"](spark, data_dir)
    joined = join_with_expected(
        result_df, expected, ["week_start", "acronym", "mentions"]
    )
    assert_close_counts(joined.user_count, joined.exact)


def test_approx_delay_quantiles(spark, data_dir):
    expected = sql_to_pandas(
        data_dir,
        """SELECT store_name,
                  list(floor(epoch_us(arrival_time) / 1000) - floor(epoch_us(event_time) / 1000))
                      AS observed
           FROM ${complete_events} GROUP BY ALL""",
    )
    joined = join_with_expected(
        QUERIES["store_delay_quantiles_approx"](spark, data_dir),
        expected,
        ["store_name"],
    )
    assert_quantiles(
        joined, "events", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}, 0.002
    )


def test_approx_duration_quantiles(spark, data_dir):
    expected = sql_to_pandas(
        data_dir,
        "SELECT app_name, list(duration_seconds) AS observed FROM ${sessions} GROUP BY ALL",
    )
    joined = join_with_expected(
        QUERIES["phone_duration_quantiles_approx"](spark, data_dir),
        expected,
        ["app_name"],
    )
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    assert_quantiles(joined, "sessions", quantiles, 0.005)


def test_approx_top_three(spark, data_dir):
    rankings = to_pandas_utc(
        QUERIES["store_top_three_approx"](spark, data_dir)
    ).sort_values("place")
    rankings = rankings.groupby(["store_name", "event_type"])
    exact_groups = sql_to_pandas(data_dir, APP_COUNTS_SQL).groupby(
        ["store_name", "event_type"]
    )
    assert rankings.groups.keys() == exact_groups.groups.keys()
    for key, apps in exact_groups:
        exact = apps.set_index("app_id").exact
        top = rankings.get_group(key).set_index("app_id")
        assert list(top.place) == [1, 2, 3][: len(exact)]
        assert (
            top.estimate.is_monotonic_decreasing and (top.events == exact.sum()).all()
        )
        assert (top.estimate - exact[top.index]).abs().max() <= 0.002 * exact.sum()
        assert (
            exact.drop(top.index) <= exact[top.index].min() + 0.004 * exact.sum()
        ).all()


def test_frequent_apps_summary_keeps_size_and_error_bounds_across_batches(
    spark, sample_dir
):
    job = FrequentAppsJob.in_new_folder(spark, tracked_apps=20)
    for batch_id, batch_df in enumerate(
        split_into_batches(STORE_EVENTS.read(spark, sample_dir), "seq", 4)
    ):
        job.apply(job.prepare(batch_df), batch_id)
    summaries = to_pandas_utc(job.summary.read()).groupby(["store_name", "event_type"])
    assert summaries.slack.max().max() > 0
    for key, apps in sql_to_pandas(sample_dir, APP_COUNTS_SQL).groupby(
        ["store_name", "event_type"]
    ):
        exact = apps.set_index("app_id").exact
        tracked = summaries.get_group(key).set_index("app_id")
        (error_bound,) = set(tracked.slack)
        assert (tracked.events == exact.sum()).all()
        assert len(tracked) == min(20, len(exact)) and error_bound <= exact.sum() / 21
        assert (tracked.estimate - exact[tracked.index]).between(0, error_bound).all()
        assert (exact.drop(tracked.index) <= error_bound).all()


def test_clusters_converge_with_inertia_at_most_day_part_baseline(spark, data_dir):
    starts = sql_to_pandas(
        data_dir, "SELECT app_name, hour(start_time) AS hour FROM ${sessions}"
    )
    counts = pd.crosstab(starts.app_name, starts.hour).reindex(
        columns=range(24), fill_value=0
    )
    counts = counts[counts.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result = to_pandas_utc(
        QUERIES["phone_app_profile_clusters"](spark, data_dir)
    ).set_index("app_name")
    assert sorted(result.index) == sorted(profiles.index)
    result = result.loc[profiles.index]
    assert (result.sessions == counts.sum(axis=1)).all() and result.cluster_no.between(
        1, 4
    ).all()

    def compute_squared_distances(labels):
        return ((profiles - profiles.groupby(labels).transform("mean")) ** 2).sum(
            axis=1
        )

    assigned_distances = compute_squared_distances(result.cluster_no)
    assert list(result.squared_distance) == pytest.approx(
        list(assigned_distances), abs=1e-12
    )
    for _, centroid in profiles.groupby(result.cluster_no).mean().iterrows():
        assert (
            ((profiles - centroid) ** 2).sum(axis=1) >= assigned_distances - 1e-9
        ).all()
    peak_day_part = np.add.reduceat(counts.to_numpy(), [0, 4, 12, 17], axis=1).argmax(
        axis=1
    )
    assert (
        assigned_distances.sum()
        <= compute_squared_distances(peak_day_part).sum() + 1e-9
    )


def test_forecast_error_within_tolerance_of_four_week_mean_baseline(spark, data_dir):
    expected = sql_to_pandas(
        data_dir,
        """WITH hours AS (
               SELECT app_name,
                      unnest(range(TIMESTAMPTZ '2024-03-11', '2024-03-18', INTERVAL 1 HOUR))
                          AS hour_start
               FROM (SELECT DISTINCT app_name FROM ${sessions} WHERE start_time < '2024-03-11')
           )
           SELECT h.app_name, h.hour_start, count(*) FILTER (s.hour_start = h.hour_start) AS actual,
                  count(*) FILTER (s.start_time >= '2024-02-12' AND s.start_time < '2024-03-11')
                      / 28 AS plain_mean
           FROM hours h LEFT JOIN ${sessions} s
               ON s.app_name = h.app_name AND hour(s.hour_start) = hour(h.hour_start)
           GROUP BY ALL""",
    )
    result_df = QUERIES["phone_hourly_forecast"](spark, data_dir)
    joined = join_with_expected(
        result_df, expected, ["app_name", "hour_start", "actual"]
    )
    assert (np.isfinite(joined.forecast) & (joined.forecast >= 0)).all()
    sse, baseline_sse = (
        ((joined[c] - joined.actual) ** 2).sum() for c in ("forecast", "plain_mean")
    )
    assert sse <= 1.1 * baseline_sse


def test_forecast_ignores_data_on_or_after_cutoff(spark, sample_dir):
    usage_df = PHONE_USAGE.read(spark, sample_dir)
    cutoff = date(2024, 3, 6)
    train_df = (
        sessions(usage_df).where(f"start_date < '{cutoff}'").select(*usage_df.columns)
    )
    columns = ["app_name", "hour_start", "forecast"]
    result_df = forecast_hourly_sessions(usage_df, cutoff)
    expected_df = forecast_hourly_sessions(train_df, cutoff)
    assert rows_of(result_df, *columns) == rows_of(expected_df, *columns)


def test_forecast_captures_weekend_seasonality(spark):
    days = [date(2024, 3, 6) - timedelta(days=days_ago) for days_ago in range(1, 29)]
    rows = [
        (0, "Game", str(day), "10:00:00", "0:1:0") for day in days if day.weekday() >= 5
    ] * 50
    usage_df = spark.createDataFrame(as_arrow(PHONE_USAGE, rows))
    forecast = (
        to_pandas_utc(forecast_hourly_sessions(usage_df, date(2024, 3, 6)))
        .set_index("hour_start")
        .forecast
    )
    assert forecast["2024-03-09 10:00Z"] == pytest.approx(50, rel=0.1)
    assert forecast["2024-03-08 10:00Z"] < 1 and forecast["2024-03-09 11:00Z"] < 1


def test_forecast_gives_older_sessions_lower_nonzero_weight(spark):
    cutoff = date(2024, 3, 11)
    start_dates = {
        app: cutoff - timedelta(weeks=weeks) for app, weeks in (("old", 6), ("new", 1))
    }
    rows = [
        (0, app, str(day), "10:00:00", "0:1:0") for app, day in start_dates.items()
    ] * 200
    usage_df = spark.createDataFrame(as_arrow(PHONE_USAGE, rows))
    peaks = (
        to_pandas_utc(forecast_hourly_sessions(usage_df, cutoff))
        .groupby("app_name")
        .forecast.max()
    )
    assert 1 < peaks["old"] < peaks["new"] / 2


def test_anomaly_model_detects_held_out_outages_without_false_positives(spark):
    # Synthetic traffic: one store has a much higher error rate, which rises further at 03:00.
    rng = random.Random(3)
    start = datetime(2024, 3, 1, tzinfo=UTC)
    rows = []
    outages = {("calm", 0, 2, 17), ("calm", 1, 3, 40), ("flaky", 1, 2, 5)}
    error_rates = {
        ("calm", 2): 0.02,
        ("calm", 3): 0.02,
        ("flaky", 2): 0.1,
        ("flaky", 3): 0.5,
    }

    def get_window_start(day, hour, window_index):
        return start + timedelta(days=day, hours=hour, seconds=10 * window_index)

    for (store, hour), rate in error_rates.items():
        for day, window_index in np.ndindex(2, 100):
            error_probability = (
                0.6 if (store, day, hour, window_index) in outages else rate
            )
            timestamp = get_window_start(day, hour, window_index)
            for _ in range(rng.choice([40, 120])):
                event_type = "error" if rng.random() < error_probability else "install"
                rows.append(
                    (len(rows), None, store, "app", event_type, timestamp, timestamp)
                )
    windows_df = anomalies.traffic_windows(
        spark.createDataFrame(as_arrow(STORE_EVENTS, rows))
    )
    is_train = windows_df.window_start < get_window_start(1, 0, 0)
    model = anomalies.fit_error_rates(windows_df.where(is_train))
    scored = to_pandas_utc(anomalies.score_windows(windows_df.where(~is_train), model))

    flagged = scored[scored.score >= anomalies.ANOMALY_SCORE]
    expected = {
        (store, get_window_start(*offset))
        for store, *offset in outages
        if offset[0] == 1
    }
    assert set(zip(flagged.store_name, flagged.window_start)) == expected
    normal = scored.drop(flagged.index)
    assert normal.expected_errors.sum() == pytest.approx(normal.errors.sum(), rel=0.05)


def test_anomaly_query_scores_every_error_window(spark, data_dir):
    result_df = QUERIES["store_error_anomaly_model"](spark, data_dir)
    expected = sql_to_pandas(data_dir, "FROM ${arrival_errors}")
    joined = join_with_expected(
        result_df, expected, ["store_name", "window_start", "errors"]
    )
    assert np.isfinite(joined.score).all() and joined.is_anomaly.mean() < 0.1
    assert (joined.errors > joined.expected_errors)[joined.is_anomaly].all()
