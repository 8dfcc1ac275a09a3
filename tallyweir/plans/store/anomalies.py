"""Fit each store's baseline error rate and flag ten-second windows with anomalously many errors.

Error counts per window are modeled as binomial, with a rate per store and hour of day. The model
is fitted twice. The second fit excludes the outlier windows found by the first, so outages don't
inflate the baseline. Each fit is one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyweir.functions import named_columns
from tallyweir.functions.clock import utc_hour
from tallyweir.plans.store.errors import window_counts
from tallyweir.plans.store.events import filter_complete_events
from tallyweir.workspace import materialize

# Prior strength, as an event pseudo-count, for shrinking hourly rates towards the store's rate.
PRIOR_EVENTS = 200
# Scores are comparable to z-scores: standard deviations above the baseline.
SUSPECT_SCORE = 3.5
ANOMALY_SCORE = 4.5


def traffic_windows(events: DataFrame) -> DataFrame:
    """Count events and errors per store and arrival window, and add ``hour_of_day``."""
    return window_counts(filter_complete_events(events)).withColumn(
        "hour_of_day", utc_hour("window_start")
    )


def fit_error_rates(windows: DataFrame) -> DataFrame:
    """Fit each store's baseline error ``rates`` for the 24 hours of the day."""
    scored_windows = score_windows(windows, _fit_hourly_rates(windows))
    return _fit_hourly_rates(
        scored_windows, counts_as_normal=f"score < {SUSPECT_SCORE}"
    )


def score_windows(windows: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``expected_errors`` and ``score``, the binomial deviance residual.

    Both are null for stores missing from the model.
    """

    def deviance_term(observed: str, expected: str) -> str:
        return f"IF({observed} = 0, 0, {observed} * ln({observed} / {expected}))"

    deviance = (
        f"2 * ({deviance_term('errors', 'expected_errors')} "
        f"+ {deviance_term('(events - errors)', '(events - expected_errors)')})"
    )
    return (
        windows.join(model, "store_name", "left")
        .selectExpr(*windows.columns, "events * rates[hour_of_day] AS expected_errors")
        .selectExpr(
            "*", f"sign(errors - expected_errors) * sqrt(abs({deviance})) AS score"
        )
    )


def error_anomalies(events: DataFrame) -> DataFrame:
    """Score every arrival window with at least one error and add an ``is_anomaly`` flag."""
    windows = materialize(traffic_windows(events))
    return score_windows(
        windows.filter("errors > 0"), fit_error_rates(windows)
    ).selectExpr(
        "store_name",
        "window_start",
        "events",
        "errors",
        "expected_errors",
        "score",
        f"score >= {ANOMALY_SCORE} AS is_anomaly",
    )


def _fit_hourly_rates(windows: DataFrame, counts_as_normal: str = "true") -> DataFrame:
    hourly_counts = windows.groupBy("store_name", "hour_of_day").agg(
        *named_columns(
            errors=f"sum(IF({counts_as_normal}, errors, 0))",
            events=f"sum(IF({counts_as_normal}, events, 0))",
        )
    )
    store_stats = hourly_counts.groupBy("store_name").agg(
        *named_columns(
            rate="(sum(errors) + 0.5) / (sum(events) + 1D)",
            seen="map_from_entries(collect_list(struct(hour_of_day, struct(errors, events))))",
        )
    )
    smoothed_rate = (
        f"(zeroifnull(seen[hour].errors) + {PRIOR_EVENTS} * rate) "
        f"/ (zeroifnull(seen[hour].events) + {PRIOR_EVENTS})"
    )
    return store_stats.selectExpr(
        "store_name", f"transform(sequence(0, 23), hour -> {smoothed_rate}) AS rates"
    )
