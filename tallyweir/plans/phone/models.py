"""Clustering and forecasting models based on hourly app usage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions import named_columns
from tallyweir.functions.clock import HOUR, utc_hour
from tallyweir.functions.day_parts import DAY_PARTS
from tallyweir.operators.kmeans import refine_clusters
from tallyweir.plans.phone.sessions import sessions
from tallyweir.workspace import materialize

MIN_PROFILE_SESSIONS = 20

HOURS_PER_WEEK = 168
HALF_LIFE_WEEKS = 3
# Shorter histories are padded with empty weeks to keep early forecasts conservative.
MIN_WEEKS = 4
# Fixed-point scale for weights. Integer sums are deterministic regardless of aggregation order.
WEIGHT_SCALE = 2**20
# Prior strengths: the session count at which a finer-grained estimate and its prior weigh equally.
HOUR_PRIOR_WEIGHT = 24
DAY_TYPE_PRIOR_WEIGHT = 8

# ``hour`` is the number of hours since the Unix epoch, which was a Thursday.
HOUR_OF_DAY = "pmod(hour, 24)"
IS_WEEKEND = "pmod(floor(hour / 24), 7) IN (2, 3)"


def cluster_usage_profiles(
    usage: DataFrame, min_sessions: int = MIN_PROFILE_SESSIONS
) -> DataFrame:
    """Cluster apps with k-means on their session distribution over the 24 hours of the day.

    Clusters are initialized from each app's busiest day part, so there are at most four.
    """
    hourly_shares_sql = ", ".join(
        f"sum(IF(hour = {hour}, count, 0)) / sum(count)" for hour in range(24)
    )
    day_part_counts_sql = ", ".join(
        f"sum(IF(hour >= {start} AND hour < {end}, count, 0))"
        for start, end in DAY_PARTS.values()
    )
    profiles = (
        sessions(usage)
        .groupBy("app_name", utc_hour("start_time").alias("hour"))
        .count()
        .groupBy("app_name")
        .agg(
            *named_columns(
                sessions="sum(count)",
                profile=f"array({hourly_shares_sql})",
                parts=f"array({day_part_counts_sql})",
            )
        )
        .filter(f"sessions >= {min_sessions}")
        .selectExpr("*", "int(array_position(parts, array_max(parts))) AS cluster_no")
    )
    clusters = refine_clusters(profiles, "profile", dimensions=24)
    return clusters.select("app_name", "sessions", "cluster_no", "squared_distance")


def forecast_hourly_sessions(
    usage: DataFrame, cutoff: date, half_life_weeks: float = HALF_LIFE_WEEKS
) -> DataFrame:
    """Forecast hourly session counts per known app for the week starting at ``cutoff``.

    ``forecast`` uses all earlier sessions, with exponentially decaying weights that halve every
    ``half_life_weeks``. ``actual`` is the observed session count.
    """
    cutoff_hour = (cutoff - date(1970, 1, 1)).days * 24
    counts = materialize(
        sessions(usage)
        .groupBy(
            "app_name", *named_columns(hour=f"floor(unix_seconds(start_time) / {HOUR})")
        )
        .count()
    )
    profiles = _fit_usage_profiles(
        counts.filter(f"hour < {cutoff_hour}"), cutoff_hour, half_life_weeks
    )
    forecast_hours = F.expr(
        f"explode(sequence({cutoff_hour}L, {cutoff_hour + HOURS_PER_WEEK - 1}))"
    )
    return (
        _predict(profiles.withColumn("hour", forecast_hours))
        .join(counts.filter(f"hour >= {cutoff_hour}"), ["app_name", "hour"], "left")
        .selectExpr(
            "app_name",
            f"timestamp_seconds(hour * {HOUR}) AS hour_start",
            "zeroifnull(count) AS actual",
            "forecast",
        )
    )


def _fit_usage_profiles(
    history: DataFrame, cutoff_hour: int, half_life_weeks: float
) -> DataFrame:
    """Compute decay-weighted session counts per app, in total (``recent``) and for 48 weekday and
    weekend hours (``slots``). ``weeks`` is the weighted number of weeks with any data.
    """
    history_with_age = history.withColumn(
        "age", F.expr(f"({cutoff_hour} - 1 - hour) DIV {HOURS_PER_WEEK}")
    )
    weight = f"greatest(bigint({WEIGHT_SCALE} * pow(0.5, age / {half_life_weeks})), 1)"
    week_ages = (
        history_with_age.select("age")
        .union(history.sparkSession.range(MIN_WEEKS))
        .distinct()
    )
    (weighted_weeks,) = week_ages.selectExpr(f"sum({weight}) / {WEIGHT_SCALE}").first()
    return (
        history_with_age.groupBy(
            "app_name", *named_columns(slot=f"{HOUR_OF_DAY} + IF({IS_WEEKEND}, 24, 0)")
        )
        .agg(*named_columns(seen=f"sum(count * {weight}) / {WEIGHT_SCALE}"))
        .groupBy("app_name")
        .agg(
            *named_columns(
                recent="sum(seen)",
                slots="map_from_entries(collect_list(struct(slot, seen)))",
            )
        )
        .withColumn("weeks", F.lit(weighted_weeks))
    )


def _predict(hourly_profiles: DataFrame) -> DataFrame:
    """Predict sessions from each app's recent rate by hour and day type (weekday or weekend).

    Sparse estimates shrink towards the hour's rate across all days, which in turn shrinks towards
    the app's overall rate.
    """
    return hourly_profiles.select(
        "app_name",
        "hour",
        *named_columns(
            on_weekdays=f"zeroifnull(slots[{HOUR_OF_DAY}])",
            on_weekends=f"zeroifnull(slots[{HOUR_OF_DAY} + 24])",
            hour_share=f"(on_weekdays + on_weekends + {HOUR_PRIOR_WEIGHT} / 24) / (recent + {HOUR_PRIOR_WEIGHT})",
            hour_rate="hour_share * recent / (7 * weeks)",
            seen=f"IF({IS_WEEKEND}, on_weekends, on_weekdays)",
            expected=f"hour_rate * IF({IS_WEEKEND}, 2, 5) * weeks",
            forecast=f"hour_rate * (seen + {DAY_TYPE_PRIOR_WEIGHT}) / (expected + {DAY_TYPE_PRIOR_WEIGHT})",
        ),
    )
