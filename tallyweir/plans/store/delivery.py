"""Metrics on late and out-of-order events, used to choose watermark delays."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyweir.functions import named_columns
from tallyweir.functions.clock import HOUR, MINUTE
from tallyweir.operators.quantiles import approx_quantiles
from tallyweir.operators.running import with_running_aggregates
from tallyweir.operators.slicing import slice_hot_keys
from tallyweir.plans.store.events import filter_action_events, filter_complete_events

MICROS_PER_SECOND = 1_000_000


def event_time_lag(events: DataFrame) -> DataFrame:
    """Measure how far each store's events lag the running maximum event time across all stores."""
    arrivals = filter_action_events(events).selectExpr(
        "seq", "store_name", "unix_micros(event_time) AS time"
    )
    return (
        with_running_aggregates(
            slice_hot_keys(arrivals, [], ["seq"]), latest=("max", "time")
        )
        .selectExpr("store_name", "latest - time AS lag")
        .groupBy("store_name")
        .agg(
            *named_columns(
                events="count(*)",
                out_of_order="count_if(lag > 0)",
                over_second=f"count_if(lag > {MICROS_PER_SECOND})",
                over_minute=f"count_if(lag > {MINUTE * MICROS_PER_SECOND})",
                over_hour=f"count_if(lag > {HOUR * MICROS_PER_SECOND})",
                max_lag_micros="max(lag)",
            )
        )
    )


def delay_quantiles(events: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 delivery delays per store."""
    delay_ms = "unix_millis(arrival_time) - unix_millis(event_time)"
    probabilities = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    quantiles = approx_quantiles(
        filter_complete_events(events),
        "store_name",
        delay_ms,
        probabilities,
        rank_error=0.0005,
    )
    return quantiles.withColumnRenamed("count", "events")
