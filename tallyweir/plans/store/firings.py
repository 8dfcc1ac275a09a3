"""Per-store leaderboards, refreshed after every 100 installs or 50 uninstalls."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyweir.functions import named_columns
from tallyweir.operators.leaders import TriggeredCounter
from tallyweir.operators.ranking import top_k
from tallyweir.operators.slicing import slice_hot_keys
from tallyweir.operators.trigger import Trigger
from tallyweir.plans.store.events import (
    filter_complete_events,
    deduplicate_events,
    route_events,
)
from tallyweir.workspace import materialize

# Number of events of each type since the last refresh that triggers the next one.
THRESHOLDS = {"install": 100, "uninstall": 50}

COUNTER_KEYS = ("app_id", "event_type")
SINGLE_LIST_FILTERS = ()
PER_TYPE_LIST_FILTERS = ("event_type = 'install'", "event_type = 'uninstall'")

COUNTERS_SCHEMA = (
    "store_name STRING, app_id STRING, event_type STRING, "
    "published BIGINT, pending BIGINT, firings BIGINT"
)


def trigger(
    events: DataFrame,
    counters: DataFrame | None = None,
    thresholds: Mapping[str, int] = THRESHOLDS,
    key: str = "store_name",
    order: Sequence[str] = ("seq",),
) -> Trigger:
    """Build a threshold trigger over complete ``events``, resuming from ``counters`` if given.

    Each row represents either one new event or one saved counter. Its ``events`` column holds the
    total event count, and ``pending`` holds the count not yet published.
    """
    df, pending_expr, prior_firings_col = (
        events.selectExpr("*", "1L AS events", "1L AS pending"),
        "1",
        None,
    )
    if counters is not None:
        saved_counters = counters.selectExpr(
            "store_name",
            *COUNTER_KEYS,
            "published + pending AS events",
            "pending",
            "firings AS earlier",
        )
        df = df.unionByName(saved_counters, allowMissingColumns=True)
        pending_expr, prior_firings_col = "pending", "earlier"
    limits = {
        f"IF(event_type = '{event_type}', {pending_expr}, 0)": threshold
        for event_type, threshold in thresholds.items()
    }
    return Trigger(slice_hot_keys(df, [key], order), limits, prior_firings_col)


def filter_active_counters(counters: DataFrame, events: DataFrame) -> DataFrame:
    """Return the saved counters that can affect refreshes triggered by new ``events``.

    Totals never decrease, so an idle counter (no new or pending events) outside the top three idle
    counters for its store and event type can neither change nor enter a leaderboard.
    """
    key_columns = ["store_name", *COUNTER_KEYS]
    state_aggregates = {
        name: f"max({name})" for name in ("published", "pending", "firings")
    }
    flagged_counters = (
        counters.unionByName(events.select(key_columns), allowMissingColumns=True)
        .groupBy(key_columns)
        .agg(*named_columns(is_idle="bool_and(pending <=> 0)", **state_aggregates))
        .filter("published IS NOT NULL")
        .selectExpr("*", "IF(is_idle, NULL, app_id) AS active_app")
    )
    # Rank each active counter in its own group, so one pass keeps active and top idle counters.
    group_keys = ["store_name", "event_type", "active_app"]
    return top_k(flagged_counters, group_keys, "published + pending", "app_id").select(
        *key_columns, *state_aggregates
    )


def upsert_counters(saved_counters: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the saved counters, relying on totals never decreasing."""
    if saved_counters is None:
        return updates
    merge_aggregates = named_columns(
        pending="max(published + pending) - max(published)",
        published="max(published)",
        firings="max(firings)",
    )
    return (
        saved_counters.unionByName(updates)
        .groupBy("store_name", *COUNTER_KEYS)
        .agg(*merge_aggregates)
    )


def build_tally(
    refresh_trigger: Trigger, list_filters: tuple[str, ...] = SINGLE_LIST_FILTERS
) -> TriggeredCounter:
    """Build each store's counters per app and event type from a :func:`trigger`."""
    count_exprs = ("events", "pending") if refresh_trigger.is_resumed else ("1", "1")
    return TriggeredCounter(refresh_trigger, COUNTER_KEYS, *count_exprs, list_filters)


def build_tally_from_events(
    events: DataFrame, order: Sequence[str] = ("seq",)
) -> TriggeredCounter:
    """Apply :func:`build_tally` to raw events, with no prior state."""
    return build_tally(trigger(route_events(events).main, order=order))


def fire_points(events: DataFrame) -> DataFrame:
    """Return one row per refresh, with its triggering event and counts since the previous one."""
    return (
        trigger(route_events(events).main)
        .numbered("event_type", "event_time")
        .filter("fire_no <= firings")
        .groupBy("store_name", "fire_no")
        .agg(
            *named_columns(
                fire_seq="max(seq)",
                fire_time="max_by(event_time, seq)",
                cause="IF(bool_or(fires AND event_type = 'install'), 'install', 'uninstall')",
                installs="count_if(event_type = 'install')",
                uninstalls="count_if(event_type = 'uninstall')",
                buffered="count(*)",
            )
        )
    )


def fire_histogram(events: DataFrame) -> DataFrame:
    """Return each counter's increment and running total per refresh."""
    return build_tally_from_events(events).per_stretch()


def final_counters(events: DataFrame) -> DataFrame:
    """Return each counter's published and pending counts, split at its store's last refresh."""
    tally = build_tally_from_events(events)
    return tally.counters(tally.balances())


def top_three(events: DataFrame) -> DataFrame:
    """Return each store's top three counters per refresh, processing events in arrival order."""
    return build_tally_from_events(events).leaders().drop("firings")


def top_three_by_event_time(events: DataFrame) -> DataFrame:
    """Return the top-three refreshes, processing events in event-time order."""
    tally = build_tally_from_events(events, order=["event_time", "seq"])
    return tally.leaders(fire_time="event_time").drop("firings")


def top_three_deduplicated(events: DataFrame) -> DataFrame:
    """Return the top-three refreshes computed from deduplicated events."""
    return top_three(
        materialize(deduplicate_events(route_events(events).main).drop("event_id"))
    )


def top_three_changes(events: DataFrame) -> DataFrame:
    """Return the counters that entered, left or moved within a store's leaderboard per refresh.

    To avoid a self-join, each rank is emitted as the new rank at its refresh and the old at the next.
    """
    stack_expr = "stack(2, fire_no, NULL, place, fire_no + 1, place, NULL)"
    changes_expr = f"{stack_expr} AS (fire_no, old_place, new_place)"
    return (
        build_tally_from_events(events)
        .leaders()
        .selectExpr("store_name", *COUNTER_KEYS, "firings", changes_expr)
        .filter("fire_no <= firings")
        .groupBy("store_name", "fire_no", *COUNTER_KEYS)
        .agg(*named_columns(old_place="max(old_place)", new_place="max(new_place)"))
        .filter("old_place IS DISTINCT FROM new_place")
    )


def errors_per_firing(events: DataFrame) -> DataFrame:
    """Return each refresh's error counts and elapsed time since the previous refresh."""
    relevant_events = filter_complete_events(events).filter(
        "event_type IN ('install', 'uninstall', 'error')"
    )
    # A triggering event marks both the end of its segment and the start of the next.
    segment_expr = (
        "explode(sequence(fire_no, IF(fires, least(fire_no + 1, firings), fire_no)))"
    )
    arrival_micros = "unix_micros(arrival_time)"
    return (
        trigger(
            relevant_events.selectExpr(
                "*", "IF(event_type = 'error', app_id, NULL) AS failed_app"
            )
        )
        .numbered("failed_app", "arrival_time")
        .filter("fire_no <= firings AND (fires OR failed_app IS NOT NULL)")
        .selectExpr(
            "* EXCEPT (fire_no)", "fire_no AS own", f"{segment_expr} AS fire_no"
        )
        .groupBy("store_name", "fire_no")
        .agg(
            *named_columns(
                errors="count(failed_app)",
                error_apps="count(DISTINCT failed_app)",
                gap_micros=f"max(IF(fires AND own = fire_no, {arrival_micros}, NULL)) "
                f"- max(IF(own < fire_no, {arrival_micros}, NULL))",
            )
        )
    )


def app_segment_counts(alert_trigger: Trigger) -> DataFrame:
    """Count events per segment, event type and store for a trigger keyed by app.

    The thresholds bound segment size, so each segment is shuffled to one task to compute its alert.
    """
    return (
        alert_trigger.shares(
            ("event_type", "store_name"), "pending" if alert_trigger.is_resumed else "1"
        )
        .selectExpr("* EXCEPT (seq, fires)", "IF(fires, seq, NULL) AS alert_seq")
        .repartition("app_id", "fire_no")
        .groupBy("app_id", "fire_no", "firings", "event_type", "store_name")
        .agg(*named_columns(share="sum(share)", alert_seq="max(alert_seq)"))
    )


def app_alerts(segment_counts: DataFrame) -> DataFrame:
    """Return each alert in :func:`app_segment_counts` with its top contributing store."""
    return (
        segment_counts.filter("fire_no <= firings")
        .groupBy("app_id", "fire_no", "event_type")
        .agg(
            *named_columns(
                alert_seq="max(alert_seq)",
                top="min(struct(-share AS minus, store_name))",
            )
        )
        .filter("alert_seq IS NOT NULL")
        .selectExpr(
            "app_id",
            "fire_no AS alert_no",
            "alert_seq",
            "event_type AS cause",
            "top.store_name AS top_store",
            "-top.minus AS top_store_events",
        )
    )


def app_counters(segment_counts: DataFrame) -> DataFrame:
    """Return the state to persist from :func:`app_segment_counts`: pending and alert counts.

    An app's latest alert emits a zero counter to preserve the alert count when nothing is pending.
    """
    state_filter = (
        "IF(fire_no > firings, share > 0, fire_no = firings AND alert_seq IS NOT NULL)"
    )
    pending_expr = "IF(fire_no > firings, share, 0) AS pending"
    return segment_counts.filter(state_filter).selectExpr(
        "store_name", *COUNTER_KEYS, "0L AS published", pending_expr, "firings"
    )
