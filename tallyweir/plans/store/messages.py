"""Text formatting of results for users and tools that read the job's console output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.plans.store.errors import window_counts
from tallyweir.plans.store.events import filter_error_events
from tallyweir.plans.store.firings import top_three

# Format strings for a window's error count, a leaderboard entry and a store's full leaderboard.
ERRORS_FORMAT = "%s %d"
COUNTER_FORMAT = "(%s%s,%d)"
LIST_FORMAT = "%s \nList(%s)"


def format_error_messages(counts: DataFrame) -> DataFrame:
    """Format one message per store and window; ``tick`` is the window start in epoch seconds."""
    return counts.select(
        F.lit("errors").alias("kind"),
        "store_name",
        F.unix_seconds("window_start").alias("tick"),
        F.format_string(ERRORS_FORMAT, "store_name", "errors").alias("message"),
    )


def format_leaderboard_messages(rankings: DataFrame) -> DataFrame:
    """Format one message per store and leaderboard refresh; ``tick`` is the refresh number."""
    entry_text = F.format_string(COUNTER_FORMAT, "app_id", "event_type", "total").alias(
        "text"
    )
    leaderboard_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", entry_text)))["text"], ", "
    )
    return (
        rankings.groupBy("store_name", "fire_no")
        .agg(
            F.format_string(LIST_FORMAT, "store_name", leaderboard_text).alias(
                "message"
            )
        )
        .selectExpr("'top3' AS kind", "store_name", "fire_no AS tick", "message")
    )


def report_lines(events: DataFrame) -> DataFrame:
    """Return all error and leaderboard messages for stored events."""
    error_messages = format_error_messages(window_counts(filter_error_events(events)))
    return error_messages.unionByName(format_leaderboard_messages(top_three(events)))
