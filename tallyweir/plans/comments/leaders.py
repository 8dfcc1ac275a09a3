"""Top acronyms per topic, refreshed by a count-based trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyweir.operators.leaders import TriggeredCounter
from tallyweir.operators.running import assign_row_numbers
from tallyweir.operators.slicing import slice_hot_keys
from tallyweir.operators.trigger import Trigger
from tallyweir.plans.comments.mentions import mentions
from tallyweir.workspace import materialize

MENTIONS_PER_REFRESH = 100


def topic_top_three(
    comments: DataFrame, mentions_per_refresh: int = MENTIONS_PER_REFRESH
) -> DataFrame:
    """Return each topic's cumulative top three at each refresh, counting in event-time order."""
    mention_rows = mentions(comments)
    order_by = ["time_ms", "acronym"]
    sliced = slice_hot_keys(mention_rows, ["topic"], order_by)
    if sliced.has_large_ties:
        # Large groups of rows with the same timestamp need row numbers to be split across tasks.
        numbered = materialize(assign_row_numbers(mention_rows, ["topic"], order_by))
        sliced = slice_hot_keys(numbered, ["topic"], ["position"])
    top_acronyms = TriggeredCounter(
        Trigger(sliced, {"1": mentions_per_refresh}), ("acronym",)
    ).leaders(fire_time_ms="time_ms")
    return top_acronyms.drop("firings").withColumnRenamed("total", "mentions")
