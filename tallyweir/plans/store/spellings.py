"""Detect spelling variants that exact matching excludes from their intended counts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyweir.functions import named_columns
from tallyweir.operators.ranking import top_k
from tallyweir.plans.store.events import filter_complete_events
from tallyweir.workspace import materialize


def find_spelling_variants(events: DataFrame) -> DataFrame:
    """Find store names and event types that are case or padding variants of a more common value.

    ``'Install'`` never counts toward a trigger and ``'error '`` is not counted as an error, so
    their producers need fixing. Compare ``events`` with ``usual_events`` to see how much the
    metrics undercount.
    """
    spelling_counts = materialize(
        filter_complete_events(events)
        .groupBy("store_name", "event_type")
        .count()
        .unpivot("count", ["store_name", "event_type"], "field", "spelling")
        .groupBy("field", "spelling")
        .agg(*named_columns(events="sum(count)", folded="lower(trim(spelling))"))
    )
    canonical = top_k(
        spelling_counts, ["field", "folded"], "events", "spelling", k=1
    ).selectExpr(
        "field", "folded", "spelling AS usual_spelling", "events AS usual_events"
    )
    return (
        spelling_counts.join(canonical, ["field", "folded"])
        .filter("spelling != usual_spelling")
        .drop("folded")
    )
