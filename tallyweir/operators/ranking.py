"""Top-k per group, either exact or approximated from a bounded-size summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions import named_columns


def top_k(
    df: DataFrame, group_cols: Sequence[str], score: str, *tie_breakers: str, k: int = 3
) -> DataFrame:
    """Return the ``k`` highest-scoring rows per group, with their rank in ``place``.

    ``tie_breakers`` sort in ascending order. For ``k`` up to 1000, Spark applies the limit in each
    task before the shuffle, so a large group is never collected into a single partition.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.expr(score).desc(), *tie_breakers
    )
    return df.withColumn("place", F.row_number().over(rank_window)).filter(
        f"place <= {k}"
    )


def frequent_items(
    summary_df: DataFrame,
    df: DataFrame,
    group_cols: Sequence[str],
    item: str,
    capacity: int,
) -> DataFrame:
    """Merge ``df`` into a Misra-Gries summary that tracks at most ``capacity`` items per group.

    A summary row holds the group, the item, its ``estimate``, and the group's ``events`` and
    ``slack`` (error bound). An estimate exceeds the true count by at most ``slack``, no untracked
    item occurs more than ``slack`` times, and ``slack`` is at most ``events / (capacity + 1)``.
    See Agarwal et al., "Mergeable Summaries", 2012.
    """
    weights_df = (
        summary_df.selectExpr(*group_cols, item, "estimate - slack AS weight")
        .unionByName(df.selectExpr(*group_cols, item, "1L AS weight"))
        .groupBy(*group_cols, item)
        .agg(*named_columns(weight="sum(weight)"))
    )
    # Add the summary's discarded counts to the weights to get total events without rescanning df.
    discarded_aggs = named_columns(
        events="max(events) - sum(estimate - slack)", slack="max(slack)"
    )
    totals_df = (
        summary_df.groupBy(*group_cols)
        .agg(*discarded_aggs)
        .unionByName(
            weights_df.selectExpr(*group_cols, "weight AS events", "0L AS slack")
        )
        .groupBy(*group_cols)
        .agg(*named_columns(events="sum(events)", slack="sum(slack)"))
    )
    max_evicted_weight = F.expr(f"max(IF(place > {capacity}, weight, 0))")
    return (
        top_k(weights_df, group_cols, "weight", item, k=capacity + 1)
        .withColumn("evicted", max_evicted_weight.over(Window.partitionBy(*group_cols)))
        .filter(f"place <= {capacity}")
        .join(totals_df, list(group_cols))
        .selectExpr(
            *group_cols,
            item,
            "weight + slack AS estimate",
            "events",
            "slack + evicted AS slack",
        )
    )
