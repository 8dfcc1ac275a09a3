"""Approximate quantiles per key, computed from mergeable summaries."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyweir.functions import named_columns

# A single task merges all partial summaries of a key, so cap their number regardless of input size.
MAX_SUMMARIES_PER_KEY = 20_000


def approx_quantiles(
    df: DataFrame,
    key: str,
    value: str,
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Return each key's exact ``count`` and one column per entry in ``quantiles``.

    Each quantile is an input value whose rank is off by at most ``rank_error`` times the count.
    """
    fractions = ", ".join(map(str, quantiles.values()))
    estimates_sql = (
        f"percentile_approx({value}, array({fractions}), {math.ceil(1 / rank_error)})"
    )
    return (
        df.coalesce(MAX_SUMMARIES_PER_KEY)
        .groupBy(key)
        .agg(*named_columns(count="count(*)", estimates=estimates_sql))
        .selectExpr(
            key,
            "count",
            *(f"estimates[{i}] AS {col}" for i, col in enumerate(quantiles)),
        )
    )
