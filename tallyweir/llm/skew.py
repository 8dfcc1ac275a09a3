"""Skew-tolerant prefix sum and join for narrow tables where one key may hold most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.workspace import materialize

MAX_HOT_KEYS = 10_000


def with_exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value`` over preceding rows with the same key. ``df`` must be materialised.

    The data is evenly range-partitioned, so a key may span partitions. Each range is prefixed with
    an offset row holding the total of the key's earlier ranges, and then summed independently.
    """
    numbered = df.withColumns(
        {"_tie": F.monotonically_increasing_id(), output_col: value}
    )
    partitioned = materialize(
        numbered.repartitionByRange(*keys, *order_cols, "_tie").withColumn(
            "_range", F.spark_partition_id()
        )
    )

    def sum_preceding(
        partition_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        total = F.sum(output_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(total, F.lit(0))

    range_totals = partitioned.groupBy(*keys, "_range").agg(
        F.sum(output_col).alias(output_col)
    )
    range_offsets = range_totals.withColumn(output_col, sum_preceding(keys, ["_range"]))
    is_input = F.col("_tie").isNotNull()
    return (
        partitioned.unionByName(range_offsets, allowMissingColumns=True)
        .withColumn(
            output_col,
            sum_preceding([*keys, "_range"], [is_input, *order_cols, "_tie"]),
        )
        .filter(is_input)
        .drop("_tie", "_range")
    )


def skew_join(
    df: DataFrame, lookup: DataFrame, key: str, hot_keys: int = MAX_HOT_KEYS
) -> DataFrame:
    """Inner-join ``df`` to a ``lookup`` with one small row per key. Both are read several times.

    The ``hot_keys`` most frequent keys use a broadcast join, so their rows are not shuffled. Any
    other key accounts for at most ``1 / hot_keys`` of the rows and goes through a shuffle join.
    """
    top_keys = (
        df.groupBy(key)
        .count()
        .orderBy(F.desc("count"), key)
        .limit(hot_keys)
        .select(key)
    )
    hot_lookup = materialize(lookup.join(F.broadcast(top_keys), key, "left_semi"))
    cold_rows = df.join(F.broadcast(hot_lookup.select(key)), key, "left_anti")
    return df.join(F.broadcast(hot_lookup), key).unionByName(
        cold_rows.join(lookup, key)
    )
