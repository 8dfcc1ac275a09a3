"""Per-row running aggregates and counts."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.operators.slicing import (
    BUNDLE_COLUMN,
    MAX_TASKS,
    SLICE_COLUMN,
    SlicedFrame,
    slice_hot_keys,
    estimate_num_tasks,
)

RunningAggregate = tuple[Literal["sum", "min", "max"], str]

COUNTS_PER_BLOCK = 100_000


def with_running_aggregates(
    sliced: SlicedFrame, **columns: RunningAggregate
) -> DataFrame:
    """Add aggregates over each key's rows up to and including the current row.

    Each column is given as ``name=(function, SQL expression)``. The rows are shuffled once. Each
    slice of a hot key is seeded with one extra row holding the aggregate of all preceding slices.
    """

    def apply_window(
        df: DataFrame,
        partition_cols: Sequence[str],
        order: Sequence[str],
        frame_end: str,
    ) -> DataFrame:
        partition_sql = (
            f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
        )
        window = f"{partition_sql} ORDER BY {', '.join(order)} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        return df.withColumns(
            {
                name: F.expr(f"{agg}({name}) OVER ({window})")
                for name, (agg, _) in columns.items()
            }
        )

    value_exprs = [f"{expr} AS {name}" for name, (_, expr) in columns.items()]
    rows = sliced.rows.selectExpr("*", *value_exprs, "true AS _is_input")
    if sliced.has_hot_keys:
        slice_aggs_df = sliced.hot_rows.groupBy(*sliced.group).agg(
            *(
                F.expr(f"{agg}({expr}) AS {name}")
                for name, (agg, expr) in columns.items()
            )
        )
        seed_df = apply_window(
            slice_aggs_df, sliced.keys, [SLICE_COLUMN], "1 PRECEDING"
        )
        rows = rows.unionByName(seed_df, allowMissingColumns=True)
    running_df = apply_window(
        sliced.bundled(rows),
        [*sliced.group, BUNDLE_COLUMN],
        [*sliced.order, "_is_input"],
        "CURRENT ROW",
    )
    return running_df.filter("_is_input").drop("_is_input", SLICE_COLUMN, BUNDLE_COLUMN)


def explode_ranges(
    df: DataFrame, first: str, last: str, output: str, total: int
) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last``, inclusive.

    Requires ``last >= first``. This produces a running count without a sort. Long ranges are
    split into blocks and distributed across tasks. The task count is derived from ``total``, the
    expected output row count, which Spark cannot estimate.
    """
    block_starts = F.expr(f"explode(sequence({first}, {last}, {COUNTS_PER_BLOCK}))")
    values = F.expr(
        f"explode(sequence(_block, least(_block + {COUNTS_PER_BLOCK - 1}, {last})))"
    )
    num_tasks = min(estimate_num_tasks(df.sparkSession, total), MAX_TASKS)
    return (
        df.withColumn("_block", block_starts)
        .repartition(num_tasks, *df.columns, "_block")
        .withColumn(output, values)
        .drop("_block")
    )


def assign_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the key and order columns with each row's 1-based ``position`` within its key.

    Rows are deduplicated before the sort and expanded afterwards, so duplicates cannot skew it.
    """
    counts_df = rows.groupBy(*keys, *order).count()
    running_df = with_running_aggregates(
        slice_hot_keys(counts_df, keys, order), through=("sum", "count")
    )
    numbered_df = explode_ranges(
        running_df, "through - count + 1", "through", "position", rows.count()
    )
    return numbered_df.drop("count", "through")
