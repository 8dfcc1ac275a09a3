"""Flag late events with a per-row watermark, so results don't depend on batch boundaries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyweir.functions import named_columns
from tallyweir.operators.lookup import lookup_join
from tallyweir.workspace import materialize


def flag_late(
    df: DataFrame,
    order_col: str,
    event_time_col: str,
    window_seconds: int,
    delays: Mapping[str, int],
    max_event_time: int | None = None,
) -> DataFrame:
    """Add a late flag for each entry in ``delays`` (flag name to watermark delay in seconds).

    A row is late if an earlier row's event time is at least the delay past the end of its window.
    ``max_event_time`` is the maximum event time of any previous batch, in epoch seconds.

    The input is neither sorted nor shuffled. Only the first row that closed each window is needed,
    so the lookup table has about one row per time window.
    """

    def window_id_sql(seconds: str | int, delay: int = 0) -> str:
        return f"floor(({seconds} - {delay}) / {window_seconds})"

    seconds = f"unix_seconds({event_time_col})"
    last_closed = {
        flag: f"{window_id_sql(seconds, delay)} - 1" for flag, delay in delays.items()
    }
    cutoffs = (
        df.groupBy(*named_columns(own=window_id_sql(seconds), **last_closed))
        .agg(*named_columns(first=f"min({order_col})"))
        .selectExpr("*", f"explode(array(own, {', '.join(delays)})) AS _window")
        .groupBy("_window")
        .agg(
            *named_columns(
                **{flag: f"min(IF(_window <= {flag}, first, NULL))" for flag in delays}
            )
        )
        .selectExpr(
            "_window",
            *(f"min({f}) OVER (ORDER BY _window DESC) AS {f}" for f in delays),
        )
    )
    windowed = df.selectExpr("*", f"{window_id_sql(seconds)} AS _window")
    max_time = "bigint(NULL)" if max_event_time is None else f"{max_event_time}L"
    return lookup_join(
        windowed, materialize(cutoffs), ["_window"], spread_by=order_col
    ).selectExpr(
        *df.columns,
        *(
            f"coalesce({order_col} > {flag} OR _window < {window_id_sql(max_time, delay)}, false) AS {flag}"
            for flag, delay in delays.items()
        ),
    )
