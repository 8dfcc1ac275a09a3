"""Route the rows of a batch or streaming DataFrame to a main output and a side output."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame


class Routes(NamedTuple):
    """The two outputs of a routing step."""

    main: DataFrame
    side: DataFrame


def route_to_side_output(df: DataFrame, condition: Column) -> Routes:
    """Move matching rows to the side output. Rows with a null condition stay in the main output."""
    return Routes(
        main=df.filter(condition.isNull() | ~condition), side=df.filter(condition)
    )


def copy_to_side_output(df: DataFrame, condition: Column) -> Routes:
    """Copy matching rows to the side output; the main output keeps every row."""
    return Routes(main=df, side=df.filter(condition))
