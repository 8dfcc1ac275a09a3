"""Column expressions that run in the JVM and are independent of the session time zone.

Input values are passed as column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_columns(**expressions: str) -> list[Column]:
    """Convert ``name="SQL expression"`` pairs to aliased columns for ``select`` or ``agg``."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def evaluate_once(value: Column) -> Column:
    """Wrap an expression in a generator so Catalyst doesn't inline it into downstream filters."""
    return F.explode(F.array(value))
