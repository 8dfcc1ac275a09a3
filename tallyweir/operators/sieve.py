"""Pre-filter the candidate rows for a join or aggregation, so the other rows skip the shuffle.

The Bloom filter holds 64-bit hashes and is stored as a table of at most ``WORDS`` rows. It has no
false negatives, but its false positive rate grows as it fills, so an exact step must follow.
Results therefore never depend on the filter's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions import named_columns
from tallyweir.operators.routing import Routes, route_to_side_output

WORDS = 2**19
# The lower half of the hash selects the word; the upper half selects three bits within it.
BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (32, 40, 48)
)


def build_bloom_filter(rows: DataFrame, hash_sql: str) -> DataFrame:
    """Build a Bloom filter from the SQL expression ``hash_sql``, evaluated on each row."""
    by_word = _with_word_index(rows, hash_sql).groupBy("_word")
    return by_word.agg(*named_columns(_bits=f"bit_or({BIT_MASK_SQL})"))


def split_by_bloom_filter(
    rows: DataFrame, hash_sql: str, bloom_filter: DataFrame
) -> Routes:
    """Route possible matches to the side output and definite non-matches to the main output."""
    joined_df = _with_word_index(rows, hash_sql).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    routes = route_to_side_output(joined_df, F.expr(f"(~_bits & ({BIT_MASK_SQL})) = 0"))
    return Routes(*(route.select(*rows.columns) for route in routes))


def _with_word_index(rows: DataFrame, hash_sql: str) -> DataFrame:
    return rows.withColumn("_hash", F.expr(hash_sql)).withColumn(
        "_word", F.pmod("_hash", WORDS)
    )
