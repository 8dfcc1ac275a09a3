"""Skew-tolerant join of a large DataFrame to a lookup table with few rows per join key."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 16 * 2**20
# The lookup table is replicated once per salt, so larger tables get fewer salts.
MAX_SALTS = 1024
MAX_REPLICATED_BYTES = 16 * 2**30


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Broadcast join ``lookup_df`` if it is small enough, else salt the join by ``spread_by``.

    ``lookup_df`` is read twice, so it should be persisted or materialised.
    """
    (size_bytes,) = lookup_df.selectExpr(
        "sum(octet_length(to_json(struct(*))))"
    ).first()
    if (size_bytes or 0) <= max_broadcast_bytes:
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    num_salts = max(2, min(MAX_SALTS, MAX_REPLICATED_BYTES // size_bytes))
    salted_df = df.withColumn(
        "_salt", F.expr(f"pmod(xxhash64({spread_by}), {num_salts})")
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.expr(f"explode(sequence(0L, {num_salts - 1}))")
    )
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )
