"""Shard a corpus by vector bin packing, balancing bytes, tokens and rows together.

Identical texts form a group, whose load is a vector of those three. Groups are assigned largest
first to the shard whose remaining capacity has the highest dot product with the load (Panigrahy
et al., 2011). The few heavy groups are assigned first, on the driver. The rest are hash-partitioned
into lanes that are packed in parallel, each into its own share of the remaining capacity.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.llm.corpus import (
    ROW_KEY,
    wrap_with_row_key,
    row_key,
    shuffle_partitions,
    text_or_empty,
    join_on_row_key,
    deduplicate_by_row_key,
    word_count,
)
from tallyweir.llm.skew import skew_join, with_exclusive_prefix_sum
from tallyweir.workspace import materialize

RECORD_OVERHEAD = 8
LOAD_COLUMNS = ["bytes", "tokens", "rows"]
# Bytes get the highest dot-product weight: a shard at its byte limit can't fill a row shortfall.
LOAD_WEIGHTS = np.array([4.0, 1.0, 1.0])
# A group is heavy if it exceeds 1/256 of a shard in any dimension, so at most 768 exist per shard.
HEAVY_PER_SHARD = 256
# Oversized groups are split into parts of about an eighth of a shard.
PARTS_PER_SHARD = 8
# Group sizes in a lane are within this factor, so no single group dominates the lane's capacity.
BAND_RATIO = 64.0
MIN_LANE_SIZE = 2_048


def assign_shards(
    docs: DataFrame,
    shards: int = 24,
    split_threshold: float = 1.5,
    groups_per_lane: int = 200_000,
) -> DataFrame:
    """Assign documents to shards and return a manifest with one row per input row.

    The columns are ``doc_id``, the row key, ``size`` (UTF-8 bytes plus ``RECORD_OVERHEAD``),
    ``tokens`` (word count), ``text_crc32``, ``shard`` and ``slot`` (contiguous from 0, in hash
    order). Bytes are the hard limit, so shards are nearly equal in size. Identical texts share a
    shard unless their total bytes exceed ``split_threshold`` times the target shard size.

    Null text is treated as empty. Duplicate rows and null ids get slots as usual, ties are broken
    by text hash, and other columns are ignored. Some shards stay empty if there are too few groups.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    text = text_or_empty()
    records = materialize(
        docs.select(
            "doc_id",
            *row_key(),
            (F.octet_length(text).cast("long") + RECORD_OVERHEAD).alias("size"),
            word_count(text).alias("tokens"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.substring(F.unhex(F.sha2(text, 256)), 1, 16).alias("group"),
        )
    )
    totals = np.array(
        [max(total or 0, 1) for total in records.agg(*_load()).first()], float
    )
    target_load = totals / shards
    records, groups = _split_oversized(records, target_load[0], split_threshold)
    assignments = materialize(
        _assign_groups_to_shards(groups, shards, target_load, groups_per_lane)
    )
    assigned = materialize(skew_join(records, assignments, "group").drop("group"))
    return with_exclusive_prefix_sum(
        assigned, ["shard"], ["key_hash", "key_id"], F.lit(1), "slot"
    )


def write_shards(docs: DataFrame, path: str, shards: int = 24) -> None:
    """Write Parquet partitioned by ``shard``, with columns ``slot`` and ``document`` (a struct).

    A shard's files hold consecutive slots in file name order. ``path`` must not exist.
    Rows with the same id and text are all written as copies of one representative row.
    """
    manifest = materialize(
        assign_shards(docs, shards).select(*ROW_KEY, "shard", "slot")
    )
    assigned = join_on_row_key(
        deduplicate_by_row_key(wrap_with_row_key(docs), manifest), manifest, "inner"
    )
    ordered = assigned.select("shard", "slot", F.col("row").alias("document")).sort(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def place(loads: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Assign each load to a shard, largest first, and subtract it from ``capacity`` in place.

    Picks the highest dot product among the shards with enough free bytes. If there is none, falls
    back to the shard with the most free bytes.
    """
    assignments = np.empty(len(loads), np.int32)
    free_bytes = capacity[:, 0]
    for index in np.argsort(-loads.sum(axis=1), kind="stable"):
        load = loads[index]
        shard = np.where(
            free_bytes >= load[0], capacity @ (LOAD_WEIGHTS * load), -np.inf
        ).argmax()
        if free_bytes[shard] < load[0]:
            shard = free_bytes.argmax()
        capacity[shard] -= load
        assignments[index] = shard
    return assignments


def _load() -> list[Column]:
    sums = F.sum("size"), F.sum("tokens"), F.count("*")
    return [total.alias(name) for total, name in zip(sums, LOAD_COLUMNS)]


def _split_oversized(
    records: DataFrame, shard_bytes: float, split_threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Split oversized groups by salting their keys, and return the records and group loads."""
    groups = materialize(records.groupBy("group").agg(*_load()))
    num_parts = F.ceil(F.col("bytes") * PARTS_PER_SHARD / shard_bytes)
    oversized = groups.filter(
        (F.col("bytes") > split_threshold * shard_bytes) & (F.col("rows") > 1)
    )
    if oversized.isEmpty():
        return records, groups
    # Safe to broadcast: there are fewer oversized groups than shards.
    splits = F.broadcast(oversized.select("group", num_parts.alias("parts")))
    # Assign salts round-robin, because a row hash can't separate duplicate rows.
    members = materialize(records.join(splits, "group"))
    ranked = materialize(
        with_exclusive_prefix_sum(members, ["group"], ROW_KEY, F.lit(1), "turn")
    )
    salt = F.pmod("turn", "parts").cast("string").cast("binary")
    salted = ranked.withColumn("group", F.concat("group", salt)).drop("turn", "parts")
    records = records.join(splits, "group", "left_anti").unionByName(salted)
    return records, materialize(records.groupBy("group").agg(*_load()))


def _assign_groups_to_shards(
    groups: DataFrame, shards: int, target_load: np.ndarray, groups_per_lane: int
) -> DataFrame:
    """Return the ``shard`` of each ``group``. Loads are normalised by the per-shard target."""
    schema = "group BINARY, shard INT"

    def get_relative_loads(table: pa.Table) -> np.ndarray:
        return (
            np.column_stack([table[name].to_numpy() for name in LOAD_COLUMNS])
            / target_load
        )

    max_load = F.greatest(
        *(
            F.col(name) / float(target)
            for name, target in zip(LOAD_COLUMNS, target_load)
        )
    )
    is_heavy = max_load > 1 / HEAVY_PER_SHARD
    heavy = groups.filter(is_heavy).toArrow().sort_by("group")
    capacity = np.ones((shards, len(LOAD_COLUMNS)))
    heavy_assignments = pa.table(
        {"group": heavy["group"], "shard": place(get_relative_loads(heavy), capacity)}
    )
    capacity = np.maximum(capacity, 1e-12)
    capacity_fractions = capacity / capacity.sum(axis=0)

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by("group")
        loads = get_relative_loads(lane)
        # Each lane breaks ties in its own order, so small errors don't accumulate in one shard.
        shard_order = np.random.default_rng(list(lane["group"][0].as_py())).permutation(
            shards
        )
        assignments = place(loads, capacity_fractions[shard_order] * loads.sum(axis=0))
        return pa.table(
            {"group": lane["group"], "shard": shard_order[assignments].astype(np.int32)}
        )

    light_groups = _with_lanes(groups.filter(~is_heavy), groups_per_lane)
    light_assignments = light_groups.groupBy("band", "lane").applyInArrow(
        pack_lane, schema
    )
    return light_assignments.unionByName(
        groups.sparkSession.createDataFrame(heavy_assignments, schema)
    )


def _with_lanes(groups: DataFrame, groups_per_lane: int) -> DataFrame:
    num_groups, mean_bytes = groups.agg(F.count("*"), F.avg("bytes")).first()
    groups_per_lane = min(
        groups_per_lane,
        max(MIN_LANE_SIZE, math.ceil(num_groups / shuffle_partitions(groups))),
    )
    relative_size = F.greatest(F.col("bytes") / (mean_bytes or 1), F.lit(1.0))
    banded = groups.withColumn("band", F.floor(F.log(BAND_RATIO, relative_size)))
    # Safe to broadcast: sizes are 64-bit integers, so there are at most eleven bands.
    bands = banded.groupBy("band").agg(
        F.ceil(F.count("*") / groups_per_lane).alias("lanes")
    )
    lane = F.pmod(F.xxhash64("group"), "lanes")
    return (
        banded.join(F.broadcast(bands), "band").withColumn("lane", lane).drop("lanes")
    )
