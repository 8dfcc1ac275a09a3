"""Near-duplicate detection by SimHash (Charikar, 2002) and meet-in-the-middle ball hashing.

Two fingerprints are within the radius if and only if their Hamming balls of half the radius share
a variant. An odd radius is split unevenly: fingerprints that far apart differ in parity, so those
with odd parity use the larger half and the rest use the smaller.

Variants are partitioned by cell, an XOR-fold of their bits into a short hash. That hash is linear,
so all variants of a fingerprint in one cell are shuffled as one row and expanded afterwards.
Fingerprints are deduplicated first, so the number sharing a variant is bounded by the ball size.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, islice, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.llm.batches import make_text_udf
from tallyweir.llm.components import connected_components, min_component_labels
from tallyweir.llm.corpus import (
    ROW_KEY,
    wrap_with_row_key,
    row_key,
    shuffle_partitions,
    join_on_row_key,
    deduplicate_by_row_key,
)
from tallyweir.llm.skew import skew_join
from tallyweir.workspace import materialize

BITS = 64
SEED = 42
SHINGLES_PER_BLOCK = 16_384
VARIANTS_PER_CELL = 2_000_000
CELLS_PER_TASK = 4


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Group documents into connected components of fingerprints at most ``radius`` bits apart.

    Returns one row per input row: ``doc_id``, the row key, ``fingerprint`` (signed 64-bit),
    ``component_id`` (the group's smallest id) and ``is_first`` (true for that document).

    Texts with no words, including nulls, get fingerprint 0 and are matched normally. Null ids sort
    last, so ``component_id`` is null only if every id in the group is. Different texts with the
    same id are separate documents, ordered by hash. Duplicate rows produce identical output rows.
    Other columns are ignored.
    """
    if shingle_words < 1 or not 0 <= radius <= 6:
        raise ValueError(
            "shingles need a word at least, and the radius must be from 0 to 6"
        )
    simhash_udf = make_text_udf(
        lambda texts: pa.array(
            [simhash(text, shingle_words) for text in texts], pa.int64()
        ),
        "long",
    )
    fingerprints = materialize(
        docs.select("doc_id", *row_key(), simhash_udf("text").alias("node"))
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("no_id"), *ROW_KEY)
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min(sort_key).alias("first"))
    )
    roots = connected_components(hamming_edges(nodes.select("node"), radius))
    nodes_with_root = materialize(
        nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    )
    representatives = nodes_with_root.groupBy("root").agg(F.min("first").alias("first"))
    labelled_nodes = materialize(
        skew_join(nodes_with_root.drop("first"), representatives, "root").drop("root")
    )
    return skew_join(fingerprints, labelled_nodes, "node").select(
        "doc_id",
        *ROW_KEY,
        F.col("node").alias("fingerprint"),
        F.when(~F.col("first.no_id"), F.col("first.key_id")).alias("component_id"),
        (sort_key == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep only the first row of each group from :func:`near_duplicate_groups`, unchanged."""
    groups = near_duplicate_groups(docs, shingle_words, radius)
    representatives = groups.filter("is_first").select(*ROW_KEY)
    return join_on_row_key(
        deduplicate_by_row_key(wrap_with_row_key(docs), groups),
        representatives,
        "left_semi",
    ).select("row.*")


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a fingerprint from the bits set in over half of the shingles' XXH64 hashes.

    Only ASCII letters are lower-cased. A text shorter than a shingle is treated as one shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(SEED))
    bit_counts = np.zeros(BITS, np.int64)
    while block := b"".join(islice(digests, SHINGLES_PER_BLOCK)):
        bits = np.unpackbits(np.frombuffer(block, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1), signed=True
    )


def hamming_edges(nodes: DataFrame, radius: int) -> DataFrame:
    """Return edges ``(a, b)`` with the same components as all node pairs within ``radius`` bits."""
    num_variants = nodes.count() * sum(
        math.comb(BITS, k) for k in range((radius + 1) // 2 + 1)
    )
    num_cells = max(
        num_variants / VARIANTS_PER_CELL, CELLS_PER_TASK * shuffle_partitions(nodes)
    )
    cell_bits = math.ceil(math.log2(num_cells))
    ball = HammingBall.of(radius, cell_bits)

    node = F.col("node")
    shifted = (F.shiftrightunsigned(node, shift) for shift in range(0, BITS, cell_bits))
    base_cell = reduce(Column.bitwiseXOR, shifted).bitwiseAND(2**cell_bits - 1)
    inner_deltas, all_deltas = (
        F.lit(np.array(sorted(m))) for m in (ball.inner, ball.inner | ball.rim)
    )
    deltas = F.explode(
        F.when(F.bit_count(node).bitwiseAND(1) == 1, all_deltas).otherwise(inner_deltas)
    )
    return (
        nodes.select(node, deltas.alias("move"))
        .withColumn("cell", base_cell.bitwiseXOR(F.col("move")))
        .groupBy("cell")
        .applyInArrow(lambda cell: ball.links_in(cell), "a LONG, b LONG")
    )


@dataclass(frozen=True)
class HammingBall:
    """Bit-flip masks for half the radius, keyed by the XOR delta they apply to the cell.

    ``inner`` holds the masks of up to ``radius // 2`` bits. For an odd radius, ``rim`` holds the
    masks with one more bit.
    """

    radius: int
    inner: dict[int, np.ndarray]
    rim: dict[int, np.ndarray]

    @classmethod
    def of(cls, radius: int, cell_bits: int) -> HammingBall:
        """Build the ball for cells of ``cell_bits`` bits."""

        def build_masks(sizes: range) -> dict[int, np.ndarray]:
            masks_by_delta = defaultdict(list)
            for bits in (
                bits for size in sizes for bits in combinations(range(BITS), size)
            ):
                delta = reduce(xor, (1 << bit % cell_bits for bit in bits), 0)
                masks_by_delta[delta].append(sum(1 << bit for bit in bits))
            return {
                delta: np.array(masks, np.uint64)
                for delta, masks in masks_by_delta.items()
            }

        rim_bits = radius // 2 + 1
        return cls(
            radius,
            build_masks(range(rim_bits)),
            build_masks(range(rim_bits, rim_bits + radius % 2)),
        )

    def links_in(self, cell: pa.Table) -> pa.Table:
        """Expand the variants in one cell and return edges between fingerprints that share one.

        Any fingerprint that generates a variant is within the radius of every fingerprint with
        that variant in its inner ball. Each is therefore linked only to the first of those, so a
        variant yields at most one edge per fingerprint that generates it.
        """
        fingerprints, node_indices = np.unique(
            cell["node"].to_numpy().view(np.uint64), return_inverse=True
        )
        deltas = cell["move"].to_numpy()
        has_odd_parity = np.bitwise_count(fingerprints[node_indices]) % 2 == 1

        def expand_variants(
            masks_by_delta: dict[int, np.ndarray], row_filter: np.ndarray | bool
        ):
            source_nodes = [node_indices[:0]]
            variants = [fingerprints[:0]]
            for delta, masks in masks_by_delta.items():
                selected = node_indices[(deltas == delta) & row_filter]
                source_nodes.append(np.repeat(selected, len(masks)))
                variants.append((fingerprints[selected, None] ^ masks).ravel())
            return np.concatenate(source_nodes), np.concatenate(variants)

        inner_nodes, inner_variants = expand_variants(self.inner, True)
        rim_nodes, rim_variants = expand_variants(self.rim, has_odd_parity)
        matches = (
            pc.index_in(
                np.concatenate([inner_variants, rim_variants]), pa.array(inner_variants)
            )
            .fill_null(-1)
            .to_numpy()
        )
        source_nodes = np.concatenate([inner_nodes, rim_nodes])[matches >= 0]
        a, b = np.divmod(
            np.unique(
                source_nodes * len(fingerprints) + inner_nodes[matches[matches >= 0]]
            ),
            len(fingerprints),
        )
        within_radius = (
            np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= self.radius
        )
        roots = fingerprints[
            min_component_labels(a[within_radius], b[within_radius], len(fingerprints))
        ]
        non_root = roots != fingerprints
        return pa.table(
            {
                "a": fingerprints[non_root].view(np.int64),
                "b": roots[non_root].view(np.int64),
            }
        )
