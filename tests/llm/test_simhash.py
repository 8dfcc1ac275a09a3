"""Test SimHash fingerprints, edges and groups against a brute-force all-pairs reference."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
import xxhash

from tallyweir.llm.components import connected_components
from tallyweir.llm.corpus import WORD_PATTERN
from tallyweir.llm.queries import simhash_groups
from tallyweir.llm.simhash import (
    drop_near_duplicates,
    hamming_edges,
    near_duplicate_groups,
)
from tests.llm.support import edge_case_rows
from tests.support import rows_of


def reference_fingerprint(text):
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def find_pairs_within_radius(ids, fingerprints, radius):
    values = np.array([fingerprint % 2**64 for fingerprint in fingerprints], np.uint64)
    index_pairs = np.argwhere(
        np.triu(np.bitwise_count(values[:, None] ^ values) <= radius)
    )
    return [(ids[a], ids[b]) for a, b in index_pairs]


def test_sample_documents(spark, sample_dir, sample_docs):
    ids = [doc["doc_id"] for doc in sample_docs]
    fingerprints = [reference_fingerprint(doc["text"]) for doc in sample_docs]
    groups = reference_connected_components(
        ids, find_pairs_within_radius(ids, fingerprints, 3)
    )
    expected = Counter(
        (doc_id, f"{bits:016x}", groups[doc_id])
        for doc_id, bits in zip(ids, fingerprints)
    )
    assert rows_of(simhash_groups(spark, sample_dir)) == expected


@pytest.mark.parametrize("radius", range(5))
def test_hamming_edges_produce_same_components_as_brute_force(spark, radius):
    rng, nodes = Random(radius), {0, -1, -(2**63)}
    for _ in range(200):
        bits = rng.getrandbits(64)
        for _ in range(4):
            bits ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            nodes.add(bits - 2**63)
    nodes = sorted(nodes)
    edges = hamming_edges(
        spark.createDataFrame(zip(nodes), "node LONG"), radius
    ).collect()
    expected = reference_connected_components(
        nodes, find_pairs_within_radius(nodes, nodes, radius)
    )
    assert reference_connected_components(nodes, edges) == expected


def test_dense_cluster_produces_few_edges(spark):
    edges = hamming_edges(spark.range(2**12).toDF("node"), 3).collect()
    assert len(edges) < 16 * 2**12
    assert set(reference_connected_components(range(2**12), edges).values()) == {0}


def test_components_spanning_multiple_tasks(spark):
    edges = [(n, n + 1) for n in range(150)] + [(-1, n) for n in range(200, 500)]
    edges += [(n, n + 1) for n in range(600, 700, 2)]
    actual = connected_components(
        spark.createDataFrame(edges, "a LONG, b LONG"), 60
    ).collect()
    nodes = {node for edge in edges for node in edge}
    assert len(actual) == len(nodes) and len({root for _, root in actual}) == 52
    assert reference_connected_components(
        nodes, actual
    ) == reference_connected_components(nodes, edges)


def test_edge_case_rows(awkward):
    actual = near_duplicate_groups(awkward).collect()
    assert Counter((r.doc_id, r.fingerprint % 2**64) for r in actual) == Counter(
        (row["doc_id"], reference_fingerprint(row["text"])) for row in edge_case_rows()
    )
    assert {r.component_id for r in actual if r.fingerprint == 0} == {1}
    assert {r.component_id for r in actual if r.doc_id is None} == {1, None}


def test_deduplication_keeps_one_row_per_group(awkward):
    deduplicated_df = drop_near_duplicates(awkward)
    rows = rows_of(deduplicated_df)
    assert deduplicated_df.columns == awkward.columns and rows <= rows_of(awkward)
    assert Counter(r[0] for r in rows.elements()) == Counter(
        [1, 4, 5, 6, 7, 8, 8, None, -(2**63)]
    )


def test_empty_table(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []
