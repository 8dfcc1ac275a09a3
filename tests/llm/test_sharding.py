"""Test shard balancing, group co-location, slot numbering and output files."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from tallyweir.llm.queries import shard_manifest
from tallyweir.llm.sharding import assign_shards, place, write_shards
from tests.llm.support import (
    make_documents_df,
    numbered,
    random_text,
    make_document_row,
)
from tests.support import to_pandas_utc, rows_of


def relative_shard_loads(manifest):
    """Return each shard's load relative to the mean, asserting that its slots are contiguous."""
    shards = manifest.groupby("shard")
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in shards.slot)
    loads = shards.agg(
        size=("size", "sum"), tokens=("tokens", "sum"), rows=("slot", "count")
    )
    return loads / loads.mean()


def test_place_picks_highest_dot_product_among_shards_with_byte_capacity():
    remaining_capacity = np.array([[0.7, 0.1, 0.1], [0.6, 0.9, 0.1], [0.4, 2.0, 1.0]])
    assert place(
        np.array([[0.1, 0.0, 0.5], [0.5, 0.5, 0.0]]), remaining_capacity
    ).tolist() == [2, 1]


def test_sample_documents(spark, sample_dir, sample_docs):
    manifest = to_pandas_utc(shard_manifest(spark, sample_dir))
    texts = manifest.doc_id.map(
        {doc["doc_id"]: doc["text"].encode() for doc in sample_docs}
    )
    assert sorted(manifest.doc_id) == sorted(doc["doc_id"] for doc in sample_docs)
    assert manifest["size"].equals(texts.map(len) + 8)
    assert manifest.text_crc32.equals(texts.map(zlib.crc32))
    assert manifest.groupby(texts).shard.nunique().max() == 1
    loads = relative_shard_loads(manifest)
    assert (
        list(loads.index) == list(range(24)) and loads["size"].between(0.99, 1.01).all()
    )


def test_parallel_assignment_balances_bytes_tokens_and_rows(spark):
    texts = [
        f"{n} " + ("a " if n % 3 else "lengthy_word ") * (n % 50) for n in range(12_000)
    ]
    manifest = to_pandas_utc(
        assign_shards(numbered(spark, texts), 5, groups_per_lane=1_000)
    )
    assert (
        (relative_shard_loads(manifest) - 1).abs().max().le([0.002, 0.02, 0.02]).all()
    )


def test_splits_only_groups_exceeding_shard_capacity(spark):
    texts = [
        random_text(0 if n % 3 == 0 else 1 if n % 20 == 1 else n, 30)
        for n in range(3_000)
    ]
    manifest = to_pandas_utc(assign_shards(numbered(spark, texts), 8))
    shards_per_group = manifest.groupby("text_crc32").shard.nunique()
    assert list(shards_per_group[shards_per_group > 1].index) == [
        zlib.crc32(texts[0].encode())
    ]
    assert relative_shard_loads(manifest)["size"].between(0.99, 1.01).all()


def test_shards_stay_balanced_with_heavily_duplicated_row(spark):
    rows = [
        (
            make_document_row(None, random_text(0, 30))
            if n % 3 == 0
            else make_document_row(n, random_text(n, 30))
        )
        for n in range(3_000)
    ]
    manifest = to_pandas_utc(assign_shards(make_documents_df(spark, rows), 8))
    assert len(manifest) == len(rows) and manifest.doc_id.isna().sum() == 1_000
    assert (relative_shard_loads(manifest)["size"] - 1).abs().max() < 0.01


def test_edge_case_rows_round_trip_through_shard_files(spark, awkward, tmp_path):
    write_shards(awkward, str(tmp_path / "shards"), 3)
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter(tuple(row.document) for row in stored_df.collect()) == rows_of(
        awkward
    )
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        files = sorted(shard_dir.glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_empty_table(no_docs):
    assert assign_shards(no_docs).collect() == []
