"""Tests that the Bloom filter limits shuffling to possible duplicates without changing results."""

import pytest

from tallyweir.catalog import QUERIES
from tallyweir.operators import sieve
from tallyweir.plans.store.events import DEDUP_KEYS
from tallyweir.sources.tables import STORE_EVENTS
from tests import odd_tables
from tests.support import assert_matches_definition, rows_of


@pytest.mark.parametrize(("words", "most_aside"), [(1, 5000), (sieve.WORDS, 510)])
def test_bloom_filter_split_has_no_false_negatives_or_lost_rows(
    spark, monkeypatch, words, most_aside
):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = spark.range(5000)
    members_df = spark.range(0, 5000, 10)
    outputs = sieve.split_by_bloom_filter(
        df, "xxhash64(id)", sieve.build_bloom_filter(members_df, "xxhash64(id)")
    )
    main_rows, side_rows = map(rows_of, outputs)
    assert main_rows + side_rows == rows_of(df)
    assert rows_of(members_df) <= side_rows and side_rows.total() <= most_aside


def test_merge_groups_only_duplicate_events(spark, tmp_path, monkeypatch):
    # Ten events are redelivered immediately, and another ten in the last batch.
    event_ids = [*range(10), *range(900), *range(20, 30)]
    rows = [
        (seq, str(n), "shop", "app", "install", 0, seq)
        for seq, n in enumerate(event_ids)
    ]
    data_dir = odd_tables.write(
        tmp_path, {"store_events": odd_tables.as_arrow(STORE_EVENTS, rows)}
    )
    dataframe_cls = type(spark.range(0))
    original_group_by = dataframe_cls.groupBy
    grouped_row_counts = []

    def spy_group_by(df, *columns):
        if set(DEDUP_KEYS) <= set(map(str, columns)):
            grouped_row_counts.append(df.count())
        return original_group_by(df, *columns)

    monkeypatch.setattr(dataframe_cls, "groupBy", spy_group_by)
    merged_df = QUERIES["store_events_merge"](spark, data_dir)
    assert assert_matches_definition(merged_df, "store_events_merge", data_dir) == 900
    assert sum(grouped_row_counts) == 40


def test_merge_preserves_distinct_events_on_hash_collision(spark, odd_dir, monkeypatch):
    for hash_constant in ("EVENT_HASH", "SEQ_HASH"):
        monkeypatch.setattr(
            f"tallyweir.plans.store.event_jobs.{hash_constant}", "xxhash64('all alike')"
        )
    merged_df = QUERIES["store_events_merge"](spark, odd_dir)
    assert_matches_definition(merged_df, "store_events_merge", odd_dir)
