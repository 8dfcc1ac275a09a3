"""Test skew-aware prefix sums and joins against plain Spark, and plans that shuffle text."""

import pytest
from pyspark.sql import functions as F

from tallyweir.llm.corpus import (
    DOCUMENTS,
    wrap_with_row_key,
    row_key,
    deduplicate_by_row_key,
)
from tallyweir.llm.mixing import mix
from tallyweir.llm.simhash import drop_near_duplicates
from tallyweir.llm.skew import skew_join, with_exclusive_prefix_sum
from tests.support import physical_plan, rows_of


def make_skewed_df(spark):
    key_expr = "IF(id % 2 = 0, 0, nullif(id % 7, 3)) AS key"
    return spark.range(40_000).selectExpr(
        key_expr, "xxhash64(id) AS place", "id % 10 AS amount"
    )


def test_prefix_sum_carries_across_range_partitions(spark):
    df = make_skewed_df(spark)
    window_sum = F.expr("sum(amount) OVER (PARTITION BY key ORDER BY place) - amount")
    actual_df = with_exclusive_prefix_sum(
        df, ["key"], ["place"], F.col("amount"), "before"
    )
    assert rows_of(actual_df) == rows_of(df.withColumn("before", window_sum))


def test_skew_join_matches_regular_join(spark):
    df = make_skewed_df(spark)
    lookup_df = spark.range(6).selectExpr("id AS key", "-id AS value")
    assert rows_of(skew_join(df, lookup_df, "key", hot_keys=2)) == rows_of(
        df.join(lookup_df, "key")
    )


@pytest.mark.parametrize("keep", [drop_near_duplicates, mix])
def test_plan_avoids_sort_aggregate_for_unique_rows(spark, sample_dir, keep):
    assert "SortAggregate" not in physical_plan(keep(DOCUMENTS.read(spark, sample_dir)))


def test_duplicate_rows_are_partially_aggregated_before_shuffle(spark):
    docs_df = spark.range(3_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS doc_id", "'word' AS text"
    )
    deduplicated_df = deduplicate_by_row_key(
        wrap_with_row_key(docs_df), docs_df.select(*row_key())
    ).select("row.*")
    assert rows_of(deduplicated_df) == rows_of(docs_df.distinct())
    assert "partial_first" in physical_plan(deduplicated_df).rpartition("Exchange")[2]
