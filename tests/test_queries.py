"""Tests comparing each exact query to its SQL definition on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyweir.catalog import QUERIES
from tallyweir.plans.definitions import SQL_FILES
from tests.support import assert_matches_definition, physical_plan

EXACT_QUERIES = [name for name in QUERIES if name in SQL_FILES]
ORDER_DEPENDENT_QUERIES = [
    "store_fire_points",
    "store_fire_histogram",
    "store_top_three_on_fire",
    "store_top_three_event_time_replay",
    "store_top_three_changes",
    "store_errors_per_firing",
    "store_counter_snapshot",
    "store_arrival_disorder",
    "topic_top_three_on_count",
]


@pytest.fixture(scope="module")
def runs(request, spark):
    """Yield futures for the selected queries, run concurrently as a small one leaves cores idle."""
    selected_cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(3)
    yield {
        (tables, name): pool.submit(
            QUERIES[name], spark, request.getfixturevalue(tables)
        )
        for tables, name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERIES)
@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_query_matches_sql_definition(request, runs, tables, name):
    result_df = runs[tables, name].result()
    plan = physical_plan(result_df)
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in plan
    assert (
        assert_matches_definition(result_df, name, request.getfixturevalue(tables)) > 0
    )


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_query_handles_empty_tables(request, runs, tables, name):
    result_df = runs[tables, name].result()
    if name in EXACT_QUERIES:
        assert_matches_definition(result_df, name, request.getfixturevalue(tables))
    else:
        assert result_df.isEmpty()


@pytest.mark.parametrize("name", ORDER_DEPENDENT_QUERIES)
def test_hot_key_slicing_preserves_results(spark, odd_dir, rows_per_task, name):
    rows_per_task(110)
    assert_matches_definition(QUERIES[name](spark, odd_dir), name, odd_dir)
