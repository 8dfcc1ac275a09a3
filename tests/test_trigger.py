"""Tests comparing the threshold trigger and its leaderboards to a sequential reference."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweir.operators import leader_tasks, trigger_tasks
from tallyweir.operators.leaders import TriggeredCounter
from tallyweir.operators.slicing import slice_hot_keys
from tallyweir.operators.trigger import Trigger
from tallyweir.plans.store import firings, messages
from tallyweir.sources.tables import STORE_EVENTS
from tests.odd_tables import as_arrow
from tests.support import rows_of

STEPS = st.lists(
    st.tuples(
        st.sampled_from(["x", "", None]),
        st.sampled_from("abcde"),
        st.sampled_from([0, 0, 1, 1, 2, 9]),
        st.sampled_from([0, 0, 0, 1]),
    ),
    min_size=1,
    max_size=80,
)
LIMITS = st.lists(st.integers(1, 8), min_size=2, max_size=2)


def reference_trigger(events, thresholds, size=3):
    """Return (fire_no, fires) for each (key, item, *weights) event, and all leaderboard rows."""
    counters = defaultdict(lambda: [0, 0])
    fire_counts = Counter()
    totals = defaultdict(Counter)
    trigger_results, leaderboard_rows = [], Counter()
    for seq, (key, item, *weights) in enumerate(events):
        counters[key] = [
            count + weight for count, weight in zip(counters[key], weights)
        ]
        totals[key][item] += 1
        should_fire = any(
            count >= threshold for count, threshold in zip(counters[key], thresholds)
        )
        trigger_results.append((fire_counts[key] + 1, should_fire))
        if should_fire:
            counters[key], fire_counts[key] = [0, 0], fire_counts[key] + 1
            ranked = sorted(
                totals[key].items(), key=lambda entry: (-entry[1], entry[0])
            )
            for rank, entry in enumerate(ranked[:size], start=1):
                leaderboard_rows[key, fire_counts[key], rank, seq, *entry] += 1
    return trigger_results, leaderboard_rows


def make_task_input(events):
    keys, items, first_weights, second_weights = zip(*events)
    return pa.table(
        {
            "key": pa.array(keys, pa.string()),
            "seq": range(len(events)),
            "item": items,
            trigger_tasks.WEIGHT.format(0): first_weights,
            trigger_tasks.WEIGHT.format(1): second_weights,
            trigger_tasks.EARLIER: [0] * len(events),
            trigger_tasks.FINAL: pa.nulls(len(events), pa.int64()),
            leader_tasks.AMOUNT: [1] * len(events),
            leader_tasks.LIST: [0] * len(events),
        }
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(STEPS, LIMITS, st.integers(1, 25))
def test_chained_slices_match_single_pass_firings(events, thresholds, slice_size):
    spec = trigger_tasks.TriggerSpec(["key", "slice"], ["seq"], thresholds)
    slice_ids = pa.array([seq // slice_size for seq in range(len(events))])
    table = make_task_input(events).append_column("slice", slice_ids)[::-1]
    summaries = trigger_tasks.summarise_slices(table, spec).to_batches(max_chunksize=2)
    initial_states = pa.Table.from_batches(
        trigger_tasks.chain_slices(iter(summaries), spec)
    )
    seeded_table = pa.concat_tables([table, initial_states], promote_options="default")
    numbered = trigger_tasks.number_rows(
        trigger_tasks.NumberedBundle(seeded_table, spec), ["key", "seq"]
    )
    numbered = numbered.sort_by("seq").to_pylist()

    assert [(row["fire_no"], row["fires"]) for row in numbered] == reference_trigger(
        events, thresholds
    )[0]
    fire_counts = Counter(row["key"] for row in numbered if row["fires"])
    assert all(row["firings"] == fire_counts[row["key"]] for row in numbered)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(STEPS, LIMITS, st.integers(1, 4))
def test_running_top_k_matches_full_sort_at_each_firing(events, thresholds, size):
    spec = trigger_tasks.TriggerSpec(["key"], ["seq"], thresholds)
    bundle = trigger_tasks.NumberedBundle(make_task_input(events)[::-1], spec)
    leaders = leader_tasks.RunningTotals(bundle, ["key"], ["item"]).leaders(
        size, {"at": "seq"}
    )
    columns = leaders.select(
        ["key", "fire_no", "place", "at", "item", "total"]
    ).to_pydict()
    assert (
        Counter(zip(*columns.values()))
        == reference_trigger(events, thresholds, size)[1]
    )


def test_top_items_carry_over_to_slices_where_they_are_absent(spark, rows_per_task):
    rng = random.Random(5)
    early_events = [(None, item, 1, 0) for item in "abc" * 40]
    later_events = [
        (
            rng.choice([None, None, None, f"cold {n % 40}"]),
            rng.choice("defghijklm"),
            1,
            n % 2,
        )
        for n in range(600)
    ]
    zero_weight_events = [(None, "z", 0, 0)] * 150
    events = early_events + later_events[:300] + zero_weight_events + later_events[300:]
    rows_per_task(60)
    sliced = slice_hot_keys(
        spark.createDataFrame(make_task_input(events)), ["key"], ["seq"]
    )
    thresholds = {trigger_tasks.WEIGHT.format(0): 7, trigger_tasks.WEIGHT.format(1): 4}
    leaderboard_df = TriggeredCounter(Trigger(sliced, thresholds), ("item",)).leaders(
        at="seq"
    )
    assert sliced.has_hot_keys
    assert (
        rows_of(leaderboard_df.drop("firings")) == reference_trigger(events, [7, 4])[1]
    )


def test_hot_keys_sharing_bundles_match_reference(spark, rows_per_task):
    rng = random.Random(6)
    events = [
        (f"key {rng.randrange(40)}", rng.choice("abcdef"), n % 3, n % 2)
        for n in range(4000)
    ]
    rows_per_task(80)
    sliced = slice_hot_keys(
        spark.createDataFrame(make_task_input(events)), ["key"], ["seq"]
    )
    thresholds = {trigger_tasks.WEIGHT.format(0): 7, trigger_tasks.WEIGHT.format(1): 4}
    leaderboard_df = TriggeredCounter(Trigger(sliced, thresholds), ("item",)).leaders(
        at="seq"
    )
    assert sliced.hot_rows.count() == len(events)
    assert (
        rows_of(leaderboard_df.drop("firings")) == reference_trigger(events, [7, 4])[1]
    )


def test_rejects_threshold_below_one(spark):
    sliced = slice_hot_keys(
        spark.range(3).selectExpr("id", "'k' AS key"), ["key"], ["id"]
    )
    with pytest.raises(ValueError, match="at least 1"):
        Trigger(sliced, {"1": 0})


@pytest.fixture(scope="module")
def threshold_cases(spark):
    """Return events for each threshold scenario, using the scenario name as the store name."""
    scenarios = {
        "one short": [(99, "1", "install"), (49, "1", "uninstall")],
        "other types": [
            (200, "1", event_type)
            for event_type in ("update", "Install", "error", "page_view")
        ],
        "installs": [(2, "1", "update"), (100, "1", "install")],
        "both reset": [
            (99, "1", "install"),
            (50, "1", "uninstall"),
            (99, "2", "install"),
        ],
        "totals stay": [(50, "2", "uninstall"), (50, "10", "uninstall")],
    }
    events = [
        (store, app_id, event_type)
        for store, event_specs in scenarios.items()
        for count, app_id, event_type in event_specs
        for _ in range(count)
    ]
    rows = [(seq, None, *event, -seq, 0) for seq, event in enumerate(events)]
    return spark.createDataFrame(as_arrow(STORE_EVENTS, rows))


def test_store_trigger_fires_at_exactly_100_installs_or_50_uninstalls(threshold_cases):
    columns = ["store_name", "fire_no", "cause", "installs", "uninstalls", "buffered"]
    assert sorted(
        rows_of(firings.fire_points(threshold_cases), *columns).elements()
    ) == [
        ("both reset", 1, "uninstall", 99, 50, 149),
        ("installs", 1, "install", 100, 0, 102),
        ("totals stay", 1, "uninstall", 0, 50, 50),
        ("totals stay", 2, "uninstall", 0, 50, 50),
    ]


def test_leaderboard_messages_are_cumulative_and_omit_events_after_last_firing(
    threshold_cases,
):
    messages_df = messages.format_leaderboard_messages(
        firings.top_three(threshold_cases)
    )
    assert [
        row.message for row in messages_df.orderBy("store_name", "tick").collect()
    ] == [
        "both reset \nList((1install,99), (1uninstall,50))",
        "installs \nList((1install,100), (1update,2))",
        "totals stay \nList((2uninstall,50))",
        "totals stay \nList((10uninstall,50), (2uninstall,50))",
    ]
