"""Executor-side aggregation of a numbered bundle into running totals and top-k lists.

Like ``trigger_tasks``, this module is pickled by value and shipped to the executors.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

from tallyweir.operators.trigger_tasks import SortedBundle, NumberedBundle, run_bounds

# Helper columns: the row's increment, its unpublished portion, and the item's top-k list id.
AMOUNT = "_amount"
UNPUBLISHED = "_unpublished"
LIST = "_list"


class RunningTotals:
    """Running totals per group and item, evaluated at every row."""

    def __init__(
        self, bundle: NumberedBundle, keys: Sequence[str], item: Sequence[str]
    ) -> None:
        self._bundle = bundle
        self._keys = keys
        self._item = item
        self._items = bundle.ranks(item)
        self._counter = bundle.member * len(self._items) + self._items
        self._by_counter = np.argsort(self._counter, kind="stable")
        starts, ends = run_bounds(self._counter[self._by_counter])
        sums = np.append(0, np.cumsum(bundle.longs(AMOUNT)[self._by_counter]))
        self._totals = np.empty_like(self._counter)
        self._totals[self._by_counter] = sums[1:] - np.repeat(
            sums[starts], ends - starts
        )

    def leaders(self, size: int, details: Mapping[str, str]) -> pa.Table:
        """Return the top-k lists at each firing. ``details`` maps aliases to firing-row columns."""
        bundle = self._bundle
        firing_rows = np.flatnonzero(bundle.fires)
        rows, entries = _top_k_snapshots(
            bundle, firing_rows, self._item, self._items, self._totals, size
        )
        detail_values = bundle.pick(list(set(details.values())), rows)
        return pa.table(
            bundle.pick(self._keys, rows)
            | {"fire_no": bundle.fire_no[rows], "firings": bundle.firings[rows]}
            | {name: detail_values[column] for name, column in details.items()}
            | entries
        )

    def per_stretch(self) -> pa.Table:
        """Return each item's increment and running total per completed trigger interval."""
        bundle = self._bundle
        rows, (added,) = self._sum_runs([bundle.fire_no], bundle.longs(AMOUNT))
        should_emit = (added > 0) & (bundle.fire_no <= bundle.firings)[rows]
        rows = rows[should_emit]
        added = added[should_emit]
        values = {
            "fire_no": bundle.fire_no[rows],
            "added": added,
            "total": self._totals[rows],
        }
        return pa.table(bundle.pick([*self._keys, *self._item], rows) | values)

    def balances(self) -> pa.Table:
        """Return each item's sum in this bundle and the portion pending until the next firing."""
        bundle = self._bundle
        pending_amounts = bundle.longs(UNPUBLISHED) * (bundle.fire_no > bundle.firings)
        rows, (total, pending) = self._sum_runs(
            [], bundle.longs(AMOUNT), pending_amounts
        )
        values = {"firings": bundle.firings[rows], "total": total, "pending": pending}
        return pa.table(bundle.pick([*self._keys, *self._item], rows) | values).filter(
            total > 0
        )

    def leaders_and_balances(self, size: int, details: Mapping[str, str]) -> pa.Table:
        """Union the top-k and balance rows into one table, since a task has only one output."""
        tables = [self.leaders(size, details), self.balances()]
        return pa.concat_tables(tables, promote_options="default")

    def _sum_runs(
        self, periods: Sequence[np.ndarray], *amounts: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the last row index and the input-row sums of ``amounts`` per item and period."""
        order = self._by_counter
        is_input = self._bundle.is_input
        starts, ends = run_bounds(
            *(values[order] for values in (self._counter, *periods))
        )
        sums = [
            np.add.reduceat((values * is_input)[order], starts) for values in amounts
        ]
        return order[ends - 1], sums


def compute_opening_top_k(
    closing_top_k: pa.Table, group: Sequence[str], item: Sequence[str], size: int
) -> pa.Table:
    """Compute each slice's initial top-k from the top closing totals of a key's earlier slices."""
    *keys, slice_col = group
    bundle = SortedBundle(closing_top_k, keys, [slice_col])
    slice_end_rows = run_bounds(bundle.longs(slice_col))[0][1:] - 1
    item_ids = bundle.ranks(item)
    totals = bundle.longs("total")
    rows, entries = _top_k_snapshots(
        bundle, slice_end_rows, item, item_ids, totals, size
    )
    return pa.table(bundle.pick(group, rows + 1) | entries)


def _top_k_snapshots(
    bundle: SortedBundle,
    snapshot_rows: np.ndarray,
    item: Sequence[str],
    item_ids: np.ndarray,
    totals: np.ndarray,
    size: int,
) -> tuple[np.ndarray, dict]:
    """Return the snapshot row index and columns of each top-k entry as of ``snapshot_rows``."""
    # Complex numbers compare by their real part first, so one array holds both the total and the
    # tie-breaker. Offsetting each group above the previous one resets the running maximum.
    max_totals = bundle.greatest(totals)
    baseline = (np.cumsum(max_totals) - max_totals)[bundle.member]
    list_ids = bundle.longs(LIST, missing=-1)
    scores = baseline + totals - 1j * item_ids
    per_list = (
        np.where(list_ids == n, scores, baseline)
        for n in range(list_ids.max(initial=0) + 1)
    )
    snapshots = np.array(
        [
            rank_scores[snapshot_rows] - baseline[snapshot_rows]
            for candidates in per_list
            for rank_scores in _running_top_k(candidates, baseline, item_ids, size)
        ]
    )
    position, snapshot_idx = np.nonzero(snapshots.real > 0)
    entries = snapshots[position, snapshot_idx]
    item_to_row = np.empty_like(item_ids)
    item_to_row[item_ids] = np.arange(len(item_ids))
    return snapshot_rows[snapshot_idx], {
        "place": (position % size + 1).astype(np.int32),
        **bundle.pick(item, item_to_row[-entries.imag.astype(np.int64)]),
        "total": entries.real.astype(np.int64),
    }


def _running_top_k(
    candidates: np.ndarray, baseline: np.ndarray, item_ids: np.ndarray, size: int
) -> Iterator[np.ndarray]:
    """Yield the score at each rank after every row, using a vectorised insertion sort.

    Each rank is one running maximum. A candidate is compared with the rank's previous score and the
    lower one moves to the next rank, unless it is a stale total for the row's own item.
    """
    for _ in range(size):
        running_max = np.maximum.accumulate(candidates)
        yield running_max
        prev_max = np.maximum(np.append(0, running_max[:-1]), baseline)
        candidates = np.where(
            -prev_max.imag == item_ids, baseline, np.minimum(candidates, prev_max)
        )
