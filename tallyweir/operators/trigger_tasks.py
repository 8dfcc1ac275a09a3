"""Executor-side Arrow processing for the threshold trigger.

This module imports nothing from the package, so it can be pickled by value and sent to executors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Helper columns: a row's increment for each counter, and its key's firing count before the row's
# group and at the end of the input. Only a slice's initial-state rows have the last one.
WEIGHT = "_weight_{}"
EARLIER = "_earlier"
FINAL = "_final"
# A row's contribution to its item's share within the trigger window.
SHARE_COLUMN = "_share"


class TriggerSpec(NamedTuple):
    """The grouping columns, the order columns, and the limit of each counter."""

    group: Sequence[str]
    order: Sequence[str]
    limits: Sequence[int]


class SortedBundle:
    """Complete groups of rows in sorted order. All arrays and row indices use that order."""

    def __init__(
        self, table: pa.Table, group: Sequence[str], order: Sequence[str]
    ) -> None:
        group_ids = _compute_ranks(table, group)
        self._table = table
        self._rows = np.lexsort(
            [*(_to_sort_key(table, name) for name in reversed(order)), group_ids]
        )
        self.member = group_ids[self._rows]
        self.starts, self.ends = run_bounds(self.member)

    def longs(self, name: str, missing: int = 0) -> np.ndarray:
        """Return an integer column's values, using ``missing`` for nulls or an absent column."""
        if name not in self._table.column_names:
            return np.full(len(self._rows), missing)
        return self._table[name].fill_null(missing).to_numpy()[self._rows]

    def ranks(self, names: Sequence[str]) -> np.ndarray:
        """Return each row's 0-based dense rank over the given columns."""
        return _compute_ranks(self._table, names)[self._rows]

    def greatest(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum value per group."""
        return np.maximum.reduceat(values, self.starts)

    def pick(
        self, names: Sequence[str], rows: np.ndarray
    ) -> dict[str, pa.ChunkedArray]:
        """Select the given columns and rows, cast to the types Spark expects."""
        selected = self._table.select(names).take(self._rows[rows])
        return {
            name: (
                values.cast(pa.timestamp("us", "UTC"))
                if _is_timestamp(values)
                else values
            )
            for name, values in zip(names, selected.columns)
        }


class NumberedBundle(SortedBundle):
    """A bundle with each row's ``fire_no``, ``fires`` and ``firings``."""

    def __init__(self, table: pa.Table, rule: TriggerSpec) -> None:
        super().__init__(table, rule.group, rule.order)
        _, first_firing, next_firing = _build_firing_links(self, rule.limits)
        self.fires = np.zeros(table.num_rows, dtype=bool)
        for row, end in zip(first_firing.tolist(), self.ends.tolist()):
            while row < end:
                self.fires[row] = True
                row = next_firing[row]

        running_firings = np.cumsum(self.fires)
        prior_firings = running_firings - self.fires
        offsets = self.greatest(self.longs(EARLIER)) - prior_firings[self.starts]
        final_firings = self.longs(FINAL, missing=-1)
        self.is_input = final_firings < 0
        self.fire_no = prior_firings + offsets[self.member] + 1
        self.firings = np.maximum(
            running_firings[self.ends - 1] + offsets, self.greatest(final_firings)
        )[self.member]

    def numbered(self, names: Sequence[str], rows: np.ndarray) -> dict:
        """Select the given columns and rows, and append the trigger columns."""
        trigger_cols = {
            "fire_no": self.fire_no,
            "fires": self.fires,
            "firings": self.firings,
        }
        return self.pick(names, rows) | {
            name: values[rows] for name, values in trigger_cols.items()
        }


def with_constants(table: pa.Table, **constants: int) -> pa.Table:
    """Append constant-valued columns to the table."""
    for name, value in constants.items():
        table = table.append_column(name, pa.repeat(value, table.num_rows))
    return table


def number_rows(bundle: NumberedBundle, columns: Sequence[str]) -> pa.Table:
    """Return the input rows with their trigger columns."""
    return pa.table(bundle.numbered(columns, np.flatnonzero(bundle.is_input)))


def sum_shares(
    bundle: NumberedBundle, item: Sequence[str], columns: Sequence[str]
) -> pa.Table:
    """Return the last input row per group, window and item, with trigger columns and share."""
    rows = np.flatnonzero(bundle.is_input)
    sort_keys = [
        values[rows] for values in (bundle.ranks(item), bundle.fire_no, bundle.member)
    ]
    sort_idx = np.lexsort(sort_keys)
    starts, ends = run_bounds(*(values[sort_idx] for values in sort_keys))
    shares = np.add.reduceat(bundle.longs(SHARE_COLUMN)[rows[sort_idx]], starts)
    return pa.table(
        bundle.numbered(columns, rows[sort_idx[ends - 1]]) | {"share": shares}
    )


def summarise_slices(table: pa.Table, rule: TriggerSpec) -> pa.Table:
    """Summarise each slice as its candidate first firings and the end state that each leads to.

    Non-zero initial counters can only fire sooner, so the candidates stop at the row that fires
    from zero and never outnumber the sum of the limits. Each entry holds the counters at that row,
    the counters remaining at the end of the slice, and the slice's firing count.
    """
    bundle = SortedBundle(table, rule.group, rule.order)
    sums, first_firing, next_firing = _build_firing_links(bundle, rule.limits)
    # Pointer doubling finds the last firing after each row, and the number of firings up to it.
    hops = (next_firing < bundle.ends[bundle.member]).astype(np.int64)
    last_firing = np.where(hops, next_firing, np.arange(table.num_rows))
    while (extra_hops := hops[last_firing]).any():
        hops = hops + extra_hops
        last_firing = last_firing[last_firing]

    summaries = []
    for start, end, firing_idx in zip(bundle.starts, bundle.ends, first_firing):
        candidates = np.arange(start, min(firing_idx + 1, end))
        candidates = candidates[
            (sums[candidates + 1] != sums[candidates]).any(axis=1)
            | (candidates == start)
        ]
        entries = [
            sums[candidates + 1] - sums[start],
            sums[end] - sums[last_firing[candidates] + 1],
            hops[candidates] + 1,
        ]
        summaries.append(np.column_stack(entries).tobytes())
    summary_cols = {
        EARLIER: bundle.greatest(bundle.longs(EARLIER)),
        "summary": summaries,
    }
    return pa.table(bundle.pick(rule.group, bundle.starts) | summary_cols)


def chain_slices(
    batches: Iterator[pa.RecordBatch], rule: TriggerSpec
) -> Iterator[pa.RecordBatch]:
    """Scan each key's sorted slice summaries and yield the initial state of every slice."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    state_cols = [*map(WEIGHT.format, range(len(rule.limits))), EARLIER, FINAL]
    schema = pa.schema(
        [
            *first_batch.select(rule.group).schema,
            *((name, pa.int64()) for name in state_cols),
        ]
    )
    rows = (row for batch in chain([first_batch], batches) for row in batch.to_pylist())
    for _, slices in groupby(rows, itemgetter(*rule.group[:-1])):
        counters = np.zeros_like(rule.limits)
        firings = 0
        states = []
        for row in slices:
            firings = max(firings, row[EARLIER])
            states.append([*(row[name] for name in rule.group), *counters, firings])
            counters, slice_firings = _advance_counters(
                row["summary"], counters, rule.limits
            )
            firings += slice_firings
        yield pa.record_batch([*zip(*states), [firings] * len(states)], schema=schema)


def _advance_counters(
    summary: bytes, counters: np.ndarray, limits: Sequence[int]
) -> tuple[np.ndarray, int]:
    """Return a slice's final counters and firing count, given its initial ``counters``."""
    num_counters = len(limits)
    entries = np.frombuffer(summary, np.int64).reshape(-1, 2 * num_counters + 1)
    totals = counters + entries[:, :num_counters]
    fired = entries[(totals >= limits).any(axis=1)]
    return (fired[0, num_counters:-1], fired[0, -1]) if len(fired) else (totals[-1], 0)


def run_bounds(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of rows that are equal in all columns."""
    changes = (
        np.flatnonzero(
            np.any([values[1:] != values[:-1] for values in columns], axis=0)
        )
        + 1
    )
    return np.append(0, changes), np.append(changes, len(columns[0]))


def _build_firing_links(
    bundle: SortedBundle, limits: Sequence[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the exclusive prefix sums, each group's first firing, and each row's next firing.

    Firings are row indices, computed with counters starting at zero. An index beyond the group's
    last row means there is no firing.
    """
    sums = [
        np.append(0, np.cumsum(bundle.longs(WEIGHT.format(i))))
        for i in range(len(limits))
    ]
    limit_indices = [
        np.searchsorted(totals[1:], totals + limit)
        for totals, limit in zip(sums, limits)
    ]
    firing_indices = np.minimum.reduce(limit_indices)
    return np.column_stack(sums), firing_indices[bundle.starts], firing_indices[1:]


def _compute_ranks(table: pa.Table, names: Sequence[str]) -> np.ndarray:
    def dense_rank(values: pa.ChunkedArray) -> np.ndarray:
        encoded = values.dictionary_encode("encode").combine_chunks()
        dictionary_ranks = pc.rank(
            encoded.dictionary, null_placement="at_start"
        ).to_numpy()
        return dictionary_ranks.astype(np.int64)[encoded.indices.to_numpy()] - 1

    ranks, *remaining_ranks = (dense_rank(table[name]) for name in names)
    for column_ranks in remaining_ranks:
        ranks = dense_rank(pa.chunked_array([ranks * table.num_rows + column_ranks]))
    return ranks


def _to_sort_key(table: pa.Table, name: str) -> np.ndarray:
    values = table[name]
    if pa.types.is_integer(values.type) or _is_timestamp(values):
        return values.cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy()
    return _compute_ranks(table, [name])


def _is_timestamp(values: pa.ChunkedArray) -> bool:
    return pa.types.is_timestamp(values.type)
