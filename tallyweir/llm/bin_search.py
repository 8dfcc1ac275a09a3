"""Bin packing for one pool of sizes: best-fit decreasing, then local search on underfull bins."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import combinations

Bin = list[int]
ItemSubset = tuple[int, ...]

# (items removed, items added) for each move. Among swaps with equal gain the first is preferred,
# since it leaves the other bins more and smaller items for later swaps.
SWAP_MOVES = ((2, 1), (1, 1), (0, 1), (2, 2), (1, 2))


def pack(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Pack positive sizes of at most ``capacity`` into bins, heuristically minimising bin count.

    Each improving swap increases the sum of squared loads, shifting load out of the least-loaded
    bins until they are empty. The search stops at the lower bound, or when no improving swap
    exists even after perturbing the bins with one-for-two swaps.
    """
    bins = best_fit_decreasing(sizes, capacity)
    lower_bound = -(-sum(map(sum, bins)) // capacity)
    while len(bins) > lower_bound:
        if not _LocalSearchPass(bins, capacity).run():
            _swap_one_for_two(bins, capacity)
            if not _LocalSearchPass(bins, capacity).run():
                break
        bins = [contents for contents in bins if contents]
    return bins


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin that has room for it."""
    bins = []
    bins_by_slack = defaultdict(list)
    slack_mask = 0
    for size in sorted(sizes, reverse=True):
        # Bit i of ``slack_mask`` is set while some bin has a remaining capacity of exactly i.
        if fit_mask := slack_mask >> size:
            slack = size + (fit_mask & -fit_mask).bit_length() - 1
            contents = bins_by_slack[slack].pop()
            if not bins_by_slack[slack]:
                slack_mask ^= 1 << slack
        else:
            slack, contents = capacity, []
            bins.append(contents)
        contents.append(size)
        bins_by_slack[slack - size].append(contents)
        slack_mask |= 1 << (slack - size)
    return bins


class _LocalSearchPass:
    """One pass in which each underfull bin, fullest first, swaps items with less-loaded bins.

    A bin swaps a subset of up to two items for one or two items with a larger total size.
    Candidate subsets are indexed by total size, so finding the best swap doesn't scan the bins.
    """

    def __init__(self, bins: list[Bin], capacity: int) -> None:
        self._capacity = capacity
        self._waiting: dict[int, Bin] = {}
        self._tickets = 0
        self._fullest: list[tuple[int, int]] = []
        self._offers: dict[tuple[int, int], list[tuple[int, int, ItemSubset]]] = (
            defaultdict(list)
        )
        self._totals = {1: 0, 2: 0}
        for contents in bins:
            self._enter(contents)

    def run(self) -> bool:
        """Apply improving swaps in place and return whether any bin changed."""
        changed = False
        while self._fullest:
            target_bin = self._waiting.pop(heappop(self._fullest)[1], None)
            while target_bin and (swap := self._best_trade(target_bin)):
                outgoing, entry_id, incoming = swap
                source_bin = self._waiting.pop(entry_id)
                _swap_items(target_bin, outgoing, source_bin, incoming)
                self._enter(source_bin)
                changed = True
        return changed

    def _enter(self, contents: Bin) -> None:
        """Enqueue an underfull bin under a new entry ID. Heap entries with an old ID are stale."""
        load = sum(contents)
        if 0 < load < self._capacity:
            entry_id = self._tickets = self._tickets + 1
            self._waiting[entry_id] = contents
            heappush(self._fullest, (-load, entry_id))
            for subset in (*_iter_subsets(contents, 1), *_iter_subsets(contents, 2)):
                heappush(
                    self._offers[len(subset), sum(subset)], (load, entry_id, subset)
                )
                self._totals[len(subset)] |= 1 << sum(subset)

    def _best_trade(self, target_bin: Bin) -> tuple[ItemSubset, int, ItemSubset] | None:
        slack = self._capacity - sum(target_bin)
        best_swap = None
        best_gain = 0
        for num_out, num_in in SWAP_MOVES:
            for outgoing in _iter_subsets(target_bin, num_out):
                if best_gain == slack:
                    return best_swap
                out_size = sum(outgoing)
                if candidate := self._largest_offer(
                    num_in, out_size + best_gain + 1, out_size + slack
                ):
                    best_swap = (outgoing, *candidate)
                    best_gain = sum(candidate[1]) - out_size
        return best_swap

    def _largest_offer(
        self, num_items: int, min_total: int, max_total: int
    ) -> tuple[int, ItemSubset] | None:
        """Find the subset with the largest total in range, preferring the least-loaded bin."""
        while (
            total := (self._totals[num_items] & ((2 << max_total) - 1)).bit_length() - 1
        ) >= min_total:
            candidates = self._offers[num_items, total]
            while candidates and candidates[0][1] not in self._waiting:
                heappop(candidates)
            if candidates:
                return candidates[0][1:]
            self._totals[num_items] ^= 1 << total
        return None


def _swap_one_for_two(bins: list[Bin], capacity: int) -> None:
    """Swap one item of each underfull bin for two with the same total size from a full bin."""
    pairs_by_total = {
        sum(pair): (contents, pair)
        for contents in bins
        if sum(contents) == capacity
        for pair in _iter_subsets(contents, 2)
    }
    for contents in (contents for contents in bins if sum(contents) < capacity):
        for size in sorted(pairs_by_total.keys() & contents, reverse=True):
            full_bin, pair = pairs_by_total.pop(size)
            if Counter(pair) <= Counter(full_bin):
                _swap_items(contents, (size,), full_bin, pair)
                break


def _swap_items(bin_a: Bin, from_a: ItemSubset, bin_b: Bin, from_b: ItemSubset) -> None:
    for subset, source, target in ((from_a, bin_a, bin_b), (from_b, bin_b, bin_a)):
        for size in subset:
            source.remove(size)
            target.append(size)


def _iter_subsets(contents: Bin, num_items: int) -> Iterator[ItemSubset]:
    """Yield the distinct subsets of ``num_items`` items (0, 1 or 2)."""
    sizes = sorted(set(contents))
    yield from combinations(sizes, num_items)
    if num_items == 2 and len(sizes) < len(contents):
        yield from (
            (size, size) for size, count in Counter(contents).items() if count > 1
        )
