"""Executor-side steps of suffix-array deduplication: selecting, sorting and matching suffixes."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar, NamedTuple

import numpy as np
import xxhash

from tallyweir.llm.batches import expand_ranges, lengths_to_offsets, mix64

BLOCK_SIZE = 2**16
KEY_BYTES = 7
PREFIX_MASKS = np.array(
    [2**64 - 2 ** (64 - 8 * num_bytes) for num_bytes in range(8)], np.uint64
)
LOW_32_MASK = np.uint64(2**32 - 1)
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor. Offsets are relative to ``data``."""

    data: bytes
    text_starts: np.ndarray
    text: np.ndarray
    start: np.ndarray
    anchor: np.ndarray
    end: np.ndarray
    lead: np.ndarray


class Matches(NamedTuple):
    """Match results for one bucket. Windows are identified by their offset in their context.

    ``first`` and ``last`` are each context's first and last duplicate windows; ``last`` is -1 if
    there are none. ``open_windows`` has a (context, window, matched in this bucket) row for each
    distinct window that may also occur in another bucket.
    """

    first: np.ndarray
    last: np.ndarray
    open_windows: np.ndarray


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``size`` bytes, each represented by the suffix starting at its anchor.

    The anchor is the window's minimiser: the position with the lowest eight-byte hash, among those
    at least ``lead`` bytes from the window's end. It depends only on content, so equal windows have
    the same anchor. Windows and anchors are aligned to multiples of ``unit``.
    """

    size: int
    unit: ClassVar[int] = 1

    @property
    def lead(self) -> int:
        """The minimum common prefix length, in bytes, of the anchored suffixes of equal windows."""
        return min(64, self.size // 16 * 8)

    def runs(self, texts: list[bytes]) -> AnchorRuns:
        """Group each text's windows into runs by anchor. Every window is in exactly one run."""
        data = b"".join(texts)
        offsets = lengths_to_offsets([len(text) for text in texts])
        words = sliding_int64_view(data + bytes(self.size), "<u8")
        changes, anchors = self._minimisers(words[:: self.unit], len(data) // self.unit)
        stops = np.maximum(offsets[:-1], offsets[1:] - self.size + self.unit)
        edges = np.unique(np.concatenate([changes, offsets, stops]))
        text_idx = np.searchsorted(offsets, edges[:-1], "right") - 1
        valid = edges[:-1] < stops[text_idx]
        start = edges[:-1][valid]
        end = edges[1:][valid] + self.size - self.unit
        anchor = anchors[np.searchsorted(changes, start, "right") - 1]
        hashes = np.zeros(len(anchor), np.uint64)
        for shift in range(0, self.lead, 8):
            hashes = mix64(hashes + words[anchor + shift])
        return AnchorRuns(
            data, offsets, text_idx[valid], start, anchor, end, hashes.view(np.int64)
        )

    def match(
        self, contexts: list[bytes], anchors: np.ndarray, splitters: list[bytes]
    ) -> Matches:
        """Find windows that occur in multiple contexts of the bucket bounded by ``splitters``.

        Sorts both the anchored suffixes and the reversed prefixes. For each anchor offset, two
        windows are equal if and only if they share a longest-common-prefix (LCP) interval of the
        required depth in both sort orders.
        """
        count = len(contexts)
        data = b"".join([*contexts, *splitters])
        offsets = lengths_to_offsets([len(part) for part in (*contexts, *splitters)])
        starts = offsets[:count] + anchors
        lengths = np.diff(offsets)[:count] - anchors
        forward = sliding_int64_view(data, ">u8")
        right = _SortedStrings.of(forward, starts, lengths)
        rev_starts = len(data) - starts - self.lead
        left = _SortedStrings.of(
            sliding_int64_view(data[::-1], ">u8"), rev_starts, anchors + self.lead
        )
        splitter_lcp = np.zeros(count, np.int64)
        for start, end in zip(offsets[count:], offsets[count + 1 :]):
            limits = np.minimum(lengths, end - start)
            lcp = common_prefix_lengths(forward, starts, np.full(count, start), limits)
            splitter_lcp = np.maximum(splitter_lcp, lcp)

        first = np.zeros(count, np.int64)
        last = np.full(count, -1)
        open_windows = [np.empty((0, 3), np.int64)]
        for anchor_offset in range(0, self.size - self.lead + 1, self.unit):
            right_len = self.size - anchor_offset
            left_len = anchor_offset + self.lead
            is_open = (splitter_lcp >= right_len) & (anchors >= anchor_offset)
            candidates = np.flatnonzero(
                is_open | (right.longest >= right_len) & (left.longest >= left_len)
            )
            if not len(candidates):
                continue
            keys = right.stretches(candidates, right_len) * count + left.stretches(
                candidates, left_len
            )
            _, unique_idx, group_idx, sizes = np.unique(keys, True, True, True)
            duplicates = candidates[sizes[group_idx] > 1]
            first[duplicates] = anchors[duplicates] - anchor_offset
            last[duplicates] = np.maximum(last[duplicates], first[duplicates])
            unique_idx = candidates[unique_idx]
            distinct = np.column_stack(
                [unique_idx, anchors[unique_idx] - anchor_offset, sizes > 1]
            )
            open_windows.append(distinct[is_open[unique_idx]])
        return Matches(first, last, np.concatenate(open_windows))

    def _minimisers(
        self, words: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window offsets at which the anchor changes, and the new anchor at each."""
        span = (self.size - self.lead) // self.unit + 1
        changes = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.int64)]
        previous = -1
        for start in range(0, count, BLOCK_SIZE):
            stop = min(start + BLOCK_SIZE, count) + span - 1
            minima = words[start:stop] * GOLDEN_RATIO & ~LOW_32_MASK
            minima |= np.arange(start, stop, dtype=np.uint64)
            width = 1
            while width < span:
                step = min(width, span - width)
                minima = np.minimum(minima[:-step], minima[step:])
                width = width + step
            positions = (minima & LOW_32_MASK).view(np.int64)
            changed = np.flatnonzero(np.diff(positions, prepend=previous) != 0)
            changes.append(start + changed)
            anchors.append(positions[changed])
            previous = positions[-1]
        return np.concatenate(changes) * self.unit, np.concatenate(anchors) * self.unit


class WordWindows(Windows):
    """Sliding windows of whole words. Each word is encoded as a 32-bit hash, taking four bytes."""

    unit = 4

    @property
    def lead(self) -> int:
        """The prefix length in bytes, capped at eight words, which rarely repeat by chance."""
        return min(8 * self.unit, super().lead)

    def runs(self, texts: list[bytes]) -> AnchorRuns:
        """Split the texts on ASCII whitespace and compute anchor runs over the word hashes."""
        word_hashes = (map(xxhash.xxh32_intdigest, text.split()) for text in texts)
        return super().runs(
            [np.fromiter(hashes, "<u4").tobytes() for hashes in word_hashes]
        )


class _SortedStrings(NamedTuple):
    """The sort ranks of a set of strings, their LCP array (``shared``), and each string's maximum
    common prefix length with any other string (``longest``)."""

    ranks: np.ndarray
    shared: np.ndarray
    longest: np.ndarray

    @classmethod
    def of(
        cls, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> _SortedStrings:
        order = multikey_quicksort(words, starts, lengths)
        a, b = order[:-1], order[1:]
        pair_lcp = common_prefix_lengths(
            words, starts[a], starts[b], np.minimum(lengths[a], lengths[b])
        )
        lcp = np.pad(pair_lcp, 1)
        ranks = np.argsort(order)
        return cls(ranks, lcp[:-1], np.maximum(lcp[ranks], lcp[ranks + 1]))

    def stretches(self, indices: np.ndarray, depth: int) -> np.ndarray:
        """Return LCP interval ids, equal for strings that share their first ``depth`` bytes."""
        return np.cumsum(self.shared < depth)[self.ranks[indices]] - 1


def multikey_quicksort(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the indices that sort substrings of a buffer (Bentley and Sedgewick, 1997).

    Each partition is split three ways around a pivot key at its current depth, and only the middle
    partition advances to the next key. A key packs up to seven bytes and their count. All unsorted
    partitions are split in one vectorised step.
    """
    order = np.arange(len(starts))
    offsets, sizes, depths = np.array([[0], [len(starts)], [0]])
    rng = np.random.default_rng(0)
    while sizes.any():
        positions = expand_ranges(offsets, sizes)
        part_ids = np.repeat(np.arange(len(sizes)), sizes)
        indices = order[positions]
        depth = depths[part_ids]
        key_len = np.minimum(lengths[indices] - depth, KEY_BYTES)
        keys = words[starts[indices] + depth] & PREFIX_MASKS[key_len] | key_len.astype(
            np.uint64
        )
        pivots = keys[lengths_to_offsets(sizes)[:-1] + rng.integers(sizes)]
        new_part_ids = (
            3 * part_ids + (keys >= pivots[part_ids]) + (keys > pivots[part_ids])
        )
        order[positions] = indices[np.argsort(new_part_ids, kind="stable")]

        sizes = np.bincount(new_part_ids, minlength=3 * len(pivots)).reshape(-1, 3)
        offsets = offsets[:, None] + sizes.cumsum(axis=1) - sizes
        depths = depths[:, None] + [0, KEY_BYTES, 0]
        unsorted = sizes > 1
        unsorted[:, 1] &= pivots & np.uint64(255) == KEY_BYTES
        offsets = offsets[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
    return order


def common_prefix_lengths(
    words: np.ndarray, a: np.ndarray, b: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix length at each pair of offsets ``a``, ``b``, up to ``limits``."""
    lcp = np.zeros(len(a), np.int64)
    active = np.flatnonzero(limits)
    while len(active):
        diff_bits = words[a[active] + lcp[active]] ^ words[b[active] + lcp[active]]
        equal_bytes = sum(
            diff_bits >> np.uint64(shift) == 0 for shift in range(0, 64, 8)
        )
        lcp[active] += equal_bytes
        active = active[(equal_bytes == 8) & (lcp[active] < limits[active])]
    return np.minimum(lcp, limits)


def sliding_int64_view(data: bytes, dtype: str) -> np.ndarray:
    """Return overlapping 64-bit integers at every offset of ``data`` and its end, zero-padded."""
    return np.ndarray(len(data) + 1, dtype, data + bytes(8), strides=(1,))
