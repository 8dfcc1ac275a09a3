"""Remove duplicate substrings with a distributed, sparse suffix array (after Lee et al., 2022).

1. Anchor every window of ``min_bytes`` at its minimiser. Only suffixes at anchors, about one in
   170, are sorted. Each carries the context that contains its windows, so no window is missed.
2. Filter out suffixes with a unique prefix before the shuffle, as they need no further sorting.
3. Range-partition the remaining suffixes into buckets using sampled splitters. Each bucket sorts
   its suffixes with multikey quicksort and finds duplicate windows from their common prefixes.
4. Splitters fall between distinct prefixes, unless a prefix group is too large for one bucket.
   Windows separated by such a splitter ("open" windows) are compared across the boundary by
   128-bit digest. All other comparisons use the raw bytes.

Word-level duplicates are found by running the same steps on the sequence of word hashes.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.llm.batches import (
    coalesce_batches,
    lengths_to_offsets,
    mix64,
    text_chunks,
)
from tallyweir.llm.corpus import (
    ROW_KEY,
    row_key,
    shuffle_partitions,
    text_or_empty,
    join_on_row_key,
)
from tallyweir.llm.cuts import mask_ranges, merge_ranges
from tallyweir.llm.suffix_sort import Windows, WordWindows
from tallyweir.workspace import materialize

Batches = Iterable[pa.RecordBatch]

SAMPLE_EVERY = 32
MAX_BUCKETS = 2**19
# A span is a row of these four integers. An open window is a span followed by its digest.
SPAN_COLUMNS = [*ROW_KEY, "start", "end"]
PREFIXES_SCHEMA = (
    "key_id LONG, key_hash LONG, leads ARRAY<LONG>, "
    "sample ARRAY<STRUCT<lead: LONG, suffix: BINARY>>"
)
SUFFIXES_SCHEMA = (
    "bucket INT, context BINARY, anchor LONG, repeated BOOLEAN, places ARRAY<LONG>"
)
MATCHES_SCHEMA = "route INT, places ARRAY<LONG>, open_windows ARRAY<LONG>"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    suffixes_per_bucket: int = 100_000,
    report_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that occurs more than once.

    All occurrences are removed, including overlapping ones and those within one document. Matches
    are computed on the original input and never cross documents. Returns one row per input row:
    ``doc_id``, ``n_bytes``, ``removed`` (maximal spans, as ``start`` and ``end`` byte offsets),
    ``kept`` (the remaining bytes) and ``text`` (``kept`` decoded, with U+FFFD for any character
    split by a removal).

    A passage of many short words can be shorter than ``min_bytes``. If ``report_words`` is set, a
    second pass adds ``n_repeated_words``: the number of words covered by a duplicate n-gram of that
    length, ignoring whitespace. This pass compares words by 32-bit hash and removes nothing.

    Null text is treated as empty. Duplicate rows match each other, null ids are treated like any
    other id, and other columns are ignored. Bucket size grows only once ``MAX_BUCKETS`` is reached.
    """
    if min_bytes < 16:
        raise ValueError("a repeat must have at least 16 bytes")
    if report_words is not None and report_words < 4:
        raise ValueError("a reported passage must have at least 4 words")
    # All joins use the same columns of ``texts`` so that Spark can reuse a single shuffle.
    texts = docs.select("doc_id", *row_key(), text_or_empty().alias("text"))
    spans = _find_duplicate_spans(texts, Windows(min_bytes), suffixes_per_bucket)
    joined = join_on_row_key(texts, merge_ranges(spans), "left")
    report_cols = []
    if report_words is not None:
        word_counts = _count_repeated_words(texts, report_words, suffixes_per_bucket)
        joined = join_on_row_key(joined, word_counts, "left")
        report_cols = [F.zeroifnull("n_words").alias("n_repeated_words")]
    deduplicated = joined.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.coalesce("cuts", F.array()).alias("removed"),
        mask_ranges(F.col("text"), F.col("cuts")).cast("binary").alias("kept"),
        *report_cols,
    )
    return deduplicated.withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    )


def _count_repeated_words(
    texts: DataFrame, min_words: int, suffixes_per_bucket: int
) -> DataFrame:
    """Count words in duplicate passages per row key as ``n_words``, omitting keys with none."""
    windows = WordWindows(min_words * WordWindows.unit)
    spans = merge_ranges(_find_duplicate_spans(texts, windows, suffixes_per_bucket))
    covered_bytes = F.aggregate(
        "cuts", F.lit(0).cast("long"), lambda acc, x: acc + x.end - x.start
    )
    return spans.select(
        *ROW_KEY, (covered_bytes / windows.unit).cast("long").alias("n_words")
    )


def _find_duplicate_spans(
    texts: DataFrame, windows: Windows, suffixes_per_bucket: int
) -> DataFrame:
    """Return possibly overlapping spans whose union covers exactly the duplicate windows."""
    prefixes = materialize(
        texts.mapInArrow(partial(_extract_prefix_hashes, windows), PREFIXES_SCHEMA)
    )
    exploded_prefixes = prefixes.select(*ROW_KEY, F.explode("leads").alias("lead"))
    shared_prefixes = materialize(
        exploded_prefixes.groupBy("lead").count().filter("count > 1")
    )
    candidates = exploded_prefixes.join(shared_prefixes, "lead", "left_semi").groupBy(
        *ROW_KEY
    )
    splitters = _splitters(prefixes, shared_prefixes, windows, suffixes_per_bucket)
    num_buckets = len(splitters) + 1

    return (
        join_on_row_key(
            texts, candidates.agg(F.collect_set("lead").alias("leads")), "inner"
        )
        .mapInArrow(partial(_partition_suffixes, windows, splitters), SUFFIXES_SCHEMA)
        .repartitionById(num_buckets, "bucket")
        .mapInArrow(partial(_search_bucket, windows, splitters), MATCHES_SCHEMA)
        .repartitionById(num_buckets, "route")
        .mapInArrow(
            _compare_across_boundaries,
            ", ".join(f"{name} LONG" for name in SPAN_COLUMNS),
        )
    )


def _splitters(
    leads: DataFrame, shared: DataFrame, windows: Windows, size: int
) -> list[bytes]:
    """Pick evenly spaced range-partition boundaries from the sorted suffix sample.

    Each boundary is truncated to keep a prefix group in one bucket, unless the group must be split.
    """
    num_suffixes = shared.agg(F.sum("count")).first()[0] or 0
    num_buckets = min(
        MAX_BUCKETS, max(shuffle_partitions(leads), math.ceil(num_suffixes / size))
    )
    step = max(1, math.ceil(num_suffixes / SAMPLE_EVERY / num_buckets))
    sample = (
        leads.select(F.inline("sample"))
        .join(shared, "lead", "left_semi")
        .select("suffix")
    )
    # Spark collects its own sample for each sort partition, so use as few partitions as possible.
    num_partitions = max(1, math.ceil(num_suffixes / SAMPLE_EVERY / size))
    ordered = sample.repartitionByRange(num_partitions, "suffix").sortWithinPartitions(
        "suffix"
    )
    quantiles = ordered.filter(F.monotonically_increasing_id() % step == 0)
    splitters = sorted(quantiles.toArrow()["suffix"].to_pylist())
    prefixes = [None, *(suffix[: windows.lead - 1] for suffix in splitters), None]
    return [
        suffix if prefix in (before, after) else prefix
        for suffix, before, prefix, after in zip(
            splitters, prefixes, prefixes[1:], prefixes[2:]
        )
    ]


def _extract_prefix_hashes(
    windows: Windows, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield the prefix hashes of each text's suffixes (each at most twice) and a suffix sample."""
    for batch in batches:
        for rows, texts in text_chunks(batch["text"]):
            runs, keys = windows.runs(texts), batch[rows].select(ROW_KEY)
            order = np.lexsort((runs.lead, runs.text))
            pairs = np.column_stack([runs.text, runs.lead])[order]
            run_idx = np.delete(
                order, 2 + np.flatnonzero((pairs[2:] == pairs[:-2]).all(axis=1))
            )
            text_idx = runs.text[run_idx]
            sample_hash = mix64(
                keys["key_hash"].to_numpy()[text_idx] + runs.anchor[run_idx]
            )
            sampled = run_idx[sample_hash % np.uint64(SAMPLE_EVERY) == 0]
            suffixes = [
                runs.data[a:b] for a, b in zip(runs.anchor[sampled], runs.end[sampled])
            ]
            sample = pa.StructArray.from_arrays(
                [runs.lead[sampled], pa.array(suffixes, pa.binary())],
                ["lead", "suffix"],
            )
            yield keys.append_column(
                "leads", _to_list_array(runs.lead[run_idx], text_idx, len(texts))
            ).append_column(
                "sample", _to_list_array(sample, runs.text[sampled], len(texts))
            )


def _partition_suffixes(
    windows: Windows, splitters: list[bytes], batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Assign each distinct context in a chunk, along with its spans, to its suffix's bucket."""
    for batch in batches:
        for rows, texts in text_chunks(batch["text"]):
            runs, chunk = windows.runs(texts), batch[rows]
            is_shared = np.isin(runs.lead, chunk["leads"].flatten().to_numpy())
            text_idx, start, end = (
                runs.text[is_shared],
                runs.start[is_shared],
                runs.end[is_shared],
            )
            ctx_to_id: dict[bytes, int] = {}
            ctx_ids = np.fromiter(
                (
                    ctx_to_id.setdefault(runs.data[a:b], len(ctx_to_id))
                    for a, b in zip(start, end)
                ),
                np.int64,
            )
            _, first_idx, counts = np.unique(
                ctx_ids, return_index=True, return_counts=True
            )
            anchors = (runs.anchor[is_shared] - start)[first_idx]
            keys = [chunk[name].to_numpy()[text_idx] for name in ROW_KEY]
            offset = runs.text_starts[text_idx]
            spans = _merge_adjacent_ranges(
                np.column_stack([ctx_ids, *keys, start - offset, end - offset])
            )

            # A suffix equal to several splitters can be assigned to any bucket that they bound.
            suffixes = [context[anchor:] for context, anchor in zip(ctx_to_id, anchors)]
            min_bucket = np.array(
                [bisect_left(splitters, suffix) for suffix in suffixes], np.int64
            )
            max_bucket = np.array(
                [bisect_right(splitters, suffix) for suffix in suffixes], np.int64
            )
            ctx_ids = spans[:, 0]
            bucket = (
                min_bucket[ctx_ids]
                + spans[:, 2] % (max_bucket - min_bucket + 1)[ctx_ids]
            )
            groups, group_idx = np.unique(
                ctx_ids * MAX_BUCKETS * 2 + bucket, return_inverse=True
            )
            ctx_ids, bucket = np.divmod(groups, MAX_BUCKETS * 2)
            yield pa.record_batch(
                {
                    "bucket": bucket.astype(np.int32),
                    "context": pa.array(list(ctx_to_id), pa.binary()).take(ctx_ids),
                    "anchor": anchors[ctx_ids],
                    "repeated": counts[ctx_ids] > 1,
                    "places": _rows_to_list_array(spans[:, 1:], group_idx, len(groups)),
                }
            )


def _search_bucket(
    windows: Windows, splitters: list[bytes], batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans within a bucket and the windows that need a cross-bucket check."""
    for table in coalesce_batches(batches, math.inf):
        bucket, contexts = table["bucket"][0].as_py(), table["context"].to_pylist()
        boundaries = splitters[max(bucket - 1, 0) : bucket + 1]
        first, last, open_windows = windows.match(
            contexts, table["anchor"].to_numpy(), boundaries
        )
        repeated = table["repeated"].to_numpy()
        span_lists = table["places"].combine_chunks()
        spans = span_lists.flatten().to_numpy().reshape(-1, len(SPAN_COLUMNS))
        counts = span_lists.value_lengths().to_numpy() // len(SPAN_COLUMNS)
        first_spans = spans[lengths_to_offsets(counts)[:-1]]

        def build_spans(
            selection: np.ndarray, start: np.ndarray, stop: np.ndarray
        ) -> np.ndarray:
            offset = first_spans[selection, 2]
            end = offset + stop + windows.size
            return np.column_stack([first_spans[selection, :2], offset + start, end])

        is_partial = ~repeated & (last >= 0)
        matches = [
            spans[np.repeat(repeated, counts)],
            build_spans(is_partial, first[is_partial], last[is_partial]),
        ]
        matches = _merge_adjacent_ranges(np.concatenate(matches))

        ctx_ids, start, matched_locally = open_windows.T
        digests = b"".join(
            xxhash.xxh3_128_digest(contexts[ctx_id][pos : pos + windows.size])
            for ctx_id, pos in zip(ctx_ids.tolist(), start.tolist())
        )
        candidates = build_spans(ctx_ids, start, start)
        # Known duplicates are sent only for other buckets to match against, so they need no span.
        candidates[repeated[ctx_ids] | (matched_locally == 1)] = 0
        candidates = np.column_stack(
            [candidates, np.frombuffer(digests, np.int64).reshape(-1, 2)]
        )
        partition_ids = np.concatenate([matches[:, 1], candidates[:, -1]]) % (
            len(splitters) + 1
        )
        routes, route_idx = np.unique(partition_ids, return_inverse=True)
        yield pa.record_batch(
            {
                "route": routes.astype(np.int32),
                "places": _rows_to_list_array(
                    matches, route_idx[: len(matches)], len(routes)
                ),
                "open_windows": _rows_to_list_array(
                    candidates, route_idx[len(matches) :], len(routes)
                ),
            }
        )


def _compare_across_boundaries(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Merge within-bucket matches with the spans of open windows found in multiple buckets."""
    for table in coalesce_batches(batches, math.inf):
        matches, candidates = (
            table[name]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(SPAN_COLUMNS) + extra)
            for name, extra in (("places", 0), ("open_windows", 2))
        )
        candidates = candidates[np.lexsort((candidates[:, -1], candidates[:, -2]))]
        same_digest = np.pad(
            (candidates[1:, -2:] == candidates[:-1, -2:]).all(axis=1), 1
        )
        duplicates = candidates[
            (same_digest[1:] | same_digest[:-1])[: len(candidates)], : len(SPAN_COLUMNS)
        ]
        spans = _merge_adjacent_ranges(
            np.concatenate([matches, duplicates[duplicates[:, -1] > 0]])
        )
        yield pa.record_batch(dict(zip(SPAN_COLUMNS, np.ascontiguousarray(spans.T))))


def _merge_adjacent_ranges(ranges: np.ndarray) -> np.ndarray:
    """Sort ``(*key, start, end)`` rows and merge a key's consecutive rows that touch or overlap."""
    ranges = ranges[np.lexsort(ranges.T[::-1])]
    is_group_start = np.ones(len(ranges), bool)
    is_group_start[1:] = (ranges[1:, :-2] != ranges[:-1, :-2]).any(axis=1)
    is_group_start[1:] |= ranges[1:, -2] > ranges[:-1, -1]
    merged = ranges[is_group_start]
    merged[:, -1] = np.maximum.reduceat(ranges[:, -1], np.flatnonzero(is_group_start))
    return merged


def _to_list_array(
    values: np.ndarray | pa.Array, list_ids: np.ndarray, count: int
) -> pa.ListArray:
    """Group values into ``count`` lists. The values must already be sorted by list id."""
    offsets = lengths_to_offsets(np.bincount(list_ids, minlength=count))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _rows_to_list_array(
    rows: np.ndarray, list_ids: np.ndarray, count: int
) -> pa.ListArray:
    """Group the rows of a matrix by list id into ``count`` flattened lists."""
    return _to_list_array(
        rows[np.argsort(list_ids)].ravel(), np.repeat(list_ids, rows.shape[1]), count
    )
