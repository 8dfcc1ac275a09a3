"""Executor-side helpers for size-bounded chunking of Arrow data and for hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 2**20
ROW_BYTES = 64
SPACE, WORD_BYTE, PUNCTUATION = range(3)
BYTE_KINDS = np.array(
    [
        (
            SPACE
            if byte.isspace()
            else WORD_BYTE if byte.isalnum() or byte > b"\x7f" else PUNCTUATION
        )
        for byte in (bytes([value]) for value in range(256))
    ],
    np.int8,
)


def text_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield ``(row slice, UTF-8 texts)`` chunks of up to ``max_bytes``.

    Nulls become empty bytes. A text that exceeds the limit gets its own chunk.
    """
    data = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = lengths_to_offsets(pc.binary_length(data).to_numpy() + ROW_BYTES)
    start = 0
    while start < len(data):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield slice(start, stop), data[start:stop].to_pylist()
        start = stop


def make_text_udf(
    chunk_fn: Callable[[list[bytes]], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF from a function that returns one value per text in a chunk."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([chunk_fn(chunk) for _, chunk in text_chunks(texts)])

    # Mark as nondeterministic so the optimiser doesn't re-evaluate it for a filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Combine record batches into tables, flushing whenever the buffer reaches ``max_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= max_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def to_struct_array(**fields: object) -> pa.StructArray:
    """Build a struct array from equal-length columns."""
    return pa.record_batch(fields).to_struct_array()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


# Byte-bigram hash lookup table. A token's hash is the sum of its bigram hashes.
PAIR_HASHES = mix64(np.arange(1, 2**16 + 1))


def token_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every token (word or punctuation run), in order."""
    data = np.frombuffer(b" ".join([*texts, b" "]), np.uint8)
    kinds = BYTE_KINDS.take(data)
    run_starts = np.flatnonzero(np.concatenate([[True], kinds[1:] != kinds[:-1]]))
    bigrams = data.astype(np.uint16)
    bigrams[1:] |= bigrams[:-1] << 8
    bigrams[run_starts] = data[run_starts]
    hashes = np.add.reduceat(PAIR_HASHES.take(bigrams), run_starts)
    is_token = kinds[run_starts] != SPACE
    token_offsets = np.searchsorted(
        run_starts[is_token], lengths_to_offsets([len(text) + 1 for text in texts])
    )
    return np.repeat(np.arange(len(texts)), np.diff(token_offsets)), hashes[is_token]
