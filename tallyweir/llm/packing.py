"""Pack tokenised documents into training sequences, splitting only those that are too long.

Texts are tokenised before the shuffle. Their pieces are hash-partitioned into fixed-size pools, so
every pool has the corpus's length distribution. Each pool is packed by best fit (Ding et al., 2024)
and refined by swaps. Packing per pool adds less than one extra sequence in several thousand.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.llm.batches import (
    expand_ranges,
    coalesce_batches,
    lengths_to_offsets,
    text_chunks,
)
from tallyweir.llm.bin_search import pack
from tallyweir.llm.corpus import text_or_empty
from tallyweir.llm.tokens import Encoder

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_BUFFERED_TEXT_BYTES = 32 * 2**20
PIECE_OVERHEAD_BYTES = 256
ROWS_PER_BATCH = 1_024
PIECE_SCHEMA = "doc_id LONG, piece INT, start LONG, length LONG"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    end_id: int = 0,
    pool_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Pack each document's token ids, plus ``end_id``, into sequences of at most ``capacity``.

    Only longer documents are split, and only their first piece may be below capacity. Returns one
    row per piece: ``doc_id``, ``piece``, ``start`` (in its document), ``length``, ``ids`` (unsigned
    32-bit, little-endian), ``sequence_id`` and ``offset`` (in that sequence, contiguous from 0).

    ``tokenizer_file`` is read on the driver and defaults to ``DEFAULT_TOKENIZER`` in the
    ``TOKENIZER_DIR`` directory. Null or empty text yields only ``end_id``. Duplicate rows are each
    packed, null ids stay null, ties in length are broken by id, and other columns are ignored.
    """
    if capacity < 1 or end_id < 0:
        raise ValueError("the capacity must be positive, and the end id not negative")
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenize = partial(
        _tokenize_and_split, path.read_text(encoding="utf-8"), capacity, end_id
    )
    total_bytes = F.sum(
        F.octet_length(text_or_empty()).cast("long") + PIECE_OVERHEAD_BYTES
    )
    num_pools = max(1, math.ceil((docs.agg(total_bytes).first()[0] or 0) / pool_bytes))
    pool_id = F.pmod(F.xxhash64("doc_id", "piece", "ids"), F.lit(num_pools)).cast("int")
    return (
        docs.select(
            F.col("doc_id").cast("long"),
            F.make_valid_utf8(text_or_empty()).alias("text"),
        )
        .mapInArrow(tokenize, f"{PIECE_SCHEMA}, ids BINARY")
        .withColumn("pool", pool_id)
        .repartitionById(num_pools, "pool")
        .mapInArrow(
            partial(_pack_pool, capacity, 4 * pool_bytes),
            f"{PIECE_SCHEMA}, ids BINARY, sequence_id LONG, offset LONG",
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _tokenize_and_split(
    definition: str, capacity: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenise and split texts. To shrink the shuffle, ids are 16-bit if the vocabulary fits."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = None
    for table in coalesce_batches(batches, MAX_BUFFERED_TEXT_BYTES):
        encoder = encoder or Encoder(definition)
        dtype = "<u2" if max(encoder.vocabulary_size - 1, end_id) < 2**16 else "<u4"
        doc_ids = table["doc_id"].combine_chunks()
        for token_ids, token_counts in encoder.encode(
            texts for _, texts in text_chunks(table["text"])
        ):
            token_ids = np.insert(token_ids, np.cumsum(token_counts), end_id).astype(
                dtype
            )
            piece_counts = token_counts // capacity + 1
            doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
            piece_indices = expand_ranges(np.zeros_like(piece_counts), piece_counts)
            end = token_counts[doc_indices] % capacity + 1 + piece_indices * capacity
            start = np.maximum(end - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": _to_binary_array(token_ids, end - start),
                }
            )
            doc_ids = doc_ids[len(token_counts) :]


def _pack_pool(
    capacity: int, max_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack one pool, in multiple chunks only if duplicate rows push it over ``max_bytes``."""
    num_sequences = 0
    for pool in coalesce_batches(batches, max_bytes):
        pool = pool.sort_by(
            [(name, "ascending") for name in ("length", "doc_id", "piece", "ids")]
        )
        bins = pack(pool["length"].to_pylist(), capacity)
        lengths = np.concatenate(bins)
        piece_counts = [len(contents) for contents in bins]
        # Assign the k-th shortest piece to the k-th shortest slot.
        row_indices = np.argsort(np.argsort(lengths, kind="stable"))
        bin_indices = np.repeat(np.arange(len(bins)), piece_counts)
        sequence_id = (pool["pool"][0].as_py() << 32) + num_sequences + bin_indices
        piece_offsets = lengths_to_offsets(lengths)
        offset = (
            piece_offsets[:-1]
            - piece_offsets[lengths_to_offsets(piece_counts)[bin_indices]]
        )
        num_sequences += len(bins)
        for start in range(0, len(row_indices), ROWS_PER_BATCH):
            batch_slice = slice(start, start + ROWS_PER_BATCH)
            pieces = pool.take(row_indices[batch_slice])
            data = b"".join(pieces["ids"].to_pylist())
            token_ids = np.frombuffer(
                data, f"<u{len(data) // lengths[batch_slice].sum()}"
            ).astype("<u4")
            yield from (
                pieces.drop_columns(["ids", "pool"])
                .append_column("ids", _to_binary_array(token_ids, lengths[batch_slice]))
                .append_column("sequence_id", pa.array(sequence_id[batch_slice]))
                .append_column("offset", pa.array(offset[batch_slice]))
                .to_batches()
            )


def _to_binary_array(token_ids: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    byte_offsets = (lengths_to_offsets(lengths) * token_ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
