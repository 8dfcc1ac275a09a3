"""Test that packing preserves token IDs and the bin search improves on best-fit decreasing."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyweir.llm.bin_search import best_fit_decreasing, pack
from tallyweir.llm.packing import DEFAULT_TOKENIZER, pack_documents, assemble_sequences
from tallyweir.llm.queries import packed_pieces
from tallyweir.llm.tokens import Encoder
from tests.llm.support import (
    edge_case_rows,
    make_documents_df,
    numbered,
    random_text,
    make_document_row,
)

EDGE_CASE_CHARS = [*" \n\t\r\x1c\x85\xa0\u2003\u3000'.,!&|aZé9中😀"]
EDGE_CASE_CHARS += ["  ", "'s", "'ll", "the", "<|endoftext|>"]


def read_tokenizer_definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer_definition())


def expected_pieces(rows, tokenize, capacity):
    for doc in rows:
        ids = np.array([*tokenize(doc["text"]), 0], "<u4")
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc["doc_id"], piece_index, start, end - start, ids[
                start:end
            ].tobytes()


def count_sequences(pieces, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_CHARS), max_size=12).map("".join), min_size=1
    )
)
def test_fragment_encoding_matches_tokenizer(encoder, ids_of, texts):
    ((ids, counts),) = encoder.encode([[text.encode() for text in texts]])
    actual = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert actual == [ids_of(text) for text in texts]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    definition = read_tokenizer_definition("word_bpe_49k.json")
    text = "Hello,  World! " + random_text(1, 30)
    ((ids, _),) = Encoder(definition).encode([[text.encode()]])
    assert (
        ids.tolist()
        == Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    )


@given(st.lists(st.integers(1, 30), max_size=60))
def test_pack_preserves_items_and_uses_no_more_bins_than_best_fit(sizes):
    bins = pack(sizes, 30)
    assert sorted(size for contents in bins for size in contents) == sorted(sizes)
    assert all(0 < sum(contents) <= 30 for contents in bins)
    assert len(bins) <= len(best_fit_decreasing(sizes, 30))


def test_swap_search_uses_fewer_bins_than_best_fit():
    assert len(best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)) == 3
    assert len(pack([4, 4, 3, 3, 3, 3], 10)) == 2
    rng = Random(1)
    sizes = [rng.randint(300, 1_000) for _ in range(3_000)]
    lower_bound = sum(sizes) / 2048
    assert len(pack(sizes, 2048)) < 1.01 * lower_bound
    assert len(best_fit_decreasing(sizes, 2048)) > 1.03 * lower_bound


def test_sample_documents(spark, sample_dir, sample_docs, ids_of):
    pieces = packed_pieces(spark, sample_dir).collect()
    expected = expected_pieces(sample_docs, ids_of, 2048)
    assert sorted(p[:5] for p in pieces) == sorted(
        (*e[:4], zlib.crc32(e[4])) for e in expected
    )
    assert (
        count_sequences(pieces, 2048)
        <= sum(piece.length for piece in pieces) / 2048 + 2
    )


def test_splits_only_documents_exceeding_capacity(spark):
    pieces_df = pack_documents(
        numbered(spark, [" a" * n for n in (7, 8, 15)]), capacity=8
    )
    assert sorted(piece[:4] for piece in pieces_df.collect()) == [
        (0, 0, 0, 8),
        (1, 0, 0, 1),
        (1, 1, 1, 8),
        (2, 0, 0, 8),
        (2, 1, 8, 8),
    ]


def test_sequences_concatenate_pieces_in_offset_order(spark):
    pieces_df = pack_documents(
        numbered(spark, [random_text(n, n) for n in range(40)]), capacity=128
    )
    expected = defaultdict(bytes)
    for piece in pieces_df.orderBy("offset").collect():
        expected[piece.sequence_id] += piece.ids
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(pieces_df).collect()
    } == expected


def test_duplicate_rows_are_packed_in_bounded_batches(spark):
    docs_df = make_documents_df(spark, [make_document_row(1, " a a a")] * 24_000)
    pieces = pack_documents(docs_df, capacity=16, pool_bytes=2**17).collect()
    assert (len(pieces), count_sequences(pieces, 16)) == (24_000, 6_000)


def test_edge_case_rows_across_multiple_pools(awkward, ids_of):
    pieces = pack_documents(awkward, pool_bytes=2**18).collect()
    assert Counter(p[:5] for p in pieces) == Counter(
        expected_pieces(edge_case_rows(), ids_of, 2048)
    )
    count_sequences(pieces, 2048)


def test_empty_table(no_docs):
    assert pack_documents(no_docs).collect() == []
