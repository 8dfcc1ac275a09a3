"""Test repeated passage removal against a brute-force sliding-window reference."""

import hashlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweir.llm import suffix_dedup
from tallyweir.llm.batches import lengths_to_offsets
from tallyweir.llm.queries import repeated_passages
from tallyweir.llm.suffix_dedup import remove_repeats
from tallyweir.llm.suffix_sort import Windows, multikey_quicksort, sliding_int64_view
from tests.llm.support import edge_case_rows, collect_by_id, numbered, random_text
from tests.support import rows_of


def brute_force_dedup(texts, size):
    """Yield the removed byte spans and the remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]

    def hash_windows(data):
        return (
            hash(data[start : start + size]) for start in range(len(data) - size + 1)
        )

    counts = Counter(
        window_hash for data in encoded_texts for window_hash in hash_windows(data)
    )
    for data in encoded_texts:
        covered = np.zeros(len(data), bool)
        for start, window_hash in enumerate(hash_windows(data)):
            if counts[window_hash] > 1:
                covered[start : start + size] = True
        spans = np.flatnonzero(np.diff(covered, prepend=False, append=False)).reshape(
            -1, 2
        )
        yield spans.tolist(), np.frombuffer(data, np.uint8)[~covered].tobytes()


def count_repeated_words(texts, size):
    """Yield each text's count of words covered by a ``size``-gram that repeats in the corpus."""
    tokenized = [tuple((text or "").encode().split()) for text in texts]
    hashes_by_text = [
        [hash(words[i : i + size]) for i in range(len(words) - size + 1)]
        for words in tokenized
    ]
    counts = Counter(window_hash for hashes in hashes_by_text for window_hash in hashes)
    for hashes in hashes_by_text:
        starts = (
            start for start, window_hash in enumerate(hashes) if counts[window_hash] > 1
        )
        yield len(
            {position for start in starts for position in range(start, start + size)}
        )


def assert_matches_brute_force(spark, texts, size, **options):
    actual = collect_by_id(remove_repeats(numbered(spark, texts), size, **options))
    for doc_id, (spans, remaining) in enumerate(brute_force_dedup(texts, size)):
        assert [
            [span["start"], span["end"]] for span in actual[doc_id]["removed"]
        ] == spans
        assert actual[doc_id]["kept"] == remaining
    return actual


@settings(deadline=None)
@given(st.lists(st.text("\x00ab", max_size=20).map(str.encode), max_size=30))
def test_multikey_quicksort_matches_builtin_sort(strings):
    offsets = lengths_to_offsets([len(string) for string in strings])
    order = multikey_quicksort(
        sliding_int64_view(b"".join(strings), ">u8"), offsets[:-1], np.diff(offsets)
    )
    assert [strings[index] for index in order] == sorted(strings)


def test_runs_cover_each_window_once():
    texts = [
        random_text(1, 15_000).encode(),
        b"",
        b"short",
        b"a" * 500,
        random_text(2, 70).encode()[:400],
    ]
    runs = Windows(400).runs(texts)
    window_counts = np.bincount(runs.text, runs.end - runs.start - 399, len(texts))
    assert window_counts.tolist() == [max(len(text) - 399, 0) for text in texts]


def test_sample_documents(spark, sample_dir, sample_docs):
    actual = collect_by_id(repeated_passages(spark, sample_dir))
    expected = brute_force_dedup([doc["text"] for doc in sample_docs], 400)
    repeated_word_counts = count_repeated_words(
        [doc["text"] for doc in sample_docs], 51
    )
    for doc, (spans, remaining), n_words in zip(
        sample_docs, expected, repeated_word_counts
    ):
        size = len(doc["text"].encode())
        assert actual[doc["doc_id"]] == {
            "doc_id": doc["doc_id"],
            "n_bytes": size,
            "n_removed": size - len(remaining),
            "n_spans": len(spans),
            "kept_sha256": hashlib.sha256(remaining).hexdigest(),
            "n_repeated_words": n_words,
        }


def test_repeated_words_below_byte_threshold_are_reported_but_not_removed(
    spark, tmp_path
):
    long = [f"a{n}" for n in range(51)]
    short = [f"b{n}" for n in range(50)]
    texts = [" ".join(["one", *long, "two"]), " \n".join(["three", *long])]
    texts += [" ".join(["one", *short, "two"]), " ".join(["three", *short, "four"])]
    texts += [" ".join(long[:25]), " ".join(long[25:]), None]
    numbered(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_by_id(repeated_passages(spark, str(tmp_path)))
    assert [actual[doc_id]["n_repeated_words"] for doc_id in range(7)] == [
        51,
        51,
        0,
        0,
        0,
        0,
        0,
    ]
    assert all(row["n_removed"] == 0 for row in actual.values())


def test_repeated_words_in_many_buckets(spark):
    rng = Random(3)
    prefix = random_text(1, 12)
    suffix = random_text(2, 12)
    texts = [
        " ".join(rng.choices(["a", "bé"], k=rng.randint(0, 60))) for _ in range(120)
    ]
    texts += [f"{prefix} own{i} {suffix}" for i in range(1_500)]
    actual = assert_matches_brute_force(
        spark, texts, 400, suffixes_per_bucket=600, report_words=12
    )
    repeated_word_counts = [
        actual[doc_id]["n_repeated_words"] for doc_id in range(len(texts))
    ]
    assert repeated_word_counts == list(count_repeated_words(texts, 12))


def test_repeat_detection_boundary_cases(spark):
    letters = "".join(Random(1).choices("abcdefghij", k=2_000))
    exact, short, halves, accented = (
        letters[start : start + 400] for start in (0, 400, 800, 1200)
    )
    texts = [f"<{exact}>", f"[{exact}]", f"<{short[1:]}>", f"[{short[1:]}]", halves]
    texts += [
        halves[:200],
        halves[200:],
        "x" * 400,
        "y" * 401,
        f"{accented}é",
        f"{accented}è",
    ]
    actual = assert_matches_brute_force(spark, [*texts, "ab " * 50_000], 400)
    remaining_texts = [actual[doc_id]["text"] for doc_id in (0, 2, 7, 8, 9)]
    assert remaining_texts == ["<>", texts[2], texts[7], "", "\ufffd"]


@pytest.mark.parametrize(("alphabet", "size"), [("ab", 16), ("aaaaaaab", 40)])
def test_small_alphabets_in_many_buckets(spark, alphabet, size):
    rng = Random(size)
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 400))) for _ in range(120)]
    assert_matches_brute_force(spark, texts, size, suffixes_per_bucket=150)


def test_passage_shared_by_all_documents_is_split_across_buckets(spark, monkeypatch):
    splitters = []
    original_splitters = suffix_dedup._splitters

    def record_splitters(*args):
        splitters.extend(original_splitters(*args))
        return splitters

    monkeypatch.setattr(suffix_dedup, "_splitters", record_splitters)
    passage = random_text(0, 16)
    texts = [
        f"{random_text(seed, 6)} {passage} {random_text(seed + 5_000, 6)}"
        for seed in range(1, 1_500)
    ]
    assert_matches_brute_force(spark, texts, 64, suffixes_per_bucket=300)
    assert any(len(splitter) >= Windows(64).lead for splitter in splitters)


def test_edge_case_rows(awkward):
    rows = edge_case_rows()
    expected = zip(rows, brute_force_dedup([row["text"] for row in rows], 400))
    actual = rows_of(remove_repeats(awkward), "doc_id", "kept")
    assert actual == Counter(
        (row["doc_id"], remaining) for row, (_, remaining) in expected
    )


def test_repeated_word_counts_for_edge_case_and_empty_input(awkward, no_docs):
    rows = edge_case_rows()
    expected = zip(rows, count_repeated_words([row["text"] for row in rows], 51))
    actual = rows_of(
        remove_repeats(awkward, report_words=51), "doc_id", "n_repeated_words"
    )
    assert actual == Counter((row["doc_id"], n_words) for row, n_words in expected)
    assert remove_repeats(no_docs, report_words=51).collect() == []


def test_empty_table(no_docs):
    assert remove_repeats(no_docs).collect() == []
