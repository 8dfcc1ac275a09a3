"""Tests for sketch subtraction and peeling, checked against exact set differences."""

from collections import Counter
from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F

from tallyweir.llm.fingerprints import (
    BASE_WIDTH,
    compare_versions,
    fingerprint_difference,
)
from tests.llm.support import (
    edge_case_rows,
    collect_by_id,
    split_paragraphs,
    random_text,
)
from tests.support import physical_plan, rows_of


def digests(text):
    hashes = (
        xxhash.xxh64_digest(paragraph, 42) for paragraph in split_paragraphs(text)
    )
    return {int.from_bytes(digest, signed=True) for digest in hashes}


def make_edited_pairs():
    rng = Random(3)
    long_text = random_text(0, 15_000, 3)
    pairs = [
        (None, ""),
        ("a", None),
        ("a\n\nb\n \n", "b\na\na"),
        (long_text, long_text + "\nthe end"),
    ]
    pairs.append((long_text, random_text(1, 9_000, 3)))
    single_line = random_text(2, 6_000, 12).replace("\n", "😀. ")
    unpunctuated = random_text(3, 90_000, 90_000)
    pairs += [
        (single_line, single_line + " more"),
        (unpunctuated, unpunctuated + " more"),
    ]
    for seed in range(150):
        lines = random_text(seed, 4 * rng.randint(1, 70), 4).split("\n")
        retained_lines = [line for line in lines if rng.random() < 0.7]
        pairs.append(
            (
                "\n".join(lines),
                "\n".join([*retained_lines, random_text(seed + 500, seed % 60, 4)]),
            )
        )
    return pairs


@pytest.fixture(scope="module")
def compared(spark):
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(make_edited_pairs())]
    pairs_df = spark.createDataFrame(rows, "doc_id LONG, text STRING, new_text STRING")
    return collect_by_id(compare_versions(pairs_df))


def test_peeling_recovers_exactly_the_changed_paragraphs(compared):
    for doc_id, pair in enumerate(make_edited_pairs()):
        old, new = map(digests, pair)
        row = compared[doc_id]
        assert (row["removed"], row["added"]) == (sorted(old - new), sorted(new - old))
        assert row["likeness"] == (len(old & new) / len(old | new) if old | new else 1)
        assert (row["old_fingerprint"] == row["new_fingerprint"]) == (old == new)


def test_sketch_width_scales_with_diff_size_not_text_length(compared):
    assert (
        compared[3]["width"] == BASE_WIDTH
        and len(compared[3]["old_fingerprint"]) < 2_000
    )
    assert compared[4]["width"] > 100 * BASE_WIDTH


def test_single_line_text_is_compared_in_chunks(compared):
    assert len(compared[5]["removed"]) == 1 and compared[5]["likeness"] > 0.95


def test_recovers_small_diffs_from_stored_fingerprints(spark, compared):
    rows = [
        (n, row["old_fingerprint"], row["new_fingerprint"])
        for n, row in compared.items()
    ]
    stored_df = spark.createDataFrame(
        [*rows, (-1, None, "w16")], "doc_id LONG, a STRING, b STRING"
    )
    diff = fingerprint_difference(F.col("a"), F.col("b"))
    results = collect_by_id(stored_df.select("doc_id", diff.alias("change")))
    assert results[-1]["change"] is None
    for doc_id, row in compared.items():
        expected = {
            name: row[name] for name in ("removed", "added", "width", "likeness")
        }
        assert results[doc_id]["change"] == (
            expected if row["width"] == BASE_WIDTH else None
        )


def test_handles_edge_case_rows_without_python_udfs(awkward):
    result = compare_versions(
        awkward.withColumn("new_text", F.concat("text", F.lit("\nmore")))
    )
    assert not {"Python", "Arrow", "Pandas"} & set(physical_plan(result).split())
    counts = [(row, len(digests(row["text"]))) for row in edge_case_rows()]
    assert rows_of(result, "doc_id", "likeness") == Counter(
        (row["doc_id"], 1 if row["text"] is None else count / (count + 1))
        for row, count in counts
    )


def test_empty_table(no_docs):
    assert compare_versions(no_docs, new="text").collect() == []
