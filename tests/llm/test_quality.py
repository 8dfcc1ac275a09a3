"""Test quality metrics against a reference, and filter decisions against held-out labels."""

import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyweir.llm.corpus import DOCUMENTS, LABELS, WORD_PATTERN
from tallyweir.llm.quality import (
    QUALITY_METRICS,
    fit_quality_model,
    hashed_ngrams,
    score_quality,
    filter_by_quality,
    select_trusted_ids,
)
from tallyweir.llm.queries import quality_verdicts
from tests.llm.support import edge_case_rows, collect_by_id, numbered, random_text
from tests.support import rows_of


def reference_measures(text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [x for x in text.split("\n") if re.search(WORD_PATTERN, x)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len({*lines}),
        n_repeated,
        failed,
    )


def assert_measures(result_df, rows):
    expected = Counter(
        (row["doc_id"], *reference_measures(row["text"])) for row in rows
    )
    assert rows_of(result_df, "doc_id", *QUALITY_METRICS, "base_failed") == expected


def test_sample_documents(spark, sample_dir, sample_docs):
    assert_measures(quality_verdicts(spark, sample_dir), sample_docs)


def test_error_rates_on_held_out_labels(spark, sample_dir):
    docs_df = DOCUMENTS.read(spark, sample_dir)
    trusted_df = select_trusted_ids(LABELS.read(spark, sample_dir)).filter(
        "doc_id % 2 = 0"
    )
    actual = collect_by_id(
        score_quality(docs_df, fit_quality_model(docs_df, trusted_df))
    )
    assert not any(row["kept"] and row["base_failed"] for row in actual.values())
    confusion_matrix = Counter(
        (label["quality"], actual[label["doc_id"]]["kept"])
        for label in pq.read_table(LABELS.path(sample_dir)).to_pylist()
        if label["doc_id"] % 2 and not actual[label["doc_id"]]["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert (
        confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
        and confusion_matrix[0, False] > 5
    )


def test_score_is_mean_multinomial_log_likelihood_ratio(spark):
    texts = [random_text(seed, 40) + " buy!! now!!" * (seed % 3) for seed in range(30)]
    docs_df = numbered(spark, texts)
    model = fit_quality_model(
        docs_df, docs_df.filter("doc_id % 3 = 0"), buckets=32, smoothing=1e-9
    )
    doc_indices, buckets = hashed_ngrams([text.encode() for text in texts], 32)
    target_probs, raw_probs = (
        np.bincount(b) / len(b) for b in (buckets[doc_indices % 3 == 0], buckets)
    )
    assert np.count_nonzero(doc_indices == 0) == 40 + 39
    for doc_id, row in collect_by_id(score_quality(docs_df, model)).items():
        expected = np.log(target_probs / raw_probs)[
            buckets[doc_indices == doc_id]
        ].mean()
        assert row["score"] == pytest.approx(expected)


def test_rule_thresholds_without_trusted_documents(spark, no_docs):
    texts = [" ".join(f"w{n}" for n in range(count)) for count in (9, 10, 39, 40)]
    docs_df = numbered(
        spark, [*texts[:2], *(f"a b c d e {t} a b c d e" for t in texts[2:])]
    )
    filtered_df = filter_by_quality(docs_df, fit_quality_model(docs_df, no_docs))
    assert rows_of(filtered_df, "doc_id").keys() == {(1,), (3,)}


def test_edge_case_rows(awkward):
    model = fit_quality_model(awkward, awkward)
    assert_measures(score_quality(awkward, model), edge_case_rows())
    assert rows_of(filter_by_quality(awkward, model)) == rows_of(
        awkward.filter("length(text) > 50")
    )


def test_empty_table(no_docs):
    assert score_quality(no_docs, fit_quality_model(no_docs, no_docs)).collect() == []
