"""Quality filtering by heuristic rules and a hashed n-gram likelihood ratio (Xie et al., 2023).

Two multinomials over hashed unigrams and bigrams are fitted: one on trusted documents and one on
the whole raw corpus. A document's score is the mean log ratio of the two over its n-grams. Clean
text scores near zero or above, while text that is common in the corpus but absent from the trusted
set scores far lower. The texts are read twice and never shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.llm.batches import (
    mix64,
    to_struct_array,
    text_chunks,
    make_text_udf,
    token_hashes,
)

SYMBOLS = b"#*$%&|<>"
WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
VERDICT_SCHEMA = (
    ", ".join(f"{name} LONG" for name in QUALITY_METRICS)
    + ", base_failed BOOLEAN, kept BOOLEAN, score DOUBLE"
)


@dataclass(frozen=True)
class QualityModel:
    """The log ratio of each hash bucket and the minimum score required to keep a document."""

    log_ratios: np.ndarray
    threshold: float

    def verdict(self, text: Column | str) -> Column:
        """Return a struct of the ``QUALITY_METRICS``, ``base_failed``, ``kept`` and ``score``."""
        return make_text_udf(self._judge, VERDICT_SCHEMA)(text)

    def _judge(self, texts: list[bytes]) -> pa.StructArray:
        metrics = dict(
            zip(
                QUALITY_METRICS,
                np.array([compute_text_metrics(text) for text in texts], np.int64).T,
            )
        )
        word_counts = metrics["n_words"]
        repeat_counts = metrics["n_repeat_words"]
        fails_rules = (word_counts < MIN_WORDS) | (
            100 * repeat_counts > MAX_REPEAT_PERCENT * word_counts
        )
        doc_indices, buckets = hashed_ngrams(texts, len(self.log_ratios))
        totals = np.bincount(doc_indices, self.log_ratios[buckets], len(texts))
        scores = totals / np.maximum(np.bincount(doc_indices, minlength=len(texts)), 1)
        passes_filter = ~fails_rules & (scores >= self.threshold)
        return to_struct_array(
            **metrics, base_failed=fails_rules, kept=passes_filter, score=scores
        )


def select_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ids of documents that are labelled as good and not labelled as toxic."""
    return labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    buckets: int = 2**16,
    threshold: float = -0.5,
    max_trusted: int = 50_000,
    smoothing: float = 2.0,
) -> QualityModel:
    """Fit a model from the n-gram counts of all ``docs`` and of those listed in ``trusted``.

    At most ``max_trusted`` ``doc_id`` values are used, sampled by hash. ``smoothing`` is added to
    each trusted count, and proportionally to each raw count, so very rare n-grams have negligible
    weight. The default ``threshold`` requires the trusted model to give a typical n-gram 60% of
    its raw probability. With no trusted text, every score is 0 and only the rules apply.
    """
    trusted_ids = trusted.select(F.col("doc_id").cast("long")).dropna().distinct()
    sample = (
        trusted_ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted).toArrow()
    )
    count_partition = partial(
        _count_ngrams, trusted=sample["doc_id"].to_numpy(), buckets=buckets
    )
    counts = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(count_partition, "bucket LONG, raw LONG, target LONG")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    raw, target = (
        np.bincount(counts["bucket"].to_numpy(), counts[name].to_numpy(), buckets)
        for name in ("raw", "target")
    )
    expected = raw * (target.sum() / max(raw.sum(), 1))
    return QualityModel(
        np.log((target + smoothing) / (expected + smoothing)), threshold
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and the fields of :meth:`QualityModel.verdict` for each input row.

    A document fails the rules if it has fewer than ``MIN_WORDS`` words (including null and empty
    text) or over ``MAX_REPEAT_PERCENT`` percent of its words are in repeated n-grams. It is kept
    if it passes the rules and scores at least the threshold. Duplicate rows and null ids are
    scored normally, and other columns are ignored.
    """
    return docs.select("doc_id", model.verdict("text").alias("v")).select(
        "doc_id", "v.*"
    )


def filter_by_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as ``kept``, unchanged."""
    return docs.filter(model.verdict("text")["kept"])


def compute_text_metrics(text: bytes) -> tuple[int, int, int, int, int]:
    """Compute the ``QUALITY_METRICS`` of a text.

    These count words, code points in words, symbols, duplicate lines and words in repeated n-grams.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, WHITESPACE_AND_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def hashed_ngrams(texts: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash bucket of every unigram and bigram."""
    doc_indices, hashes = token_hashes(texts)
    same_doc = doc_indices[1:] == doc_indices[:-1]
    ngram_hashes = np.concatenate([hashes, (mix64(hashes[:-1]) + hashes[1:])[same_doc]])
    bucket_ids = (ngram_hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    return np.concatenate([doc_indices, doc_indices[1:][same_doc]]), bucket_ids.view(
        np.int64
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by an n-gram of ``REPEAT_WINDOW`` words that occurs repeatedly."""
    shifted_words = [words[offset:] for offset in range(REPEAT_WINDOW)]
    counts = Counter(zip(*shifted_words))
    if len(counts) == len(shifted_words[-1]):
        return 0
    is_repeated = np.fromiter(map(counts.get, zip(*shifted_words)), np.int64) > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW)))


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], trusted: np.ndarray, buckets: int
) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros((2, buckets), np.int64)
    for batch in batches:
        is_trusted = pc.is_in(batch["doc_id"], pa.array(trusted)).to_numpy(
            zero_copy_only=False
        )
        for rows, texts in text_chunks(batch["text"]):
            doc_indices, bucket_ids = hashed_ngrams(texts, buckets)
            raw += np.bincount(bucket_ids, minlength=buckets)
            target += np.bincount(
                bucket_ids[is_trusted[rows][doc_indices]], minlength=buckets
            )
    nonempty = np.flatnonzero(raw)
    yield pa.record_batch(
        {"bucket": nonempty, "raw": raw[nonempty], "target": target[nonempty]}
    )
