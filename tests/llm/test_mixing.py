"""Test source mixing targets against an iterative reference, and weighted sampling rates."""

import re
from collections import defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tallyweir.llm.corpus import WORD_PATTERN
from tallyweir.llm.mixing import MixConfig, mix, plan_mix
from tallyweir.llm.queries import source_mix
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    random_text,
    make_document_row,
)
from tests.support import rows_of


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = dict(zip(names, cycle((3, 1, 2)))), {}
    while True:
        budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = [name for name in names if name not in capped]
        shares = {
            name: budget * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        newly_capped = {
            name: 2 * sizes[name] for name in uncapped if shares[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return shares | capped
        capped |= newly_capped


def assert_matches_mixing_targets(actual, rows):
    docs_by_source = defaultdict(list)
    for doc in rows:
        assert actual[doc["doc_id"]]["size"] == len(
            re.findall(WORD_PATTERN, doc["text"] or "")
        )
        docs_by_source[doc["source"]].append(actual[doc["doc_id"]])
    sizes = {
        name: sum(doc["size"] for doc in docs) for name, docs in docs_by_source.items()
    }
    for name, target in reference_targets(sizes).items():
        docs, epochs = docs_by_source[name], target // max(sizes[name], 1)
        for doc in docs:
            assert (doc["source_size"], doc["target"]) == (
                sizes[name],
                pytest.approx(target),
            )
            assert epochs <= doc["copies"] <= min(epochs + 1, 2)
        deviation = abs(sum(doc["taken"] for doc in docs) - target)
        assert deviation <= max(doc["size"] for doc in docs) / 2


def test_sample_documents(spark, sample_dir, sample_docs):
    assert_matches_mixing_targets(
        collect_by_id(source_mix(spark, sample_dir)), sample_docs
    )


def test_mix_is_order_independent_with_skewed_and_edge_case_sources(spark):
    sources = [*["Z"] * 12, None, None, "", "~", "é", "😀", "\uffff", "a", "a"]
    rows = [
        make_document_row(n, random_text(n, n % 40), source=sources[n % len(sources)])
        for n in range(900)
    ]
    rows.append(make_document_row(900, None, source="wordless"))
    actual = collect_by_id(plan_mix(make_documents_df(spark, rows)))
    assert_matches_mixing_targets(actual, rows)
    assert (
        collect_by_id(plan_mix(make_documents_df(spark, reversed(rows)).repartition(7)))
        == actual
    )


def test_sampling_probability_scales_with_quality(spark):
    rows = [
        make_document_row(n, "word", source="a" if n < 8_000 else None)
        for n in range(10_000)
    ]
    quality = F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(1.0)
    sampled = mix(
        make_documents_df(spark, rows), MixConfig({"a": 1}, volume=0.05), quality
    ).collect()
    assert len(sampled) == 500 and {doc.source for doc in sampled} == {"a"}
    assert sum(doc.doc_id % 2 == 0 for doc in sampled) / 500 == pytest.approx(
        0.8, abs=0.06
    )


def test_full_epochs_repeat_edge_case_rows_unchanged(awkward):
    rows = rows_of(awkward)
    assert rows_of(mix(awkward, MixConfig(volume=3))) == rows + rows


def test_empty_table(no_docs):
    assert mix(no_docs).collect() == []
