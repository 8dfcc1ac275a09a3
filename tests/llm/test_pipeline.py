"""Test the output of each corpus pipeline stage against that stage's input."""

import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyweir.llm.corpus import DOCUMENTS, LABELS, WORD_PATTERN
from tests.llm.test_credentials import certain_spans
from tests.llm.test_packing import read_tokenizer_definition
from tests.llm.test_simhash import (
    find_pairs_within_radius,
    reference_connected_components,
    reference_fingerprint,
)


@pytest.fixture(scope="module")
def after(spark, sample_dir):
    """Run the pipeline once and return each stage's output rows, keyed by stage name."""
    output_dir = (
        corpus_pipeline.run(spark, sample_dir).inputFiles()[0].rsplit("/", 2)[0]
    )
    stage_dfs = {
        name: spark.read.parquet(f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES
    }
    expected_dtypes = DOCUMENTS.read(spark, sample_dir).dtypes
    assert all(df.dtypes == expected_dtypes for df in list(stage_dfs.values())[:-1])
    return {name: df.collect() for name, df in stage_dfs.items()}


def test_quality_stage_drops_low_quality_and_keeps_high_quality_documents(
    after, sample_dir
):
    retained_ids = {doc.doc_id for doc in after["quality"]}
    labels = pq.read_table(LABELS.path(sample_dir)).to_pandas()
    retention_rates = labels.doc_id.isin(retained_ids).groupby(labels.quality).mean()
    assert retention_rates[0] < 0.05 and retention_rates[1] > 0.97


def test_deduplication_keeps_lowest_doc_id_per_group(after):
    ids = [doc.doc_id for doc in after["quality"]]
    fingerprints = [reference_fingerprint(doc.text) for doc in after["quality"]]
    root_ids = set(
        reference_connected_components(
            ids, find_pairs_within_radius(ids, fingerprints, 3)
        ).values()
    )
    assert (
        sorted(doc.doc_id for doc in after["near_duplicates"])
        == sorted(root_ids)
        != sorted(ids)
    )


def test_redaction_changes_only_texts_with_secrets(after):
    input_texts = {doc.doc_id: doc.text for doc in after["near_duplicates"]}
    assert len(after["secrets"]) == len(input_texts) and any(
        map(certain_spans, input_texts.values())
    )
    for doc in after["secrets"]:
        assert not certain_spans(doc.text) and doc.n_chars == len(doc.text)
        assert (doc.text != input_texts[doc.doc_id]) == bool(
            certain_spans(input_texts[doc.doc_id])
        )


def test_mixing_increases_word_count_by_50_percent(after):
    def count_words(stage):
        return sum(len(re.findall(WORD_PATTERN, doc.text)) for doc in after[stage])

    assert Counter(after["mixing"]) <= Counter(after["secrets"] * 2)
    assert count_words("mixing") == pytest.approx(
        1.5 * count_words("secrets"), rel=0.02
    )


def test_packed_pieces_decode_to_mixed_documents(after):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    copies = Counter(doc.doc_id for doc in after["mixing"])
    token_ids = {}
    piece_counts = Counter(
        (piece.doc_id, piece.piece, piece.ids) for piece in after["packing"]
    )
    for (doc_id, _, data), count in sorted(piece_counts.items()):
        assert count == copies[doc_id]
        token_ids.setdefault(doc_id, []).extend(np.frombuffer(data, "<u4").tolist())
    assert all(
        tokenizer.decode(token_ids[doc.doc_id][:-1]) == doc.text
        for doc in after["mixing"]
    )


@pytest.mark.parametrize("tables", ["awkward", "no_docs"])
def test_edge_case_and_empty_input(request, spark, sample_dir, tmp_path, tables):
    docs_df = input_df = request.getfixturevalue(tables)
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        stage(spark, docs_df, sample_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
    assert docs_df.isEmpty() == input_df.isEmpty()
