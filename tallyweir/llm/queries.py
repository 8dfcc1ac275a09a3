"""Queries that run the corpus operators on a data directory and return one row per item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.llm import (
    credentials,
    html_extraction,
    mixing,
    packing,
    quality,
    sharding,
    simhash,
    suffix_dedup,
)
from tallyweir.llm.corpus import DOCUMENTS, LABELS, PAGES


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing all duplicated 400-byte substrings.

    ``n_repeated_words`` counts the words in repeated passages of over 50 words, removed or not.
    """
    docs = DOCUMENTS.read(spark, data_dir)
    return suffix_dedup.remove_repeats(docs, 400, report_words=51).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "n_repeated_words",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, score against the trusted set and filter result."""
    docs = DOCUMENTS.read(spark, data_dir)
    model = quality.fit_quality_model(
        docs, quality.select_trusted_ids(LABELS.read(spark, data_dir))
    )
    return quality.score_quality(docs, model)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a labeller trained on a sample of the same pages."""
    pages = PAGES.read(spark, data_dir)
    return html_extraction.extract_main_text(
        pages, html_extraction.fit_block_labeller(pages)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2048 tokens and return each piece's position."""
    pieces = packing.pack_documents(
        DOCUMENTS.read(spark, data_dir), capacity=2048, end_id=0
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for cyclic source weights 3, 1, 2 at 150% volume."""
    config = mixing.MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)
    plan = mixing.plan_mix(DOCUMENTS.read(spark, data_dir), config)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "quality"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans, with counts and a digest of the high-confidence ones."""
    strong_kinds = [rule.kind for rule in credentials.STRONG_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        items = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(items, ",")

    return credentials.scan_secrets(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its group at Hamming distance 3."""
    groups = simhash.near_duplicate_groups(DOCUMENTS.read(spark, data_dir), 3, 3)
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 24 shards balanced by bytes, tokens and rows."""
    return sharding.assign_shards(DOCUMENTS.read(spark, data_dir), 24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )
