"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory. All but the last preserve the columns of ``docs``, including any
extra columns, and an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyweir.llm import credentials, mixing, packing, quality, simhash
from tallyweir.llm.corpus import DOCUMENTS, LABELS
from tallyweir.workspace import unique_folder_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail quality rules (e.g. null or empty) or are unlike trusted text."""
    trusted_ids = quality.select_trusted_ids(LABELS.read(spark, sf_dir))
    return quality.filter_by_quality(docs, quality.fit_quality_model(docs, trusted_ids))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts within SimHash Hamming distance 3, keeping the lowest ID per cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and their linked credential parts, preserving all rows and null texts."""
    return credentials.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, keeping its ID, with source weights cycling 3, 1, 2."""
    return mixing.mix(
        docs, mixing.MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all rows, including duplicates, and assign each chunk to a 2048-token sequence."""
    return packing.pack_documents(docs, capacity=2048, end_id=0)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to shared storage."""
    output_dir = unique_folder_path(spark, "corpus")
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
