"""Helpers for building test corpora. All text here is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.llm.corpus import DOCUMENTS

SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo yu zé ñor".split()
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key_id key_hash size score kept spans cuts start end count shard slot fingerprint node "
    "quality copies ids piece length col pos v g _tie _range"
).split()


def random_text(seed: int, num_words: int, words_per_line: int = 25) -> str:
    """Generate lines of random words from a seed."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    lines = (
        words[start : start + words_per_line]
        for start in range(0, num_words, words_per_line)
    )
    return "\n".join(map(" ".join, lines))


def split_paragraphs(text: str | None, min_chars: int = 400) -> set[bytes]:
    """Return distinct non-blank lines, split at the first sentence end after ``min_chars``."""
    paragraphs = []
    for line in (text or "").split("\n"):
        start = 0
        for pos in range(len(line)):
            if pos - start >= min_chars and line[pos : pos + 2] in (". ", "! ", "? "):
                paragraphs.append(line[start : pos + 2])
                start = pos + 2
        paragraphs.append(line[start:])
    return {
        paragraph.encode() for paragraph in paragraphs if paragraph.encode().strip()
    }


def make_document_row(
    doc_id: int | None, text: str | None, lang="en", source="web"
) -> dict:
    """Build a row of the documents table."""
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_documents_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a documents DataFrame with three partitions."""
    int_columns = ("doc_id", "n_chars")
    schema = pa.schema(
        {
            name: "int64" if name in int_columns else "string"
            for name in make_document_row(0, "")
        }
    )
    table = pa.Table.from_pylist(list(rows), schema)
    return spark.createDataFrame(table, DOCUMENTS.schema).repartition(3)


def numbered(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return make_documents_df(
        spark, (make_document_row(doc_id, text) for doc_id, text in enumerate(texts))
    )


def edge_case_rows() -> list[dict]:
    """Return rows covering nulls in every column, blank and long texts, and duplicate rows/IDs."""
    return [
        make_document_row(1, None),
        make_document_row(2, ""),
        make_document_row(3, " \t\r\n\x0b\x0c\n"),
        make_document_row(4, "one"),
        make_document_row(
            5,
            "😀 İstanbul\xa0ǅ a\x00b \u2003 ΣΑΣ 中文 e\u0301 \ufeff\uffff "
            + random_text(5, 12),
        ),
        make_document_row(6, random_text(6, 200_000)),
        make_document_row(7, random_text(7, 120), None, None),
        make_document_row(7, random_text(7, 120), None, None),
        make_document_row(8, random_text(8, 90), source=""),
        make_document_row(8, random_text(9, 90), source="~"),
        make_document_row(None, random_text(10, 80)),
        make_document_row(None, None, None, None),
        make_document_row(-(2**63), random_text(11, 70)),
        make_document_row(2**63 - 1, random_text(11, 70)),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names may collide with the operators' internal columns."""
    return docs.withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS}
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    """Collect rows into a dict keyed by ID, asserting that the IDs are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
