"""Corpus table definitions and column expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
)
LABELS = Table("labels", "doc_id BIGINT, quality INT, toxic INT")
PAGES = Table("pages", "page_id BIGINT, url STRING, html STRING")

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY = ["key_id", "key_hash"]


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def row_key(*extra_cols: Column | str) -> list[Column]:
    """Build the two ``ROW_KEY`` columns used to join operator results back to their documents.

    Unlike ``doc_id``, the key is never null and distinguishes different texts that share an ID.
    """
    key_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
    return [
        key_id.alias("key_id"),
        F.xxhash64("doc_id", "text", *extra_cols).alias("key_hash"),
    ]


def wrap_with_row_key(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Nest each document in a ``row`` struct alongside its key to avoid column name collisions."""
    return docs.select(F.struct("*").alias("row"), *row_key(*extra_cols))


def deduplicate_by_row_key(wrapped_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Deduplicate ``wrapped_df`` by row key. ``keys_df`` is a narrow table of every row's key.

    Deduplication sorts the texts, so it is skipped when there are no duplicates. It starts
    map-side, before the shuffle, so a hot key doesn't send all of its rows to one task.
    """
    duplicate_keys = keys_df.groupBy(*ROW_KEY).count().filter(F.col("count") > 1)
    return (
        wrapped_df if duplicate_keys.isEmpty() else wrapped_df.dropDuplicates(ROW_KEY)
    )


def join_on_row_key(docs: DataFrame, results_df: DataFrame, how: str) -> DataFrame:
    """Shuffle hash join on the row key, building on the narrow side to avoid sorting the texts."""
    return docs.join(results_df.hint("shuffle_hash"), ROW_KEY, how)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` references it, even inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
