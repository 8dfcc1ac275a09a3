"""Purge accounts from the stored mentions and subtract their mentions from the published counts."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.plans.comments.mentions import CSV_SCHEMA, is_hardware, mentions
from tallyweir.sinks import KeyedTable
from tallyweir.workspace import run_concurrently

KEY_COLUMNS = ["comment_date", "acronym"]
MENTIONS_SCHEMA = f"{CSV_SCHEMA}, comment_date DATE"
COUNT_COLUMNS = ("mentions", "hardware_mentions", "purged_mentions")
COUNTS_SCHEMA = "comment_date DATE, acronym STRING, " + ", ".join(
    f"{c} BIGINT" for c in COUNT_COLUMNS
)


class CommentArchive:
    """Manages the date-partitioned ``mentions`` and ``counts`` (per date and acronym) tables."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark = spark
        self.mentions = KeyedTable(
            spark, f"{output}/mentions", MENTIONS_SCHEMA, "comment_date"
        )
        self.counts = KeyedTable(
            spark, f"{output}/counts", COUNTS_SCHEMA, "comment_date"
        )

    def add(self, comments: DataFrame, batch_id: int | str = 0) -> None:
        """Store the mentions and update the counts. Idempotent per ``batch_id``."""
        new_mentions = mentions(comments).select(self.mentions.read(()).columns)
        dates = (
            self.mentions.partitions_of(new_mentions) if self.mentions.version() else ()
        )
        increments = _count_mentions(new_mentions).withColumn(
            "purged_mentions", F.lit(0)
        )
        run_concurrently(
            self._spark,
            lambda: self.mentions.replace(
                self.mentions.read(dates).union(new_mentions), batch_id
            ),
            lambda: self.counts.merge(
                increments,
                batch_id,
                KEY_COLUMNS,
                **{c: f"sum({c})" for c in COUNT_COLUMNS},
            ),
        )

    def purge(self, account_filter: Column) -> None:
        """Delete the mentions matching ``account_filter``, a predicate on ``user_name``.

        Only the affected date partitions are rewritten. Their counts are recomputed from the
        retained rows before any rows are deleted, which makes the purge idempotent.
        Files written by this instance are vacuumed; ``mentions.superseded()`` lists any others.
        """
        is_purged = F.coalesce(account_filter, F.lit(False))
        if dates := self.mentions.partitions_of(self.mentions.read().filter(is_purged)):
            batch_id = f"purge-{uuid.uuid4().hex}"
            retained = self.mentions.read(dates).filter(~is_purged)
            ingested_counts = self.counts.read(dates).selectExpr(
                *KEY_COLUMNS, "mentions + purged_mentions AS ever"
            )
            updated_counts = _count_mentions(retained).join(
                ingested_counts, KEY_COLUMNS
            )
            purged_count = F.col("ever") - F.col("mentions")
            self.counts.replace(
                updated_counts.withColumn("purged_mentions", purged_count),
                batch_id,
                dates,
            )
            self.mentions.replace(retained, batch_id, dates)
        self.mentions.vacuum()


def _count_mentions(df: DataFrame) -> DataFrame:
    hardware_count = F.count_if(is_hardware()).alias("hardware_mentions")
    return df.groupBy(*KEY_COLUMNS).agg(F.count("*").alias("mentions"), hardware_count)
