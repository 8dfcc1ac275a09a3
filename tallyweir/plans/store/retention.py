"""Raw event retention: aggregate expired dates into archived counts and compact the rest."""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions import named_columns
from tallyweir.functions.clock import utc_date
from tallyweir.plans.store.events import filter_complete_events
from tallyweir.sinks.folder import Folder
from tallyweir.sources.tables import STORE_EVENTS
from tallyweir.streaming.job import StreamJob

ARCHIVE_KEYS = ("store_name", "app_id", "event_type")
RAW_SCHEMA = f"{STORE_EVENTS.schema}, date_part STRING"
ARCHIVE_SCHEMA = "store_name STRING, app_id STRING, event_type STRING, archived BIGINT, last_seq BIGINT"
SMALL_PART_BYTES = 64 * 2**20


@dataclass
class RetentionJob(StreamJob):
    """Writes events to ``raw`` and rolls up those before ``cutoff`` into counts in ``archive``.

    ``raw`` is partitioned by event date and batch. After each batch, expired partitions are
    aggregated and dropped, and the small partitions of each remaining date are compacted. Large
    partitions are never rewritten. The cutoff is a UTC date and may change between runs.
    """

    cutoff: date = field(default=date.min, repr=False)

    def declare_tables(self) -> None:
        self.raw = self.keyed_table("raw", RAW_SCHEMA, partition_by="date_part")
        self.archive = self.keyed_table("archive", ARCHIVE_SCHEMA)
        self._moves = Folder(self.spark, f"{self.output}/_moves")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_complete_events(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._complete_move()
        self.raw.replace(_with_date_partition(batch, f"batch{batch_id}"), batch_id)
        self.retain()

    def retain(self) -> None:
        """Archive expired partitions and compact small ones. Safe to rerun, even after failure."""
        self._complete_move()
        if expired := [
            part
            for part in self.raw.locations()
            if _is_before_cutoff(part, self.cutoff)
        ]:
            self._moves.publish_text(str(self.raw.version()), json.dumps(expired))
            self._complete_move()
        small_parts = [
            part for part, size in self.raw.sizes().items() if size < SMALL_PART_BYTES
        ]
        counts = Counter(map(_parse_partition_date, small_parts))
        if to_compact := [
            part for part in small_parts if counts[_parse_partition_date(part)] > 1
        ]:
            name = f"compacted{self.raw.version()}"
            self.raw.replace(
                _with_date_partition(self.raw.read(to_compact), name), name, to_compact
            )
        self.raw.vacuum()

    def result(self) -> DataFrame:
        """Return the ``archived`` and ``retained`` event counts per store, app and event type."""
        raw = self.raw.read().selectExpr(
            *ARCHIVE_KEYS, "0L AS archived", "1L AS retained", "seq"
        )
        archive = self.archive.read().selectExpr(
            *ARCHIVE_KEYS, "archived", "0L", "last_seq"
        )
        aggs = named_columns(
            archived="sum(archived)", retained="sum(retained)", last_seq="max(seq)"
        )
        return raw.union(archive).groupBy(*ARCHIVE_KEYS).agg(*aggs)

    def _complete_move(self) -> None:
        """Execute the pending archival plan for the current version of ``raw``, if any.

        The plan is persisted before either table changes, and nothing else modifies ``raw`` until
        it completes, so it is applied to both tables exactly once.
        """
        version = str(self.raw.version())
        if self._moves.exists(version):
            partitions = json.loads(self._moves.read_text(version))
            batch_id = f"move{version}"
            events = self.raw.read(partitions)
            increments = events.selectExpr(
                *ARCHIVE_KEYS, "1L AS archived", "seq AS last_seq"
            )
            aggs = {"archived": "sum(archived)", "last_seq": "max(last_seq)"}
            self.archive.merge(increments, batch_id, ARCHIVE_KEYS, **aggs)
            self.raw.replace(events.limit(0), batch_id, partitions)


def _with_date_partition(events: DataFrame, suffix: str) -> DataFrame:
    return events.withColumn(
        "date_part", F.concat_ws("_", utc_date("event_time"), F.lit(suffix))
    )


def _parse_partition_date(part: str) -> tuple[int, ...]:
    return tuple(map(int, part.partition("_")[0].rsplit("-", 2)))


def _is_before_cutoff(part: str, cutoff: date) -> bool:
    return _parse_partition_date(part) < (cutoff.year, cutoff.month, cutoff.day)
