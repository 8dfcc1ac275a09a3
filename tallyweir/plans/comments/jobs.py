"""Streaming jobs over comments. None of them drops late rows."""

from __future__ import annotations

from dataclasses import dataclass
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions import named_columns
from tallyweir.operators.routing import copy_to_side_output
from tallyweir.operators.running import explode_ranges, with_running_aggregates
from tallyweir.operators.slicing import slice_hot_keys
from tallyweir.plans.comments.activity import hardware_daily_peaks
from tallyweir.plans.comments.mentions import (
    CSV_SCHEMA,
    hardware_mentions,
    is_hardware,
    mentions,
    parse_comment_lines,
)
from tallyweir.sources.tables import FORUM_COMMENTS
from tallyweir.streaming.job import AggregatingJob, StreamJob
from tallyweir.streaming.lines import LineParsingJob
from tallyweir.workspace import cached, run_concurrently

LOADED_SCHEMA = f"line_id BIGINT, file_name STRING, {CSV_SCHEMA}, comment_date DATE"
LABELLED_SCHEMA = f"{CSV_SCHEMA}, day_part STRING, day_part_as_coded STRING"
COUNTS_SCHEMA = (
    "comment_date DATE, acronym STRING, mentions BIGINT, last_time_ms BIGINT"
)
CHANGES_SCHEMA = "comment_date DATE, acronym STRING, running_count BIGINT"
TOTALS_SCHEMA = "comment_date DATE, acronym STRING, mentions BIGINT, month DATE"
UPDATES_SCHEMA = "line_id BIGINT, local_date DATE, acronym STRING, running_count BIGINT"
PARTS_SCHEMA = "line_id BIGINT, day_part STRING, day_part_as_coded STRING"
PEAKS_SCHEMA = (
    "comment_date DATE, peak_part STRING, peak_mentions BIGINT, mentions BIGINT"
)


class AcronymCountsJob(StreamJob):
    """Merges each batch into ``acronym_counts``, rewriting only the affected date partitions."""

    def declare_tables(self) -> None:
        self.counts = self.keyed_table(
            "acronym_counts", COUNTS_SCHEMA, partition_by="comment_date"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return mentions(stream).select("comment_date", "acronym", "time_ms")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.merge(
            batch.selectExpr("*", "1L AS mentions", "time_ms AS last_time_ms"),
            batch_id,
            keys=["comment_date", "acronym"],
            mentions="sum(mentions)",
            last_time_ms="max(last_time_ms)",
        )

    def result(self) -> DataFrame:
        return self.counts.read()


@dataclass
class ZonedCommentsJob(LineParsingJob):
    """Base for comment CSV jobs that use local time in ``zone`` and write messages to ``text``."""

    writes_text = True

    zone: str = "UTC"

    def __post_init__(self) -> None:
        self.zone = ZoneInfo(self.zone).key
        super().__post_init__()

    def parse(self, lines: DataFrame) -> DataFrame:
        return parse_comment_lines(lines, self.zone)


class AcronymCommentsJob(ZonedCommentsJob):
    """Parses CSV lines into daily acronym counts and Hardware rows labelled by day part.

    ``acronym_counts`` stores mention counts per date and acronym. ``hardware`` stores the Hardware
    rows with their day part. Malformed lines are written to ``quarantine``.
    """

    def declare_tables(self) -> None:
        super().declare_tables()
        self.counting = AcronymCountsJob(self.spark, self.output, self.progress)
        self.hardware = self.append_table("hardware", LABELLED_SCHEMA, rebalance=False)

    def publish(self, parsed: DataFrame, batch_id: int) -> None:
        comments = parsed.filter("status = 'ok'")
        run_concurrently(
            self.spark,
            lambda: self.counting.apply(mentions(comments, self.zone), batch_id),
            lambda: self.hardware.append(
                hardware_mentions(comments, self.zone), batch_id
            ),
        )

    def result(self) -> DataFrame:
        """Return the union of daily acronym counts and day part counts, tagged by ``kind``."""
        acronym_counts = self.counting.result().selectExpr(
            "'acronym' AS kind",
            "comment_date",
            "acronym AS group_name",
            "mentions AS total",
        )
        day_part_counts = (
            self.hardware.read()
            .unpivot([], ["day_part", "day_part_as_coded"], "kind", "group_name")
            .groupBy("kind", "group_name")
            .agg(*named_columns(total="count(*)"))
        )
        return acronym_counts.unionByName(day_part_counts, allowMissingColumns=True)

    def news(self, batch_id: int) -> DataFrame:
        acronym_counts = self.counting.counts.rows_changed_by(batch_id)
        day_part_counts = self.hardware.read(batch_id).groupBy("day_part").count()
        return day_part_counts.selectExpr(
            "format_string('%s: +%d', day_part, count) AS message"
        ).union(
            acronym_counts.selectExpr(
                "format_string('%s %s: %d', string(comment_date), acronym, mentions)"
            )
        )


class CommentsLiveJob(ZonedCommentsJob):
    """Emits a changelog with the acronym's updated daily count for each valid CSV line.

    ``changes`` stores the updates, and ``hardware`` stores the day part of each Hardware line.
    Every row of both outputs is also written to ``text``. Malformed lines go to ``quarantine``.
    """

    needs_order = True

    def declare_tables(self) -> None:
        super().declare_tables()
        self.changes = self.append_table("changes", UPDATES_SCHEMA, rebalance=False)
        self.hardware = self.append_table("hardware", PARTS_SCHEMA, rebalance=False)
        self.totals = self.state_table("totals", TOTALS_SCHEMA, partition_by="month")

    def publish(self, parsed: DataFrame, batch_id: int) -> None:
        comments = parsed.filter("status = 'ok'")
        keys = ["comment_date", "acronym", "month"]
        increments = mentions(comments, self.zone).select(
            "line_id",
            *keys[:2],
            *named_columns(mentions="1L", month="trunc(comment_date, 'month')"),
        )
        run_concurrently(
            self.spark,
            lambda: self.changes.append(self._updates(increments, batch_id), batch_id),
            lambda: self.totals.merge(
                increments, batch_id, keys, mentions="sum(mentions)"
            ),
            lambda: self.hardware.append(
                hardware_mentions(comments, self.zone), batch_id
            ),
            lambda: self.check_order(parsed, batch_id, "line_id"),
        )

    def news(self, batch_id: int) -> DataFrame:
        count_expr = "format_string('%s %s: %d', string(local_date), acronym, running_count) AS message"
        day_part_expr = (
            "format_string('Hardware: %s (as coded: %s)', day_part, day_part_as_coded)"
        )
        count_messages = self.changes.read(batch_id).selectExpr("line_id", count_expr)
        day_part_messages = self.hardware.read(batch_id).selectExpr(
            "line_id", day_part_expr
        )
        return count_messages.union(day_part_messages).orderBy("line_id", "message")

    def result(self) -> DataFrame:
        """Return all count updates, with day part labels for the Hardware lines."""
        return self.changes.read().join(self.hardware.read(), "line_id", "left")

    def _updates(self, increments: DataFrame, batch_id: int) -> DataFrame:
        months = self.totals.partitions_of(increments) if batch_id else ()
        combined = increments.unionByName(
            self.totals.read(months, before=batch_id), allowMissingColumns=True
        )
        sliced = slice_hot_keys(combined, ["comment_date", "acronym"], ["line_id"])
        running_counts = with_running_aggregates(
            sliced, running_count=("sum", "mentions")
        )
        return running_counts.filter("line_id IS NOT NULL").withColumnRenamed(
            "comment_date", "local_date"
        )


class CommentIngestJob(LineParsingJob):
    """Loads CSV lines into ``comments``, partitioned by date, and quarantines malformed lines."""

    def declare_tables(self) -> None:
        super().declare_tables()
        self.comments = self.append_table(
            "comments", LOADED_SCHEMA, partition_by="comment_date", rebalance=False
        )

    def parse(self, lines: DataFrame) -> DataFrame:
        return parse_comment_lines(lines)

    def publish(self, parsed: DataFrame, batch_id: int) -> None:
        self.comments.append(mentions(parsed.filter("status = 'ok'")), batch_id)

    def result(self) -> DataFrame:
        """Return each line's ``status``, with its parsed fields if it was loaded."""
        fields_expr = "* EXCEPT (line_id, file_name, comment_date)"
        loaded = self.comments.read().selectExpr(
            "line_id", "'ok' AS status", fields_expr
        )
        rejected = self.quarantine.read().selectExpr("line_id", "reason AS status")
        return loaded.unionByName(rejected, allowMissingColumns=True)


class HardwareCopyJob(StreamJob):
    """Writes every row to ``main``, and a copy of the Hardware rows to ``hardware``."""

    def declare_tables(self) -> None:
        self.main = self.append_table("main", FORUM_COMMENTS.schema, rebalance=False)
        self.hardware = self.append_table(
            "hardware", FORUM_COMMENTS.schema, rebalance=False
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        main, hardware = copy_to_side_output(batch, is_hardware())
        run_concurrently(
            self.spark,
            lambda: self.main.append(main, batch_id),
            lambda: self.hardware.append(hardware, batch_id),
        )

    def result(self) -> DataFrame:
        return self.hardware.read()


class RunningCountsJob(StreamJob):
    """Appends an acronym's running daily count to ``changes`` for each mention.

    The running counts for n new mentions are the n integers after the stored count, so individual
    mentions only need to be counted, never sorted or shuffled.
    """

    def declare_tables(self) -> None:
        self.changes = self.append_table("changes", CHANGES_SCHEMA, rebalance=False)
        self.totals = self.state_table("totals", TOTALS_SCHEMA, partition_by="month")

    def prepare(self, stream: DataFrame) -> DataFrame:
        month = F.trunc("comment_date", "month").alias("month")
        return mentions(stream).select("comment_date", "acronym", month)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        keys = ["comment_date", "acronym", "month"]
        with cached(
            batch.groupBy(*keys).agg(*named_columns(mentions="count(*)"))
        ) as batch_counts:
            self.totals.merge(batch_counts, batch_id, keys, mentions="sum(mentions)")
            prev_totals = self.totals.read(
                self.totals.changed_by(batch_id), before=batch_id
            )
            ranges = batch_counts.join(
                prev_totals.withColumnRenamed("mentions", "saved"), keys, "left"
            ).select(
                *keys,
                *named_columns(
                    low="zeroifnull(saved) + 1", high="zeroifnull(saved) + mentions"
                ),
            )
            (row_count,) = batch_counts.selectExpr("zeroifnull(sum(mentions))").first()
            self.changes.append(
                explode_ranges(ranges, "low", "high", "running_count", row_count),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.changes.read()


class HardwarePeaksJob(AggregatingJob):
    """Upserts each date's peak day part into ``peaks``. The state is four counts per date."""

    def declare_tables(self) -> None:
        self.peaks = self.keyed_table("peaks", PEAKS_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return hardware_daily_peaks(stream)

    def has(self, batch_id: int) -> bool:
        return self.peaks.has(batch_id)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.peaks.upsert(batch, batch_id, ["comment_date"], newest="mentions")

    def result(self) -> DataFrame:
        return self.peaks.read()
