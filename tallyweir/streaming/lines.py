"""Streaming jobs that parse CSV lines."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.sources.csv_files import IS_BAD, assign_line_ids
from tallyweir.sources.tables import LINES_SCHEMA
from tallyweir.streaming.job import StreamJob
from tallyweir.workspace import precomputed, run_concurrently


class LineParsingJob(StreamJob):
    """Parses each batch once and writes invalid lines to ``quarantine`` with file, text and reason.

    The source is either a line table or a folder of CSV files from ``watch_lines``. Lines read
    from files are assigned IDs here, and the sequence continues across batches.
    """

    def declare_tables(self) -> None:
        self.quarantine = self.append_table(
            "quarantine", f"{LINES_SCHEMA}, reason STRING"
        )
        self.lines_read = self.state_table("lines_read", "lines BIGINT")

    @abstractmethod
    def parse(self, lines: DataFrame) -> DataFrame:
        """Add the parsed fields and a ``status`` column to each line."""

    @abstractmethod
    def publish(self, parsed: DataFrame, batch_id: int) -> None:
        """Write all outputs except the quarantine table."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch if "line_id" in batch.columns else self._numbered(batch, batch_id)
        text_if_invalid = F.expr(f"IF({IS_BAD}, line_text, NULL)")
        with precomputed(
            self.parse(lines).withColumn("line_text", text_if_invalid)
        ) as parsed:
            rejected = parsed.filter(IS_BAD).withColumnRenamed("status", "reason")
            run_concurrently(
                self.spark,
                lambda: self.publish(parsed, batch_id),
                lambda: self.quarantine.append(rejected, batch_id),
            )

    def _numbered(self, batch: DataFrame, batch_id: int) -> DataFrame:
        (offset,) = self.lines_read.read(before=batch_id).first() or (0,)
        self.lines_read.replace(
            batch.selectExpr(f"{offset} + count(*) AS lines"), batch_id
        )
        return assign_line_ids(batch, first_id=offset)
