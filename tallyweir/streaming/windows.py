"""Per-key counts over watermarked tumbling windows."""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.clock import DAY, add_seconds
from tallyweir.streaming.job import AggregatingJob

# Spark's watermark starts at the Unix epoch and would drop pre-1970 rows even if they arrive
# first. To avoid this, event times are shifted forward by exactly 2000 calendar years.
CLOCK_LEAD_SECONDS = 730_485 * DAY


@dataclass
class WindowCountJob(AggregatingJob):
    """Writes each window's final count once the watermark passes it, then evicts its state.

    When a run reaches the end of the input, open windows are read from the state store and
    published alongside the closed ones. They remain open for later runs.
    """

    output_mode = "append"
    needs_order = True

    key: ClassVar[str]
    start_column: ClassVar[str]
    count_column: ClassVar[str]
    window_seconds: ClassVar[int]

    wait_seconds: int = 1

    def declare_tables(self) -> None:
        schema = f"{self.key} STRING, {self.start_column} TIMESTAMP, {self.count_column} BIGINT"
        self.closed = self.append_table("closed_windows", schema)
        self.open = self.keyed_table("open_windows", schema)

    @abstractmethod
    def ticks(self, stream: DataFrame) -> DataFrame:
        """Select each row's key and event ``time``. Null-key rows only advance the watermark."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            self.ticks(stream)
            .withColumn("time", add_seconds("time", CLOCK_LEAD_SECONDS))
            .withWatermark("time", f"{self.wait_seconds} seconds")
            # Reference the event time to prevent predicate pushdown below the watermark.
            .filter(f"IF(time IS NULL, NULL, {self.key}) IS NOT NULL")
            .groupBy(self.key, F.window("time", f"{self.window_seconds} seconds"))
            .count()
        )

    def has(self, batch_id: int) -> bool:
        return self.closed.has(batch_id)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.closed.append(self._as_output(batch), batch_id)

    def run(self, stream: DataFrame) -> Self:
        super().run(stream)
        if (last_batch_id := self._last_batch()) >= 0:
            state_reader = self.spark.read.format("statestore").option(
                "batchId", last_batch_id
            )
            open_windows = state_reader.load(self.checkpoint).select(
                "key.*", "value.count"
            )
            self.open.replace(self._as_output(open_windows), last_batch_id)
        return self

    def result(self) -> DataFrame:
        if self.open.has(self._last_batch()):
            return self.closed.read().unionByName(self.open.read())
        return self.closed.read()

    def _last_batch(self) -> int:
        return max(map(int, self.closed.batches()), default=-1)

    def _as_output(self, counts: DataFrame) -> DataFrame:
        return counts.select(
            self.key,
            add_seconds("window.start", -CLOCK_LEAD_SECONDS).alias(self.start_column),
            F.col("count").alias(self.count_column),
        )
