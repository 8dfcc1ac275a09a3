"""Base classes for restartable streaming jobs with one source and any number of sinks."""

from __future__ import annotations

import json
import logging
import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyweir.sinks import AppendTable, KeyedTable
from tallyweir.sinks.folder import Folder
from tallyweir.sinks.text import TextLog
from tallyweir.workspace import unique_folder_path

log = logging.getLogger(__name__)

# Increment when the table layout changes, so older checkpoints are rejected rather than misread.
LAYOUT_VERSION = 2
IDLE_SECONDS = 1
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class ProgressMismatch(ValueError):
    """The checkpoint does not match this job, its settings or its output."""


@dataclass
class StreamJob(ABC):
    """Writes each micro-batch of a stream to the tables under ``output``.

    ``progress`` holds the Spark checkpoint and the job's state; no state is kept only in memory.
    Writes are idempotent per batch, and state is read as of the previous batch, so a job that
    fails between two writes completes the batch on restart.

    Additional subclass fields are job settings and must not change across restarts.
    ``needs_order`` marks jobs whose result depends on batch order. ``writes_text`` writes each
    batch's messages to the ``text`` output, and ``prints`` also prints them to the console.
    ``reads`` lists the input columns that the job uses.
    """

    spark: SparkSession = field(repr=False)
    output: str = field(repr=False)
    progress: str = field(repr=False)

    output_mode: ClassVar[str] = "append"
    needs_order: ClassVar[bool] = False
    writes_text: ClassVar[bool] = False
    reads: ClassVar[tuple[str, ...]] = ("*",)

    def __post_init__(self) -> None:
        self.checkpoint = f"{self.progress}/checkpoint"
        self.text = TextLog(self.spark, f"{self.output}/text")
        self.prints = False
        self._order = Folder(self.spark, f"{self.progress}/order")
        self._busy = threading.Lock()
        self.declare_tables()

    @classmethod
    def in_new_folder(cls, spark: SparkSession, **options) -> Self:
        """Create a one-off job with its output and progress under the cluster's shared folder."""
        base_path = unique_folder_path(spark, cls.__name__)
        return cls(spark, f"{base_path}/output", f"{base_path}/progress", **options)

    @classmethod
    def reading(cls, spark: SparkSession, output: str) -> Self:
        """Open a job's output tables for reading only. The job may be running elsewhere."""
        if not Folder(spark, output).exists():
            raise FileNotFoundError(f"no job has written to {output}")
        return cls(spark, output, progress=output)

    @abstractmethod
    def declare_tables(self) -> None:
        """Define the job's output and state tables as attributes."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream. Put filters and projections here so they can be pushed down."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream to the outputs."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output that the job has published so far."""

    def news(self, batch_id: int) -> DataFrame:
        """Return the ``message`` rows to emit after a batch. Defaults to the result as JSON."""
        return self.result().selectExpr(
            "to_json(struct(*), map('timeZone', 'UTC')) AS message"
        )

    def announce(self, messages: DataFrame, batch_id: int | str) -> None:
        """Write a batch's messages to ``text`` and optionally print them, once per batch."""
        if not self.text.has(batch_id):
            self.text.append(messages, batch_id)
            if self.prints:
                self.text.show(batch_id)

    def check_order(
        self, batch: DataFrame, batch_id: int, order_col: str = "seq"
    ) -> None:
        """Warn of rows that belong before the end of earlier batches. They count all the same."""
        if self._order.exists(str(batch_id)):
            return
        prev_max = self.order_of(batch_id - 1)["reached"]
        num_late, new_max = batch.agg(
            F.count_if(F.col(order_col) < prev_max),
            F.greatest(F.max(order_col), F.lit(prev_max)),
        ).first()
        if num_late:
            log.warning(
                "%r: %d rows of batch %d belong before %d",
                self,
                num_late,
                batch_id,
                prev_max,
            )
        self._order.publish_text(
            str(batch_id), json.dumps({"reached": new_max, "behind": num_late})
        )

    def order_of(self, batch_id: int) -> dict[str, int | None]:
        """Return a batch's high-water mark (``reached``) and late row count (``behind``)."""
        if not self._order.exists(str(batch_id)):
            return {"reached": None, "behind": 0}
        return json.loads(self._order.read_text(str(batch_id)))

    def run(self, stream: DataFrame) -> Self:
        """Process all currently available unread input, then stop."""
        query = self._start(stream, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self

    def start(self, stream: DataFrame, every_seconds: float) -> StreamingQuery:
        """Keep processing new input until the returned query is stopped."""
        return self._start(stream, processingTime=f"{every_seconds} seconds")

    def follow(self, query: StreamingQuery) -> None:
        """Wait for the query to terminate, calling :meth:`while_idle` between batches."""
        while not query.awaitTermination(IDLE_SECONDS):
            with self._busy:
                self.while_idle()

    def while_idle(self) -> None:
        """Run time-triggered work between batches."""

    def finish(self) -> Self:
        """Signal the end of the input and flush any pending output."""
        return self

    def append_table(self, name: str, schema: str, **layout) -> AppendTable:
        """Return an append-only output table."""
        return AppendTable(self.spark, f"{self.output}/{name}", schema, **layout)

    def keyed_table(self, name: str, schema: str, **layout) -> KeyedTable:
        """Return an output table that supports updates."""
        return KeyedTable(self.spark, f"{self.output}/{name}", schema, **layout)

    def state_table(self, name: str, schema: str, **layout) -> KeyedTable:
        """Return a table that persists job state across batches."""
        return KeyedTable(self.spark, f"{self.progress}/{name}", schema, **layout)

    def _claim_progress(self) -> None:
        """Record the job's identity and settings on first start, and validate them on restart."""
        folder = Folder(self.spark, self.progress)
        if not folder.exists("checkpoint") and Folder(self.spark, self.output).names():
            raise ProgressMismatch(
                f"{self.output} is not empty, but {self.progress} holds no progress; "
                "new batches would be mistaken for those already written"
            )
        identity = f"{self!r} in layout {LAYOUT_VERSION}"
        if not folder.exists("job"):
            folder.publish_text("job", identity)
        elif (owner := folder.read_text("job")) != identity:
            raise ProgressMismatch(
                f"{self.progress} belongs to {owner}, not to {identity}"
            )

    def _start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        self._claim_progress()
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .queryName(f"{type(self).__name__} to {self.output}")
            .foreachBatch(self._deliver)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def _deliver(self, batch: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        with self._busy:
            self.apply(batch, batch_id)
            if self.writes_text or self.prints:
                self.announce(self.news(batch_id), batch_id)
        log.info(
            "%r finished batch %d in %.1f s",
            self,
            batch_id,
            time.monotonic() - start_time,
        )


class AggregatingJob(StreamJob):
    """A single-output job whose prepared stream is an aggregation in Spark's state store.

    State is stored off-heap in RocksDB unless the session configures its own provider.
    """

    output_mode = "update"

    @abstractmethod
    def has(self, batch_id: int) -> bool:
        """Return whether the batch has already been written to the output."""

    def _start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        with default_settings(self.spark, STATE_STORE_SETTINGS):
            return super()._start(stream, **trigger)

    def _deliver(self, batch: DataFrame, batch_id: int) -> None:
        if self.has(batch_id):
            # Spark only commits state when the batch is evaluated, so force it with a no-op write.
            batch.write.format("noop").mode("append").save()
        else:
            super()._deliver(batch, batch_id)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. Queries started in the block keep them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
