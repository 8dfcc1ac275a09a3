"""Jobs that ingest, route and deduplicate raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions import named_columns
from tallyweir.functions.clock import utc_date
from tallyweir.operators.sieve import build_bloom_filter, split_by_bloom_filter
from tallyweir.plans.store.events import (
    DEDUP_KEYS,
    filter_action_events,
    filter_complete_events,
    filter_incomplete_events,
    route_events,
)
from tallyweir.sources.tables import STORE_EVENTS
from tallyweir.streaming.job import StreamJob
from tallyweir.workspace import cached, precomputed, run_concurrently

DATED_SCHEMA = f"{STORE_EVENTS.schema}, event_date DATE"
QUARANTINE_SCHEMA = f"{STORE_EVENTS.schema}, reason STRING"
DELIVERIES_SCHEMA = (
    "first_seq BIGINT, first_arrival TIMESTAMP, deliveries BIGINT, event_date DATE"
)
UNIQUE_SCHEMA = (
    "event_id STRING, store_name STRING, app_id STRING, event_type STRING, "
    f"event_time TIMESTAMP, {DELIVERIES_SCHEMA}"
)
DELIVERY_AGGREGATES = {
    "first_seq": "min(first_seq)",
    "first_arrival": "min_by(first_arrival, first_seq)",
    "deliveries": "sum(deliveries)",
}
MAX_BROADCAST_HASHES = 1_000_000
EVENT_HASH = f"xxhash64({', '.join(DEDUP_KEYS)})"
SEQ_HASH = "xxhash64(first_seq)"


class EventIngestJob(StreamJob):
    """Appends complete events to ``events``, partitioned by date, and the rest to ``quarantine``."""

    def declare_tables(self) -> None:
        self.events = self.append_table(
            "events", DATED_SCHEMA, partition_by="event_date", rebalance=False
        )
        self.quarantine = self.append_table("quarantine", QUARANTINE_SCHEMA)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        valid_events = filter_complete_events(batch).withColumn(
            "event_date", utc_date("event_time")
        )
        run_concurrently(
            self.spark,
            lambda: self.events.append(valid_events, batch_id),
            lambda: self.quarantine.append(filter_incomplete_events(batch), batch_id),
        )

    def result(self) -> DataFrame:
        """Return the row count and ``seq`` range written per status and event date."""
        loaded = self.events.read().selectExpr(
            "'loaded' AS status", "event_date", "seq"
        )
        rejected = self.quarantine.read().select(
            "reason", utc_date("event_time"), "seq"
        )
        return (
            loaded.union(rejected)
            .groupBy("status", "event_date")
            .agg(
                *named_columns(
                    events="count(*)", first_seq="min(seq)", last_seq="max(seq)"
                )
            )
        )


class EventRoutingJob(StreamJob):
    """Drops page views, and writes errors to ``errors`` and all other events to ``main``."""

    def declare_tables(self) -> None:
        self.main = self.append_table("main", STORE_EVENTS.schema, rebalance=False)
        self.errors = self.append_table("errors", STORE_EVENTS.schema, rebalance=False)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_action_events(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        main, errors = route_events(batch)
        run_concurrently(
            self.spark,
            lambda: self.main.append(main, batch_id),
            lambda: self.errors.append(errors, batch_id),
        )

    def result(self) -> DataFrame:
        """Return the union of both outputs, with each event labeled by its ``route``."""
        main = self.main.read().selectExpr("seq", "'main' AS route", *DEDUP_KEYS)
        return main.union(
            self.errors.read().selectExpr("seq", "'error' AS route", *DEDUP_KEYS)
        )


class EventMergeJob(StreamJob):
    """Deduplicates an at-least-once feed into a table with one row per event.

    Redeliveries touch nearly every partition regardless of granularity, so stored events are never
    rewritten. New events are appended to ``events``. The few duplicates are upserted into
    ``redelivered``, keyed by the stored event's ``seq``, and the two tables are merged on read.

    A redelivery has the same event time as the original, so only the batch's event dates need to
    be scanned, however late it arrives. Batches may arrive in any order.

    For unique events, only a hash is shuffled. Rows whose hash may be duplicated in the batch or
    the table are shuffled in full and compared by value.
    """

    def declare_tables(self) -> None:
        self.events = self.append_table(
            "events", UNIQUE_SCHEMA, partition_by="event_date", rebalance=False
        )
        self.redelivered = self.keyed_table(
            "redelivered",
            f"stored_seq BIGINT, {DELIVERIES_SCHEMA}",
            partition_by="event_date",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        delivery_columns = named_columns(
            first_seq="seq", first_arrival="arrival_time", deliveries="1L"
        )
        return filter_complete_events(stream).select(*DEDUP_KEYS, *delivery_columns)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch.withColumn("event_date", utc_date("event_time"))) as incoming:
            stored = self._candidates(incoming, batch_id)
            all_keys = incoming.select(*DEDUP_KEYS).union(stored.select(*DEDUP_KEYS))
            duplicate_hashes = (
                all_keys.groupBy(F.expr(EVENT_HASH).alias("hash"))
                .count()
                .filter("count > 1")
            )
            with precomputed(
                build_bloom_filter(duplicate_hashes, "hash")
            ) as bloom_filter:
                unique_events, candidates = split_by_bloom_filter(
                    incoming, EVENT_HASH, bloom_filter
                )
                stored_candidates = split_by_bloom_filter(
                    stored, EVENT_HASH, bloom_filter
                ).side
                with precomputed(
                    _merge_deliveries(candidates, stored_candidates)
                ) as merged:
                    new_events = merged.filter("NOT is_stored").select(
                        *unique_events.columns
                    )
                    redeliveries = merged.filter("is_stored")
                    merge_keys = ["stored_seq", "event_date"]
                    run_concurrently(
                        self.spark,
                        lambda: self.events.append(
                            unique_events.union(new_events), batch_id
                        ),
                        lambda: self.redelivered.merge(
                            redeliveries, batch_id, merge_keys, **DELIVERY_AGGREGATES
                        ),
                    )

    def result(self) -> DataFrame:
        redeliveries = self.redelivered.read().selectExpr(
            "stored_seq AS first_seq", "struct(*) AS again"
        )
        unchanged, candidates = split_by_bloom_filter(
            self.events.read(), SEQ_HASH, build_bloom_filter(redeliveries, SEQ_HASH)
        )
        is_earlier = "again.first_seq < first_seq"
        updated = candidates.join(redeliveries, "first_seq", "left").selectExpr(
            "least(first_seq, again.first_seq) AS first_seq",
            *DEDUP_KEYS,
            f"IF({is_earlier}, again.first_arrival, first_arrival) AS first_arrival",
            "deliveries + zeroifnull(again.deliveries) AS deliveries",
        )
        return updated.union(unchanged.select(*updated.columns))

    def _candidates(self, incoming: DataFrame, batch_id: int) -> DataFrame:
        """Read stored events for the batch's dates, also filtering by hash if the batch is small."""
        counts_by_date = dict(
            incoming.groupBy(F.unix_date("event_date")).count().collect()
        )
        stored = self.events.read_without(batch_id).filter(
            F.unix_date("event_date").isin(*counts_by_date)
        )
        if sum(counts_by_date.values()) <= MAX_BROADCAST_HASHES:
            hashes = F.broadcast(incoming.select(F.xxhash64(*DEDUP_KEYS).alias("hash")))
            stored = stored.join(
                hashes, F.xxhash64(*DEDUP_KEYS) == F.col("hash"), "left_semi"
            )
        return stored.selectExpr(*DEDUP_KEYS, "event_date", "first_seq AS stored_seq")


def _merge_deliveries(deliveries: DataFrame, stored: DataFrame) -> DataFrame:
    """Deduplicate deliveries, marking existing events with ``is_stored`` and ``stored_seq``."""
    stored_aggregates = {
        "stored_seq": "min(stored_seq)",
        "is_stored": "bool_or(deliveries IS NULL)",
    }
    return (
        deliveries.unionByName(stored, allowMissingColumns=True)
        .groupBy(*DEDUP_KEYS, "event_date")
        .agg(*named_columns(**DELIVERY_AGGREGATES, **stored_aggregates))
        .filter("deliveries IS NOT NULL")
    )
