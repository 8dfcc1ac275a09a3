"""Tests for retention and account purges, including recovery from partial failures."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyweir.plans.comments.purge import CommentArchive
from tallyweir.plans.store import retention
from tallyweir.sinks.folder import Folder
from tallyweir.sources.tables import FORUM_COMMENTS
from tests import odd_tables
from tests.support import assert_matches_definition, rows_of

DAY_MS = 86_400_000


def read_column_from_disk(folder, column):
    files = folder.rglob("part-*.parquet")
    return [
        value
        for path in files
        for value in pq.ParquetFile(path).read()[column].to_pylist()
    ]


def crash_after_commit_to(monkeypatch, table):
    original_rename = Folder.rename

    def rename_then_fail(folder, *names):
        original_rename(folder, *names)
        if folder.path.endswith(table):
            raise OSError("crash made up for the test")

    monkeypatch.setattr(Folder, "rename", rename_then_fail)


@pytest.fixture
def landing(spark, tmp_path):
    """Return a retention job and a function that ingests one of three batches by ID."""
    job = retention.RetentionJob(
        spark, tmp_path, tmp_path / "progress", date(2024, 2, 29)
    )
    events = odd_tables.build()["store_events"]

    def ingest_batch(batch_id):
        job.apply(
            job.prepare(spark.createDataFrame(events.slice(1100 * batch_id, 1100))),
            batch_id,
        )

    return job, ingest_batch


@pytest.mark.parametrize("table", ["_moves", "archive", "raw"])
def test_retention_recovers_after_failure(
    landing, odd_dir, tmp_path, monkeypatch, table
):
    job, ingest_batch = landing
    ingest_batch(0)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        crash_after_commit_to(patch, table)
        ingest_batch(1)
    ingest_batch(2)
    ingest_batch(1)
    assert_matches_definition(job.result(), "store_events_retention", odd_dir)
    (partition,) = job.raw.locations()
    assert partition.startswith("2024-02-29_compacted")
    assert len(read_column_from_disk(tmp_path / "raw", "seq")) == job.raw.read().count()


def test_compaction_skips_large_partitions_and_cutoff_can_advance(landing, monkeypatch):
    monkeypatch.setattr(retention, "SMALL_PART_BYTES", 1)
    job, ingest_batch = landing
    ingest_batch(1)
    ingest_batch(2)
    assert job.raw.locations().keys() == {"2024-02-29_batch1", "2024-02-29_batch2"}
    (total,) = job.result().selectExpr("sum(archived + retained)").first()
    job.cutoff = date(2024, 3, 1)
    job.retain()
    assert job.result().selectExpr("sum(archived)", "sum(retained)").first() == (
        total,
        0,
    )


def test_purge_retry_recovers_from_failure_between_table_commits(
    spark, tmp_path, monkeypatch
):
    rows = [
        ("1", 0, "ann", "Hardware", "CPU"),
        ("1", 0, "a_bot", "Hardware", "CPU"),
        ("2", 0, "a_bot", "Games", "CPU"),
        ("2", 0, "a_bot", "Games", "GPU"),
        ("3", DAY_MS, None, "Games", None),
        ("4", DAY_MS, "abot", "Games", ""),
        ("5", 2 * DAY_MS, "b_bot", "Games", "CPU"),
    ]
    archive = CommentArchive(spark, tmp_path)
    is_bot = F.col("user_name").endswith("_bot")
    for batch_id, batch in enumerate([rows[:3], rows[3:]]):
        archive.add(
            spark.createDataFrame(odd_tables.as_arrow(FORUM_COMMENTS, batch)), batch_id
        )
    original_paths = [
        table.locations()["1970-01-02"] for table in (archive.mentions, archive.counts)
    ]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        crash_after_commit_to(patch, "counts")
        archive.purge(is_bot)
    for _ in range(2):
        archive.purge(is_bot)
        assert rows_of(archive.counts.read()) == {
            (date(1970, 1, 1), "CPU", 1, 1, 2): 1,
            (date(1970, 1, 2), "", 2, 0, 0): 1,
        }
    assert sorted(read_column_from_disk(tmp_path / "mentions", "user_name")) == [
        "",
        "abot",
        "ann",
    ]
    assert [
        t.locations()["1970-01-02"] for t in (archive.mentions, archive.counts)
    ] == original_paths
