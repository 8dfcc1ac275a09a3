"""Tests for sink idempotency and atomicity, and for the shared workspace folder."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tallyweir import workspace
from tallyweir.sinks import AppendTable, KeyedTable
from tallyweir.sinks.folder import Folder
from tallyweir.sinks.keyed_table import RETAINED_VERSIONS
from tallyweir.sinks.text import write_messages
from tests.support import rows_of

SCHEMA = "day STRING, key STRING, amount BIGINT"


@pytest.fixture
def rows(spark):
    return lambda values: spark.sql(f"VALUES {values}").toDF("day", "key", "amount")


@pytest.fixture
def failing(spark):
    amount_expr = (
        "IF(id = 3, raise_error('failure made up for the test'), id) AS amount"
    )
    return spark.range(4, numPartitions=4).selectExpr(
        "'mon' AS day", "'a' AS key", amount_expr
    )


def test_append_is_atomic_and_idempotent(spark, tmp_path, rows, failing):
    table = AppendTable(spark, tmp_path, SCHEMA, partition_by="day")
    assert table.read().collect() == []
    with pytest.raises(Exception, match="made up"):
        table.append(failing, 0)
    assert table.read().collect() == [] and not table.has(0)
    for batch_id in (0, 0, 1):
        table.append(rows("('mon', 'a', 1)"), batch_id)
    table.append(rows("('mon', 'a', 1)").limit(0), 2)
    assert rows_of(table.read()) == {("mon", "a", 1): 2}
    assert rows_of(table.read(1)) == {("mon", "a", 1): 1}
    assert table.batches() == ["0", "1", "2"] and pq.read_table(tmp_path).num_rows == 2


def test_merge_is_atomic_and_idempotent(spark, tmp_path, rows, failing):
    def merge_batch(updates_df, batch_id):
        table = KeyedTable(spark, tmp_path, SCHEMA, partition_by="day")
        table.merge(updates_df, batch_id, ["day", "key"], amount="sum(amount)")
        return table

    merge_batch(rows("('mon', 'a', 1), ('a/b: 1%', NULL, 2)"), "first *")
    with pytest.raises(Exception, match="made up"):
        merge_batch(failing, 1)
    for batch_id in (1, 1, "first *"):
        table = merge_batch(rows("('a/b: 1%', NULL, 10), ('wed', 'a', 3)"), batch_id)
    changed_rows = {("a/b: 1%", None, 12): 1, ("wed", "a", 3): 1}
    assert rows_of(table.read()) == {("mon", "a", 1): 1, **changed_rows}
    assert rows_of(table.read(before=1)) == {
        ("mon", "a", 1): 1,
        ("a/b: 1%", None, 2): 1,
    }
    assert rows_of(table.read(["wed", "sun"])) == {("wed", "a", 3): 1}
    assert rows_of(table.rows_changed_by(1)) == changed_rows


def test_upsert_keeps_latest_row_per_key(spark, tmp_path, rows):
    table = KeyedTable(spark, tmp_path, SCHEMA)
    table.upsert(rows("('new', 'a', 5), ('old', 'b', 1)"), 0, ["key"], newest="amount")
    table.upsert(rows("('old', 'a', 4), ('new', 'b', 2)"), 1, ["key"], newest="amount")
    assert rows_of(table.read()) == {("new", "a", 5): 1, ("new", "b", 2): 1}


def test_read_before_batch_is_isolated_from_its_concurrent_commit(
    spark, tmp_path, rows, monkeypatch
):
    table = KeyedTable(spark, tmp_path, SCHEMA)
    get_latest_version = KeyedTable.version
    table.replace(rows("('mon', 'a', 1)"), 0)

    def commit_then_get_version(table):
        monkeypatch.undo()
        table.replace(rows("('mon', 'a', 2)"), 1)
        return get_latest_version(table)

    monkeypatch.setattr(KeyedTable, "version", commit_then_get_version)
    assert rows_of(table.read(before=1)) == {("mon", "a", 1): 1}
    assert table.has(1)


def test_failed_batch_can_be_retried_after_its_version_is_reused(
    spark, tmp_path, rows, monkeypatch
):
    table = KeyedTable(spark, tmp_path, SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "rename", lambda *args: 1 / 0)
        table.replace(rows("('mon', 'a', 1)"), "failed")
    table.replace(rows("('mon', 'a', 2)"), "other")
    assert table.has("other") and not table.has("failed")
    table.replace(rows("('mon', 'a', 3)"), "failed")
    assert rows_of(table.read()) == {("mon", "a", 3): 1}
    assert rows_of(table.read(before="failed")) == {("mon", "a", 2): 1}


def test_replace_clears_listed_partition_with_no_new_rows(spark, tmp_path, rows):
    table = KeyedTable(spark, tmp_path, SCHEMA, partition_by="day")
    table.replace(rows("('mon', 'a', 1), ('tue', 'a', 2), ('wed', 'a', 3)"), 0)
    table.replace(rows("('wed', 'b', 4)"), 1, partitions=["tue"])
    assert rows_of(table.read()) == {("mon", "a", 1): 1, ("wed", "b", 4): 1}


def test_writer_deletes_only_its_own_expired_versions(spark, tmp_path, rows):
    KeyedTable(spark, tmp_path, SCHEMA, "day").replace(
        rows("('tue', 'a', 0)"), "earlier run"
    )
    table = KeyedTable(spark, tmp_path, SCHEMA, "day")
    table.replace(rows("('mon', 'a', 1)"), "still current")
    for batch_id in range(RETAINED_VERSIONS + 1):
        table.replace(rows(f"('tue', 'a', {batch_id})"), batch_id)
    versions = sorted(int(path.name[1:].split("-")[0]) for path in tmp_path.glob("v*"))
    assert versions == [1, 2, *range(4, 4 + RETAINED_VERSIONS)]
    assert rows_of(table.read()) == {
        ("mon", "a", 1): 1,
        ("tue", "a", RETAINED_VERSIONS): 1,
    }


def test_messages_are_written_as_text(spark, tmp_path):
    written_df = write_messages(
        spark.sql("SELECT 1 AS tick, 'a 2' AS message"), str(tmp_path / "out")
    )
    assert rows_of(written_df) == {(1, "a 2"): 1}
    assert "".join(path.read_text() for path in tmp_path.glob("out/*.txt")) == "a 2\n"


def fake_cluster_session(**conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_working_folders_are_unique_under_configured_shared_folder():
    session = fake_cluster_session(**{workspace.CHECKPOINT_SETTING: "hdfs:///shared/"})
    first_path, second_path = (
        workspace.unique_folder_path(session, "job") for _ in range(2)
    )
    assert (
        first_path.startswith("hdfs:///shared/tallyweir/job-")
        and first_path != second_path
    )


def test_cluster_session_does_not_fall_back_to_local_folder():
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.unique_folder_path(fake_cluster_session(), "job")


def test_unconfigured_local_session_reuses_one_checkpoint_dir():
    session = fake_cluster_session()
    checkpoint_dirs = [None]
    context = session.sparkContext
    context.master, context.setCheckpointDir = "local[2]", checkpoint_dirs.append
    context.getCheckpointDir = lambda: checkpoint_dirs[-1]
    assert (
        workspace.get_shared_folder(session)
        == workspace.get_shared_folder(session)
        == checkpoint_dirs[1]
    )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
