"""Tests for the command-line interface. All CSV lines are synthetic."""

import pytest

from tallyweir.catalog import JOBS, QUERIES
from tallyweir.cli import main
from tallyweir.plans.comments.purge import CommentArchive
from tallyweir.plans.store.error_jobs import DailyErrorLoad
from tallyweir.plans.store.firing_jobs import CounterSnapshot
from tallyweir.sources.tables import FORUM_COMMENTS, STORE_EVENTS
from tests.support import assert_matches_definition, rows_of, sql_to_pandas


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, **flags):
        flag_args = [
            arg for flag, value in flags.items() for arg in (f"--{flag}", str(value))
        ]
        main([*args, *flag_args], spark)
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def folders(tmp_path):
    (tmp_path / "input").mkdir()
    return {name: tmp_path / name for name in ("input", "output", "progress")}


def test_list_describes_all_queries_and_jobs(run):
    listing = run("list")
    assert len(listing.splitlines()) == 2 * (len(QUERIES) + len(JOBS))
    assert "job phone-quota-alerts [quota_seconds=3600]" in listing


def test_query_applies_setting(spark, run, odd_dir, tmp_path):
    output_path = str(tmp_path / "out")
    run(
        "query",
        "store_errors_for_store",
        data=odd_dir,
        output=output_path,
        set="store=Магазин",
    )
    expected_errors = sql_to_pandas(
        odd_dir, "FROM ${arrival_errors} WHERE store_name = 'Магазин'"
    ).errors.sum()
    output_df = spark.read.parquet(output_path)
    assert output_df.selectExpr("sum(store_errors)").first()[0] == expected_errors > 0


@pytest.mark.parametrize(
    ("setting", "problem"), [("size=3", "unknown"), ("cutoff=soon", "bad")]
)
def test_invalid_setting_exits_with_error_message(run, odd_dir, setting, problem):
    with pytest.raises(SystemExit, match=problem):
        run("query", "phone_hourly_forecast", data=odd_dir, set=setting)


def test_missing_directory_error_includes_path(run, tmp_path):
    with pytest.raises(SystemExit, match="does not exist.*nowhere"):
        run("query", "phone_usage_total", data=tmp_path / "nowhere")
    with pytest.raises(SystemExit, match="no job has written.*nowhere"):
        run("result", "phone", output=tmp_path / "nowhere")


def test_app_store_job_prints_report_messages(run, odd_dir, folders):
    stdout = run(
        "job", "app-store", "--print", **folders | {"input": STORE_EVENTS.path(odd_dir)}
    )
    messages = sql_to_pandas(odd_dir, "FROM ${store_report_lines}").message
    assert sorted(stdout.splitlines()) == sorted("\n".join(messages).splitlines())


def test_phone_job_prints_changes_per_batch(run, folders):
    (folders["input"] / "1.csv").write_text("Chat,01.03.2024,10:00:00,0:30:0\nbroken\n")
    assert sorted(run("job", "phone", "--print", **folders).splitlines()) == [
        "Chat 01.03.2024 10:00:00 0:30:0",
        "Chat: 1",
        "Chat: 1800 s in all",
    ]
    (folders["input"] / "2.csv").write_text("Mail,01.03.2024,10:05:00,0:0:7\n")
    assert run("job", "phone", "--print", **folders).splitlines() == [
        "Mail: 1",
        "Mail: 7 s in all",
    ]


def test_comment_job_prints_counts_and_day_parts(run, folders):
    (folders["input"] / "1.csv").write_text("1,0,ann,Hardware,CPU\n2,1,bob,Games,CPU\n")
    stdout = run("job", "comments", "--print", **folders)
    assert sorted(stdout.splitlines()) == ["1970-01-01 CPU: 2", "night: +1"]
    assert "|acronym          |1970-01-01  |CPU       |2    |" in run(
        "result", "comments", output=folders["output"]
    )


def test_comment_job_persists_time_zone_across_restarts(run, folders):
    for count in (1, 2):
        (folders["input"] / f"{count}.csv").write_text("1,72000000,ann,Hardware,CPU\n")
        stdout = run("job", "comments", "--print", **folders, set="zone=Asia/Tokyo")
        assert sorted(stdout.splitlines()) == [
            f"1970-01-02 CPU: {count}",
            "morning: +1",
        ]
    with pytest.raises(SystemExit, match="Asia/Tokyo"):
        run("job", "comments", **folders)


def test_rejects_unknown_time_zone_before_checkpointing(run, folders):
    with pytest.raises(SystemExit, match="Mars/Olympus"):
        run("job", "comments-live", **folders, set="zone=Mars/Olympus")
    assert not folders["progress"].exists()


def test_live_comment_job_prints_update_per_comment(run, folders):
    (folders["input"] / "1.csv").write_text(
        "1,0,ann,Hardware,CPU\nbroken\n2,1,bob,Games,CPU\n"
    )
    assert run("job", "comments-live", "--print", **folders).splitlines() == [
        "1970-01-01 CPU: 1",
        "Hardware: night (as coded: night)",
        "1970-01-01 CPU: 2",
    ]
    (folders["input"] / "2.csv").write_text("3,2,bob,Games,CPU\n")
    assert run("job", "comments-live", "--print", **folders) == "1970-01-01 CPU: 3\n"


def test_flushes_last_hourly_window_at_end_of_input(run, folders):
    (folders["input"] / "1.csv").write_text("Chat,01.03.2024,10:00:00,0:0:5\n")
    assert (
        run("job", "phone-live", "--print", "--more-to-come", **folders)
        == "Chat: 5 s in all\n"
    )
    (folders["input"] / "2.csv").write_text("Chat,01.03.2024,10:05:00,0:0:7\n")
    assert (
        run("job", "phone-live", "--print", **folders) == "Chat: 12 s in all\nChat: 2\n"
    )


def test_purge_lists_stale_directories_it_cannot_delete(spark, run, odd_dir, tmp_path):
    run(
        "load-comments",
        "--load-id",
        "1",
        input=FORUM_COMMENTS.path(odd_dir),
        output=tmp_path,
    )
    stale_paths = run("purge-accounts", "b.t|an", output=tmp_path).splitlines()
    users = rows_of(CommentArchive(spark, tmp_path).mentions.read(), "user_name")
    assert users.keys() == {("ann",), ("Ann",), ("",)}
    bot_mentions = sql_to_pandas(odd_dir, "FROM ${mentions} WHERE user_name = 'bot'")
    assert spark.read.parquet(*stale_paths).where("user_name = 'bot'").count() == len(
        bot_mentions
    )


def test_batch_loads_match_definitions(spark, run, odd_dir, tmp_path):
    run("snapshot", input=STORE_EVENTS.path(odd_dir), output=tmp_path / "snapshot")
    counters_df = CounterSnapshot(spark, tmp_path / "snapshot").counters()
    assert_matches_definition(counters_df, "store_counter_snapshot", odd_dir)
    run("load-errors", input=STORE_EVENTS.path(odd_dir), output=tmp_path / "errors")
    daily_errors_df = DailyErrorLoad(spark, tmp_path / "errors").days.read()
    assert_matches_definition(daily_errors_df, "store_errors_day_backfill", odd_dir)


def test_strict_load_fails_on_invalid_file(run, folders):
    (folders["input"] / "1.csv").write_text("id,time,user,topic,acronym\n")
    del folders["progress"]
    with pytest.raises(SystemExit, match="bad lines: 1"):
        run("load-files", "comments", "--load-id", "1", **folders)
