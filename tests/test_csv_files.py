"""Tests for reading CSV files from disk. All lines, valid or malformed, are synthetic."""

import csv
import gzip
import io
import os
import random

import pyarrow as pa
import pytest

from tallyweir.catalog import JOBS
from tallyweir.plans.strict_load.load import PHONE, StrictLoad
from tallyweir.sinks.folder import Folder
from tallyweir.sources.csv_files import read_lines, watch_lines, parse_csv_fields
from tests import odd_tables
from tests.support import assert_matches_definition, rows_of


def write_csv_file(directory, name, lines):
    """Write a CSV file with a later modification time than the files added before it."""
    directory.mkdir(exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    (directory / name).write_bytes(
        gzip.compress(content) if name.endswith(".gz") else content
    )
    os.utime(directory / name, (1_700_000_000 + len(list(directory.iterdir())),) * 2)


def collect_parsed_fields(spark, lines):
    lines_df = spark.createDataFrame(pa.table({"line_text": lines}))
    parsed_df = parse_csv_fields(lines_df, "a STRING, b STRING, c STRING")
    return [list(row) for row in parsed_df.select("a", "b", "c").collect()]


def test_arbitrary_values_round_trip(spark):
    rng, alphabet = random.Random(1), "a \",\\\t\r\n\0#'é\ufeff\uffff\u2028\U0001f600"
    records = [
        ["".join(rng.choices(alphabet, k=rng.randint(0, 4))) for _ in range(3)]
        for _ in range(3000)
    ]
    records.append(['"' * 50_000, "x," * 50_000, "y" * 100_000])
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    assert collect_parsed_fields(spark, lines) == records


def test_malformed_lines_parse_to_null_fields(spark):
    lines = [
        "",
        "a,b",
        "a,b,c,",
        "a;b;c",
        '"a,b,c',
        'a",b,c',
        '"a"x,b,c',
        ' "a",b,c',
        '"a,b",c',
    ]
    lines += ['"a\\"",b,c"', "a,b,c\r", "a,b,c\n", '"a",b,c\n']
    assert collect_parsed_fields(spark, lines) == [[None] * 3] * len(lines)


def test_line_ids_follow_file_mtime_order_across_splits(spark, tmp_path):
    files = {"z+ ö%.csv": 3000, "m.csv.gz": 20, "empty.csv": 0, "a.csv": 5}
    for name, count in files.items():
        write_csv_file(tmp_path, name, range(count))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    expected = [
        (name, str(number)) for name, count in files.items() for number in range(count)
    ]
    lines_df = read_lines(session, str(tmp_path))
    assert sorted(rows_of(lines_df).elements()) == [
        (n, *line) for n, line in enumerate(expected)
    ]


@pytest.mark.parametrize(
    ("job_name", "query"),
    [("phone", "phone_usage_job"), ("comments-ingest", "comments_csv_ingest")],
)
def test_job_results_match_for_csv_files_and_line_table(
    spark, tmp_path, job_name, query
):
    job_class, table = JOBS[job_name]
    lines = odd_tables.build()[table.name]["line_text"].to_pylist()
    rows = [(n, "b.csv" if n < 300 else "a.csv", line) for n, line in enumerate(lines)]
    odd_tables.write(tmp_path, {table.name: odd_tables.as_arrow(table, rows)})

    def run_job():
        job = job_class(spark, tmp_path / "output", tmp_path / "progress")
        return job.run(watch_lines(spark, str(tmp_path / "files")))

    write_csv_file(tmp_path / "files", "b.csv", lines[:300])
    run_job()
    write_csv_file(tmp_path / "files", "a.csv", lines[300:])
    run_job()
    job = run_job()
    assert_matches_definition(job.result(), query, tmp_path)
    quarantined = rows_of(job.quarantine.read(), "line_id", "file_name", "line_text")
    assert (
        quarantined
        and quarantined.keys() <= set(rows)
        and max(quarantined.values()) == 1
    )


def test_failed_file_publishes_no_rows(spark, tmp_path):
    valid_lines = ["Chat,01.03.2024,10:00:00,0:1:0", "Screen lit,x,y,z"]
    write_csv_file(tmp_path / "files", "good.csv", valid_lines)
    write_csv_file(
        tmp_path / "files",
        "bad.csv",
        [*valid_lines, "Chat,01.03.2024,10:00:00,n/a", ""],
    )
    loader = StrictLoad(spark, PHONE, tmp_path / "output")
    for _ in range(2):
        failed_df = loader.load(read_lines(spark, str(tmp_path / "files")), "monday")
        assert rows_of(failed_df) == {("phone", "bad.csv", 4, 2, 4, 0): 1}
        published = rows_of(loader.rows(), "file_name", "app_name")
        assert published == {("good.csv", "Chat"): 1, ("good.csv", "Screen lit"): 1}


@pytest.fixture
def strict(spark, tmp_path):
    """Provide a helper that writes and loads one-line files, returning failed files and loaded apps."""

    def write_and_load(load_id, **app_by_file):
        for name, app in app_by_file.items():
            write_csv_file(
                tmp_path / "files", name, [f"{app},01.03.2024,10:00:00,0:1:0"]
            )
        loader = StrictLoad(spark, PHONE, tmp_path / "output")
        failed = loader.load(
            read_lines(spark, str(tmp_path / "files")), load_id
        ).collect()
        loaded = loader.rows().collect()
        assert sum(file.loaded_rows for file in loader.report().collect()) == len(
            loaded
        )
        return sorted(file.file_name for file in failed), sorted(
            row.app_name for row in loaded
        )

    return write_and_load


def test_retry_after_crash_publishes_nothing_from_newly_invalid_files(
    strict, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("crash made up for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(Folder, "rename", simulate_crash)
        strict("monday", a="Chat", b="Mail")
    assert strict("monday", b="Ma,il", c='Ma"ps') == (["b", "c"], ["Chat"])


def test_repaired_file_loads_without_duplicating_other_files(strict):
    assert strict("monday", a="Chat", b="Ma,il", c="Ma,ps") == (["b", "c"], ["Chat"])
    assert strict("monday", b="Mail") == (["c"], ["Chat", "Mail"])
    assert strict("again", c="Maps") == ([], ["Chat", "Mail", "Maps"])
    assert strict("monday", a="News") == (["a"], ["Chat", "Mail", "Maps"])
    assert strict("tuesday") == ([], ["Chat", "Mail", "Maps", "News"])


def test_rejects_file_with_invalid_utf8(strict, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "latin").write_bytes(b"Caf\xe9,01.03.2024,10:00:00,0:1:0\n")
    assert strict("monday", proper="Café \ufffd") == (["latin"], ["Café \ufffd"])
