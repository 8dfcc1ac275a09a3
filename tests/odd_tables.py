"""Small test tables of edge-case rows. All names and malformed lines are synthetic."""

from __future__ import annotations

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyweir.sources.tables import (
    COMMENT_LINES,
    FORUM_COMMENTS,
    PHONE_LINES,
    PHONE_USAGE,
    STORE_EVENTS,
    Table,
)

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}

# The last two names sort differently by code point than by UTF-16 code unit.
EDGE_CASE_NAMES = [
    "",
    " a",
    "a",
    "A",
    'say "hi", ok',
    "back\\slash",
    "é",
    "e\u0301",
    "\uffff",
    "\U0001f600",
]
MALFORMED_LINES = [
    "",
    ",",
    "a;b;c;d",
    "a,b,c,d,e,f",
    '"open,1,2,3',
    'st"ray,1,2,3',
    '"x"y,1,2,3,4',
    ' "x",1,2,3,4',
    "comment_id,time,user,topic,acronym",
    "app_name,date,time,duration",
    "1,+5,u,Hardware,A",
    "1,٥,u,Hardware,A",
    "1,99999999999999999999999,u,Hardware,A",
    "1,0000000000000000000000005,u,Hardware,A",
    "Screen lit,never,never,never",
    ",,,",
]


def as_arrow(table: Table, rows: list[tuple]) -> pa.Table:
    """Convert rows to an Arrow table using the raw table's declared schema."""
    columns = (column.split() for column in table.schema.split(","))
    schema = pa.schema([(name, ARROW_TYPES[sql_type]) for name, sql_type in columns])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


@cache
def build() -> dict[str, pa.Table]:
    """Build all five tables, with rows in arrival order."""
    rng = random.Random(7)
    rows_by_table = {
        STORE_EVENTS: _generate_store_events(rng),
        FORUM_COMMENTS: _generate_comments(rng),
        PHONE_USAGE: [
            (2**33 + 3 * n, *row) for n, row in enumerate(_generate_usage(rng))
        ],
        COMMENT_LINES: _generate_lines(
            rng, _generate_comments(rng), ("1", 5, "u", "Hardware", "A")
        ),
        PHONE_LINES: _generate_lines(
            rng, _generate_usage(rng), ("A", "12.03.2024", "10:00:00", "0:30:0")
        ),
    }
    return {table.name: as_arrow(table, rows) for table, rows in rows_by_table.items()}


def write(data_dir: Path, tables: dict[str, pa.Table]) -> str:
    """Write each table as a directory of two Parquet files, with rows in random order."""
    for name, table in tables.items():
        order = random.Random(1).sample(range(len(table)), len(table))
        (data_dir / f"{name}.parquet").mkdir()
        for part in (0, 1):
            rows = table.take(pa.array(order[part::2], pa.int64()))
            pq.write_table(rows, data_dir / f"{name}.parquet" / f"{part}.parquet")
    return str(data_dir)


def _generate_store_events(rng: random.Random) -> list[tuple]:
    stores = ["ZorvaStore"] * 14 + ["Магазин"] * 5 + [""] * 5 + ["zorvastore", None]
    event_types = (
        ["install"] * 20 + ["uninstall"] * 10 + ["error"] * 7 + ["page_view"] * 3
    )
    event_types += ["update", "Install", "error ", "", None]
    delays = [0, 0, 0, 0.5, 1, 1.000001, 3, 11, 60, 3600, 90_000, -2]
    rows = []
    clock = datetime(2024, 2, 28, 23, 40, tzinfo=UTC)
    for i in range(3000):
        clock += timedelta(
            seconds=7200 if i == 2500 else rng.choice([0, 0, 0.25, 1, 3])
        )
        arrival_time = clock - timedelta(seconds=900 if i % 97 == 96 else 0)
        event_time = rng.choices(
            [
                clock - timedelta(seconds=rng.choice(delays)),
                datetime(1970, 1, 1, tzinfo=UTC),
                None,
            ],
            [90, 8, 2],
        )[0]
        event_type = "error" if i % 400 > 384 else rng.choice(event_types)
        event = (
            rng.choice(["0", "", None]),
            rng.choice(stores),
            rng.choice([*EDGE_CASE_NAMES, None]),
            event_type,
        )
        payload = rng.choice(rows)[1:6] if i % 20 == 19 else (*event, event_time)
        rows.append((2**33 + 7 * i, *payload, arrival_time))
    before_epoch = datetime(1969, 12, 31, 23, 59, 55, 500, tzinfo=UTC)
    return [
        (-5, "0", "ZorvaStore", "a", "error", before_epoch, rows[0][6]),
        *rows,
        (2**62, "0", "newcomer", "9" * 1200, "page_view", clock, clock),
    ]


def _generate_comments(rng: random.Random) -> list[tuple]:
    # Cover the start of European daylight saving time, preceded by a week with no data.
    days = [datetime(2024, 3, day, tzinfo=UTC) for day in (10, 11, 30, 31)]
    rows = []
    for i in range(700):
        posted_at = days[i // 175] + timedelta(
            hours=rng.choice([0, 1, 2, 4, 12, 13, 16, 17, 23])
        )
        time_ms = int(posted_at.timestamp() * 1000) + rng.choice(
            [-1, 0, 59_999, 60_000]
        )
        edge_case_time = rng.choice([None, -1, 0, time_ms * 1000, 253_402_300_800_000])
        row = (
            rng.choice([str(i // 3)] * 8 + ["", None]),
            edge_case_time if i % 15 == 0 else time_ms,
            rng.choice(["bot", "bot", "ann", "Ann", "", None]),
            rng.choice(
                ["Hardware"] * 8
                + ["hardware", "Hardware ", "H\u0430rdware", "", "", None]
            ),
            rng.choice([*EDGE_CASE_NAMES, "CPU", "CPU", "RAM", None]),
        )
        rows.append(rng.choice(rows) if i % 10 == 9 else row)
    return rows


def _generate_usage(rng: random.Random) -> list[tuple]:
    date_formats = ["%d/%m/%Y", "%Y-%m-%d", "%d.%m,%Y", "%Y·%m\U0001f600%d"]
    bad_dates = [
        "30/02/2024",
        "29.02.2023",
        "5/3/2024",
        "07.02.24",
        "2024-13-04",
        "0000-01-01",
    ]
    bad_dates += [" 2024-02-11", "２０２４-02-11", "", None]
    bad_times = ["24:00:00", "7:05:09", "10:60:00", "10:00:60", "10:00", "", None]
    durations = [
        "00:00:00",
        "0:5:7",
        "00:29:59",
        "00:30:00",
        "01:00:00",
        "01:00:01",
        "00:75:00",
    ]
    durations += [
        "00:31:10:250",
        "0:0:1:",
        "0:1:0:x",
        "49:00:01",
        "00:02:00",
        "00:00:99",
    ]
    bad_durations = [
        "45:10",
        "n/a",
        "00::12",
        "100000:0:0",
        "00:40:00.5",
        "-1:00:00",
        "",
        None,
    ]

    def maybe_corrupt(value: str, bad_values: list) -> str | None:
        return rng.choice(bad_values) if rng.random() < 0.06 else value

    rows = [("a", "31.12.1969", "23:30:00", "0:40:0")]
    clock = datetime(2024, 3, 8)
    for _ in range(700):
        clock += timedelta(minutes=rng.choice([0, 0, 0, 0, 0, 60]))
        start = clock + timedelta(
            seconds=rng.choice([0, 0, 1, -1, -1, 60, -1800, -7200, -100_000])
        )
        rows.append(
            (
                rng.choice(
                    [
                        *EDGE_CASE_NAMES,
                        *["Chat"] * 8,
                        "Screen lit",
                        "MyScreen",
                        "screen on",
                        None,
                    ]
                ),
                maybe_corrupt(start.strftime(rng.choice(date_formats)), bad_dates),
                maybe_corrupt(f"{start:%H:%M:%S}", bad_times),
                maybe_corrupt(rng.choice(durations), bad_durations),
            )
        )
    return rows


def _generate_lines(
    rng: random.Random, records: list[tuple], valid_record: tuple
) -> list[tuple]:
    def to_csv_line(record: tuple) -> str:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    lines = [
        (f"site {i % 2}.csv", to_csv_line(record)) for i, record in enumerate(records)
    ]
    for malformed_line in MALFORMED_LINES:
        lines.insert(rng.randrange(len(lines)), ("broken.csv", malformed_line))
    lines += [("clean.csv", to_csv_line(valid_record)) for _ in range(3)]
    return [(2**34 + 2 * i, *line) for i, line in enumerate(lines)]
