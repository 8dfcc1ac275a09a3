"""The command line: run a query, a streaming job or a batch load."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from zoneinfo import ZoneInfoNotFoundError

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.catalog import JOBS, QUERIES
from tallyweir.plans.comments.purge import CommentArchive
from tallyweir.plans.store.error_jobs import DailyErrorLoad
from tallyweir.plans.store.firing_jobs import CounterSnapshot
from tallyweir.plans.strict_load.load import FEEDS, StrictLoad
from tallyweir.session import build_session
from tallyweir.sinks.text import preview
from tallyweir.sources.csv_files import read_lines, watch_lines
from tallyweir.sources.tables import FORUM_COMMENTS, LINES_SCHEMA, STORE_EVENTS
from tallyweir.streaming.job import ProgressMismatch


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        _print_catalog()
        return
    if spark is None:
        spark = build_session(master=arguments.master)
        spark.sparkContext.setLogLevel(arguments.log_level)
        logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
        logging.getLogger("tallyweir").setLevel(logging.INFO)
    try:
        arguments.run(spark, arguments)
    except (ProgressMismatch, FileNotFoundError, ZoneInfoNotFoundError) as error:
        raise SystemExit(str(error)) from error
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise
        raise SystemExit(error.getMessage()) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyweir", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    parser.add_argument("--log-level", default="WARN", help="how much Spark logs")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List all queries and jobs.")

    def add_command(
        name: str, handler: Callable, **path_flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag, help_text in path_flags.items():
            subparser.add_argument(
                f"--{flag}", required=True, metavar="FOLDER", help=help_text
            )
        return subparser

    query_parser = add_command(
        "query", _run_query, data="holds the tables, each as NAME.parquet"
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument(
        "--output", metavar="FOLDER", help="new folder for the whole result"
    )
    query_parser.add_argument(
        "--print", type=int, default=20, metavar="ROWS", help="else print so many"
    )

    job_parser = add_command(
        "job",
        _run_job,
        input="is watched for new files",
        output="gets one subfolder per output",
        progress="keeps what is needed to resume",
    )
    job_parser.add_argument("name", choices=JOBS, metavar="NAME")
    job_parser.add_argument(
        "--every", type=float, metavar="SECONDS", help="keep running at this pace"
    )
    job_parser.add_argument(
        "--max-files", type=int, metavar="FILES", help="at most so many per batch"
    )
    job_parser.add_argument(
        "--line-table", action="store_true", help="CSV lines come as Parquet"
    )
    job_parser.add_argument(
        "--print", action="store_true", help="print every message of each batch"
    )
    job_parser.add_argument(
        "--more-to-come", action="store_true", help="leave the last windows open"
    )

    for command_parser in (query_parser, job_parser):
        command_parser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="see 'list'",
        )

    result_parser = add_command("result", _read_result, output="the job's output")
    result_parser.add_argument("name", choices=JOBS, metavar="NAME")
    result_parser.add_argument(
        "--export", metavar="FOLDER", help="new folder for the whole result"
    )
    result_parser.add_argument(
        "--print", type=int, default=20, metavar="ROWS", help="else print so many"
    )

    add_command(
        "snapshot",
        _save_snapshot,
        input="stored events",
        output="new folder for the snapshot",
    )

    errors_parser = add_command(
        "load-errors", _load_errors, input="stored events", output="holds the tables"
    )
    errors_parser.add_argument(
        "--day", type=date.fromisoformat, help="one arrival date; default: all"
    )

    files_parser = add_command(
        "load-files", _load_files, input="CSV files", output="holds the tables"
    )
    files_parser.add_argument("feed", choices=FEEDS)
    files_parser.add_argument(
        "--load-id", required=True, help="names the delivery; may be repeated"
    )

    comments_parser = add_command(
        "load-comments", _load_comments, input="stored comments", output="the archive"
    )
    comments_parser.add_argument(
        "--load-id", required=True, help="a load that was made before is skipped"
    )

    purge_parser = add_command("purge-accounts", _purge_accounts, output="the archive")
    purge_parser.add_argument(
        "pattern", help="a regular expression that matches whole user names"
    )
    return parser


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a query over stored tables."""
    query = QUERIES[arguments.name]
    result_df = query(spark, arguments.data, **_parse_settings(query, arguments.set))
    _write_or_preview(result_df, arguments.output, arguments.print)


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    job_class, table = JOBS[arguments.name]
    settings = _parse_settings(job_class, arguments.set)
    job = job_class(spark, arguments.output, arguments.progress, **settings)
    job.prints = arguments.print
    read_stream = (
        watch_lines
        if table.schema == LINES_SCHEMA and not arguments.line_table
        else table.watch
    )
    stream_df = read_stream(spark, arguments.input, arguments.max_files)
    if arguments.every is not None:
        job.follow(job.start(stream_df, arguments.every))
    elif arguments.more_to_come:
        job.run(stream_df)
    else:
        job.run(stream_df).finish()


def _read_result(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Show or export what a streaming job has published so far."""
    job = JOBS[arguments.name].job.reading(spark, arguments.output)
    _write_or_preview(job.result(), arguments.export, arguments.print)


def _save_snapshot(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Backfill the counter snapshot used to bootstrap the store-top-three job."""
    CounterSnapshot(spark, arguments.output).save(
        STORE_EVENTS.read_files(spark, arguments.input)
    )


def _load_errors(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load daily error counts by arrival day."""
    loader = DailyErrorLoad(spark, arguments.output)
    events_df = STORE_EVENTS.read_files(spark, arguments.input)
    if arguments.day:
        loader.load(events_df, arguments.day)
    else:
        loader.backfill(events_df)


def _load_files(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load CSV files with strict validation; exit with status 1 if any file fails."""
    loader = StrictLoad(spark, FEEDS[arguments.feed], arguments.output)
    failed_files_df = loader.load(read_lines(spark, arguments.input), arguments.load_id)
    if failed_count := failed_files_df.count():
        failed_files_df.show(truncate=False)
        raise SystemExit(f"files left out as changed or for bad lines: {failed_count}")


def _load_comments(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Add comments to an archive of mentions and their daily counts."""
    comments_df = FORUM_COMMENTS.read_files(spark, arguments.input)
    CommentArchive(spark, arguments.output).add(comments_df, arguments.load_id)


def _purge_accounts(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Purge accounts from an archive and list the superseded directories still to be deleted."""
    archive = CommentArchive(spark, arguments.output)
    if not archive.mentions.version():
        raise FileNotFoundError(f"no comments have been loaded into {arguments.output}")
    archive.purge(F.col("user_name").rlike(rf"\A(?:{arguments.pattern})\z"))
    for path in archive.mentions.superseded():
        print(path)


def _write_or_preview(
    df: DataFrame, output_dir: str | None, rows_to_print: int
) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        preview(df, rows_to_print)


def _get_default_params(target: Callable) -> dict[str, object]:
    parameters = inspect.signature(target).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def _parse_settings(target: Callable, assignments: Sequence[str]) -> dict[str, object]:
    """Parse NAME=VALUE overrides, converting each value to the type of its default."""
    defaults = _get_default_params(target)
    settings = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in defaults:
            raise SystemExit(
                f"unknown setting {name!r}; known: {', '.join(defaults) or 'none'}"
            )
        convert = {int: int, date: date.fromisoformat}.get(type(defaults[name]), str)
        try:
            settings[name] = convert(raw_value)
        except ValueError as error:
            raise SystemExit(f"bad value for {name}: {error}") from error
    return settings


def _print_catalog() -> None:
    jobs = {name: spec.job for name, spec in JOBS.items()}
    for kind, targets in (("query", QUERIES), ("job", jobs)):
        for name, target in targets.items():
            settings = "".join(
                f" [{key}={value}]"
                for key, value in _get_default_params(target).items()
            )
            print(
                f"{kind} {name}{settings}\n    {inspect.getdoc(target).splitlines()[0]}"
            )
