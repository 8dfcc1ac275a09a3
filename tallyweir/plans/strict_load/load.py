"""Strict CSV loading: one invalid line rejects its whole file without affecting other files."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyweir.functions import named_columns
from tallyweir.operators.lookup import lookup_join
from tallyweir.operators.ranking import top_k
from tallyweir.plans.comments import mentions
from tallyweir.plans.phone import sessions
from tallyweir.sinks.folder import Folder, empty_dataframe
from tallyweir.sources.csv_files import IS_BAD

REPORT_SCHEMA = (
    "feed STRING, file_name STRING, line_count BIGINT, bad_lines BIGINT, "
    "first_bad_line BIGINT, loaded_rows BIGINT"
)
VALIDATION_RESULTS_SCHEMA = (
    f"{REPORT_SCHEMA}, load STRING, digest DECIMAL(38), attempt BIGINT"
)


@dataclass(frozen=True)
class Feed:
    """A CSV feed definition: its name, validating line parser and schema."""

    name: str
    parse: Callable[[DataFrame], DataFrame]
    schema: str


COMMENTS = Feed("comments", mentions.parse_comment_lines, mentions.CSV_SCHEMA)
PHONE = Feed("phone", sessions.parse_usage_lines, sessions.CSV_SCHEMA)
FEEDS = {feed.name: feed for feed in (COMMENTS, PHONE)}


class StrictLoad:
    """Loads a feed's valid files and records a validation result for every file.

    Each attempt stages ``rows`` and ``verdicts`` (the validation results) in one directory and
    commits both with an atomic rename, so rows are never visible without their validation result.
    The results also track which files have been loaded.
    """

    def __init__(self, spark: SparkSession, feed: Feed, output: str) -> None:
        self.feed = feed
        self._spark = spark
        self._folder = Folder(spark, f"{output}/{feed.name}")
        self._no_rows = empty_dataframe(
            spark, f"line_id BIGINT, file_name STRING, {feed.schema}"
        )
        self._no_verdicts = empty_dataframe(spark, VALIDATION_RESULTS_SCHEMA)

    def load(self, lines: DataFrame, load_id: int | str = 0) -> DataFrame:
        """Validate complete files, commit the valid ones and return a report of those rejected.

        Files already loaded with the same name and content, by any load, are skipped, so the whole
        directory can be resubmitted after a failure or a fix. A file that has changed since it was
        committed under the same ``load_id`` is rejected, as its rows would be duplicated.
        """
        staging_dir = self._folder.new_name("_attempts/")
        attempt_id = len(self._attempts())
        results = self._judge(lines, str(load_id)).withColumn(
            "attempt", F.lit(attempt_id)
        )
        results.to(self._no_verdicts.schema).write.parquet(
            self._folder / f"{staging_dir}/verdicts"
        )
        results = self._read("verdicts", self._no_verdicts, [staging_dir])
        accepted = results.filter("loaded_rows > 0").select("file_name")
        to_load = lookup_join(
            lines, accepted, ["file_name"], spread_by="line_id", how="left_semi"
        )
        parsed = self.feed.parse(to_load).to(self._no_rows.schema)
        parsed.write.parquet(self._folder / f"{staging_dir}/rows")
        self._folder.rename(staging_dir, f"attempt-{attempt_id}")
        committed_results = self._read(
            "verdicts", self._no_verdicts, [f"attempt-{attempt_id}"]
        )
        return _select_report_columns(committed_results.filter("loaded_rows = 0"))

    def rows(self) -> DataFrame:
        """Return the rows of all loaded files."""
        return self._read("rows", self._no_rows, self._attempts())

    def report(self) -> DataFrame:
        """Return one validation result per load and file: the successful one, else the latest."""
        rank_by = "struct(loaded_rows, attempt)"
        return _select_report_columns(
            top_k(self._verdicts(), ["load", "file_name"], rank_by, k=1)
        )

    def _judge(self, lines: DataFrame, load_id: str) -> DataFrame:
        file_stats = (
            self.feed.parse(lines)
            .groupBy("file_name")
            .agg(
                *named_columns(
                    line_count="count(*)",
                    bad_lines=f"count_if({IS_BAD})",
                    first_bad_line=f"min(IF({IS_BAD}, line_id, NULL))",
                    digest="sum(CAST(xxhash64(line_text) AS DECIMAL(28)))",
                )
            )
        )
        loaded = self._verdicts().filter("loaded_rows > 0")
        same_load = loaded.filter(F.col("load") == load_id).selectExpr(
            "file_name", "true AS taken"
        )
        return (
            file_stats.join(loaded, ["file_name", "digest"], "left_anti")
            .join(same_load, "file_name", "left")
            .withColumn(
                "loaded_rows",
                F.expr("IF(bad_lines = 0 AND taken IS NULL, line_count, 0)"),
            )
            .withColumns({"feed": F.lit(self.feed.name), "load": F.lit(load_id)})
        )

    def _verdicts(self) -> DataFrame:
        return self._read("verdicts", self._no_verdicts, self._attempts())

    def _attempts(self) -> list[str]:
        return [name for name in self._folder.names() if name.startswith("attempt-")]

    def _read(self, table: str, empty_df: DataFrame, attempts: list[str]) -> DataFrame:
        paths = [self._folder / f"{attempt}/{table}" for attempt in attempts]
        return (
            self._spark.read.schema(empty_df.schema).parquet(*paths)
            if paths
            else empty_df
        )


def _select_report_columns(results: DataFrame) -> DataFrame:
    return results.select(StructType.fromDDL(REPORT_SCHEMA).names)
