"""Strict load of the ``comment_lines`` and ``phone_lines`` tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyweir.plans.strict_load.load import COMMENTS, PHONE, StrictLoad
from tallyweir.sources.tables import COMMENT_LINES, PHONE_LINES
from tallyweir.workspace import unique_folder_path, run_concurrently


def csv_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only files with no invalid lines, and return a per-file report for both feeds."""
    output = unique_folder_path(spark, "strict-load")
    comments = StrictLoad(spark, COMMENTS, output)
    phone = StrictLoad(spark, PHONE, output)
    run_concurrently(
        spark,
        lambda: comments.load(COMMENT_LINES.read(spark, data_dir)),
        lambda: phone.load(PHONE_LINES.read(spark, data_dir)),
    )
    return comments.report().union(phone.report())
