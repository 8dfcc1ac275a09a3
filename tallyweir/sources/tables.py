"""Raw source tables and their schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

BATCH_BYTES_PER_CORE = 2**28
# By default, the file source ignores files more than a week older than the newest file.
MAX_FILE_AGE = "99999d"


@dataclass(frozen=True)
class Table:
    """A Parquet table stored in a data directory as a ``<name>.parquet`` file or subdirectory.

    ``order`` names the column that defines arrival order, if any.
    """

    name: str
    schema: str
    order: str | None = None

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir``."""
        return self.read_files(spark, self.path(data_dir))

    def read_files(self, spark: SparkSession, path: str) -> DataFrame:
        """Read any Parquet file or directory using this table's schema."""
        return spark.read.schema(self.schema).parquet(path)

    def stream(
        self, spark: SparkSession, data_dir: str, any_order: bool = False
    ) -> DataFrame:
        """Stream the table as a single micro-batch, since its files may be out of order.
        With ``any_order``, use size-limited micro-batches instead."""
        reader = spark.readStream.schema(self.schema).option("maxFileAge", MAX_FILE_AGE)
        if any_order:
            num_cores = spark.sparkContext.defaultParallelism
            reader = reader.option(
                "maxBytesPerTrigger", num_cores * BATCH_BYTES_PER_CORE
            )
        # The file source accepts a single file only if its path is a glob pattern.
        return reader.parquet(
            self.path(data_dir).removesuffix(".parquet") + ".{parquet}"
        )

    def watch(
        self, spark: SparkSession, folder: str, max_files: int | None = None
    ) -> DataFrame:
        """Stream the Parquet files that arrive in ``folder``, oldest first."""
        return file_stream_reader(spark, max_files).schema(self.schema).parquet(folder)


def file_stream_reader(spark: SparkSession, max_files: int | None) -> DataStreamReader:
    """Return a stream reader limited to ``max_files`` files per micro-batch, if given."""
    reader = spark.readStream
    return (
        reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)
    )


LINES_SCHEMA = "line_id BIGINT, file_name STRING, line_text STRING"

STORE_EVENTS = Table(
    "store_events",
    "seq BIGINT, event_id STRING, store_name STRING, app_id STRING, event_type STRING, "
    "event_time TIMESTAMP, arrival_time TIMESTAMP",
    order="seq",
)
FORUM_COMMENTS = Table(
    "forum_comments",
    "comment_id STRING, time_ms BIGINT, user_name STRING, topic STRING, acronym STRING",
)
PHONE_USAGE = Table(
    "phone_usage",
    "seq BIGINT, app_name STRING, usage_date STRING, usage_time STRING, duration STRING",
    order="seq",
)
COMMENT_LINES = Table("comment_lines", LINES_SCHEMA, order="line_id")
PHONE_LINES = Table("phone_lines", LINES_SCHEMA, order="line_id")
