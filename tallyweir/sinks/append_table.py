"""Append-only table sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyweir.sinks.folder import Folder, empty_dataframe


class AppendTable:
    """A table with one ``batch=<id>`` subdirectory per batch, readable by any Parquet reader.

    ``rebalance`` adds a shuffle to produce fewer, well-sized files. Disable it when the output is
    about as large as the input, since the files are then already well sized.
    """

    file_format = "parquet"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        rebalance: bool = True,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._empty = empty_dataframe(spark, schema)
        self._layout = [partition_by] if partition_by else []
        self._rebalance = rebalance

    def append(self, df: DataFrame, batch: int | str) -> None:
        """Atomically append ``df`` with the table's schema, skipping already committed batches."""
        if self.has(batch):
            return
        df = df.to(self._empty.schema)
        if self._rebalance:
            df = df.hint("rebalance", *self._layout)
        staging_dir = self._folder.new_name("_attempts/")
        df.write.partitionBy(*self._layout).save(
            self._folder / staging_dir, self.file_format
        )
        self._folder.rename(staging_dir, f"batch={batch}")

    def has(self, batch: int | str) -> bool:
        """Return whether a batch has been committed."""
        return self._folder.exists(f"batch={batch}")

    def batches(self) -> list[str]:
        """Return the IDs of the committed batches."""
        names = self._folder.names()
        return [
            name.removeprefix("batch=") for name in names if name.startswith("batch=")
        ]

    def read(self, batch: int | str | None = None) -> DataFrame:
        """Read all committed rows, or only those of the given batch."""
        return self._read("" if batch is None else f"batch={batch}", self._empty.schema)

    def read_without(self, batch: int | str) -> DataFrame:
        """Read all batches except ``batch``, so that it sees the same data when retried."""
        df = self._read("", StructType([*self._empty.schema]).add("batch", "string"))
        return df.filter(df.batch != str(batch)).drop("batch")

    def _read(self, subdir: str, schema: StructType) -> DataFrame:
        if not self._folder.exists(subdir):
            return self._empty.to(schema)
        return self._spark.read.load(
            self._folder / subdir, self.file_format, schema
        ).to(schema)
