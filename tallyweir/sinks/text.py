"""Human-readable output to text files and the console."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyweir.sinks.append_table import AppendTable
from tallyweir.workspace import materialize


class TextLog(AppendTable):
    """A text sink in which executors write each batch's ``message`` column exactly once."""

    file_format = "text"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, "message STRING", rebalance=False)

    def show(self, batch: int | str) -> None:
        """Print all lines of a batch, holding only one block in memory at a time."""
        batch_dir = f"batch={batch}"
        for name in self._folder.names(batch_dir):
            if name.startswith("part-"):
                for block in self._folder.read_blocks(f"{batch_dir}/{name}"):
                    print(block, end="", flush=True)


def write_messages(messages: DataFrame, path: str) -> DataFrame:
    """Write the messages to text files in a new directory and return the written rows."""
    materialized = materialize(messages)
    materialized.select("message").write.text(path)
    return materialized


def preview(df: DataFrame, limit: int) -> None:
    """Print up to ``limit`` rows, using ``message`` if present, and note any omitted rows."""
    if "message" not in df.columns:
        df.show(limit, truncate=False)
        return
    rows = df.selectExpr("coalesce(message, to_json(struct(*)))").take(limit + 1)
    for (message,) in rows[:limit]:
        print(message)
    if len(rows) > limit:
        print(f"only showing top {limit} messages")
