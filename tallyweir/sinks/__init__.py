"""Idempotent sinks backed by plain Parquet.

Spark replays a micro-batch after a failure, and a partially failed overwrite loses data. Rows are
therefore always staged in a new directory and committed with a single rename. Like Spark's own
streaming checkpoints, this requires a file system with atomic rename and a single writer per sink.
"""

from tallyweir.sinks.append_table import AppendTable
from tallyweir.sinks.keyed_table import KeyedTable

__all__ = ["AppendTable", "KeyedTable"]
