"""Jobs that emit each window's count exactly once, when the window expires or the input ends."""

from __future__ import annotations

from abc import abstractmethod
from typing import ClassVar, Self

from pyspark.sql import DataFrame

from tallyweir.functions import named_columns
from tallyweir.streaming.job import StreamJob


class WindowClosingJob(StreamJob):
    """Keeps open window counts in state and moves expired windows to ``closed_windows``.

    Stopping the job leaves windows open for the next run. :meth:`finish` closes them in a separate
    batch, ``<last batch>-end``. If more input arrives afterwards, counts restart from zero.
    """

    key: ClassVar[str]
    start_column: ClassVar[str]
    count_column: ClassVar[str]

    needs_order = True
    writes_text = True

    def declare_tables(self) -> None:
        super().declare_tables()
        schema = f"{self.key} STRING, {self.start_column} TIMESTAMP, {self.count_column} BIGINT"
        self.closed = self.append_table("closed_windows", schema)
        self.windows = self.state_table("windows", f"{schema}, has_passed BOOLEAN")

    @abstractmethod
    def window_messages(self, windows: DataFrame) -> DataFrame:
        """Return a ``message`` for each of the given closed windows."""

    def count_in(
        self, df: DataFrame, batch_id: int, cutoff_seconds: int | None
    ) -> None:
        """Count rows by key and window, and close windows that start before ``cutoff_seconds``.

        State is committed first, so a retried batch closes the same windows.
        """
        key_col = self.key
        start_col = self.start_column
        count_col = self.count_column
        counts = df.selectExpr(key_col, start_col, f"1L AS {count_col}")
        if self.closed.has(_final_batch_id(batch_id - 1)):
            self._announce_end(batch_id - 1)
        else:
            open_windows = self.windows.read(before=batch_id).filter("NOT has_passed")
            counts = counts.union(open_windows.drop("has_passed"))
        is_expired = (
            cutoff_seconds is not None
            and f"unix_seconds({start_col}) < {cutoff_seconds}"
        )
        aggs = named_columns(
            **{count_col: f"sum({count_col})"}, has_passed=str(is_expired)
        )
        self.windows.replace(counts.groupBy(key_col, start_col).agg(*aggs), batch_id)
        self.closed.append(self.windows.read().filter("has_passed"), batch_id)

    def finish(self) -> Self:
        last_id = max(
            (int(name) for name in self.closed.batches() if name.isdigit()),
            default=None,
        )
        # An interrupted batch that committed state owns the open windows and must complete first.
        if last_id is not None and not self.windows.has(last_id + 1):
            self.closed.append(
                self.windows.read().filter("NOT has_passed"), _final_batch_id(last_id)
            )
            self._announce_end(last_id)
        return self

    def _announce_end(self, batch_id: int) -> None:
        final_id = _final_batch_id(batch_id)
        self.announce(self.window_messages(self.closed.read(final_id)), final_id)


def _final_batch_id(batch_id: int) -> str:
    return f"{batch_id}-end"
