"""Cumulative totals and top-k snapshots at each trigger firing.

Totals only increase, so only the current row's item can move up a top-k list. The work is
therefore linear in the input, with no cross join of firings and items. The tasks that detect
firings also maintain the lists, so the rows are shuffled once and only the lists are returned. For
a hot key, aggregations and window functions over its slices give each slice's initial state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions import named_columns
from tallyweir.operators import leader_tasks as tasks
from tallyweir.operators.ranking import top_k
from tallyweir.operators.slicing import SLICE_COLUMN
from tallyweir.operators.trigger import Trigger
from tallyweir.workspace import cached, precomputed

cloudpickle.register_pickle_by_value(tasks)


@dataclass(frozen=True)
class TriggeredCounter:
    """Maintains running totals per item and emits them when a trigger fires.

    ``item`` holds the columns that identify an item and break ties. ``amount`` is the positive
    increment that a row adds to its item, and ``unpublished`` is the portion not included in an
    earlier firing. ``lists`` has one item predicate per top-k list of length ``size``; if it is
    empty, all items are ranked in one list. Amounts and predicates are SQL expressions.
    """

    trigger: Trigger
    item: tuple[str, ...]
    amount: str = "1"
    unpublished: str = "1"
    lists: tuple[str, ...] = ()
    size: int = 3

    def per_stretch(self) -> DataFrame:
        """Return the amount ``added`` and the new ``total`` per trigger interval and item in it."""
        columns = "fire_no BIGINT, " + self.trigger.schema(
            self.item, "added BIGINT, total BIGINT"
        )
        source = self.trigger.source
        if not source.has_hot_keys:
            return self._run(tasks.RunningTotals.per_stretch, columns)
        partials = self._run(
            tasks.RunningTotals.per_stretch,
            columns,
            self._opening_totals(self._closing),
        )
        # An interval that crosses a slice boundary has partial aggregates in several slices.
        intervals = partials.groupBy(*source.keys, "fire_no", *self.item)
        return intervals.agg(*named_columns(added="sum(added)", total="max(total)"))

    def leaders(self, **details: str) -> DataFrame:
        """Return one row per firing, list and rank (``place``), with the item and its ``total``.

        ``details`` maps additional output column names to columns of the firing row.
        ``firings`` is the sequence number of the key's last firing.
        """
        reducer = partial(tasks.RunningTotals.leaders, size=self.size, details=details)
        return self._run(
            reducer, self._leader_columns(details), self._openings(), details.values()
        )

    def balances(self) -> DataFrame:
        """Return partial sums per item, which :meth:`counters` aggregates into the final state."""
        columns = self.trigger.schema(
            self.item, "firings BIGINT, total BIGINT, pending BIGINT"
        )
        return self._run(tasks.RunningTotals.balances, columns)

    def leaders_and_balances(self, **details: str) -> DataFrame:
        """Compute :meth:`leaders` and :meth:`balances` in a single pass.

        ``place`` is set only on top-k rows, and ``pending`` only on balance rows.
        """
        reducer = partial(
            tasks.RunningTotals.leaders_and_balances, size=self.size, details=details
        )
        columns = f"{self._leader_columns(details)}, pending BIGINT"
        return self._run(reducer, columns, self._openings(), details.values())

    @contextmanager
    def outcome(self, **details: str) -> Iterator[DataFrame]:
        """Compute :meth:`leaders_and_balances` once and cache it for the ``with`` block.

        The per-slice totals are also cached: they are read twice, and Spark doesn't reuse their
        shuffle when the source is cached.
        """
        with (
            (
                cached(self._closing)
                if self.trigger.source.has_hot_keys
                else nullcontext()
            ),
            precomputed(self.leaders_and_balances(**details)) as df,
        ):
            yield df

    def counters(self, balances: DataFrame) -> DataFrame:
        """Sum each item's amount ``published`` by its key's last firing and ``pending`` since."""
        sums = {"published": "sum(total - pending)", "pending": "sum(pending)"}
        return (
            balances.filter("pending IS NOT NULL")
            .groupBy(*self.trigger.source.keys, *self.item)
            .agg(*named_columns(**sums, firings="max(firings)"))
        )

    def _leader_columns(self, details: Mapping[str, str]) -> str:
        types = dict(self.trigger.source.rows.dtypes)
        details_ddl = "".join(
            f"{name} {types[column]}, " for name, column in details.items()
        )
        counter_ddl = self.trigger.schema(self.item, "total BIGINT, firings BIGINT")
        return f"fire_no BIGINT, place INT, {details_ddl}{counter_ddl}"

    def _run(
        self,
        reducer: Callable[[tasks.RunningTotals], pa.Table],
        columns: str,
        initial_state: DataFrame | None = None,
        extra_cols: Iterable[str] = (),
    ) -> DataFrame:
        keys, item = self.trigger.source.keys, self.item
        helper_exprs = {
            tasks.AMOUNT: self.amount,
            tasks.UNPUBLISHED: self.unpublished,
            tasks.LIST: self._list_number,
        }
        if initial_state is not None:
            initial_state = self._with_list(initial_state).withColumnRenamed(
                "total", tasks.AMOUNT
            )
        return self.trigger.run(
            lambda bundle: reducer(tasks.RunningTotals(bundle, keys, item)),
            self.trigger.schema(keys, columns),
            [*item, *extra_cols],
            helper_exprs,
            initial_state,
        )

    @property
    def _list_number(self) -> str:
        cases = " ".join(
            f"WHEN {condition} THEN {n}" for n, condition in enumerate(self.lists)
        )
        return f"CASE {cases} END" if self.lists else "0"

    def _with_list(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"bigint({self._list_number}) AS {tasks.LIST}")

    @cached_property
    def _closing(self) -> DataFrame:
        """Each item's running total at the end of every hot-key slice that contains it."""
        source = self.trigger.source
        running_window = Window.partitionBy(*self.item, *source.keys).orderBy(
            SLICE_COLUMN
        )
        return (
            source.hot_rows.groupBy(*source.group, *self.item)
            .agg(*named_columns(added=f"sum({self.amount})"))
            .withColumn("total", F.sum("added").over(running_window))
        )

    def _opening_totals(self, closing_totals: DataFrame) -> DataFrame:
        """Return the running totals of each slice's items at the start of that slice."""
        key_cols = [*self.trigger.source.group, *self.item]
        return closing_totals.filter("total > added").selectExpr(
            *key_cols, "total - added AS total"
        )

    def _openings(self) -> DataFrame | None:
        """Return each slice's initial state, or ``None`` if there are no hot keys.

        This is the opening totals plus the top-k items carried over from earlier slices, which
        may not appear in the slice itself.
        """
        source = self.trigger.source
        item = self.item
        size = self.size
        if not source.has_hot_keys:
            return None
        group = source.group
        closing_totals = self._closing
        opening_top_k = (
            top_k(
                self._with_list(closing_totals),
                [*group, tasks.LIST],
                "total",
                *item,
                k=size,
            )
            .groupBy(*source.keys)
            .applyInArrow(
                lambda table: tasks.compute_opening_top_k(table, group, item, size),
                self.trigger.schema([*group, *item], "place INT, total BIGINT"),
            )
        )
        return self._opening_totals(closing_totals).unionByName(
            opening_top_k.drop("place")
        )
