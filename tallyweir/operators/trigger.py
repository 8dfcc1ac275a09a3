"""Threshold trigger: a key fires when any of its counters reaches its limit, then they all reset.

Each firing depends on the previous one, which window functions cannot express, so this operator
runs NumPy on bundles of bounded size. Hot keys are still distributed across the cluster: a
slice's initial state can lead to only a few distinct outcomes, so each slice is summarised for
all of them, and a pass over just the summaries determines which one applies.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData

from tallyweir.operators import trigger_tasks as tasks
from tallyweir.operators.slicing import BUNDLE_COLUMN, SlicedFrame

# Pickle the module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(tasks)


@dataclass(frozen=True)
class Trigger:
    """A threshold trigger evaluated over each key's rows in order.

    ``thresholds`` maps each counter's per-row increment, a non-negative SQL expression, to that
    counter's limit. Any excess over the limit is discarded when the trigger fires.

    To resume, add the saved counters to ``source`` as rows with null order columns, and set
    ``earlier_firings`` to the column in which those rows hold the key's firing count so far.
    """

    source: SlicedFrame
    thresholds: Mapping[str, int]
    earlier_firings: str | None = None

    def __post_init__(self) -> None:
        if not self.source.keys or min(self.thresholds.values(), default=0) < 1:
            raise ValueError("a trigger needs a key and thresholds of at least 1")

    @property
    def is_resumed(self) -> bool:
        """Whether the source contains saved state."""
        return self.earlier_firings is not None

    def numbered(self, *columns: str) -> DataFrame:
        """Return each row's key, order and ``columns``, plus three trigger columns.

        ``fire_no`` numbers a key's trigger windows from 1, and ``fires`` marks the row that closes
        a window. ``firings`` is the key's total firing count at the end of the input, so rows with
        a greater ``fire_no`` are still pending.
        """
        output_cols = [*self.source.keys, *self.source.order, *columns]
        schema = self.schema(
            output_cols, "fire_no BIGINT, fires BOOLEAN, firings BIGINT"
        )
        return self.run(
            partial(tasks.number_rows, columns=output_cols), schema, columns
        )

    def shares(self, item: Sequence[str], amount: str) -> DataFrame:
        """Like :meth:`numbered`, but return only the last row per ``item`` in each trigger window.

        ``share`` is the sum of ``amount`` over the rows aggregated into that row. A window that
        spans a slice boundary produces separate rows for each slice.
        """
        output_cols = [*self.source.keys, *self.source.order, *item]
        schema = self.schema(
            output_cols, "fire_no BIGINT, fires BOOLEAN, firings BIGINT, share BIGINT"
        )
        reduce_fn = partial(tasks.sum_shares, item=item, columns=output_cols)
        return self.run(reduce_fn, schema, item, {tasks.SHARE_COLUMN: amount})

    def run(
        self,
        reduce_fn: Callable[[tasks.NumberedBundle], pa.Table],
        schema: str,
        columns: Sequence[str],
        int_exprs: Mapping[str, str] | None = None,
        seed_df: DataFrame | None = None,
    ) -> DataFrame:
        """Shuffle the rows once, then number each bundle and apply ``reduce_fn`` in the same task.

        ``reduce_fn`` receives the key, the order, ``columns``, and the named integer expressions in
        ``int_exprs``. ``seed_df`` supplies extra rows with the initial state it needs for each
        slice; these rows are deduplicated.
        """
        source, rule = self.source, self._rule
        bundles, add_constants = self._bundles(source.rows, columns, int_exprs or {})
        if not source.has_hot_keys:
            return bundles.applyInArrow(
                lambda table: reduce_fn(
                    tasks.NumberedBundle(add_constants(table), rule)
                ),
                schema,
            )

        def reduce_with_state(table: pa.Table, state_table: pa.Table) -> pa.Table:
            combined = pa.concat_tables(
                [add_constants(table), state_table], promote_options="default"
            )
            return reduce_fn(tasks.NumberedBundle(combined, rule))

        state_df = self._opening_counters()
        if seed_df is not None:
            flagged_seed_df = seed_df.selectExpr("*", f"0L AS {tasks.FINAL}")
            state_df = state_df.unionByName(flagged_seed_df, allowMissingColumns=True)
        # Duplicates land in the same bundle, so deduplicating here needs no extra shuffle.
        state_df = source.bundled(state_df).distinct()
        # Unlike a union, a cogroup lets the rows shuffle while the state is still being computed.
        return bundles.cogroup(state_df.groupBy(BUNDLE_COLUMN)).applyInArrow(
            reduce_with_state, schema
        )

    def schema(self, columns: Sequence[str], extra_fields: str) -> str:
        """Return a DDL schema string for the given source columns, followed by ``extra_fields``."""
        dtypes = dict(self.source.rows.dtypes)
        return ", ".join(
            [*(f"{name} {dtypes[name]}" for name in columns), extra_fields]
        )

    @property
    def _rule(self) -> tasks.TriggerSpec:
        return tasks.TriggerSpec(
            self.source.group, self.source.order, list(self.thresholds.values())
        )

    @property
    def _counting(self) -> dict[str, str]:
        weights = {tasks.WEIGHT.format(i): sql for i, sql in enumerate(self.thresholds)}
        return {**weights, tasks.EARLIER: self.earlier_firings or "0"}

    def _bundles(
        self, df: DataFrame, columns: Sequence[str], int_exprs: Mapping[str, str]
    ) -> tuple[GroupedData, Callable[[pa.Table], pa.Table]]:
        """Return the bundles and a function to restore constant columns left out of the shuffle."""
        int_exprs = {**int_exprs, **self._counting}
        constants = {name: int(sql) for name, sql in int_exprs.items() if sql.isdigit()}
        projected_df = df.selectExpr(
            *dict.fromkeys([*self.source.group, *self.source.order, *columns]),
            *(
                f"bigint({sql}) AS {name}"
                for name, sql in int_exprs.items()
                if name not in constants
            ),
        )
        return self.source.bundled(projected_df).groupBy(BUNDLE_COLUMN), partial(
            tasks.with_constants, **constants
        )

    def _opening_counters(self) -> DataFrame:
        """Return one row per hot-key slice with its initial counters and firing counts."""
        source, rule = self.source, self._rule
        bundles, add_constants = self._bundles(source.hot_rows, (), {})
        summaries_df = bundles.applyInArrow(
            lambda table: tasks.summarise_slices(add_constants(table), rule),
            self.schema(source.group, f"{tasks.EARLIER} BIGINT, summary BINARY"),
        )
        state_fields = ", ".join(
            f"{name} BIGINT" for name in (*self._counting, tasks.FINAL)
        )
        return (
            summaries_df.repartition(*source.keys)
            .sortWithinPartitions(*source.group)
            .mapInArrow(
                partial(tasks.chain_slices, rule=rule),
                self.schema(source.group, state_fields),
            )
        )
