"""Mitigate skew by range-partitioning hot keys into slices that each fit in one task.

A running total or a trigger needs each key's rows in order, which normally means one task per
key. Here, a key with too many rows to hold at once is split along its sort order instead.
Operators then summarise each slice, derive each slice's initial state from those small
summaries, and process all slices in parallel.

Slice boundaries are chosen from a sample and embedded in the plan as literals, so a retried task
sees the same rows in its slice. They only balance the load and never affect the results.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampType

from tallyweir.workspace import cached

log = logging.getLogger(__name__)

SLICE_COLUMN = "_slice"
BUNDLE_COLUMN = "_bundle"

# Target rows per task: the input divided evenly across cores, within these bounds.
MAX_ROWS_SETTING = "spark.tallyweir.maxRowsPerTask"
DEFAULT_MAX_ROWS = 1_000_000
MIN_ROWS = 20_000
MAX_TASKS = 250_000
# Below this size, the extra passes cost more than processing the key in a single task.
MIN_HOT_ROWS = 250_000
# Tasks process rows in bundles of about this size, so memory use doesn't grow with partition size.
BUNDLE_ROWS = 125_000

# Size bounds for the sample of key hashes and order values.
SAMPLES_PER_HOT_KEY = 200
MAX_SAMPLE_ROWS = 4_000_000
# The sort order is split into this many ranges per bundle; slice boundaries fall between ranges.
RANGES_PER_BUNDLE = 8
MAX_PLACED_KEYS = 32


@dataclass(frozen=True)
class SlicedFrame:
    """A DataFrame with its key and order columns, and its number of ``bundles`` and ``tasks``.

    If any key is hot, the rows also have a slice number. It is positive for hot keys and increases
    with the sort order; other keys are in slice 0. ``has_large_ties`` indicates that a slice is
    still oversized because no numeric order column distinguishes its rows. ``homes`` maps the
    hashes of the largest unsliced keys to their assigned bundles.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    tasks: int
    bundles: int
    homes: Mapping[int, int]
    has_hot_keys: bool = False
    has_large_ties: bool = False

    @property
    def group(self) -> tuple[str, ...]:
        """The grouping columns: the keys, plus the slice number if any key is hot."""
        return (*self.keys, SLICE_COLUMN) if self.has_hot_keys else self.keys

    @property
    def hot_rows(self) -> DataFrame:
        """The rows that belong to hot keys."""
        return self.rows.filter(f"{SLICE_COLUMN} > 0")

    def bundled(self, rows: DataFrame) -> DataFrame:
        """Repartition whole groups into bundles, co-locating hot slices with the same number."""
        bundle_sql = key_hash = _key_hash(self.keys)
        if self.homes:
            map_entries = ", ".join(
                f"{key}L, {bundle}L" for key, bundle in self.homes.items()
            )
            bundle_sql = f"coalesce(map({map_entries})[{key_hash}], {bundle_sql})"
        if self.has_hot_keys:
            bundle_sql = f"IF({SLICE_COLUMN} > 0, {SLICE_COLUMN}, {bundle_sql})"
        bundled_df = rows.withColumn(
            BUNDLE_COLUMN, F.expr(f"int(pmod({bundle_sql}, {self.bundles}))")
        )
        return bundled_df.repartitionById(min(self.tasks, MAX_TASKS), BUNDLE_COLUMN)


def slice_hot_keys(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> SlicedFrame:
    """Estimate key sizes in one pass and slice the keys that are too large for one bundle.

    Rows of hot keys are range-partitioned by (key hash, order) into one partition per bundle. Each
    key therefore gets slices in proportion to its size, however its order values are distributed.

    If ``keys`` is empty, the whole input is one key. The first ``order`` column must be numeric or
    a timestamp. Nulls sort first, which lets callers place saved state ahead of new rows.
    """
    keys, order = tuple(keys), tuple(order)
    spark = rows.sparkSession
    min_hot_rows = min(MIN_HOT_ROWS, max_task_rows(spark))
    fraction, (hashes, *order_samples) = _collect_sample(
        rows.selectExpr(_key_hash(keys), *_order_expressions(rows, order)),
        min(1.0, SAMPLES_PER_HOT_KEY / min_hot_rows),
    )
    estimated_rows = len(hashes) / fraction
    num_tasks = estimate_num_tasks(spark, estimated_rows)
    num_bundles = num_tasks * max(
        1, math.ceil(estimated_rows / num_tasks / BUNDLE_ROWS)
    )
    skew_threshold = max(len(hashes) / num_bundles, fraction * min_hot_rows, 1)
    unique_hashes, key_counts = np.unique(hashes, return_counts=True)
    if key_counts.max(initial=0) <= skew_threshold:
        return SlicedFrame(
            rows,
            keys,
            order,
            num_tasks,
            num_bundles,
            _assign_keys_to_bundles(unique_hashes, key_counts, num_bundles),
        )

    # Halve the threshold to leave a wide margin for sampling error.
    is_hot = key_counts > skew_threshold / 2
    hot_hashes = unique_hashes[is_hot]
    assignments = _assign_keys_to_bundles(
        unique_hashes[~is_hot], key_counts[~is_hot], num_bundles
    )
    log.info(
        "cutting %d hot values of %s for %d tasks", len(hot_hashes), keys, num_tasks
    )
    hot_mask = np.isin(hashes, hot_hashes)
    hot_samples = [values[hot_mask] for values in order_samples]
    values, value_counts = np.unique(hot_samples[0], return_counts=True)
    skewed_values = values[value_counts > skew_threshold]
    ranged_df, range_ids = _with_ranges(
        rows, order, hot_samples, skewed_values, RANGES_PER_BUNDLE * num_bundles
    )

    # A double represents the upper 52 bits of a hash exactly.
    key_bounds = _finite_boundaries((hot_hashes >> 12).astype(float))
    num_ranges = int(range_ids.max()) + 1
    ranked_df = _bucketize(
        ranged_df, f"double(shiftright({_key_hash(keys)}, 12))", key_bounds, "_rank"
    )
    positions = (
        np.searchsorted(key_bounds, hashes[hot_mask] >> 12, "right") * float(num_ranges)
        + range_ids
    )
    slice_bounds = _finite_boundaries(_quantile_boundaries(positions, num_bundles))
    bucketed_df = _bucketize(
        ranked_df, f"_rank * {num_ranges} + _range", slice_bounds, "_piece"
    )
    slice_sql = f"IF({_in_list_sql(_key_hash(keys), hot_hashes)}, bigint(_piece) + 1, 0) AS {SLICE_COLUMN}"
    has_large_ties = len(order_samples) == 1 and bool(np.isfinite(skewed_values).any())
    sliced_df = bucketed_df.selectExpr(*rows.columns, slice_sql)
    return SlicedFrame(
        sliced_df,
        keys,
        order,
        num_tasks,
        num_bundles,
        assignments,
        True,
        has_large_ties,
    )


def estimate_num_tasks(spark: SparkSession, rows: float) -> int:
    """Return the number of tasks to use for the given row count."""
    parallelism = min(spark.sparkContext.defaultParallelism, math.ceil(rows / MIN_ROWS))
    return max(1, parallelism, math.ceil(rows / max_task_rows(spark)))


def max_task_rows(spark: SparkSession) -> int:
    """Return the configured maximum number of rows per task."""
    return int(spark.conf.get(MAX_ROWS_SETTING, str(DEFAULT_MAX_ROWS)))


def _assign_keys_to_bundles(
    hashes: np.ndarray, sizes: np.ndarray, num_bundles: int
) -> dict[int, int]:
    """Assign the largest unsliced keys to the least-loaded bundles, as hashing would cause skew."""
    loads = np.zeros(min(num_bundles, MAX_PLACED_KEYS))
    assignments = {}
    for key_idx in np.argsort(-sizes)[:MAX_PLACED_KEYS]:
        assignments[int(hashes[key_idx])] = least_loaded = int(loads.argmin())
        loads[least_loaded] += sizes[key_idx]
    return assignments


def _with_ranges(
    rows: DataFrame,
    order: Sequence[str],
    samples: Sequence[np.ndarray],
    skewed_values: np.ndarray,
    count: int,
) -> tuple[DataFrame, np.ndarray]:
    """Split the sort order into about ``count`` ranges.

    Returns the rows with their range ID in ``_range``, and the range IDs of the sample.

    Each of the ``skewed_values``, such as the default timestamp from unset clocks, gets its own
    range, which is subdivided by the tie-breaker. Rows whose order columns are all null are
    distributed by hash.
    """
    count = min(count, len(samples[0]))
    leading_sql, *tie_breaker = _order_expressions(rows, order)
    tied_values = skewed_values[np.isfinite(skewed_values)]
    bounds = _finite_boundaries(
        np.concatenate(
            [
                _quantile_boundaries(samples[0], count),
                tied_values,
                np.nextafter(tied_values, np.inf),
            ]
        )
    )
    ranged_df = _bucketize(rows, leading_sql, bounds, "_range")
    range_sql = "_range"
    range_ids = np.searchsorted(bounds, samples[0], "right")
    if tied_values.size and tie_breaker:
        is_tied = np.isin(samples[0], tied_values)
        tie_bounds = _finite_boundaries(
            _quantile_boundaries(samples[1][is_tied], count)
        )
        ranged_df = _bucketize(ranged_df, tie_breaker[0], tie_bounds, "_tie")
        range_sql = f"{range_sql} * {count + 1} + IF({_in_list_sql(leading_sql, tied_values)}, _tie, 0)"
        range_ids = range_ids * (count + 1) + is_tied * np.searchsorted(
            tie_bounds, samples[1], "right"
        )
    if tied_values.size < skewed_values.size:
        all_null_sql = " AND ".join(f"{name} IS NULL" for name in order)
        range_sql = f"IF({all_null_sql}, pmod({_key_hash(rows.columns)}, {count}), {count} + {range_sql})"
        random_ids = np.random.default_rng(0).integers(count, size=len(range_ids))
        range_ids = np.where(
            np.isinf(samples).all(axis=0), random_ids, count + range_ids
        )
    return ranged_df.selectExpr(*rows.columns, f"{range_sql} AS _range"), range_ids


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})" if keys else "0L"


def _order_expressions(rows: DataFrame, order: Sequence[str]) -> list[str]:
    """Return SQL casting the first two order columns, if numeric, to order-preserving doubles."""
    numeric_cols = [
        name
        for name in order[:2]
        if isinstance(rows.schema[name].dataType, (NumericType, TimestampType))
    ]
    if order[0] not in numeric_cols:
        raise TypeError(
            f"the leading order column {order[0]!r} must be a number or a timestamp"
        )
    return [f"coalesce(double({name}), double('-inf'))" for name in numeric_cols]


def _collect_sample(rows: DataFrame, fraction: float) -> tuple[float, list[np.ndarray]]:
    """Collect a bounded-size sample and return the effective sampling fraction and its columns."""
    with cached(rows.sample(fraction, seed=0)) as sample_df:
        subsample_fraction = min(1.0, MAX_SAMPLE_ROWS / max(1, sample_df.count()))
        table = sample_df.sample(subsample_fraction, seed=1).toArrow()
    return fraction * subsample_fraction, [
        column.to_numpy() for column in table.columns
    ]


def _quantile_boundaries(sample: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return the boundaries that split the sample into ``num_buckets`` equal-sized buckets."""
    return np.sort(sample)[np.arange(1, num_buckets) * len(sample) // num_buckets]


def _finite_boundaries(bounds: np.ndarray) -> list[float]:
    """Return the distinct finite boundaries, or ``[0.0]`` since bucketizing needs at least one."""
    return np.unique(bounds[np.isfinite(bounds)]).tolist() or [0.0]


def _bucketize(
    rows: DataFrame, input_sql: str, bounds: list[float], output: str
) -> DataFrame:
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf], inputCol="_at", outputCol=output
    )
    return bucketizer.transform(rows.withColumn("_at", F.expr(input_sql))).drop("_at")


def _in_list_sql(value: str, numbers: np.ndarray) -> str:
    suffix = "D" if numbers.dtype.kind == "f" else "L"
    return f"{value} IN ({', '.join(f'{number!r}{suffix}' for number in numbers.tolist())})"
