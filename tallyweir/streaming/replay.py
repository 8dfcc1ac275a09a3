"""One-off runs of a job over stored data, in a new folder under the cluster's shared folder."""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tallyweir.operators.slicing import max_task_rows, estimate_num_tasks
from tallyweir.sinks.folder import Folder
from tallyweir.sources.tables import MAX_FILE_AGE, Table
from tallyweir.streaming.job import StreamJob, default_settings

# A micro-batch has at most one file per core, sized up to this multiple of the task row limit.
TASK_LOADS_PER_FILE = 4
MIN_BATCHES = 4
FIRST_FILE_MTIME_MS = 1_000_000_000_000
SAMPLES_PER_RANGE = 10_000
POLL_SECONDS = 0.1
COPY_SETTINGS = {
    # Concurrent writers avoid a sort when a task writes to only a few range partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# Parquet v2 delta-encodes sequence numbers and timestamps, whose deltas are small in log data.
COPY_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.dictionary.page.size": str(2**22),
}


def stream_once(job_type: type[StreamJob], stream: DataFrame, **options) -> DataFrame:
    """Run a job until the stream has no more input, and return its result."""
    return (
        job_type.in_new_folder(stream.sparkSession, **options)
        .run(stream)
        .finish()
        .result()
    )


def stream_table(
    job_type: type[StreamJob],
    spark: SparkSession,
    table: Table,
    data_dir: str,
    **options,
) -> DataFrame:
    """Run a job over a stored table in micro-batches of bounded size, and return its result.

    Files are streamed in place unless the job requires multiple ordered batches.
    """
    if not job_type.needs_order:
        return stream_once(
            job_type, table.stream(spark, data_dir, any_order=True), **options
        )
    df = table.read(spark, data_dir)
    num_rows = df.count()
    if num_rows <= _rows_per_batch(spark):
        return stream_once(job_type, table.stream(spark, data_dir), **options)
    job = job_type.in_new_folder(spark, **options)
    return _stream_ranges(job, df.select(*job.reads), table.order, num_rows)


def stream_in_order(
    job: StreamJob,
    df: DataFrame,
    order_col: str,
    least_batches: int = MIN_BATCHES,
    runs: int = 1,
) -> DataFrame:
    """Stream ``df`` in micro-batches of bounded size, each covering a range of ``order_col``.

    Source files may be unordered, so the data is range-partitioned into staging files. Their
    modification times are set in range order because Spark's file source reads oldest first.
    With multiple ``runs``, the files are split between runs and the job restarts for each one.
    """
    spark, num_rows = job.spark, df.count()
    num_batches = max(least_batches, math.ceil(num_rows / _rows_per_batch(spark)))
    files_per_batch = min(
        spark.sparkContext.defaultParallelism,
        estimate_num_tasks(spark, num_rows / num_batches),
    )

    folder = Folder(spark, job.progress)
    staging = folder.new_name("ordered-")
    partitioned_df = df.repartitionByRange(num_batches * files_per_batch, order_col)
    partitioned_df.write.option("maxRecordsPerFile", 0).parquet(folder / staging)
    part_names = (name for name in folder.names(staging) if name.startswith("part-"))
    files = list(
        enumerate(sorted(part_names, key=lambda name: int(name.split("-")[1])))
    )
    folder.make(f"{staging}/inbox")
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    for run in range(runs):
        for index, name in files[
            run * len(files) // runs : (run + 1) * len(files) // runs
        ]:
            folder.set_age(f"{staging}/{name}", FIRST_FILE_MTIME_MS + 1_000 * index)
            folder.rename(f"{staging}/{name}", f"{staging}/inbox/{name}")
        job.run(reader.schema(df.schema).parquet(folder / f"{staging}/inbox"))
    folder.remove_own(staging)
    return job.finish().result()


def replay(
    job_type: type[StreamJob], df: DataFrame, order_col: str, count: int = 3
) -> DataFrame:
    """Stream ``df`` across ``count`` runs, restarting the job from its checkpoint each time."""
    return stream_in_order(
        job_type.in_new_folder(df.sparkSession), df, order_col, count, count
    )


def load_once(job_type: type[StreamJob], df: DataFrame) -> DataFrame:
    """Apply ``df`` to a job's tables as a single batch, and return the job's result."""
    return _load(job_type, [df])


def load_in_batches(
    job_type: type[StreamJob], df: DataFrame, order_col: str, count: int = 3, **options
) -> DataFrame:
    """Apply ``df`` directly to a job's tables in ``count`` batches, and return the job's result."""
    return _load(job_type, split_into_batches(df, order_col, count), **options)


def split_into_batches(df: DataFrame, order_col: str, count: int) -> list[DataFrame]:
    """Split ``df`` into consecutive, roughly equal-sized ranges of an integer column.

    Each row belongs to exactly one range; nulls go to the first.
    """
    if count == 1:
        return [df]
    bounds = _compute_range_bounds(df, order_col, count)
    predicates = [
        f"{order_col} IS NULL OR {order_col} <= {bounds[0]}",
        *(
            f"{order_col} > {low} AND {order_col} <= {high}"
            for low, high in pairwise(bounds)
        ),
        f"{order_col} > {bounds[-1]}",
    ]
    return [df.filter(predicate) for predicate in predicates]


def _stream_ranges(
    job: StreamJob, df: DataFrame, order_col: str, num_rows: int
) -> DataFrame:
    """Stream the ``num_rows`` rows of ``df`` in ordered batches, without a shuffle.

    Each task writes its rows to one staging folder per range of ``order_col``. The folders are
    then moved into the running job's source folder one at a time, so each becomes a single
    micro-batch regardless of its file count.
    """
    spark = job.spark
    num_batches = math.ceil(num_rows / _rows_per_batch(spark))
    sample = df.select(order_col).sample(
        min(1.0, SAMPLES_PER_RANGE * num_batches / num_rows), seed=0
    )
    range_sql = _range_index_sql(
        order_col, _compute_range_bounds(sample, order_col, num_batches)
    )

    folder = Folder(spark, job.progress)
    staging = folder.new_name("ordered-")
    with default_settings(spark, COPY_SETTINGS):
        indexed_df = df.selectExpr("*", f"{range_sql} AS range_no")
        indexed_df.write.options(**COPY_WRITE_OPTIONS).parquet(
            folder / staging, partitionBy="range_no"
        )
    folder.make(f"{staging}/inbox")
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE)
    query = job.start(
        reader.schema(df.schema).parquet(folder / f"{staging}/inbox"), POLL_SECONDS
    )
    try:
        for range_no in range(num_batches):
            if folder.exists(partition_dir := f"{staging}/range_no={range_no}"):
                folder.rename(partition_dir, f"{staging}/inbox/{range_no}")
                query.processAllAvailable()
    finally:
        query.stop()
    folder.remove_own(staging)
    return job.finish().result()


def _compute_range_bounds(df: DataFrame, order_col: str, count: int) -> list[int]:
    """Return inclusive upper bounds for all but the last of ``count`` roughly equal ranges."""
    quantiles = df.approxQuantile(
        order_col, [i / count for i in range(1, count)], 0.01 / count
    )
    return [int(quantile) for quantile in quantiles] or [0] * (count - 1)


def _range_index_sql(order_col: str, bounds: list[int], offset: int = 0) -> str:
    """Build SQL that finds a row's range index by binary search; nulls go to the first range."""
    if not bounds:
        return str(offset)
    mid = len(bounds) // 2
    lower_sql = _range_index_sql(order_col, bounds[:mid], offset)
    upper_sql = _range_index_sql(order_col, bounds[mid + 1 :], offset + mid + 1)
    return f"IF({order_col} > {bounds[mid]}, {upper_sql}, {lower_sql})"


def _rows_per_batch(spark: SparkSession) -> int:
    return (
        spark.sparkContext.defaultParallelism
        * TASK_LOADS_PER_FILE
        * max_task_rows(spark)
    )


def _load(job_type: type[StreamJob], batches: list[DataFrame], **options) -> DataFrame:
    job = job_type.in_new_folder(batches[0].sparkSession, **options)
    for batch_id, batch in enumerate(batches):
        job.apply(job.prepare(batch), batch_id)
    return job.result()
