"""SparkSession setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming jobs rebuild their query plans for each batch. Call-site capture slows that down,
    # and one batch generates more classes than the default codegen cache holds.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Any other value triggers an Arrow batch size check per row. The row count is capped anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    # Cached data only lives for one batch, so compression is not worth the overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Allow AQE to coalesce the partitions of small cached results.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def build_session(
    app_name: str = "tallyweir",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    if spark.sparkContext.master.startswith("local"):
        _apply_local_defaults(spark)
    return spark


def _apply_local_defaults(spark: SparkSession) -> None:
    """Tune cluster-oriented defaults for local mode, preserving explicitly set values."""
    local_defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    }
    for key, value in local_defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
