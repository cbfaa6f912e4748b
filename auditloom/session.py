"""Spark session setup, with defaults tuned for audit log workloads."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # A single IP address, access key or account can produce a third of all records.
    # Splitting the skewed join partition is worth an extra shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each row of a file table holds an entire log file, so keep reader batches small.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Microsecond timestamps have min/max statistics, which enable data skipping for date range filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Iterative and streaming jobs repeatedly reuse hundreds of generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation enabled, each stream gets its own class loader and recompiles all generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # JSON objects may contain duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the spark-submit setting applies."""
    builder = SparkSession.builder.appName("auditloom").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently so that straggler tasks do not leave executors idle."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
