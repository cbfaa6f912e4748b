"""Streaming ingestion and download reconciliation of log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from auditloom import storage
from auditloom.functions.paths import DEFAULT_LAYOUT, Layout
from auditloom.functions.times import seconds_between
from auditloom.plans import landing
from auditloom.sinks.loads import BatchLoadTable
from auditloom.sources import landed
from auditloom.streaming import runtime

DUE_WITHIN_HOURS = 24

# Maximum out-of-order delay tolerated on either stream.
WATERMARK_DELAY = "10 minutes"


def start_landing(
    raw_files: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Write each micro-batch of gzip files to the landing table as one load, skipping replayed batches."""
    table = landed.open_table(raw_files.sparkSession, output_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has_load(batch_id):
            table.write(landing.entries(batch_df), batch_id)

    return runtime.start(
        table.spark,
        raw_files.writeStream.foreachBatch(write_batch),
        table.root,
        trigger_interval,
    )


def summarize_file_outcomes(table: BatchLoadTable) -> DataFrame:
    """Return the status, event count and latest event time of each processed file."""
    event_stats = (
        landed.events(table)
        .groupBy("file_path")
        .agg(count("*").alias("event_count"), F.max("event_time").alias("last_event"))
    )
    return (
        landed.read_ledger(table)
        .select("file_path", "status")
        .join(event_stats, "file_path", "left")
        .fillna(0, "event_count")
    )


def open_verdicts_table(
    spark: SparkSession, output_dir: str, at_end: bool = False
) -> BatchLoadTable:
    """Open the stream's reconciliation results or, with `at_end`, the results for keys pending at finalization."""
    schema = StructType.fromDDL("object_key string, status string, wait_seconds bigint")
    return BatchLoadTable(
        spark,
        storage.join(output_dir, "download_verdicts" + "_at_end" * at_end),
        schema,
    )


def start_reconciliation(
    listing: DataFrame,
    raw_files: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
    due_within_hours: int = DUE_WITHIN_HOURS,
    layout: Layout = DEFAULT_LAYOUT,
) -> StreamingQuery:
    """Emit one status per listed log file, once its download arrives or both streams pass its deadline.

    The slower stream sets the watermark, so either may run ahead. Join state is evicted at the deadline.
    """
    objects = (
        listing.withWatermark("last_modified", WATERMARK_DELAY)
        .filter(layout.is_log_key(col("object_key")))
        .select("object_key", "size_bytes", "last_modified")
    )
    downloads = raw_files.withWatermark("modified_at", WATERMARK_DELAY).select(
        "file_path", col("size_bytes").alias("actual_size"), "modified_at"
    )
    deadline = col("last_modified") + expr(f"INTERVAL {due_within_hours:d} HOURS")
    is_on_time = col("modified_at").between(col("last_modified"), deadline)
    status = (
        when(col("file_path").isNull(), "overdue")
        .when(col("actual_size") != col("size_bytes"), "size_mismatch")
        .otherwise("ok")
    )
    verdicts = objects.join(
        downloads, (col("object_key") == col("file_path")) & is_on_time, "left"
    ).select(
        "object_key",
        status.alias("status"),
        seconds_between("last_modified", "modified_at").alias("wait_seconds"),
    )
    finalized_table = open_verdicts_table(listing.sparkSession, output_dir, at_end=True)
    if finalized_table.finished_loads():
        verdicts = verdicts.join(finalized_table.read(), "object_key", "left_anti")
    return runtime.append_batches(
        verdicts,
        open_verdicts_table(listing.sparkSession, output_dir),
        trigger_interval,
        "append",
    )


def read_all_verdicts(spark: SparkSession, output_dir: str) -> DataFrame:
    return (
        open_verdicts_table(spark, output_dir)
        .read()
        .union(open_verdicts_table(spark, output_dir, at_end=True).read())
    )


def finalize_reconciliation(
    listing: DataFrame, output_dir: str, layout: Layout = DEFAULT_LAYOUT
) -> None:
    """Permanently mark pending keys as overdue, since the watermark stops advancing once both streams end."""
    spark = listing.sparkSession
    log_objects = listing.filter(layout.is_log_key(col("object_key")))
    overdue = log_objects.join(
        read_all_verdicts(spark, output_dir), "object_key", "left_anti"
    ).withColumns({"status": lit("overdue"), "wait_seconds": lit(None).cast("bigint")})
    open_verdicts_table(spark, output_dir, at_end=True).append(overdue)
