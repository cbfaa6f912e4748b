"""Streaming jobs exposed as saved queries over a data folder.

Each query processes the available input files, `files_per_batch` at a time or all
at once, and returns its persisted result. Rerunning with the same `output_dir`
resumes from the checkpoint. Records are read from the `audit_records` table,
falling back to the folder's landing table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditloom.functions.paths import TRAIL_FOLDER, Layout
from auditloom.sources import landed
from auditloom.sources.data_folder import has_table, read_listing, read_table
from auditloom.storage import resolve_output_folder
from auditloom.streaming import files, monitors
from auditloom.streaming.inputs import (
    get_journal_path,
    stream_landed,
    stream_listing,
    stream_raw_files,
    stream_records,
)
from auditloom.streaming.runtime import await_all

# Files per batch when processing a backlog, which limits the work lost on interruption. Alerts and reconciliation
# default to a single batch instead: they require ordered batches, and a backfill may arrive out of order.
BACKLOG_FILES = 10_000


def stream_land_log_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = BACKLOG_FILES,
) -> DataFrame:
    """Ingest new gzip logs exactly once and report each file's outcome."""
    target_dir = resolve_output_folder(spark, output_dir, "stream-landing")
    raw_files = stream_raw_files(
        spark, data_dir, get_journal_path(target_dir, "landing"), files_per_batch
    )
    await_all(files.start_landing(raw_files, target_dir))
    return files.summarize_file_outcomes(landed.open_table(spark, target_dir))


def monitor_log_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest new gzip logs from a folder and raise alerts from the landing table, each with its source file.

    The other record streams and all investigations can then use `output_dir` as their data folder.
    """
    target_dir = resolve_output_folder(spark, output_dir, "monitor")
    raw_files = stream_raw_files(
        spark,
        data_dir,
        get_journal_path(target_dir, "landing"),
        files_per_batch,
        in_order=True,
    )
    await_all(files.start_landing(raw_files, target_dir))
    await_all(monitors.start_file_alerts(stream_landed(spark, target_dir), target_dir))
    return monitors.file_alerts_table(spark, target_dir).read()


def stream_download_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    streams_ended: bool = False,
    trail_folder: str = TRAIL_FOLDER,
) -> DataFrame:
    """Reconcile new store objects with completed downloads and flag those that are overdue.

    Objects still within their deadline stay pending until the next run, or are marked overdue if `streams_ended`.
    """
    target_dir = resolve_output_folder(spark, output_dir, "stream-downloads")
    layout = Layout(trail_folder)
    objects = stream_listing(
        spark, data_dir, get_journal_path(target_dir, "objects"), files_per_batch
    )
    downloads = stream_raw_files(
        spark,
        data_dir,
        get_journal_path(target_dir, "downloads"),
        files_per_batch,
        in_order=True,
    )
    await_all(files.start_reconciliation(objects, downloads, target_dir, layout=layout))
    if streams_ended:
        has_listing_table = has_table(spark, data_dir, "store_listing")
        listing = (
            read_table(spark, data_dir, "store_listing")
            if has_listing_table
            else read_listing(spark, data_dir)
        )
        files.finalize_reconciliation(listing, target_dir, layout)
    return files.read_all_verdicts(spark, target_dir)


def stream_hourly_timeline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = BACKLOG_FILES,
) -> DataFrame:
    """Update the hourly timeline incrementally, counting late-arriving records separately."""
    target_dir = resolve_output_folder(spark, output_dir, "stream-timeline")
    await_all(
        *monitors.start_hourly_timeline(
            stream_records(spark, data_dir, files_per_batch), target_dir
        )
    )
    return monitors.open_timeline_table(spark, target_dir).read().drop("month")


def stream_security_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Raise one alert per privilege escalation, data read or denied call, deduplicating redeliveries."""
    target_dir = resolve_output_folder(spark, output_dir, "stream-alerts")
    await_all(
        monitors.start_security_alerts(
            stream_records(spark, data_dir, files_per_batch, in_order=True), target_dir
        )
    )
    return monitors.alerts_table(spark, target_dir).read()


def stream_anomalous_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = BACKLOG_FILES,
) -> DataFrame:
    """Detect source IPs that exceed the daily event count or region count threshold."""
    target_dir = resolve_output_folder(spark, output_dir, "stream-sources")
    await_all(
        monitors.start_anomalous_sources(
            stream_records(spark, data_dir, files_per_batch), target_dir
        )
    )
    return monitors.open_sources_table(spark, target_dir).read()


def stream_user_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = BACKLOG_FILES,
) -> DataFrame:
    """Maintain each user's running totals and latest IP address."""
    target_dir = resolve_output_folder(spark, output_dir, "stream-users")
    await_all(
        monitors.start_user_activity(
            stream_records(spark, data_dir, files_per_batch), target_dir
        )
    )
    return monitors.open_users_table(spark, target_dir).read()


def stream_watch_list_hits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = BACKLOG_FILES,
) -> DataFrame:
    """Count watch list hits on IP addresses and access keys, per indicator and day."""
    target_dir = resolve_output_folder(spark, output_dir, "stream-hits")
    records = stream_records(spark, data_dir, files_per_batch)
    await_all(
        monitors.start_watch_list_hits(
            records, read_table(spark, data_dir, "watch_indicators"), target_dir
        )
    )
    return monitors.open_hits_table(spark, target_dir).read()
