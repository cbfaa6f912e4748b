"""Saved queries that run the archive checks on a data folder.

Date ranges refer to day folders and are inclusive. A `start` without an `end` selects only that day.
`trail_folder` is the provider-specific path segment between the account and the region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditloom.archive import (
    coverage,
    listing,
    profile,
    quality,
    reconciliation,
    undeclared,
)
from auditloom.functions.paths import TRAIL_FOLDER, Layout
from auditloom.functions.times import DayRange
from auditloom.sources.data_folder import (
    read_all_stages,
    read_both_stages,
    read_listing,
    read_log_texts,
    read_processed_files,
    read_raw_files,
    read_stage,
    read_table,
)
from auditloom.sources.envelopes import filter_json_files


def list_log_objects(
    spark: SparkSession,
    data_dir: str,
    start: str,
    end: str | None = None,
    prefix: str | None = None,
    trail_folder: str = TRAIL_FOLDER,
) -> DataFrame:
    """Build a download manifest of the gzip logs in a date range, optionally filtered by prefix.

    `data_dir` may be the bucket itself.
    """
    days = DayRange.of(start, end)
    return listing.build_manifest(
        read_listing(spark, data_dir, prefix, days), days, prefix, Layout(trail_folder)
    )


def plan_fetch_requests(spark: SparkSession, data_dir: str, bucket: str) -> DataFrame:
    """Validate each fetch request and compute its day, object and byte counts."""
    return listing.plan_requests(
        read_table(spark, data_dir, "fetch_requests"),
        read_listing(spark, data_dir),
        bucket,
    )


def fetch_request_progress(
    spark: SparkSession, data_dir: str, bucket: str, trail_folder: str = TRAIL_FOLDER
) -> DataFrame:
    """Report per-stage file counts, success rate and status for each valid fetch request."""
    progress = reconciliation.get_stage_progress(
        *read_all_stages(spark, data_dir), Layout(trail_folder)
    )
    return reconciliation.request_progress(
        read_table(spark, data_dir, "fetch_requests"), progress, bucket
    )


def validate_object_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each object key and file name is safe to use as a local path."""
    return listing.validate_keys(read_listing(spark, data_dir))


def verify_download_sizes(
    spark: SparkSession, data_dir: str, trail_folder: str = TRAIL_FOLDER
) -> DataFrame:
    """Compare listed and downloaded log sizes to find missing or truncated files."""
    objects = read_listing(spark, data_dir)
    raw_files = read_raw_files(spark, data_dir)
    return reconciliation.reconcile_download_sizes(
        objects, raw_files, Layout(trail_folder)
    )


def verify_checksums(
    spark: SparkSession, data_dir: str, algorithm: str = "sha256"
) -> DataFrame:
    """Verify each download against the object store's checksum and count the files with the same hash."""
    return reconciliation.reconcile_checksums(
        read_raw_files(spark, data_dir), read_listing(spark, data_dir), algorithm
    )


def failed_files_by_stage(
    spark: SparkSession, data_dir: str, trail_folder: str = TRAIL_FOLDER
) -> DataFrame:
    """Build a retry list of the listed logs that failed download, decompression or validation."""
    return reconciliation.get_failed_stages(
        reconciliation.get_stage_progress(
            *read_all_stages(spark, data_dir), Layout(trail_folder)
        )
    )


def orphan_local_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find downloaded and processed files with no matching object in the listing."""
    return reconciliation.find_orphan_files(*read_all_stages(spark, data_dir))


def validate_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each JSON file's envelope and the required keys of its first record."""
    return quality.envelope_verdicts(read_log_texts(spark, data_dir))


def duplicate_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log files redelivered under another name and count their duplicate records."""
    return quality.find_duplicate_files(read_log_texts(spark, data_dir))


def day_coverage(
    spark: SparkSession,
    data_dir: str,
    start: str,
    end: str | None = None,
    trail_folder: str = TRAIL_FOLDER,
) -> DataFrame:
    """Report whether each day has processed files, only raw files or none, with file counts."""
    days = DayRange.of(start, end)
    return coverage.get_day_coverage(
        *read_both_stages(spark, data_dir, days), days, Layout(trail_folder)
    )


def coverage_gaps_by_trail(
    spark: SparkSession, data_dir: str, trail_folder: str = TRAIL_FOLDER
) -> DataFrame:
    """Find the date ranges to backfill for each account and region."""
    processed_files = read_stage(spark, data_dir, "processed_files")
    return coverage.find_backfill_gaps(
        read_listing(spark, data_dir), processed_files, Layout(trail_folder)
    )


def read_with_raw_fallback(
    spark: SparkSession,
    data_dir: str,
    start: str,
    end: str | None = None,
    trail_folder: str = TRAIL_FOLDER,
) -> DataFrame:
    """Count files and events per day, falling back to raw files for days with no processed files."""
    days = DayRange.of(start, end)
    return coverage.summarize_daily_reads(
        *read_both_stages(spark, data_dir, days), days, Layout(trail_folder)
    )


def daily_file_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and size of processed files per day."""
    return profile.daily_volume(
        filter_json_files(read_processed_files(spark, data_dir))
    )


def archive_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, unreadable files and events directly from the JSON files."""
    return profile.event_count(read_log_texts(spark, data_dir))


def archive_top_services(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Report the top services by event count and the overall total directly from the JSON files."""
    return profile.top_services(read_log_texts(spark, data_dir), count)


def field_presence_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records containing each top-level field, including fields outside the declared schema."""
    return profile.field_presence(read_log_texts(spark, data_dir))


def sampled_structure_profile(
    spark: SparkSession, data_dir: str, sample_files: int = 5, sample_records: int = 10
) -> DataFrame:
    """Estimate the event count, common fields and top sources from a small sample of files."""
    return profile.profile_sampled_files(
        read_log_texts(spark, data_dir), sample_files, sample_records
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each record field appears with each JSON type, to detect new fields and type changes."""
    return profile.schema_drift(read_log_texts(spark, data_dir))


def late_events_by_file_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events in each day folder by how many days late they arrived."""
    return profile.event_lateness(read_log_texts(spark, data_dir))


def error_codes_in_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count error codes per service, including record-level codes."""
    return undeclared.error_codes(read_log_texts(spark, data_dir))


def bytes_read_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum bytes read per bucket, day and source IP address, as an indicator of possible exfiltration."""
    return undeclared.bytes_read(read_log_texts(spark, data_dir))
