"""Expose plain and gzip log files in any directory layout as a single view of events."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, row_number, struct, when

from auditloom import storage
from auditloom.archive import quality
from auditloom.functions.paths import RAW_SUFFIX
from auditloom.functions.times import utc_day
from auditloom.investigations import adhoc
from auditloom.sinks.reports import REPORTS_DIR, write_table
from auditloom.sources import envelopes

log = logging.getLogger(__name__)


def deduplicate_by_event_id(events: DataFrame) -> DataFrame:
    """Keep the first record per event ID, ordered by file path and record index, and all records without an ID."""
    position = struct("file_path", "record_index")
    window = Window.partitionBy(
        "event_id", when(col("event_id").isNull(), position)
    ).orderBy(position)
    return (
        events.withColumn("copy", row_number().over(window))
        .filter("copy = 1")
        .drop("copy")
    )


def count_by_file_format(events: DataFrame) -> DataFrame:
    """Count records by account, day and file format, along with the events found only in gzip files."""
    is_gzip = col("file_path").endswith(RAW_SUFFIX)
    has_id = col("event_id").isNotNull()
    by_event = events.groupBy(
        "recipient_account_id", utc_day("event_time").alias("event_date"), "event_id"
    ).agg(count_if(is_gzip).alias("zipped"), count_if(~is_gzip).alias("plain"))
    return by_event.groupBy("recipient_account_id", "event_date").agg(
        F.sum("zipped").alias("gzip_records"),
        F.sum("plain").alias("plain_records"),
        count("event_id").alias("unique_events"),
        count_if(has_id & (col("plain") == 0)).alias("gzip_only_events"),
        F.sum(when(has_id, 0).otherwise(col("zipped") + col("plain"))).alias(
            "unidentified_records"
        ),
    )


def scan(
    files: DataFrame, view_name: str, output_dir: str, unique_events: bool = False
) -> DataFrame:
    """Offer the files' records as a view, list the skipped files in `reports/unreadable_files`, and `count_by_form`."""
    events = envelopes.parse_events(files)
    adhoc.register_view(
        deduplicate_by_event_id(events) if unique_events else events, view_name
    )
    report_path = storage.join(output_dir, REPORTS_DIR, "unreadable_files")
    if skipped_count := write_table(
        quality.unreadable_files(files), report_path
    ).count():
        log.warning(
            "Skipped %d unreadable files; they are listed in %s",
            skipped_count,
            report_path,
        )
    return count_by_file_format(events)
