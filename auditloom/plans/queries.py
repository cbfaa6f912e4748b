"""End-to-end jobs, exposed as saved queries over a data folder.

Each job writes under `output_dir`, which defaults to a new directory in the shared
folder. Date ranges are inclusive and in UTC. `trail_folder` is the provider's path
segment between the account and the region.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from auditloom import storage
from auditloom.archive import digests, reconciliation
from auditloom.functions.paths import TRAIL_FOLDER, Layout
from auditloom.functions.times import DayRange, midnight, parse_day
from auditloom.investigations import catalog, estimates
from auditloom.plans import (
    analysis,
    compaction,
    ingest,
    inventory,
    landing,
    merging,
    profiling,
    retention,
    scanning,
    tables,
)
from auditloom.sinks.reports import write_table
from auditloom.sources import data_folder, envelopes, landed, listings, time_spans
from auditloom.sources.data_folder import (
    read_events,
    read_log_texts,
    read_processed_files,
    read_raw_files,
    read_table,
)
from auditloom.storage import resolve_output_folder


def inventory_log_bucket(
    spark: SparkSession,
    bucket: str,
    output_dir: str | None = None,
    earlier_listing: str | None = None,
) -> DataFrame:
    """Save a bucket listing with checksums for the archive checks, and report added, changed and removed objects.

    `earlier_listing` is the baseline: a Parquet table or a data folder with a listing. It defaults to the
    latest listing saved in `output_dir`, falling back to the listing table stored alongside the files.
    """
    bucket = data_folder.resolve_source_path(bucket)
    target = resolve_output_folder(spark, output_dir, "inventory")
    if earlier_listing and data_folder.has_listing(spark, earlier_listing):
        baseline = data_folder.read_listing(spark, earlier_listing)
    elif earlier_listing:
        baseline = spark.read.parquet(earlier_listing)
    elif data_folder.has_table(
        spark, bucket, "store_listing"
    ) and not listings.is_saved(spark, target):
        baseline = read_table(spark, bucket, "store_listing")
    else:
        baseline = listings.read_latest(spark, target)
    return inventory.update_inventory(
        data_folder.read_objects(spark, bucket), baseline, target
    )


def download_log_files(
    spark: SparkSession,
    source: str,
    start: str,
    end: str | None = None,
    prefix: str | None = None,
    output_dir: str | None = None,
    trail_folder: str = TRAIL_FOLDER,
) -> DataFrame:
    """Download a date range of logs to the raw folder, validating sizes and skipping completed files.

    `prefix` defaults to all accounts and regions, and `end` defaults to `start`.
    The listing of the selected logs is saved for the archive checks.
    """
    date_range = DayRange.of(start, end)
    target = resolve_output_folder(spark, output_dir, "download")
    listing, store_files = data_folder.read_source(
        spark, data_folder.resolve_store_path(spark, source), prefix, date_range
    )
    return ingest.download(
        listing, store_files, date_range, target, prefix, Layout(trail_folder)
    )


def ingest_log_archive(
    spark: SparkSession,
    source: str,
    start: str,
    end: str | None = None,
    prefix: str | None = None,
    output_dir: str | None = None,
    trail_folder: str = TRAIL_FOLDER,
) -> DataFrame:
    """Verify, decompress and validate a date range of logs, and write the processed folder and an integrity report.

    `prefix` defaults to all accounts and regions, and `end` defaults to `start`.
    The listing of the selected logs is saved for the archive checks.
    """
    date_range = DayRange.of(start, end)
    target = resolve_output_folder(spark, output_dir, "ingest")
    listing, raw_files = data_folder.read_source(spark, source, prefix, date_range)
    return ingest.ingest(
        listing, raw_files, date_range, target, prefix, Layout(trail_folder)
    )


def integrity_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trail_folder: str = TRAIL_FOLDER,
) -> DataFrame:
    """Reconcile the listing with the downloaded and processed files, and write the JSON report."""
    progress = reconciliation.get_stage_progress(
        *data_folder.read_all_stages(spark, data_dir), Layout(trail_folder)
    )
    return ingest.write_integrity_report(
        progress, resolve_output_folder(spark, output_dir, "integrity")
    ).summary


def verify_digest_chain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trail_folder: str = TRAIL_FOLDER,
) -> DataFrame:
    """Verify the digest chain backwards from its sealed hashes, and report modified or deleted logs and digests."""
    return digests.verify_chain(
        read_table(spark, data_dir, "digest_files"),
        data_folder.read_listing(spark, data_dir),
        data_folder.read_stage(spark, data_dir, "raw_files"),
        resolve_output_folder(spark, output_dir, "digests"),
        Layout(trail_folder),
    )


def resume_interrupted_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resume interrupted decompression: keep complete files, rewrite partial ones and write missing ones.

    Directory trees are updated in place. Input tables are not modified; instead,
    files that supersede their rows are written to `<output_dir>/processed`.
    """
    raw_files = read_raw_files(spark, data_dir)
    has_tables = any(
        data_folder.has_table(spark, data_dir, stage)
        for stage in data_folder.BODY_COLUMNS
    )
    if output_dir is None and not has_tables:
        return ingest.resume(raw_files, data_dir)
    processed_files = data_folder.read_stage(spark, data_dir, "processed_files")
    return ingest.resume(
        raw_files, resolve_output_folder(spark, output_dir, "resume"), processed_files
    )


def land_events_by_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the gzip logs into a typed event table partitioned by day, and return its daily summary."""
    table = landing.land_new_files(
        read_raw_files(spark, data_dir),
        resolve_output_folder(spark, output_dir, "landing"),
    )
    return landing.daily_summary(landed.events(table))


def index_event_times(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the min and max event time of each processed file. Reruns parse only new and changed files.

    If `output_dir` is the data folder, date range queries use the index to skip files with no events in range.
    """
    files = envelopes.filter_json_files(read_processed_files(spark, data_dir))
    return time_spans.update(
        files, resolve_output_folder(spark, output_dir, "time-spans")
    )


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate required fields, write valid and invalid records separately, and list the invalid ones."""
    return landing.quarantine_invalid_records(
        read_log_texts(spark, data_dir),
        resolve_output_folder(spark, output_dir, "records"),
    )


def compact_log_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_bytes: int = compaction.TARGET_BYTES,
    trail_folder: str = TRAIL_FOLDER,
) -> DataFrame:
    """Compact the small log files of each account, region and day into a few large gzip envelopes."""
    root = storage.join(
        resolve_output_folder(spark, output_dir, "compaction"), "compacted"
    )
    return compaction.compact(
        read_processed_files(spark, data_dir), root, target_bytes, Layout(trail_folder)
    )


def merge_late_deliveries(
    spark: SparkSession,
    data_dir: str,
    cut_days: Sequence[str] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert delivered records in batches into a table that holds the latest version of each event.

    Each delivery date in `cut_days` starts a new batch. The result is independent of these boundaries.
    """
    records = read_events(spark, data_dir, stored=True)
    boundaries = [midnight(day) for day in cut_days]
    events = merging.merge_in_batches(
        records, boundaries, resolve_output_folder(spark, output_dir, "merge")
    )
    return events.select(
        "event_id", *merging.TIE_BREAKERS, "delivered_at", "first_delivered_at"
    )


def create_event_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str = "declared_events",
    output_dir: str | None = None,
) -> DataFrame:
    """Create and load a table with the 17 declared fields, and count the non-null values of each field.

    An existing table is loaded at its current location; a conflicting `output_dir` raises an error.
    """
    location = None
    if output_dir or not tables.get_table_location(spark, table_name):
        location = storage.join(
            resolve_output_folder(spark, output_dir, "event-table"), "declared_events"
        )
    return tables.describe_event_table(
        tables.load_event_table(read_events(spark, data_dir), table_name, location)
    )


def apply_event_retention(
    spark: SparkSession,
    data_dir: str,
    cutoff: str,
    table: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Delete a table's records dated before `cutoff`, except those held as evidence, and return a report.

    A record is evidence if it matches the data folder's watch list or was labelled malicious. `table` is a directory
    of Parquet files. If omitted, the job maintains its own copy of the events in `<output_dir>/retained_events`.
    """
    cutoff_date = parse_day(cutoff)
    target = resolve_output_folder(spark, output_dir, "retention")
    indicators, labels = (
        read_table(spark, data_dir, name)
        for name in ("watch_indicators", "triage_labels")
    )
    if table is None:
        table = storage.join(target, "retained_events")
        retention.store_records(read_events(spark, data_dir), table)
    elif storage.paths_overlap(
        spark, table, data_folder.table_path(data_dir, "audit_records")
    ):
        raise ValueError(
            f"{table} holds the input records; retention applies to a table stored from them"
        )
    return retention.apply_retention(table, cutoff_date, indicators, labels, target)


def daily_activity_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write event, error and distinct user counts per day, account and service, with subtotals."""
    path = storage.join(
        resolve_output_folder(spark, output_dir, "totals"), "daily_activity_totals"
    )
    return write_table(
        tables.compute_activity_totals(read_events(spark, data_dir)), path
    )


def rolling_distinct_sources(
    spark: SparkSession,
    data_dir: str,
    period_days: int = 7,
    output_dir: str | None = None,
    refresh: bool = True,
) -> DataFrame:
    """Write daily sketches per region, and estimate distinct IP addresses and access keys over a rolling window.

    If `refresh` is false, the existing sketches in `output_dir` are reused and no events are read.
    """
    path = storage.join(
        resolve_output_folder(spark, output_dir, "sketches"), "daily_sketches"
    )
    if refresh:
        sketches = write_table(
            estimates.daily_sketches(read_events(spark, data_dir)), path
        )
    else:
        sketches = spark.read.parquet(path)
    return estimates.rolling_estimates(sketches, period_days)


def flatten_log_files(
    spark: SparkSession, data_dir: str, view_name: str = "log_records"
) -> DataFrame:
    """Flatten all JSON log files into a view with one row per record: its declared fields and the raw record."""
    return analysis.register_flat_view(read_log_texts(spark, data_dir), view_name)


def scan_mixed_log_folder(
    spark: SparkSession,
    root: str,
    view_name: str = "scanned_events",
    unique_events: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Register all plain and gzip logs under `root` as one view, and count gzip-only events per account and day.

    If `unique_events` is set, the view is deduplicated by event ID. The counts always cover all records.
    """
    files = data_folder.read_mixed_texts(spark, root)
    return scanning.scan(
        files,
        view_name,
        resolve_output_folder(spark, output_dir, "scan"),
        unique_events,
    )


def date_range_analysis(
    spark: SparkSession,
    data_dir: str,
    start: str,
    end: str | None = None,
    allow_missing_days: bool = False,
    export_csv: bool = False,
    output_dir: str | None = None,
    trail_folder: str = TRAIL_FOLDER,
) -> DataFrame:
    """Check a date range for missing days, then write the overview, service, rare call and timeline reports.

    The job fails if any day has no log files, unless `allow_missing_days` is set.
    """
    date_range = DayRange.of(start, end)
    return analysis.analyse_range(
        *data_folder.read_both_stages(spark, data_dir),
        date_range,
        resolve_output_folder(spark, output_dir, "analysis"),
        allow_missing_days,
        export_csv,
        Layout(trail_folder),
        indexed_in=data_dir,
    )


def data_profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report file, byte, day and event counts for the processed folder, with averages per file and day."""
    return profiling.profile_folder(
        read_log_texts(spark, data_dir),
        resolve_output_folder(spark, output_dir, "profile"),
    )


def run_template_catalog(
    spark: SparkSession,
    data_dir: str,
    start: str,
    end: str | None = None,
    name: str | None = None,
    category: str | None = None,
    ip_address: str | None = None,
    username: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run one template, one category or all ten templates over a date range, write the results and count their rows."""
    templates = catalog.select_templates(name, category)
    events = read_events(spark, data_dir, DayRange.of(start, end), stored=True)
    target = resolve_output_folder(spark, output_dir, "templates")
    return analysis.run_templates(
        events, templates, target, ip_address=ip_address, username=username
    )


def export_latest_events_csv(
    spark: SparkSession,
    data_dir: str,
    start: str,
    end: str | None = None,
    count: int = 1000,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the latest events of a date range as a CSV report."""
    date_range = DayRange.of(start, end)
    target = resolve_output_folder(spark, output_dir, "export")
    return analysis.export_latest(
        read_events(spark, data_dir, date_range, stored=True), date_range, target, count
    )
