"""Ingestion of logs from the object store into the raw and processed folders, with integrity reporting."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, struct, when

from auditloom import storage
from auditloom.archive import reconciliation
from auditloom.archive.listing import is_selected
from auditloom.functions.paths import DEFAULT_LAYOUT, Layout, processed_path
from auditloom.functions.text import digest
from auditloom.functions.times import DayRange
from auditloom.operators.key_sets import KeySet
from auditloom.session import run_concurrently
from auditloom.sinks.files import write_files
from auditloom.sinks.reports import REPORTS_DIR, write_json_document, write_json_lines
from auditloom.sources import envelopes, listings
from auditloom.sources.data_folder import has_input, read_stage_tree, tree_path
from auditloom.sources.gzip_files import filter_gzip_files, unzip

REPORT_NAME = "integrity_report.json"
FAILURES_NAME = "integrity_failures"


class IntegrityReport(NamedTuple):
    progress: DataFrame  # materialized, one row per object key
    summary: DataFrame  # the report's metrics


def write_integrity_report(progress: DataFrame, output_dir: str) -> IntegrityReport:
    """Write `reports/integrity_report.json` for rows like those of `reconciliation.stages`.

    The pass that stores the rows also counts them. There may be any number
    of failed keys, so they go beside the report as JSON lines.
    """
    reports_dir = storage.join(output_dir, REPORTS_DIR)
    count_exprs = reconciliation.integrity_counts()
    progress, counts = storage.materialize_with_metrics(progress, **count_exprs)
    write_json_lines(
        reconciliation.get_failed_stages(progress),
        storage.join(reports_dir, FAILURES_NAME),
    )
    count_cols = (lit(counts[name]).cast("bigint").alias(name) for name in count_exprs)
    summary = reconciliation.integrity_summary(
        progress.sparkSession.range(1, numPartitions=1).select(*count_cols)
    )
    metric_names = [
        name for name in summary.columns if name not in ("status", "issues_found")
    ]
    processed_count = col("validated_json_files").alias("total_files_processed")
    report = summary.select(
        current_timestamp().alias("timestamp"),
        struct(*metric_names, lit(FAILURES_NAME).alias("failed_keys_in")).alias(
            "validation_result"
        ),
        struct("status", processed_count, "issues_found").alias("summary"),
    )
    write_json_document(report, reports_dir, REPORT_NAME)
    return IntegrityReport(progress, summary)


def _select_keys_and_files(
    listing: DataFrame, raw_files: DataFrame, key_filter: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the matching keys with their listed `size_bytes`, and their files with `actual_size` and `gz_bytes`."""
    keys = listing.filter(key_filter).select("object_key", "size_bytes")
    files = raw_files.select("file_path", "size_bytes", "gz_bytes").toDF(
        "object_key", "actual_size", "gz_bytes"
    )
    return keys, files.filter(key_filter)


def _filter_listed_files(files: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep only the files listed in `keys`.

    Joining the full listing would shuffle all file contents, so this anti-joins
    the unlisted paths, which are broadcast as long as there are few of them.
    """
    unlisted = storage.materialize(
        files.select("object_key").join(keys, "object_key", "left_anti")
    )
    return files.join(unlisted, "object_key", "left_anti")


def _save_listing(listing: DataFrame, key_filter: Column, output_dir: str) -> None:
    """Save the listing of matching keys for later checks, unless a full listing was supplied in the data folder."""
    spark = listing.sparkSession
    if listings.is_saved(spark, output_dir) or not has_input(
        spark, output_dir, "store_listing"
    ):
        listings.save(listing, output_dir, covering=key_filter)


def download(
    listing: DataFrame,
    store_files: DataFrame,
    days: DayRange,
    output_dir: str,
    prefix: str | None = None,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Copy the listed logs for `days` to `raw/`, skipping files that already exist with the listed size.

    Returns each selected key's outcome: 'kept', 'copied', 'size_mismatch' if the copy's size
    differs from the listing, 'missing' if the store has no such file, or 'unsafe_path'.
    """
    key = col("object_key")
    key_filter = is_selected(key, days, prefix, layout)
    _save_listing(listing, key_filter, output_dir)
    selected, files = _select_keys_and_files(listing, store_files, key_filter)
    existing = read_stage_tree(
        listing.sparkSession, output_dir, "raw_files", days
    ).select(
        col("file_path").alias("object_key"), "size_bytes", lit(True).alias("is_kept")
    )
    selected = storage.materialize(
        selected.join(existing, ["object_key", "size_bytes"], "left")
    )
    pending = KeySet(selected.filter(col("is_kept").isNull()), "object_key").matching(
        files
    )
    root = tree_path(output_dir, "raw_files")
    write_results = write_files(
        pending, root, key, col("gz_bytes"), keep=["object_key", "actual_size"]
    )
    outcome = (
        when(col("is_kept"), "kept")
        .when(col("stored").isNull(), "missing")
        .when(~col("stored"), "unsafe_path")
        .when(col("actual_size") != col("size_bytes"), "size_mismatch")
        .otherwise("copied")
    )
    return selected.join(write_results, "object_key", "left").select(
        key, "size_bytes", outcome.alias("outcome")
    )


def ingest(
    listing: DataFrame,
    raw_files: DataFrame,
    days: DayRange,
    output_dir: str,
    prefix: str | None = None,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Check, decompress and validate the listed logs for `days`, write them to `processed/`, and report on integrity.

    Returns each selected key's status at each stage. Bad files do not fail the run, and reruns are idempotent.
    """
    key = col("object_key")
    key_filter = is_selected(key, days, prefix, layout)
    selected, files = _select_keys_and_files(listing, raw_files, key_filter)
    setup_jobs = [
        lambda: _filter_listed_files(files, selected),
        lambda: _save_listing(listing, key_filter, output_dir),
    ]
    downloads, _ = run_concurrently(listing.sparkSession, setup_jobs)
    decompressed = unzip(downloads).withColumns(
        {
            "decompressed": col("unzip_error").isNull(),
            "record_count": envelopes.record_count().cast("bigint"),
        }
    )
    write_results = write_files(
        decompressed,
        tree_path(output_dir, "processed_files"),
        processed_path(key),
        col("json_text"),
        keep=["object_key", "actual_size", "decompressed", "record_count"],
        rename_unsafe=True,
    )
    progress = selected.join(write_results, "object_key", "left").select(
        key,
        "size_bytes",
        col("actual_size").isNotNull().alias("downloaded"),
        col("actual_size").eqNullSafe(col("size_bytes")).alias("validated"),
        coalesce("decompressed", lit(False)).alias("decompressed"),
        col("record_count").isNotNull().alias("json_valid"),
        "record_count",
        when(col("decompressed"), processed_path(key)).alias("processed_path"),
    )
    return write_integrity_report(progress, output_dir).progress.drop("size_bytes")


def _compute_text_digests(processed_files: DataFrame) -> DataFrame:
    return processed_files.select(
        col("file_path").alias("processed_path"),
        digest(col("json_text")).alias("found"),
    )


def resume(
    raw_files: DataFrame, output_dir: str, fallback_files: DataFrame | None = None
) -> DataFrame:
    """Write the decompressed files that are missing from `processed/` or whose content differs.

    `fallback_files` are processed files treated as already present, unless the folder has the same path.
    Returns each gzip file's outcome: 'failed', 'written', 'kept' or 'rewritten'.
    Only paths and digests are joined, and only the files that need writing are read again.
    """
    existing = _compute_text_digests(
        read_stage_tree(raw_files.sparkSession, output_dir, "processed_files")
    )
    if fallback_files is not None:
        merged = existing.join(
            _compute_text_digests(fallback_files).toDF("processed_path", "older"),
            "processed_path",
            "full",
        )
        existing = merged.select(
            "processed_path", coalesce("found", "older").alias("found")
        )
    downloads = filter_gzip_files(raw_files).select("file_path", "gz_bytes")
    target = processed_path(col("file_path"))
    expected = unzip(downloads).select(
        "file_path",
        target.alias("processed_path"),
        digest(col("json_text")).alias("text_sha256"),
    )
    outcome = (
        when(col("text_sha256").isNull(), "failed")
        .when(col("found").isNull(), "written")
        .when(col("found") == col("text_sha256"), "kept")
        .otherwise("rewritten")
    )
    compared = expected.join(existing, "processed_path", "left").withColumn(
        "outcome", outcome
    )
    outcomes = storage.materialize(
        compared.select("file_path", "processed_path", "outcome", "text_sha256")
    )
    pending = KeySet(
        outcomes.filter(col("outcome").isin("written", "rewritten")), "file_path"
    )
    if pending.size:
        root = tree_path(output_dir, "processed_files")
        write_files(
            unzip(pending.matching(downloads)),
            root,
            target,
            col("json_text"),
            keep=[],
            rename_unsafe=True,
        )
    return outcomes
