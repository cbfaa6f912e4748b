"""Reconcile the object store listing with the downloaded and processed files.

File contents are reduced to a size, hash or validation result before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    lower,
    try_divide,
    when,
)

from auditloom.archive.listing import validate_requests, with_request_totals
from auditloom.functions.events import matching_condition_names
from auditloom.functions.paths import DEFAULT_LAYOUT, Layout, source_key
from auditloom.functions.text import digest
from auditloom.operators.groups import aggregate_by, with_group_aggregates
from auditloom.sources import envelopes
from auditloom.storage import materialize


def _log_keys(listing: DataFrame, layout: Layout) -> DataFrame:
    return listing.filter(layout.is_log_key(col("object_key"))).select(
        "object_key", "size_bytes"
    )


def reconcile_download_sizes(
    listing: DataFrame, raw_files: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Compare each log's listed and downloaded sizes and classify it as 'missing', 'size_mismatch' or 'ok'."""
    expected = _log_keys(listing, layout).toDF("object_key", "expected_size")
    actual = raw_files.select("file_path", "size_bytes").toDF(
        "object_key", "actual_size"
    )
    verdict = (
        when(col("actual_size").isNull(), "missing")
        .when(col("actual_size") != col("expected_size"), "size_mismatch")
        .otherwise("ok")
    )
    return expected.join(actual, "object_key", "left").withColumn("verdict", verdict)


def reconcile_checksums(
    raw_files: DataFrame, listing: DataFrame, algorithm: str = "sha256"
) -> DataFrame:
    """Verify each download against the listing's `checksum_<algorithm>` and count the files with the same hash.

    The comparison falls back to SHA-256 if the listing has no checksum column for `algorithm`.
    """
    comparison_algorithm = (
        algorithm if f"checksum_{algorithm}" in listing.columns else "sha256"
    )
    content = col("gz_bytes")
    actual_checksums = materialize(
        raw_files.select(
            "file_path",
            digest(content, algorithm).alias(algorithm),
            digest(content, comparison_algorithm).alias("actual"),
        )
    )
    expected_checksums = listing.select(
        col("object_key").alias("file_path"),
        lower(f"checksum_{comparison_algorithm}").alias("expected"),
        lit(True).alias("is_listed"),
    )
    verdict = (
        when(col("is_listed").isNull(), "unlisted")
        .when(col("expected").isNull(), "no_checksum")
        .when(col("expected") == col("actual"), "ok")
        .otherwise("mismatch")
    )
    joined = with_group_aggregates(
        actual_checksums, aggregate_by(algorithm, copies=count("*"))
    ).join(expected_checksums, "file_path", "left")
    return joined.select("file_path", algorithm, verdict.alias("verdict"), "copies")


def get_stage_progress(
    listing: DataFrame,
    raw_files: DataFrame,
    processed_files: DataFrame,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return the `downloaded`, `decompressed` and `json_valid` stage flags for each listed log."""
    downloaded_files = raw_files.select(
        col("file_path").alias("object_key"), lit(True).alias("downloaded")
    )
    decompressed_files = envelopes.filter_json_files(processed_files).select(
        source_key(col("file_path")).alias("object_key"),
        lit(True).alias("decompressed"),
        envelopes.record_count().isNotNull().alias("json_valid"),
    )
    keys = _log_keys(listing, layout)
    return (
        keys.join(downloaded_files, "object_key", "left")
        .join(decompressed_files, "object_key", "left")
        .fillna(False)
    )


def _failure_conditions() -> dict[str, Column]:
    downloaded = col("downloaded")
    decompressed = col("decompressed")
    return {
        "download": ~downloaded,
        "decompression": downloaded & ~decompressed,
        "validation": decompressed & ~col("json_valid"),
    }


def get_failed_stages(progress: DataFrame) -> DataFrame:
    """Build the retry list from `get_stage_progress` output: one row per object key and failed stage."""
    return progress.select(
        "object_key",
        explode(matching_condition_names(_failure_conditions())).alias("failed_stage"),
        "size_bytes",
    )


def _outcome_columns(total_column: str) -> dict[str, Column]:
    """Derive `success_rate` and `status` from `decompressed_files` and the listed file count in `total_column`."""
    rate = coalesce(try_divide(100 * col("decompressed_files"), total_column), lit(0.0))
    status = (
        when(rate == 100, "SUCCESS")
        .when(rate > 0, "PARTIAL_SUCCESS")
        .otherwise("FAILURE")
    )
    return {"success_rate": rate, "status": status}


def integrity_counts() -> dict[str, Column]:
    """Return aggregate expressions that count passed and failed files per stage in `get_stage_progress` output."""
    failure_counts = {
        f"failed_{stage}s": count_if(condition)
        for stage, condition in _failure_conditions().items()
    }
    return {
        "total_s3_files": count("*"),
        "downloaded_files": count_if("downloaded"),
        "decompressed_files": count_if("decompressed"),
        "validated_json_files": count_if("json_valid"),
        **failure_counts,
        "issues_found": sum(failure_counts.values()),
    }


def integrity_summary(counts: DataFrame) -> DataFrame:
    """Add the success rate and the status to a row of `integrity_counts`."""
    return counts.withColumns(_outcome_columns("total_s3_files"))


def request_progress(
    requests: DataFrame, progress: DataFrame, bucket: str
) -> DataFrame:
    """Aggregate `get_stage_progress` output into stage counts, success rate and status per valid fetch request."""
    metrics = {
        "listed_files": lit(1),
        "downloaded_files": col("downloaded").cast("int"),
        "decompressed_files": col("decompressed").cast("int"),
        "validated_json_files": col("json_valid").cast("int"),
    }
    valid_requests = validate_requests(requests, bucket).filter(col("status") == "ok")
    counts = with_request_totals(valid_requests, progress, metrics).select(
        "fetch_id", *metrics
    )
    return counts.withColumns(_outcome_columns("listed_files"))


def find_orphan_files(
    listing: DataFrame, raw_files: DataFrame, processed_files: DataFrame
) -> DataFrame:
    """Find downloaded and processed files with no matching object in the listing."""
    path = col("file_path")
    raw = raw_files.select(
        lit("raw").alias("folder_name"), path, path.alias("expected_key"), "size_bytes"
    )
    files = raw.union(
        processed_files.select(lit("processed"), path, source_key(path), "size_bytes")
    )
    # Salt null join keys to avoid skew. They still never match, as no object key is empty or ends in NUL.
    join_key = coalesce("expected_key", concat(path, lit("\x00")))
    return files.join(listing, join_key == col("object_key"), "left_anti")
