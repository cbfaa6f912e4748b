"""Compaction of many small log files into a few large gzip envelopes, preserving the folder layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    format_string,
    lit,
    pmod,
    regexp_replace,
    sort_array,
    when,
    xxhash64,
)

from auditloom import storage
from auditloom.functions.json_text import allow_duplicate_keys
from auditloom.functions.paths import DEFAULT_LAYOUT, PROCESSED_SUFFIX, Layout
from auditloom.sinks.files import write_files
from auditloom.sources import envelopes, folders
from auditloom.sources.gzip_files import unzip

TARGET_BYTES = 32 * 2**20

_PART_PATH = "%s/compacted-%05d.json.gz"
_PART_PATTERN = r"/compacted-\d+\.json\.gz\z"


def _folder() -> Column:
    return regexp_replace("file_path", r"/[^/]*\z", "").alias("folder")


def _wrap_in_envelope(elements: Column) -> Column:
    return concat(lit('{"Records":['), elements, lit("]}"))


def _assign_output_parts(inputs: DataFrame, target_bytes: int) -> DataFrame:
    """Hash-partition each folder's files into parts of about `target_bytes` to avoid oversized groups."""
    # Join only the folders that need multiple parts. There are usually few enough to broadcast.
    part_counts = inputs.groupBy("folder").agg(
        ceil(F.sum("size_bytes") / target_bytes).alias("part_count")
    )
    large_folders = storage.materialize(part_counts.filter(col("part_count") > 1))
    part = pmod(xxhash64("file_path"), coalesce("part_count", lit(1)))
    return inputs.join(large_folders, "folder", "left").withColumn("part", part)


def _build_output_files(inputs: DataFrame, target_bytes: int) -> DataFrame:
    """Return one row per output file, with its `file_path`, `elements` and input statistics."""
    allow_duplicate_keys(inputs)
    record_count = col("record_count")
    files = envelopes.with_record_count(_assign_output_parts(inputs, target_bytes))
    files = files.withColumn(
        "elements", when(record_count > 0, envelopes.elements_text())
    )
    parts = files.groupBy("folder", "part").agg(
        count(record_count).alias("input_files"),
        count_if(record_count.isNull()).alias("skipped_files"),
        F.sum("size_bytes").alias("input_bytes"),
        array_join(sort_array(collect_list("elements")), ",").alias("elements"),
    )
    return parts.withColumn("file_path", format_string(_PART_PATH, "folder", "part"))


def _truncate_stale_parts(write_results: DataFrame, root: str) -> None:
    """Overwrite part files left over from an earlier run with empty envelopes."""
    parts = folders.read_files(write_results.sparkSession, root).filter(
        col("file_path").rlike(_PART_PATTERN)
    )
    stale = parts.join(write_results.filter("stored"), "file_path", "left_anti")
    write_files(
        stale,
        root,
        col("file_path"),
        _wrap_in_envelope(lit("")),
        keep=[],
        compress=True,
    )


def _count_written_records(write_results: DataFrame, root: str) -> DataFrame:
    stored = write_results.filter("stored")
    file_count, text_bytes = stored.agg(count("*"), F.sum("input_bytes")).first()
    paths = folders.repartition_by_read_cost(
        stored.select("file_path"), file_count, text_bytes or 0
    )
    files = unzip(
        paths.withColumn("gz_bytes", folders.content(write_results.sparkSession, root))
    )
    records = envelopes.explode_texts(
        files.select(_folder(), "json_text"), "folder", event_id="eventID"
    )
    return records.groupBy("folder").agg(
        count("*").alias("record_count"),
        count_distinct("event_id").alias("unique_event_ids"),
    )


def compact(
    processed_files: DataFrame,
    root: str,
    target_bytes: int = TARGET_BYTES,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Compact each day folder into files of about `target_bytes` (uncompressed) under `root`.

    Overwrites any earlier run and preserves every array element. Returns each folder's
    input file counts and the record counts read back from its new files.
    """
    path, folder = col("file_path"), col("folder")
    inputs = processed_files.filter(
        layout.log_day(path, PROCESSED_SUFFIX).isNotNull()
    ).select("*", _folder())
    is_rerun = storage.exists(inputs.sparkSession, root)
    content = when(col("input_files") > 0, _wrap_in_envelope(col("elements")))
    keep_cols = ["folder", "file_path", "input_files", "skipped_files", "input_bytes"]
    write_results = write_files(
        _build_output_files(inputs, target_bytes),
        root,
        path,
        content,
        keep_cols,
        compress=True,
    )
    if is_rerun:
        _truncate_stale_parts(write_results, root)

    file_counts = write_results.groupBy(folder).agg(
        *(F.sum(name).alias(name) for name in ("input_files", "skipped_files"))
    )
    return (
        file_counts.join(
            storage.materialize(_count_written_records(write_results, root)),
            "folder",
            "left",
        )
        .fillna(0)
        .select(
            layout.account(folder).alias("account_id"),
            layout.region(folder).alias("aws_region"),
            layout.leading_day(folder).alias("log_day"),
            "input_files",
            "skipped_files",
            "record_count",
            "unique_event_ids",
        )
    )
