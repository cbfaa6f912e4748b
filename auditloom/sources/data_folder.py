"""Readers for the inputs in a data folder.

Each input is a Parquet table, `<name>.parquet`. The two log file stages and the store
may instead be directory trees: `raw/`, `processed/` and `store/`.
A listing saved in the folder by a job takes precedence over both the store table and tree.
The `prefix` and `days` arguments only prune directory traversal; they are not row filters.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from auditloom import storage
from auditloom.functions.paths import processed_path
from auditloom.functions.times import DayRange
from auditloom.operators.key_sets import KeySet
from auditloom.schema import TABLE_SCHEMAS
from auditloom.sinks.loads import BatchLoadTable
from auditloom.sources import envelopes, folders, landed, listings, time_spans
from auditloom.sources.gzip_files import filter_gzip_files, unzip

log = logging.getLogger(__name__)

TREE_NAMES = {
    "store_listing": "store",
    "raw_files": "raw",
    "processed_files": "processed",
}
BODY_COLUMNS = {"raw_files": "gz_bytes", "processed_files": "json_text"}


def table_path(data_dir: str, name: str) -> str:
    return storage.join(data_dir, f"{name}.parquet")


def tree_path(data_dir: str, name: str) -> str:
    return storage.join(data_dir, TREE_NAMES[name])


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return storage.exists(spark, table_path(data_dir, name))


def has_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the input exists in the data folder as a table or a directory tree."""
    return has_table(spark, data_dir, name) or storage.exists(
        spark, tree_path(data_dir, name)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def normalize_stage_table(files: DataFrame, stage: str) -> DataFrame:
    """Add each file's `size_bytes` to the 'raw_files' or 'processed_files' table."""
    return files.withColumn(
        "size_bytes", octet_length(BODY_COLUMNS[stage]).cast("bigint")
    )


def normalize_stage_tree(files: DataFrame, stage: str) -> DataFrame:
    """Project files from a directory tree to the same columns as `normalize_stage_table`."""
    body_field = TABLE_SCHEMAS[stage][BODY_COLUMNS[stage]]
    return files.select(
        "file_path",
        col("content").cast(body_field.dataType).alias(body_field.name),
        "modified_at",
        "size_bytes",
    )


def read_stage_tree(
    spark: SparkSession, data_dir: str, stage: str, days: DayRange | None = None
) -> DataFrame:
    """Read a stage's directory tree, or return an empty DataFrame if it does not exist yet."""
    root = tree_path(data_dir, stage)
    if storage.exists(spark, root):
        return normalize_stage_tree(folders.read_files(spark, root, days=days), stage)
    return normalize_stage_table(
        storage.create_empty_df(spark, TABLE_SCHEMAS[stage]), stage
    )


def read_stage(
    spark: SparkSession, data_dir: str, stage: str, days: DayRange | None = None
) -> DataFrame:
    """Read a stage from its table, falling back to its directory tree. The result is empty if neither exists."""
    if has_table(spark, data_dir, stage):
        return normalize_stage_table(read_table(spark, data_dir, stage), stage)
    return read_stage_tree(spark, data_dir, stage, days)


def _require_any_stage(spark: SparkSession, data_dir: str, *stages: str) -> None:
    if not any(has_input(spark, data_dir, stage) for stage in stages):
        raise FileNotFoundError(
            f"No {' or '.join(TREE_NAMES[stage] for stage in stages)} log files in {data_dir}"
        )


def read_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the downloaded files as `file_path`, `gz_bytes`, `modified_at` and `size_bytes`."""
    _require_any_stage(spark, data_dir, "raw_files")
    return read_stage(spark, data_dir, "raw_files")


def read_processed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the decompressed files as `file_path`, `json_text`, `modified_at` and `size_bytes`."""
    _require_any_stage(spark, data_dir, "processed_files")
    return read_stage(spark, data_dir, "processed_files")


def read_both_stages(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the processed and raw files. At most one stage may be missing, in which case it is returned empty."""
    _require_any_stage(spark, data_dir, "processed_files", "raw_files")
    return read_stage(spark, data_dir, "processed_files", days), read_stage(
        spark, data_dir, "raw_files", days
    )


def _has_stages(spark: SparkSession, data_dir: str) -> bool:
    return any(has_input(spark, data_dir, stage) for stage in BODY_COLUMNS)


def has_listing(spark: SparkSession, data_dir: str) -> bool:
    return listings.is_saved(spark, data_dir) or has_input(
        spark, data_dir, "store_listing"
    )


def read_listing(
    spark: SparkSession,
    data_dir: str,
    prefix: str | None = None,
    days: DayRange | None = None,
) -> DataFrame:
    """Read the store's object listing. A folder with no listing and no log file stages is treated as the bucket."""
    data_dir = resolve_source_path(data_dir)
    if listings.is_saved(spark, data_dir):
        return listings.read_latest(spark, data_dir)
    if has_table(spark, data_dir, "store_listing"):
        return read_table(spark, data_dir, "store_listing")
    root = tree_path(data_dir, "store_listing")
    if not storage.exists(spark, root):
        if _has_stages(spark, data_dir) or not storage.has_children(spark, data_dir):
            raise FileNotFoundError(
                f"No listing of the store in {data_dir}; take an inventory of the bucket first"
            )
        root = data_dir
    return listings.from_files(folders.read_files(spark, root, prefix, days))


def read_all_stages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the listing, raw files and processed files. A missing log file stage is returned empty."""
    return (
        read_listing(spark, data_dir),
        read_stage(spark, data_dir, "raw_files"),
        read_stage(spark, data_dir, "processed_files"),
    )


def resolve_source_path(source: str) -> str:
    """Convert a bucket ARN to an `s3a://` URI, leaving other paths unchanged."""
    return (
        f"s3a://{source.rpartition(':::')[2]}/"
        if str(source).startswith("arn:")
        else source
    )


def resolve_store_path(spark: SparkSession, source: str) -> str:
    """Return the download source: the `store/` subfolder if present, ignoring downloads next to it, else `source`."""
    store_path = tree_path(resolve_source_path(source), "store_listing")
    return store_path if storage.exists(spark, store_path) else source


def read_source(
    spark: SparkSession, source: str, prefix: str | None, days: DayRange
) -> tuple[DataFrame, DataFrame]:
    """Read the listing and the gzip files to ingest.

    `source` is either a data folder containing both, or a bucket or log directory that is listed and read in place.
    """
    source = resolve_source_path(source)
    if has_listing(spark, source) and has_input(spark, source, "raw_files"):
        return read_listing(spark, source, prefix, days), read_stage(
            spark, source, "raw_files", days
        )
    candidate_roots = (
        tree_path(source, name) for name in ("store_listing", "raw_files")
    )
    root = next(
        (path for path in candidate_roots if storage.exists(spark, path)), source
    )
    files = folders.read_files(spark, root, prefix, days)
    return listings.from_files(files), normalize_stage_tree(files, "raw_files")


def read_objects(spark: SparkSession, bucket: str) -> DataFrame:
    """Read the 'raw_files' table in `bucket`, or else every file under it, with the schema of `read_raw_files`."""
    if has_table(spark, bucket, "raw_files"):
        return read_stage(spark, bucket, "raw_files")
    return normalize_stage_tree(folders.read_files(spark, bucket), "raw_files")


def _read_plain_and_gzip(
    spark: SparkSession, root: str, use_stages: bool
) -> tuple[DataFrame, DataFrame]:
    """Read plain and gzip log files from the two stages if `use_stages` is set, otherwise from anywhere under `root`."""
    if use_stages:
        plain_files, compressed_files = read_both_stages(spark, root)
    else:
        files = folders.read_files(spark, root)
        plain_files = normalize_stage_tree(files, "processed_files")
        compressed_files = normalize_stage_tree(files, "raw_files")
    return envelopes.filter_json_files(plain_files), filter_gzip_files(compressed_files)


def _union_as_text(plain_files: DataFrame, compressed_files: DataFrame) -> DataFrame:
    return plain_files.unionByName(unzip(compressed_files), allowMissingColumns=True)


def read_mixed_texts(spark: SparkSession, root: str) -> DataFrame:
    """Read all plain and gzip log files under `root` as text, in any layout. Stage tables are used if present."""
    root = resolve_source_path(root)
    plain_files, compressed_files = _read_plain_and_gzip(
        spark, root, any(has_table(spark, root, stage) for stage in BODY_COLUMNS)
    )
    if plain_files.isEmpty() and compressed_files.isEmpty():
        raise FileNotFoundError(f"No plain or gzip log files in {root}")
    return _union_as_text(plain_files, compressed_files)


def read_log_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read log files as text, preferring processed files, then decompressed raw files, then any under the folder."""
    if has_input(spark, data_dir, "processed_files"):
        return envelopes.filter_json_files(
            read_stage(spark, data_dir, "processed_files")
        )
    if has_input(spark, data_dir, "raw_files"):
        log.warning(
            "No processed files in %s; unzipping the raw files for this query", data_dir
        )
        return unzip(filter_gzip_files(read_stage(spark, data_dir, "raw_files")))
    return read_mixed_texts(spark, data_dir)


def _read_unlanded_texts(
    spark: SparkSession, data_dir: str, table: BatchLoadTable
) -> DataFrame | None:
    """Read log files not yet landed, deduplicating plain and gzip copies. Return None if the table is up to date."""
    plain_files, compressed_files = _read_plain_and_gzip(
        spark, data_dir, _has_stages(spark, data_dir)
    )
    pending_gzip_paths = landed.find_pending_paths(compressed_files, table)
    known_paths = (
        landed.read_ledger(table)
        .filter("status = 'landed'")
        .select("file_path")
        .union(pending_gzip_paths)
    )
    known_paths = known_paths.select(
        processed_path(col("file_path")).alias("file_path")
    )
    pending_paths = KeySet(
        pending_gzip_paths.union(
            plain_files.select("file_path").join(known_paths, "file_path", "left_anti")
        ),
        "file_path",
    )
    if not pending_paths.size:
        return None
    log.warning(
        "%d log files are not in %s and are parsed for this query",
        pending_paths.size,
        table.root,
    )
    return _union_as_text(
        pending_paths.matching(plain_files), pending_paths.matching(compressed_files)
    )


def read_events(
    spark: SparkSession,
    data_dir: str,
    days: DayRange | None = None,
    stored: bool = False,
) -> DataFrame:
    """Read events from `audit_records`, or else the landed table plus unlanded files, optionally filtered to `days`.

    Set `stored` when scanning the result repeatedly, so that log files are parsed once and materialized.
    """

    def filter_by_date(events: DataFrame) -> DataFrame:
        return days.restrict(events) if days else events

    def parse_files(files: DataFrame) -> DataFrame:
        events = filter_by_date(envelopes.parse_events(files))
        return storage.materialize(events.drop("raw_record")) if stored else events

    if has_table(spark, data_dir, "audit_records"):
        return filter_by_date(read_table(spark, data_dir, "audit_records"))
    table = landed.open_table(spark, data_dir)
    if not table.finished_loads():
        files = read_log_texts(spark, data_dir)
        can_prune = days and has_input(spark, data_dir, "processed_files")
        return parse_files(
            time_spans.prune_files_by_date(files, data_dir, days)
            if can_prune
            else files
        )
    events = filter_by_date(landed.events(table))
    unlanded_files = _read_unlanded_texts(spark, data_dir, table)
    if unlanded_files is None:
        return events
    unlanded_events = parse_files(unlanded_files)
    return events.select(*unlanded_events.columns).union(unlanded_events)
