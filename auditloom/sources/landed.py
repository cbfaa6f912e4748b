"""The landed table stores logs as typed Parquet, so queries can prune by date and skip JSON parsing.

It has three areas, each partitioned by `event_date`: 'events', 'quarantine' for
invalid files and records, and 'files' for the ledger of ingested files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from auditloom import storage
from auditloom.functions.events import IDENTITY_FIELDS, RESPONSE_FIELDS
from auditloom.schema import TABLE_SCHEMAS
from auditloom.sinks.loads import BatchLoadTable
from auditloom.sources.gzip_files import filter_gzip_files


def open_table(spark: SparkSession, data_dir: str) -> BatchLoadTable:
    """Return a handle to the table at `<data_dir>/landing`, which may not exist yet."""
    schema = StructType(list(TABLE_SCHEMAS["audit_records"].fields))
    for name in (
        *IDENTITY_FIELDS,
        *RESPONSE_FIELDS,
        "raw_record",
        "file_path",
        "reason",
        "area",
    ):
        schema.add(name, "string")
    schema.add("record_index", "integer").add("event_date", "date")
    root = storage.join(data_dir, "landing")
    # Sorting by event name lets queries that filter on it skip non-matching Parquet pages.
    return BatchLoadTable(
        spark,
        root,
        schema,
        partition_by=("area", "event_date"),
        sort_by=("event_name", "event_time"),
    )


def events(table: BatchLoadTable) -> DataFrame:
    """Read the landed events in the schema used by investigations."""
    return table.read().filter(col("area") == "events").drop("area", "reason")


def quarantined(table: BatchLoadTable) -> DataFrame:
    """Read quarantined files and records with their reasons. File-level entries have a null `record_index`."""
    return (
        table.read()
        .filter(col("area") == "quarantine")
        .select("file_path", "record_index", "reason", "raw_record")
    )


def read_ledger(table: BatchLoadTable) -> DataFrame:
    """Read the ledger of ingested files, each with status 'landed' or 'quarantined'."""
    files = table.read().filter(
        col("area").isin("files", "quarantine") & col("record_index").isNull()
    )
    status = when(col("area") == "files", "landed").otherwise("quarantined")
    return files.select("file_path", status.alias("status"), "delivered_at")


def find_pending_paths(raw_files: DataFrame, table: BatchLoadTable) -> DataFrame:
    """Return the `file_path` of each gzip file that is not yet ingested or was modified after being quarantined."""
    ledger = read_ledger(table).withColumnRenamed("file_path", "taken_path")
    is_already_ingested = (col("status") == "landed") | (
        col("delivered_at") == col("modified_at")
    )
    candidate_paths = filter_gzip_files(raw_files).select("file_path", "modified_at")
    return candidate_paths.join(
        ledger,
        (col("file_path") == col("taken_path")) & is_already_ingested,
        "left_anti",
    ).select("file_path")
