"""Landing log files in a typed Parquet table and quarantining invalid files and records.

Files are decompressed and parsed once. A single write routes rows to the `area` partitions of `sources.landed`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    posexplode,
    when,
)

from auditloom import storage
from auditloom.archive.quality import validate_records
from auditloom.functions.json_text import to_json_lossless, is_object
from auditloom.functions.times import utc_day
from auditloom.operators.key_sets import KeySet
from auditloom.sinks.loads import BatchLoadTable
from auditloom.sinks.reports import write_table
from auditloom.sources import envelopes, landed
from auditloom.sources.gzip_files import filter_gzip_files, unzip


def _with_event_columns(elements: DataFrame) -> DataFrame:
    """Add the event columns. Every element keeps its `raw_record` so that invalid ones can be inspected."""
    record = col("record")
    return elements.withColumns(
        {**envelopes.event_columns(record), "raw_record": to_json_lossless(record)}
    )


def entries(raw_files: DataFrame) -> DataFrame:
    """Return one row per gzip file, with a null `record_index`, plus one per element of its records array."""
    records = col("records")
    # Validate each file before exploding its records. Doing both in one step would copy the full text to every row.
    files = envelopes.with_records(
        unzip(filter_gzip_files(raw_files)), exact_numbers=True
    ).withColumn(
        "file_fault",
        coalesce(
            "unzip_error", when(records.isNull(), envelopes.envelope_error_reason())
        ),
    )
    file_placeholder = array(lit(None).cast("variant"))
    elements = files.select(
        "file_path",
        col("modified_at").alias("delivered_at"),
        "file_fault",
        posexplode(coalesce(concat(file_placeholder, records), file_placeholder)).alias(
            "position", "record"
        ),
    )
    is_element = col("position") > 0
    reason = when(~is_element, col("file_fault")).when(
        ~is_object(col("record")), "not_object"
    )
    return _with_event_columns(elements.withColumn("reason", reason)).withColumns(
        {
            "record_index": when(is_element, col("position") - 1),
            "area": when(col("reason").isNotNull(), "quarantine")
            .when(is_element, "events")
            .otherwise("files"),
            "event_date": utc_day("event_time"),
        }
    )


def land_new_files(raw_files: DataFrame, output_dir: str) -> BatchLoadTable:
    """Append the files not yet loaded into the table. A quarantined file is retried once it changes."""
    table = landed.open_table(raw_files.sparkSession, output_dir)
    if table.finished_loads():
        raw_files = KeySet(
            landed.find_pending_paths(raw_files, table), "file_path"
        ).matching(raw_files)
    table.append(entries(raw_files))
    return table


def daily_summary(events: DataFrame) -> DataFrame:
    """Return the event count, source file count and time range per day and region of a landed table."""
    return events.groupBy("event_date", "aws_region").agg(
        count("*").alias("event_count"),
        count_distinct("file_path").alias("file_count"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def quarantine_invalid_records(files: DataFrame, output_dir: str) -> DataFrame:
    """Write valid records to `records/area=clean` and invalid ones to `records/area=quarantine`; return the latter."""
    validation_cols = ["file_path", "record_index", "reason", "missing_keys"]
    records = _with_event_columns(
        validate_records(files).select(*validation_cols, "record")
    ).drop("record")
    routed = records.withColumn(
        "area", when(col("reason").isNull(), "clean").otherwise("quarantine")
    )
    stored = write_table(routed, storage.join(output_dir, "records"), "area")
    return stored.filter(col("area") == "quarantine").select(*validation_cols)
