"""A deduplicated event table that holds the most recently delivered version of each event."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from auditloom import storage
from auditloom.functions.times import utc_day
from auditloom.operators.key_sets import KeySet
from auditloom.operators.ordering import sort_key
from auditloom.schema import DECLARED_COLUMNS, TABLE_SCHEMAS
from auditloom.session import run_concurrently
from auditloom.sinks.loads import BatchLoadTable
from auditloom.sinks.snapshots import SnapshotTable

# Ties on delivery time are broken by these columns first, then by all remaining columns.
TIE_BREAKERS = ("event_time", "event_name", "user_agent", "response_elements")


def open_merged_table(spark: SparkSession, output_dir: str) -> SnapshotTable:
    schema = StructType(list(TABLE_SCHEMAS["audit_records"].fields))
    schema.add("first_delivered_at", "timestamp").add("event_date", "date")
    return SnapshotTable(
        spark, storage.join(output_dir, "events"), schema, "event_date"
    )


def open_rejected_table(spark: SparkSession, output_dir: str) -> BatchLoadTable:
    return BatchLoadTable(
        spark, storage.join(output_dir, "rejected"), TABLE_SCHEMAS["audit_records"]
    )


def _newest(versions: DataFrame) -> DataFrame:
    """Return the latest version of each event. Using `min` makes this independent of row order and duplicates."""
    value_columns = [
        name
        for name in dict.fromkeys((*TIE_BREAKERS, *DECLARED_COLUMNS))
        if name != "event_id"
    ]
    latest = (
        versions.withColumn("age", -unix_micros("delivered_at"))
        .groupBy("event_id")
        .agg(
            F.min(sort_key("age", *value_columns)).alias("copy"),
            F.max("delivered_at").alias("delivered_at"),
            F.min("first_delivered_at").alias("first_delivered_at"),
        )
    )
    events = latest.select(
        "event_id",
        *(f"copy.{name}" for name in value_columns),
        "delivered_at",
        "first_delivered_at",
    )
    return events.withColumn("event_date", utc_day("event_time"))


def _upsert(table: SnapshotTable, records: DataFrame) -> None:
    """Append new events and rewrite only the date partitions that already contain an event ID from `records`.

    Only the incoming event IDs are deduplicated. Other rows in those partitions are copied without a shuffle.
    """
    versions = records.select(
        *DECLARED_COLUMNS,
        "delivered_at",
        col("delivered_at").alias("first_delivered_at"),
    )
    if table.read().isEmpty():
        table.commit(_newest(versions))
        return
    incoming_ids = KeySet(records, "event_id")
    # A redelivered event may have a different event time, so look up the IDs in all partitions.
    affected_partitions = table.partitions_of(incoming_ids.matching(table.read()))
    existing = table.read(affected_partitions)
    versions = versions.unionByName(incoming_ids.matching(existing).drop("event_date"))
    table.commit(
        _newest(versions),
        replacing=affected_partitions,
        carried_over=incoming_ids.others(existing),
    )


def _append_rejected(table: BatchLoadTable, records: DataFrame) -> None:
    """Append the records that are not already in the table.

    Identical records share a delivery time and therefore a batch, so a record that is already stored is a replay.
    """
    records = records.select(*table.schema.names)
    delivered_at = col("delivered_at")
    min_micros, max_micros = records.agg(
        F.min(unix_micros(delivered_at)), F.max(unix_micros(delivered_at))
    ).first()
    if min_micros is not None or not table.finished_loads():
        in_range = delivered_at.between(
            *(
                timestamp_micros(lit(bound).cast("bigint"))
                for bound in (min_micros, max_micros)
            )
        )
        table.append(records.exceptAll(table.read().filter(in_range)))


def merge_batch(records: DataFrame, output_dir: str) -> None:
    """Merge one batch of records, routing those without an event ID to `rejected`.

    All date partitions are committed atomically. The merge is idempotent, so rerun the batch after an interruption.
    """
    spark = records.sparkSession
    has_id = col("event_id").isNotNull()
    run_concurrently(
        spark,
        [
            lambda: _append_rejected(
                open_rejected_table(spark, output_dir), records.filter(~has_id)
            ),
            lambda: _upsert(
                open_merged_table(spark, output_dir), records.filter(has_id)
            ),
        ],
    )


def merge_in_batches(
    records: DataFrame, boundaries: Sequence[datetime], output_dir: str
) -> DataFrame:
    """Merge records in delivery order, split into batches at `boundaries`, and return the merged table."""
    delivered_at = col("delivered_at")
    for start, end in zip([None, *sorted(boundaries)], [*sorted(boundaries), None]):
        batch = records.filter(delivered_at >= start) if start else records
        batch = batch.filter(delivered_at < end) if end else batch
        merge_batch(batch, output_dir)
    return open_merged_table(records.sparkSession, output_dir).read()
