"""Streaming aggregations and alerts over audit records.

Late records must not be dropped, so these jobs set no watermark and their state
is never evicted. The only sets kept in state hold services or regions, whose
cardinality is a few hundred per provider regardless of log volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    explode,
    trunc,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from auditloom import storage
from auditloom.functions import events as ev
from auditloom.functions.times import HOUR, MICROS, hour_start, utc_day
from auditloom.investigations import templates, watch_list
from auditloom.operators.ordering import sort_key
from auditloom.sinks.loads import BatchLoadTable, UpsertedTable
from auditloom.sinks.snapshots import SnapshotTable
from auditloom.streaming import runtime

LATE_AFTER_HOURS = 24
STREAM_WATCHED_KINDS = ("ip", "access_key")


def _open_snapshot_table(
    spark: SparkSession, output_dir: str, name: str, schema_ddl: str, partition_by: str
) -> SnapshotTable:
    return SnapshotTable(
        spark,
        storage.join(output_dir, name),
        StructType.fromDDL(schema_ddl),
        partition_by,
    )


def _exact_count_distinct(column: Column) -> Column:
    """Count distinct values with `collect_set`, since streaming aggregations do not support `count_distinct`."""
    return array_size(collect_set(column)).cast("bigint")


def open_timeline_table(spark: SparkSession, output_dir: str) -> SnapshotTable:
    schema_ddl = "hour_start timestamp, event_count bigint, unique_services bigint, late_count bigint, month date"
    return _open_snapshot_table(
        spark, output_dir, "hourly_timeline", schema_ddl, "month"
    )


def start_hourly_timeline(
    records: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
    late_after_hours: int = LATE_AFTER_HOURS,
) -> list[StreamingQuery]:
    """Update the hourly timeline incrementally and write late-arriving records to `late_records`.

    Lateness is computed from each record's own timestamps, so the result is independent of batch boundaries.
    """
    is_late = (
        unix_micros("delivered_at") - unix_micros("event_time")
        > late_after_hours * HOUR * MICROS
    )
    hourly_stats = (
        ev.filter_with_event_time(records)
        .groupBy(hour_start("event_time").alias("hour_start"))
        .agg(
            count_if(~is_late).alias("event_count"),
            _exact_count_distinct(when(~is_late, col("event_source"))).alias(
                "unique_services"
            ),
            count_if(is_late).alias("late_count"),
        )
        .withColumn("month", trunc(utc_day("hour_start"), "month"))
    )
    spark = records.sparkSession
    late_records_path = storage.join(output_dir, "late_records")
    late_writer = (
        records.filter(is_late)
        .writeStream.format("parquet")
        .option("path", late_records_path)
    )
    return [
        runtime.upsert_batches(
            hourly_stats,
            open_timeline_table(spark, output_dir),
            ["hour_start"],
            trigger_interval,
        ),
        runtime.start(spark, late_writer, late_records_path, trigger_interval),
    ]


def open_sources_table(spark: SparkSession, output_dir: str) -> SnapshotTable:
    schema_ddl = "source_ip_address string, event_date date, event_count bigint, regions_accessed bigint"
    return _open_snapshot_table(
        spark, output_dir, "anomalous_sources", schema_ddl, "event_date"
    )


def start_anomalous_sources(
    records: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
    event_threshold: int = templates.HIGH_VOLUME_THRESHOLD,
    region_threshold: int = templates.MULTI_REGION_THRESHOLD,
) -> StreamingQuery:
    """Upsert daily counts per source IP, starting with the batch in which they first exceed a threshold."""
    anomalous_sources = (
        ev.filter_with_event_time(records)
        .groupBy("source_ip_address", utc_day("event_time").alias("event_date"))
        .agg(
            count("*").alias("event_count"),
            _exact_count_distinct(col("aws_region")).alias("regions_accessed"),
        )
        .filter(templates.is_anomalous_source(event_threshold, region_threshold))
    )
    table = open_sources_table(records.sparkSession, output_dir)
    return runtime.upsert_batches(
        anomalous_sources, table, ["source_ip_address", "event_date"], trigger_interval
    )


def open_users_table(spark: SparkSession, output_dir: str) -> UpsertedTable:
    """Open the user activity table. `total_events` increases monotonically, so it serves as the row version."""
    schema_ddl = "user_name string, total_events bigint, first_activity timestamp, last_activity timestamp, last_ip string"
    root = storage.join(output_dir, "user_activity")
    return UpsertedTable(
        spark,
        root,
        StructType.fromDDL(schema_ddl),
        key="user_name",
        version="total_events",
    )


def start_user_activity(
    records: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain each user's running totals and latest IP address, regardless of arrival order."""
    user_records = ev.with_identity(records, "user_name").filter(
        col("user_name").isNotNull()
    )
    recency_key = when(
        col("event_time").isNotNull(), sort_key("age", "source_ip_address")
    )
    user_stats = (
        user_records.withColumn("age", -unix_micros("event_time"))
        .groupBy("user_name")
        .agg(
            count("*").alias("total_events"),
            F.min("event_time").alias("first_activity"),
            F.max("event_time").alias("last_activity"),
            F.min(recency_key)["source_ip_address"].alias("last_ip"),
        )
    )
    return runtime.append_batches(
        user_stats,
        open_users_table(records.sparkSession, output_dir),
        trigger_interval,
        "update",
    )


def open_hits_table(spark: SparkSession, output_dir: str) -> SnapshotTable:
    schema_ddl = (
        "indicator_id bigint, event_date date, hit_count bigint, last_hit timestamp"
    )
    return _open_snapshot_table(
        spark, output_dir, "watch_list_hits", schema_ddl, "event_date"
    )


def start_watch_list_hits(
    records: DataFrame,
    indicators: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Accumulate watch list hits on IP addresses and access keys, per indicator and day.

    The output table is the only state. Joining per micro-batch lets Spark split partitions skewed by a hot IP.
    """
    table = open_hits_table(records.sparkSession, output_dir)

    def merge_hits(existing_hits: DataFrame, new_hits: DataFrame) -> DataFrame:
        return (
            existing_hits.unionByName(new_hits)
            .groupBy("indicator_id", "event_date")
            .agg(
                F.sum("hit_count").alias("hit_count"),
                F.max("last_hit").alias("last_hit"),
            )
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        runtime.commit_changes(
            table,
            watch_list.daily_hits(batch_df, indicators, STREAM_WATCHED_KINDS),
            batch_id,
            merge_hits,
        )

    projected_df = records.select("event_time", "source_ip_address", "user_identity")
    return runtime.start(
        table.spark,
        projected_df.writeStream.foreachBatch(merge_batch),
        table.root,
        trigger_interval,
    )


def alerts_table(spark: SparkSession, output_dir: str) -> BatchLoadTable:
    schema_ddl = (
        "event_id string, rule_name string, alerted_at timestamp, event_time timestamp"
    )
    return BatchLoadTable(
        spark, storage.join(output_dir, "alerts"), StructType.fromDDL(schema_ddl)
    )


def _deduplicate_alerts(records: DataFrame, detail_col: str) -> DataFrame:
    """Emit one row per event and rule when first seen, keeping the earliest delivery, then the lowest `detail_col`.

    `dropDuplicates` would keep an arbitrary duplicate within a batch. The aggregation keeps
    the earliest, and treats an alert as new only if it has appeared in a single batch.
    """
    matches = records.filter(col("event_id").isNotNull()).select(
        "event_id",
        explode(ev.matching_condition_names(ev.alert_rules())).alias("rule_name"),
        "delivered_at",
        detail_col,
        current_timestamp().alias("batch_time"),
    )
    return (
        matches.groupBy("event_id", "rule_name")
        .agg(
            F.min(sort_key("delivered_at", detail_col)).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .select(
            "event_id",
            "rule_name",
            col("first.delivered_at").alias("alerted_at"),
            f"first.{detail_col}",
        )
    )


def start_security_alerts(
    records: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append one alert per event and rule, deduplicating redeliveries no matter how late they arrive."""
    alerts = _deduplicate_alerts(ev.with_response(records, "error_code"), "event_time")
    return runtime.append_batches(
        alerts,
        alerts_table(records.sparkSession, output_dir),
        trigger_interval,
        "update",
    )


def file_alerts_table(spark: SparkSession, output_dir: str) -> BatchLoadTable:
    schema_ddl = (
        "event_id string, rule_name string, alerted_at timestamp, file_path string"
    )
    return BatchLoadTable(
        spark, storage.join(output_dir, "file_alerts"), StructType.fromDDL(schema_ddl)
    )


def start_file_alerts(
    landed_events: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append security alerts for landed events, with their source file paths. Also checks top-level error codes."""
    alerts = _deduplicate_alerts(ev.with_any_error_code(landed_events), "file_path")
    return runtime.append_batches(
        alerts,
        file_alerts_table(landed_events.sparkSession, output_dir),
        trigger_interval,
        "update",
    )
