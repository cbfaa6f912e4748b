"""Profile the volume and schema of processed log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    desc,
    explode,
    inline,
    is_variant_null,
    lit,
    map_keys,
    posexplode_outer,
    struct,
    transform,
    try_divide,
)

from auditloom.functions import json_text as js
from auditloom.functions.paths import folder_day
from auditloom.functions.times import utc_day
from auditloom.operators.ordering import metrics_to_section, to_report_section, top
from auditloom.sources import envelopes
from auditloom.storage import materialize

KIB = 1024
MIB = KIB**2
GIB = KIB**3


def _with_log_day(files: DataFrame) -> DataFrame:
    return files.withColumn("log_day", folder_day(col("file_path")))


def daily_volume(files: DataFrame) -> DataFrame:
    """Return file counts and sizes per folder date, oldest first; files outside day folders sort last."""
    daily_stats = (
        _with_log_day(files)
        .groupBy("log_day")
        .agg(
            count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            (F.sum("size_bytes") / MIB).alias("size_mb"),
            F.max("size_bytes").alias("largest_bytes"),
        )
    )
    return daily_stats.orderBy(asc_nulls_last("log_day"))


def volume_summary(daily_stats: DataFrame) -> DataFrame:
    """Aggregate `log_day`, `file_count`, `total_bytes` and `event_count` into one row of totals and averages."""
    total_files, total_bytes, total_events = (
        coalesce(F.sum(name), lit(0))
        for name in ("file_count", "total_bytes", "event_count")
    )
    day_count = count("log_day")
    return daily_stats.agg(
        total_files.alias("total_files"),
        (total_bytes / MIB).alias("total_size_mb"),
        (total_bytes / GIB).alias("total_size_gb"),
        (try_divide(total_bytes, total_files) / KIB).alias("avg_file_size_kb"),
        F.min("log_day").alias("first_day"),
        F.max("log_day").alias("last_day"),
        day_count.alias("total_days"),
        try_divide(total_files, day_count).alias("files_per_day"),
        try_divide(total_bytes / MIB, day_count).alias("mb_per_day"),
        total_events.alias("total_events"),
        try_divide(total_events, total_files).alias("avg_records_per_file"),
    )


def event_count(files: DataFrame) -> DataFrame:
    """Return one row with counts of files, unreadable files (invalid envelopes) and events in readable files."""
    return envelopes.with_record_count(files).agg(
        count("*").alias("file_count"),
        count_if(col("record_count").isNull()).alias("unreadable_files"),
        coalesce(F.sum("record_count"), lit(0)).alias("total_events"),
    )


def top_services(files: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top services by record count, with the overall total on each row."""
    records = envelopes.explode_texts(files, event_source="eventSource")
    service_counts = records.groupBy("event_source").agg(
        count("*").alias("event_count")
    )
    # The total and the ranking reuse the same shuffle, so the files are parsed once.
    total = service_counts.agg(F.sum("event_count")).scalar()
    return top(
        service_counts.withColumn("total_events", total),
        limit,
        "event_count",
        "event_source",
    )


def field_presence(files: DataFrame) -> DataFrame:
    """Count the records and files containing each top-level field, most frequent first."""
    fields = envelopes.explode_object_records(files).select(
        "file_path",
        posexplode_outer(js.variant_to_map(col("record"))).alias(
            "position", "field_name", "value"
        ),
    )
    # Each record has exactly one row at position 0 (null if it has no fields), so `first_rows` sums to the record total.
    field_stats = materialize(
        fields.groupBy("field_name").agg(
            count("*").alias("record_count"),
            count_if(is_variant_null("value")).alias("null_count"),
            count_distinct("file_path").alias("file_count"),
            count_if(coalesce("position", lit(0)) == 0).alias("first_rows"),
        )
    )
    rate = col("record_count") / field_stats.agg(F.sum("first_rows")).scalar()
    presence_stats = field_stats.filter(col("field_name").isNotNull()).withColumn(
        "presence_rate", rate
    )
    return presence_stats.drop("first_rows").orderBy(desc("record_count"), "field_name")


def schema_drift(files: DataFrame) -> DataFrame:
    """Return the first and last day each top-level field has each JSON type, flagging fields with mixed types."""
    fields = envelopes.explode_records(_with_log_day(files)).select(
        "log_day",
        explode(js.variant_to_map(col("record"))).alias("field_name", "value"),
    )
    type_stats = (
        fields.filter(~is_variant_null("value"))
        .groupBy("field_name", js.json_type(col("value")).alias("json_type"))
        .agg(
            count("*").alias("record_count"),
            F.min("log_day").alias("first_day"),
            F.max("log_day").alias("last_day"),
        )
    )
    return type_stats.withColumn(
        "mixed_types", count("*").over(Window.partitionBy("field_name")) > 1
    )


def event_lateness(files: DataFrame) -> DataFrame:
    """Count events by folder date and days of delay, to size the read window for late-arriving data."""
    days_late = date_diff("log_day", utc_day(envelopes.record_time(col("record"))))
    return (
        envelopes.explode_object_records(_with_log_day(files))
        .groupBy("log_day", days_late.alias("days_late"))
        .agg(
            count("*").alias("event_count"),
            count_distinct("file_path").alias("file_count"),
        )
    )


def profile_sampled_files(
    files: DataFrame, sample_files: int = 5, sample_records: int = 10
) -> DataFrame:
    """Estimate the archive's event count, common fields and top sources from its first files in path order.

    Only the sampled files are parsed. The result is empty if they contain no records.
    """
    file_paths = files.select("file_path")
    sampled_paths = [
        row.file_path for row in file_paths.orderBy("file_path").take(sample_files)
    ]
    records = col("records")
    sample = materialize(
        envelopes.with_records(
            files.filter(col("file_path").isin(sampled_paths))
        ).select(
            coalesce(array_size(records), lit(0)).alias("record_count"),
            transform(
                F.filter(F.slice(records, 1, sample_records), js.is_object),
                lambda record: struct(
                    map_keys(js.variant_to_map(record)).alias("keys"),
                    js.text_at(record, "eventSource").alias("source"),
                ),
            ).alias("inspected"),
        )
    )
    record_count = F.sum("record_count")
    metrics = sample.agg(
        count("*").alias("sample_files"),
        record_count.alias("sample_records"),
        F.sum(array_size("inspected")).alias("inspected_records"),
        call_function(
            "div", record_count * file_paths.count(), lit(max(len(sampled_paths), 1))
        ).alias("estimated_total_events"),
    ).filter(col("sample_records") > 0)
    inspected_records = sample.select(inline("inspected"))
    field_counts = (
        inspected_records.select(explode("keys").alias("key")).groupBy("key").count()
    )
    source_counts = inspected_records.dropna(subset="source").groupBy("source").count()
    return (
        metrics_to_section(metrics, "summary")
        .union(
            to_report_section(
                top(field_counts, 10, "count", "key"), "field", "key", "count"
            )
        )
        .union(
            to_report_section(
                top(source_counts, 5, "count", "source"), "source", "source", "count"
            )
        )
    )
