"""Profile a processed folder, parsing each file only once."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    map_keys,
    posexplode_outer,
    struct,
    transform,
    when,
)

from auditloom import storage
from auditloom.archive import profile
from auditloom.functions import json_text as js
from auditloom.functions.paths import folder_day
from auditloom.operators.ordering import top
from auditloom.session import run_concurrently
from auditloom.sinks.reports import REPORTS_DIR, write_table
from auditloom.sources import envelopes

log = logging.getLogger(__name__)


def _compute_profile_totals(files: DataFrame) -> DataFrame:
    """Aggregate totals by `kind` and `item` for days, unreadable files, record fields and services."""
    record, path = col("record"), col("file_path")
    parsed_files = envelopes.with_records(files).withColumn(
        "record_count", array_size("records")
    )
    exploded = parsed_files.select(
        "*", posexplode_outer("records").alias("position", "record")
    )

    def build_group_key(kind: str, item: Column, condition: Column) -> Column:
        return when(condition, struct(lit(kind).alias("kind"), item.alias("item")))

    # Count each file once, on its first row. The outer explode emits that row even for files with no records.
    is_first_row = coalesce("position", lit(0)) == 0
    row_keys = array(
        build_group_key("day", folder_day(path).cast("string"), is_first_row),
        build_group_key("unreadable", path, col("record_count").isNull()),
        build_group_key(
            "service", js.text_at(record, "eventSource"), col("position").isNotNull()
        ),
    )
    field_names = coalesce(map_keys(js.variant_to_map(record)), array())
    field_keys = transform(
        field_names, lambda name: build_group_key("field", name, lit(True))
    )
    return (
        exploded.select(
            "size_bytes",
            "record_count",
            inline(concat(array_compact(row_keys), field_keys)),
        )
        .groupBy("kind", "item")
        .agg(
            count("*").alias("count"),
            F.sum("size_bytes").alias("bytes"),
            F.sum("record_count").alias("records"),
        )
    )


def profile_folder(files: DataFrame, output_dir: str, top_n: int = 10) -> DataFrame:
    """Profile the files and return a single row of totals and averages.

    Daily volume, the most frequent fields and services, and the list of
    unreadable files are written to `reports/profile_*`.
    """
    kind, item = col("kind"), col("item")
    totals, metrics = storage.materialize_with_metrics(
        _compute_profile_totals(files), unreadable=count_if(kind == "unreadable")
    )
    if metrics["unreadable"]:
        log.warning(
            "%d files are unreadable; they are listed in profile_unreadable_files",
            metrics["unreadable"],
        )
    daily_volume = totals.filter(kind == "day").select(
        item.cast("date").alias("log_day"),
        col("count").alias("file_count"),
        col("bytes").alias("total_bytes"),
        (col("bytes") / profile.MIB).alias("size_mb"),
        coalesce("records", lit(0)).alias("event_count"),
    )

    def get_top_items(item_kind: str) -> DataFrame:
        return top(
            totals.filter(kind == item_kind).select("item", "count"),
            top_n,
            "count",
            "item",
        )

    reports = {
        "days": daily_volume,
        "fields": get_top_items("field").toDF("field_name", "record_count"),
        "services": get_top_items("service").toDF("event_source", "event_count"),
        "unreadable_files": totals.filter(kind == "unreadable").select(
            item.alias("file_path")
        ),
    }
    reports_dir = storage.join(output_dir, REPORTS_DIR)
    writes = (
        partial(write_table, df, storage.join(reports_dir, f"profile_{name}"))
        for name, df in reports.items()
    )
    run_concurrently(files.sparkSession, writes)
    return profile.volume_summary(daily_volume)
