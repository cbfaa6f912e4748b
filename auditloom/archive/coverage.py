"""Date coverage of the archive. Days refer to the folder (delivery) date, not the event date."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    lit,
    row_number,
    unix_date,
    when,
)

from auditloom.functions.paths import (
    DEFAULT_LAYOUT,
    PROCESSED_SUFFIX,
    RAW_SUFFIX,
    Layout,
)
from auditloom.functions.times import DayRange
from auditloom.sources import envelopes
from auditloom.sources.gzip_files import unzip

log = logging.getLogger(__name__)


class MissingDaysError(RuntimeError):
    """Raised when requested days have neither processed nor raw files."""


def _compute_day_statuses(
    processed_files: DataFrame, raw_files: DataFrame, days: DayRange, layout: Layout
) -> DataFrame:
    def extract_log_days(files: DataFrame, suffix: str) -> DataFrame:
        return files.select(
            layout.log_day(col("file_path"), suffix).alias("log_day"),
            lit(suffix).alias("ending"),
        )

    calendar = days.calendar(processed_files.sparkSession).withColumn("ending", lit(""))
    files = extract_log_days(processed_files, PROCESSED_SUFFIX).union(
        extract_log_days(raw_files, RAW_SUFFIX)
    )
    counts = (
        files.filter(days.has_folder_day(col("log_day")))
        .union(calendar)
        .groupBy("log_day")
        .agg(
            count_if(col("ending") == PROCESSED_SUFFIX).alias("processed_count"),
            count_if(col("ending") == RAW_SUFFIX).alias("raw_count"),
        )
    )
    status = (
        when(col("processed_count") > 0, "processed")
        .when(col("raw_count") > 0, "raw_only")
        .otherwise("missing")
    )
    return counts.select(
        "log_day", status.alias("status"), "processed_count", "raw_count"
    )


def get_day_coverage(
    processed_files: DataFrame,
    raw_files: DataFrame,
    days: DayRange,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return the status ('processed', 'raw_only' or 'missing') and file counts for each requested day."""
    statuses = _compute_day_statuses(processed_files, raw_files, days, layout)
    all_available = statuses.agg(bool_and(col("status") != "missing")).scalar()
    return statuses.withColumn("all_available", all_available).orderBy("log_day")


def collect_status_by_day(
    processed_files: DataFrame,
    raw_files: DataFrame,
    days: DayRange,
    layout: Layout = DEFAULT_LAYOUT,
) -> dict[date, str]:
    """Collect each requested day's status to the driver so jobs can decide which stage to read."""
    rows = _compute_day_statuses(processed_files, raw_files, days, layout).collect()
    return dict(sorted((row.log_day, row.status) for row in rows))


def get_days_with_status(statuses: dict[date, str], status: str) -> list[date]:
    return [day for day in statuses if statuses[day] == status]


def validate_day_coverage(statuses: dict[date, str], allow_missing: bool) -> None:
    """Raise `MissingDaysError` if all days are missing, or if any is missing and `allow_missing` is false."""
    missing_days = get_days_with_status(statuses, "missing")
    if len(missing_days) == len(statuses):
        raise MissingDaysError(
            "None of the requested days has log files; ingest them first"
        )
    if missing_days:
        message = f"No log files for {', '.join(map(str, missing_days))}"
        if not allow_missing:
            raise MissingDaysError(
                f"{message}; ingest them, or pass allow_missing_days"
            )
        log.warning("%s; going on with the other days", message)


def read_texts_with_fallback(
    processed_files: DataFrame,
    raw_files: DataFrame,
    statuses: dict[date, str],
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Read each day's processed files with `json_text`, falling back to decompressed raw files if it has none."""

    def select_files_by_status(
        files: DataFrame, suffix: str, status: str, content_column: str
    ) -> DataFrame:
        dated_files = files.withColumn(
            "log_day", layout.log_day(col("file_path"), suffix)
        )
        selected_files = dated_files.filter(
            col("log_day").isin(get_days_with_status(statuses, status))
        )
        return selected_files.select(
            "file_path", "modified_at", "log_day", content_column
        )

    texts = select_files_by_status(
        processed_files, PROCESSED_SUFFIX, "processed", "json_text"
    )
    if raw_days := get_days_with_status(statuses, "raw_only"):
        log.warning(
            "Reading raw files for %s, which have no processed ones",
            ", ".join(map(str, raw_days)),
        )
        texts = texts.union(
            unzip(
                select_files_by_status(raw_files, RAW_SUFFIX, "raw_only", "gz_bytes")
            ).select(*texts.columns)
        )
    return texts


def summarize_daily_reads(
    processed_files: DataFrame,
    raw_files: DataFrame,
    days: DayRange,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return the stage that `read_texts_with_fallback` reads for each day, with file and event counts."""
    statuses = collect_status_by_day(processed_files, raw_files, days, layout)
    files = envelopes.with_record_count(
        read_texts_with_fallback(processed_files, raw_files, statuses, layout)
    )
    counts = files.groupBy("log_day").agg(
        count("*").alias("file_count"),
        count_if(col("record_count").isNull()).alias("bad_files"),
        F.sum("record_count").alias("event_count"),
    )
    day = col("log_day")
    read_from = (
        when(day.isin(get_days_with_status(statuses, "processed")), "processed")
        .when(day.isin(get_days_with_status(statuses, "raw_only")), "raw")
        .otherwise("none")
    )
    calendar = days.calendar(processed_files.sparkSession).withColumn(
        "read_from", read_from
    )
    return calendar.join(counts, "log_day", "left").fillna(0).orderBy("log_day")


def find_backfill_gaps(
    listing: DataFrame, processed_files: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Find ranges of consecutive days with listed logs but no processed files, per account and region."""
    trail_keys = ["account_id", "aws_region"]

    def group_by_trail_and_day(
        files: DataFrame, path: Column, suffix: str
    ) -> GroupedData:
        trail_files = files.withColumns(
            {"account_id": layout.account(path), "aws_region": layout.region(path)}
        )
        dated_files = trail_files.withColumn(
            "log_day", layout.log_day(path, suffix)
        ).dropna(subset="log_day")
        return dated_files.groupBy(*trail_keys, "log_day")

    listed_days = group_by_trail_and_day(listing, col("object_key"), RAW_SUFFIX).agg(
        count("*").alias("objects"), F.sum("size_bytes").alias("bytes")
    )
    processed_days = group_by_trail_and_day(
        processed_files, col("file_path"), PROCESSED_SUFFIX
    ).count()
    # Gaps and islands: date minus row number is constant across consecutive days.
    gap_id = unix_date("log_day") - row_number().over(
        Window.partitionBy(*trail_keys).orderBy("log_day")
    )
    return (
        listed_days.join(processed_days, [*trail_keys, "log_day"], "left_anti")
        .withColumn("run", gap_id)
        .groupBy(*trail_keys, "run")
        .agg(
            F.min("log_day").alias("gap_start"),
            F.max("log_day").alias("gap_end"),
            count("*").alias("gap_days"),
            F.sum("objects").alias("object_count"),
            F.sum("bytes").alias("total_bytes"),
        )
        .drop("run")
    )
