"""Select objects to download and compute download sizes from the object store listing."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_diff,
    explode,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    substring,
    when,
)

from auditloom.functions import paths
from auditloom.functions.paths import DEFAULT_LAYOUT, RAW_SUFFIX, Layout
from auditloom.functions.text import is_non_empty
from auditloom.functions.times import DayRange, parse_day_column

_DAY_FOLDERS = r"\d{4}/\d\d/\d\d"
_DAY_LENGTH = len("yyyy/MM/dd")


def is_selected(
    key: Column,
    days: DayRange,
    prefix: str | None = None,
    layout: Layout = DEFAULT_LAYOUT,
) -> Column:
    """Check whether a key is a gzip log in the date range under `prefix` (by default, any account and region)."""
    if prefix is None:
        day = layout.leading_day(key)
        return (
            key.startswith(f"{layout.root_folder}/")
            & key.endswith(RAW_SUFFIX)
            & days.has_folder_day(day)
        )
    # Keys sort by date, so predicate pushdown can skip everything outside these bounds.
    lower_bound, upper_bound = (
        f"{prefix}/{day:%Y/%m/%d}"
        for day in (days.start, days.last_folder_day + timedelta(days=1))
    )
    date_path = substring(key, len(prefix) + 2, _DAY_LENGTH)
    is_day_folder = (
        date_path.rlike(_DAY_FOLDERS) & parse_day_column(date_path).isNotNull()
    )
    return (
        (key >= lower_bound)
        & (key < upper_bound)
        & key.endswith(RAW_SUFFIX)
        & is_day_folder
    )


def build_manifest(
    listing: DataFrame,
    days: DayRange,
    prefix: str | None = None,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return the objects to download for a date range. A range with no end covers only the start day."""
    return listing.filter(is_selected(col("object_key"), days, prefix, layout)).select(
        "object_key",
        "size_bytes",
        paths.unquote_etag(col("etag")).alias("etag"),
        "last_modified",
    )


def validate_requests(requests: DataFrame, bucket: str) -> DataFrame:
    """Return each fetch request with `first_day`, `last_day` and a `status`: 'bad_date', 'unknown_bucket' or 'ok'."""
    end_date = when(is_non_empty("end_date"), col("end_date")).otherwise(
        col("start_date")
    )
    parsed_requests = requests.select(
        "fetch_id",
        "key_prefix",
        paths.bucket_name(col("bucket_arn")).alias("bucket_name"),
        parse_day_column(col("start_date")).alias("first_day"),
        parse_day_column(end_date).alias("last_day"),
    )
    status = (
        when(col("first_day").isNull() | col("last_day").isNull(), "bad_date")
        .when(col("bucket_name") != bucket, "unknown_bucket")
        .otherwise("ok")
    )
    return parsed_requests.withColumn("status", status)


def _daily_totals(objects: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    """Sum each metric for every (prefix, day) pair that a request could match."""
    key = col("object_key")
    # Extract every key suffix that follows a slash and starts with a date. Unusual keys can match more than once.
    date_suffixes = regexp_extract_all(key, lit(rf"(?s)/(?=({_DAY_FOLDERS}.*))"), 1)
    return (
        objects.filter(key.endswith(RAW_SUFFIX))
        .withColumn("tail", explode(date_suffixes))
        .groupBy(
            left(key, length(key) - length("tail") - 1).alias("key_prefix"),
            parse_day_column(substring("tail", 1, _DAY_LENGTH)).alias("log_day"),
        )
        .agg(*(F.sum(metric).alias(name) for name, metric in metrics.items()))
    )


def with_request_totals(
    validated_requests: DataFrame, objects: DataFrame, metrics: Mapping[str, Column]
) -> DataFrame:
    """Add per-request metric totals and `filled_days` (days with objects) to the output of `validate_requests`."""
    # Deduplicate so that requests with the same prefix and date range are aggregated once.
    join_keys = ["key_prefix", "first_day", "last_day"]
    totals = (
        validated_requests.filter(col("status") == "ok")
        .select(*join_keys)
        .distinct()
        .join(_daily_totals(objects, metrics), "key_prefix")
        .filter(col("log_day").between(col("first_day"), col("last_day")))
        .groupBy(*join_keys)
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            count("*").alias("filled_days"),
        )
    )
    return validated_requests.join(totals, join_keys, "left").fillna(
        0, [*metrics, "filled_days"]
    )


def plan_requests(requests: DataFrame, listing: DataFrame, bucket: str) -> DataFrame:
    """Validate fetch requests against `bucket` and compute day, object and byte counts for the valid ones."""
    metrics = {"object_count": lit(1), "total_bytes": col("size_bytes")}
    totals = with_request_totals(validate_requests(requests, bucket), listing, metrics)
    day_count = greatest(date_diff("last_day", "first_day") + 1, lit(0)).cast("bigint")
    totals = totals.withColumns(
        {"day_count": day_count, "empty_days": day_count - col("filled_days")}
    )
    is_valid = col("status") == "ok"
    metric_columns = (
        when(is_valid, col(name)).alias(name)
        for name in ("day_count", *metrics, "empty_days")
    )
    return totals.select("fetch_id", "bucket_name", "status", *metric_columns)


def validate_keys(listing: DataFrame) -> DataFrame:
    """Check whether each object key and its file name are safe to use as local paths."""
    key = col("object_key")
    return listing.select(
        key,
        paths.file_name(key).alias("file_name"),
        paths.is_valid_key(key).alias("key_valid"),
        paths.is_valid_name(paths.file_name(key)).alias("name_valid"),
    )
