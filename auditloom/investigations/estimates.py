"""Approximate counts from fixed-size sketches, for when shuffling every distinct value is too expensive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sequence,
    spark_partition_id,
)

from auditloom.functions import events as ev
from auditloom.functions.times import DayRange, utc_day

# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14

# Number of groups used to partially merge frequent-items sketches before the final merge.
_MERGE_GROUPS = 256


def _distinct_sketch(column: str) -> Column:
    # HLL sketches ignore empty strings, so add a prefix to count them as a distinct value.
    return hll_sketch_agg(concat(lit("="), col(column)), _SKETCH_BITS)


def service_usage(events: DataFrame) -> DataFrame:
    """Return the exact event count and approximate distinct user, access key and IP counts per service."""
    source_columns = {
        "approx_users": "user_name",
        "approx_keys": "access_key_id",
        "approx_ips": "source_ip_address",
    }
    return (
        ev.with_identity(events, "user_name", "access_key_id")
        .groupBy("event_source")
        .agg(
            count("*").alias("event_count"),
            *(
                hll_sketch_estimate(_distinct_sketch(column)).alias(name)
                for name, column in source_columns.items()
            ),
        )
    )


def heavy_hitter_ips(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find source IPs with at least `min_share` of the events, in one pass and without shuffling by IP.

    The error is at most `min_share` / 20 of the total, so IPs just below the threshold may be included.
    """
    max_error = min_share / 20
    # A frequent-items sketch that tracks k items is off by at most 3.5 / k of the total.
    max_items = int(3.5 / max_error) + 1
    partial_sketches = (
        events.filter(col("source_ip_address").isNotNull())
        .groupBy((spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(
            call_function(
                "approx_top_k_accumulate", col("source_ip_address"), lit(max_items)
            ).alias("sketch"),
            count("*").alias("events"),
        )
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), lit(max_items))
    # Merging zero sketches fails. Unlike a global aggregate, grouping by a constant yields no row for empty input.
    totals = partial_sketches.groupBy(lit("all")).agg(
        merged_sketch.alias("sketch"), F.sum("events").alias("total_events")
    )
    top_k_estimates = call_function(
        "approx_top_k_estimate", col("sketch"), lit(max_items)
    )
    frequent_ips = totals.select(inline(top_k_estimates), "total_events")
    heavy_hitters = frequent_ips.filter(
        col("count") >= (min_share - max_error) * col("total_events")
    )
    return heavy_hitters.toDF("source_ip_address", "approx_count", "total_events")


def daily_sketches(events: DataFrame) -> DataFrame:
    """Build mergeable HLL sketches of source IPs and access keys per region and UTC day."""
    return (
        ev.with_identity(ev.filter_with_event_time(events), "access_key_id")
        .groupBy("aws_region", utc_day("event_time").alias("event_date"))
        .agg(
            count("*").alias("event_count"),
            _distinct_sketch("source_ip_address").alias("ip_sketch"),
            _distinct_sketch("access_key_id").alias("key_sketch"),
        )
    )


def _sketch_merge_aggregates() -> list[Column]:
    return [
        F.sum("event_count").alias("event_count"),
        hll_sketch_estimate(hll_union_agg("ip_sketch")).alias("approx_ips"),
        hll_sketch_estimate(hll_union_agg("key_sketch")).alias("approx_keys"),
    ]


def period_estimates(sketches: DataFrame, days: DayRange) -> DataFrame:
    """Compute per-region estimates for a date range using only the output of `daily_sketches`."""
    return (
        sketches.filter(days.has_date(col("event_date")))
        .groupBy("aws_region")
        .agg(*_sketch_merge_aggregates())
    )


def rolling_estimates(sketches: DataFrame, period_days: int = 7) -> DataFrame:
    """For each `daily_sketches` row, compute estimates over the `period_days` window ending on its date."""
    exploded = sketches.withColumn(
        "age", explode(sequence(lit(0), lit(period_days - 1)))
    )
    periods = exploded.groupBy(
        "aws_region", date_add("event_date", "age").alias("event_date")
    ).agg(*_sketch_merge_aggregates(), F.min("age").alias("youngest"))
    return periods.filter(col("youngest") == 0).drop("youngest")
