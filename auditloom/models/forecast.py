"""Forecast one week of hourly event counts per region from its level and daily and weekly seasonality.

Events are first aggregated by region and hour. All later steps work on those
aggregates, so their row count is bounded by the time range rather than event volume.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    try_divide,
    var_samp,
    when,
)

from auditloom.functions import events as ev
from auditloom.functions.times import HOUR, floor_divide, slot
from auditloom.storage import materialize

HOURS_PER_WEEK = 168


def _over_region_window(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy("aws_region"))


def _build_hourly_grid(events: DataFrame, origin_hour: int) -> DataFrame:
    """Return zero-filled hourly counts for each region with history, from its first hour to a week after `origin_hour`."""
    hourly_counts = materialize(
        ev.filter_with_event_time(events)
        .filter(
            col("aws_region").isNotNull()
            & (slot("event_time", HOUR) < origin_hour + HOURS_PER_WEEK)
        )
        .groupBy("aws_region", slot("event_time", HOUR).alias("hour"))
        .agg(count("*").alias("events"))
    )
    regions = (
        hourly_counts.groupBy("aws_region")
        .agg(F.min("hour").alias("first"))
        .filter(col("first") < origin_hour)
    )
    hours = sequence("first", lit(origin_hour + HOURS_PER_WEEK - 1))
    grid = regions.select("aws_region", explode(hours).alias("hour"))
    return grid.join(hourly_counts, ["aws_region", "hour"], "left").fillna(0, "events")


def _fit_effect(grid: DataFrame, seasonal_bucket: Column) -> DataFrame:
    """Estimate the effect of each `seasonal_bucket`, add it to `fitted` and subtract it from `residual`.

    Bucket means are shrunk by the fraction of their variance attributable to noise, so
    a low-volume region gets a flat forecast and a strongly seasonal one keeps its peaks.
    """
    bucket_window = Window.partitionBy("aws_region", seasonal_bucket)
    is_observed = col("residual").isNotNull()
    bucket_stats = grid.withColumns(
        {
            "cell_mean": avg("residual").over(bucket_window),
            "cell_noise": try_divide(
                var_samp("residual").over(bucket_window),
                count("residual").over(bucket_window),
            ),
        }
    )
    noise_variance = _over_region_window(avg(when(is_observed, col("cell_noise"))))
    total_variance = _over_region_window(avg(when(is_observed, col("cell_mean") ** 2)))
    shrinkage_factor = greatest(
        1 - try_divide(noise_variance, total_variance), lit(0.0)
    )
    effect = col("effect")
    effects_df = bucket_stats.withColumn(
        "effect", coalesce(shrinkage_factor * col("cell_mean"), lit(0.0))
    )
    return effects_df.withColumns(
        {"fitted": col("fitted") + effect, "residual": col("residual") - effect}
    ).select(*grid.columns)


def forecast_hourly_volume(events: DataFrame, origin: datetime) -> DataFrame:
    """Return `forecast_count` and `actual_count` for the 168 hours from `origin`, fitted on all earlier events."""
    origin_hour = int(origin.timestamp()) // HOUR
    hour = col("hour")
    is_future = hour >= origin_hour
    historical_count = when(~is_future, col("events"))
    hourly_mean = _over_region_window(avg(historical_count))
    last_week_total = _over_region_window(
        F.sum(when(hour >= origin_hour - HOURS_PER_WEEK, historical_count))
    )
    # Average last week's total with the weekly mean, capping the mean so it cannot mask a recent drop.
    week_total = (
        last_week_total + least(hourly_mean * HOURS_PER_WEEK, 2 * last_week_total)
    ) / 2

    grid = _build_hourly_grid(events, origin_hour).repartition("aws_region")
    grid = grid.withColumns(
        {
            "fitted": hourly_mean,
            "residual": historical_count - hourly_mean,
            "week_total": week_total,
        }
    )
    hour_of_week = pmod(hour, lit(HOURS_PER_WEEK))
    for seasonal_bucket in (
        pmod(hour, lit(24)),
        floor_divide(hour_of_week, 24),
        hour_of_week,
    ):
        grid = _fit_effect(grid, seasonal_bucket)

    hourly_weight = greatest("fitted", lit(0.0))
    share = coalesce(
        try_divide(hourly_weight, _over_region_window(F.sum(hourly_weight))),
        lit(1 / HOURS_PER_WEEK),
    )
    return grid.filter(is_future).select(
        "aws_region",
        timestamp_seconds(hour * HOUR).alias("hour_start"),
        col("events").alias("actual_count"),
        F.round(share * col("week_total"), 9).alias("forecast_count"),
    )
