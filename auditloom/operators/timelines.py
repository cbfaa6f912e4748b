"""Skew-resistant, order-dependent operations on each key's timeline.

A plain window per key would sort all rows of a hot key in one task. These
operators partition by key and time slot instead, and pass only a few rows
per slot to any step that spans a key's whole timeline.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    desc,
    inline,
    lag,
    lead,
    lit,
    struct,
    unix_micros,
    when,
)

from auditloom.functions.times import HOUR, MICROS, floor_divide, slot
from auditloom.storage import materialize


def aggregate_time_slots(
    events: DataFrame, gap_seconds: int, *keys: Column | str
) -> DataFrame:
    """Compute `event_count`, `first_event` and `last_event` by `keys` and time `slot`.

    A slot is no longer than the session gap, so a key's events within it belong to one session.
    """
    return events.groupBy(*keys, slot("event_time", gap_seconds).alias("slot")).agg(
        count("*").alias("event_count"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def with_session_start(slot_stats: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Add `session_start` to materialized `aggregate_time_slots` output. A gap over `gap_seconds` ends a session."""
    slots = slot_stats.groupBy(key, "slot").agg(
        F.min("first_event").alias("opened"), F.max("last_event").alias("closed")
    )
    key_window = Window.partitionBy(key).orderBy("slot")
    gap = unix_micros("opened") - unix_micros(lag("closed").over(key_window))
    starts = slots.withColumn(
        "start", when(gap.isNull() | (gap > gap_seconds * MICROS), col("opened"))
    )
    sessions = starts.select(
        key, "slot", F.max("start").over(key_window).alias("session_start")
    )
    return slot_stats.join(sessions, [key, "slot"])


def sessionize(
    events: DataFrame, key: str, gap_seconds: int, detail_cols: list[str]
) -> DataFrame:
    """Sessionize each key's events, returning slot aggregates by `key` and `detail_cols` with `session_start`."""
    slot_stats = materialize(
        aggregate_time_slots(events, gap_seconds, key, *detail_cols)
    )
    return with_session_start(slot_stats, key, gap_seconds).drop("slot")


def _with_cross_hour_aggregate(
    df: DataFrame,
    key: str,
    hourly_agg: Column,
    window_fn: Callable[[WindowSpec], Column],
) -> DataFrame:
    """Add `hour` and `other_hours`, the result of applying `window_fn` across the key's `hourly_agg` values."""
    with_hour = df.withColumn("hour", slot("event_time", HOUR))
    hourly = with_hour.groupBy(key, "hour").agg(hourly_agg.alias("figure"))
    hourly = hourly.select(
        key,
        "hour",
        window_fn(Window.partitionBy(key).orderBy("hour")).alias("other_hours"),
    )
    return with_hour.join(hourly, [key, "hour"])


def with_next_time(df: DataFrame, key: str) -> DataFrame:
    """Add `next_time`, the key's next event time or null. Expects one row per `key` and `event_time`."""
    enriched = _with_cross_hour_aggregate(
        df, key, F.min("event_time"), lead("figure").over
    )
    within_hour = lead("event_time").over(
        Window.partitionBy(key, "hour").orderBy("event_time")
    )
    return enriched.select(
        *df.columns, coalesce(within_hour, "other_hours").alias("next_time")
    )


def with_preceding_total(df: DataFrame, key: str) -> DataFrame:
    """Add `total_before`, the total `weight` of the key's earlier rows. Expects one row per `key` and `event_time`."""
    hourly = col("figure")
    enriched = _with_cross_hour_aggregate(
        df, key, F.sum("weight"), lambda window: F.sum(hourly).over(window) - hourly
    )
    within_hour = F.sum("weight").over(
        Window.partitionBy(key, "hour").orderBy("event_time")
    ) - col("weight")
    return enriched.select(
        *df.columns, (within_hour + col("other_hours")).alias("total_before")
    )


def sum_weights_in_range(
    df: DataFrame, key: str, from_micros: int, to_micros: int
) -> DataFrame:
    """For each anchor row, sum its key's weights within a time range relative to the anchor.

    `df` has one row per `key` and `event_time`, with `is_anchor` and
    `weight`. Both bounds are inclusive. Returns `key`, `anchor_time`,
    `total`, `first_time` and `last_time`.

    Slots are as long as the range, so each range is the tail of one slot plus the head
    of the next. Running totals give both, which avoids a range join.
    """
    length = to_micros - from_micros + 1
    micros = unix_micros("event_time")
    lower = micros + from_micros
    upper = micros + to_micros

    def make_point(role: str, position: Column, condition: Column) -> Column:
        return when(
            condition, struct(lit(role).alias("role"), position.alias("position"))
        )

    is_anchor = col("is_anchor")
    spans_two_slots = floor_divide(upper, length) > floor_divide(lower, length)
    point_structs = array(
        make_point("weight", micros, col("weight") > 0),
        make_point("tail", lower, is_anchor),
        make_point("head", upper, is_anchor & spans_two_slots),
    )
    points = df.select(
        key, "event_time", "weight", inline(array_compact(point_structs))
    )

    is_weight = col("role") == "weight"
    slot_window = Window.partitionBy(key, "slot")
    head_window = slot_window.orderBy("position")
    tail_window = slot_window.orderBy(desc("position"))

    def running_agg(agg_fn: Callable[[Column], Column], column: str) -> Column:
        value = agg_fn(when(is_weight, col(column)))
        return when(col("role") == "head", value.over(head_window)).otherwise(
            value.over(tail_window)
        )

    partial_aggs = points.withColumn(
        "slot", floor_divide(col("position"), length)
    ).select(
        key,
        "role",
        col("event_time").alias("anchor_time"),
        running_agg(F.sum, "weight").alias("total"),
        running_agg(F.min, "event_time").alias("first_time"),
        running_agg(F.max, "event_time").alias("last_time"),
    )
    return (
        partial_aggs.filter(~is_weight)
        .groupBy(key, "anchor_time")
        .agg(
            coalesce(F.sum("total"), lit(0)).alias("total"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
    )


def find_active_periods(state_events: DataFrame, keys: list[str]) -> DataFrame:
    """Return the periods in which each key's state was on: `keys`, `opened_at` and `closed_at`.

    `state_events` has `keys`, `event_time` and `turns_on`. The initial state is off, events that
    repeat the current state are ignored, and on sorts before off at equal timestamps.
    """
    turns_on = col("turns_on")

    def make_window(partition_col: str) -> WindowSpec:
        return Window.partitionBy(*keys, partition_col).orderBy(
            "event_time", turns_on.desc()
        )

    def filter_transitions(
        df: DataFrame, partition_col: str, initial_state: bool | None
    ) -> DataFrame:
        previous_state = lag("turns_on", default=initial_state).over(
            make_window(partition_col)
        )
        return df.withColumn("changes", ~turns_on.eqNullSafe(previous_state)).filter(
            "changes"
        )

    deduplicated = state_events.select(*keys, "event_time", "turns_on").distinct()
    hourly = filter_transitions(
        deduplicated.withColumn("hour", slot("event_time", HOUR)), "hour", None
    )

    # A period that follows an off event and closes within the same hour is independent of other hours.
    # That leaves at most three transitions per hour in the key's cross-hour partition (null `lane`).
    def has_neighbour(offset: int) -> Column:
        return lag("turns_on", offset).over(make_window("hour")).isNotNull()

    is_intra_hour = when(turns_on, has_neighbour(1) & has_neighbour(-1)).otherwise(
        has_neighbour(2)
    )
    transitions = filter_transitions(
        hourly.withColumn("lane", when(is_intra_hour, col("hour"))), "lane", False
    )
    periods = transitions.withColumn(
        "closed_at", lead("event_time").over(make_window("lane"))
    )
    return periods.filter(turns_on).select(
        *keys, col("event_time").alias("opened_at"), "closed_at"
    )
