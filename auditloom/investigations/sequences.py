"""Detect temporal patterns in events: bursts, follow-up actions, sessions, inactivity and first-seen values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    timestamp_seconds,
    try_divide,
)

from auditloom.functions import events as ev
from auditloom.functions.text import is_non_empty
from auditloom.functions.times import (
    DAY,
    HOUR,
    MICROS,
    DayRange,
    floor_divide,
    hour_start,
    midnight,
    seconds_between,
    slot,
    utc_day,
)
from auditloom.operators.groups import aggregate_by, with_group_aggregates
from auditloom.operators.ordering import sort_key, stack_values
from auditloom.operators.timelines import sum_weights_in_range, sessionize
from auditloom.storage import materialize

SESSION_GAP_SECONDS = 1_800


def login_bursts(
    events: DataFrame, within_seconds: int = 600, min_failures: int = 5
) -> DataFrame:
    """Find successful console logins that follow a burst of failures from the same IP address."""
    attempts = ev.filter_with_event_time(events).filter(
        ev.is_console_login() & col("source_ip_address").isNotNull()
    )
    is_success = col("login_result").eqNullSafe("Success")
    timeline = (
        ev.with_response(attempts, "login_result")
        .select("source_ip_address", "event_time", "event_id", "login_result")
        .distinct()
        .groupBy("source_ip_address", "event_time")
        .agg(
            bool_or(is_success).alias("is_anchor"),
            count_if(ev.is_failed_login()).alias("weight"),
        )
    )
    bursts = sum_weights_in_range(
        timeline, "source_ip_address", -within_seconds * MICROS, 0
    )
    return bursts.filter(col("total") >= min_failures).select(
        "source_ip_address",
        col("anchor_time").alias("login_time"),
        col("total").alias("failure_count"),
        col("first_time").alias("first_failure"),
    )


def escalation_then_exfiltration(
    events: DataFrame, within_seconds: int = HOUR
) -> DataFrame:
    """Find privilege escalations followed by data reads by the same user."""
    relevant_events = ev.filter_with_actor(
        ev.filter_with_event_time(events).filter(
            ev.is_escalation() | ev.is_data_read()
        ),
        "user_name",
    )
    timeline = relevant_events.groupBy("user_name", "event_time").agg(
        bool_or(ev.is_escalation()).alias("is_anchor"),
        count_if(ev.is_data_read()).alias("weight"),
    )
    read_counts = sum_weights_in_range(
        timeline, "user_name", 1, within_seconds * MICROS
    )
    return read_counts.filter(col("total") > 0).select(
        "user_name",
        col("anchor_time").alias("escalation_time"),
        col("total").alias("read_count"),
        col("first_time").alias("first_read"),
        col("last_time").alias("last_read"),
    )


def user_sessions(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each named user's events, starting a new session after a gap of more than `gap_seconds`."""
    user_events = ev.filter_with_actor(ev.filter_with_event_time(events), "user_name")
    return (
        sessionize(
            user_events, "user_name", gap_seconds, ["source_ip_address", "event_name"]
        )
        .groupBy("user_name", "session_start")
        .agg(
            F.max("last_event").alias("session_end"),
            F.sum("event_count").alias("event_count"),
            count_distinct("source_ip_address").alias("unique_ips"),
            count_distinct("event_name").alias("unique_actions"),
        )
    )


def first_seen(events: DataFrame, days: DayRange) -> DataFrame:
    """Return the IP addresses, regions and actions first seen during `days` for each user with earlier history."""
    in_history = col("event_time") < midnight(days.start)
    relevant_events = events.filter(in_history | days.has_instant(col("event_time")))
    columns_by_kind = {
        "source_ip": "source_ip_address",
        "region": "aws_region",
        "action": "event_name",
    }
    user_counts = ev.pre_aggregate(
        relevant_events, "user_name", *columns_by_kind.values()
    ).filter(is_non_empty("user_name"))
    user_items = materialize(
        stack_values(
            user_counts, columns_by_kind, "user_name", "first_event", "event_count"
        )
        .groupBy("user_name", col("section_name").alias("item_kind"), "item_name")
        .agg(
            F.min("first_event").alias("first_seen"),
            F.sum("event_count").alias("event_count"),
        )
    )
    seen_before = col("first_seen") < midnight(days.start)
    known_user_items = with_group_aggregates(
        user_items, aggregate_by("user_name", is_known=bool_or(seen_before))
    ).filter("is_known")
    return known_user_items.filter(~seen_before & col("item_name").isNotNull()).drop(
        "is_known"
    )


def keys_used_from_multiple_ips(events: DataFrame, min_addresses: int = 2) -> DataFrame:
    """Find access keys used from multiple IP addresses within a clock hour, which may indicate a stolen key."""
    events_with_hour = ev.filter_with_event_time(events).withColumn(
        "hour_start", hour_start("event_time")
    )
    return (
        ev.pre_aggregate(
            events_with_hour,
            "access_key_id",
            "hour_start",
            "source_ip_address",
            "aws_region",
        )
        .filter(is_non_empty("access_key_id"))
        .groupBy("access_key_id", "hour_start")
        .agg(
            count_distinct("source_ip_address").alias("unique_ips"),
            count_distinct("aws_region").alias("unique_regions"),
            F.sum("event_count").alias("event_count"),
        )
        .filter(col("unique_ips") >= min_addresses)
    )


def reactivated_keys(events: DataFrame, idle_days: int = 14) -> DataFrame:
    """Find access keys used again after at least `idle_days` of inactivity."""
    if idle_days < 1:
        raise ValueError("idle_days must be at least 1")
    # A qualifying gap cannot fall within a single day, so the window needs only one row per key and day.
    active_days = (
        ev.pre_aggregate(
            ev.filter_with_event_time(events).withColumn("day", utc_day("event_time")),
            "access_key_id",
            "day",
            "source_ip_address",
        )
        .filter(is_non_empty("access_key_id"))
        .groupBy("access_key_id", "day")
        .agg(
            F.min(sort_key("first_event", "source_ip_address")).alias("first"),
            F.max("last_event").alias("last"),
        )
    )
    gaps = active_days.select(
        "access_key_id",
        lag("last")
        .over(Window.partitionBy("access_key_id").orderBy("day"))
        .alias("last_used"),
        col("first.first_event").alias("woke_at"),
        "first.source_ip_address",
    )
    gap_days = floor_divide(seconds_between("last_used", "woke_at"), DAY).cast("int")
    reactivations = gaps.select(
        "access_key_id",
        "last_used",
        "woke_at",
        gap_days.alias("idle_days"),
        "source_ip_address",
    )
    return reactivations.filter(col("idle_days") >= idle_days)


def volume_spikes(
    events: DataFrame, min_events: int = 20, factor: int = 5
) -> DataFrame:
    """Find hours in which an account's event count exceeds `factor` times its hourly mean over the previous 24 hours.

    The first 24 hours of the log have no complete baseline and are excluded.
    """
    hourly_counts = materialize(
        ev.filter_with_event_time(events)
        .filter(col("recipient_account_id").isNotNull())
        .groupBy("recipient_account_id", slot("event_time", HOUR).alias("hour"))
        .agg(count("*").alias("event_count"))
    )
    trailing_window = (
        Window.partitionBy("recipient_account_id").orderBy("hour").rangeBetween(-24, -1)
    )
    with_baseline = hourly_counts.withColumn(
        "previous_count", coalesce(F.sum("event_count").over(trailing_window), lit(0))
    )
    daily_rate = 24 * col("event_count")
    return with_baseline.filter(
        (col("hour") >= hourly_counts.agg(F.min("hour")).scalar() + 24)
        & (col("event_count") >= min_events)
        & (daily_rate > factor * col("previous_count"))
    ).select(
        "recipient_account_id",
        timestamp_seconds(col("hour") * HOUR).alias("hour_start"),
        "event_count",
        "previous_count",
        try_divide(daily_rate, "previous_count").alias("spike_ratio"),
    )
