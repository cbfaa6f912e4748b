"""Summaries of a set of events, usually filtered to a date range."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    format_string,
    lit,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from auditloom.functions import events as ev
from auditloom.functions.text import is_non_empty, log_safe
from auditloom.functions.times import DayRange, hour_of_day, hour_start, utc_day
from auditloom.investigations import templates
from auditloom.operators.ordering import top
from auditloom.storage import materialize, materialize_with_metrics

log = logging.getLogger(__name__)


def overview(events: DataFrame) -> DataFrame:
    """Return one row with the event count, distinct service, action and IP counts, and time span."""
    return events.agg(
        F.count("*").alias("total_events"),
        count_distinct("event_source").alias("unique_services"),
        count_distinct("event_name").alias("unique_events"),
        count_distinct("source_ip_address").alias("unique_ips"),
        F.min("event_time").alias("earliest_event"),
        F.max("event_time").alias("latest_event"),
    )


def top_services(events: DataFrame, count: int = 10) -> DataFrame:
    """Return the top services by event count, with their distinct action counts."""
    services = events.groupBy("event_source").agg(
        F.count("*").alias("event_count"),
        count_distinct("event_name").alias("unique_events"),
    )
    return top(services, count, "event_count", "event_source")


def service_trends(events: DataFrame, days: DayRange) -> DataFrame:
    """Compare per-service counts in `days` with the prior period of equal length; new services get a null ratio."""
    is_current = days.has_instant(col("event_time"))
    return (
        DayRange(days.preceding().start, days.end)
        .restrict(events)
        .groupBy("event_source")
        .agg(
            count_if(is_current).alias("event_count"),
            count_if(~is_current).alias("previous_count"),
        )
        .withColumn("change_ratio", try_divide("event_count", "previous_count"))
    )


def top_users(events: DataFrame, count: int = 10) -> DataFrame:
    """Return the top (identity type, user name) pairs by event count."""
    users = (
        ev.pre_aggregate(events, "user_type", "user_name", "event_name")
        .filter(col("user_type").isNotNull())
        .groupBy("user_type", "user_name")
        .agg(
            F.sum("event_count").alias("activity_count"),
            count_distinct("event_name").alias("unique_actions"),
        )
    )
    display_name = (
        when(is_non_empty("user_name"), col("user_name"))
        .otherwise("N/A")
        .alias("display_name")
    )
    labeled_users = users.select(
        "user_type", "user_name", display_name, "activity_count", "unique_actions"
    )
    return top(labeled_users, count, "activity_count", "user_type", "user_name")


def hourly_timeline(events: DataFrame) -> DataFrame:
    """Count events and distinct services for each UTC hour that has events, in chronological order."""
    hourly_counts = (
        ev.filter_with_event_time(events)
        .groupBy(hour_start("event_time").alias("hour"))
        .agg(
            F.count("*").alias("event_count"),
            count_distinct("event_source").alias("unique_services"),
        )
    )
    return hourly_counts.orderBy("hour").select(
        utc_day("hour").alias("event_date"),
        hour_of_day("hour").alias("event_hour"),
        format_string("%02d:00", hour_of_day("hour")).alias("hour_label"),
        "event_count",
        "unique_services",
    )


def rarest_calls(
    events: DataFrame,
    highlights: int = 5,
    below_calls: int = templates.RARE_CALL_THRESHOLD,
) -> DataFrame:
    """Return rarely called actions, setting `is_highlight` on the `highlights` least frequent."""
    rare_calls = materialize(
        templates.unusual_api_calls(events, below_calls, ordered=False)
    )
    sort_order = (asc("call_count"), asc_nulls_last("event_name"))
    rarest = (
        rare_calls.orderBy(*sort_order)
        .limit(highlights)
        .select("event_name", lit(True))
        .toDF("rarest", "is_highlight")
    )
    flagged_calls = rare_calls.join(
        rarest, col("event_name").eqNullSafe(col("rarest")), "left"
    )
    return flagged_calls.drop("rarest").fillna(False).orderBy(*sort_order)


def log_event_summary(
    events: DataFrame, description: str, num_latest: int = 3
) -> DataFrame:
    """Log the event count and the `num_latest` most recent events, then return all events materialized."""
    events, metrics = materialize_with_metrics(events, events=F.count("*"))
    log.info("Found %d %s", metrics["events"], description)
    line = concat_ws(
        " ",
        col("event_time"),
        *(log_safe(col(name)) for name in ("event_name", "user_name")),
    )
    for row in (
        top(events, num_latest, "event_time", "event_name", "user_name")
        .select(line)
        .collect()
    ):
        log.info("  %s", row[0])
    return events


def latest_events(events: DataFrame, count: int = 1000) -> DataFrame:
    """Return five summary columns for the latest events, with deterministic tie-breaking."""
    # Compute the cutoff from timestamps alone so the main scan skips older row groups and parses very few rows.
    latest_times = top(
        ev.filter_with_event_time(events).select("event_time"), count, "event_time"
    )
    (cutoff_micros,) = latest_times.agg(unix_micros(F.min("event_time"))).first()
    recent_events = events.filter(
        col("event_time") >= timestamp_micros(lit(cutoff_micros).cast("bigint"))
    )
    tiebreakers = ("event_source", "event_name", "source_ip_address", "user_type")
    return top(
        ev.with_identity(recent_events, "user_type").select("event_time", *tiebreakers),
        count,
        "event_time",
        *tiebreakers,
    )


def sanitize_events_for_logging(events: DataFrame) -> DataFrame:
    """Sanitize the caller-controlled user agent, user name and request parameters to prevent log injection."""
    source_columns = {
        "safe_user_agent": "user_agent",
        "safe_user_name": "user_name",
        "safe_request": "request_parameters",
    }
    sanitized = ev.with_identity(events, "user_name").withColumns(
        {name: log_safe(col(source)) for name, source in source_columns.items()}
    )
    was_changed = ev.any_of(
        col(name) != col(source) for name, source in source_columns.items()
    )
    return sanitized.select(
        "event_id",
        *source_columns,
        coalesce(was_changed, lit(False)).alias("was_changed"),
    )
