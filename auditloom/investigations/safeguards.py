"""Detect bypassed or probed security controls: root usage, missing MFA, permission probing and logging changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    when,
)

from auditloom.functions import events as ev
from auditloom.functions.text import is_non_empty
from auditloom.functions.times import HOUR, MICROS, hour_start, slot
from auditloom.operators.groups import salted_join_totals
from auditloom.operators.timelines import sum_weights_in_range
from auditloom.storage import materialize

ROOT_TYPE = "Root"


def root_activity(events: DataFrame) -> DataFrame:
    """Summarize root user activity per account: event counts, distinct IPs, and first and last event times."""
    root_events = ev.prefilter_by_identity(events, ROOT_TYPE, "user_type").filter(
        col("user_type") == ROOT_TYPE
    )
    return root_events.groupBy("recipient_account_id").agg(
        count("*").alias("event_count"),
        count_if(ev.is_console_login()).alias("login_events"),
        count_if(ev.is_creation() | ev.is_change() | ev.is_escalation()).alias(
            "changing_events"
        ),
        count_distinct("source_ip_address").alias("unique_ips"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def roles_without_mfa(events: DataFrame) -> DataFrame:
    """Return the roles used in sessions without MFA, with their usage counts."""
    without_mfa = col("mfa_authenticated") == "false"
    return (
        ev.pre_aggregate(
            events, "role_name", "caller_account", "access_key_id", "mfa_authenticated"
        )
        .filter(is_non_empty("role_name"))
        .groupBy("caller_account", "role_name")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.sum(when(without_mfa, col("event_count"))).alias("events_without_mfa"),
            count_distinct(when(without_mfa, col("access_key_id"))).alias(
                "keys_without_mfa"
            ),
            F.max(when(without_mfa, col("last_event"))).alias("last_without_mfa"),
        )
        .filter(col("events_without_mfa") > 0)
    )


def permission_probing(events: DataFrame, min_actions: int = 5) -> DataFrame:
    """Find callers denied many distinct actions within a clock hour, as happens when a stolen key is tested."""
    denied_events = ev.with_response(
        ev.filter_with_event_time(events), "error_code"
    ).filter(ev.is_refused())
    return (
        ev.with_identity(denied_events, *ev.ACTOR_FIELDS)
        .groupBy(
            "recipient_account_id",
            ev.actor().alias("actor"),
            hour_start("event_time").alias("hour_start"),
        )
        .agg(
            count("*").alias("refused_calls"),
            count_distinct("event_name").alias("refused_actions"),
            count_distinct("event_source").alias("refused_services"),
        )
        .filter(col("refused_actions") >= min_actions)
    )


def logging_changes(events: DataFrame, within_seconds: int = HOUR) -> DataFrame:
    """Find when callers stopped or changed logging, and count their other calls in that account around that time."""
    slot_keys = ["recipient_account_id", "slot"]
    calls = events.withColumn("slot", slot("event_time", within_seconds)).dropna(
        subset=slot_keys
    )
    is_change = ev.is_logging_change().eqNullSafe(True)
    # Logging changes are rare, so parse identities only in the time slots around them.
    slots = calls.groupBy(*slot_keys).agg(
        count("*").alias("row_count"), bool_or(is_change).alias("has_change")
    )
    adjacent_window = (
        Window.partitionBy("recipient_account_id").orderBy("slot").rangeBetween(-1, 1)
    )
    flagged_slots = materialize(
        slots.withColumn("is_near", bool_or("has_change").over(adjacent_window))
    )
    timeline = (
        ev.with_identity(
            salted_join_totals(calls, flagged_slots, slot_keys).filter("is_near"),
            *ev.ACTOR_FIELDS,
        )
        .groupBy(
            struct("recipient_account_id", ev.actor().alias("actor")).alias("caller"),
            "event_time",
        )
        .agg(
            bool_or(is_change).alias("is_anchor"), count_if(~is_change).alias("weight")
        )
    )
    return sum_weights_in_range(
        timeline, "caller", -within_seconds * MICROS, within_seconds * MICROS
    ).select(
        "caller.*",
        col("anchor_time").alias("changed_at"),
        col("total").alias("nearby_calls"),
        col("first_time").alias("first_call"),
        col("last_time").alias("last_call"),
    )
