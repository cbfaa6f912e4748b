"""Activity reports for a single access key or role."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from auditloom.functions import events as ev
from auditloom.investigations.templates import list_events
from auditloom.operators.ordering import value_counts

_CALL_COLUMNS = (
    "event_time",
    "event_name",
    "event_source",
    "source_ip_address",
    "user_agent",
)
_ROLE_FIELDS = ("user_name", "role_name", "user_arn")


def key_events(events: DataFrame, access_key_id: str) -> DataFrame:
    """Return the events for the given access key."""
    candidates = ev.prefilter_by_identity(
        events, access_key_id, "access_key_id", "user_type", "user_name"
    )
    return candidates.filter(col("access_key_id") == access_key_id)


def role_events(events: DataFrame, role_name: str) -> DataFrame:
    """Return events whose user name, session issuer or ARN contains `role_name` as a literal substring."""
    matches_role = ev.any_of(col(field).contains(role_name) for field in _ROLE_FIELDS)
    return ev.prefilter_by_identity(
        events, role_name, "user_type", *_ROLE_FIELDS
    ).filter(matches_role)


def key_activity(
    events: DataFrame, access_key_id: str, ordered: bool = True
) -> DataFrame:
    """Select the report columns from `key_events`, newest first if `ordered`."""
    columns = (
        *_CALL_COLUMNS,
        "access_key_id",
        "user_type",
        "user_name",
        "aws_region",
        "request_parameters",
    )
    return list_events(key_events(events, access_key_id), columns, ordered)


def role_activity(events: DataFrame, role_name: str, ordered: bool = True) -> DataFrame:
    """Select the report columns from `role_events`, newest first if `ordered`."""
    columns = (
        *_CALL_COLUMNS,
        "user_type",
        *_ROLE_FIELDS,
        "aws_region",
        "request_parameters",
    )
    return list_events(role_events(events, role_name), columns, ordered)


def activity_summary(events: DataFrame) -> DataFrame:
    """Return one row with the event count and the earliest and latest event times."""
    return events.agg(
        count("*").alias("total_events"),
        F.min("event_time").alias("earliest_event"),
        F.max("event_time").alias("latest_event"),
    )


def summary(events: DataFrame) -> DataFrame:
    """Return one row with the event count, time span, and distinct service, action and IP counts."""
    return events.agg(
        count("*").alias("total_events"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        count_distinct("event_source").alias("unique_services"),
        count_distinct("event_name").alias("unique_actions"),
        count_distinct("source_ip_address").alias("unique_ips"),
    )


def activity_breakdown(
    events: DataFrame, top_actions: int = 10, with_user_types: bool = False
) -> DataFrame:
    """Count events for the most frequent actions, all source IPs and, optionally, all identity types."""
    sections = {"action": "event_name", "source_ip": "source_ip_address"}
    if with_user_types:
        events = ev.with_identity(events, "user_type")
        sections["user_type"] = "user_type"
    return value_counts(events, sections, limits={"action": top_actions})
