"""The ten investigation templates. Each takes an events DataFrame, so callers can apply any filter first.

Records are not deduplicated. Results are sorted by default; pass `ordered=False` to skip that shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    lit,
)

from auditloom.functions import events as ev
from auditloom.functions.json_text import may_contain
from auditloom.operators.ordering import sort_by_time_desc, salted_sort
from auditloom.storage import materialize

# An action is rare below the first threshold. An IP address is anomalous above either of the other two.
RARE_CALL_THRESHOLD = 5
HIGH_VOLUME_THRESHOLD = 100
MULTI_REGION_THRESHOLD = 2


def list_events(
    events: DataFrame, columns: tuple[str, ...], ordered: bool = True
) -> DataFrame:
    """Select `columns`, which may include identity fields, sorted newest first if `ordered`."""
    result = ev.with_identity(
        events, *(name for name in columns if name in ev.IDENTITY_FIELDS)
    ).select(*columns)
    return (
        sort_by_time_desc(result, parses=not ev.is_landed(events))
        if ordered
        else result
    )


def _sort_if_ordered(df: DataFrame, ordered: bool, *sort_columns: Column) -> DataFrame:
    return df.orderBy(*sort_columns) if ordered else df


def failed_logins(
    events: DataFrame, record_level_codes: bool = False, ordered: bool = True
) -> DataFrame:
    """List sign-in and authentication calls, and every call that returned an error code.

    Set `record_level_codes` to also include top-level error codes, for events with `raw_record`.
    """
    events = (
        ev.with_any_error_code(events)
        if record_level_codes
        else ev.with_response(events, "error_code")
    )
    columns = (
        "event_time",
        "source_ip_address",
        "user_agent",
        "user_type",
        "user_name",
        "event_name",
        "error_code",
    )
    return list_events(events.filter(ev.is_sign_in_or_refused()), columns, ordered)


def privilege_escalation(events: DataFrame, ordered: bool = True) -> DataFrame:
    """List role assumptions and policy grants, including denied attempts."""
    columns = (
        "event_time",
        "event_name",
        "user_type",
        "user_name",
        "source_ip_address",
        "request_parameters",
    )
    return list_events(events.filter(ev.is_escalation()), columns, ordered)


def unusual_api_calls(
    events: DataFrame, below_calls: int = RARE_CALL_THRESHOLD, ordered: bool = True
) -> DataFrame:
    """Find actions called fewer than `below_calls` times, with their distinct IP and user counts."""
    # Count first, which reads only one column, so that identities are parsed only for the rare calls.
    counts = events.groupBy(col("event_name").alias("rare_name")).count()
    rare_actions = materialize(counts.filter(col("count") < below_calls).drop("count"))
    rare_calls = events.join(
        rare_actions, col("event_name").eqNullSafe(col("rare_name")), "left_semi"
    )
    result = (
        ev.with_identity(rare_calls, "user_name")
        .groupBy("event_name")
        .agg(
            count("*").alias("call_count"),
            count_distinct("source_ip_address").alias("unique_ips"),
            count_distinct("user_name").alias("unique_users"),
        )
    )
    return _sort_if_ordered(
        result, ordered, asc("call_count"), asc_nulls_last("event_name")
    )


def resource_creation(events: DataFrame, ordered: bool = True) -> DataFrame:
    """List calls that create, launch or run a resource."""
    columns = (
        "event_time",
        "event_name",
        "event_source",
        "user_name",
        "aws_region",
        "request_parameters",
    )
    return list_events(events.filter(ev.is_creation()), columns, ordered)


def service_usage(events: DataFrame, ordered: bool = True) -> DataFrame:
    """Summarize each service's event count, distinct actions and users, and first and last use."""
    result = (
        ev.pre_aggregate(events, "event_source", "event_name", "user_name")
        .groupBy("event_source")
        .agg(
            F.sum("event_count").alias("event_count"),
            count_distinct("event_name").alias("unique_events"),
            count_distinct("user_name").alias("unique_users"),
            F.min("first_event").alias("first_event"),
            F.max("last_event").alias("last_event"),
        )
    )
    return _sort_if_ordered(
        result, ordered, desc("event_count"), asc_nulls_last("event_source")
    )


def configuration_changes(events: DataFrame, ordered: bool = True) -> DataFrame:
    """List update, modify, put and set calls."""
    columns = (
        "event_time",
        "event_name",
        "event_source",
        "user_name",
        "source_ip_address",
        "request_parameters",
    )
    return list_events(events.filter(ev.is_change()), columns, ordered)


def timeline_reconstruction(
    events: DataFrame,
    ip_address: str | None = None,
    username: str | None = None,
    ordered: bool = True,
) -> DataFrame:
    """List all events that match `ip_address` or `username`, oldest first."""
    matches_ip = col("source_ip_address") == lit(ip_address)
    if username and "user_name" not in events.columns:
        events = events.filter(matches_ip | may_contain(col("user_identity"), username))
    matched_events = ev.with_identity(events, "user_name").filter(
        matches_ip | (col("user_name") == lit(username))
    )
    result = matched_events.select(
        "event_time",
        "event_name",
        "event_source",
        "user_name",
        "source_ip_address",
        "user_agent",
        "request_id",
    )
    return (
        salted_sort(
            result, asc_nulls_last("event_time"), parses=not ev.is_landed(events)
        )
        if ordered
        else result
    )


def user_activity(events: DataFrame, ordered: bool = True) -> DataFrame:
    """Summarize each named user's event count, distinct actions and IPs, and first and last activity."""
    result = (
        ev.pre_aggregate(
            events, "user_name", "user_type", "event_name", "source_ip_address"
        )
        .filter(col("user_name").isNotNull())
        .groupBy("user_name", "user_type")
        .agg(
            F.sum("event_count").alias("total_events"),
            count_distinct("event_name").alias("unique_events"),
            count_distinct("source_ip_address").alias("unique_ips"),
            F.min("first_event").alias("first_activity"),
            F.max("last_event").alias("last_activity"),
        )
    )
    return _sort_if_ordered(result, ordered, desc("total_events"), asc("user_name"))


def is_anomalous_source(above_events: int, above_regions: int) -> Column:
    """Check whether either threshold is exceeded. Requires the `event_count` and `regions_accessed` columns."""
    return (col("event_count") > above_events) | (
        col("regions_accessed") > above_regions
    )


def anomalous_behavior(
    events: DataFrame,
    above_events: int = HIGH_VOLUME_THRESHOLD,
    above_regions: int = MULTI_REGION_THRESHOLD,
    ordered: bool = True,
) -> DataFrame:
    """Find IP addresses with a high event volume or with activity in many regions."""
    result = (
        ev.pre_aggregate(
            events, "source_ip_address", "event_name", "user_name", "aws_region"
        )
        .groupBy("source_ip_address")
        .agg(
            F.sum("event_count").alias("event_count"),
            count_distinct("event_name").alias("unique_events"),
            count_distinct("user_name").alias("unique_users"),
            count_distinct("aws_region").alias("regions_accessed"),
        )
        .filter(is_anomalous_source(above_events, above_regions))
    )
    return _sort_if_ordered(
        result, ordered, desc("event_count"), asc_nulls_last("source_ip_address")
    )


def data_exfiltration(events: DataFrame, ordered: bool = True) -> DataFrame:
    """List calls that read or copy stored objects, database logs or query results."""
    columns = (
        "event_time",
        "event_name",
        "user_name",
        "source_ip_address",
        "request_parameters",
    )
    return list_events(events.filter(ev.is_data_read()), columns, ordered)
