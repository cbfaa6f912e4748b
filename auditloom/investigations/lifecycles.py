"""Policy grant and instance lifecycles, reconstructed from their start and end events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, when

from auditloom.functions import events as ev
from auditloom.functions.json_text import parse_json, with_json_fields
from auditloom.functions.times import seconds_between
from auditloom.operators.timelines import find_active_periods

_INSTANCE_LIST = "struct<instancesSet:struct<items:array<struct<instanceId:string>>>>"


def _successful_calls(events: DataFrame, *actions: str) -> DataFrame:
    calls = ev.filter_with_event_time(events).filter(col("event_name").isin(*actions))
    return ev.with_response(calls, "error_code").filter(~ev.is_refused())


def policy_grant_periods(events: DataFrame) -> DataFrame:
    """Return the periods when each policy was attached to each user; `revoked_at` is null if still attached."""
    keys = ["recipient_account_id", "target_user", "policy_arn"]
    calls = _successful_calls(events, "AttachUserPolicy", "DetachUserPolicy")
    state_changes = (
        with_json_fields(
            calls,
            "request_parameters",
            {"target_user": "userName", "policy_arn": "policyArn"},
        )
        .dropna(subset=keys)
        .withColumn("turns_on", col("event_name") == "AttachUserPolicy")
    )
    return find_active_periods(state_changes, keys).toDF(
        *keys, "granted_at", "revoked_at"
    )


def _instance_calls(events: DataFrame, action: str, json_column: str) -> DataFrame:
    items = parse_json(col(json_column), _INSTANCE_LIST)["instancesSet"]["items"]
    exploded = _successful_calls(events, action).withColumn(
        "instance_id", explode(items["instanceId"])
    )
    return exploded.dropna(subset="instance_id")


def instance_lifetimes(events: DataFrame) -> DataFrame:
    """Return each instance's lifetime from launch to termination; `terminated_at` is null if still running."""
    launches = (
        _instance_calls(events, "RunInstances", "response_elements")
        .groupBy("instance_id")
        .agg(
            F.min("recipient_account_id").alias("recipient_account_id"),
            F.min("event_time").alias("launched_at"),
        )
    )
    terminations = _instance_calls(
        events, "TerminateInstances", "request_parameters"
    ).select("instance_id", "event_time")
    valid_termination_time = when(
        col("event_time") >= col("launched_at"), col("event_time")
    )
    return (
        launches.join(terminations.distinct(), "instance_id", "left")
        .groupBy(*launches.columns)
        .agg(F.min(valid_termination_time).alias("terminated_at"))
        .withColumn("lifetime_seconds", seconds_between("launched_at", "terminated_at"))
    )
