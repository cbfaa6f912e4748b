"""Access investigations: password spraying, bucket exposure and least-privilege policies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    substring_index,
    transform,
    try_variant_get,
    when,
)

from auditloom.functions import events as ev
from auditloom.functions import json_text as js
from auditloom.functions.text import is_non_empty
from auditloom.functions.times import utc_day
from auditloom.operators.timelines import (
    find_active_periods,
    with_next_time,
    with_preceding_total,
)
from auditloom.storage import materialize

BUCKET_READ_ACTIONS = ("GetObject", "CopyObject")


def password_spraying(events: DataFrame, min_users: int = 5) -> DataFrame:
    """Find source IPs with failed console logins for at least `min_users` user names in one day.

    Redelivered events are deduplicated. `entered_users` counts the users who logged in
    successfully after their first failure from the same IP on the same day.
    """
    logins_df = (
        ev.filter_with_event_time(events)
        .filter(ev.is_console_login())
        .dropna(subset="source_ip_address")
    )
    attempts_df = ev.with_response(
        ev.filter_with_actor(logins_df, "user_name"), "login_result"
    )
    attempts_df = attempts_df.select(
        "source_ip_address", "user_name", "event_time", "event_id", "login_result"
    ).distinct()
    failed_at = when(ev.is_failed_login(), col("event_time"))
    user_stats_df = attempts_df.groupBy(
        "source_ip_address", utc_day("event_time").alias("event_date"), "user_name"
    ).agg(
        count(failed_at).alias("failures"),
        F.min(failed_at).alias("first"),
        F.max(failed_at).alias("last"),
        F.max(when(col("login_result") == "Success", col("event_time"))).alias(
            "last_success"
        ),
    )
    by_ip_and_day = user_stats_df.filter("failures > 0").groupBy(
        "source_ip_address", "event_date"
    )
    return by_ip_and_day.agg(
        count("*").alias("user_count"),
        F.sum("failures").alias("failure_count"),
        F.min("first").alias("first_failure"),
        F.max("last").alias("last_failure"),
        count_if(col("last_success") > col("first")).alias("entered_users"),
    ).filter(col("user_count") >= min_users)


def _successful_calls_with_bucket(events: DataFrame) -> DataFrame:
    successful_df = ev.with_response(events, "error_code").filter(~ev.is_refused())
    return js.with_json_fields(
        successful_df, "request_parameters", {"bucket_name": "bucketName"}
    )


def _usage_aggregates() -> list[Column]:
    return [
        F.sum("call_count").alias("call_count"),
        F.max("last_used").alias("last_used"),
    ]


def least_privilege_statements(events: DataFrame) -> DataFrame:
    """Build the minimal policy statements per service that allow only each user's or role's successful calls.

    An action is scoped to the buckets it was used on, unless any of its calls had no bucket. Actions with the
    same `resources` share a statement. `resource_list` and `action_list` hold the resources and actions as arrays.
    """
    calls_df = _successful_calls_with_bucket(
        events.filter(is_non_empty("event_source") & is_non_empty("event_name"))
    )
    aggregated_df = ev.pre_aggregate(
        calls_df, "user_identity", "event_source", "event_name", "bucket_name"
    )
    identity_fields = {
        "type": "type",
        "own_arn": "arn",
        "role_arn": "sessionContext.sessionIssuer.arn",
    }
    arn = when(col("type") == "IAMUser", col("own_arn")).when(
        col("type") == "AssumedRole", col("role_arn")
    )
    usage_df = (
        js.with_json_fields(aggregated_df, "user_identity", identity_fields)
        .withColumns(
            {
                "principal_arn": arn,
                "call_count": col("event_count"),
                "last_used": col("last_event"),
            }
        )
        .filter(is_non_empty("principal_arn"))
        .fillna("", "bucket_name")
    )
    buckets = sort_array(collect_set("bucket_name"))
    resources = when(F.min("bucket_name") == "", array(lit("*"))).otherwise(buckets)
    actions_df = usage_df.groupBy("principal_arn", "event_source", "event_name").agg(
        resources.alias("resource_list"), *_usage_aggregates()
    )
    resources_csv = array_join("resource_list", ",")
    action_names = sort_array(collect_list("event_name"))
    return actions_df.groupBy(
        "principal_arn", "event_source", resources_csv.alias("resources")
    ).agg(
        array_join(action_names, ",").alias("actions"),
        *_usage_aggregates(),
        F.min("resource_list").alias("resource_list"),
        action_names.alias("action_list"),
    )


def policy_documents(statements_df: DataFrame) -> DataFrame:
    """Build one `policy` per principal from `least_privilege_statements`. Actions are formatted as `service:name`."""
    service = substring_index("event_source", ".", 1)
    statement = struct(
        lit("Allow").alias("Effect"),
        transform("action_list", lambda name: concat_ws(":", service, name)).alias(
            "Action"
        ),
        col("resource_list").alias("Resource"),
    )
    policy = struct(sort_array(collect_list(statement)).alias("Statement"))
    return statements_df.groupBy("principal_arn").agg(policy.alias("policy"))


def _grantees() -> Column:
    """Return the principals allowed by the request's bucket policy, excluding the recipient account."""
    request = js.parse_json_strict(col("request_parameters"), "variant")
    statements = try_variant_get(request, "$.bucketPolicy.Statement", "array<variant>")
    allow_statements = F.filter(
        statements, lambda statement: js.text_at(statement, "Effect") == "Allow"
    )
    principals = array_compact(
        transform(
            allow_statements,
            lambda statement: js.get_string_field(statement, "Principal"),
        )
    )
    return array_except(principals, array("recipient_account_id"))


def bucket_exposure_periods(events: DataFrame) -> DataFrame:
    """Find the periods when a bucket policy allowed public or cross-account access, and count the reads in each.

    Each policy replaces the previous one. Policies with the same timestamp are treated as one version.
    """
    is_policy = col("event_name") == "PutBucketPolicy"
    calls_df = _successful_calls_with_bucket(
        ev.filter_with_event_time(events).filter(
            is_policy | col("event_name").isin(*BUCKET_READ_ACTIONS)
        )
    )
    calls_df = calls_df.filter(is_non_empty("bucket_name")).withColumn(
        "grantees", when(is_policy, _grantees())
    )
    key_cols = ["bucket_name", "event_time"]
    calls_df = materialize(
        calls_df.groupBy(*key_cols, is_policy.alias("is_policy"), "grantees").count()
    )

    policies_df = calls_df.filter("is_policy")
    versions_df = with_next_time(
        policies_df.select(*key_cols).distinct(), "bucket_name"
    )
    grants_df = policies_df.select(
        *key_cols, explode("grantees").alias("grantee")
    ).join(materialize(versions_df), key_cols)
    # Each grant ends at the next policy version, unless that version renews it.
    transitions_df = (
        grants_df.select(
            "bucket_name", "grantee", posexplode(array("event_time", "next_time"))
        )
        .groupBy("bucket_name", "grantee", col("col").alias("event_time"))
        .agg((F.min("pos") == 0).alias("turns_on"))
    )
    periods_df = find_active_periods(
        ev.filter_with_event_time(transitions_df), ["bucket_name", "grantee"]
    )

    read_count = F.sum(when(col("is_policy"), 0).otherwise(col("count")))
    read_counts_df = calls_df.groupBy(*key_cols).agg(
        read_count.alias("weight"), F.max("is_policy").alias("is_policy")
    )
    prior_reads_df = (
        with_preceding_total(read_counts_df, "bucket_name")
        .filter("is_policy")
        .select(*key_cols, "total_before")
    )
    prior_reads_df = materialize(prior_reads_df)
    return (
        periods_df.join(
            prior_reads_df.toDF("bucket_name", "opened_at", "at_opening"),
            ["bucket_name", "opened_at"],
        )
        .join(
            prior_reads_df.toDF("bucket_name", "closed_at", "at_closing"),
            ["bucket_name", "closed_at"],
            "left",
        )
        .join(
            calls_df.groupBy("bucket_name").agg(read_count.alias("in_all")),
            "bucket_name",
        )
        .select(
            "bucket_name",
            "grantee",
            col("opened_at").alias("exposed_at"),
            "closed_at",
            (coalesce("at_closing", "in_all") - col("at_opening")).alias("read_count"),
        )
    )
