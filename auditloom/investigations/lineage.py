"""Identity lineage: access key issuers, derived keys and users linked by shared IPs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct

from auditloom.functions import events as ev
from auditloom.functions.json_text import with_json_fields
from auditloom.functions.text import is_non_empty
from auditloom.investigations import watch_list
from auditloom.operators import graphs
from auditloom.operators.groups import aggregate_by, with_group_aggregates
from auditloom.operators.ordering import sort_key
from auditloom.storage import materialize


def issuing_calls(events: DataFrame) -> DataFrame:
    """Return the role assumptions that issued an access key, with an `issued_key` column."""
    return ev.with_response(
        events.filter(ev.is_role_assumption()), "issued_key"
    ).filter(is_non_empty("issued_key"))


def key_edges(events: DataFrame) -> DataFrame:
    """Build a `parent` to `node` edge for each call in which one access key obtained another."""
    calls = ev.filter_with_actor(issuing_calls(events), "access_key_id")
    edges = calls.select(
        col("issued_key").alias("node"), col("access_key_id").alias("parent")
    )
    return edges.filter(col("node") != col("parent"))


def role_sessions(events: DataFrame) -> DataFrame:
    """Return each temporary access key with the caller who obtained it and its usage statistics.

    Cross-account calls are logged in both accounts. Prefer the calling account's record, which names the caller.
    """
    calls = ev.with_identity(
        issuing_calls(events), "user_type", "user_name", "role_name"
    )
    issuances = with_json_fields(
        calls, "request_parameters", {"role_arn": "roleArn"}
    ).select(
        col("issued_key").alias("access_key_id"),
        col("user_type").eqNullSafe("AWSAccount").alias("is_foreign_copy"),
        col("event_time").alias("issued_at"),
        col("user_type").alias("caller_type"),
        coalesce("user_name", "role_name").alias("caller_name"),
        col("source_ip_address").alias("caller_ip"),
        "role_arn",
    )
    fields = ("issued_at", "caller_type", "caller_name", "caller_ip", "role_arn")
    issued_keys = issuances.groupBy("access_key_id").agg(
        F.min(sort_key("is_foreign_copy", *fields)).alias("issue")
    )
    usage = (
        ev.pre_aggregate(events, "access_key_id")
        .groupBy("access_key_id")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.max("last_event").alias("last_used"),
        )
    )
    sessions = issued_keys.join(usage, "access_key_id", "left").fillna(0, "event_count")
    return sessions.select(
        "access_key_id",
        *(f"issue.{field}" for field in fields),
        "event_count",
        "last_used",
    )


def key_origins(events: DataFrame) -> DataFrame:
    """Trace each issued key to the root of its role assumption chain; the origin is null for cyclic chains."""
    parents = key_edges(events).groupBy("node").agg(F.min("parent").alias("parent"))
    return graphs.find_roots(parents).select(
        col("node").alias("access_key_id"),
        col("parent").alias("parent_key"),
        col("root").alias("origin_key"),
        col("depth").cast("int").alias("chain_depth"),
    )


def blast_radius(events: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return watch-listed access keys and all keys derived from them, with hop counts and usage statistics."""
    watched_keys = watch_list.filter_valid_indicators(
        indicators, ["access_key"]
    ).select(col("indicator_text").alias("node"))
    reachable_keys = graphs.find_nearest_sources(
        key_edges(events), watched_keys
    ).select(
        col("node").alias("access_key_id"),
        col("hops").cast("int"),
        col("source").alias("start_key"),
    )
    usage = (
        ev.pre_aggregate(events, "access_key_id", "recipient_account_id")
        .groupBy("access_key_id")
        .agg(
            F.sum("event_count").alias("event_count"),
            count_distinct("recipient_account_id").alias("account_count"),
        )
    )
    return reachable_keys.join(usage, "access_key_id", "left").fillna(
        0, ["event_count", "account_count"]
    )


def linked_users(events: DataFrame, max_users_per_address: int = 5) -> DataFrame:
    """Group users connected by shared IPs. IPs above `max_users_per_address` are ignored as gateways."""
    pair_columns = ("user_name", "source_ip_address")
    user_ips = materialize(
        ev.pre_aggregate(events, *pair_columns)
        .filter(is_non_empty("user_name"))
        .select(*pair_columns)
        .distinct()
    )
    # Linking each user to the IP's minimum user name connects them all without generating every pair.
    shared_ip_users = with_group_aggregates(
        user_ips.filter(is_non_empty("source_ip_address")),
        aggregate_by(
            "source_ip_address", least_user=F.min("user_name"), users=count("*")
        ),
    ).filter(col("users").between(2, max_users_per_address))
    edges = shared_ip_users.select("user_name", "least_user").toDF("a", "b")
    components = graphs.connected_components(
        user_ips.select(col("user_name").alias("node")).distinct(), edges
    )
    members = materialize(components.toDF("user_name", "group_name"))
    return with_group_aggregates(
        members, aggregate_by("group_name", group_size=count("*"))
    )
