"""Group alerts into incident cases.

Alerts are linked when they share an access key, user or IP address and occur within
the session gap of each other. A role assumption also links to the access key it issues.
Each case is a connected component of the resulting graph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    create_map,
    desc,
    explode,
    lit,
    lpad,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from auditloom.functions import events as ev
from auditloom.functions.text import is_non_empty
from auditloom.functions.times import HOUR, slot
from auditloom.investigations import watch_list
from auditloom.operators.graphs import connected_components
from auditloom.operators.groups import aggregate_by, with_group_aggregates
from auditloom.operators.ordering import sort_key
from auditloom.operators.timelines import aggregate_time_slots, with_session_start
from auditloom.storage import materialize

# Each rule's contribution to case severity, counted once per case however often the rule fires.
RULE_WEIGHTS = {
    "logging_change": 5,
    "watch_list": 4,
    "failed_login": 3,
    "privilege_escalation": 2,
    "data_exfiltration": 2,
    "refused_call": 1,
}

# Severity added when a user's source network appears in none of their other cases.
NEW_NETWORK_WEIGHT = 4

_CALLER_COLUMNS = (
    "actor",
    "user_name",
    "access_key_id",
    "issued_key",
    "source_ip_address",
)
_ALERT_COLUMNS = ("event_id", "event_name", *_CALLER_COLUMNS)


def alerts(events: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return one row per event and matching rule, deduplicating redelivered events.

    A null event time falls back to the earliest delivery time. Only watch-list matching requires an
    event time, because indicators have validity periods.
    """

    def with_caller_identity(df: DataFrame) -> DataFrame:
        identity_df = ev.with_identity(df, *ev.ACTOR_FIELDS, "access_key_id")
        return identity_df.withColumn("actor", ev.actor())

    calls = ev.with_response(events, *ev.RESPONSE_FIELDS)
    rules = {
        **ev.alert_rules(),
        "failed_login": ev.is_failed_login(),
        "logging_change": ev.is_logging_change(),
    }
    rule_hits = with_caller_identity(
        calls.withColumn("rule_name", explode(ev.matching_condition_names(rules)))
    )
    watch_hits = watch_list.find_matching_records(
        with_caller_identity(calls), indicators, [*_ALERT_COLUMNS, "delivered_at"]
    )
    watch_hits = watch_hits.withColumn("rule_name", lit("watch_list"))
    grouped_hits = (
        rule_hits.select(*watch_hits.columns)
        .union(watch_hits)
        .groupBy("event_time", *_ALERT_COLUMNS, "rule_name")
    )
    deduplicated_df = grouped_hits.agg(F.min("delivered_at").alias("delivered_at"))
    return deduplicated_df.withColumn(
        "event_time", coalesce("event_time", "delivered_at")
    ).drop("delivered_at")


def _with_entities(caller_slots: DataFrame, max_actors_per_address: int) -> DataFrame:
    """Explode each caller time slot into one row per `entity` that can link it to other slots."""
    address = col("address")
    actor_counts = with_group_aggregates(
        caller_slots.withColumn("address", col("caller.source_ip_address")),
        aggregate_by("address", actors=count_distinct("caller.actor")),
    )
    # Exclude service host names and gateways, which are shared by many unrelated callers.
    is_linkable_address = (col("actors") <= max_actors_per_address) & address.rlike(
        r"\A[0-9.]+\z|:"
    )

    def build_entity_id(entity_type: str, value: Column) -> Column:
        return when(is_non_empty(value), concat(lit(f"{entity_type}:"), value))

    entity_ids = array_compact(
        array(
            build_entity_id("key", col("caller.access_key_id")),
            build_entity_id("key", col("caller.issued_key")),
            build_entity_id("user", col("caller.user_name")),
            build_entity_id("address", when(is_linkable_address, address)),
        )
    )
    fallback_ids = array(concat_ws(":", lit("caller"), "caller.actor", address))
    entities = when(array_size(entity_ids) > 0, entity_ids).otherwise(fallback_ids)
    return actor_counts.select(*caller_slots.columns, explode(entities).alias("entity"))


def assign_cases(
    alerts_df: DataFrame, gap_seconds: int = HOUR, max_actors_per_address: int = 5
) -> DataFrame:
    """Add an `incident_id` to each row returned by `alerts`.

    Alerts with the same caller and time slot have the same links, so they are pre-aggregated into one row.
    Graph nodes are entity sessions (`episodes`): an entity's alerts sessionized by `gap_seconds`.
    """
    alerts_df = materialize(alerts_df).withColumn("caller", struct(*_CALLER_COLUMNS))
    entity_slots = materialize(
        _with_entities(
            aggregate_time_slots(alerts_df, gap_seconds, "caller"),
            max_actors_per_address,
        )
    )
    caller_slots = materialize(
        with_session_start(entity_slots, "entity", gap_seconds)
        .groupBy("caller", "slot")
        .agg(
            collect_set(xxhash64("entity", "session_start")).alias("episodes")
        )  # One per entity, so at most four
        .withColumn("node", array_min("episodes"))
    )
    edges = caller_slots.select(col("node").alias("a"), explode("episodes").alias("b"))
    cases = connected_components(caller_slots.drop("episodes"), edges)
    return (
        alerts_df.withColumn("slot", slot("event_time", gap_seconds))
        .join(cases, ["caller", "slot"])
        .select(
            lpad(F.hex("component"), 16, "0").alias("incident_id"),
            "event_time",
            "rule_name",
            *_ALERT_COLUMNS,
        )
    )


def _summarize_stages(timelines: DataFrame) -> DataFrame:
    """Return one row per case and rule, with its `first` alert and a JSON `description` that sorts chronologically."""
    first_alert = F.min(
        sort_key(
            "event_time", "event_name", "actor", "access_key_id", "source_ip_address"
        )
    )
    stages = timelines.groupBy("incident_id", "rule_name").agg(
        count("*").alias("alerts"),
        first_alert.alias("first"),
        F.max("event_time").alias("last"),
    )
    stage_summary = struct(
        col("first.event_time").alias("from"),
        col("last").alias("to"),
        "rule_name",
        "alerts",
    )
    return stages.withColumn("description", to_json(stage_summary, {"timeZone": "UTC"}))


def _summarize_scope(timelines: DataFrame) -> DataFrame:
    """Count distinct actors, keys and addresses per case, and flag cases where a known user used a new network."""
    callers = timelines.select(
        "incident_id", "actor", "user_name", "access_key_id", "source_ip_address"
    ).distinct()
    case_counts = with_group_aggregates(
        materialize(
            callers.withColumn("network", ev.network(col("source_ip_address")))
        ),
        aggregate_by("user_name", user_cases=count_distinct("incident_id")),
        aggregate_by(
            "user_name", "network", network_cases=count_distinct("incident_id")
        ),
    )
    is_new_network = (
        is_non_empty("user_name")
        & is_non_empty("network")
        & (col("network_cases") == 1)
        & (col("user_cases") > 1)
    )
    return case_counts.groupBy("incident_id").agg(
        count_distinct("actor").alias("actor_count"),
        count_distinct("access_key_id").alias("key_count"),
        count_distinct("source_ip_address").alias("address_count"),
        (count_if(is_new_network) > 0).alias("from_new_network"),
    )


def summarize_cases(timelines: DataFrame) -> DataFrame:
    """Return one row per case, most severe first, with its stages in time order and its likely entry point.

    The entry point is the case's first alert. A stage groups all of the case's alerts for one rule.
    """
    weights = create_map(*(lit(item) for pair in RULE_WEIGHTS.items() for item in pair))
    sorted_descriptions = array_join(
        sort_array(collect_list("description")), ","
    )  # One element per rule
    cases = (
        _summarize_stages(timelines)
        .groupBy("incident_id")
        .agg(
            F.sum(weights[col("rule_name")]).alias("rule_weight"),
            F.sum("alerts").alias("alert_count"),
            F.min("first").alias("entry"),
            F.max("last").alias("ended_at"),
            concat(lit("["), sorted_descriptions, lit("]")).alias("timeline"),
        )
    )
    severity = col("rule_weight") + NEW_NETWORK_WEIGHT * col("from_new_network").cast(
        "int"
    )
    return (
        cases.join(_summarize_scope(timelines), "incident_id")
        .select(
            "incident_id",
            severity.alias("severity"),
            col("entry.event_time").alias("started_at"),
            "ended_at",
            "alert_count",
            "actor_count",
            "key_count",
            "address_count",
            "from_new_network",
            col("entry.event_name").alias("entry_action"),
            col("entry.actor").alias("entry_actor"),
            col("entry.access_key_id").alias("entry_key"),
            col("entry.source_ip_address").alias("entry_address"),
            "timeline",
        )
        .orderBy(desc("severity"), "started_at", "incident_id")
    )
