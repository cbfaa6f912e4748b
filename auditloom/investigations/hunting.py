"""Threat hunting across all events: custom rules, resource searches and per-user risk scorecards."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    broadcast,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    format_string,
    inline,
    left,
    lit,
    map_keys,
    regexp_extract_all,
    sha2,
    struct,
    to_json,
    unix_micros,
)

from auditloom.functions import events as ev
from auditloom.functions.json_text import contains_string_value, parse_json_strict
from auditloom.functions.text import is_non_empty
from auditloom.operators.groups import salted_lookup
from auditloom.operators.key_sets import KeySet
from auditloom.storage import materialize

RULE_FIELDS = (
    "event_name",
    "event_source",
    "aws_region",
    "source_ip_address",
    "user_agent",
    "request_parameters",
)

# Maximum number of terms compiled into scan predicates. Larger sets use a join to avoid overloading codegen.
MAX_COMPILED_TERMS = 500

# Length of the prefix used as the join key for 'contains' terms.
_ANCHOR_LENGTH = 8

_MATCH_COLUMNS = ("event_time", "source_ip_address")


def _filter_valid_terms(rules: DataFrame) -> DataFrame:
    is_supported = col("field_name").isin(*RULE_FIELDS) & col("match_kind").isin(
        "equals", "contains"
    )
    return rules.filter(is_supported & is_non_empty("match_text")).select(
        "rule_name", "field_name", "match_kind", "match_text"
    )


def _matches_by_scan(events: DataFrame, terms: list[Row]) -> DataFrame:
    predicates_by_rule = defaultdict(list)
    for term in terms:
        value = col(term.field_name)
        predicate = (
            value == term.match_text
            if term.match_kind == "equals"
            else value.contains(term.match_text)
        )
        predicates_by_rule[term.rule_name].append(predicate)
    matched_rules = ev.matching_condition_names(
        {
            name: array_contains(array(*predicates), True)
            for name, predicates in predicates_by_rule.items()
        }
    )
    return events.select(
        explode(matched_rules.cast("array<string>")).alias("rule_name"),
        *_MATCH_COLUMNS,
        lit(1).alias("copies"),
    )


def _distinct_substrings(value: Column, length: Column) -> Column:
    """Return the distinct substrings of the given length."""
    return array_distinct(
        regexp_extract_all(value, format_string("(?s)(?=(.{%d}))", length), 1)
    )


def _matches_by_join(events: DataFrame, terms: DataFrame) -> DataFrame:
    """Match rules against distinct field values, then join the matches back to the records."""
    record_hash = sha2(
        to_json(struct(unix_micros("event_time").alias("micros"), *RULE_FIELDS)), 256
    )
    fields = (
        struct(lit(name).alias("field_name"), col(name).alias("value"))
        for name in RULE_FIELDS
    )
    unpivoted = events.withColumn("record", record_hash).select(
        "record", *_MATCH_COLUMNS, inline(array(*fields))
    )
    unpivoted = unpivoted.dropna(subset="value")

    is_equals = col("match_kind") == "equals"
    exact_matches = terms.filter(is_equals).select(
        "field_name", col("match_text").alias("value"), "rule_name"
    )
    contains_terms = terms.filter(~is_equals).withColumn(
        "anchor", left("match_text", lit(_ANCHOR_LENGTH))
    )
    prefix_lengths = contains_terms.select(
        "field_name", F.length("anchor").alias("length")
    ).distinct()
    prefix_lengths = broadcast(
        prefix_lengths
    )  # at most _ANCHOR_LENGTH rows for each of RULE_FIELDS
    distinct_values = (
        unpivoted.select("field_name", "value")
        .join(prefix_lengths, "field_name", "left_semi")
        .distinct()
    )
    substring_matches = (
        distinct_values.join(prefix_lengths, "field_name")
        .select(
            "field_name",
            "value",
            explode(_distinct_substrings(col("value"), col("length"))).alias("anchor"),
        )
        .join(contains_terms, ["field_name", "anchor"])
        .filter(col("value").contains(col("match_text")))
        .select(*exact_matches.columns)
    )
    # Shuffle hashes instead of raw values, and prefilter to those that may match a rule.
    value_hash = sha2(concat_ws(":", "field_name", "value"), 256).alias("cell")
    rule_lookup = materialize(
        exact_matches.union(substring_matches)
        .select(value_hash, "rule_name")
        .distinct()
    )
    candidates = KeySet(rule_lookup, "cell").likely(
        unpivoted.select("record", *_MATCH_COLUMNS, value_hash)
    )
    matches = salted_lookup(
        materialize(
            candidates.groupBy(*candidates.columns).agg(count("*").alias("copies"))
        ),
        rule_lookup,
        ["cell"],
    )
    return (
        matches.select("rule_name", "record", *_MATCH_COLUMNS, "copies")
        .distinct()
        .drop("record")
    )


def rule_hits(
    events: DataFrame, rules: DataFrame, max_compiled_terms: int = MAX_COMPILED_TERMS
) -> DataFrame:
    """For each rule, return the count, distinct IP count and time span of records matching any of its terms.

    Terms are literal and case-sensitive. Terms with an unknown field, unknown match kind or no text never match.
    """
    terms = _filter_valid_terms(rules)
    term_rows = terms.take(max_compiled_terms + 1)
    matches = (
        _matches_by_scan(events, term_rows)
        if len(term_rows) <= max_compiled_terms
        else _matches_by_join(events, terms)
    )
    hits = matches.groupBy("rule_name").agg(
        F.sum("copies").alias("event_count"),
        count_distinct("source_ip_address").alias("unique_ips"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    return (
        rules.select("rule_name")
        .distinct()
        .join(hits, "rule_name", "left")
        .fillna(0, ["event_count", "unique_ips"])
    )


def resource_mentions(events: DataFrame, resource: str) -> DataFrame:
    """Summarize requests whose parameters reference `resource` at any depth, by service, action and caller."""
    mentions = events.filter(contains_string_value(col("request_parameters"), resource))
    return (
        ev.with_identity(mentions, "user_arn")
        .groupBy("event_source", "event_name", "user_arn")
        .agg(
            count("*").alias("event_count"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
    )


def request_parameter_profile(events: DataFrame) -> DataFrame:
    """Profile each action's top-level request parameters with call counts and first and last seen times."""
    parameter_names = array_distinct(
        map_keys(parse_json_strict(col("request_parameters"), "map<string,string>"))
    )
    return (
        events.withColumn("parameter_name", explode(parameter_names))
        .groupBy("event_source", "event_name", "parameter_name")
        .agg(
            count("*").alias("call_count"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )


def risk_scorecard(events: DataFrame) -> DataFrame:
    """Count each named user's events matching each of the five event-listing templates."""
    categories = {
        "auth_events": ev.is_sign_in_or_refused(),
        "escalation_events": ev.is_escalation(),
        "creation_events": ev.is_creation(),
        "change_events": ev.is_change(),
        "exfiltration_events": ev.is_data_read(),
    }
    count_exprs = {name: count_if(predicate) for name, predicate in categories.items()}
    counts = (
        ev.pre_aggregate(
            ev.with_response(events, "error_code"), "user_name", **count_exprs
        )
        .filter(col("user_name").isNotNull())
        .groupBy("user_name")
        .agg(
            F.sum("event_count").alias("total_events"),
            *(F.sum(name).alias(name) for name in categories),
        )
    )
    return counts.withColumn(
        "templates_hit", sum((col(name) > 0).cast("int") for name in categories)
    )
