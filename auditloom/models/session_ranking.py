"""Rank access-key sessions by surprisal, without labels or thresholds.

Each session has categorical features (traits): source network, user agent, region,
time of day, action and size. A trait's probability is its frequency in the same
actor's other sessions, smoothed towards the account-level and then the global
frequency when the actor has few sessions. Frequencies count sessions rather than
events, so a burst of events cannot inflate its own baseline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    floor,
    format_string,
    lit,
    log2,
    struct,
    when,
)

from auditloom.functions import events as ev
from auditloom.functions.times import floor_divide, hour_of_day
from auditloom.operators.groups import aggregate_by, with_group_aggregates
from auditloom.operators.ordering import stack_values
from auditloom.operators.timelines import sessionize
from auditloom.storage import materialize

# Smoothing strength: the weight of the parent group's frequency, as a pseudo-count of sessions.
PRIOR_SESSIONS = 3

_SESSION_KEYS = ["access_key_id", "session_start"]
_TRAIT_KEYS = ["trait", "value"]
_CALL_TRAITS = {
    "network": "network",
    "agent": "user_agent",
    "region": "aws_region",
    "action": "event_name",
}
_SESSION_TRAITS = {"time_of_day": "time_of_day", "size": "size"}


def _build_sessions_and_traits(
    events: DataFrame, gap_seconds: int
) -> tuple[DataFrame, DataFrame]:
    calls = ev.filter_with_actor(
        ev.filter_with_event_time(events), "access_key_id", *ev.ACTOR_FIELDS
    ).withColumns(
        {"actor": ev.actor(), "network": ev.network(col("source_ip_address"))}
    )
    detail_columns = ["actor", "recipient_account_id", *_CALL_TRAITS.values()]
    partial_sessions = materialize(
        sessionize(calls, "access_key_id", gap_seconds, detail_columns)
    )
    sessions = materialize(
        partial_sessions.groupBy(*_SESSION_KEYS).agg(
            coalesce(F.min("actor"), "access_key_id").alias("actor"),
            coalesce(F.min("recipient_account_id"), lit("")).alias("account_id"),
            F.max("last_event").alias("session_end"),
            F.sum("event_count").alias("event_count"),
        )
    )
    bucket_start_hour = floor_divide(hour_of_day("session_start"), 4) * 4
    size_lower_bound = F.pow(4, floor(log2("event_count") / 2)).cast("bigint")
    bucketed_sessions = sessions.withColumns(
        {
            "time_of_day": format_string(
                "%02d-%02d UTC", bucket_start_hour, bucket_start_hour + 4
            ),
            "size": format_string("%d+ events", size_lower_bound),
        }
    )
    traits = (
        stack_values(partial_sessions, _CALL_TRAITS, *_SESSION_KEYS).dropna().distinct()
    )
    traits = traits.union(
        stack_values(bucketed_sessions, _SESSION_TRAITS, *_SESSION_KEYS)
    ).toDF(*_SESSION_KEYS, *_TRAIT_KEYS)
    return sessions, materialize(
        traits.join(
            sessions.select(*_SESSION_KEYS, "actor", "account_id"), _SESSION_KEYS
        )
    )


def _smoothed_probability(level: str, prior: Column) -> Column:
    """Return the trait's leave-one-out frequency among sessions at `level`, smoothed towards `prior`."""
    return (col(f"{level}_having") - 1 + PRIOR_SESSIONS * prior) / (
        col(f"{level}_sessions") - 1 + PRIOR_SESSIONS
    )


def _compute_surprisal(sessions: DataFrame, traits: DataFrame) -> DataFrame:
    """Compute the surprisal, in `bits`, of each trait value for each actor."""
    actor_keys = ["account_id", "actor"]
    trait_counts = with_group_aggregates(
        traits.groupBy(*actor_keys, *_TRAIT_KEYS).agg(count("*").alias("own_having")),
        aggregate_by("account_id", *_TRAIT_KEYS, peer_having=F.sum("own_having")),
        aggregate_by(*_TRAIT_KEYS, all_having=F.sum("own_having")),
    )
    session_counts = with_group_aggregates(
        sessions.groupBy(*actor_keys).agg(count("*").alias("own_sessions")),
        aggregate_by("account_id", peer_sessions=F.sum("own_sessions")),
    )
    global_prior = (col("all_having") - 0.5) / sessions.agg(count("*")).scalar()
    probability = _smoothed_probability(
        "own", _smoothed_probability("peer", global_prior)
    )
    return trait_counts.join(session_counts, actor_keys).select(
        *actor_keys, *_TRAIT_KEYS, (-log2(probability)).alias("bits")
    )


def _with_rank(scored_df: DataFrame) -> DataFrame:
    """Rank by descending `anomaly_score`. The window and the broadcast hold only one row per distinct score.

    Scores have two decimals and stay below 1,000 bits, so their cardinality is bounded regardless of session count.
    """
    score_window = Window.orderBy(desc("anomaly_score"))
    ranks = (
        scored_df.groupBy("anomaly_score")
        .count()
        .select(
            "anomaly_score",
            (F.sum("count").over(score_window) - col("count") + 1).alias(
                "anomaly_rank"
            ),
        )
    )
    return scored_df.join(broadcast(ranks), "anomaly_score").select(
        "anomaly_rank", *scored_df.columns
    )


def rank_sessions(events: DataFrame, gap_seconds: int = 1_800) -> DataFrame:
    """Return every session with its rank, score in bits and highest-surprisal trait, most anomalous first.

    The score is the sum of the maximum surprisal for each trait type.
    """
    sessions, traits = _build_sessions_and_traits(events, gap_seconds)
    trait_names = (*_CALL_TRAITS, *_SESSION_TRAITS)
    total_surprisal = sum(
        F.max(when(col("trait") == name, col("bits")).otherwise(0.0))
        for name in trait_names
    )
    scores = (
        traits.join(
            materialize(_compute_surprisal(sessions, traits)),
            ["account_id", "actor", *_TRAIT_KEYS],
        )
        .groupBy(*_SESSION_KEYS)
        .agg(
            F.round(total_surprisal, 2).alias("anomaly_score"),
            F.max(struct("bits", *_TRAIT_KEYS)).alias("main"),
        )
    )
    scored_df = sessions.join(scores, _SESSION_KEYS).select(
        "access_key_id",
        "actor",
        "account_id",
        "session_start",
        "session_end",
        "event_count",
        "anomaly_score",
        concat_ws(": ", "main.trait", "main.value").alias("main_reason"),
    )
    return _with_rank(materialize(scored_df)).orderBy("anomaly_rank", *_SESSION_KEYS)
