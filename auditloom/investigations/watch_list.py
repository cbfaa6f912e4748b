"""Match events against a watch list of IP addresses, access keys, users and roles.

The list grows with the organisation, so no broadcast hints are used. Spark
broadcasts it when its measured size allows, and otherwise uses a shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    octet_length,
    struct,
    when,
)

from auditloom.functions import events as ev
from auditloom.functions.text import is_non_empty
from auditloom.functions.times import HOUR, slot, utc_day

# The event column that each kind of indicator is compared with.
WATCHED_COLUMNS = {
    "ip": "source_ip_address",
    "access_key": "access_key_id",
    "user_name": "user_name",
    "role_name": "role_name",
}
ALL_KINDS = tuple(WATCHED_COLUMNS)

# A watch list of up to this size fits within Spark's default broadcast threshold.
SMALL_LIST_BYTES = 8 * 2**20
_ROW_OVERHEAD_BYTES = 40

_INDICATOR_JOIN_KEYS = ["indicator_kind", "indicator_text"]


def filter_valid_indicators(
    indicators: DataFrame, kinds: Sequence[str] = ALL_KINDS
) -> DataFrame:
    """Keep indicators of the given `kinds` that have a non-empty `indicator_text`."""
    return indicators.filter(
        col("indicator_kind").isin(*kinds) & is_non_empty("indicator_text")
    )


def _is_broadcastable(indicators: DataFrame) -> bool:
    (estimated_bytes,) = indicators.agg(
        F.sum(octet_length("indicator_text") + _ROW_OVERHEAD_BYTES)
    ).first()
    return (estimated_bytes or 0) <= SMALL_LIST_BYTES


def _is_valid_at(timestamp: Column) -> Column:
    has_started = col("valid_from").isNull() | (timestamp >= col("valid_from"))
    return has_started & (col("valid_to").isNull() | (timestamp < col("valid_to")))


def _explode_candidate_values(
    events: DataFrame, kinds: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Explode each event into one row per value that could match an indicator."""
    identity_fields = [
        WATCHED_COLUMNS[kind]
        for kind in kinds
        if WATCHED_COLUMNS[kind] in ev.IDENTITY_FIELDS
    ]
    value_structs = (
        struct(
            lit(kind).alias("indicator_kind"),
            col(WATCHED_COLUMNS[kind]).alias("indicator_text"),
        )
        for kind in kinds
    )
    candidates = ev.with_identity(
        ev.filter_with_event_time(events), *identity_fields
    ).select("event_time", *keep, inline(array(*value_structs)))
    return candidates.filter(is_non_empty("indicator_text"))


def find_matching_records(
    events: DataFrame, indicators: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return each record's `event_time` and `keep` columns, once per value matching an indicator valid at that time."""
    watch_list = (
        filter_valid_indicators(indicators)
        .select(*_INDICATOR_JOIN_KEYS, "valid_from", "valid_to")
        .distinct()
    )
    watch_list = watch_list.withColumnsRenamed(
        {"indicator_kind": "kind", "indicator_text": "text"}
    )
    keys_match = (col("indicator_kind") == col("kind")) & (
        col("indicator_text") == col("text")
    )
    is_hit = keys_match & _is_valid_at(col("event_time"))
    return (
        _explode_candidate_values(events, ALL_KINDS, keep)
        .join(watch_list, is_hit, "left_semi")
        .drop(*_INDICATOR_JOIN_KEYS)
    )


def _count_hits_by_time_slice(
    events: DataFrame, indicators: DataFrame, kinds: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Count each indicator's hits, grouped by the `keep` columns and by time slices of at most an hour.

    Hits are aggregated before the join with the indicators, so a high-volume IP
    listed many times does not fan out its events. Only hours in which a validity
    period starts or ends need per-timestamp granularity.
    """
    indicators = filter_valid_indicators(indicators, kinds)
    validity_bounds = indicators.select(
        *_INDICATOR_JOIN_KEYS, explode(array("valid_from", "valid_to")).alias("bound")
    )
    boundary_hours = validity_bounds.select(
        *_INDICATOR_JOIN_KEYS,
        slot("bound", HOUR).alias("hour"),
        lit(True).alias("is_cut"),
    ).distinct()
    candidates = _explode_candidate_values(events, kinds, keep)
    # A small list is broadcast and filters during the scan. A large one would shuffle all events of a
    # hot key to one task, so in that case aggregate all values by hour first to avoid the skew.
    if _is_broadcastable(indicators):
        candidates = candidates.join(indicators, _INDICATOR_JOIN_KEYS, "left_semi")
    slice_counts = (
        candidates.withColumn("hour", slot("event_time", HOUR))
        .join(boundary_hours, [*_INDICATOR_JOIN_KEYS, "hour"], "left")
        .groupBy(
            *_INDICATOR_JOIN_KEYS,
            *keep,
            "hour",
            when(col("is_cut"), col("event_time")).alias("instant"),
        )
        .agg(
            count("*").alias("hits"),
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
        )
    )
    return slice_counts.join(indicators, _INDICATOR_JOIN_KEYS).filter(
        _is_valid_at(col("first"))
    )


def sweep(events: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return every indicator's hit count, account count, and first and last hit within its validity period."""
    hits = (
        _count_hits_by_time_slice(
            events, indicators, ALL_KINDS, ["recipient_account_id"]
        )
        .groupBy("indicator_id")
        .agg(
            F.sum("hits").alias("hit_count"),
            count_distinct("recipient_account_id").alias("account_count"),
            F.min("first").alias("first_hit"),
            F.max("last").alias("last_hit"),
        )
    )
    indicator_stats = indicators.select("indicator_id").join(
        hits, "indicator_id", "left"
    )
    return indicator_stats.fillna(0, ["hit_count", "account_count"])


def daily_hits(
    events: DataFrame, indicators: DataFrame, kinds: Sequence[str] = ALL_KINDS
) -> DataFrame:
    """Return `hit_count` and `last_hit` for each indicator and UTC day with hits."""
    return (
        _count_hits_by_time_slice(events, indicators, kinds, [])
        .groupBy("indicator_id", utc_day("first").alias("event_date"))
        .agg(F.sum("hits").alias("hit_count"), F.max("last").alias("last_hit"))
    )
