"""Log delivery analysis: duplicate deliveries, cross-account events and delivery lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_set,
    count,
    count_distinct,
    percentile_approx,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    unix_micros,
)

from auditloom.functions import events as ev
from auditloom.functions.times import seconds_between
from auditloom.operators.groups import salted_join_totals
from auditloom.schema import DECLARED_COLUMNS
from auditloom.storage import materialize

LAG_QUANTILES = {"p50_lag": 0.5, "p95_lag": 0.95, "p99_lag": 0.99}


def find_redeliveries(events: DataFrame) -> DataFrame:
    """Find events delivered more than once and count their distinct versions."""
    events_with_id = events.filter(col("event_id").isNotNull())
    row_counts = events_with_id.groupBy("event_id").agg(count("*").alias("row_count"))
    # Shuffle a hash instead of the full record.
    events_with_micros = events_with_id.withColumn(
        "event_time", unix_micros("event_time")
    )
    record_hash = unhex(sha2(to_json(struct(*DECLARED_COLUMNS)), 256))
    versions = events_with_micros.select(
        "event_id", "delivered_at", record_hash.alias("version")
    )
    return (
        salted_join_totals(
            versions, materialize(row_counts.filter(col("row_count") > 1)), ["event_id"]
        )
        .groupBy("event_id", col("row_count").alias("copies"))
        .agg(
            count_distinct("delivered_at").alias("deliveries"),
            count_distinct("version").alias("versions"),
            F.min("delivered_at").alias("first_delivered_at"),
            F.max("delivered_at").alias("last_delivered_at"),
        )
    )


def cross_account_calls(events: DataFrame) -> DataFrame:
    """Return each cross-account call with the accounts that logged it, flagging one-sided calls."""
    shared_events = ev.with_identity(
        events.filter(col("shared_event_id").isNotNull()), "caller_account"
    )
    calls = shared_events.groupBy("shared_event_id").agg(
        F.min("caller_account").alias("caller_account"),
        sort_array(collect_set("recipient_account_id")).alias("accounts"),
        count_distinct("event_id").alias("event_count"),
        F.min("event_time").alias("first_event"),
    )
    return calls.withColumns(
        {
            "accounts": array_join("accounts", ","),
            "one_sided": array_size("accounts") < 2,
        }
    )


def lag_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate delivery lag quantiles in seconds per region; relative rank error is at most about 1/`accuracy`."""
    lag = seconds_between("event_time", "delivered_at")
    region_stats = (
        ev.filter_with_event_time(events)
        .groupBy("aws_region")
        .agg(
            count("*").alias("event_count"),
            percentile_approx(lag, list(LAG_QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
            F.max(lag).alias("max_lag"),
        )
    )
    quantile_cols = (
        col("quantiles")[index].alias(name) for index, name in enumerate(LAG_QUANTILES)
    )
    return region_stats.select("aws_region", "event_count", *quantile_cols, "max_lag")
