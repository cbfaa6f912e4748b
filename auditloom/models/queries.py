"""Saved queries that run the baseline models against a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditloom import storage
from auditloom.functions.times import midnight
from auditloom.models import forecast, incidents, peers, session_ranking, triage
from auditloom.sinks.reports import write_table
from auditloom.sources.data_folder import read_events, read_table


def similar_users(
    spark: SparkSession, data_dir: str, threshold: float = 0.5, min_pairs: int = 5
) -> DataFrame:
    """Return pairs of users with similar sets of (account, action) pairs."""
    return peers.find_similar_users(read_events(spark, data_dir), threshold, min_pairs)


def cluster_user_behaviour(
    spark: SparkSession, data_dir: str, clusters: int = 8, min_events: int = 10
) -> DataFrame:
    """Cluster users by service usage and return each user's distance from their cluster centroid."""
    return peers.cluster_users(read_events(spark, data_dir), clusters, min_events)


def score_events_from_triage(
    spark: SparkSession, data_dir: str, train_before: str, output_dir: str | None = None
) -> DataFrame:
    """Train on verdicts recorded before `train_before`, save the model, and score every event with it."""
    model_path = storage.join(
        storage.resolve_output_folder(spark, output_dir, "triage"), "triage_model"
    )
    verdicts = read_table(spark, data_dir, "triage_labels")
    return triage.train_and_score(
        read_events(spark, data_dir), verdicts, midnight(train_before), model_path
    )


def forecast_hourly_volume(spark: SparkSession, data_dir: str, start: str) -> DataFrame:
    """Return forecast and actual hourly event counts per region for the week beginning at `start`."""
    return forecast.forecast_hourly_volume(
        read_events(spark, data_dir), midnight(start)
    )


def rank_anomalous_sessions(
    spark: SparkSession, data_dir: str, gap_seconds: int = 1_800
) -> DataFrame:
    """Rank access-key sessions by their deviation from user and peer baselines."""
    return session_ranking.rank_sessions(read_events(spark, data_dir), gap_seconds)


def group_alerts_into_incidents(
    spark: SparkSession,
    data_dir: str,
    gap_seconds: int = 3_600,
    output_dir: str | None = None,
    max_actors_per_address: int = 5,
) -> DataFrame:
    """Group template and watch-list hits into cases, and write every alert to `incident_timelines`.

    An address with more than `max_actors_per_address` actors is treated as a gateway and not used to link alerts.
    """
    alerts_df = incidents.alerts(
        read_events(spark, data_dir), read_table(spark, data_dir, "watch_indicators")
    )
    path = storage.join(
        storage.resolve_output_folder(spark, output_dir, "incidents"),
        "incident_timelines",
    )
    cases = incidents.assign_cases(alerts_df, gap_seconds, max_actors_per_address)
    return incidents.summarize_cases(write_table(cases, path))
