"""Evaluate the models on held-out data and injected scenarios. All intrusions are synthetic."""

import json
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from auditloom import worked_example
from auditloom.models import forecast, incidents, peers, session_ranking, triage
from auditloom.models import queries as models
from auditloom.registry import get_example_queries, get_area_queries
from auditloom.sources.data_folder import read_events, read_table
from tests.by_hand import get_identity_field
from tests.comparing import assert_same_rows
from tests.made_up import parse_utc, make_audit_record, create_df, read_rows

TRAIN_BEFORE = parse_utc("2025-07-28")
FORECAST_FROM = parse_utc("2025-07-29")


@pytest.fixture(params=["sf0.001", "sf0.01", "sf0.1"])
def scaled_dir(request, tables_root) -> str:
    return str(tables_root / request.param)


def area_under_curve(scores: list[float], labels: list[bool]) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    is_positive = np.array(labels)
    n_positive = is_positive.sum()
    return (ranks[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~is_positive).sum()
    )


@pytest.mark.parametrize("name", get_area_queries("models"))
def test_models_handle_edge_case_and_empty_tables(spark, awkward_dir, empty_dir, name):
    query = get_example_queries()[name]
    edge_case_df = query(spark, awkward_dir)
    empty_df = query(spark, empty_dir)
    assert edge_case_df.dtypes == empty_df.dtypes
    assert len(edge_case_df.collect()) > len(empty_df.collect()) == 0


def test_clusters_explain_most_of_the_variance(spark, scaled_dir):
    usage_by_user = defaultdict(Counter)
    for row in read_rows(scaled_dir, "audit_records"):
        if row["event_source"] is not None and (
            user := get_identity_field(row, "userName")
        ):
            usage_by_user[user][row["event_source"]] += 1
    counts = pd.DataFrame(
        {user: usage for user, usage in usage_by_user.items() if usage.total() >= 10}
    ).T.fillna(0)
    profiles = counts.div(counts.sum(axis=1), axis=0)

    result = (
        models.cluster_user_behaviour(spark, scaled_dir)
        .toPandas()
        .set_index("user_name", verify_integrity=True)
    )
    assert result.event_count.to_dict() == counts.sum(axis=1).to_dict()
    assert result.cluster_id.between(0, 7).all()
    distances = (
        (profiles - profiles.groupby(result.cluster_id).transform("mean")) ** 2
    ).sum(axis=1) ** 0.5
    assert (distances - result.distance).abs().max() < 1e-6
    assert (distances**2).sum() <= 0.4 * ((profiles - profiles.mean()) ** 2).sum().sum()


def create_service_calls_df(spark, services_by_user: list[list]):
    calls = [
        make_audit_record(identity={"userName": f"u{user}"}, event_source=str(service))
        for user, services in enumerate(services_by_user)
        for service in services
    ]
    return create_df(spark, "audit_records", calls)


@pytest.mark.parametrize(
    ("profiles", "users", "spread"),
    [(1, 1, 1), (1, 5, 1), (2, 9, 1), (3, 3, 40), (7, 30, 40)],
)
def test_one_cluster_per_profile_when_fewer_profiles_than_clusters(
    spark, profiles, users, spread
):
    services = [
        [spread * (user % profiles) + offset for offset in range(10)]
        for user in range(users)
    ]
    result = peers.cluster_users(
        create_service_calls_df(spark, services), attempts=1
    ).collect()
    assert (len(result), len({row.cluster_id for row in result})) == (users, profiles)
    assert max(row.distance for row in result) < 1e-6


def test_rare_services_separate_users_with_high_dimensional_profiles(spark):
    services = [[*range(600), *[f"own{user % 4}"] * 300] for user in range(12)]
    result = peers.cluster_users(
        create_service_calls_df(spark, services), attempts=1
    ).collect()
    assert (
        len({row.cluster_id for row in result}) == 4
        and max(row.distance for row in result) < 1e-6
    )


def test_forecast_uses_ninth_week_of_history(spark):
    def get_forecast_total(oldest_week_calls: int) -> float:
        weeks = [*range(1, 9), *[9] * oldest_week_calls]
        calls = [
            make_audit_record(
                str(FORECAST_FROM - timedelta(weeks=week)), aws_region="r"
            )
            for week in weeks
        ]
        forecasts = forecast.forecast_hourly_volume(
            create_df(spark, "audit_records", calls), FORECAST_FROM
        )
        return forecasts.agg(F.sum("forecast_count")).first()[0]

    assert get_forecast_total(5) > get_forecast_total(1) + 0.1


def test_alert_with_null_event_time_falls_back_to_first_delivery_time(spark):
    duplicates = [
        make_audit_record(
            None,
            event_id="e",
            event_name="GetObject",
            delivered_at=parse_utc(f"2025-07-{day}"),
        )
        for day in (12, 11)
    ]
    alerts = incidents.alerts(
        create_df(spark, "audit_records", duplicates),
        create_df(spark, "watch_indicators", []),
    )
    assert_same_rows(alerts.select("event_time"), [(parse_utc("2025-07-11"),)])


def test_clusters_are_independent_of_partitioning(spark, sample_dir):
    events = read_events(spark, sample_dir)
    assert_same_rows(
        peers.cluster_users(events.repartition(5)), peers.cluster_users(events)
    )


def test_triage_scores_meet_auc_threshold_on_held_out_labels(
    spark, scaled_dir, tmp_path
):
    train_ids = set()
    post_cutoff_labels = defaultdict(set)
    for label in read_rows(scaled_dir, "triage_labels"):
        if label["is_malicious"] is not None and label["labelled_at"] < TRAIN_BEFORE:
            train_ids.add(label["event_id"])
        elif label["is_malicious"] is not None:
            post_cutoff_labels[label["event_id"]].add(label["is_malicious"])

    scores = worked_example.score_events_from_triage(
        spark, scaled_dir, output_dir=str(tmp_path)
    ).toPandas()
    scores = scores.set_index("event_id", verify_integrity=True)
    assert set(scores.index) == {
        row["event_id"] for row in read_rows(scaled_dir, "audit_records")
    } - {None}
    assert set(scores.index[scores.in_training]) == train_ids & set(scores.index)
    assert scores.risk_score.between(0, 1).all()
    assert (tmp_path / "triage_model").is_dir()

    held_out = {
        event_id: min(labels)
        for event_id, labels in post_cutoff_labels.items()
        if len(labels) == 1 and event_id not in train_ids and event_id in scores.index
    }
    minority_count = min(
        list(held_out.values()).count(verdict) for verdict in (True, False)
    )
    if minority_count >= 5:
        auc = area_under_curve(
            scores.risk_score[list(held_out)].tolist(), list(held_out.values())
        )
        assert auc >= (0.85 if minority_count >= 100 else 0.7)


def test_triage_scores_are_independent_of_post_cutoff_labels_and_partitioning(
    spark, sample_dir, tmp_path
):
    events = read_events(spark, sample_dir)
    labels = read_table(spark, sample_dir, "triage_labels")
    flipped_labels = labels.withColumn(
        "is_malicious", col("is_malicious") != (col("labelled_at") >= TRAIN_BEFORE)
    )
    assert_same_rows(
        triage.train_and_score(
            events.repartition(5), flipped_labels, TRAIN_BEFORE, str(tmp_path / "one")
        ),
        triage.train_and_score(events, labels, TRAIN_BEFORE, str(tmp_path / "other")),
    )


def test_saved_model_scores_events_without_labels(spark, awkward_dir, tmp_path):
    original_scores = worked_example.score_events_from_triage(
        spark, awkward_dir, output_dir=str(tmp_path)
    )
    rescored = triage.score(
        triage.build_event_features(read_events(spark, awkward_dir)),
        str(tmp_path / "triage_model"),
    )
    assert_same_rows(rescored, original_scores.drop("in_training"))


@pytest.mark.parametrize("verdict", [True, False])
def test_triage_handles_single_class_labels(spark, tmp_path, verdict):
    events = create_df(
        spark,
        "audit_records",
        [make_audit_record(event_id="a"), make_audit_record(None, event_id="b")],
    )
    labels = create_df(
        spark,
        "triage_labels",
        [
            {
                "label_id": 1,
                "event_id": "a",
                "is_malicious": verdict,
                "labelled_at": parse_utc("2025-07-01"),
            }
        ],
    )
    scores = triage.train_and_score(
        events, labels, TRAIN_BEFORE, str(tmp_path / "model")
    ).collect()
    assert len(scores) == 2 and all(0 <= row.risk_score <= 1 for row in scores)


def assert_beats_last_week_baseline(result, records: list[dict]) -> None:
    counts = Counter(
        (
            row["aws_region"],
            row["event_time"].replace(minute=0, second=0, microsecond=0),
        )
        for row in records
        if row["event_time"] and row.get("aws_region") is not None
    )
    regions = {region for region, hour in counts if hour < FORECAST_FROM}
    rows = [tuple(row.values()) for row in result.toArrow().to_pylist()]
    expected_keys = [
        (region, FORECAST_FROM + timedelta(hours=n))
        for region in regions
        for n in range(168)
    ]
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, counts[key]) for key in expected_keys
    )

    actual = np.array([row[2] for row in rows])
    predicted = np.array([row[3] for row in rows])
    last_week = np.array(
        [counts[region, hour - timedelta(days=7)] for region, hour, *_ in rows]
    )
    assert (predicted >= 0).all()
    assert ((actual - predicted) ** 2).sum() < ((actual - last_week) ** 2).sum()
    assert last_week.sum() / 2 <= predicted.sum() <= last_week.sum() * 2


def test_forecast_beats_last_week_baseline(spark, scaled_dir):
    forecasts = worked_example.forecast_hourly_volume(spark, scaled_dir)
    assert_beats_last_week_baseline(forecasts, read_rows(scaled_dir, "audit_records"))


def test_forecast_learns_strong_weekly_seasonality(spark):
    rng, records = np.random.default_rng(0), []
    for hour in range(-3 * 168, 168):
        time = FORECAST_FROM + timedelta(hours=hour)
        rate = (
            2
            + 40 * (time.weekday() < 5 and 8 <= time.hour < 18)
            + 150 * (time.weekday() == 6 and time.hour == 3)
        )
        records += [{"event_time": time, "aws_region": "r"}] * rng.poisson(rate)
    assert_beats_last_week_baseline(
        forecast.forecast_hourly_volume(
            create_df(spark, "audit_records", records), FORECAST_FROM
        ),
        records,
    )


def test_future_records_do_not_leak_into_forecast(spark, sample_dir):
    events = read_events(spark, sample_dir)
    from_all_events, from_history_only = (
        forecast.forecast_hourly_volume(input_df, FORECAST_FROM).drop("actual_count")
        for input_df in (events, events.where(col("event_time") < FORECAST_FROM))
    )
    assert_same_rows(from_all_events, from_history_only)


def test_stolen_key_ranks_above_unusual_but_consistent_user(spark):
    rng, records = random.Random(0), []
    usual = {
        "source_ip_address": "10.1.0.1",
        "user_agent": "cli",
        "aws_region": "home",
        "recipient_account_id": "01",
    }
    unusual = {
        **usual,
        "source_ip_address": "198.18.0.9",
        "user_agent": "sweep",
        "aws_region": "far",
    }
    for day in range(10, 24):
        for user, profile in {
            "ann": usual,
            "bob": usual,
            "cy": usual,
            "traveller": unusual,
        }.items():
            identity = {"userName": user, "accessKeyId": f"key-{user}"}
            records += [
                make_audit_record(
                    f"2025-07-{day} 09:0{n}",
                    identity,
                    event_name=rng.choice(["List", "Get"]),
                    **profile,
                )
                for n in range(3)
            ]
    records += [
        make_audit_record(
            "2025-07-20 15:00",
            {"userName": "ann", "accessKeyId": "key-ann"},
            event_name="Get",
            **unusual,
        ),
    ] * 50

    ranked = session_ranking.rank_sessions(
        create_df(spark, "audit_records", records)
    ).collect()
    assert len(ranked) == 14 * 4 + 1
    assert (ranked[0].anomaly_rank, ranked[0].actor, ranked[0].event_count) == (
        1,
        "ann",
        50,
    )
    assert ranked[0].anomaly_score > 2 * ranked[1].anomaly_score
    assert all(
        row.anomaly_rank
        == 1 + sum(other.anomaly_score > row.anomaly_score for other in ranked)
        for row in ranked
    )


def test_unsupervised_session_scores_agree_with_triage_labels(spark, tables_root):
    data_dir = str(tables_root / "sf0.1")
    labels = {
        row["event_id"]: row["is_malicious"]
        for row in read_rows(data_dir, "triage_labels")
        if row["is_malicious"] is not None
    }
    sessions_by_key = defaultdict(list)
    for session in (
        models.rank_anomalous_sessions(spark, data_dir).toArrow().to_pylist()
    ):
        sessions_by_key[session["access_key_id"]].append(session)
    scores_and_labels = [
        (session["anomaly_score"], labels[row["event_id"]])
        for row in read_rows(data_dir, "audit_records")
        if row["event_id"] in labels and row["event_time"]
        for session in sessions_by_key[get_identity_field(row, "accessKeyId")]
        if session["session_start"] <= row["event_time"] <= session["session_end"]
    ]
    assert area_under_curve(*map(list, zip(*scores_and_labels))) >= 0.8


def test_intrusion_is_grouped_into_one_case_with_entry_point(spark):
    ann = {"userName": "ann", "accessKeyId": "LKEY-ann"}
    role = {"type": "AssumedRole", "accessKeyId": "TKEY-1"}
    failure = json.dumps({"ConsoleLogin": "Failure"})
    credentials = json.dumps({"credentials": {"accessKeyId": "TKEY-1"}})
    intrusion = [
        make_audit_record(
            "2025-07-20 01:00",
            ann,
            event_name="ConsoleLogin",
            source_ip_address="198.18.0.9",
            response_elements=failure,
        ),
        make_audit_record(
            "2025-07-20 01:30",
            ann,
            event_name="AssumeRole",
            source_ip_address="198.18.0.9",
            response_elements=credentials,
        ),
        make_audit_record(
            "2025-07-20 02:20",
            role,
            event_name="GetObject",
            source_ip_address="198.18.7.7",
        ),
        make_audit_record(
            "2025-07-20 03:10",
            role,
            event_name="ListBuckets",
            source_ip_address="203.0.113.7",
        ),
    ]
    next_day = make_audit_record(
        "2025-07-21 09:00", ann, event_name="GetObject", source_ip_address="198.18.0.9"
    )
    gateway_events = [
        make_audit_record(
            "2025-07-20 01:10",
            {"userName": f"u{n}"},
            event_name="GetObject",
            source_ip_address="10.0.0.1",
        )
        for n in range(6)
    ]
    benign = make_audit_record("2025-07-20 01:05", ann, event_name="ListBuckets")
    events = create_df(
        spark,
        "audit_records",
        [*intrusion, intrusion[2], next_day, *gateway_events, benign],
    )
    indicators = create_df(
        spark,
        "watch_indicators",
        [{"indicator_id": 1, "indicator_kind": "ip", "indicator_text": "203.0.113.7"}],
    )

    most_severe, *others = incidents.summarize_cases(
        incidents.assign_cases(incidents.alerts(events, indicators))
    ).collect()
    assert (
        most_severe.alert_count,
        most_severe.key_count,
        most_severe.address_count,
    ) == (4, 2, 3)
    assert (
        most_severe.entry_action,
        most_severe.entry_actor,
        most_severe.entry_address,
    ) == ("ConsoleLogin", "ann", "198.18.0.9")
    stages = [stage["rule_name"] for stage in json.loads(most_severe.timeline)]
    assert stages == [
        "failed_login",
        "privilege_escalation",
        "data_exfiltration",
        "watch_list",
    ]
    assert [case.alert_count for case in others] == [1] * 7


def test_case_from_new_network_ranks_above_routine_activity(spark):
    addresses = {10: "10.1.0.1", 11: "10.1.0.2", 12: "198.18.0.9", 13: "10.1.0.1"}
    records = [
        make_audit_record(
            f"2025-07-{day} 09:00",
            {"userName": "ann"},
            event_name="GetObject",
            source_ip_address=address,
        )
        for day, address in addresses.items()
    ]
    alerts = incidents.alerts(
        create_df(spark, "audit_records", records),
        create_df(spark, "watch_indicators", []),
    )
    most_severe, *routine_cases = incidents.summarize_cases(
        incidents.assign_cases(alerts)
    ).collect()
    assert (most_severe.entry_address, most_severe.from_new_network) == (
        "198.18.0.9",
        True,
    )
    assert [case.severity for case in routine_cases] == [
        most_severe.severity - incidents.NEW_NETWORK_WEIGHT
    ] * 3


def test_case_severity_agrees_with_triage_labels(spark, sample_dir, tmp_path):
    cases = models.group_alerts_into_incidents(
        spark, sample_dir, output_dir=str(tmp_path)
    )
    incident_events = (
        spark.read.parquet(str(tmp_path / "incident_timelines"))
        .select("incident_id", "event_id")
        .distinct()
    )
    labels = read_table(spark, sample_dir, "triage_labels").dropna()
    labelled_rows = (
        incident_events.join(labels, "event_id").join(cases, "incident_id").collect()
    )
    assert (
        area_under_curve(
            [row.severity for row in labelled_rows],
            [row.is_malicious for row in labelled_rows],
        )
        >= 0.8
    )


def test_each_alert_is_assigned_to_exactly_one_case(spark, awkward_dir, tmp_path):
    cases = models.group_alerts_into_incidents(
        spark, awkward_dir, output_dir=str(tmp_path)
    )
    timelines = spark.read.parquet(str(tmp_path / "incident_timelines"))
    alerts = incidents.alerts(
        read_events(spark, awkward_dir),
        read_table(spark, awkward_dir, "watch_indicators"),
    )
    assert_same_rows(timelines.select(*alerts.columns), alerts)
    assert_same_rows(
        cases.select("incident_id", "alert_count"),
        timelines.groupBy("incident_id").count(),
    )
