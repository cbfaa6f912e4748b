"""Tests for investigation sort order, parameters and reports. All malicious inputs are synthetic."""

import csv
import json
import logging
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException, ParseException

from auditloom import worked_example
from auditloom.archive import queries as archive
from auditloom.archive.coverage import MissingDaysError
from auditloom.investigations import catalog, hunting, principals, templates, watch_list
from auditloom.investigations import queries as investigations
from auditloom.plans import queries as plans
from auditloom.sources.data_folder import read_events, read_table
from tests.comparing import assert_matches_sql, assert_same_rows, normalize_rows
from tests.made_up import (
    FOLDER,
    parse_utc,
    make_audit_record,
    serialize_log_records,
    create_df,
    make_log_record,
    read_tree,
    write_tables,
    write_tree,
)

SQL_INJECTION_PAYLOAD = "x' OR '1'='1"


@pytest.mark.parametrize(
    ("query", "column", "descending"),
    [
        (investigations.failed_logins, "event_time", True),
        (investigations.privilege_escalation, "event_time", True),
        (worked_example.privilege_escalation_in_range, "event_time", True),
        (investigations.resource_creation, "event_time", True),
        (investigations.configuration_changes, "event_time", True),
        (investigations.data_exfiltration, "event_time", True),
        (worked_example.access_key_activity, "event_time", True),
        (worked_example.role_activity, "event_time", True),
        (worked_example.timeline_reconstruction, "event_time", False),
        (investigations.unusual_api_calls, "call_count", False),
        (investigations.service_usage, "event_count", True),
        (investigations.user_activity, "total_events", True),
        (investigations.anomalous_behavior, "event_count", True),
        (worked_example.hourly_timeline, "event_date", False),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_results_are_sorted_with_nulls_last(
    spark, awkward_dir, query, column, descending
):
    values = query(spark, awkward_dir).toArrow()[column].to_pylist()
    non_null = [value for value in values if value is not None]
    assert len(set(non_null)) > 1
    assert values == sorted(non_null, reverse=descending) + [None] * (
        len(values) - len(non_null)
    )


def test_parameters_are_treated_as_literals(spark):
    names = [SQL_INJECTION_PAYLOAD, "a_c", "abc", "a%c", ""]
    events = create_df(
        spark,
        "audit_records",
        [
            make_audit_record(identity={"userName": name, "accessKeyId": name})
            for name in names
        ],
    )
    for name in names[:-1]:
        assert [
            row.user_name
            for row in templates.timeline_reconstruction(
                events, SQL_INJECTION_PAYLOAD, name
            ).collect()
        ] == [name]
        assert [
            row.user_name for row in principals.key_activity(events, name).collect()
        ] == [name]
        assert [
            row.user_name for row in principals.role_activity(events, name).collect()
        ] == [name]
    assert templates.timeline_reconstruction(events, username="").count() == 1
    assert templates.timeline_reconstruction(events).count() == 0


def test_adjacent_range_counts_sum_to_open_ended_range_count(spark, awkward_dir):
    def count_events(start, end):
        return (
            investigations.range_overview(spark, awkward_dir, start, end)
            .first()
            .total_events
        )

    assert count_events("2025-07-01", "2025-07-24") + count_events(
        "2025-07-25", "2025-12-31"
    ) == count_events("2025-07-01", None)


def test_only_provided_filters_are_applied(spark, tmp_path):
    records = [
        make_audit_record("2026-01-05 08:00", {"userName": "ann"}),
        make_audit_record("2026-02-05 08:00", source_ip_address="203.0.113.7"),
    ]
    data_dir = write_tables(tmp_path, audit_records=records)
    assert (
        investigations.range_overview(spark, data_dir, start="2026-01-01")
        .first()
        .total_events
        == 2
    )
    assert (
        investigations.timeline_reconstruction(spark, data_dir, username="ann").count()
        == 1
    )


def test_record_level_error_codes_are_opt_in(spark, tmp_path):
    write_tree(
        tmp_path / "processed",
        {
            "a.json": serialize_log_records(
                make_log_record(errorCode="Denied"), make_log_record()
            ).encode()
        },
    )
    assert investigations.failed_logins(spark, str(tmp_path)).count() == 0
    result = investigations.failed_logins(spark, str(tmp_path), record_level_codes=True)
    assert [row.error_code for row in result.collect()] == ["Denied"]


def test_rule_hits_match_sql_above_compile_limit(spark, data_dir):
    joined = hunting.rule_hits(
        read_events(spark, data_dir),
        read_table(spark, data_dir, "hunt_rules"),
        max_compiled_terms=0,
    )
    assert_matches_sql(joined, investigations.custom_rule_hits, data_dir)


def test_watch_list_hits_match_sql_without_broadcast(
    spark, data_dir, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(watch_list, "SMALL_LIST_BYTES", -1)
    assert_matches_sql(
        investigations.watch_list_sweep(spark, data_dir),
        investigations.watch_list_sweep,
        data_dir,
    )


def test_adhoc_sql_binds_parameters_and_propagates_errors(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        audit_records=[
            make_audit_record(identity={"userName": name})
            for name in (SQL_INJECTION_PAYLOAD, "ann")
        ],
    )
    statement = """SELECT json_extract(userIdentity, '$.userName') FROM audit_events
                   WHERE json_extract_string(userIdentity, '$.userName') = :name AND eventTime IS NOT NULL"""
    result = investigations.adhoc_sql_query(
        spark, data_dir, statement, {"name": SQL_INJECTION_PAYLOAD}, declared_names=True
    )
    assert normalize_rows(result) == [(json.dumps(SQL_INJECTION_PAYLOAD),)]
    with pytest.raises(ParseException):
        investigations.adhoc_sql_query(spark, data_dir, "SELEC 1")
    with pytest.raises(AnalysisException):
        investigations.adhoc_sql_query(
            spark, data_dir, "SELECT absent FROM audit_events"
        )


def test_adhoc_sql_groups_by_json_fields_in_log_files(spark, awkward_tables, tmp_path):
    data_dir = write_tables(tmp_path, processed_files=awkward_tables["processed_files"])
    statement = """SELECT json_extract_string(userIdentity, '$.userName') AS user_name, count(raw_record) AS calls
                   FROM logs WHERE json_extract_string(userIdentity, '$.userName') IS NOT NULL
                   GROUP BY user_name HAVING calls > 0 ORDER BY calls DESC"""
    result = investigations.adhoc_sql_query(
        spark, data_dir, statement, declared_names=True, view_name="logs"
    )
    assert_same_rows(
        result,
        investigations.user_risk_scorecard(spark, data_dir).select(
            "user_name", "total_events"
        ),
    )


def test_privilege_escalations_are_logged(spark, awkward_dir, caplog):
    with caplog.at_level(logging.INFO, "auditloom"):
        escalations = worked_example.privilege_escalation_in_range(spark, awkward_dir)
    assert (
        caplog.messages[0] == f"Found {escalations.count()} privilege escalation events"
    )
    assert len(caplog.messages) == 4


def test_catalog_lists_and_selects_templates(spark):
    entries = catalog.list_templates(spark).collect()
    assert len(entries) == 10 and all(row.title and row.description for row in entries)
    assert [
        len(catalog.select_templates(category=name)) for name in catalog.CATEGORIES
    ] == [3, 3, 2, 2]
    with pytest.raises(KeyError, match="Unknown template 'nope'.*failed_logins"):
        catalog.select_templates("nope")
    with pytest.raises(KeyError, match="Unknown category"):
        catalog.select_templates(category="nope")


@pytest.mark.parametrize(
    ("choice", "names"),
    [
        ({"name": "failed_logins"}, ["failed_logins"]),
        (
            {"category": "incident_response"},
            ["timeline_reconstruction", "user_activity"],
        ),
    ],
)
def test_writes_full_result_for_each_selected_template(
    spark, awkward_dir, tmp_path, choice, names
):
    options = {"output_dir": str(tmp_path), **worked_example.SUSPECT, **choice}
    counts = plans.run_template_catalog(spark, awkward_dir, "2025-01-01", **options)
    assert sorted(row.template_name for row in counts.collect()) == names
    timestamped_events = read_events(spark, awkward_dir).dropna(subset="event_time")
    for name in names:
        expected = catalog.get_template(name).run(
            timestamped_events, **worked_example.SUSPECT
        )
        assert_same_rows(
            spark.read.parquet(str(tmp_path / "templates" / name)), expected
        )


def read_csv(folder) -> list[list[str]]:
    (part_file,) = folder.glob("part-*.csv")
    with part_file.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


def test_csv_export_preserves_row_order_and_overwrites_previous_export(
    spark, awkward_dir, tmp_path
):
    latest = worked_example.export_latest_events_csv(
        spark, awkward_dir, output_dir=str(tmp_path)
    ).toArrow()
    header, *lines = read_csv(tmp_path / "reports" / "analysis_20250725")
    assert header == latest.column_names
    assert [[datetime.fromisoformat(line[0]), *line[1:]] for line in lines] == [
        [value or "" for value in row.values()] for row in latest.to_pylist()
    ]

    special_chars = ' a, "b"\r\nc\\ '
    data_dir = write_tables(
        tmp_path, audit_records=[make_audit_record(event_name=special_chars)]
    )
    worked_example.export_latest_events_csv(spark, data_dir, output_dir=str(tmp_path))
    assert [
        line[2] for line in read_csv(tmp_path / "reports" / "analysis_20250725")
    ] == ["event_name", special_chars]


def test_export_refuses_to_overwrite_unrelated_files(spark, awkward_dir, tmp_path):
    notes = {"reports/analysis_20250725/notes.txt": b"an analyst's own"}
    with pytest.raises(FileExistsError):
        worked_example.export_latest_events_csv(
            spark, awkward_dir, output_dir=write_tree(tmp_path, notes)
        )
    assert read_tree(tmp_path) == notes


def test_empty_range_exports_nothing(spark, awkward_dir, tmp_path):
    assert (
        plans.export_latest_events_csv(
            spark, awkward_dir, "2030-01-01", None, output_dir=str(tmp_path)
        ).count()
        == 0
    )
    assert not list(tmp_path.iterdir())


def test_range_analysis_validates_date_coverage_before_writing_reports(spark, tmp_path):
    escalation = make_log_record(
        eventName="AssumeRole", userIdentity={"type": "IAMUser", "userName": "ann"}
    )
    files = {
        f"{FOLDER}/2025/07/25/a.json": serialize_log_records(escalation),
        f"{FOLDER}/2025/08/20/late.json": serialize_log_records(make_log_record()),
    }
    write_tree(
        tmp_path / "processed", {path: text.encode() for path, text in files.items()}
    )
    data_dir = str(tmp_path)
    reports_dir = tmp_path / "out" / "reports"

    def analyze_and_count(**options) -> int:
        result = plans.date_range_analysis(
            spark, data_dir, output_dir=str(tmp_path / "out"), **options
        )
        return result.filter("item_name = 'total_events'").first().amount

    with pytest.raises(MissingDaysError, match="None of"):
        analyze_and_count(start="2025-06-01", end="2025-06-02")
    with pytest.raises(MissingDaysError, match="2025-07-26"):
        analyze_and_count(**worked_example.WEEK_RANGE)
    assert not reports_dir.exists()

    assert analyze_and_count(**worked_example.WEEK_RANGE, allow_missing_days=True) == 2
    assert analyze_and_count(start="2025-07-25", export_csv=True) == 2
    assert len(read_csv(reports_dir / "analysis_20250725")) == 3
    assert normalize_rows(
        spark.read.parquet(str(reports_dir / "top_users_20250725"))
    ) == [("IAMUser", "ann", "ann", 1, 1)]
    escalations = spark.read.parquet(str(reports_dir / "privilege_escalation_20250725"))
    assert_same_rows(
        escalations.select("event_time", "user_name"),
        [(parse_utc("2025-07-25 12:00"), "ann")],
    )


def test_data_profile_reports_days_fields_services_and_unreadable_files(
    spark, awkward_dir, tmp_path
):
    expected_reports = {
        "days": archive.daily_file_volume(spark, awkward_dir).drop("largest_bytes"),
        "fields": archive.field_presence_profile(spark, awkward_dir)
        .select("field_name", "record_count")
        .limit(10),
        "services": archive.archive_top_services(spark, awkward_dir).drop(
            "total_events"
        ),
        "unreadable_files": archive.validate_envelopes(spark, awkward_dir)
        .filter("NOT json_valid")
        .select("file_path"),
    }
    plans.data_profile_report(spark, awkward_dir, str(tmp_path))
    for name, expected in expected_reports.items():
        assert_same_rows(
            spark.read.parquet(str(tmp_path / "reports" / f"profile_{name}")).select(
                *expected.columns
            ),
            expected,
        )
