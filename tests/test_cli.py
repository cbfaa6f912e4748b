"""Tests for the CLI and its documentation."""

from pathlib import Path

import pytest

from auditloom import cli
from auditloom.investigations import queries as investigations
from auditloom.registry import get_saved_queries
from tests.comparing import assert_same_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in get_saved_queries())


def test_every_query_is_documented():
    repo_root = Path(__file__).parents[1]
    readme, query_docs = (
        (repo_root / name).read_text("utf-8") for name in ("README.md", "QUERIES.md")
    )
    assert [
        name
        for name in get_saved_queries()
        if f"`{name}`" not in readme or f"### {name}\n" not in query_docs
    ] == []


def test_passes_options_to_query_and_saves_result(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    options = [
        "--start",
        "2025/07/26",
        "--end",
        "none",
        "--count",
        "3",
        "--save",
        output_path,
    ]
    assert cli.main(["top_services_in_range", awkward_dir, *options]) == 0
    expected_df = investigations.top_services_in_range(
        spark, awkward_dir, "2025-07-26", None, 3
    )
    assert_same_rows(spark.read.parquet(output_path), expected_df)


def test_reads_options_from_args_file(tmp_path):
    (tmp_path / "week.args").write_text("--start=2025/07/01\n--end=2025/07/07\n")
    options = cli.build_parser().parse_args(
        ["ingest_log_archive", "bucket", f"@{tmp_path / 'week.args'}"]
    )
    assert (options.start, options.end) == ("2025/07/01", "2025/07/07")


def test_prints_adhoc_sql_result(awkward_dir, capsys):
    statement = "SELECT DISTINCT :word AS said FROM logs"
    options = [
        "--view-name",
        "logs",
        "--statement",
        statement,
        "--parameters",
        '{"word": "it\'s bound"}',
    ]
    cli.main(["adhoc_sql_query", awkward_dir, *options])
    assert "it's bound" in capsys.readouterr().out


def test_lists_templates_by_category(capsys):
    assert cli.main(["templates", "--category", "threat_hunting"]) == 0
    names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert names == ["anomalous_behavior", "data_exfiltration"]


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (
            ["run_template_catalog", "--start", "2025-07-25", "--name", "nope"],
            "Unknown template",
        ),
        (["range_overview", "--start", "soon"], "Not a day"),
        (
            ["date_range_analysis", "--start", "2025-07-25", "--end", "2025-07-31"],
            "No log files for",
        ),
        (["timeline_reconstruction"], "Give an address"),
    ],
)
def test_invalid_input_fails_with_error_message(
    awkward_dir, caplog, arguments, message
):
    assert cli.main([*arguments, awkward_dir]) == 1
    assert message in caplog.text


@pytest.mark.parametrize(
    ("arguments", "option"),
    [
        (["ingest_log_archive"], "--start"),
        (["range_overview", "--end", "2026-01-31"], "--start"),
        (["access_key_lookup"], "--access-key-id"),
        (["apply_event_retention"], "--cutoff"),
    ],
)
def test_date_and_access_key_options_are_required(capsys, arguments, option):
    with pytest.raises(SystemExit):
        cli.main([*arguments, "folder"])
    assert f"required: {option}" in capsys.readouterr().err
