"""Analysis jobs that output their results as views, tables and CSV reports."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, format_string, lit, when

from auditloom import storage
from auditloom.archive import coverage, quality
from auditloom.functions import events as ev
from auditloom.functions.paths import DEFAULT_LAYOUT, Layout
from auditloom.functions.times import DayRange, hour_of_day, hour_start, utc_day
from auditloom.investigations import adhoc, overview, templates
from auditloom.investigations.catalog import TEMPLATES, Template
from auditloom.operators.ordering import metrics_to_section, to_report_section, top
from auditloom.session import run_concurrently
from auditloom.sinks.reports import REPORTS_DIR, write_csv, write_table
from auditloom.sources import envelopes, time_spans

log = logging.getLogger(__name__)


def register_flat_view(files: DataFrame, view_name: str) -> DataFrame:
    """Register the flattened log records as a view, and the skipped files as `<view_name>_unreadable`."""
    if files.select("file_path").isEmpty():
        raise FileNotFoundError("There are no log files to read; ingest some first")
    records = envelopes.flatten(files)
    adhoc.register_view(records, view_name)
    quality.unreadable_files(files).createOrReplaceTempView(f"{view_name}_unreadable")
    log.info(
        "Registered %s; the files that it skips are in %s_unreadable",
        view_name,
        view_name,
    )
    return records


def export_latest(
    events: DataFrame, days: DayRange, output_dir: str, limit: int = 1000
) -> DataFrame:
    """Write the latest events in `days` as CSV to `reports/analysis_<start>`, unless there are none."""
    in_range = days.restrict(events)
    latest = overview.latest_events(in_range, limit)
    if in_range.isEmpty():
        log.warning("No events in the range; nothing was exported")
    else:
        write_csv(
            latest, storage.join(output_dir, REPORTS_DIR, f"analysis_{days.label}")
        )
    return latest


def run_templates(
    events: DataFrame, selected: list[Template], output_dir: str, **parameters
) -> DataFrame:
    """Write each template's result to `templates/<name>` and return the row count per template.

    Each template scans only the columns it needs, so `events` should be stored as a table.
    """
    if not selected:
        raise ValueError("No template matches the given name and category")
    if unknown := set(parameters).difference(
        *(template.parameters for template in TEMPLATES)
    ):
        raise KeyError(f"No template takes {', '.join(sorted(unknown))}")

    def run_and_write(template: Template) -> DataFrame:
        result = write_table(
            template.run(events, **parameters),
            storage.join(output_dir, "templates", template.name),
        )
        return result.agg(
            lit(template.name).alias("template_name"),
            lit(template.category).alias("category"),
            count("*").alias("row_count"),
        )

    counts = run_concurrently(
        events.sparkSession, (partial(run_and_write, template) for template in selected)
    )
    return reduce(DataFrame.union, counts)


def _build_range_report(
    events: DataFrame, days: DayRange, statuses: dict[date, str]
) -> DataFrame:
    top_services = top(
        events.groupBy("event_source").count(), 10, "count", "event_source"
    )
    rare_calls = (
        events.groupBy("event_name")
        .count()
        .filter(col("count") < templates.RARE_CALL_THRESHOLD)
    )
    hourly_counts = events.groupBy(hour_start("event_time").alias("hour")).count()
    hour_label = format_string(
        "%s %02d:00", utc_day("hour").cast("string"), hour_of_day("hour")
    )
    is_available = ~col("log_day").isin(
        coverage.get_days_with_status(statuses, "missing")
    )
    sections = [
        metrics_to_section(
            overview.overview(events).drop("earliest_event", "latest_event"), "overview"
        ),
        to_report_section(top_services, "service", "event_source", "count"),
        to_report_section(rare_calls, "unusual_call", "event_name", "count"),
        to_report_section(hourly_counts, "hour", hour_label, "count"),
        to_report_section(
            days.calendar(events.sparkSession), "available", "log_day", is_available
        ),
    ]
    return reduce(DataFrame.union, sections)


def analyse_range(
    processed_files: DataFrame,
    raw_files: DataFrame,
    days: DayRange,
    output_dir: str,
    allow_missing_days: bool = False,
    export_csv: bool = False,
    layout: Layout = DEFAULT_LAYOUT,
    indexed_in: str | None = None,
) -> DataFrame:
    """Validate data coverage for `days`, then report on their events in the processed files.

    Returns the overview, top services, rare calls, hourly timeline and available days in
    long format. Privilege escalations and the most active users are written to `reports/`.

    A late-arriving event can be in any later folder, so all files are read except those
    pruned by the `time_spans` index in the data folder `indexed_in`.
    """
    statuses = coverage.collect_status_by_day(processed_files, raw_files, days, layout)
    coverage.validate_day_coverage(statuses, allow_missing_days)
    if raw_days := coverage.get_days_with_status(statuses, "raw_only"):
        log.warning(
            "Only raw files exist for %s; ingest them to include their events",
            ", ".join(map(str, raw_days)),
        )

    files = envelopes.filter_json_files(processed_files)
    if indexed_in:
        files = time_spans.prune_files_by_date(files, indexed_in, days)
    events = storage.materialize(
        days.restrict(envelopes.parse_events(files)).select(
            "event_time",
            "event_source",
            "event_name",
            "source_ip_address",
            "user_type",
            "user_name",
            when(ev.is_escalation(), col("request_parameters")).alias(
                "request_parameters"
            ),
        )
    )

    def report_path(name: str) -> str:
        return storage.join(output_dir, REPORTS_DIR, f"{name}_{days.label}")

    write_jobs = [
        lambda: write_table(
            _build_range_report(events, days, statuses), report_path("range_report")
        ),
        lambda: write_table(
            templates.privilege_escalation(events), report_path("privilege_escalation")
        ),
        lambda: write_table(overview.top_users(events), report_path("top_users")),
    ]
    if export_csv:
        write_jobs.append(lambda: export_latest(events, days, output_dir))
    return run_concurrently(events.sparkSession, write_jobs)[0]
