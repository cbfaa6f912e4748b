"""An example investigation of a suspicious IP address, two access keys and a role in the last week of July 2025.

The saved queries hardcode no dates, keys or names. This module binds the example's parameters to the
queries that need them, so each requires only a session and a data folder. Other options can still be passed
as keyword arguments. The reference SQL stored alongside the queries defines their expected results for this example.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from auditloom.archive import queries as archive
from auditloom.functions.times import midnight
from auditloom.investigations import queries as investigations
from auditloom.models import queries as models
from auditloom.plans import queries as plans
from auditloom.streaming import queries as streaming

WEEK_RANGE = {"start": "2025-07-25", "end": "2025-07-31"}
ARCHIVE_DATE_RANGE = {"start": "2025-07-08", "end": "2025-08-03"}
SUSPECT = {"ip_address": "203.0.113.7", "username": "amber.heron"}
HIGH_VOLUME_ACCESS_KEY = {"access_key_id": "LKEY0000000000000001"}
ROLE = {"role_name": "deploy_bot"}
BUCKET = {"bucket": "audit-archive-example"}

# Count events per category and region since a timestamp, and how many came from user names with a given prefix.
MARKED_USERS_STATEMENT = """
SELECT event_category,
       aws_region,
       count(*) AS event_count,
       count_if(startswith(json_extract_string(user_identity, '$.userName'), :mark)) AS marked_count
FROM audit_events
WHERE event_time >= :since
GROUP BY event_category, aws_region
"""


def _bind_params(
    query: Callable[..., DataFrame], **bound_params
) -> Callable[..., DataFrame]:
    def run(spark: SparkSession, data_dir: str, **options) -> DataFrame:
        return query(spark, data_dir, **bound_params | options)

    run.__name__, run.__doc__ = query.__name__, query.__doc__
    return run


# Ingest the logs and check their completeness.
plan_fetch_requests = _bind_params(archive.plan_fetch_requests, **BUCKET)
list_log_objects = _bind_params(
    archive.list_log_objects,
    prefix="AWSLogs/000100000001/Trail/na-lake-1",
    start="2025-07-25",
    end="2025-07-27",
)
download_log_files = _bind_params(plans.download_log_files, **ARCHIVE_DATE_RANGE)
ingest_log_archive = _bind_params(plans.ingest_log_archive, **ARCHIVE_DATE_RANGE)
fetch_request_progress = _bind_params(archive.fetch_request_progress, **BUCKET)
stream_download_reconciliation = _bind_params(
    streaming.stream_download_reconciliation, streams_ended=True
)
day_coverage = _bind_params(archive.day_coverage, start="2025-07-05", end="2025-08-07")
read_with_raw_fallback = _bind_params(
    archive.read_with_raw_fallback, start="2025-07-25", end="2025-08-04"
)
merge_late_deliveries = _bind_params(
    plans.merge_late_deliveries, cut_days=("2025-07-25", "2025-07-30")
)

# Analyze the week, allowing for one day that was never downloaded.
date_range_analysis = _bind_params(
    plans.date_range_analysis, **WEEK_RANGE, allow_missing_days=True
)
range_overview = _bind_params(investigations.range_overview, **WEEK_RANGE)
top_services_in_range = _bind_params(investigations.top_services_in_range, **WEEK_RANGE)
service_trends = _bind_params(investigations.service_trends, **WEEK_RANGE)
top_users_in_range = _bind_params(investigations.top_users_in_range, **WEEK_RANGE)
hourly_timeline = _bind_params(investigations.hourly_timeline, **WEEK_RANGE)
unusual_api_calls_in_range = _bind_params(
    investigations.unusual_api_calls_in_range, **WEEK_RANGE
)
privilege_escalation_in_range = _bind_params(
    investigations.privilege_escalation_in_range, **WEEK_RANGE
)
first_seen_activity = _bind_params(investigations.first_seen_activity, **WEEK_RANGE)
run_template_catalog = _bind_params(plans.run_template_catalog, **WEEK_RANGE, **SUSPECT)
export_latest_events_csv = _bind_params(plans.export_latest_events_csv, **WEEK_RANGE)

# Investigate the suspicious IP address, user, access keys and role.
timeline_reconstruction = _bind_params(
    investigations.timeline_reconstruction, **SUSPECT
)
access_key_lookup = _bind_params(
    investigations.access_key_lookup, access_key_id="LKEY0000000000000002"
)
access_key_activity = _bind_params(
    investigations.access_key_activity, **HIGH_VOLUME_ACCESS_KEY, **WEEK_RANGE
)
access_key_summary = _bind_params(
    investigations.access_key_summary, **HIGH_VOLUME_ACCESS_KEY, **WEEK_RANGE
)
access_key_breakdown = _bind_params(
    investigations.access_key_breakdown, **HIGH_VOLUME_ACCESS_KEY, **WEEK_RANGE
)
role_activity = _bind_params(investigations.role_activity, **ROLE, **WEEK_RANGE)
role_summary = _bind_params(investigations.role_summary, **ROLE, **WEEK_RANGE)
role_breakdown = _bind_params(investigations.role_breakdown, **ROLE, **WEEK_RANGE)
search_request_values = _bind_params(
    investigations.search_request_values, resource="payroll-vault"
)
adhoc_sql_query = _bind_params(
    investigations.adhoc_sql_query,
    statement=MARKED_USERS_STATEMENT,
    parameters={"since": midnight("2025-07-30"), "mark": "o'"},
)

# Train models on the example data and apply retention to older events.
score_events_from_triage = _bind_params(
    models.score_events_from_triage, train_before="2025-07-28"
)
forecast_hourly_volume = _bind_params(models.forecast_hourly_volume, start="2025-07-29")
apply_event_retention = _bind_params(plans.apply_event_retention, cutoff="2025-07-25")
