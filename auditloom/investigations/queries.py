"""Saved queries that run investigations against a data folder.

Date ranges are inclusive and use UTC days. Omitting `end` makes the range open-ended.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from auditloom import storage
from auditloom.functions.times import DayRange
from auditloom.investigations import (
    access,
    adhoc,
    deliveries,
    estimates,
    hunting,
    lifecycles,
    lineage,
    overview,
    principals,
    safeguards,
    sequences,
    templates,
    watch_list,
)
from auditloom.operators.ordering import sort_by_time_desc
from auditloom.sinks.reports import write_json_lines
from auditloom.sources.data_folder import has_table, read_events, read_table


def _read_events_in_range(
    spark: SparkSession, data_dir: str, start: str, end: str | None
) -> DataFrame:
    return read_events(spark, data_dir, DayRange.of(start, end))


def failed_logins(
    spark: SparkSession, data_dir: str, record_level_codes: bool = False
) -> DataFrame:
    """List sign-in and authentication calls, and every call that returned an error code.

    `record_level_codes` also checks top-level error codes, which only log files and landed logs retain.
    """
    events = read_events(spark, data_dir)
    if record_level_codes and "raw_record" not in events.columns:
        raise ValueError(
            "The table of records keeps no record-level codes; read log files or landed logs"
        )
    return templates.failed_logins(events, record_level_codes)


def privilege_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List role assumptions and policy grants that could escalate privileges."""
    return templates.privilege_escalation(read_events(spark, data_dir))


def unusual_api_calls(
    spark: SparkSession, data_dir: str, below_calls: int = templates.RARE_CALL_THRESHOLD
) -> DataFrame:
    """List rarely called actions with their distinct IP and user counts."""
    return templates.unusual_api_calls(read_events(spark, data_dir), below_calls)


def resource_creation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List calls that create, launch or run resources."""
    return templates.resource_creation(read_events(spark, data_dir))


def service_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's event count, distinct action and user counts, and first and last use."""
    return templates.service_usage(read_events(spark, data_dir))


def configuration_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List calls that change configuration (update, modify, put or set actions)."""
    return templates.configuration_changes(read_events(spark, data_dir))


def timeline_reconstruction(
    spark: SparkSession,
    data_dir: str,
    ip_address: str | None = None,
    username: str | None = None,
) -> DataFrame:
    """List all events for a source IP or user, oldest first."""
    if ip_address is None and username is None:
        raise ValueError("Give an address, a user name or both")
    return templates.timeline_reconstruction(
        read_events(spark, data_dir), ip_address, username
    )


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each named user's event count, distinct action and IP counts, and first and last activity."""
    return templates.user_activity(read_events(spark, data_dir))


def anomalous_behavior(
    spark: SparkSession,
    data_dir: str,
    above_events: int = templates.HIGH_VOLUME_THRESHOLD,
    above_regions: int = templates.MULTI_REGION_THRESHOLD,
) -> DataFrame:
    """Find source IPs with high event volume or activity in many regions."""
    return templates.anomalous_behavior(
        read_events(spark, data_dir), above_events, above_regions
    )


def data_exfiltration(spark: SparkSession, data_dir: str) -> DataFrame:
    """List calls that read or copy stored objects, database logs or query results."""
    return templates.data_exfiltration(read_events(spark, data_dir))


def range_overview(
    spark: SparkSession, data_dir: str, start: str, end: str | None = None
) -> DataFrame:
    """Summarize a date range in one row: event count, distinct service, action and IP counts, and time span."""
    return overview.overview(_read_events_in_range(spark, data_dir, start, end))


def top_services_in_range(
    spark: SparkSession,
    data_dir: str,
    start: str,
    end: str | None = None,
    count: int = 10,
) -> DataFrame:
    """Return the top services by event count in a date range, with their distinct action counts."""
    return overview.top_services(
        _read_events_in_range(spark, data_dir, start, end), count
    )


def service_trends(
    spark: SparkSession, data_dir: str, start: str, end: str
) -> DataFrame:
    """Compare each service's event count in a date range with the prior period of equal length."""
    return overview.service_trends(
        read_events(spark, data_dir), DayRange.of(start, end)
    )


def top_users_in_range(
    spark: SparkSession,
    data_dir: str,
    start: str,
    end: str | None = None,
    count: int = 10,
) -> DataFrame:
    """Return the most active users and their identity types in a date range."""
    return overview.top_users(_read_events_in_range(spark, data_dir, start, end), count)


def hourly_timeline(
    spark: SparkSession, data_dir: str, start: str, end: str | None = None
) -> DataFrame:
    """Count events and distinct services per hour in a date range."""
    return overview.hourly_timeline(_read_events_in_range(spark, data_dir, start, end))


def unusual_api_calls_in_range(
    spark: SparkSession,
    data_dir: str,
    start: str,
    end: str | None = None,
    highlights: int = 5,
) -> DataFrame:
    """List rarely called actions in a date range, flagging the least frequent."""
    return overview.rarest_calls(
        _read_events_in_range(spark, data_dir, start, end), highlights
    )


def privilege_escalation_in_range(
    spark: SparkSession, data_dir: str, start: str, end: str | None = None
) -> DataFrame:
    """List role assumptions and policy grants in a date range, logging the count and the latest three."""
    escalations = templates.privilege_escalation(
        _read_events_in_range(spark, data_dir, start, end), ordered=False
    )
    return sort_by_time_desc(
        overview.log_event_summary(escalations, "privilege escalation events")
    )


def adhoc_sql_query(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    parameters: Mapping[str, object] | None = None,
    declared_names: bool = False,
    view_name: str = adhoc.EVENT_VIEW,
) -> DataFrame:
    """Run ad hoc SQL against a view of the events, binding `parameters` to its `:name` markers."""
    adhoc.register_view(read_events(spark, data_dir), view_name, declared_names)
    return adhoc.run_statement(spark, statement, parameters)


def log_safe_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's user agent, user name and request parameters, sanitized for printing or logging."""
    return overview.sanitize_events_for_logging(read_events(spark, data_dir))


def access_key_lookup(
    spark: SparkSession, data_dir: str, access_key_id: str
) -> DataFrame:
    """Return an access key's event count and when it was first and last used."""
    return principals.activity_summary(
        principals.key_events(read_events(spark, data_dir), access_key_id)
    )


def access_key_activity(
    spark: SparkSession,
    data_dir: str,
    access_key_id: str,
    start: str,
    end: str | None = None,
) -> DataFrame:
    """List all events for an access key in a date range, newest first."""
    return principals.key_activity(
        _read_events_in_range(spark, data_dir, start, end), access_key_id
    )


def access_key_summary(
    spark: SparkSession,
    data_dir: str,
    access_key_id: str,
    start: str,
    end: str | None = None,
) -> DataFrame:
    """Summarize an access key's usage in a date range: time span and distinct service, action and IP counts."""
    return principals.summary(
        principals.key_events(
            _read_events_in_range(spark, data_dir, start, end), access_key_id
        )
    )


def access_key_breakdown(
    spark: SparkSession,
    data_dir: str,
    access_key_id: str,
    start: str,
    end: str | None = None,
) -> DataFrame:
    """Count events for an access key's top ten actions and all its source IPs in a date range."""
    return principals.activity_breakdown(
        principals.key_events(
            _read_events_in_range(spark, data_dir, start, end), access_key_id
        )
    )


def role_activity(
    spark: SparkSession,
    data_dir: str,
    role_name: str,
    start: str,
    end: str | None = None,
) -> DataFrame:
    """List all events matching a role name in a date range, newest first."""
    return principals.role_activity(
        _read_events_in_range(spark, data_dir, start, end), role_name
    )


def role_summary(
    spark: SparkSession,
    data_dir: str,
    role_name: str,
    start: str,
    end: str | None = None,
) -> DataFrame:
    """Summarize a role's usage in a date range: time span and distinct service, action and IP counts."""
    return principals.summary(
        principals.role_events(
            _read_events_in_range(spark, data_dir, start, end), role_name
        )
    )


def role_breakdown(
    spark: SparkSession,
    data_dir: str,
    role_name: str,
    start: str,
    end: str | None = None,
) -> DataFrame:
    """Count events for a role's top ten actions and all its source IPs and identity types in a date range."""
    events = principals.role_events(
        _read_events_in_range(spark, data_dir, start, end), role_name
    )
    return principals.activity_breakdown(events, with_user_types=True)


def watch_list_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matches for every IP, access key, user and role on the watch list."""
    return watch_list.sweep(
        read_events(spark, data_dir), read_table(spark, data_dir, "watch_indicators")
    )


def custom_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matches for the analyst-defined rules in the `hunt_rules` table."""
    return hunting.rule_hits(
        read_events(spark, data_dir), read_table(spark, data_dir, "hunt_rules")
    )


def search_request_values(
    spark: SparkSession, data_dir: str, resource: str
) -> DataFrame:
    """Find callers that referenced a resource anywhere in their request parameters."""
    return hunting.resource_mentions(read_events(spark, data_dir), resource)


def request_parameter_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each action's request parameters as a guide for writing rules."""
    return hunting.request_parameter_profile(read_events(spark, data_dir))


def root_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize root user activity by account."""
    return safeguards.root_activity(read_events(spark, data_dir))


def roles_without_mfa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roles used in sessions created without MFA."""
    return safeguards.roles_without_mfa(read_events(spark, data_dir))


def permission_probing(
    spark: SparkSession, data_dir: str, min_actions: int = 5
) -> DataFrame:
    """Find callers that were denied many distinct actions within one clock hour."""
    return safeguards.permission_probing(read_events(spark, data_dir), min_actions)


def logging_changes(
    spark: SparkSession, data_dir: str, within_seconds: int = 3_600
) -> DataFrame:
    """Find callers that stopped or changed an account's logging, and count their other events around that time."""
    return safeguards.logging_changes(read_events(spark, data_dir), within_seconds)


def user_risk_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's events matching each of the five event-listing templates."""
    return hunting.risk_scorecard(read_events(spark, data_dir))


def login_bursts(
    spark: SparkSession, data_dir: str, within_seconds: int = 600, min_failures: int = 5
) -> DataFrame:
    """Find console logins that succeed after a burst of failures from the same IP."""
    return sequences.login_bursts(
        read_events(spark, data_dir), within_seconds, min_failures
    )


def password_spraying(
    spark: SparkSession, data_dir: str, min_users: int = 5
) -> DataFrame:
    """Find IPs with failed console logins for many user names in a day, and count the users they logged in as.

    Also includes sign-ins from the separate `signin_records` table, if it exists.
    """
    events = read_events(spark, data_dir)
    if has_table(spark, data_dir, "signin_records"):
        sign_ins = read_table(spark, data_dir, "signin_records")
        events = sign_ins.union(events.select(*sign_ins.columns))
    return access.password_spraying(events, min_users)


def least_privilege_policies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate least-privilege policy statements from each user's and role's successful calls.

    Overwrites `<output_dir>/policies` with one policy document per principal, in JSON Lines format.
    """
    statements = storage.materialize(
        access.least_privilege_statements(read_events(spark, data_dir))
    )
    path = storage.join(
        storage.resolve_output_folder(spark, output_dir, "policies"), "policies"
    )
    write_json_lines(access.policy_documents(statements), path)
    return statements.drop("resource_list", "action_list")


def bucket_exposure_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods when each bucket allowed public or cross-account access, with read counts per period."""
    return access.bucket_exposure_periods(read_events(spark, data_dir))


def escalation_then_exfiltration(
    spark: SparkSession, data_dir: str, within_seconds: int = 3_600
) -> DataFrame:
    """Find privilege escalations followed shortly by data reads from the same user."""
    return sequences.escalation_then_exfiltration(
        read_events(spark, data_dir), within_seconds
    )


def user_sessions(
    spark: SparkSession, data_dir: str, gap_seconds: int = sequences.SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each user's events by inactivity gap."""
    return sequences.user_sessions(read_events(spark, data_dir), gap_seconds)


def first_seen_activity(
    spark: SparkSession, data_dir: str, start: str, end: str | None = None
) -> DataFrame:
    """Find the IPs, regions and actions first seen for an existing user in a date range."""
    return sequences.first_seen(read_events(spark, data_dir), DayRange.of(start, end))


def keys_used_from_many_addresses(
    spark: SparkSession, data_dir: str, min_addresses: int = 2
) -> DataFrame:
    """Find access keys used from multiple IPs within one clock hour."""
    return sequences.keys_used_from_multiple_ips(
        read_events(spark, data_dir), min_addresses
    )


def dormant_keys_reawakened(
    spark: SparkSession, data_dir: str, idle_days: int = 14
) -> DataFrame:
    """Find access keys used again after a long period of inactivity."""
    return sequences.reactivated_keys(read_events(spark, data_dir), idle_days)


def hourly_volume_spikes(
    spark: SparkSession, data_dir: str, min_events: int = 20, factor: int = 5
) -> DataFrame:
    """Find hours when an account's event count spikes above its hourly mean over the preceding day."""
    return sequences.volume_spikes(read_events(spark, data_dir), min_events, factor)


def policy_grant_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods when each policy was attached to each user."""
    return lifecycles.policy_grant_periods(read_events(spark, data_dir))


def instance_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return instance lifetimes from launch to termination, including instances that are still running."""
    return lifecycles.instance_lifetimes(read_events(spark, data_dir))


def attribute_role_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each temporary access key with the caller who assumed the role and the key's usage statistics."""
    return lineage.role_sessions(read_events(spark, data_dir))


def trace_key_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each temporary access key to the root of its role assumption chain."""
    return lineage.key_origins(read_events(spark, data_dir))


def compromise_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return watch-listed access keys and all keys derived from them, with usage statistics."""
    return lineage.blast_radius(
        read_events(spark, data_dir), read_table(spark, data_dir, "watch_indicators")
    )


def linked_user_groups(
    spark: SparkSession, data_dir: str, max_users_per_address: int = 5
) -> DataFrame:
    """Group users connected directly or transitively by shared IPs."""
    return lineage.linked_users(read_events(spark, data_dir), max_users_per_address)


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events delivered more than once and whether the duplicates differ."""
    return deliveries.find_redeliveries(read_events(spark, data_dir))


def cross_account_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cross-account calls, flagging those logged in only one account."""
    return deliveries.cross_account_calls(read_events(spark, data_dir))


def delivery_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delivery lag per region."""
    return deliveries.lag_quantiles(read_events(spark, data_dir))


def approx_service_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user, access key and IP counts per service."""
    return estimates.service_usage(read_events(spark, data_dir))


def approx_heavy_source_ips(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find heavy-hitter source IPs, with approximate event counts."""
    return estimates.heavy_hitter_ips(read_events(spark, data_dir), min_share)
