"""Extract fields from an event's JSON columns and classify actions for investigations."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    lit,
    nullif,
    substring_index,
    when,
)

from auditloom.functions.json_text import may_contain, with_json_fields
from auditloom.functions.text import is_non_empty

# Maps column names to JSON paths in user_identity.
IDENTITY_FIELDS = {
    "user_type": "type",
    "user_name": "userName",
    "access_key_id": "accessKeyId",
    "user_arn": "arn",
    "caller_account": "accountId",
    "role_name": "sessionContext.sessionIssuer.userName",
    "mfa_authenticated": "sessionContext.attributes.mfaAuthenticated",
}

# The identity fields that `actor` reads.
ACTOR_FIELDS = ("user_name", "role_name", "user_type")

# Maps column names to JSON paths in response_elements.
RESPONSE_FIELDS = {
    "error_code": "errorCode",
    "login_result": "ConsoleLogin",
    "issued_key": "credentials.accessKeyId",
}

# Keywords that classify an action, matched anywhere in its name.
SIGN_IN_KEYWORDS = ("Login", "Auth")
CREATION_KEYWORDS = ("Create", "Launch", "Run")
CHANGE_KEYWORDS = ("Update", "Modify", "Put", "Set")

# Actions that can escalate privileges.
ESCALATION_ACTIONS = (
    "AssumeRole",
    "AssumeRoleWithSAML",
    "AssumeRoleWithWebIdentity",
    "AttachUserPolicy",
    "AttachRolePolicy",
    "PutUserPolicy",
    "PutRolePolicy",
)

# Actions that read or copy stored data.
DATA_READ_ACTIONS = (
    "GetObject",
    "CopyObject",
    "DownloadDBLogFilePortion",
    "GetQueryResults",
    "GetQueryExecution",
)

# Actions that disable audit logging or change what it records.
LOGGING_ACTIONS = ("StopLogging", "DeleteTrail", "UpdateTrail", "PutEventSelectors")


def is_landed(events: DataFrame) -> bool:
    """Return whether `events` has the landed table's date and flattened identity columns."""
    return {"event_date", *IDENTITY_FIELDS} <= set(events.columns)


def with_identity(events: DataFrame, *field_names: str) -> DataFrame:
    """Add the given `IDENTITY_FIELDS`. Existing columns, such as those of a landed table, are not parsed again."""
    missing = set(field_names).difference(events.columns)
    return with_json_fields(
        events,
        "user_identity",
        {name: IDENTITY_FIELDS[name] for name in sorted(missing)},
    )


def with_response(events: DataFrame, *field_names: str) -> DataFrame:
    """Add the given `RESPONSE_FIELDS`, skipping columns that already exist."""
    missing = set(field_names).difference(events.columns)
    return with_json_fields(
        events,
        "response_elements",
        {name: RESPONSE_FIELDS[name] for name in sorted(missing)},
    )


def with_any_error_code(events: DataFrame) -> DataFrame:
    """Add `error_code` from the response, falling back to the top-level field in `raw_record`."""
    codes_df = with_json_fields(
        with_response(events, "error_code"), "raw_record", {"record_code": "errorCode"}
    )
    return codes_df.withColumn(
        "error_code", coalesce("error_code", "record_code")
    ).drop("record_code")


def prefilter_by_identity(
    events: DataFrame, search_text: str, *field_names: str
) -> DataFrame:
    """Like `with_identity`, but if parsing is needed, first drop rows whose identity cannot contain `search_text`."""
    if not set(field_names) <= set(events.columns):
        events = events.filter(may_contain(col("user_identity"), search_text))
    return with_identity(events, *field_names)


def pre_aggregate(
    events: DataFrame, *group_cols: str, **aggregations: Column
) -> DataFrame:
    """Pre-aggregate events by `group_cols`, which may include identity fields.

    Computes `event_count`, `first_event`, `last_event` and any extra `aggregations`. All calls
    in a session share the same identity JSON, so rows are grouped by the raw JSON and parsed
    afterwards. As a result, the output is not necessarily unique on `group_cols`.
    """
    unparsed_fields = [name for name in group_cols if name not in events.columns]
    group_keys = dict.fromkeys(
        "user_identity" if name in unparsed_fields else name for name in group_cols
    )
    aggregated_df = events.groupBy(*group_keys).agg(
        count("*").alias("event_count"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        *(expr.alias(name) for name, expr in aggregations.items()),
    )
    return with_identity(aggregated_df, *unparsed_fields)


def filter_with_event_time(events: DataFrame) -> DataFrame:
    """Keep events with a non-null `event_time`."""
    return events.filter(col("event_time").isNotNull())


def filter_with_actor(
    events: DataFrame, actor_field: str, *extra_fields: str
) -> DataFrame:
    """Add the given identity fields and keep events where `actor_field` is non-empty."""
    return with_identity(events, actor_field, *extra_fields).filter(
        is_non_empty(actor_field)
    )


def actor() -> Column:
    """Return a stable caller name: the user name, else role name, else identity type. Requires `ACTOR_FIELDS`."""
    return coalesce(
        nullif("user_name", lit("")), nullif("role_name", lit("")), "user_type"
    )


def network(address: Column) -> Column:
    """Return the first two segments of an IPv4 address, IPv6 address or host name."""
    return substring_index(substring_index(address, ".", 2), ":", 2)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def _event_name_contains(keywords: Iterable[str]) -> Column:
    return any_of(col("event_name").contains(keyword) for keyword in keywords)


def is_refused() -> Column:
    """Match calls that returned an error. Requires `error_code`."""
    return col("error_code").isNotNull()


def is_sign_in_or_refused() -> Column:
    """Match sign-in events and calls that returned an error. Requires `error_code`."""
    return _event_name_contains(SIGN_IN_KEYWORDS) | is_refused()


def is_escalation() -> Column:
    return col("event_name").isin(*ESCALATION_ACTIONS)


def is_role_assumption() -> Column:
    return col("event_name").startswith("AssumeRole")


def is_creation() -> Column:
    return _event_name_contains(CREATION_KEYWORDS)


def is_change() -> Column:
    return _event_name_contains(CHANGE_KEYWORDS)


def is_data_read() -> Column:
    return col("event_name").isin(*DATA_READ_ACTIONS)


def is_logging_change() -> Column:
    return col("event_name").isin(*LOGGING_ACTIONS)


def is_console_login() -> Column:
    return col("event_name") == "ConsoleLogin"


def is_failed_login() -> Column:
    """Match failed console logins. Requires `login_result`."""
    return col("login_result") == "Failure"


def alert_rules() -> dict[str, Column]:
    """Return the alert conditions keyed by rule name. Requires `error_code`."""
    return {
        "privilege_escalation": is_escalation(),
        "data_exfiltration": is_data_read(),
        "refused_call": is_refused(),
    }


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
