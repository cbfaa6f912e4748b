"""The declared fields of an audit record, and the schemas of the input tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)


class DeclaredField(NamedTuple):
    """An audit record field: its JSON key, table column name, declared type and description."""

    key: str
    column: str
    declared_type: str
    description: str

    @property
    def data_type(self):
        return TimestampType() if self.declared_type == "TIMESTAMP" else StringType()


# The 17 top-level fields of the log format, in their declared order. All are nullable.
DECLARED_FIELDS = (
    DeclaredField(
        "eventVersion", "event_version", "VARCHAR", "Revision of the record layout"
    ),
    DeclaredField(
        "userIdentity", "user_identity", "JSON", "Who called: type, name, key and role"
    ),
    DeclaredField("eventTime", "event_time", "TIMESTAMP", "When the call was made"),
    DeclaredField(
        "eventSource", "event_source", "VARCHAR", "Host name of the called service"
    ),
    DeclaredField("eventName", "event_name", "VARCHAR", "The action asked for"),
    DeclaredField("awsRegion", "aws_region", "VARCHAR", "Region that served the call"),
    DeclaredField(
        "sourceIPAddress",
        "source_ip_address",
        "VARCHAR",
        "Caller's address or service host",
    ),
    DeclaredField(
        "userAgent", "user_agent", "VARCHAR", "Client software, as the caller states it"
    ),
    DeclaredField(
        "requestParameters", "request_parameters", "JSON", "Arguments of the call"
    ),
    DeclaredField(
        "responseElements", "response_elements", "JSON", "What the call returned"
    ),
    DeclaredField(
        "requestID", "request_id", "VARCHAR", "The service's id for the request"
    ),
    DeclaredField(
        "eventID", "event_id", "VARCHAR", "Id of the event, shared by its redeliveries"
    ),
    DeclaredField(
        "eventType",
        "event_type",
        "VARCHAR",
        "Kind of call, such as API call or sign-in",
    ),
    DeclaredField(
        "recipientAccountId",
        "recipient_account_id",
        "VARCHAR",
        "Account whose log holds the record",
    ),
    DeclaredField(
        "sharedEventID",
        "shared_event_id",
        "VARCHAR",
        "Id common to the copies in several accounts",
    ),
    DeclaredField(
        "vpcEndpointId",
        "vpc_endpoint_id",
        "VARCHAR",
        "Private endpoint that the call came through",
    ),
    DeclaredField(
        "eventCategory", "event_category", "VARCHAR", "Management, Data or Insight"
    ),
)

DECLARED_COLUMNS = tuple(field.column for field in DECLARED_FIELDS)

# JSON keys required in every valid record.
REQUIRED_KEYS = ("eventVersion", "eventTime", "eventSource", "eventName")


def _build_struct_type(**columns) -> StructType:
    schema = StructType()
    for name, data_type in columns.items():
        schema.add(name, data_type)
    return schema


def declared_schema() -> StructType:
    """Return the schema of the declared fields, named by JSON key, with descriptions as column comments."""
    schema = StructType()
    for field in DECLARED_FIELDS:
        schema.add(field.key, field.data_type, True, {"comment": field.description})
    return schema


_TEXT = StringType()
_LONG = LongType()
_TIME = TimestampType()

_RECORD_SCHEMA = _build_struct_type(
    **{field.column: field.data_type for field in DECLARED_FIELDS}, delivered_at=_TIME
)

TABLE_SCHEMAS = {
    "audit_records": _RECORD_SCHEMA,
    "signin_records": _RECORD_SCHEMA,
    "store_listing": _build_struct_type(
        object_key=_TEXT,
        size_bytes=_LONG,
        etag=_TEXT,
        last_modified=_TIME,
        checksum_sha256=_TEXT,
    ),
    "raw_files": _build_struct_type(
        file_path=_TEXT, gz_bytes=BinaryType(), modified_at=_TIME
    ),
    "processed_files": _build_struct_type(
        file_path=_TEXT, json_text=_TEXT, modified_at=_TIME
    ),
    "digest_files": _build_struct_type(
        file_path=_TEXT, gz_bytes=BinaryType(), modified_at=_TIME, sealed_sha256=_TEXT
    ),
    "fetch_requests": _build_struct_type(
        fetch_id=_LONG,
        bucket_arn=_TEXT,
        key_prefix=_TEXT,
        start_date=_TEXT,
        end_date=_TEXT,
    ),
    "watch_indicators": _build_struct_type(
        indicator_id=_LONG,
        indicator_kind=_TEXT,
        indicator_text=_TEXT,
        valid_from=_TIME,
        valid_to=_TIME,
    ),
    "hunt_rules": _build_struct_type(
        term_id=_LONG,
        rule_name=_TEXT,
        field_name=_TEXT,
        match_kind=_TEXT,
        match_text=_TEXT,
    ),
    "triage_labels": _build_struct_type(
        label_id=_LONG, event_id=_TEXT, is_malicious=BooleanType(), labelled_at=_TIME
    ),
}
