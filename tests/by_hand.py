"""Pure Python reference implementations of log parsing, used to verify the Spark jobs."""

from __future__ import annotations

import gzip
import json
import re
import zlib
from datetime import date, datetime, timezone


def unzipped(body: bytes) -> str | None:
    try:
        return gzip.decompress(body).decode() if body else None
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        return None


def parse_json(text: str | None):
    """Parse `text` as strict JSON, returning None if it is missing or invalid."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return (
            None if text is None else json.loads(text, parse_constant=reject_constant)
        )
    except ValueError:
        return None


def get_nested_value(value, *keys: str):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def parse_records(text: str | None) -> list | None:
    records = get_nested_value(parse_json(text), "Records")
    return records if isinstance(records, list) else None


def get_identity_field(row: dict, key: str):
    return get_nested_value(parse_json(row["user_identity"]), key)


def instant(text) -> datetime | None:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)"
    try:
        is_rfc_3339 = isinstance(text, str) and re.fullmatch(pattern, text.upper())
        return (
            datetime.fromisoformat(text.upper()).astimezone(timezone.utc)
            if is_rfc_3339
            else None
        )
    except ValueError:
        return None


def parse_path_date(path: str, suffix_pattern: str) -> date | None:
    """Return the partition date of a log path whose remainder matches `suffix_pattern`, or None."""
    match = re.fullmatch(
        rf"AWSLogs/[^/]*/Trail/[^/]*/(\d{{4}})/(\d\d)/(\d\d){suffix_pattern}",
        path,
        re.DOTALL,
    )
    try:
        return date(*map(int, match.groups())) if match else None
    except ValueError:
        return None
