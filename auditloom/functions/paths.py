"""Parse and validate object keys and file paths."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    left,
    length,
    lit,
    regexp_extract,
    replace,
    substring_index,
    translate,
    when,
)

from auditloom.functions.times import parse_day_column

RAW_SUFFIX = ".gz"
PROCESSED_SUFFIX = ".json"
TRAIL_FOLDER = "Trail"

# Limits on object keys and file names, in characters.
MAX_KEY_LENGTH = 1024
MAX_NAME_LENGTH = 255

# Matches NUL and empty, `.` or `..` segments, which make a path ambiguous or let it escape its base folder.
PATH_TRAVERSAL_PATTERN = r"(?<![^/])\.{0,2}(?![^/])|\x00"


@dataclass(frozen=True)
class Layout:
    """Archive folder layout: `<root_folder>/<account>/<trail_folder>/<region>/yyyy/MM/dd/<file>`."""

    trail_folder: str = TRAIL_FOLDER
    root_folder: str = "AWSLogs"

    def _part(self, path: Column, group: int, suffix_pattern: str = "") -> Column:
        root = re.escape(self.root_folder)
        trail = re.escape(self.trail_folder)
        return regexp_extract(
            path,
            rf"\A{root}/([^/]*)/{trail}/([^/]*)/(\d{{4}}/\d\d/\d\d){suffix_pattern}",
            group,
        )

    def account(self, path: Column) -> Column:
        return self._part(path, 1)

    def region(self, path: Column) -> Column:
        return self._part(path, 2)

    def leading_day(self, path: Column) -> Column:
        """Return the date after the region, ignoring the rest of the path, or null if there is none."""
        return parse_day_column(self._part(path, 3))

    def log_day(self, path: Column, suffix: str) -> Column:
        """Return a file's date if it ends with `suffix` and is directly inside its day folder, otherwise null."""
        return parse_day_column(self._part(path, 3, rf"/[^/]*{re.escape(suffix)}\z"))

    def is_log_key(self, key: Column) -> Column:
        """Return whether an object key is a gzip log, as opposed to a digest or a folder marker."""
        return key.contains(f"/{self.trail_folder}/") & key.endswith(RAW_SUFFIX)


DEFAULT_LAYOUT = Layout()


def folder_day(path: Column) -> Column:
    """Parse a file's last three folders as year/month/day, with optional zero padding. Return null if invalid."""
    date_path = regexp_extract(path, r"(?:\A|/)(\d{4}/\d\d?/\d\d?)/[^/]*\z", 1)
    return translate(date_path, "/", "-").try_cast("date")


def file_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def processed_path(key: Column) -> Column:
    """Return the output path for a key's decompressed content: `a.json.gz` becomes `a.json.json`."""
    return replace(key, lit(RAW_SUFFIX), lit(PROCESSED_SUFFIX))


def source_key(path: Column) -> Column:
    """Return the source key of a processed file, or null for any other path."""
    stem = left(path, length(path) - len(PROCESSED_SUFFIX))
    return when(path.endswith(PROCESSED_SUFFIX), concat(stem, lit(RAW_SUFFIX)))


def bucket_name(arn: Column) -> Column:
    """Extract the bucket name from an ARN. A plain bucket name is returned unchanged."""
    return substring_index(arn, ":::", -1)


def unquote_etag(etag: Column) -> Column:
    return btrim(etag, lit('"'))


def is_valid_key(key: Column) -> Column:
    """Check that a key is within the length limits, is relative, and has no `..` or control characters."""
    is_unsafe = key.contains("..") | key.startswith("/") | key.rlike(r"[\x00-\x1f]")
    return length(key).between(1, MAX_KEY_LENGTH) & ~is_unsafe


def is_valid_name(name: Column) -> Column:
    """Check that a name has a valid length, is not hidden, has no `..`, and uses only ASCII alphanumerics and `._-`."""
    is_unsafe = (
        name.contains("..") | name.startswith(".") | name.rlike(r"[^A-Za-z0-9._-]")
    )
    return length(name).between(1, MAX_NAME_LENGTH) & ~is_unsafe
