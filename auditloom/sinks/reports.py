"""Writers for result tables and their CSV and JSON reports."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import lit, struct, to_json

from auditloom import storage
from auditloom.sinks.files import write_files

REPORTS_DIR = "reports"

_UTC_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# RFC 4180: escape quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Matches Spark output: part files, marker files, their checksums, and staging and partition folders.
_SPARK_OUTPUT_PATTERN = re.compile(r"\.?(part-\d|_[A-Za-z])|\.spark-staging-|\w+=")


def _safe_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if `path` contains anything other than Spark output."""
    if not all(
        _SPARK_OUTPUT_PATTERN.match(name)
        for name in storage.list_child_names(rows.sparkSession, path)
    ):
        raise FileExistsError(
            f"{path} holds something other than an earlier result; choose another output folder"
        )
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with `rows` and read it back."""
    _safe_overwrite_writer(rows, path).parquet(path, partitionBy=list(partition_by))
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite the folder at `path` with `rows` as CSV, including a header and preserving row order."""
    _safe_overwrite_writer(rows, path).options(
        **_CSV_OPTIONS, **_UTC_TIMESTAMP_OPTIONS
    ).csv(path)


def write_json_lines(rows: DataFrame, path: str) -> None:
    """Overwrite the folder at `path` with `rows` as JSON Lines."""
    _safe_overwrite_writer(rows, path).options(**_UTC_TIMESTAMP_OPTIONS).json(path)


def write_json_document(df: DataFrame, folder: str, file_name: str) -> None:
    """Write a single-row DataFrame as a pretty-printed JSON object, overwriting `file_name` in `folder`."""
    document = to_json(
        struct(*df.columns),
        {"pretty": "true", "ignoreNullFields": "false", **_UTC_TIMESTAMP_OPTIONS},
    )
    if (
        write_files(df, folder, lit(file_name), document, keep=[])
        .filter("stored")
        .isEmpty()
    ):
        raise OSError(f"Could not write {file_name} in {folder}")
