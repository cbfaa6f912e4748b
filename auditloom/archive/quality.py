"""Data quality checks for log files and their records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, get, when

from auditloom.functions import json_text as js
from auditloom.functions.text import digest
from auditloom.operators.groups import aggregate_by, with_group_aggregates
from auditloom.sources import envelopes
from auditloom.storage import materialize


def envelope_verdicts(files: DataFrame) -> DataFrame:
    """Validate each file's envelope and its first record's required keys; `verdict` is 'ok' or the failure reason."""
    records = col("records")
    verdict = (
        when(records.isNull(), envelopes.envelope_error_reason())
        .when(
            (array_size(records) > 0) & (envelopes.missing_keys(get(records, 0)) != ""),
            "missing_fields",
        )
        .otherwise("ok")
    )
    return envelopes.with_records(files).select(
        "file_path",
        verdict.alias("verdict"),
        records.isNotNull().alias("json_valid"),
        array_size(records).cast("bigint").alias("record_count"),
    )


def unreadable_files(files: DataFrame) -> DataFrame:
    """Return the files that readers skip, with the `reason` for each."""
    skipped_files = files.filter(envelopes.record_count().isNull())
    error_columns = {"unzip_error"}.intersection(files.columns)
    return skipped_files.select(
        "file_path",
        coalesce(*error_columns, envelopes.envelope_error_reason()).alias("reason"),
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find files with the same content as another file (`same_as`). Queries double-count their records."""
    hashed_files = envelopes.with_record_count(files).select(
        "file_path",
        digest(col("json_text")).alias("text_sha256"),
        col("record_count").cast("bigint"),
    )
    non_empty_files = materialize(hashed_files.filter(col("record_count") > 0))
    files_with_counts = with_group_aggregates(
        non_empty_files,
        aggregate_by("text_sha256", same_as=F.min("file_path"), copies=count("*")),
    )
    duplicates = files_with_counts.filter(
        (col("copies") > 1) & (col("file_path") != col("same_as"))
    )
    return duplicates.select("file_path", "same_as", "record_count")


def validate_records(files: DataFrame) -> DataFrame:
    """Return each element of the records array with its failure `reason` (null if valid) and `missing_keys`."""
    record = col("record")
    missing_keys = col("missing_keys")
    reason = (
        when(~js.is_object(record), "not_object")
        .when(missing_keys != "", "missing_fields")
        .when(envelopes.record_time(record).isNull(), "bad_time")
    )
    return (
        envelopes.explode_records(files, exact_numbers=True)
        .withColumn("missing_keys", envelopes.missing_keys(record))
        .withColumn("reason", reason)
        .withColumn(
            "missing_keys", when(col("reason") == "missing_fields", missing_keys)
        )
    )
