"""Delete expired records from an event table, except those held as evidence.

The table is any directory of Parquet files with the audit record columns. Each file that contains a record
to delete is atomically rewritten in place. The table therefore stays readable throughout, no copy of a
deleted record remains, and a restarted job rewrites only the outstanding files.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, count_if, lit

from auditloom import file_tasks, storage
from auditloom.functions.times import midnight, utc_day
from auditloom.investigations import watch_list
from auditloom.operators.groups import salted_lookup
from auditloom.operators.key_sets import KeySet
from auditloom.sinks.files import write_files
from auditloom.sinks.loads import BatchLoadTable
from auditloom.sinks.reports import REPORTS_DIR
from auditloom.sources import folders

# Limit the file size because each task rewrites one file at a time in memory.
RECORDS_PER_FILE = 250_000

_GROUP_KEYS = ["record_date", "recipient_account_id"]


def _record_date() -> Column:
    return utc_day(coalesce("event_time", "delivered_at")).alias("record_date")


def store_records(records: DataFrame, table: str) -> None:
    """Write the records to a table partitioned by `record_date`, unless a previous run already did."""
    dated_records = records.select("*", _record_date())
    target = BatchLoadTable(
        records.sparkSession,
        table,
        dated_records.schema,
        ("record_date",),
        file_records=RECORDS_PER_FILE,
    )
    if not target.has_load(0):
        target.write(dated_records, 0)


def _read_with_row_ids(spark: SparkSession, table: str) -> DataFrame:
    """Read all columns, adding the source path `_file` and a row ID `_place` that distinguishes duplicates."""
    records = folders.read_parquet_files(spark, table, "audit_records")
    row_id = concat_ws(":", "_metadata.row_index", "_metadata.file_path")
    return records.select(
        "*", folders.relative_path(spark, table).alias("_file"), row_id.alias("_place")
    )


def _find_evidence_records(
    records: DataFrame, indicators: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the row ID (`_place`) of each record that matches the watch list or whose event is labelled malicious."""
    malicious_ids = labels.filter("is_malicious").select("event_id").distinct()
    flagged = salted_lookup(
        records.select("event_id", "_place").dropna(),
        storage.materialize(malicious_ids),
        ["event_id"],
    )
    return flagged.select("_place").union(
        watch_list.find_matching_records(records, indicators, ["_place"]).select(
            "_place"
        )
    )


def _rewrite(files: DataFrame, remaining: DataFrame, table: str) -> None:
    """Rewrite each `_file` with its `remaining` records. Both inputs are materialized, so retries are idempotent."""
    is_local = storage.qualified_uri(files.sparkSession, table).startswith("file:")
    by_file = files.groupBy("_file").cogroup(remaining.groupBy("_file"))
    file_contents = by_file.applyInArrow(
        partial(file_tasks.parquet_file, is_local), "path string, content binary"
    )
    if (
        not write_files(file_contents, table, col("path"), col("content"), keep=[])
        .filter("NOT stored")
        .isEmpty()
    ):
        raise OSError(f"Could not rewrite all files of {table}")


def apply_retention(
    table: str, cutoff: date, indicators: DataFrame, labels: DataFrame, output_dir: str
) -> DataFrame:
    """Delete records dated before `cutoff` unless held as evidence, and append a load to `reports/retention`.

    Records with no event time fall back to their delivery time. Returns the number of records
    deleted by this run, held as evidence and remaining in the table, per day and account.
    """
    spark = indicators.sparkSession
    records = _read_with_row_ids(spark, table)
    event_time = col("event_time")
    cutoff_time = midnight(cutoff)
    # Unlike a `coalesce` of the two timestamps, this predicate lets the scan skip newer files using their statistics.
    is_expired = (event_time < cutoff_time) | (
        event_time.isNull() & (col("delivered_at") < cutoff_time)
    )
    expired = records.filter(is_expired)
    held_ids = KeySet(_find_evidence_records(expired, indicators, labels), "_place")

    deletions = storage.materialize(
        held_ids.others(expired)
        .groupBy("_file", _record_date(), "recipient_account_id")
        .count()
    )
    affected_files = KeySet(deletions, "_file")
    if affected_files.size:
        retained = (
            held_ids.matching(expired)
            .union(records.filter(~is_expired.eqNullSafe(True)))
            .drop("_place")
        )
        _rewrite(
            affected_files.keys,
            storage.materialize(affected_files.matching(retained)),
            table,
        )

    remaining = _read_with_row_ids(spark, table).groupBy(
        _record_date(), "recipient_account_id"
    )
    remaining = remaining.agg(
        count_if(is_expired).alias("held_count"), count("*").alias("remaining_count")
    )
    counts = deletions.select(
        *_GROUP_KEYS, col("count").alias("deleted_count")
    ).unionByName(remaining, allowMissingColumns=True)
    totals = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in counts.columns[len(_GROUP_KEYS) :]
    )
    report = counts.groupBy(*_GROUP_KEYS).agg(*totals)
    report_table = BatchLoadTable(
        spark, storage.join(output_dir, REPORTS_DIR, "retention"), report.schema
    )
    return report_table.read_loads([report_table.append(report)])
