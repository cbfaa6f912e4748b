"""A data-skipping index of min/max event times per processed file, so date queries avoid parsing the whole archive.

Late-arriving events can be in any later day folder, so files are pruned by event time rather than by folder.
An index entry is valid only while the file's size and modification time match. Files without one are always read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_min, col, greatest, lit
from pyspark.sql.types import StructType

from auditloom import storage
from auditloom.functions.times import DayRange, midnight
from auditloom.operators.key_sets import KeySet
from auditloom.sinks.loads import BatchLoadTable
from auditloom.sources import envelopes, folders

_FILE_VERSION_KEYS = ["file_path", "size_bytes", "modified_at"]


def _open_index_table(spark: SparkSession, data_dir: str) -> BatchLoadTable:
    schema = StructType.fromDDL(
        f"{folders.FILE}, first_event timestamp, last_event timestamp"
    )
    return BatchLoadTable(spark, storage.join(data_dir, "time_spans"), schema)


def _filter_unindexed_files(files: DataFrame, index_entries: DataFrame) -> DataFrame:
    return KeySet(
        files.select(*_FILE_VERSION_KEYS).join(
            index_entries, _FILE_VERSION_KEYS, "left_anti"
        ),
        "file_path",
    ).matching(files)


def update(files: DataFrame, data_dir: str) -> DataFrame:
    """Index new and modified files, and return every file's time span. Bounds are null if it has no event timestamps."""
    index_table = _open_index_table(files.sparkSession, data_dir)
    unindexed_files = (
        _filter_unindexed_files(files, index_table.read())
        if index_table.finished_loads()
        else files
    )
    files_with_times = envelopes.with_record_times(unindexed_files)
    index_table.append(
        files_with_times.withColumns(
            {"first_event": array_min("times"), "last_event": array_max("times")}
        )
    )
    return (
        files.select(*_FILE_VERSION_KEYS)
        .join(index_table.read(), _FILE_VERSION_KEYS)
        .select("file_path", "first_event", "last_event")
    )


def prune_files_by_date(files: DataFrame, data_dir: str, days: DayRange) -> DataFrame:
    """Return the files that may contain events within `days`."""
    index_table = _open_index_table(files.sparkSession, data_dir)
    if not index_table.finished_loads():
        return files
    range_start = lit(midnight(days.start))
    overlaps_range = (col("last_event") >= range_start) & days.has_instant(
        greatest("first_event", range_start)
    )
    return _filter_unindexed_files(
        files, index_table.read().filter(~overlaps_range.eqNullSafe(True))
    )
