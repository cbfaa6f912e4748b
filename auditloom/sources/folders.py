"""Read directory trees as DataFrames with one row per file. Paths are relative to the root.

A log archive has too many files to list on one machine, and integrity checks must include
the empty and hidden files that Spark's file sources skip. Listing is therefore distributed
across executors, and file contents are read only when a query needs them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    regexp_replace,
    replace,
    substr,
    substring_index,
    url_decode,
)

from auditloom import file_tasks, storage
from auditloom.functions.times import DayRange, parse_day_column
from auditloom.schema import TABLE_SCHEMAS

_ENTRY_SCHEMA = (
    "file_path string, is_folder boolean, size_bytes bigint, modified_at timestamp"
)
FILE = "file_path string, size_bytes bigint, modified_at timestamp"

# Directory depths: root to account folders, account to day folders, and key prefix to day folders.
_TO_ACCOUNTS = 2
_ACCOUNT_TO_DAYS = 5
_PREFIX_TO_DAYS = 3

# Target bytes per read task, and the estimated cost in bytes of opening each file.
_BYTES_PER_TASK = 128 * 2**20
_OPEN_COST_BYTES = 32 * 2**10


def _require_folder(spark: SparkSession, root: str) -> None:
    if not storage.is_folder(spark, root):
        raise FileNotFoundError(f"No such folder: {root}")


def list_files(
    spark: SparkSession,
    root: str,
    prefix: str | None = None,
    days: DayRange | None = None,
) -> DataFrame:
    """Recursively list files as `FILE` rows. Each action on the result traverses the tree again."""
    _require_folder(spark, root)
    uri = storage.qualified_uri(spark, root)

    def expand_folders(entries: DataFrame, depth: int | None) -> DataFrame:
        return entries.mapInArrow(
            partial(file_tasks.descend, uri, depth), _ENTRY_SCHEMA
        )

    seed_df = spark.range(1, numPartitions=1)
    entries = seed_df.select(
        lit(prefix or "").alias("file_path"), lit(True).alias("is_folder")
    )
    for depth in [_PREFIX_TO_DAYS] if prefix else [_TO_ACCOUNTS, _ACCOUNT_TO_DAYS]:
        entries = expand_folders(entries, depth).repartition(
            spark.sparkContext.defaultParallelism, "file_path"
        )
    if days:
        folder_date = parse_day_column(substring_index("file_path", "/", -3))
        entries = entries.filter(
            folder_date.isNull() | days.has_folder_day(folder_date)
        )
    return expand_folders(entries, None).drop("is_folder")


def repartition_by_read_cost(
    files: DataFrame, file_count: int, total_bytes: int
) -> DataFrame:
    """Repartition paths based on the estimated cost of reading the files, which row size does not reflect."""
    num_tasks = math.ceil(
        (total_bytes + file_count * _OPEN_COST_BYTES) / _BYTES_PER_TASK
    )
    return files.repartition(
        max(num_tasks, files.sparkSession.sparkContext.defaultParallelism), "file_path"
    )


def content(spark: SparkSession, root: str) -> Column:
    """Return a binary column with the contents of the file at `file_path`, relative to `root`."""
    uri = storage.qualified_uri(spark, root)

    @arrow_udf("binary")
    def fetch(path_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return file_tasks.fetch(uri, path_batches)

    return fetch("file_path")


def read_files(
    spark: SparkSession,
    root: str,
    prefix: str | None = None,
    days: DayRange | None = None,
) -> DataFrame:
    """Read every file under `root` as `file_path`, `size_bytes`, `modified_at` and `content`.

    `prefix` limits traversal to that subfolder, and `days` prunes the folders of other days.
    """
    files, totals = storage.materialize_with_metrics(
        list_files(spark, root, prefix, days),
        files=count("*"),
        bytes=coalesce(F.sum("size_bytes"), lit(0)),
    )
    return repartition_by_read_cost(files, totals["files"], totals["bytes"]).withColumn(
        "content", content(spark, root)
    )


def read_parquet_files(spark: SparkSession, root: str, table_name: str) -> DataFrame:
    """Read Parquet files under `root` with schema merging. Use the declared schema of `table_name` if there is no data."""
    _require_folder(spark, root)
    declared_schema_df = spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        root, recursiveFileLookup=True
    )
    return (
        declared_schema_df
        if declared_schema_df.isEmpty()
        else spark.read.parquet(root, recursiveFileLookup=True, mergeSchema=True)
    )


def relative_path(spark: SparkSession, root: str) -> Column:
    """Return each row's source file path relative to `root`, for rows read by a Spark file source."""
    encoded_path = regexp_replace(
        col("_metadata.file_path"), r"\A[^:]+:(?://[^/]*)?", ""
    )
    decoded_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    root_path = unquote(urlsplit(storage.qualified_uri(spark, root)).path)
    return substr(decoded_path, lit(len(root_path.rstrip("/")) + 2))
