"""Streaming sources for a data folder. Files are never skipped because of their age, name or size."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from auditloom import storage
from auditloom.schema import TABLE_SCHEMAS
from auditloom.sources import data_folder, folders, landed
from auditloom.sources.gzip_files import filter_gzip_files

# By default, Spark ignores files over a week older than the newest one seen, which would break backfills.
_MAX_FILE_AGE = "100000d"


def _read_parquet_stream(
    spark: SparkSession, schema: StructType, path_glob: str, files_per_batch: int | None
) -> DataFrame:
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    reader = spark.readStream.schema(schema).options(
        maxFileAge=_MAX_FILE_AGE, **rate_limit_options
    )
    return reader.parquet(path_glob, recursiveFileLookup=True)


@dataclass(frozen=True)
class ArrivalJournal:
    """An append-only journal of polled listings, deduplicated by `key` and readable as a stream.

    Spark's file source skips empty and hidden files and lists on a single node. `look` avoids both limitations.
    """

    spark: SparkSession
    journal: str
    schema: StructType
    key: str
    look: Callable[[], DataFrame]
    rows_per_batch: int | None = None

    def refresh(self) -> None:
        """Append new entries to the journal. Entries missed by an interrupted refresh are picked up by the next."""
        entries = self.look()
        if storage.exists(self.spark, self.journal):
            entries = entries.join(
                self.spark.read.schema(self.schema).parquet(self.journal),
                self.key,
                "left_anti",
            )
        entries, metrics = storage.materialize_with_metrics(
            entries.hint("rebalance"), rows=count("*")
        )
        if metrics["rows"] or not storage.exists(self.spark, self.journal):
            entries.write.option("maxRecordsPerFile", self.rows_per_batch or 0).parquet(
                self.journal, mode="append"
            )
        storage.release(entries)

    def keep_refreshing(self, trigger_interval: str) -> StreamingQuery:
        """Refresh the journal at an interval such as "1 minute", to feed a long-running stream."""
        ticks = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        writer = ticks.writeStream.foreachBatch(lambda *_: self.refresh()).trigger(
            processingTime=trigger_interval
        )
        return writer.option(
            "checkpointLocation",
            storage.resolve_output_folder(self.spark, None, "ticks"),
        ).start()

    def stream(self) -> DataFrame:
        self.refresh()
        return _read_parquet_stream(
            self.spark, self.schema, self.journal, self.rows_per_batch and 1
        )


class DirectoryWatcher:
    """Streams new gzip files under `root`, in unordered batches of at most `files_per_batch`."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        journal_path: str,
        files_per_batch: int | None = None,
    ):
        def list_gzip_files() -> DataFrame:
            return filter_gzip_files(folders.list_files(spark, root))

        self.root = root
        self.arrivals = ArrivalJournal(
            spark,
            journal_path,
            StructType.fromDDL(folders.FILE),
            "file_path",
            list_gzip_files,
            files_per_batch,
        )

    def stream(self) -> DataFrame:
        spark = self.arrivals.spark
        paths = self.arrivals.stream().repartition(
            spark.sparkContext.defaultParallelism, "file_path"
        )
        return data_folder.normalize_stage_tree(
            paths.withColumn("content", folders.content(spark, self.root)), "raw_files"
        )


def get_journal_path(output_dir: str, name: str) -> str:
    return storage.join(output_dir, "arrivals", name)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's Parquet files, oldest first, using the declared schema."""
    if not data_folder.has_table(spark, data_dir, name):
        raise FileNotFoundError(
            f"No such table: {data_folder.table_path(data_dir, name)}"
        )
    # The file source accepts a directory or a glob, but not a single file. A glob matches either layout.
    return _read_parquet_stream(
        spark,
        TABLE_SCHEMAS[name],
        storage.join(data_dir, f"{{{name}.parquet}}"),
        files_per_batch,
    )


def stream_landed(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream events as they are appended to the landing table."""
    table = landed.open_table(spark, data_dir)
    schema = StructType(
        [
            field
            for field in table.schema
            if field.name not in (*table.partition_by, "reason")
        ]
    )
    return _read_parquet_stream(
        spark,
        schema,
        storage.join(table.root, "load=*", "area=events"),
        files_per_batch,
    )


def stream_records(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Stream records from the `audit_records` table, falling back to the landing table.

    A load's files are not ordered by delivery time, so `in_order` reads all pending landed files in one batch.
    """
    has_landing_table = storage.exists(spark, landed.open_table(spark, data_dir).root)
    if data_folder.has_table(spark, data_dir, "audit_records") or not has_landing_table:
        return stream_table(spark, data_dir, "audit_records", files_per_batch)
    return stream_landed(spark, data_dir, None if in_order else files_per_batch)


def stream_raw_files(
    spark: SparkSession,
    data_dir: str,
    journal_path: str,
    files_per_batch: int | None,
    in_order: bool = False,
) -> DataFrame:
    """Stream downloads from the `raw_files` table, falling back to `raw/` and then to the data folder itself.

    Directory listings are unordered, so `in_order` reads all of a directory's pending files in one batch.
    """
    if data_folder.has_table(spark, data_dir, "raw_files"):
        return data_folder.normalize_stage_table(
            stream_table(spark, data_dir, "raw_files", files_per_batch), "raw_files"
        )
    root = data_folder.tree_path(data_dir, "raw_files")
    if not storage.exists(spark, root) and not data_folder.has_input(
        spark, data_dir, "store_listing"
    ):
        root = data_dir
    return DirectoryWatcher(
        spark, root, journal_path, None if in_order else files_per_batch
    ).stream()


def stream_listing(
    spark: SparkSession, data_dir: str, journal_path: str, files_per_batch: int | None
) -> DataFrame:
    """Stream objects from the `store_listing` table, falling back to any other listing in the data folder."""
    if data_folder.has_table(spark, data_dir, "store_listing"):
        return stream_table(spark, data_dir, "store_listing", files_per_batch)
    schema = TABLE_SCHEMAS["store_listing"]
    return ArrivalJournal(
        spark,
        journal_path,
        schema,
        "object_key",
        lambda: data_folder.read_listing(spark, data_dir),
    ).stream()
