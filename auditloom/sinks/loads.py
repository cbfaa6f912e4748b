"""Append-only tables stored as numbered loads, so that retrying a load is idempotent."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from auditloom import storage


@dataclass(frozen=True)
class BatchLoadTable:
    """A Parquet table stored under `<root>/load=<number>/`. Readers see only committed loads."""

    spark: SparkSession
    root: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    file_records: int = 0

    def _folder(self, number: int) -> str:
        return storage.join(self.root, f"load={number}")

    def has_load(self, number: int) -> bool:
        """Return whether load `number` has been committed."""
        return storage.exists(
            self.spark, storage.join(self._folder(number), "_SUCCESS")
        )

    def finished_loads(self) -> list[int]:
        names = storage.list_child_names(self.spark, self.root)
        load_numbers = sorted(
            int(name.removeprefix("load="))
            for name in names
            if name.startswith("load=")
        )
        # Loads are written sequentially, so only the last one can be incomplete.
        return (
            load_numbers
            if not load_numbers or self.has_load(load_numbers[-1])
            else load_numbers[:-1]
        )

    def write(self, rows: DataFrame, number: int) -> None:
        """Write load `number`, overwriting the output of any previous attempt."""
        rebalanced = rows.select(*self.schema.names).hint(
            "rebalance", *self.partition_by
        )
        if self.sort_by:
            rebalanced = rebalanced.sortWithinPartitions(
                *self.partition_by, *self.sort_by
            )
        options = {
            "partitionOverwriteMode": "static",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }
        writer = rebalanced.write.mode("overwrite").options(
            maxRecordsPerFile=self.file_records, **options
        )
        load_dir = staging_dir = self._folder(number)
        # Publish by atomic rename where possible, so that streaming readers do not see a partial load.
        if storage.supports_atomic_rename(self.spark, load_dir) and not storage.exists(
            self.spark, load_dir
        ):
            staging_dir = storage.join(self.root, f"_draft-{number}")
        writer.parquet(staging_dir, partitionBy=list(self.partition_by))
        if staging_dir != load_dir:
            storage.publish(self.spark, staging_dir, load_dir)

    def append(self, rows: DataFrame) -> int:
        """Write the next load and return its number. Fails on a streaming sink, whose stream assigns the numbers."""
        if storage.exists(self.spark, storage.get_checkpoint_path(self.root)):
            raise FileExistsError(
                f"{self.root} is filled by a stream; choose another output folder"
            )
        number = max(self.finished_loads(), default=-1) + 1
        self.write(rows, number)
        return number

    def read_loads(self, load_numbers: list[int]) -> DataFrame:
        return storage.read_partitions(
            self.spark, self.schema, self.root, list(map(self._folder, load_numbers))
        )

    def read(self) -> DataFrame:
        return self.read_loads(self.finished_loads())


@dataclass(frozen=True)
class UpsertedTable(BatchLoadTable):
    """A merge-on-read table: loads append only changed rows, and reads return the highest `version` per key.

    Every `whole_every` loads, a full snapshot is written so that readers can skip all earlier loads.
    """

    key: str = ""
    version: str = ""
    whole_every: int = 32

    def _newest(self, rows: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*self.schema.names), self.version)
        return rows.groupBy(self.key).agg(latest_row.alias("row")).select("row.*")

    def _current_loads(self) -> DataFrame:
        load_numbers = self.finished_loads()
        latest_snapshot = (
            max(load_numbers, default=0) // self.whole_every * self.whole_every
        )
        return self.read_loads(
            [number for number in load_numbers if number >= latest_snapshot]
        )

    def write(self, rows: DataFrame, number: int) -> None:
        if number and number % self.whole_every == 0:
            rows = self._newest(self._current_loads().unionByName(rows))
        super().write(rows, number)

    def read(self) -> DataFrame:
        return self._newest(self._current_loads())
