"""A partitioned Parquet table with atomic commits across partitions."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from auditloom import storage

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class SnapshotTable:
    """A single-writer Parquet table stored under `<root>/data/write=<id>/<partition_by>=<value>/`.

    Overwriting partitions in place would lose rows if the job failed midway. Instead, each commit
    writes to a new folder and then publishes a manifest in `<root>/snapshots/` listing the current
    folders of every partition. `partition_by` must be a date or integer column.
    """

    spark: SparkSession
    root: str
    schema: StructType
    partition_by: str

    @property
    def _data(self) -> str:
        return storage.join(self.root, "data")

    def _latest(self) -> dict:
        snapshots_dir = storage.join(self.root, "snapshots")
        manifest_names = [
            name
            for name in storage.list_child_names(self.spark, snapshots_dir)
            if name.endswith(".json")
        ]
        if not manifest_names:
            return {"number": 0, "batch_id": None, "folders": []}
        return json.loads(
            storage.read_text(
                self.spark, storage.join(snapshots_dir, manifest_names[-1])
            )
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition names in `df`, at most one per day or bucket."""
        values = df.select(col(self.partition_by).cast("string")).distinct().collect()
        return {
            f"{self.partition_by}={value or _NULL_PARTITION}" for (value,) in values
        }

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this streaming micro-batch has already been committed."""
        last_batch_id = self._latest()["batch_id"]
        return last_batch_id is not None and batch_id <= last_batch_id

    def read(self, partitions: set[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        folders = [
            storage.join(self._data, write_dir, partition)
            for write_dir, partition in self._latest()["folders"]
            if partitions is None or partition in partitions
        ]
        return storage.read_partitions(self.spark, self.schema, self._data, folders)

    def commit(
        self,
        df: DataFrame,
        replacing: Iterable[str] = (),
        batch_id: int | None = None,
        carried_over: DataFrame | None = None,
    ) -> None:
        """Atomically append `df` and drop the previous contents of the partitions in `replacing`.

        `carried_over` holds rows to retain from those partitions. They are already partitioned, so they skip the shuffle.
        """
        latest_snapshot = self._latest()
        replaced_partitions = set(replacing)
        version = latest_snapshot["number"] + 1
        write_dir = f"write=w{version}-{uuid.uuid4().hex}"
        output_df = df.select(*self.schema.names).hint("rebalance", self.partition_by)
        if carried_over is not None:
            output_df = output_df.unionByName(carried_over)
        output_df.write.parquet(
            storage.join(self._data, write_dir), partitionBy=self.partition_by
        )

        written_names = storage.list_child_names(
            self.spark, storage.join(self._data, write_dir)
        )
        folders = [
            (prior_dir, partition)
            for prior_dir, partition in latest_snapshot["folders"]
            if partition not in replaced_partitions
        ]
        folders += [
            (write_dir, name)
            for name in written_names
            if name.startswith(f"{self.partition_by}=")
        ]
        manifest = json.dumps(
            {"number": version, "batch_id": batch_id, "folders": folders}
        )
        storage.publish_text(
            self.spark,
            storage.join(self.root, "snapshots", f"{version:012d}.json"),
            manifest,
        )

    def superseded_folders(self) -> list[str]:
        """List the write folders not referenced by the current snapshot, so the table owner can expire them."""
        referenced_dirs = {write_dir for write_dir, _ in self._latest()["folders"]}
        write_dirs = storage.list_child_names(self.spark, self._data)
        return [
            storage.join(self._data, write_dir)
            for write_dir in write_dirs
            if write_dir not in referenced_dirs
        ]
