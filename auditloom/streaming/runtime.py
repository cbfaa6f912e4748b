"""Helpers for starting streaming queries and committing each micro-batch exactly once.

Every job takes a `trigger_interval` such as "1 minute". Without one, the job processes
the available data and stops; on restart, it resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from auditloom import storage
from auditloom.sinks.loads import BatchLoadTable
from auditloom.sinks.snapshots import SnapshotTable

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"

# State per user, IP address or alert outgrows the heap on production logs, so it is stored in RocksDB.
# State format version 3 gives a join one state store per partition instead of four.
_STATE_SETTINGS = {
    _STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Apply `_STATE_SETTINGS` while a query starts, unless a state store provider is already configured."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    applied_keys = unset_keys if _STATE_PROVIDER in unset_keys else []
    for key in applied_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    table_root: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start the query that writes to the table at `table_root`, resuming from its checkpoint if one exists."""
    checkpoint = storage.get_checkpoint_path(table_root)
    # A new query restarts batch IDs at 0, so they would collide with those already committed to the table.
    if storage.exists(spark, table_root) and not storage.exists(spark, checkpoint):
        raise FileExistsError(
            f"{table_root} exists without {checkpoint}; choose another output folder"
        )
    trigger_options = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with _use_rocksdb_state_store(spark):
        return (
            writer.option("checkpointLocation", checkpoint)
            .trigger(**trigger_options)
            .start()
        )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = queries
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def append_batches(
    stream_df: DataFrame,
    table: BatchLoadTable,
    trigger_interval: str | None,
    output_mode: str,
) -> StreamingQuery:
    """Append each micro-batch of a stateful stream to `table` as one load."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_load(batch_id):
            batch_df.count()  # A replayed batch must still be evaluated for Spark to commit its state.
        else:
            table.write(batch_df, batch_id)

    return start(
        table.spark,
        stream_df.writeStream.outputMode(output_mode).foreachBatch(append_batch),
        table.root,
        trigger_interval,
    )


def commit_changes(
    table: SnapshotTable,
    changes: DataFrame,
    batch_id: int,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Overwrite the partitions affected by `changes` with `merge_fn(existing, changes)`, once per batch."""
    changes.persist()
    try:
        # This evaluates the batch even on replay, which Spark requires to commit its state.
        affected_partitions = table.partitions_of(changes)
        if affected_partitions and not table.has_batch(batch_id):
            table.commit(
                merge_fn(table.read(affected_partitions), changes),
                affected_partitions,
                batch_id,
            )
    finally:
        changes.unpersist()


def upsert_batches(
    aggregated_df: DataFrame,
    table: SnapshotTable,
    keys: Sequence[str],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation into `table` on each micro-batch."""

    def replace_by_key(existing: DataFrame, changes: DataFrame) -> DataFrame:
        join_condition = [existing[key].eqNullSafe(changes[key]) for key in keys]
        return existing.join(changes, join_condition, "left_anti").unionByName(changes)

    def upsert_batch(changes: DataFrame, batch_id: int) -> None:
        commit_changes(table, changes, batch_id, replace_by_key)

    return start(
        table.spark,
        aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        table.root,
        trigger_interval,
    )
