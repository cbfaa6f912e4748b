"""Helpers for accessing the cluster file system and materializing intermediate results.

Intermediate results are written to the shared folder set by `spark.checkpoint.dir`,
so they survive executor loss.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# File systems with atomic directory renames. Object stores copy each file instead.
_ATOMIC_RENAME_SCHEMES = ("file", "hdfs", "viewfs")

# Maps each DataFrame materialized in this run to its storage path.
_intermediates: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# Paths of the intermediate tables written by this thread in the innermost active `materialize_step`.
_step_intermediates: ContextVar[list[str]] = ContextVar("intermediates_of_step")


def join(root: str, *parts: str) -> str:
    """Join parts of a path or URI."""
    return "/".join([str(root).rstrip("/"), *parts])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and fully qualified Path for `path`."""
    # Without a trailing slash, Hadoop resolves a bare bucket URI to the user's home directory in that bucket.
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(join(path, ""))
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified, percent-encoded URI that resolves identically on every node."""
    return _resolve_hadoop_path(spark, path)[1].toUri().toASCIIString()


def canonicalize_path(spark: SparkSession, path: str) -> str:
    """Return a folder's canonical path, fully qualified and with a trailing slash."""
    return join(_resolve_hadoop_path(spark, path)[1].toString(), "")


def paths_overlap(spark: SparkSession, one: str, other: str) -> bool:
    """Return whether two paths are equal or one is nested under the other."""
    shorter, longer = sorted(
        (canonicalize_path(spark, one), canonicalize_path(spark, other)), key=len
    )
    return longer.startswith(shorter)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def has_children(spark: SparkSession, folder: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return (
        file_system.exists(hadoop_path)
        and file_system.listStatusIterator(hadoop_path).hasNext()
    )


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a table folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small metadata file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small metadata file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, join(hadoop_path.getParent().toString(), f".draft-{uuid.uuid4().hex}")
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    publish(spark, temp_path.toString(), path)


def supports_atomic_rename(spark: SparkSession, path: str) -> bool:
    return qualified_uri(spark, path).partition(":")[0] in _ATOMIC_RENAME_SCHEMES


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the staged file or folder `draft` to `path`, failing if the destination exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path) or not file_system.rename(
        _resolve_hadoop_path(spark, draft)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another job")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all nodes. If unset, only local mode falls back to a temporary folder."""
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or spark_context.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark_context.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="auditloom-"))
    return spark_context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, chosen: str | None, job: str) -> str:
    """Return `chosen` if set, otherwise a unique output path in the shared folder for this run of `job`."""
    folder = (
        str(chosen)
        if chosen
        else join(get_shared_folder(spark), f"{job}-{uuid.uuid4().hex}")
    )
    log.info("Writing to %s", folder)
    return folder


def get_checkpoint_path(table_root: str) -> str:
    """Return a table's streaming checkpoint location: `checkpoints/<table>` in its parent folder."""
    parent_dir, _, table_name = table_root.rpartition("/")
    return join(parent_dir, "checkpoints", table_name)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with `schema` that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def read_partitions(
    spark: SparkSession, schema: StructType, root: str, folders: list[str]
) -> DataFrame:
    """Read the given folders of the partitioned Parquet table at `root`."""
    if not folders:
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", root)
        .parquet(*folders)
        .select(*schema.names)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to an intermediate table in the shared folder and read it back.

    This truncates the lineage and gives the planner accurate size statistics, so the result is
    broadcast only if it is small. The table is deleted by `release` or when the application exits.
    """
    spark = rows.sparkSession
    path = join(get_shared_folder(spark), f"intermediate-{uuid.uuid4().hex}")
    rows.write.parquet(path)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _intermediates[materialized_df] = path
    _step_intermediates.get([]).append(path)
    return materialized_df


def _delete_intermediate(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.cancelDeleteOnExit(hadoop_path)
    file_system.delete(hadoop_path, True)


def release(*tables: DataFrame) -> None:
    """Delete intermediate tables returned by `materialize`. They must no longer be in use."""
    for table in tables:
        _delete_intermediate(table.sparkSession, _intermediates.pop(table))


def materialize_step(step: Callable[..., DataFrame], *args) -> DataFrame:
    """Run `step`, materialize its result, then delete the intermediate tables that the step created."""
    intermediate_paths: list[str] = []
    token = _step_intermediates.set(intermediate_paths)
    try:
        result_df = step(*args)
    finally:
        _step_intermediates.reset(token)
    materialized_df = materialize(result_df)
    for path in intermediate_paths:
        _delete_intermediate(materialized_df.sparkSession, path)
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and return the result along with the named aggregates, computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get
