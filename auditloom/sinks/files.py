"""Write one file per row, at a path derived from that row."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import BooleanType, StructField, StructType

from auditloom import file_tasks, storage

log = logging.getLogger(__name__)


def write_files(
    df: DataFrame,
    root: str,
    path: Column,
    content: Column,
    keep: list[str],
    compress: bool = False,
    rename_unsafe: bool = False,
) -> DataFrame:
    """Write each row's `content` to `path` under `root`, and return the `keep` columns and a `stored` flag.

    Writes are atomic and overwrite existing files, so task retries are safe. `stored`
    is null for rows without content. It is false, and a warning is logged, if the path
    could escape `root` or is invalid on the file system. If `rename_unsafe` is set, such
    files are written under a safe name, and the directory readers report their original path.
    """
    requests = df.select(
        *keep, path.alias("_path"), content.cast("binary").alias("_content")
    )
    schema = StructType(
        [
            *(requests.schema[name] for name in keep),
            StructField("stored", BooleanType()),
        ]
    )
    write_partition = partial(
        file_tasks.store_files,
        storage.qualified_uri(df.sparkSession, root),
        compress,
        rename_unsafe,
    )
    results = requests.mapInArrow(write_partition, schema)
    materialized, metrics = storage.materialize_with_metrics(
        results, refused=count_if(~col("stored"))
    )
    if metrics["refused"]:
        log.warning(
            "%d texts were not written: their paths leave %s or are no legal names",
            metrics["refused"],
            root,
        )
    return materialized
