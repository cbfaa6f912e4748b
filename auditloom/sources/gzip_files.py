"""Gzip decompression with per-file validation, so a corrupt file does not affect the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, is_valid_utf8, try_validate_utf8, when
from pyspark.sql.types import BinaryType, StructField, StructType

from auditloom import file_tasks
from auditloom.functions.paths import RAW_SUFFIX


def filter_gzip_files(raw_files: DataFrame) -> DataFrame:
    """Keep only the downloaded files with the gzip log suffix."""
    return raw_files.filter(col("file_path").endswith(RAW_SUFFIX))


def unzip(files: DataFrame) -> DataFrame:
    """Decompress `gz_bytes`, replacing it with `json_text` and `unzip_error`, one of which is null.

    The error is 'bad_gzip', 'too_large' or 'not_utf8'. Spark's built-in gzip codec is unsuitable:
    on a corrupt file it either fails the job or returns truncated content.
    """
    passthrough_fields = [
        field for field in files.schema.fields if field.name != "gz_bytes"
    ]
    decompressed_files = files.mapInArrow(
        file_tasks.inflate,
        StructType([*passthrough_fields, StructField("content", BinaryType())]),
    )
    text = col("content").cast("string")
    error = (
        when(col("content").isNull(), "bad_gzip")
        .when(col("content") == file_tasks.TOO_LARGE, "too_large")
        .when(~is_valid_utf8(text), "not_utf8")
    )
    return decompressed_files.withColumns(
        {"json_text": try_validate_utf8(text), "unzip_error": error}
    ).drop("content")
