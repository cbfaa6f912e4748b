"""Versioned store listings in a data folder. Each save writes a full snapshot that supersedes earlier ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, unix_micros

from auditloom import storage
from auditloom.schema import TABLE_SCHEMAS
from auditloom.sinks.loads import BatchLoadTable


def _open_listings_table(spark: SparkSession, data_dir: str) -> BatchLoadTable:
    return BatchLoadTable(
        spark, storage.join(data_dir, "listings"), TABLE_SCHEMAS["store_listing"]
    )


def is_saved(spark: SparkSession, data_dir: str) -> bool:
    return bool(_open_listings_table(spark, data_dir).finished_loads())


def read_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest committed listing, or return an empty DataFrame if there is none."""
    listings_table = _open_listings_table(spark, data_dir)
    return listings_table.read_loads(listings_table.finished_loads()[-1:])


def save(listing: DataFrame, data_dir: str, covering: Column | None = None) -> None:
    """Save a new listing version. With a `covering` predicate, replace only the matching keys and retain the rest."""
    spark = listing.sparkSession
    if covering is not None:
        listing = listing.filter(covering).unionByName(
            read_latest(spark, data_dir).filter(~covering.eqNullSafe(True))
        )
    _open_listings_table(spark, data_dir).append(listing)


def from_files(files: DataFrame, checksum: Column | None = None) -> DataFrame:
    """Build a listing from files. As on web servers, ETags combine mtime and size, so they are stable for unchanged files."""
    return files.select(
        col("file_path").alias("object_key"),
        "size_bytes",
        format_string("%x-%x", unix_micros("modified_at"), "size_bytes").alias("etag"),
        col("modified_at").alias("last_modified"),
        lit(checksum).cast("string").alias("checksum_sha256"),
    )
