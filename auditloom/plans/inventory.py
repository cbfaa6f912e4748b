"""Bucket inventory: list the current objects and diff them against a previous listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, struct, when

from auditloom.functions.text import digest
from auditloom.sources import listings


def changes(listing: DataFrame, previous_listing: DataFrame) -> DataFrame:
    """Classify each key in either listing as 'added', 'removed', 'changed' or 'unchanged', with its current metadata.

    Only sizes and checksums are compared, since a copied bucket has different timestamps and ETags.
    """
    before = previous_listing.select(
        "object_key", struct("size_bytes", "checksum_sha256").alias("before")
    )
    size_changed = col("size_bytes") != col("before.size_bytes")
    change = (
        when(col("before").isNull(), "added")
        .when(col("size_bytes").isNull(), "removed")
        .when(
            size_changed | (lower("before.checksum_sha256") != col("checksum_sha256")),
            "changed",
        )
        .otherwise("unchanged")
    )
    metadata_cols = [name for name in listing.columns if name != "object_key"]
    return listing.join(before, "object_key", "full").select(
        "object_key", change.alias("change_kind"), *metadata_cols
    )


def update_inventory(
    files: DataFrame, previous_listing: DataFrame, output_dir: str
) -> DataFrame:
    """Save a listing of `files` with checksums for the archive checks, and return its `changes`."""
    listings.save(listings.from_files(files, digest(col("gz_bytes"))), output_dir)
    return changes(
        listings.read_latest(files.sparkSession, output_dir), previous_listing
    )
