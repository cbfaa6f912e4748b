"""Verify that logs are unchanged since delivery, using the hash chain of digest files.

Each digest records the hashes of a set of logs and of the previous digest. Digests that still match
the hash recorded on delivery (`seal`) are trust anchors, and trust propagates backwards along matching hashes.
File contents are reduced to hashes and object keys before any join.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    inline,
    lit,
    lower,
    struct,
    transform,
    try_variant_get,
    when,
)

from auditloom import storage
from auditloom.functions import json_text as js
from auditloom.functions.paths import DEFAULT_LAYOUT, Layout
from auditloom.functions.text import digest
from auditloom.operators.graphs import find_nearest_sources
from auditloom.sinks.reports import REPORTS_DIR, write_json_lines
from auditloom.sources.gzip_files import unzip

log = logging.getLogger(__name__)


def _extract_file_reference(value: Column, key_field: str, hash_field: str) -> Column:
    """Extract an (`object_key`, `hash`) struct from a JSON object; null unless both fields are strings."""
    key, expected_hash = (
        js.get_string_field(value, field) for field in (key_field, hash_field)
    )
    reference = struct(key.alias("object_key"), lower(expected_hash).alias("hash"))
    return when(key.isNotNull() & expected_hash.isNotNull(), reference)


def read_digests(digest_files: DataFrame) -> DataFrame:
    """Parse each digest into its `hash`, `seal`, `predecessor` and `logs` references, and any read error (`fault`)."""
    js.allow_duplicate_keys(digest_files)
    texts = unzip(digest_files.withColumn("hash", digest(col("gz_bytes"))))
    document = col("document")
    entries = try_variant_get(document, "$.logFiles", "array<variant>")
    return js.with_column_evaluated_once(
        texts, "document", js.parse_json_strict(col("json_text"), "variant")
    ).select(
        col("file_path").alias("object_key"),
        "hash",
        lower("sealed_sha256").alias("seal"),
        _extract_file_reference(
            document, "previousDigestS3Object", "previousDigestHashValue"
        ).alias("predecessor"),
        array_compact(
            transform(
                entries,
                lambda entry: _extract_file_reference(entry, "s3Object", "hashValue"),
            )
        ).alias("logs"),
        coalesce("unzip_error", when(document.isNull(), "corrupt")).alias("fault"),
    )


def _with_trusted_flag(digests: DataFrame) -> DataFrame:
    references = digests.select(col("object_key").alias("parent"), "predecessor.*")
    edges = references.join(
        digests, ["object_key", "hash"], "left_semi"
    ).withColumnRenamed("object_key", "node")
    trust_anchors = digests.filter(col("hash") == col("seal")).select(
        col("object_key").alias("node")
    )
    trusted = find_nearest_sources(edges, trust_anchors).select(
        col("node").alias("object_key"), lit(True).alias("trusted")
    )
    return digests.join(trusted, "object_key", "left").fillna(False, "trusted")


def _build_verdicts(
    file_kind: str, verdict: Column, **dfs_by_flag: DataFrame
) -> DataFrame:
    """Evaluate `verdict` for each object key in `dfs_by_flag`, with one membership flag column per DataFrame."""
    keys = None
    for name, df in dfs_by_flag.items():
        flagged_keys = df.select(
            "object_key", *(lit(name == flag).alias(flag) for flag in dfs_by_flag)
        )
        keys = flagged_keys if keys is None else keys.union(flagged_keys)
    key_flags = (
        keys.dropna(subset="object_key")
        .groupBy("object_key")
        .agg(*(F.max(name).alias(name) for name in dfs_by_flag))
    )
    return key_flags.select(
        lit(file_kind).alias("file_kind"), "object_key", verdict.alias("verdict")
    )


def _verify_digests(digests: DataFrame) -> DataFrame:
    verdict = (
        when(~col("present"), "removed")
        .when(col("trusted"), "ok")
        .when(col("sealed") | col("vouched"), "altered")
        .otherwise("unverified")
    )
    return _build_verdicts(
        "digest",
        verdict,
        present=digests,
        trusted=digests.filter("trusted"),
        sealed=digests.dropna(subset="seal"),
        named=digests.select("predecessor.*"),
        vouched=digests.filter("trusted").select("predecessor.*"),
    )


def _verify_logs(
    digests: DataFrame, listing: DataFrame, raw_files: DataFrame, layout: Layout
) -> DataFrame:
    trusted_hashes = digests.filter("trusted").select(inline("logs")).distinct()
    actual_hashes = raw_files.select(
        col("file_path").alias("object_key"), digest(col("gz_bytes")).alias("hash")
    )
    verdict = (
        when(
            ~col("named") & ~(col("listed") & layout.is_log_key(col("object_key"))),
            None,
        )
        .when(~col("vouched"), "unverified")
        .when(~col("listed"), "removed")
        .when(~col("downloaded"), "not_downloaded")
        .when(col("intact"), "ok")
        .otherwise("altered")
    )
    return _build_verdicts(
        "log",
        verdict,
        named=digests.select(inline("logs")),
        vouched=trusted_hashes,
        listed=listing,
        downloaded=actual_hashes,
        intact=actual_hashes.join(trusted_hashes, ["object_key", "hash"], "left_semi"),
    ).dropna(subset="verdict")


def verify_chain(
    digest_files: DataFrame,
    listing: DataFrame,
    raw_files: DataFrame,
    output_dir: str,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Classify each digest and log as 'ok', 'altered', 'removed', 'unverified' or (logs only) 'not_downloaded'.

    Writes altered and removed files to `reports/tampered_files`, and unreadable digests to `reports/unreadable_digests`.
    """
    digests, metrics = storage.materialize_with_metrics(
        read_digests(digest_files), unreadable=count("fault")
    )
    unreadable_path = storage.join(output_dir, REPORTS_DIR, "unreadable_digests")
    write_json_lines(digests.select("object_key", "fault").dropna(), unreadable_path)
    if metrics["unreadable"]:
        log.warning(
            "%d digests are unreadable and vouch for nothing; see %s",
            metrics["unreadable"],
            unreadable_path,
        )

    digests = storage.materialize(_with_trusted_flag(digests))
    verdicts = storage.materialize(
        _verify_digests(digests).union(
            _verify_logs(digests, listing, raw_files, layout)
        )
    )
    tampered_files = verdicts.filter(col("verdict").isin("altered", "removed"))
    write_json_lines(
        tampered_files, storage.join(output_dir, REPORTS_DIR, "tampered_files")
    )
    return verdicts
