"""Tests for ingestion, resuming and the integrity report. The corrupt files and malicious keys are synthetic."""

import hashlib
import json
from datetime import date
from pathlib import Path

import pytest

from auditloom import worked_example
from auditloom.archive import queries as archive
from auditloom.functions.times import DayRange
from auditloom.plans import ingest
from auditloom.plans import queries as plans
from auditloom.sources.data_folder import read_source, read_stage
from tests import by_hand
from tests.comparing import assert_same_rows, normalize_rows
from tests.made_up import (
    FOLDER,
    parse_utc,
    serialize_log_records,
    make_log_record,
    read_rows,
    read_tree,
    write_tables,
    write_tree,
    zipped,
)

VALID_LOG_JSON = serialize_log_records(make_log_record())


def read_report(output_dir: Path) -> tuple[dict, list[dict]]:
    parts = (output_dir / "reports" / "integrity_failures").glob("part-*")
    failures = [
        json.loads(line) for part in parts for line in part.read_bytes().splitlines()
    ]
    return (
        json.loads((output_dir / "reports" / "integrity_report.json").read_text()),
        failures,
    )


def read_processed_texts(spark, data_dir: Path) -> dict[str, bytes]:
    return {
        row.file_path: row.json_text.encode()
        for row in read_stage(spark, data_dir, "processed_files").collect()
    }


def get_selected_objects(data_dir: str) -> list[dict]:
    """Return the store listing rows that the ingest jobs select in the worked example."""
    dated_rows = (
        (by_hand.parse_path_date(row["object_key"], r".*\.gz"), row)
        for row in read_rows(data_dir, "store_listing")
    )
    return [
        row
        for day, row in dated_rows
        if day and date(2025, 7, 8) <= day <= date(2025, 8, 3)
    ]


def test_ingest_matches_per_file_reference(spark, data_dir, tmp_path):
    downloads = {
        row["file_path"]: row["gz_bytes"] for row in read_rows(data_dir, "raw_files")
    }
    expected, expected_files = [], {}
    for listing_row in get_selected_objects(data_dir):
        key = listing_row["object_key"]
        body = downloads.get(key)
        text = by_hand.unzipped(body)
        records = by_hand.parse_records(text)
        path = None if text is None else key.replace(".gz", ".json")
        size_matches = body is not None and len(body) == listing_row["size_bytes"]
        flags = (body is not None, size_matches, text is not None, records is not None)
        expected.append((key, *flags, None if records is None else len(records), path))
        if path:
            expected_files[path] = text.encode()

    for _ in range(2):
        assert_same_rows(
            worked_example.ingest_log_archive(
                spark, data_dir, output_dir=str(tmp_path)
            ),
            expected,
        )
        assert read_tree(tmp_path / "processed") == expected_files
    report, _ = read_report(tmp_path)
    assert report["validation_result"]["total_s3_files"] == len(expected)
    assert report["validation_result"]["decompressed_files"] == len(expected_files)


def test_download_copies_listed_logs_and_rerun_skips_complete_files(
    spark, data_dir, tmp_path
):
    bodies = {
        row["file_path"]: row["gz_bytes"] for row in read_rows(data_dir, "raw_files")
    }
    sizes = {
        row["object_key"]: row["size_bytes"] for row in get_selected_objects(data_dir)
    }

    def get_expected_outcome(key: str, success_outcome: str) -> str:
        if key not in bodies:
            return "missing"
        return success_outcome if len(bodies[key]) == sizes[key] else "size_mismatch"

    for success_outcome in ("copied", "kept"):
        result_df = worked_example.download_log_files(
            spark, data_dir, output_dir=str(tmp_path)
        )
        assert_same_rows(
            result_df,
            [
                (key, size, get_expected_outcome(key, success_outcome))
                for key, size in sizes.items()
            ],
        )
        assert read_tree(tmp_path / "raw") == {
            key: bodies[key] for key in sizes if key in bodies
        }


def test_second_download_into_source_dir_still_reads_from_store(spark, tmp_path):
    write_tree(
        tmp_path / "store",
        {
            f"{FOLDER}/2025/07/{day}/a.json.gz": zipped(VALID_LOG_JSON)
            for day in (25, 26)
        },
    )
    for day in "2025-07-25", "2025-07-26":
        assert (
            plans.download_log_files(spark, tmp_path, day, output_dir=tmp_path)
            .first()
            .outcome
            == "copied"
        )


def test_log_deleted_after_listing_is_reported_missing(spark, tmp_path):
    body = zipped(VALID_LOG_JSON)
    date_range = DayRange.of("2025-07-25")
    retained_key, deleted_key = (f"{FOLDER}/2025/07/25/{name}.json.gz" for name in "ab")
    listing, files = read_source(
        spark,
        write_tree(tmp_path / "bucket", {retained_key: body, deleted_key: body}),
        None,
        date_range,
    )
    (tmp_path / "bucket" / deleted_key).unlink()
    outcomes_df = ingest.download(listing, files, date_range, str(tmp_path / "out"))
    assert_same_rows(
        outcomes_df.drop("size_bytes"),
        [(retained_key, "copied"), (deleted_key, "missing")],
    )


def test_ingest_never_writes_outside_output_dir(spark, tmp_path):
    day_prefix = f"{FOLDER}/2025/07/25"
    keys = [
        f"{day_prefix}/a.json.gz",
        f"{day_prefix}/{'../' * 9}escaped.json.gz",
        f"{day_prefix}/{'n' * 300}.json.gz",
        f"{day_prefix}/nul\x00.json.gz",
    ]
    timestamp = parse_utc("2025-07-25")
    body = zipped(VALID_LOG_JSON)
    source_dir = write_tables(
        tmp_path,
        store_listing=[
            {
                "object_key": key,
                "size_bytes": len(body),
                "etag": "",
                "last_modified": timestamp,
            }
            for key in keys
        ],
        raw_files=[
            {"file_path": key, "gz_bytes": body, "modified_at": timestamp}
            for key in keys
        ],
    )
    result_df = worked_example.ingest_log_archive(
        spark, source_dir, output_dir=str(tmp_path / "out")
    )
    assert [row.json_valid for row in result_df.collect()] == [True] * 4
    assert all(
        path.endswith(".parquet") or path.startswith("out/")
        for path in read_tree(tmp_path)
    )
    assert read_processed_texts(spark, tmp_path / "out") == {
        key.replace(".gz", ".json"): VALID_LOG_JSON.encode() for key in keys
    }

    resume_results = (
        plans.resume_interrupted_ingest(
            spark, source_dir, str(tmp_path / "resumed")
        ).collect()
        for _ in range(2)
    )
    assert [[row.outcome for row in rows] for rows in resume_results] == [
        ["written"] * 4,
        ["kept"] * 4,
    ]


def test_ingest_reads_single_prefix_and_day_directly_from_bucket(spark, tmp_path):
    keys = [
        f"{FOLDER}/2025/07/25/a.json.gz",
        f"{FOLDER}/2025/07/26/b.json.gz",
        f"{FOLDER}0/2025/07/25/c.json.gz",
    ]
    bucket = write_tree(
        tmp_path / "bucket",
        {
            **dict.fromkeys(keys, zipped(VALID_LOG_JSON)),
            f"{FOLDER}/2025/07/25/empty.gz": b"",
        },
    )
    result_df = plans.ingest_log_archive(
        spark, bucket, "2025-07-25", None, FOLDER, str(tmp_path / "out")
    )
    assert_same_rows(
        result_df,
        [
            (keys[0], True, True, True, True, 1, keys[0].replace(".gz", ".json")),
            (f"{FOLDER}/2025/07/25/empty.gz", True, True, False, False, None, None),
        ],
    )
    assert read_report(tmp_path / "out")[0]["summary"] == {
        "status": "PARTIAL_SUCCESS",
        "total_files_processed": 1,
        "issues_found": 1,
    }


def test_integrity_report_lists_failures_and_overwrites_previous_report(
    spark, awkward_dir, empty_dir, tmp_path
):
    metrics = plans.integrity_report(spark, awkward_dir, str(tmp_path)).first()
    report, failures = read_report(tmp_path)
    assert report["timestamp"].endswith("Z")
    assert report["validation_result"]["success_rate"] == metrics.success_rate
    assert report["summary"]["issues_found"] == metrics.issues_found == len(failures)
    assert_same_rows(
        [tuple(failure.values()) for failure in failures],
        archive.failed_files_by_stage(spark, awkward_dir),
    )

    plans.integrity_report(spark, empty_dir, str(tmp_path))
    report, failures = read_report(tmp_path)
    assert (report["summary"]["status"], failures) == ("FAILURE", [])


def test_resume_writes_only_missing_or_changed_files(spark, data_dir, tmp_path):
    existing_texts = {
        row["file_path"]: row["json_text"]
        for row in read_rows(data_dir, "processed_files")
    }
    expected, expected_files = [], {}
    for row in read_rows(data_dir, "raw_files"):
        if row["file_path"].endswith(".gz"):
            path = row["file_path"].replace(".gz", ".json")
            text = by_hand.unzipped(row["gz_bytes"])
            if text is None:
                expected.append((row["file_path"], path, "failed", None))
                continue
            outcome = {None: "written", text: "kept"}.get(
                existing_texts.get(path), "rewritten"
            )
            expected.append(
                (
                    row["file_path"],
                    path,
                    outcome,
                    hashlib.sha256(text.encode()).hexdigest(),
                )
            )
            if outcome in ("written", "rewritten"):
                expected_files[path] = text.encode()

    assert_same_rows(
        plans.resume_interrupted_ingest(spark, data_dir, str(tmp_path)), expected
    )
    assert read_processed_texts(spark, tmp_path) == expected_files
    rerun_rows = normalize_rows(
        plans.resume_interrupted_ingest(spark, data_dir, str(tmp_path))
    )
    assert {row[2] for row in rerun_rows} <= {"kept", "failed"}


def test_resume_completes_partial_output_in_place(spark, tmp_path):
    texts = {
        "kept": VALID_LOG_JSON,
        "empty": "",
        "half": VALID_LOG_JSON,
        "lost": VALID_LOG_JSON,
    }
    write_tree(
        tmp_path / "raw",
        {f"{name}.json.gz": zipped(text) for name, text in texts.items()},
    )
    existing_files = {
        "kept.json.json": VALID_LOG_JSON.encode(),
        "empty.json.json": b"",
        "half.json.json": VALID_LOG_JSON[:9].encode(),
        "stray.json": b"x",
    }
    write_tree(tmp_path / "processed", existing_files)
    original_stat = (tmp_path / "processed" / "kept.json.json").stat()

    outcomes = {
        row.file_path: row.outcome
        for row in plans.resume_interrupted_ingest(spark, str(tmp_path)).collect()
    }
    assert outcomes == {
        "kept.json.gz": "kept",
        "empty.json.gz": "kept",
        "half.json.gz": "rewritten",
        "lost.json.gz": "written",
    }
    assert read_tree(tmp_path / "processed") == {
        **{f"{name}.json.json": text.encode() for name, text in texts.items()},
        "stray.json": b"x",
    }
    assert (
        tmp_path / "processed" / "kept.json.json"
    ).stat().st_ino == original_stat.st_ino


@pytest.mark.parametrize(
    ("start", "end", "days"),
    [
        ("2025-07-25", "2025-07-26", {"25", "26"}),
        ("2025/07/26", None, {"26"}),
        ("2025/07/27", "2025/07/25", set()),
    ],
)
def test_manifest_is_filtered_by_date_range(spark, awkward_dir, start, end, days):
    manifest_rows = archive.list_log_objects(
        spark, awkward_dir, start, end, FOLDER
    ).collect()
    assert {row.object_key[len(FOLDER) + 9 :][:2] for row in manifest_rows} == days


def test_sha512_and_sha256_verification_results_match(spark, awkward_dir):
    sha512_df = archive.verify_checksums(spark, awkward_dir, "sha512")
    assert {len(row.sha512) for row in sha512_df.collect()} == {128}
    assert_same_rows(
        sha512_df.drop("sha512"),
        archive.verify_checksums(spark, awkward_dir).drop("sha256"),
    )
