"""Tests for inventory, scanning, digest chains, retention and the bucket-to-alerts pipeline. All files are synthetic."""

import hashlib
from collections import defaultdict
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from auditloom import storage
from auditloom.archive import queries as archive
from auditloom.functions.times import DayRange
from auditloom.investigations import queries as investigations
from auditloom.plans import queries as plans
from auditloom.plans import retention
from auditloom.schema import DECLARED_COLUMNS
from auditloom.sources import time_spans
from auditloom.sources.data_folder import read_listing, read_processed_files
from auditloom.streaming import queries as streaming
from tests import by_hand
from tests.comparing import assert_same_rows
from tests.made_up import (
    FOLDER,
    ONE_MICROSECOND,
    parse_utc,
    make_audit_record,
    make_digest_file_row,
    serialize_log_records,
    create_df,
    make_log_record,
    read_rows,
    read_tree,
    write_tables,
    write_tree,
    zipped,
)


def test_end_to_end_from_bucket_to_reports_queries_and_alerts(spark, tmp_path):
    record = make_log_record(eventName="AssumeRole", userIdentity={"userName": "ann"})
    files = {
        f"{FOLDER}/2025/07/2{day}/a.json.gz": zipped(
            serialize_log_records(record | {"eventID": f"e{day}"})
        )
        for day in "56"
    }
    bucket = write_tree(tmp_path / "bucket", files)
    data_dir = str(tmp_path / "data")

    listing = archive.list_log_objects(
        spark, bucket, "2025-07-25", "2025-07-26"
    ).collect()
    assert {row.object_key for row in listing if row.etag} == set(files)

    plans.download_log_files(spark, bucket, "2025-07-25", output_dir=data_dir)
    plans.land_events_by_day(spark, data_dir, data_dir)
    plans.ingest_log_archive(
        spark, bucket, "2025-07-25", "2025-07-26", output_dir=data_dir
    )
    assert (
        investigations.range_overview(spark, data_dir, "2025-07-25")
        .first()
        .total_events
        == 2
    )
    plans.download_log_files(spark, bucket, "2025-07-26", output_dir=data_dir)
    assert (
        investigations.range_overview(spark, data_dir, "2025-07-25")
        .first()
        .total_events
        == 2
    )

    report = plans.integrity_report(spark, data_dir, data_dir).first()
    assert (report.total_s3_files, report.issues_found, report.status) == (
        2,
        0,
        "SUCCESS",
    )
    plans.compact_log_files(spark, data_dir, data_dir)
    assert (
        archive.archive_event_count(spark, f"{data_dir}/compacted").first().total_events
        == 2
    )

    assert streaming.stream_security_alerts(spark, data_dir, data_dir).count() == 1
    plans.land_events_by_day(spark, data_dir, data_dir)
    assert_same_rows(
        streaming.stream_security_alerts(spark, data_dir, data_dir).select("event_id"),
        [("e5",), ("e6",)],
    )
    assert streaming.stream_user_activity(spark, data_dir, data_dir).first()[:2] == (
        "ann",
        2,
    )


def test_time_span_index_prunes_files_without_dropping_late_or_new_events(
    spark, tmp_path
):
    def write_log_files(**event_times_by_file: list[str]) -> None:
        for name, event_times in event_times_by_file.items():
            text = serialize_log_records(
                *(make_log_record(eventTime=f"2025-07-{time}Z") for time in event_times)
            )
            write_tree(
                tmp_path / "processed", {f"2025/09/01/{name}.json": text.encode()}
            )

    before_start = "24T23:59:59.999999"
    day_start = "25T00:00:00"
    day_end = "25T23:59:59.999999"
    after_end = "26T00:00:00"
    write_log_files(
        early=[before_start],
        ends=[before_start, day_start],
        begins=[day_end, after_end],
        later=[after_end],
        empty=[],
        changes=[before_start],
    )
    plans.index_event_times(spark, tmp_path, tmp_path)
    write_log_files(changes=[day_start], new=[day_start])
    selected_files_df = time_spans.prune_files_by_date(
        read_processed_files(spark, tmp_path),
        tmp_path,
        DayRange.of("2025-07-25", "2025-07-25"),
    )
    assert {Path(row.file_path).stem for row in selected_files_df.collect()} == {
        "ends",
        "begins",
        "changes",
        "new",
    }
    assert (
        investigations.range_overview(spark, tmp_path, "2025-07-25", "2025-07-25")
        .first()
        .total_events
        == 4
    )
    assert plans.index_event_times(spark, tmp_path, tmp_path).count() == 7
    assert spark.read.parquet(f"{tmp_path}/time_spans/load=1").count() == 2


def test_inventory_detects_changes_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    files = {
        "raw/same": b"1",
        ".empty": b"",
        "_resized": b"1",
        "edited": b"1",
        "gone": b"1",
    }
    bucket = write_tree(tmp_path / "bucket", files)
    data_dir = str(tmp_path / "data")
    first_inventory = {
        row.object_key: row
        for row in plans.inventory_log_bucket(spark, bucket, data_dir).collect()
    }
    assert {
        key: row.change_kind for key, row in first_inventory.items()
    } == dict.fromkeys(files, "added")

    def interrupt_publish(*_):
        raise InterruptedError

    write_tree(tmp_path / "bucket", {"_resized": b"22", "edited": b"2", "new": b"3"})
    (tmp_path / "bucket" / "gone").unlink()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "publish", interrupt_publish)
        plans.inventory_log_bucket(spark, bucket, data_dir)
    assert {row.object_key for row in read_listing(spark, data_dir).collect()} == set(
        files
    )

    second_inventory = {
        row.object_key: row
        for row in plans.inventory_log_bucket(spark, bucket, data_dir).collect()
    }
    expected_changes = dict(
        zip(
            [*files, "new"],
            ["unchanged", "unchanged", "changed", "changed", "removed", "added"],
        )
    )
    assert {
        key: row.change_kind for key, row in second_inventory.items()
    } == expected_changes
    assert (
        second_inventory["raw/same"].etag == first_inventory["raw/same"].etag
        and second_inventory["gone"][2:] == (None,) * 4
    )
    rerun_rows = plans.inventory_log_bucket(
        spark, bucket, earlier_listing=data_dir
    ).collect()
    assert [row.change_kind for row in rerun_rows] == ["unchanged"] * 5


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_mixed_format_scan_matches_python_reference(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    event_ids_by_group = defaultdict(lambda: ([], []))
    unreadable_files = []
    formats = ("raw_files", ".gz", "gz_bytes", by_hand.unzipped), (
        "processed_files",
        ".json",
        "json_text",
        str,
    )
    for format_index, (table_name, suffix, content_column, to_text) in enumerate(
        formats
    ):
        for row in (
            row
            for row in read_rows(data_dir, table_name)
            if row["file_path"].endswith(suffix)
        ):
            records = by_hand.parse_records(to_text(row[content_column]))
            unreadable_files += [(row["file_path"],)] * (records is None)
            for record in (
                record for record in records or [] if isinstance(record, dict)
            ):
                event_time = by_hand.instant(record.get("eventTime"))
                event_ids_by_group[
                    record.get("recipientAccountId"), event_time and event_time.date()
                ][format_index].append(record.get("eventID"))
    expected = [
        (
            *key,
            len(gzip_ids),
            len(plain_ids),
            len({*gzip_ids, *plain_ids} - {None}),
            len({*gzip_ids} - {None, *plain_ids}),
            (gzip_ids + plain_ids).count(None),
        )
        for key, (gzip_ids, plain_ids) in event_ids_by_group.items()
    ]
    assert_same_rows(
        plans.scan_mixed_log_folder(spark, data_dir, output_dir=str(tmp_path)), expected
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/reports/unreadable_files")
        .dropna()
        .drop("reason"),
        unreadable_files,
    )


def test_scan_registers_deduplicated_view_for_any_directory_layout(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No plain or gzip"):
        plans.scan_mixed_log_folder(spark, write_tree(tmp_path, {"notes.txt": b""}))
    duplicated_log = serialize_log_records(
        make_log_record(eventID="both"), make_log_record(), 7
    )
    gzip_only_log = serialize_log_records(make_log_record(eventID="one"))
    files = {
        "raw/.a.gz": zipped(duplicated_log),
        "x/y/b.json": duplicated_log.encode(),
        "c.gz": zipped(gzip_only_log),
    }
    counts_df = plans.scan_mixed_log_folder(
        spark, write_tree(tmp_path, files), "mixed", unique_events=True
    )
    assert_same_rows(counts_df, [(None, date(2025, 7, 25), 3, 2, 2, 1, 2)])
    assert {*DECLARED_COLUMNS, "raw_record"} < set(spark.table("mixed").columns)
    expected = [
        ("both", "raw/.a.gz"),
        ("one", "c.gz"),
        (None, "raw/.a.gz"),
        (None, "x/y/b.json"),
    ]
    assert_same_rows(spark.table("mixed").select("event_id", "file_path"), expected)


def test_digest_chain_verifies_backward_from_sealed_digest_until_hash_mismatch(
    spark, tmp_path
):
    log_keys = {
        status: f"{FOLDER}/{status}.gz"
        for status in ("ok", "altered", "removed", "not_downloaded", "unverified")
    }
    oldest_digest = make_digest_file_row(
        "oldest", {log_keys["unverified"]: b"log"}, make_digest_file_row("lost", {})
    )
    tampered_digest = make_digest_file_row("rewritten", {}, oldest_digest)
    referenced_logs = {
        key: b"log" for status, key in log_keys.items() if status != "unverified"
    }
    chain = [
        make_digest_file_row(
            "d0",
            referenced_logs,
            make_digest_file_row("rewritten", {"hidden": b""}, oldest_digest),
        )
    ]
    for index in range(1, 70):
        chain.append(
            make_digest_file_row(
                f"d{index}", {log_keys["ok"]: b"another"}, chain[-1], sealed=index == 69
            )
        )
    truncated_digest = {
        "file_path": "cut",
        "gz_bytes": b"\x1f",
        "sealed_sha256": hashlib.sha256(b"\x1f").hexdigest(),
    }
    data_dir = write_tables(
        tmp_path,
        digest_files=[
            oldest_digest,
            tampered_digest,
            *chain,
            truncated_digest,
            {**make_digest_file_row("resealed", {}), "sealed_sha256": "0"},
        ],
        store_listing=[
            {"object_key": key}
            for key in ["no log", *log_keys.values()]
            if key != log_keys["removed"]
        ],
        raw_files=[
            {"file_path": log_keys["ok"], "gz_bytes": b"log"},
            {"file_path": log_keys["altered"], "gz_bytes": b"lag"},
        ],
    )
    digest_statuses = {
        "lost": "removed",
        "oldest": "unverified",
        "rewritten": "altered",
        "cut": "ok",
        "resealed": "altered",
    }
    digest_statuses |= {row["file_path"]: "ok" for row in chain}
    assert_same_rows(
        plans.verify_digest_chain(spark, data_dir, str(tmp_path)),
        [
            *(("digest", *pair) for pair in digest_statuses.items()),
            *(("log", key, status) for status, key in log_keys.items()),
        ],
    )
    assert spark.read.json(f"{tmp_path}/reports/tampered_files").count() == 5
    assert spark.read.json(f"{tmp_path}/reports/unreadable_digests").first() == (
        "bad_gzip",
        "cut",
    )


def test_sample_digest_chain_verification_matches_python_reference(spark, sample_dir):
    def compute_file_hashes(table_name: str) -> dict:
        return {
            row["file_path"]: hashlib.sha256(row["gz_bytes"]).hexdigest()
            for row in read_rows(sample_dir, table_name)
        }

    def extract_file_refs(entries: list, *fields: str) -> set:
        pairs = (
            [by_hand.get_nested_value(entry, field) for field in fields]
            for entry in entries
        )
        return {
            (key, expected_hash.lower())
            for key, expected_hash in pairs
            if isinstance(key, str) and isinstance(expected_hash, str)
        }

    digest_hashes, log_hashes, sealed_hashes, previous_digest_refs, log_refs = (
        compute_file_hashes("digest_files"),
        compute_file_hashes("raw_files"),
        {},
        {},
        {},
    )
    for row in read_rows(sample_dir, "digest_files"):
        path = row["file_path"]
        document = by_hand.parse_json(by_hand.unzipped(row["gz_bytes"]))
        sealed_hashes |= (
            {} if row["sealed_sha256"] is None else {path: row["sealed_sha256"].lower()}
        )
        previous_digest_refs[path] = extract_file_refs(
            [document], "previousDigestS3Object", "previousDigestHashValue"
        )
        log_refs[path] = extract_file_refs(
            by_hand.get_nested_value(document, "logFiles") or [],
            "s3Object",
            "hashValue",
        )
    listed_keys = {row["object_key"] for row in read_rows(sample_dir, "store_listing")}
    statuses = {
        ("digest", key): "unverified"
        for pairs in [digest_hashes.items(), *previous_digest_refs.values()]
        for key, _ in pairs
    }
    statuses |= {
        ("log", key): "unverified" for pairs in log_refs.values() for key, _ in pairs
    }
    statuses |= {
        ("log", key): "unverified"
        for key in listed_keys
        if "/Trail/" in key and key.endswith(".gz")
    }
    verification_queue = [("digest", *pair) for pair in sealed_hashes.items()]
    for kind, key, expected_hash in verification_queue:
        if statuses[kind, key] != "ok":
            statuses[kind, key] = (
                "ok"
                if (digest_hashes if kind == "digest" else log_hashes).get(key)
                == expected_hash
                else "altered"
            )
            if kind == "log" and not (key in listed_keys and key in log_hashes):
                statuses[kind, key] = (
                    "not_downloaded" if key in listed_keys else "removed"
                )
            if (kind, statuses[kind, key]) == ("digest", "ok"):
                verification_queue += [
                    *(("digest", *pair) for pair in previous_digest_refs[key]),
                    *(("log", *pair) for pair in log_refs[key]),
                ]
    statuses |= {
        (kind, key): "removed"
        for kind, key in statuses
        if kind == "digest" and key not in digest_hashes
    }
    assert len(set(statuses.values())) == 5
    assert_same_rows(
        plans.verify_digest_chain(spark, sample_dir),
        [(*key, status) for key, status in statuses.items()],
    )


def test_retention_preserves_held_evidence_and_purges_other_expired_records(
    spark, tmp_path, monkeypatch
):
    cutoff = parse_utc("2025-07-25")
    expired_rows = [
        make_audit_record("2025-07-10 08:00", event_id="cleared"),
        make_audit_record("2025-07-11 09:00", source_ip_address="watched"),
        make_audit_record(str(cutoff - ONE_MICROSECOND)),
        make_audit_record(
            None, source_ip_address="watched", delivered_at=parse_utc("2025-07-11")
        ),
    ]
    held_rows = [
        make_audit_record("2025-07-11 08:00", source_ip_address="watched"),
        *[make_audit_record("2025-07-11 10:00", event_id="bad")] * 2,
    ]
    recent_rows = [
        make_audit_record(str(cutoff), delivered_at=parse_utc("2025-07-11")),
        make_audit_record(None, delivered_at=cutoff),
    ]
    data_dir = write_tables(
        tmp_path,
        audit_records=[
            *({**row, "user_agent": "to forget"} for row in expired_rows),
            *held_rows,
            *recent_rows,
        ],
        watch_indicators=[
            {
                "indicator_kind": "ip",
                "indicator_text": "watched",
                "valid_to": parse_utc("2025-07-11 09:00"),
            }
        ],
        triage_labels=[
            {"event_id": event_id, "is_malicious": is_malicious}
            for event_id, is_malicious in [
                ("bad", True),
                ("bad", False),
                ("cleared", False),
                ("cleared", None),
            ]
        ],
    )
    input_files = read_tree(tmp_path)
    output_dir = tmp_path / "out"
    original_rewrite = retention._rewrite
    table_path = output_dir / "retained_events"

    def interrupt_rewrite(files_df, remaining_df, table_dir):
        original_rewrite(
            *(
                df.filter("_file LIKE '%2025-07-10%'")
                for df in (files_df, remaining_df)
            ),
            table_dir,
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(retention, "_rewrite", interrupt_rewrite)
        plans.apply_event_retention(
            spark, data_dir, "2025-07-25", output_dir=str(output_dir)
        )
    assert spark.read.parquet(str(table_path)).count() == 8

    def run_retention(**options) -> dict:
        report_df = plans.apply_event_retention(
            spark, data_dir, "2025-07-25", **options
        )
        return {row.record_date.day: row[2:] for row in report_df.collect()}

    assert run_retention(output_dir=str(output_dir)) == {
        11: (2, 3, 3),
        24: (1, 0, 0),
        25: (0, 0, 2),
    }
    assert run_retention(table=str(table_path)) == {11: (0, 3, 3), 25: (0, 0, 2)}
    expected_df = create_df(spark, "audit_records", held_rows + recent_rows)
    assert_same_rows(
        spark.read.parquet(str(table_path)).select(*expected_df.columns), expected_df
    )
    assert not any(
        "to forget" in pq.read_table(path)["user_agent"].to_pylist()
        for path in table_path.rglob("part-*")
    )
    assert input_files.items() <= read_tree(tmp_path).items()
    with pytest.raises(ValueError, match="input records"):
        run_retention(table=data_dir)
