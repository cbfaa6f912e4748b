"""Tests for reading log files from tables and directory trees. Corrupt files are synthetic."""

import json
import logging
import tracemalloc
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import array_size

from auditloom import file_tasks, worked_example
from auditloom.archive import queries as archive
from auditloom.investigations import queries as investigations
from auditloom.plans import queries as plans
from auditloom.schema import DECLARED_FIELDS
from auditloom.sources import data_folder, envelopes, folders
from auditloom.sources.gzip_files import unzip
from tests import by_hand
from tests.comparing import assert_same_rows, normalize_rows
from tests.made_up import (
    FOLDER,
    parse_utc,
    serialize_log_records,
    create_df,
    make_log_record,
    generate_mutations,
    read_rows,
    write_tree,
    zipped,
)


def test_flatten_preserves_all_records_and_values(spark, data_dir, empty_dir):
    if data_dir == empty_dir:
        with pytest.raises(FileNotFoundError):
            plans.flatten_log_files(spark, data_dir)
        return
    records_by_path = {
        row["file_path"]: by_hand.parse_records(row["json_text"])
        for row in read_rows(data_dir, "processed_files")
    }
    records_by_path = {
        path: records
        for path, records in records_by_path.items()
        if path.endswith(".json")
    }
    flattened_rows = (
        plans.flatten_log_files(spark, data_dir, "flat").toArrow().to_pylist()
    )

    expected_keys = [
        (path, index)
        for path, records in records_by_path.items()
        for index in range(len(records or []))
    ]
    assert sorted(
        (row["file_path"], row["record_index"]) for row in flattened_rows
    ) == sorted(expected_keys)
    for row in flattened_rows:
        record = records_by_path[row["file_path"]][row["record_index"]]
        for field in DECLARED_FIELDS:
            expected = by_hand.get_nested_value(record, field.key)
            actual = row[field.column]
            assert (
                json.loads(actual)
                if field.declared_type == "JSON" and expected is not None
                else actual
            ) == expected
        assert by_hand.parse_json(row["raw_record"]) == (
            record if isinstance(record, dict) else None
        )
        assert row["event_ts"] == by_hand.instant(
            by_hand.get_nested_value(record, "eventTime")
        )
        assert row["user_name"] == by_hand.get_nested_value(
            record, "userIdentity", "userName"
        )
        assert row["user_type"] == by_hand.get_nested_value(
            record, "userIdentity", "type"
        )
    assert spark.table("flat").count() == len(flattened_rows)
    unreadable_paths = {
        row.file_path for row in spark.table("flat_unreadable").collect()
    }
    assert unreadable_paths == {
        path for path, records in records_by_path.items() if records is None
    }


def test_all_parsers_agree_on_malformed_envelopes(spark):
    texts = generate_mutations(
        '{"x":{"y":[1]},"Records":[{"eventSource":"s","n":{"a":[2]}},{"eventSource":"t"}],"z":"e"}',
        4000,
    )
    texts += generate_mutations(
        '{"Records":[{"eventSource":"s"},7,"u",null,[{"eventSource":"t"}]]}', 2000
    )
    files_df = spark.createDataFrame(
        list(enumerate(texts)), "file_path int, json_text string"
    )
    records_by_file = {
        file_id: by_hand.parse_records(text) for file_id, text in enumerate(texts)
    }
    expected_counts = [
        (file_id, None if records is None else len(records))
        for file_id, records in records_by_file.items()
    ]

    assert_same_rows(
        envelopes.with_record_count(files_df).select("file_path", "record_count"),
        expected_counts,
    )
    assert_same_rows(
        envelopes.with_records(files_df).select("file_path", array_size("records")),
        expected_counts,
    )
    expected_sources = [
        (file_id, by_hand.get_nested_value(record, "eventSource"))
        for file_id in records_by_file
        for record in records_by_file[file_id] or []
    ]
    assert_same_rows(
        envelopes.explode_texts(files_df, "file_path", source="eventSource"),
        expected_sources,
    )


def test_flatten_tolerates_duplicate_json_keys(spark):
    files_df = spark.createDataFrame(
        [("a.json", '{"Records":[{"eventName":"A","eventName":"B"}]}')],
        "file_path string, json_text string",
    )
    assert [row.event_name for row in envelopes.flatten(files_df).collect()] == ["B"]


def test_flatten_preserves_arbitrary_precision_numbers(spark):
    numbers_json = f'{{"a":[{"1234567890" * 5}, 1e400,-2.5E-400 ,0.{"123" * 20},7,1.50],"b":"1e400, \\"1e5]","c":1e2}}'
    texts = [
        f'{{"Records":[{{"eventName":{"9" * 45},"requestParameters":{numbers_json}}}]}}',
        '{"Records":[{1e400:1,"a":1e400}]}',
        '{"Records":[{"a":01e400}]}',
    ]
    [row] = envelopes.flatten(
        spark.createDataFrame(enumerate(texts), "file_path int, json_text string")
    ).collect()
    decode_lossless = json.JSONDecoder(parse_float=Decimal).decode
    assert decode_lossless(row.request_parameters) == decode_lossless(numbers_json)
    assert decode_lossless(row.raw_record) == decode_lossless(texts[0])["Records"][0]
    assert row.event_name == "9" * 45


def test_unzip_reports_gzip_bomb_as_too_large(spark, monkeypatch):
    monkeypatch.setattr(file_tasks, "MAX_INFLATED_BYTES", 2**20)
    rows = [
        {"file_path": str(size), "gz_bytes": zipped(" " * size)}
        for size in (2**20, 2**24)
    ]
    errors_df = unzip(create_df(spark, "raw_files", rows)).select(
        "file_path", "unzip_error"
    )
    assert_same_rows(errors_df, [(str(2**20), None), (str(2**24), "too_large")])


@pytest.mark.parametrize(
    "sizes",
    [[2**14] * 4096, [100, 2**25, 100]],
    ids=["many small files", "one large file"],
)
def test_inflate_peak_memory_stays_near_largest_file_size(sizes):
    compressed_by_size = {size: zipped(" " * size) for size in set(sizes)}
    batch = pa.record_batch(
        {"size": sizes, "gz_bytes": [compressed_by_size[size] for size in sizes]}
    )
    actual_sizes = []
    peak_bytes = 0
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for output_batch in file_tasks.inflate([batch]):
            actual_sizes += [
                content.as_buffer().size for content in output_batch["content"]
            ]
            peak_bytes = max(
                peak_bytes,
                tracemalloc.get_traced_memory()[1]
                + pa.total_allocated_bytes()
                - baseline_bytes,
            )
    finally:
        tracemalloc.stop()
    assert actual_sizes == sizes
    assert peak_bytes < max(sizes) + 8 * 2**20


def test_unzip_keeps_content_aligned_with_paths_across_batch_slices(spark, tmp_path):
    sizes = [0, 10, 300_000, 700_000, 1_500_000] * 8
    files = {
        f"{index}.gz": zipped(f"{index:02}" * (size // 2))
        for index, size in enumerate(sizes)
    }
    files |= {f"damaged-{size}.gz": b"x" * size for size in range(8)}
    write_tree(tmp_path / "raw", files)
    unzipped_df = unzip(data_folder.read_raw_files(spark, str(tmp_path))).select(
        "file_path", "json_text"
    )
    assert_same_rows(
        unzipped_df,
        [(path, by_hand.unzipped(content)) for path, content in files.items()],
    )


def test_unzip_reports_failure_reason(spark):
    valid_gzip = zipped("é" * 50)
    cases = {
        "whole": (valid_gzip, None),
        "two members": (zipped(b"\xc3") + zipped(b"\xa9"), None),
        "empty text": (zipped(""), None),
        "cut off": (valid_gzip[:-3], "bad_gzip"),
        "second member cut off": (valid_gzip + valid_gzip[:12], "bad_gzip"),
        "wrong checksum": (valid_gzip[:-8] + bytes(4) + valid_gzip[-4:], "bad_gzip"),
        "no bytes": (b"", "bad_gzip"),
        "not text": (zipped(b"\xff"), "not_utf8"),
    }
    rows = [
        {"file_path": name, "gz_bytes": content, "modified_at": parse_utc("2025-07-25")}
        for name, (content, _) in cases.items()
    ]
    assert_same_rows(
        unzip(create_df(spark, "raw_files", rows)).select(
            "file_path", "json_text", "unzip_error"
        ),
        [
            (name, by_hand.unzipped(content), error)
            for name, (content, error) in cases.items()
        ],
    )


def test_read_files_includes_hidden_and_unusual_paths(spark, tmp_path):
    paths = [
        "top.json",
        "a b+c%41é/x=1/f.json",
        ".hidden.json",
        "_under/f.json",
        "_x=1/f.json",
        "f._COPYING_",
        "1/2/3/4/5/6/7/8/9/deep",
    ]
    files = {**{path: path.encode() for path in paths}, "empty.json": b""}
    root = write_tree(tmp_path / "odd root é", files)
    expected = [(path, len(content), content) for path, content in files.items()]
    assert_same_rows(
        folders.read_files(spark, root).select("file_path", "size_bytes", "content"),
        expected,
    )
    assert_same_rows(
        folders.read_files(spark, root, "1/2").select("file_path"), [(paths[-1],)]
    )
    assert folders.read_files(spark, root, "absent").count() == 0


@pytest.fixture(scope="module")
def tree_dir(tmp_path_factory, sample_dir) -> str:
    """Write the sample `raw_files` and `processed_files` tables as directory trees and return their root."""
    root = tmp_path_factory.mktemp("trees")
    write_tree(
        root / "raw",
        {
            row["file_path"]: row["gz_bytes"]
            for row in read_rows(sample_dir, "raw_files")
        },
    )
    processed_files = {
        row["file_path"]: row["json_text"].encode()
        for row in read_rows(sample_dir, "processed_files")
    }
    write_tree(root / "processed", processed_files)
    return str(root)


@pytest.mark.parametrize(
    "query",
    [
        archive.validate_envelopes,
        worked_example.day_coverage,
        worked_example.read_with_raw_fallback,
        worked_example.date_range_analysis,
        plans.data_profile_report,
        plans.land_events_by_day,
    ],
    ids=lambda query: query.__name__,
)
def test_directory_and_table_sources_return_same_results(
    spark, sample_dir, tree_dir, query
):
    assert_same_rows(query(spark, tree_dir), query(spark, sample_dir))


def test_falls_back_to_raw_files_for_days_without_processed_files(
    spark, data_dir, caplog
):
    stages = {
        "processed": ("processed_files", r"/[^/]*\.json", "json_text", str),
        "raw": ("raw_files", r"/[^/]*\.gz", "gz_bytes", by_hand.unzipped),
    }
    result = normalize_rows(worked_example.read_with_raw_fallback(spark, data_dir))
    assert len(result) == 11
    for day, *actual in result:
        expected = ["none", 0, 0, 0]
        for stage, (table, suffix_pattern, content_column, to_text) in reversed(
            stages.items()
        ):
            rows = [
                row
                for row in read_rows(data_dir, table)
                if by_hand.parse_path_date(row["file_path"], suffix_pattern) == day
            ]
            if parsed_files := [
                by_hand.parse_records(to_text(row[content_column])) for row in rows
            ]:
                expected = [
                    stage,
                    len(parsed_files),
                    parsed_files.count(None),
                    sum(len(records or []) for records in parsed_files),
                ]
        assert actual == expected
    assert ("Reading raw files" in caplog.text) == any(
        row[1] == "raw" for row in result
    )


def test_investigations_run_directly_on_raw_files(spark, tmp_path, caplog):
    record = make_log_record(
        eventName="AssumeRole", userIdentity={"type": "IAMUser", "userName": "ann"}
    )
    write_tree(
        tmp_path / "raw",
        {
            f"{FOLDER}/2025/07/25/a.json.gz": zipped(serialize_log_records(record, 5)),
            "b.json.gz": b"damaged",
        },
    )
    with caplog.at_level(logging.WARNING):
        result_df = investigations.privilege_escalation(spark, str(tmp_path))
    assert_same_rows(
        result_df,
        [(parse_utc("2025-07-25 12:00"), "AssumeRole", "IAMUser", "ann", None, None)],
    )
    assert "unzipping the raw files" in caplog.text


@pytest.mark.parametrize(
    "read",
    [data_folder.read_events, data_folder.read_both_stages, data_folder.read_listing],
)
def test_empty_directory_raises_file_not_found(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError):
        read(spark, str(tmp_path))


def test_accepts_json_directory_as_data_dir(spark, tmp_path):
    root = write_tree(
        tmp_path,
        {
            "2025/07/25/a.json": serialize_log_records(
                make_log_record(), make_log_record()
            ).encode(),
            "notes.txt": b"",
        },
    )
    profile = plans.data_profile_report(spark, root).first()
    assert (profile.total_files, profile.total_events, profile.total_days) == (1, 2, 1)


def test_resolves_bucket_arn_to_s3a_uri():
    assert (
        data_folder.resolve_source_path("arn:aws:s3:::made-up-bucket")
        == "s3a://made-up-bucket/"
    )
    assert data_folder.resolve_source_path("/logs") == "/logs"
