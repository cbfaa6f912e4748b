"""Test column functions against plain Python references, using synthetic and deliberately malformed text."""

import hashlib
import json
import re
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from auditloom.functions import json_text, paths, text, times
from auditloom.functions.times import DayRange
from auditloom.investigations import adhoc
from tests import by_hand
from tests.comparing import normalize_rows
from tests.made_up import parse_utc, make_audit_record, create_df, generate_mutations


def evaluate(spark, values, column_fn, data_type="string") -> list:
    df = spark.createDataFrame(
        list(enumerate(values)), f"position int, value {data_type}"
    )
    return [
        row[1]
        for row in sorted(
            normalize_rows(df.select("position", column_fn(col("value"))))
        )
    ]


def test_malformed_json_yields_null_fields(spark):
    document = (
        '{"a":"x","skipped":[1,{"k":null}],"b":{"other":{"z":true},"c":"y"},"d":"w"}'
    )
    texts = generate_mutations(document, 6000)
    df = spark.createDataFrame([(value,) for value in texts], "doc string")
    for row in json_text.with_json_fields(
        df, "doc", {"a": "a", "c": "b.c", "d": "d"}
    ).collect():
        value = by_hand.parse_json(row.doc)
        assert (row.a, row.c, row.d) == tuple(
            by_hand.get_nested_value(value, *path) for path in ("a", "bc", "d")
        ), row.doc


def test_json_with_trailing_content_is_invalid(spark):
    valid_json = '{"a":"x"}'
    suffixes = [
        "",
        " ",
        " junk",
        ',"y":2',
        ",1",
        "]",
        "}] tail",
        '],"closed":true} tail',
        ',"end"] tail',
    ]
    adhoc.register_view(
        spark.createDataFrame(
            [(valid_json + suffix,) for suffix in suffixes], "doc string"
        ),
        "documents",
    )
    sql_df = spark.sql(
        "SELECT doc, json_extract_string(doc, '$.a') AS from_sql FROM documents"
    )
    for row in json_text.with_json_fields(sql_df, "doc", {"a": "a"}).collect():
        assert (
            row.a == row.from_sql == ("x" if row.doc.strip() == valid_json else None)
        ), row.doc


def test_non_string_fields_are_extracted_as_strings(spark):
    df = spark.createDataFrame(
        [('{"a":7,"b":{"c":true},"d":[1]}',), ('{"a":"1","a":"2","b":""}',)],
        "doc string",
    )
    fields_df = json_text.with_json_fields(
        df, "doc", {"a": "a", "c": "b.c", "d": "d"}
    ).drop("doc")
    assert normalize_rows(fields_df) == [("7", "true", "[1]"), ("2", None, None)]


@pytest.mark.parametrize("value", ["vault", ",", 'a"b', "é\n", ":", "\\"])
def test_contains_string_value_matches_only_whole_values(spark, value):
    matching = [
        value,
        [value],
        {"k": [{"k": value}]},
        {value: value},
        ["x" * 100_000, '"' * 20_000, value],
    ]
    non_matching = [
        {value: 1},
        [value + "x"],
        {"k": json.dumps([value])},
        ["a:", "b"],
        {"a": "", "b": ""},
        None,
    ]
    texts = [json.dumps(document) for document in matching + non_matching] + [
        json.dumps([value])[:-1]
    ]
    result = evaluate(
        spark, texts, lambda column: json_text.contains_string_value(column, value)
    )
    assert [bool(flag) for flag in result] == [True] * len(matching) + [False] * (
        len(non_matching) + 1
    )


def test_parse_instant_accepts_only_rfc_3339(spark):
    texts = [
        "2025-07-25T10:00:00Z",
        "2025-07-25t10:00:00.25z",
        "2025-07-25T00:10:00.1234567-05:30",
        "1969-12-31T23:59:59.5Z",
    ]
    texts += [
        "2025-07-25",
        "2025-07-25 10:00:00Z",
        "2025-07-25T10:00:00",
        "2025-02-29T10:00:00Z",
        "2025-07-25T10:00:00Z\n",
    ]
    texts += ["2025-07-25T10:00:00+0200", "2025-07-25T24:00:00Z", "now", "", None]
    expected = [
        row[0] for row in normalize_rows([(by_hand.instant(value),) for value in texts])
    ]
    assert evaluate(spark, texts, times.parse_instant) == expected
    assert sum(value is not None for value in expected) == 4


def test_day_and_hour_round_down_before_epoch(spark):
    timestamps = [parse_utc("1969-12-31 23:59:59.5"), parse_utc("2025-07-25 00:00")]
    assert evaluate(spark, timestamps, times.utc_day, "timestamp") == [
        date(1969, 12, 31),
        date(2025, 7, 25),
    ]
    assert evaluate(spark, timestamps, times.hour_of_day, "timestamp") == [23, 0]


def test_day_range_end_is_inclusive_and_unbounded_when_omitted(spark):
    boundary_times = [
        "2025-07-24 23:59:59.999999",
        "2025-07-25 00:00",
        "2025-07-26 23:59:59.999999",
        "2025-07-27 00:00",
        None,
    ]
    events_df = create_df(
        spark,
        "audit_records",
        [make_audit_record(timestamp) for timestamp in boundary_times],
    )
    assert DayRange.of("2025-07-25", "2025/07/26").restrict(events_df).count() == 2
    assert DayRange.of("2025-07-25").restrict(events_df).count() == 3
    assert DayRange.of("2025-07-26", "2025-07-25").restrict(events_df).count() == 0
    assert DayRange.of("2025-07-25").calendar(spark).count() == 1
    assert DayRange.of("2025-07-27", "2025-07-25").calendar(spark).count() == 0


@pytest.mark.parametrize(
    "day", ["2025-7-25", "2025-07/25", "2025-02-30", "last week", "2025-07-25' OR 1=1"]
)
def test_parse_day_rejects_invalid_dates(day):
    with pytest.raises(ValueError):
        times.parse_day(day)


def test_object_keys_and_processed_paths_round_trip(spark):
    assert evaluate(spark, ["d/a.json.gz", "d/a.gz"], paths.processed_path) == [
        "d/a.json.json",
        "d/a.json",
    ]
    processed = ["d/a.json.json", "d/a.json", "d/a.json.tmp", "d/a.json\n"]
    assert evaluate(spark, processed, paths.source_key) == [
        "d/a.json.gz",
        "d/a.gz",
        None,
        None,
    ]


def test_detects_path_traversal(spark):
    safe_paths = ["a/b.json", "a..b/.c", "..."]
    unsafe_paths = [
        "../a",
        "a/../../b",
        "a/..",
        "/a",
        "a//b",
        "a/./b",
        "a/",
        "",
        "a\x00",
    ]
    assert [
        path
        for path in safe_paths + unsafe_paths
        if re.search(paths.PATH_TRAVERSAL_PATTERN, path)
    ] == unsafe_paths


def test_trail_folder_is_configurable(spark):
    keys = [
        "AWSLogs/1/Audit.v2/r/2025/07/25/a.gz",
        "AWSLogs/1/AuditXv2/r/2025/07/25/a.gz",
    ]
    assert evaluate(
        spark, keys, lambda key: paths.Layout("Audit.v2").log_day(key, ".gz")
    ) == [date(2025, 7, 25), None]


def test_log_sanitization_is_idempotent(spark):
    values = [None, "", "a\r\nb\t\x00\x1b\x07", "😀" * 501]
    sanitized = evaluate(spark, values, text.log_safe)
    assert sanitized == ["None", "", "a__b___\x07", "😀" * 500]
    assert evaluate(spark, sanitized, text.log_safe) == sanitized


@pytest.mark.parametrize("algorithm", [*text.SHA2_BITS, *text.SHA3_NAMES])
def test_strong_digests_match_hashlib(spark, algorithm):
    digests = evaluate(
        spark,
        [b"", b"\xff\x00", None],
        lambda body: text.digest(body, algorithm),
        "binary",
    )
    assert digests == [
        hashlib.new(algorithm, body).hexdigest() for body in (b"", b"\xff\x00")
    ] + [None]


@pytest.mark.parametrize("algorithm", ["md5", "sha1", "sha224"])
def test_digest_rejects_weak_algorithms(spark, algorithm):
    with pytest.raises(ValueError, match="refused"):
        text.digest(lit("x"), algorithm)
