"""Test data builders. All names, keys, addresses and corrupt files are synthetic.

Values come from small pools and timestamps from a coarse grid, so that ties, duplicates,
cycles and exact boundary values are common.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from auditloom.schema import TABLE_SCHEMAS

ONE_MICROSECOND = timedelta(microseconds=1)
FOLDER = "AWSLogs/000100000001/Trail/na-lake-1"

USERS = [
    "amber.heron",
    "o'neil",
    "deploy_bot",
    "deployXbot",
    "Amber.Heron",
    " amber.heron",
    "é",
    "é",
    "😀",
    "￮",
    "",
]
KEYS = [
    "LKEY0000000000000001",
    "LKEY0000000000000002",
    "lkey0000000000000001",
    "",
    *(f"TKEY{n}" for n in range(40)),
]
ADDRESSES = ["203.0.113.7", "10.0.0.5", "2001:db8::1", "scheduler.cloud.example", ""]
ACTIONS = [
    *("ConsoleLogin", "AssumeRole", "AttachUserPolicy", "DetachUserPolicy", "GetObject")
    * 3,
    *(
        "AssumeRoleWithSAML",
        "PutRolePolicy",
        "RunInstances",
        "TerminateInstances",
        "CopyObject",
        "getobject",
    ),
    *("ListChangeSets", "ResetCredential", "GetJobRun", "AuthorizeIngress", "Get%", ""),
]


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def create_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    for table_name, rows in tables.items():
        pq.write_table(
            create_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def write_tree(root: Path, files: dict[str, bytes]) -> str:
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def read_tree(root: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def make_audit_record(
    time: str | None = "2025-07-25 12:00", identity: dict | None = None, **columns
) -> dict:
    """Build an audit_records row."""
    timestamp = time and parse_utc(time)
    row = {
        "event_time": timestamp,
        "delivered_at": timestamp or parse_utc("2025-07-25"),
        "user_identity": json.dumps(identity),
    }
    return {**row, **columns}


def make_log_record(**overrides) -> dict:
    required_fields = {
        "eventVersion": "1.08",
        "eventTime": "2025-07-25T12:00:00Z",
        "eventSource": "s",
        "eventName": "Get",
    }
    return {**required_fields, **overrides}


def serialize_log_records(*records) -> str:
    return json.dumps({"Records": list(records)})


def zipped(content: str | bytes) -> bytes:
    return gzip.compress(
        content.encode() if isinstance(content, str) else content, mtime=0
    )


def generate_mutations(document: str, count: int) -> list[str]:
    """Return every prefix and suffix of a JSON string, plus `count` copies with small random edits."""
    rng = random.Random(0)
    mutations = [
        part
        for offset in range(len(document) + 1)
        for part in (document[:offset], document[offset:])
    ]
    for _ in range(count):
        chars = list(document)
        for _ in range(rng.choice([1, 1, 2])):
            position = rng.randrange(len(chars) + 1)
            chars[position : position + rng.randrange(2)] = rng.choice(
                ["", *"{}[]\",:\\ x'\n"]
            )
        mutations.append("".join(chars))
    return mutations


class _RandomDataGenerator(random.Random):
    def maybe(self, values, null_probability: float = 0.06):
        return None if self.random() < null_probability else self.choice(values)

    def instant(self) -> datetime:
        window_start = self.choice(
            [
                "2025-07-08 23:00",
                "2025-07-24 22:30",
                "2025-07-26 09:00",
                "2025-07-31 22:30",
            ]
        )
        return (
            parse_utc(window_start)
            + timedelta(minutes=5 * self.randrange(36))
            + self.choice([0, 0, 0, 0, 1, -1]) * ONE_MICROSECOND
        )

    def spoil(self, value) -> str | None:
        """Serialize `value` to JSON, randomly varying the formatting and escaping or corrupting the result."""
        text = json.dumps(
            value, ensure_ascii=self.random() < 0.5, indent=self.choice([None, None, 1])
        )
        escaped = text.replace("LKEY", "\\u004cKEY").replace(
            "deploy_bot", "deploy\\u005fbot"
        )
        escaped = escaped.replace("-vault", "\\u002dvault")
        corrupt_variants = [
            None,
            "null",
            "{}",
            "",
            "[]",
            '"text"',
            text[:-1],
            text[: len(text) // 2],
            text + "}",
            f"[{text}]",
        ]
        random_value = self.random()
        if random_value < 0.08:
            return self.choice([*corrupt_variants, text.replace('"', "'"), text + " x"])
        return escaped if random_value < 0.2 else text


def _generate_identity(rng: _RandomDataGenerator) -> dict:
    issuer = {
        "sessionIssuer": {
            "userName": rng.maybe(
                ["deploy_bot", "my_deploy_bot_2", "Deploy_Bot", "reader"]
            )
        }
    }
    return {
        "type": rng.maybe(["IAMUser", "AssumedRole", "AWSAccount", ""]),
        "userName": rng.maybe(USERS[:3] * 4 + USERS, 0.2),
        "accessKeyId": rng.maybe(KEYS[:2] * 8 + KEYS),
        "arn": rng.maybe(
            ["arn:role/deploy_bot/1", "arn:user/a", "arn:user/b", "arn:user/c"]
        ),
        "accountId": rng.maybe(["01", "02"]),
        "sessionContext": rng.maybe(
            [issuer, {}, {}, "none", {"sessionIssuer": 7}], 0.3
        ),
    }


def _generate_instances(rng: _RandomDataGenerator) -> dict:
    items = [
        rng.maybe(
            [{"instanceId": f"i-{rng.randrange(60)}"}] * 5
            + [{}, {"instanceId": None}, 3]
        )
        for _ in range(2)
    ]
    return {"items": items}


def _generate_audit_record(rng: _RandomDataGenerator) -> dict:
    event_time = rng.instant()
    targets = [
        "payroll-vault",
        {"payroll-vault": 1},
        [["x", {"deep": "payroll-vault"}]],
        "payroll-vault-2",
        "x" * 600,
    ]
    request = {
        "userName": rng.maybe(["a", "b"]),
        "policyArn": rng.maybe(["p1", "p2"]),
        "roleArn": rng.maybe(["r1", "r2"]),
        "instancesSet": _generate_instances(rng),
        "target": rng.maybe(
            [*targets, '{"inner":"payroll-vault"}', 'a":"payroll-vault'], 0.5
        ),
    }
    response = {
        "errorCode": rng.maybe(["AccessDenied", ""], 0.85),
        "ConsoleLogin": rng.maybe(["Failure", "Failure", "Failure", "Success"]),
        "credentials": {"accessKeyId": rng.maybe(KEYS[3:], 0.7)},
        "instancesSet": _generate_instances(rng),
    }
    return {
        "event_id": rng.maybe(
            [f"e{rng.randrange(2500)}", f"E{rng.randrange(30)}"][
                : 1 + (rng.random() < 0.1)
            ]
        ),
        "event_version": rng.maybe(["1.08", ""]),
        "user_identity": rng.spoil(_generate_identity(rng)),
        "event_time": rng.maybe([event_time]),
        "event_source": rng.maybe([f"service{n}" for n in range(12)] + [""]),
        "event_name": (
            rng.maybe(ACTIONS, 0.002)
            if rng.random() < 0.98
            else f"Rare{rng.randrange(14)}"
        ),
        "aws_region": rng.maybe(["na-lake-1"] * 20 + ["eu-ridge-1", "af-dune-1", ""]),
        "source_ip_address": rng.maybe(
            ADDRESSES[:2] * 3 + ADDRESSES + [f"10.1.{rng.randrange(30)}.1"]
        ),
        "user_agent": rng.maybe(
            [
                "cli",
                "probe\r\nforged\t\x00\x1b\x07",
                "😀" * 501,
                ' a, "b" ',
                "back\\slash",
                "",
            ]
        ),
        "request_parameters": rng.spoil(request),
        "response_elements": rng.spoil(response),
        "request_id": rng.maybe(["r1", "r2"]),
        "event_type": "AwsApiCall",
        "recipient_account_id": rng.maybe(["01", "01", "01", "02", ""]),
        "shared_event_id": rng.maybe([f"s{rng.randrange(200)}"], 0.9),
        "event_category": rng.maybe(["Management", "Data"]),
        "delivered_at": event_time
        + rng.choice(
            [timedelta(minutes=5)] * 6 + [timedelta(days=d) for d in (-1, 1, 1, 6)]
        ),
    }


def _generate_audit_records(rng: _RandomDataGenerator) -> list[dict]:
    rows = [_generate_audit_record(rng) for _ in range(4000)]
    for original in rng.sample(rows, 200):
        overrides = rng.choice(
            [
                {},
                {"delivered_at": parse_utc("2025-08-03")},
                {"user_agent": None},
                {"event_time": rng.instant()},
            ]
        )
        rows.append({**original, **overrides})

    # One key inactive for exactly 14 days, and another for one microsecond less.
    for key, reactivated_at in (
        ("SLEEPER1", "2025-07-22 10:00"),
        ("SLEEPER2", "2025-07-22 09:59:59.999999"),
    ):
        rows += [
            make_audit_record(time, {"accessKeyId": key}, source_ip_address="10.9.9.9")
            for time in ("2025-07-08 10:00", reactivated_at)
        ]
    # Users linked by shared IP addresses, and a long AssumeRole chain that includes a watchlisted access key.
    for n in range(30):
        rows += [
            make_audit_record(
                identity={"userName": f"chain{(m * 7) % 31}"},
                source_ip_address=f"10.7.0.{n}",
            )
            for m in (n, n + 1)
        ]
        response_json = json.dumps({"credentials": {"accessKeyId": f"CHAIN{n + 1}"}})
        rows.append(
            make_audit_record(
                identity={"accessKeyId": f"CHAIN{n}"},
                event_name="AssumeRole",
                response_elements=response_json,
            )
        )
    return rows + _make_security_control_records()


def _make_security_control_records() -> list[dict]:
    """Build records covering root usage, sessions with and without MFA, access denials and logging changes."""
    rng = _RandomDataGenerator(0)

    def generate_role_session() -> dict:
        attributes = {"mfaAuthenticated": rng.maybe(["true", "false", False, "False"])}
        context = {
            "sessionIssuer": {"userName": rng.maybe(["admin", "reader", ""])},
            "attributes": attributes,
        }
        return {
            "accountId": rng.maybe(["01"]),
            "accessKeyId": rng.maybe(KEYS),
            "sessionContext": context,
        }

    return [
        {
            **_generate_audit_record(rng),
            "user_identity": rng.spoil(
                rng.choice(
                    [{"type": "Root"}, {"userName": "Root"}, generate_role_session()]
                )
            ),
            "event_name": rng.maybe(
                [*ACTIONS, "StopLogging", "StopLogging", "DeleteTrail"]
            ),
            "response_elements": rng.spoil(
                {"errorCode": rng.maybe(["AccessDenied"], 0.2)}
            ),
        }
        for _ in range(400)
    ]


def _generate_log_record(rng: _RandomDataGenerator):
    if rng.random() < 0.08:
        return rng.choice(
            [
                None,
                17,
                "lost record",
                '{"eventName":"GetObject"}',
                [],
                [{"eventName": "Get"}],
                {},
                True,
            ]
        )
    valid_timestamps = [
        "2025-07-25T00:00:00Z",
        "2025-07-31T23:59:59.999999Z",
        "2025-08-01T01:30:00+02:00",
        "2025-07-24t23:00:00.5z",
    ]
    invalid_timestamps = [
        "2025-07-26 10:00:00Z",
        "2025-07-26T10:00:00",
        "2025-02-30T10:00:00Z",
        "2025-07-26T24:00:00Z",
        "",
        "now",
    ]
    record = {
        "eventVersion": "1.08",
        "eventTime": rng.maybe(valid_timestamps * 6 + invalid_timestamps),
        "eventSource": rng.maybe([f"service{n}" for n in range(12)] + [""]),
        "eventName": rng.maybe(
            ["GetObject", "CopyObject", "AssumeRole", f"Rare{rng.randrange(20)}"]
        ),
        "awsRegion": rng.maybe(["na-lake-1", "eu-ridge-1"]),
        "sourceIPAddress": rng.maybe(ADDRESSES),
        "userAgent": rng.maybe(["cli", 'quote " and \\ and \n and 😀']),
        "eventID": rng.maybe([f"f{rng.randrange(40)}"]),
        "userIdentity": rng.maybe([_generate_identity(rng), "nobody"]),
        "requestParameters": rng.maybe(
            [{"bucketName": rng.maybe(["b1", ""]), "key": rng.maybe(["k1", "k2"])}]
        ),
        "responseElements": rng.maybe(
            [{"errorCode": rng.maybe(["Denied", ""], 0.5)}], 0.5
        ),
        "errorCode": rng.maybe(["Throttled"], 0.7),
        "additionalEventData": {
            "bytesTransferredOut": rng.maybe([5, 2**33, -1, 2.5, "7", True])
        },
        rng.choice(["readOnly", "edge.site", "EventName", "größe"]): rng.maybe(
            [True, "true", 1, 0.5, [1], {"a": 1}]
        ),
    }
    return {key: value for key, value in record.items() if rng.random() > 0.04}


def _generate_log_text(rng: _RandomDataGenerator) -> str:
    records = [_generate_log_record(rng) for _ in range(rng.choice([0, 1, 3, 14]))]
    text = json.dumps(
        {"Records": records},
        ensure_ascii=rng.random() < 0.5,
        indent=rng.choice([None, 2]),
    )
    corrupt_variants = [
        "",
        " ",
        "null",
        '"Records"',
        f"[{text}]",
        text[:-1],
        text[:-2],
        text + text,
        text + "]",
        "﻿" + text,
    ]
    corrupt_variants += [
        '{"Records":null}',
        '{"Records":{}}',
        '{"Records":"[]"}',
        '{"records":[]}',
        "{'Records':[]}",
    ]
    return rng.choice(corrupt_variants) if rng.random() < 0.25 else text


def _generate_object_key(rng: _RandomDataGenerator, file_index: int) -> str:
    nonstandard_prefixes = ["AWSLogs/02/Trail-Digest/x", "manual", f"/{FOLDER}"]
    prefix = rng.choice(
        [FOLDER] * 6 + ["AWSLogs/02/Trail/eu-ridge-1"] * 3 + nonstandard_prefixes
    )
    date_paths = [
        f"2025/{day}"
        for day in (
            "07/24",
            "07/25",
            "07/26",
            "07/27",
            "07/31",
            "08/01",
            "08/03",
            "08/04",
        )
    ]
    date_path = rng.choice(
        date_paths * 3
        + [
            "2025/7/26",
            "2025/02/30",
            "2025/07/25/retry",
            "2025/07/260",
            "2025/07/25/2025/07/26",
        ]
    )
    nonstandard_names = [
        f"{file_index}.gz",
        f".{file_index}.json.gz",
        f"{file_index} é+%41.json.gz",
        f"{file_index}.gz.json.gz",
        f"{file_index}.json.gz\n",
    ]
    return f"{prefix}/{date_path}/" + rng.choice(
        [f"{file_index}.json.gz"] * 15
        + nonstandard_names
        + [f"{file_index}/", f"a..{file_index}.gz"]
    )


def _generate_download_bytes(rng: _RandomDataGenerator, text: str) -> bytes:
    valid_gzip = zipped(text)
    bad_checksum_gzip = valid_gzip[:-8] + bytes(4) + valid_gzip[-4:]
    multi_member_gzip = zipped(text.encode()[:7]) + zipped(text.encode()[7:])
    edge_cases = [
        valid_gzip[:-1],
        bad_checksum_gzip,
        text.encode(),
        b"",
        zipped(b'{"Records":["\xff"]}'),
        multi_member_gzip,
        valid_gzip + b"junk",
    ]
    return rng.choice(edge_cases) if rng.random() < 0.2 else valid_gzip


def _generate_archive_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    listing, raw_files, processed_files = [], [], []
    for file_index in range(260):
        key = _generate_object_key(rng, file_index)
        text = _generate_log_text(rng)
        last_modified = rng.instant()
        gz_bytes = _generate_download_bytes(rng, text)
        expected_sha256 = hashlib.sha256(zipped(text)).hexdigest()
        download_delay = rng.choice(
            [
                timedelta(0),
                timedelta(minutes=3),
                timedelta(days=1),
                timedelta(days=1) + ONE_MICROSECOND,
                -ONE_MICROSECOND,
            ]
        )
        if rng.random() < 0.93:
            checksum = rng.maybe([expected_sha256, expected_sha256.upper()], 0.3)
            etag = rng.choice(['"abc"', '""a"b""', ""])
            listing.append(
                {
                    "object_key": key,
                    "size_bytes": len(zipped(text)),
                    "etag": etag,
                    "last_modified": last_modified,
                    "checksum_sha256": checksum,
                }
            )
        if rng.random() < 0.88:
            raw_files.append(
                {
                    "file_path": key,
                    "gz_bytes": gz_bytes,
                    "modified_at": last_modified + download_delay,
                }
            )
        if rng.random() < 0.8 and "/08/0" not in key:
            path = key.replace(".gz", ".json") + rng.choice([""] * 15 + [".tmp"])
            processed_files.append(
                {"file_path": path, "json_text": text, "modified_at": last_modified}
            )
    for key in ("", "x" * 1025, "a/" + "n" * 256, "😀" * 1024, "a\x1fb"):
        listing.append(
            {
                "object_key": key,
                "size_bytes": 0,
                "etag": '"0"',
                "last_modified": parse_utc("2025-07-25"),
            }
        )
    return {
        "store_listing": listing,
        "raw_files": raw_files,
        "processed_files": processed_files,
    }


def _generate_fetch_requests(rng: _RandomDataGenerator) -> list[dict]:
    dates = ["2025/07/25", "2025-07-26", "2025/08/03", "2025-07-20"] * 4
    dates += ["2025/7/26", "2025-07/26", "2025/02/30", "soon"]
    buckets = ["arn:aws:s3:::audit-archive-example"] * 4 + [
        "audit-archive-example",
        "a:::b:::other",
        "",
    ]
    prefixes = [
        FOLDER,
        FOLDER,
        f"{FOLDER}/",
        f"{FOLDER}/2025/07/25",
        "manual",
        "AWSLogs",
        "",
    ]
    return [
        {
            "fetch_id": fetch_id,
            "bucket_arn": rng.choice(buckets),
            "key_prefix": rng.choice(prefixes),
            "start_date": rng.choice(dates),
            "end_date": rng.maybe([*dates, ""]),
        }
        for fetch_id in range(150)
    ]


def _generate_watch_indicators(rng: _RandomDataGenerator) -> list[dict]:
    values_by_kind = {
        "ip": ADDRESSES,
        "access_key": [*KEYS[1:6], "unused"],
        "user_name": USERS,
        "role_name": ["deploy_bot"],
        "domain": ADDRESSES,
    }
    rows = [
        {"indicator_id": 0, "indicator_kind": "access_key", "indicator_text": "CHAIN2"}
    ]
    for indicator_id, kind in enumerate(
        rng.choices(list(values_by_kind), k=70), start=1
    ):
        validity_period = {
            column: rng.maybe([rng.instant()], 0.4)
            for column in ("valid_from", "valid_to")
        }
        rows.append(
            {
                "indicator_id": indicator_id,
                "indicator_kind": rng.maybe([kind]),
                "indicator_text": rng.maybe(values_by_kind[kind]),
                **validity_period,
            },
        )
    return rows


def _make_hunt_rules() -> list[dict]:
    conditions = [
        ("logins", "event_name", "contains", "Login"),
        ("logins", "event_name", "equals", "ConsoleLogin"),
        ("logins", "source_ip_address", "equals", "10.0.0.5"),
        ("literal", "event_name", "contains", "Get%"),
        ("literal", "user_agent", "contains", "\\"),
        ("literal", "user_agent", "contains", "\r\nforged\t"),
        ("vault", "request_parameters", "contains", '"payroll-vault"'),
        ("it's odd", "user_agent", "contains", "😀😀"),
        ("regions", "aws_region", "equals", "af-dune"),
        ("unfinished", "event_name", "contains", ""),
        ("unfinished", "event_name", "contains", None),
        ("unfinished", "event_id", "contains", "e"),
        ("unfinished", "event_name", None, "Get"),
    ]
    columns = TABLE_SCHEMAS["hunt_rules"].names
    return [
        dict(zip(columns, (index, *condition)))
        for index, condition in enumerate(conditions)
    ]


def _generate_triage_labels(rng: _RandomDataGenerator) -> list[dict]:
    return [
        {
            "label_id": label_id,
            "event_id": f"e{rng.randrange(3000)}",
            "is_malicious": rng.maybe([True, False]),
            "labelled_at": rng.instant(),
        }
        for label_id in range(200)
    ]


def _generate_signin_records(rng: _RandomDataGenerator) -> list[dict]:
    return [
        {
            "event_id": rng.maybe(["s1", "s2"]),
            "event_name": rng.maybe(["ConsoleLogin", "ConsoleLogin", "CheckMfa"]),
            "event_time": rng.maybe([rng.instant()]),
            "source_ip_address": rng.maybe(ADDRESSES),
            "user_identity": rng.spoil({"userName": rng.maybe(USERS)}),
            "response_elements": rng.spoil(
                {
                    "ConsoleLogin": rng.maybe(
                        ["Failure", "Failure", "Success", "failure"]
                    )
                }
            ),
            "delivered_at": rng.instant(),
        }
        for _ in range(900)
    ]


def make_digest_file_row(
    path: str,
    logs: dict[str, bytes],
    previous_digest: dict | None = None,
    sealed: bool = False,
) -> dict:
    """Build a digest_files row that records the SHA-256 hashes of `logs` and `previous_digest`."""

    def sha256_hex(content: bytes) -> str:
        return hashlib.sha256(content).hexdigest().upper()

    document = {
        "logFiles": [
            {"s3Object": key, "hashValue": sha256_hex(content)}
            for key, content in logs.items()
        ],
        "previousDigestS3Object": previous_digest and previous_digest["file_path"],
        "previousDigestHashValue": previous_digest
        and sha256_hex(previous_digest["gz_bytes"]),
    }
    gz_bytes = zipped(json.dumps(document))
    return {
        "file_path": path,
        "gz_bytes": gz_bytes,
        "sealed_sha256": sha256_hex(gz_bytes) if sealed else None,
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    return {
        "audit_records": _generate_audit_records(rng),
        **_generate_archive_tables(rng),
        "fetch_requests": _generate_fetch_requests(rng),
        "watch_indicators": _generate_watch_indicators(rng),
        "hunt_rules": _make_hunt_rules(),
        "triage_labels": _generate_triage_labels(rng),
        "signin_records": _generate_signin_records(rng),
        "digest_files": [
            make_digest_file_row("only.json.gz", {"gone.json.gz": b""}, sealed=True)
        ],
    }
