"""Small cases with hand-computed results, mostly at boundary values. All names and API calls are synthetic."""

import json
from datetime import date, timedelta

import pytest

from auditloom.archive import queries as archive
from auditloom.investigations import queries as investigations
from auditloom.models import queries as models
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import (
    FOLDER,
    parse_utc,
    make_audit_record,
    serialize_log_records,
    make_log_record,
    write_tables,
)

NOON = parse_utc("2025-07-25 12:00")
DAY = date(2025, 7, 25)
JUST = 1e-6
ERROR_RESPONSE = json.dumps({"errorCode": ""})


def after(seconds: float):
    return NOON + timedelta(seconds=seconds)


def act(
    seconds: float, name: str = "Get", identity: dict | None = None, **columns
) -> dict:
    return make_audit_record(
        str(after(seconds)), identity or {"userName": "ann"}, event_name=name, **columns
    )


def make_login_event(
    seconds: float, outcome: str, address: str, user: str = "ann"
) -> dict:
    response = json.dumps({"ConsoleLogin": outcome})
    return act(
        seconds,
        "ConsoleLogin",
        {"userName": user},
        source_ip_address=address,
        response_elements=response,
    )


def make_bucket_event(
    seconds: float, name: str, bucket: str | None, principals=None, **columns
) -> dict:
    statements = [
        {"Effect": "Allow", "Principal": principal} for principal in principals or []
    ]
    request = {
        "bucketName": bucket,
        "bucketPolicy": {
            "Statement": [*statements, {"Effect": "Deny", "Principal": "x"}]
        },
    }
    return act(seconds, name, request_parameters=json.dumps(request), **columns)


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(
        query, records: list[dict], expected: list[tuple], *query_args
    ) -> None:
        assert_same_rows(
            query(spark, write_tables(tmp_path, audit_records=records), *query_args),
            expected,
        )

    return assert_query_result


def test_login_burst_requires_five_distinct_failures_within_600_seconds(check):
    failures = {
        "edge": [-600, -3, -2, -1, 0],
        "early": [-600 - JUST, -3, -2, -1, 0],
        "repeat": [-3, -3, -2, -1, 0],
    }
    records = [
        make_login_event(offset, "Failure", address)
        for address, offsets in failures.items()
        for offset in offsets
    ]
    records += [make_login_event(0, "Success", address) for address in failures]
    check(investigations.login_bursts, records, [("edge", NOON, 5, after(-600))])


def test_sessions_split_on_gaps_over_1800_seconds(check):
    expected = [
        ("ann", NOON, after(1800), 2, 0, 2),
        ("ann", after(3600 + JUST), after(3600 + JUST), 1, 0, 1),
    ]
    check(
        investigations.user_sessions,
        [act(0), act(1800, "Put"), act(3600 + JUST)],
        expected,
    )


def test_counts_reads_strictly_after_escalation_within_one_hour(check):
    records = [
        act(0, "AssumeRole"),
        *(act(offset, "GetObject") for offset in (0, JUST, 3600, 3600 + JUST)),
    ]
    check(
        investigations.escalation_then_exfiltration,
        records,
        [("ann", NOON, 2, after(JUST), after(3600))],
    )


def test_access_key_is_dormant_after_14_full_days(check):
    dormancy_seconds = 14 * 86_400
    offsets_by_key = {
        "sleeps": [0, dormancy_seconds],
        "naps": [0, dormancy_seconds - JUST],
    }
    records = [
        act(offset, identity={"accessKeyId": key})
        for key, offsets in offsets_by_key.items()
        for offset in offsets
    ]
    check(
        investigations.dormant_keys_reawakened,
        records,
        [("sleeps", NOON, after(dormancy_seconds), 14, None)],
    )


def test_volume_spike_uses_previous_24_hours_as_baseline(check):
    counts = {
        "spike": {-25: 200, -24: 95, 0: 20},
        "level": {-24: 96, 0: 20},
        "few": {0: 19},
    }
    records = [
        act(3600 * hour, recipient_account_id=account)
        for account, hourly_counts in counts.items()
        for hour, count in hourly_counts.items()
        for _ in range(count)
    ]
    check(
        investigations.hourly_volume_spikes,
        records,
        [("spike", NOON, 20, 95, 480 / 95)],
    )


def test_counts_source_ips_per_key_and_clock_hour(check):
    calls = [(0, "a"), (3600 - JUST, "b"), (3600, "c")]
    records = [
        act(offset, identity={"accessKeyId": "K"}, source_ip_address=address)
        for offset, address in calls
    ]
    check(investigations.keys_used_from_many_addresses, records, [("K", NOON, 2, 0, 2)])


def test_password_spraying_requires_five_usernames_in_one_day(check):
    records = [
        make_login_event(0, "Failure", address, user)
        for address in ("five", "four")
        for user in "abcdd"
    ]
    records += [
        make_login_event(0, "Failure", "four", ""),
        make_login_event(43_200, "Failure", "four", "e"),
        make_login_event(60, "Failure", "five"),
    ]
    successes = {"a": JUST, "b": 0, "c": 43_200, "z": 9}
    records += [
        make_login_event(offset, "Success", "five", user)
        for user, offset in successes.items()
    ]
    check(
        investigations.password_spraying,
        records,
        [("five", DAY, 5, 5, NOON, after(60), 1)],
    )


def test_bucket_exposure_ends_when_policy_omits_grantee(spark, check, tmp_path):
    policies = [
        (0, ["*", "own", {"a": 1}]),
        (10, ["*"]),
        (10, ["other"]),
        (7200, ["other"]),
        (9000, ["*", "other"]),
    ]
    records = [
        make_bucket_event(
            offset, "PutBucketPolicy", "b", principals, recipient_account_id="own"
        )
        for offset, principals in policies
    ]
    records += [
        make_bucket_event(5, name, "b", response_elements=ERROR_RESPONSE)
        for name in ("PutBucketPolicy", "GetObject")
    ]
    records += [
        make_bucket_event(offset, "GetObject", "b")
        for offset in (-JUST, 0, 4000, 4000, 7200, 99_000)
    ]
    expected = [
        ("b", "*", NOON, after(7200), 3),
        ("b", "*", after(9000), None, 1),
        ("b", "other", after(10), None, 4),
    ]
    query = investigations.bucket_exposure_periods
    check(query, records, expected)
    assert_matches_sql(query(spark, tmp_path), query, tmp_path)


def test_actions_on_same_buckets_share_policy_statement(spark, check, tmp_path):
    role = {
        "type": "AssumedRole",
        "arn": "session",
        "sessionContext": {"sessionIssuer": {"arn": "role"}},
    }
    calls = [
        ("Get", "b"),
        ("Get", "a"),
        ("Put", "a"),
        ("Put", "b"),
        ("List", "a"),
        ("List", None),
    ]
    records = [
        make_bucket_event(offset, *call, identity=role, event_source="store.x")
        for offset, call in enumerate(calls)
    ]
    records += [
        {**records[0], "event_name": "Delete", "response_elements": ERROR_RESPONSE},
        act(0, event_source="nobody"),
    ]
    expected = [
        ("role", "store.x", "a,b", "Get,Put", 4, after(3)),
        ("role", "store.x", "*", "List", 2, after(5)),
    ]
    for _ in range(2):
        check(investigations.least_privilege_policies, records, expected, str(tmp_path))
    [document] = spark.read.text(f"{tmp_path}/policies").collect()
    assert json.loads(document.value)["policy"]["Statement"] == [
        {
            "Effect": "Allow",
            "Action": ["store:Get", "store:Put"],
            "Resource": ["a", "b"],
        },
        {"Effect": "Allow", "Action": ["store:List"], "Resource": ["*"]},
    ]


def test_service_trends(check):
    calls = [
        ("old", -129_600 - JUST),
        ("old", -129_600),
        ("old", -43_200 - JUST),
        ("old", -43_200),
        ("new", 0),
    ]
    records = [
        act(offset, event_source=service)
        for service, offset in [*calls, ("new", 43_200)]
    ]
    check(
        investigations.service_trends,
        records,
        [("old", 1, 2, 0.5), ("new", 1, 0, None)],
        "2025-07-25",
        "2025-07-25",
    )


def test_request_parameter_profile(check):
    requests = ['{"a":1,"b":{"inner":2}}', '{"a":null}', '{"cut":', "[1]"]
    records = [
        act(offset, request_parameters=request)
        for offset, request in enumerate(requests)
    ]
    expected = [
        (None, "Get", "a", 2, NOON, after(1)),
        (None, "Get", "b", 1, NOON, NOON),
    ]
    check(investigations.request_parameter_profile, records, expected)


def test_root_account_activity(check):
    names = ["ConsoleLogin", "CreateUser", "ListUsers"]
    records = [
        act(offset, name, {"type": "Root"}, source_ip_address=name[0])
        for offset, name in enumerate(names)
    ]
    records.append(act(9, identity={"type": "IAMUser", "userName": "Root"}))
    check(
        investigations.root_account_activity,
        records,
        [(None, 3, 1, 1, 2, NOON, after(2))],
    )


def test_roles_without_mfa(check):
    def make_session_identity(role: str, mfa) -> dict:
        context = {
            "sessionIssuer": {"userName": role},
            "attributes": {"mfaAuthenticated": mfa},
        }
        return {"accountId": "1", "accessKeyId": "K", "sessionContext": context}

    sessions = [
        ("lax", "false"),
        ("lax", False),
        ("lax", "true"),
        ("strict", "true"),
        ("unknown", None),
    ]
    records = [
        act(offset, identity=make_session_identity(*session))
        for offset, session in enumerate(sessions)
    ]
    check(investigations.roles_without_mfa, records, [("1", "lax", 3, 2, 1, after(1))])


def test_permission_probing_requires_five_denied_actions_in_one_clock_hour(check):
    users = "ann", "bob"
    records = [
        act(0, name, {"userName": user}, response_elements=ERROR_RESPONSE)
        for user in users
        for name in "ABCDD"
    ]
    records += [
        act(3600 - JUST, "E", response_elements=ERROR_RESPONSE),
        act(0, "F", {"userName": "bob"}),
    ]
    records.append(
        act(3600, "E", {"userName": "bob"}, response_elements=ERROR_RESPONSE)
    )
    check(investigations.permission_probing, records, [(None, "ann", NOON, 6, 5, 0)])


def test_logging_changes_count_other_calls_by_same_caller_within_one_hour(check):
    records = [act(0, "StopLogging"), act(1, identity={"userName": "bob"})]
    records += map(act, (-3600 - JUST, -3600, 3600, 3600 + JUST))
    records = [{**record, "recipient_account_id": "1"} for record in records] + [
        act(2, recipient_account_id="2")
    ]
    check(
        investigations.logging_changes,
        records,
        [("1", "ann", NOON, 2, after(-3600), after(3600))],
    )


def test_archive_event_count_and_duplicate_log_files(spark, tmp_path):
    log_json = serialize_log_records(make_log_record(), 7)
    texts = {
        "b.json": log_json,
        "a.json": log_json,
        "c.tmp": log_json,
        "d.json": serialize_log_records(),
        "e.json": serialize_log_records(),
        "f.json": log_json[:-1],
    }
    rows = [{"file_path": path, "json_text": text} for path, text in texts.items()]
    data_dir = write_tables(tmp_path, processed_files=rows)
    assert_same_rows(archive.archive_event_count(spark, data_dir), [(5, 1, 4)])
    assert_same_rows(
        archive.duplicate_log_files(spark, data_dir), [("b.json", "a.json", 2)]
    )


def test_fetch_request_progress(spark, tmp_path):
    keys = [
        f"{FOLDER}/2025/07/{name}.json.gz"
        for name in ("25/a", "26/b", "26/c", "26/d", "27/e")
    ]
    texts = {keys[0]: serialize_log_records(), keys[1]: "cut"}
    requests = [
        ("logs", "2025/07/25", None),
        ("logs", "2025-07-25", "2025-07-26"),
        ("other", "2025-07-25", None),
    ]
    data_dir = write_tables(
        tmp_path,
        store_listing=[{"object_key": key, "size_bytes": 0} for key in keys],
        raw_files=[{"file_path": key, "gz_bytes": b""} for key in keys[:3]],
        processed_files=[
            {"file_path": key.replace(".gz", ".json"), "json_text": text}
            for key, text in texts.items()
        ],
        fetch_requests=[
            {
                "fetch_id": fetch_id,
                "bucket_arn": bucket,
                "key_prefix": FOLDER,
                "start_date": start,
                "end_date": end,
            }
            for fetch_id, (bucket, start, end) in enumerate(requests)
        ],
    )
    expected = [
        (0, 1, 1, 1, 1, 100.0, "SUCCESS"),
        (1, 4, 3, 2, 1, 50.0, "PARTIAL_SUCCESS"),
    ]
    assert_same_rows(archive.fetch_request_progress(spark, data_dir, "logs"), expected)


@pytest.mark.parametrize(
    ("query", "names"),
    [
        (investigations.failed_logins, ["AuthorizeIngress", "ConsoleLogin", None]),
        (investigations.privilege_escalation, ["PutRolePolicy"]),
        (investigations.resource_creation, ["CreateLaunchTemplate", "GetJobRun"]),
        (investigations.configuration_changes, ["ListChangeSets", "PutRolePolicy"]),
        (investigations.data_exfiltration, ["GetObject", "GetObject"]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_event_filters_select_expected_actions(spark, tmp_path, query, names):
    actions = "AuthorizeIngress ConsoleLogin PutRolePolicy CreateLaunchTemplate GetJobRun ListChangeSets GetObject"
    records = [
        act(0, name)
        for name in f"{actions} GetObject getobject GetObjectAcl ResetCredential".split()
    ]
    data_dir = write_tables(
        tmp_path,
        audit_records=[
            *records,
            act(0, None),
            act(0, None, response_elements=ERROR_RESPONSE),
        ],
    )
    assert_same_rows(
        query(spark, data_dir).select("event_name"), [(name,) for name in names]
    )


def test_aggregations_and_thresholds(check):
    records = [
        act(0, "Common", source_ip_address=address)
        for address in ["busy"] * 101 + ["calm"] * 100
    ]
    records += [
        act(1, "Five", {"userName": ""}, source_ip_address="roams", aws_region=region)
        for region in "aabbc"
    ]
    records += [
        act(
            3600, "Four", {"type": "Root"}, source_ip_address="stays", aws_region=region
        )
        for region in "aabb"
    ]
    check(investigations.unusual_api_calls, records, [("Four", 4, 1, 0)])
    check(
        investigations.anomalous_behavior,
        records,
        [("busy", 101, 1, 1, 0), ("roams", 5, 1, 1, 3)],
    )
    check(investigations.service_usage, records, [(None, 210, 3, 2, NOON, after(3600))])
    expected_users = [
        ("ann", None, 201, 1, 2, NOON, NOON),
        ("", None, 5, 1, 1, after(1), after(1)),
    ]
    check(investigations.user_activity, records, expected_users)
    check(
        investigations.top_users_in_range, records, [("Root", None, "N/A", 4, 1)], DAY
    )
    check(
        investigations.hourly_timeline,
        records,
        [(DAY, 12, "12:00", 206, 0), (DAY, 13, "13:00", 4, 0)],
        DAY,
    )


def test_unusual_api_calls_in_range_highlights_five_calls(check):
    records = [act(0, name) for name in [None, *"abcde"]] + [act(-86_400, "a")] * 9
    expected = [(name, 1, 0, 1, name is not None) for name in [None, *"abcde"]]
    check(investigations.unusual_api_calls_in_range, records, expected, DAY)


def test_access_key_and_role_summaries_and_breakdowns(check):
    caller = {"accessKeyId": "a_b", "arn": "role/a_b/1", "userName": "a_b", "type": "T"}
    records = [
        act(offset, name, caller, source_ip_address="ip")
        for offset, name in enumerate("kkjihgfedcba")
    ]
    records += [
        act(0, identity={"accessKeyId": "A_B", "arn": "aXb"}),
        act(-86_400, identity=caller),
    ]
    expected_breakdown = [
        ("action", "k", 2),
        *(("action", name, 1) for name in "abcdefghi"),
        ("source_ip", "ip", 12),
    ]
    for summary_query in investigations.access_key_summary, investigations.role_summary:
        check(summary_query, records, [(12, NOON, after(11), 0, 11, 1)], "a_b", DAY)
    check(investigations.access_key_breakdown, records, expected_breakdown, "a_b", DAY)
    check(
        investigations.role_breakdown,
        records,
        [*expected_breakdown, ("user_type", "T", 12)],
        "a_b",
        DAY,
    )


def test_log_safe_export(check):
    records = [
        act(0, user_agent=agent) for agent in ("a\r\n\x07", "😀" * 500, "😀" * 501)
    ]
    agents = [("a__\x07", True), ("😀" * 500, False), ("😀" * 500, True)]
    check(
        investigations.log_safe_export,
        records,
        [(None, agent, "ann", "None", modified) for agent, modified in agents],
    )


def test_request_search_matches_only_whole_values(check):
    requests = [
        '{"a":[{"b":"\\u0076ault"}]}',
        '["vault","vault"]',
        '{"vault":1}',
        '{"a":"vaults"}',
        '{"a":"vault"',
    ]
    records = [
        act(offset, request_parameters=request)
        for offset, request in enumerate(requests)
    ]
    check(
        investigations.search_request_values,
        records,
        [(None, "Get", None, 2, NOON, after(1))],
        "vault",
    )


def test_policy_grant_periods(check):
    calls = [
        (0, "Detach"),
        (1, "Attach"),
        (2, "Attach"),
        (3, "Detach"),
        (4, "Detach"),
        (4, "Attach"),
        (5, "Attach"),
    ]
    columns = {
        "request_parameters": json.dumps({"userName": "bob", "policyArn": "p"}),
        "recipient_account_id": "1",
    }
    records = [act(offset, f"{verb}UserPolicy", **columns) for offset, verb in calls]
    periods = [(after(1), after(3)), (after(4), after(4)), (after(5), None)]
    check(
        investigations.policy_grant_periods,
        records,
        [("1", "bob", "p", *period) for period in periods],
    )


def test_instance_lifetimes(check):
    def make_instances_json(*instance_ids: str) -> str:
        return json.dumps(
            {
                "instancesSet": {
                    "items": [
                        {"instanceId": instance_id} for instance_id in instance_ids
                    ]
                }
            }
        )

    records = [
        act(0, "RunInstances", response_elements=make_instances_json("ends", "runs"))
    ]
    terminations = {
        -1: make_instances_json("runs"),
        9.9: make_instances_json("ends", "unknown"),
        20: make_instances_json("ends"),
    }
    records += [
        act(offset, "TerminateInstances", request_parameters=request)
        for offset, request in terminations.items()
    ]
    expected = [("ends", None, NOON, after(9.9), 9), ("runs", None, NOON, None, None)]
    check(investigations.instance_lifetimes, records, expected)


def test_access_key_lineage(check, tmp_path):
    def make_assume_role_event(
        offset: int, caller_key: str, issued_key: str, identity_type: str = "User"
    ) -> dict:
        response = json.dumps({"credentials": {"accessKeyId": issued_key}})
        return act(
            offset,
            "AssumeRole",
            {"accessKeyId": caller_key, "type": identity_type},
            response_elements=response,
        )

    chain = [
        make_assume_role_event(0, "A", "B", "AWSAccount"),
        make_assume_role_event(1, "A", "B"),
        make_assume_role_event(2, "B", "C"),
    ]
    expected_sessions = [
        ("B", after(1), "User", *[None] * 3, 1, after(2)),
        ("C", after(2), "User", *[None] * 3, 0, None),
    ]
    check(investigations.attribute_role_sessions, chain, expected_sessions)
    records = [
        *chain,
        make_assume_role_event(3, "Z", "C"),
        make_assume_role_event(4, "X", "Y"),
        make_assume_role_event(5, "Y", "X"),
    ]
    expected_origins = [
        ("B", "A", "A", 1),
        ("C", "B", "A", 2),
        ("X", "Y", None, None),
        ("Y", "X", None, None),
    ]
    check(investigations.trace_key_origins, records, expected_origins)
    write_tables(
        tmp_path,
        watch_indicators=[
            {"indicator_kind": "access_key", "indicator_text": key} for key in "AZ"
        ],
    )
    expected_reachable = [
        ("A", 0, "A", 2, 0),
        ("Z", 0, "Z", 1, 0),
        ("B", 1, "A", 1, 0),
        ("C", 1, "Z", 0, 0),
    ]
    check(investigations.compromise_blast_radius, records, expected_reachable)


def test_shared_ip_links_five_users_but_not_six(check):
    users_by_ip = {"five": "abcde", "two": "ef", "gateway": "abcdeg"}
    records = [
        act(0, "Get", {"userName": user}, source_ip_address=ip)
        for ip in users_by_ip
        for user in users_by_ip[ip]
    ]
    check(
        investigations.linked_user_groups,
        records,
        [*((user, "a", 6) for user in "abcdef"), ("g", "g", 1)],
    )


def test_similar_users_require_50_percent_similarity_and_five_actions(check):
    actions = {"ann": "abcdef", "bob": "abcdgh", "cat": "abcxyz", "few": "abcd"}
    records = [
        act(0, name, {"userName": user}, recipient_account_id="1")
        for user in actions
        for name in actions[user]
    ]
    check(models.similar_users, records, [("ann", "bob", 0.5)])


def test_cross_account_and_redelivered_duplicates(check):
    deliveries = [
        ("both", "e1", "2"),
        ("both", "e2", "1"),
        ("one", "e3", "1"),
        ("one", "e3", None),
        (None, None, "1"),
    ]
    records = [
        act(
            0,
            shared_event_id=shared_id,
            event_id=event_id,
            recipient_account_id=account_id,
        )
        for shared_id, event_id, account_id in deliveries
    ]
    expected_calls = [
        ("both", None, "1,2", 2, NOON, False),
        ("one", None, "1", 1, NOON, True),
    ]
    check(investigations.cross_account_calls, records, expected_calls)
    check(investigations.redelivery_report, records, [("e3", 2, 1, 2, NOON, NOON)])


def test_store_listing_validation(spark, tmp_path):
    keys = [f"{FOLDER}/2025/07/{day}/a.json.gz" for day in (21, 22, 23, 25)]
    requests = [
        ("arn:::logs", "2025/07/22", "2025-07-24"),
        ("logs", "2025-02-30", None),
        ("x", "2025-07-22", ""),
    ]
    data_dir = write_tables(
        tmp_path,
        store_listing=[
            {"object_key": key, "size_bytes": 2} for key in [*keys, "/rooted", "a/.b"]
        ],
        raw_files=[
            {"file_path": key, "gz_bytes": body}
            for key, body in zip([*keys[:2], "x"], [b"12", b"1", b""])
        ],
        processed_files=[
            {"file_path": path, "json_text": "é"}
            for path in (keys[2][:-2] + "json", "y.tmp")
        ],
        fetch_requests=[
            {
                "fetch_id": fetch_id,
                "bucket_arn": bucket,
                "key_prefix": FOLDER,
                "start_date": start,
                "end_date": end,
            }
            for fetch_id, (bucket, start, end) in enumerate(requests)
        ],
    )
    sizes = [(2, "ok"), (1, "size_mismatch"), (None, "missing"), (None, "missing")]
    assert_same_rows(
        archive.verify_download_sizes(spark, data_dir),
        [(k, 2, *size) for k, size in zip(keys, sizes)],
    )
    orphans = [("raw", "x", "x", 0), ("processed", "y.tmp", None, 2)]
    assert_same_rows(archive.orphan_local_files(spark, data_dir), orphans)
    invalid_keys_df = archive.validate_object_keys(spark, data_dir).filter(
        "NOT (key_valid AND name_valid)"
    )
    assert_same_rows(
        invalid_keys_df,
        [("/rooted", "rooted", False, True), ("a/.b", ".b", True, False)],
    )
    coverage_df = archive.coverage_gaps_by_trail(spark, data_dir).drop(
        "account_id", "aws_region"
    )
    assert_same_rows(
        coverage_df,
        [(date(2025, 7, 21), date(2025, 7, 22), 2, 2, 4), (DAY, DAY, 1, 1, 2)],
    )
    rejected = [
        (1, "logs", "bad_date", *[None] * 4),
        (2, "x", "unknown_bucket", *[None] * 4),
    ]
    assert_same_rows(
        archive.plan_fetch_requests(spark, data_dir, "logs"),
        [(0, "logs", "ok", 3, 2, 4, 1), *rejected],
    )


def test_log_file_record_profiling(spark, tmp_path):
    read_event = {
        "eventName": "GetObject",
        "requestParameters": {"bucketName": "b", "key": "k"},
    }
    records = [
        {
            **read_event,
            "eventTime": "2025-07-25T00:30:00+01:00",
            "additionalEventData": {"bytesTransferredOut": 7},
        },
        {
            **read_event,
            "errorCode": "Top",
            "additionalEventData": {"bytesTransferredOut": "7"},
        },
        {
            "eventSource": "s",
            "errorCode": True,
            "responseElements": {"errorCode": ""},
            "eventTime": None,
        },
    ]
    files = [
        {
            "file_path": "2025/7/25/a.json",
            "json_text": serialize_log_records(*records, 7),
        }
    ]
    data_dir = write_tables(tmp_path, processed_files=files)
    assert_same_rows(
        archive.late_events_by_file_day(spark, data_dir),
        [(DAY, 1, 1, 1), (DAY, None, 2, 1)],
    )
    assert_same_rows(
        archive.error_codes_in_files(spark, data_dir),
        [(None, "Top", 1, 1, 0.5), ("s", "", 1, 0, 1.0)],
    )
    expected_reads = [
        ("b", date(2025, 7, 24), None, 1, 1, 7),
        ("b", None, None, 1, 1, 0),
    ]
    assert_same_rows(archive.bytes_read_by_bucket(spark, data_dir), expected_reads)
    drift_df = archive.schema_drift(spark, data_dir).filter("mixed_types")
    assert_same_rows(
        drift_df,
        [
            ("errorCode", json_type, 1, DAY, DAY, True)
            for json_type in ("string", "boolean")
        ],
    )
    expected_metrics = {
        "sample_files": 1,
        "sample_records": 4,
        "inspected_records": 3,
        "estimated_total_events": 4,
        "s": 1,
    }
    profile_df = archive.sampled_structure_profile(spark, data_dir).filter(
        "section_name != 'field'"
    )
    assert dict(profile_df.drop("section_name").collect()) == expected_metrics
