"""Tests that streaming jobs match batch results across micro-batches, restarts and replays. Crashes are simulated."""

import os
import random
import re
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from auditloom.functions.events import DATA_READ_ACTIONS, ESCALATION_ACTIONS
from auditloom.plans import queries as plans
from auditloom.sinks.loads import UpsertedTable
from auditloom.sources import landed
from auditloom.streaming import files, inputs, monitors
from auditloom.streaming import queries as streaming
from tests import by_hand
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import (
    FOLDER,
    create_arrow_table,
    parse_utc,
    make_audit_record,
    serialize_log_records,
    make_log_record,
    read_rows,
    write_tables,
    write_tree,
    zipped,
)


def write_batch_files(
    data_dir: Path, table_name: str, *batches: list[dict], days_back: int = 0
) -> None:
    """Append one Parquet file per batch to a table, with increasing modification times backdated by `days_back`."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    for rows in batches:
        file_index = len(list(table_dir.iterdir()))
        pq.write_table(
            create_arrow_table(table_name, rows), table_dir / f"{file_index}.parquet"
        )
        os.utime(
            table_dir / f"{file_index}.parquet",
            (1_750_000_000 + file_index - 86_400 * days_back,) * 2,
        )


def delete_last_checkpoint_commits(output_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash right after the sink's last write."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def split_into_ordered_batches(
    rows: list[dict], column: str, num_batches: int
) -> list[list[dict]]:
    """Split rows into batches ordered by `column`, keeping equal values in the same batch."""
    values = sorted({row[column] for row in rows})
    batch_id_by_value = {
        value: index * num_batches // len(values) for index, value in enumerate(values)
    }
    return [
        [row for row in rows if batch_id_by_value[row[column]] == batch_id]
        for batch_id in range(num_batches)
    ]


def split_into_shuffled_batches(rows: list[dict], num_batches: int) -> list[list[dict]]:
    rows = random.Random(0).sample(rows, len(rows))
    return [rows[batch_id::num_batches] for batch_id in range(num_batches)]


@pytest.mark.parametrize(
    ("query", "needs_order"),
    [
        (streaming.stream_hourly_timeline, True),
        (streaming.stream_security_alerts, True),
        (streaming.stream_anomalous_sources, False),
        (streaming.stream_user_activity, False),
        (streaming.stream_watch_list_hits, False),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_record_streams_match_sql_after_restart_and_replay(
    spark, awkward_tables, awkward_dir, tmp_path, query, needs_order
):
    records = awkward_tables["audit_records"]
    output_dir = tmp_path / "out"
    batches = (
        split_into_ordered_batches(records, "delivered_at", 4)
        if needs_order
        else split_into_shuffled_batches(records, 4)
    )
    data_dir = write_tables(
        tmp_path, watch_indicators=awkward_tables["watch_indicators"]
    )

    write_batch_files(tmp_path, "audit_records", *batches[:2])
    assert_matches_sql(
        query(spark, data_dir, str(output_dir), files_per_batch=1), query, data_dir
    )
    delete_last_checkpoint_commits(output_dir)
    write_batch_files(tmp_path, "audit_records", *batches[2:], days_back=30)
    assert_matches_sql(
        query(spark, data_dir, str(output_dir), files_per_batch=1), query, awkward_dir
    )

    if query is streaming.stream_hourly_timeline:
        late_records = [
            row
            for row in records
            if row["event_time"]
            and (row["delivered_at"] - row["event_time"]).total_seconds() > 86_400
        ]
        assert (
            spark.read.parquet(str(output_dir / "late_records")).count()
            == len(late_records)
            > 0
        )


def test_source_ip_is_emitted_in_batch_that_crosses_threshold(spark, tmp_path):
    for regions, expected in ((["a", "b"], []), (["c"], [(3, 3)]), (["c"], [(4, 3)])):
        write_batch_files(
            tmp_path,
            "audit_records",
            [make_audit_record(aws_region=region) for region in regions],
        )
        anomalies_df = streaming.stream_anomalous_sources(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        assert_same_rows(
            anomalies_df.select("event_count", "regions_accessed"), expected
        )


def test_running_stream_updates_output_table(spark, tmp_path):
    write_batch_files(
        tmp_path,
        "audit_records",
        [make_audit_record(identity={"userName": "ann"}, source_ip_address="new")],
    )
    output_dir = str(tmp_path / "out")
    query = monitors.start_user_activity(
        inputs.stream_table(spark, str(tmp_path), "audit_records"),
        output_dir,
        "1 second",
    )
    try:
        query.processAllAvailable()
        write_batch_files(
            tmp_path,
            "audit_records",
            [
                make_audit_record(
                    "2025-07-01 00:00", {"userName": "ann"}, source_ip_address="a-older"
                )
            ],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        monitors.open_users_table(spark, output_dir)
        .read()
        .select("total_events", "last_ip"),
        [(2, "new")],
    )


def get_landing_outcomes(raw_files: list[dict]) -> list[tuple]:
    outcomes = []
    for row in raw_files:
        if row["file_path"].endswith(".gz"):
            records = by_hand.parse_records(by_hand.unzipped(row["gz_bytes"]))
            event_times = [
                by_hand.instant(record.get("eventTime"))
                for record in records or []
                if isinstance(record, dict)
            ]
            status = "quarantined" if records is None else "landed"
            outcomes.append(
                (
                    row["file_path"],
                    status,
                    len(event_times),
                    max(filter(None, event_times), default=None),
                )
            )
    return outcomes


def test_landing_single_batch(spark, data_dir):
    assert_same_rows(
        streaming.stream_land_log_files(spark, data_dir),
        get_landing_outcomes(read_rows(data_dir, "raw_files")),
    )


def test_landing_multiple_batches_with_restart_and_replay(
    spark, awkward_tables, tmp_path
):
    batches = split_into_shuffled_batches(awkward_tables["raw_files"], 3)
    output_dir = tmp_path / "out"
    write_batch_files(tmp_path, "raw_files", *batches[:2])
    streaming.stream_land_log_files(
        spark, str(tmp_path), str(output_dir), files_per_batch=1
    )
    delete_last_checkpoint_commits(output_dir)
    write_batch_files(tmp_path, "raw_files", batches[2], days_back=30)
    outcomes_df = streaming.stream_land_log_files(
        spark, str(tmp_path), str(output_dir), files_per_batch=1
    )
    assert_same_rows(outcomes_df, get_landing_outcomes(awkward_tables["raw_files"]))


def test_streaming_landing_ingests_entire_directory_and_matches_batch_job(
    spark, tmp_path
):
    content = zipped(serialize_log_records(make_log_record()))
    expected = []
    for names in ["a", "b c+%41"], ["_under", ".dot/hidden", "old", "empty"]:
        for name in names:
            path = f"{FOLDER}/2025/07/25/{name}.json.gz"
            write_tree(tmp_path / "raw", {path: b"" if name == "empty" else content})
            os.utime(tmp_path / "raw" / path, (1e9, 1e9) if name == "old" else None)
            outcome = (
                ("quarantined", 0, None)
                if name == "empty"
                else ("landed", 1, parse_utc("2025-07-25 12:00"))
            )
            expected.append((path, *outcome))
        assert_same_rows(
            streaming.stream_land_log_files(
                spark, str(tmp_path), str(tmp_path / "stream"), 3
            ),
            expected,
        )
    plans.land_events_by_day(spark, str(tmp_path), str(tmp_path / "batch"))
    assert_same_rows(
        *(
            landed.open_table(spark, str(tmp_path / job)).read()
            for job in ("stream", "batch")
        )
    )


def test_running_stream_discovers_new_files(spark, tmp_path):
    root = write_tree(
        tmp_path / "logs", {"a.gz": zipped(serialize_log_records(make_log_record()))}
    )
    output_dir = str(tmp_path / "out")
    watcher = inputs.DirectoryWatcher(
        spark, root, inputs.get_journal_path(output_dir, "landing")
    )
    active_queries = files.start_landing(
        watcher.stream(), output_dir, "1 second"
    ), watcher.arrivals.keep_refreshing("2 seconds")
    try:
        write_tree(tmp_path / "logs", {".b.gz": b""})
        deadline = time.monotonic() + 120
        while landed.read_ledger(landed.open_table(spark, output_dir)).count() < 2:
            assert time.monotonic() < deadline and all(
                query.isActive for query in active_queries
            )
            time.sleep(0.5)
    finally:
        for query in active_queries:
            query.stop()


def file_alerts(raw_files: list[dict]) -> list[tuple]:
    alerts = {}
    for row in sorted(
        raw_files, key=lambda row: (row["modified_at"], row["file_path"])
    ):
        records = (
            by_hand.parse_records(by_hand.unzipped(row["gz_bytes"]))
            if row["file_path"].endswith(".gz")
            else None
        )
        for record in records or []:
            event_id, event_name = by_hand.get_nested_value(
                record, "eventID"
            ), by_hand.get_nested_value(record, "eventName")
            error_codes = by_hand.get_nested_value(
                record, "errorCode"
            ), by_hand.get_nested_value(record, "responseElements", "errorCode")
            rules = {
                "privilege_escalation": event_name in ESCALATION_ACTIONS,
                "data_exfiltration": event_name in DATA_READ_ACTIONS,
                "refused_call": error_codes != (None, None),
            }
            for rule in (
                rule
                for rule, is_match in rules.items()
                if is_match and event_id is not None
            ):
                alerts.setdefault(
                    (event_id, rule), (row["modified_at"], row["file_path"])
                )
    return [(*key, *file_metadata) for key, file_metadata in alerts.items()]


def test_monitoring_single_batch(spark, data_dir):
    assert_same_rows(
        streaming.monitor_log_files(spark, data_dir),
        file_alerts(read_rows(data_dir, "raw_files")),
    )


def test_monitoring_multiple_batches_with_restart_and_replay(
    spark, sample_dir, tmp_path
):
    raw_files = read_rows(sample_dir, "raw_files")
    output_dir = tmp_path / "out"
    first_batch, second_batch = split_into_ordered_batches(raw_files, "modified_at", 2)
    write_batch_files(tmp_path, "raw_files", first_batch)
    streaming.monitor_log_files(spark, str(tmp_path), str(output_dir))
    delete_last_checkpoint_commits(output_dir)
    write_batch_files(tmp_path, "raw_files", second_batch, days_back=30)
    assert_same_rows(
        streaming.monitor_log_files(spark, str(tmp_path), str(output_dir)),
        file_alerts(raw_files),
    )


def test_key_pending_across_restart_is_reconciled_exactly_once(spark, tmp_path):
    object_key = f"{FOLDER}/2025/07/25/a.json.gz"
    output_dir = str(tmp_path / "out")
    write_batch_files(
        tmp_path,
        "store_listing",
        [
            {
                "object_key": object_key,
                "size_bytes": 1,
                "last_modified": parse_utc("2025-07-25 12:00"),
            }
        ],
    )
    write_batch_files(tmp_path, "raw_files", [])
    assert (
        streaming.stream_download_reconciliation(
            spark, str(tmp_path), output_dir
        ).collect()
        == []
    )
    write_batch_files(
        tmp_path,
        "raw_files",
        [
            {
                "file_path": object_key,
                "gz_bytes": b"x",
                "modified_at": parse_utc("2025-07-26 12:00"),
            }
        ],
    )
    reconciliation_df = streaming.stream_download_reconciliation(
        spark, str(tmp_path), output_dir, streams_ended=True
    )
    assert_same_rows(reconciliation_df, [(object_key, "ok", 86_400)])


def test_upsert_table_appends_changes_and_compacts_periodically(spark, tmp_path):
    rows = [("ann", 1), ("bob", 1), ("ann", 2), ("cat", 1)]
    schema = StructType.fromDDL("name string, total int")
    table = UpsertedTable(
        spark, str(tmp_path), schema, key="name", version="total", whole_every=2
    )
    for load_id, row in enumerate(rows):
        table.write(spark.createDataFrame([row], schema), load_id)
    assert [table.read_loads([load_id]).count() for load_id in range(4)] == [1, 1, 2, 1]
    assert_same_rows(table.read(), rows[1:])
    assert {re.search(r"load=(\d)", path)[1] for path in table.read().inputFiles()} == {
        "2",
        "3",
    }


@pytest.mark.parametrize("ahead", ["store_listing", "raw_files"])
def test_reconciliation_with_either_stream_ahead(
    spark, awkward_tables, awkward_dir, tmp_path, ahead
):
    query = streaming.stream_download_reconciliation
    output_dir = tmp_path / "out"
    timestamp_columns = {"store_listing": "last_modified", "raw_files": "modified_at"}
    batches = {
        table_name: split_into_ordered_batches(awkward_tables[table_name], column, 3)
        for table_name, column in timestamp_columns.items()
    }
    for table_name in batches:
        write_batch_files(
            tmp_path,
            table_name,
            *batches[table_name][: 3 if table_name == ahead else 1],
        )
    query(spark, str(tmp_path), str(output_dir), files_per_batch=1)
    delete_last_checkpoint_commits(output_dir)
    for table_name in batches.keys() - {ahead}:
        write_batch_files(tmp_path, table_name, *batches[table_name][1:], days_back=30)
    reconciliation_df = query(
        spark, str(tmp_path), str(output_dir), files_per_batch=1, streams_ended=True
    )
    assert_matches_sql(reconciliation_df, query, awkward_dir)
    # Downloads must be marked overdue as the watermark advances, not only when the streams end.
    assert (
        files.open_verdicts_table(spark, str(output_dir))
        .read()
        .filter("status = 'overdue'")
        .count()
        > 0
    )


def test_streaming_and_batch_jobs_cannot_share_output_table(spark, tmp_path):
    data_dir = write_tree(
        tmp_path, {"raw/a.json.gz": zipped(serialize_log_records(make_log_record()))}
    )
    jobs = [plans.land_events_by_day, streaming.stream_land_log_files]
    for first_job, second_job in (jobs, jobs[::-1]):
        output_dir = str(tmp_path / first_job.__name__)
        first_job(spark, data_dir, output_dir)
        with pytest.raises(FileExistsError):
            second_job(spark, data_dir, output_dir)
        assert landed.events(landed.open_table(spark, output_dir)).count() == 1


def test_uses_rocksdb_state_store_without_leaking_session_config(
    spark, awkward_dir, tmp_path
):
    streaming.stream_anomalous_sources(spark, awkward_dir, str(tmp_path))
    assert (
        "RocksDB"
        in (
            tmp_path / "checkpoints" / "anomalous_sources" / "offsets" / "0"
        ).read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
