"""Tests for jobs that write tables: landing, merging, compaction and summaries. Crashes and corruption are simulated."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from auditloom import storage
from auditloom.investigations import templates
from auditloom.plans import landing, merging, tables
from auditloom.plans import queries as plans
from auditloom.schema import DECLARED_COLUMNS, DECLARED_FIELDS
from auditloom.sources import landed
from auditloom.sources.data_folder import read_events
from tests import by_hand
from tests.comparing import assert_matches_sql, assert_same_rows, normalize_rows
from tests.made_up import (
    parse_utc,
    make_audit_record,
    serialize_log_records,
    create_df,
    make_log_record,
    read_rows,
    read_tree,
    zipped,
)


def download(path: str, content: bytes, modified_at: str = "2025-07-25") -> dict:
    return {
        "file_path": path,
        "gz_bytes": content,
        "modified_at": parse_utc(modified_at),
    }


def test_landing_matches_per_file_reference_implementation(spark, data_dir, tmp_path):
    events_by_day_region = defaultdict(list)
    expected_quarantined = []
    for row in read_rows(data_dir, "raw_files"):
        if not row["file_path"].endswith(".gz"):
            continue
        records = by_hand.parse_records(by_hand.unzipped(row["gz_bytes"]))
        expected_quarantined += [(row["file_path"], None)] if records is None else []
        for index, record in enumerate(records or []):
            if isinstance(record, dict):
                event_time = by_hand.instant(record.get("eventTime"))
                events_by_day_region[
                    event_time and event_time.date(), record.get("awsRegion")
                ].append((row["file_path"], event_time))
            else:
                expected_quarantined.append((row["file_path"], index))
    expected = []
    for (day, region), events in events_by_day_region.items():
        paths, event_times = zip(*events)
        expected.append(
            (
                day,
                region,
                len(events),
                len(set(paths)),
                day and min(event_times),
                day and max(event_times),
            )
        )

    for _ in range(2):
        assert_same_rows(
            plans.land_events_by_day(spark, data_dir, str(tmp_path)), expected
        )
        quarantine_df = landed.quarantined(landed.open_table(spark, str(tmp_path)))
        assert_same_rows(
            quarantine_df.dropna(subset="reason").select("file_path", "record_index"),
            expected_quarantined,
        )


def test_landing_adds_new_and_repaired_files_and_retries_incomplete_load(
    spark, tmp_path
):
    valid_gzip = zipped(
        serialize_log_records(
            make_log_record(eventName="AssumeRole", userIdentity={"userName": "ann"})
        )
    )
    first_batch = [download("a.gz", valid_gzip), download("b.gz", valid_gzip[:-2])]
    second_batch = [
        download("a.gz", valid_gzip, "2025-07-26"),
        download("b.gz", valid_gzip, "2025-07-26"),
        download("c.gz", valid_gzip),
    ]
    table = landing.land_new_files(
        create_df(spark, "raw_files", first_batch), str(tmp_path)
    )
    landing.land_new_files(create_df(spark, "raw_files", second_batch), str(tmp_path))
    (tmp_path / "landing" / "load=1" / "_SUCCESS").unlink()
    assert_same_rows(landed.events(table).select("file_path"), [("a.gz",)])

    landing.land_new_files(create_df(spark, "raw_files", second_batch), str(tmp_path))
    events_df = landed.events(table)
    assert_same_rows(events_df.select("file_path"), [("a.gz",), ("b.gz",), ("c.gz",)])
    assert {*DECLARED_COLUMNS, "raw_record"} <= set(events_df.columns)
    assert [
        row.user_name for row in templates.privilege_escalation(events_df).collect()
    ] == ["ann"] * 3


def test_clean_and_quarantined_counts_sum_to_total(spark, awkward_dir, tmp_path):
    for _ in range(2):
        quarantined_count = plans.quarantine_bad_records(
            spark, awkward_dir, str(tmp_path)
        ).count()
    clean_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / "records" / f"area={area}"))
        for area in ("clean", "quarantine")
    )
    assert (
        quarantine_df.dropna(subset=["reason", "raw_record"]).count()
        == quarantined_count
        > 0
    )
    assert (
        clean_df.dropna(subset="event_time").count() + quarantined_count
        == plans.flatten_log_files(spark, awkward_dir).count()
    )


def test_merge_is_idempotent_and_independent_of_batch_boundaries(
    spark, awkward_dir, tmp_path
):
    for cutoff_dates in (["2025-07-10", "2025-07-27", "2025-08-02"], ["2025-07-27"]):
        merged_df = plans.merge_late_deliveries(
            spark, awkward_dir, cutoff_dates, str(tmp_path / "-".join(cutoff_dates))
        )
        assert_matches_sql(merged_df, plans.merge_late_deliveries, awkward_dir)

    output_dir = str(tmp_path / "2025-07-27")
    table = merging.open_merged_table(spark, output_dir)
    records_df = read_events(spark, awkward_dir)
    rows_before_replay = normalize_rows(table.read())
    merging.merge_batch(
        records_df.filter(col("delivered_at") < parse_utc("2025-07-27")), output_dir
    )
    merging.merge_batch(
        records_df.filter(col("delivered_at") > parse_utc("2025-07-20")), output_dir
    )
    assert_same_rows(table.read(), rows_before_replay)
    assert (
        spark.read.parquet(f"{output_dir}/rejected").count()
        == records_df.filter("event_id IS NULL").count()
    )


def test_rejected_records_accumulate_across_batches(spark, tmp_path):
    for day in "2025-07-10", "2025-07-11":
        merging.merge_batch(
            create_df(
                spark, "audit_records", [make_audit_record(day), make_audit_record(day)]
            ),
            str(tmp_path),
        )
    rejected_df = merging.open_rejected_table(spark, str(tmp_path)).read()
    assert_same_rows(
        rejected_df.select("event_time"),
        [(parse_utc("2025-07-10"),), (parse_utc("2025-07-11"),)] * 2,
    )


def test_interrupted_merge_leaves_table_unchanged_and_completes_on_retry(
    spark, tmp_path, monkeypatch
):
    initial_records = [
        make_audit_record("2025-07-10 08:00", event_id="moves"),
        make_audit_record("2025-07-11 08:00", event_id="stays"),
    ]
    updates_df = create_df(
        spark,
        "audit_records",
        [
            make_audit_record("2025-07-12 08:00", event_id="moves"),
            make_audit_record(None, event_id="new"),
        ],
    )
    table = merging.open_merged_table(spark, str(tmp_path))

    def get_day_by_event_id() -> dict:
        return {
            row.event_id: row.event_date and row.event_date.day
            for row in table.read().collect()
        }

    def simulate_crash(*_):
        raise InterruptedError

    merging.merge_batch(
        create_df(spark, "audit_records", initial_records), str(tmp_path)
    )
    untouched_files = [
        path for path in table.read().inputFiles() if "2025-07-11" in path
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "publish_text", simulate_crash)
        merging.merge_batch(updates_df, str(tmp_path))
    assert get_day_by_event_id() == {"moves": 10, "stays": 11}

    merging.merge_batch(updates_df, str(tmp_path))
    assert get_day_by_event_id() == {"moves": 12, "stays": 11, "new": None}
    assert set(untouched_files) < set(table.read().inputFiles())
    assert len(table.superseded_folders()) == 1


def test_compaction_preserves_all_records_and_overwrites_on_rerun(
    spark, awkward_dir, tmp_path
):
    def count_record_occurrences(text_by_path: dict[str, str]) -> Counter:
        return Counter(
            (path.rpartition("/")[0], json.dumps(record, sort_keys=True))
            for path, text in text_by_path.items()
            for record in by_hand.parse_records(text) or []
        )

    rows = read_rows(awkward_dir, "processed_files")
    input_files = {
        row["file_path"]: row["json_text"]
        for row in rows
        if by_hand.parse_path_date(row["file_path"], r"/[^/]*\.json")
    }
    non_empty_file_counts = []
    for target_bytes in (5_000, 10**9):
        result_df = plans.compact_log_files(
            spark, awkward_dir, str(tmp_path), target_bytes
        )
        assert_matches_sql(result_df, plans.compact_log_files, awkward_dir)
        output_files = {
            path: by_hand.unzipped(content)
            for path, content in read_tree(tmp_path / "compacted").items()
        }
        assert count_record_occurrences(output_files) == count_record_occurrences(
            input_files
        )
        non_empty_file_counts.append(
            sum(bool(by_hand.parse_records(text)) for text in output_files.values())
        )
    assert (
        non_empty_file_counts[0]
        > non_empty_file_counts[1]
        == result_df.filter("record_count > 0").count()
    )


def test_create_event_table_sets_column_comments_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        description_df = plans.create_event_table(
            spark, awkward_dir, "loaded_twice", str(tmp_path / "it's here")
        )
        assert_matches_sql(description_df, plans.create_event_table, awkward_dir)
    comments = [
        (column.name, column.description)
        for column in spark.catalog.listColumns("loaded_twice")
    ]
    assert comments == [(field.key, field.description) for field in DECLARED_FIELDS]
    assert_same_rows(
        spark.table("loaded_twice"),
        read_events(spark, awkward_dir).select(*DECLARED_COLUMNS),
    )


def test_create_event_table_rejects_location_change(
    spark, awkward_dir, empty_dir, tmp_path
):
    initial_row_count = (
        plans.create_event_table(
            spark, awkward_dir, "stays_put", str(tmp_path / "first")
        )
        .first()
        .row_count
    )
    with pytest.raises(FileExistsError, match="is stored in"):
        plans.create_event_table(
            spark, empty_dir, "stays_put", str(tmp_path / "second")
        )
    assert spark.table("stays_put").count() == initial_row_count > 0


def test_create_event_table_preserves_unrelated_table_with_same_name(
    spark, awkward_dir
):
    spark.range(3).write.saveAsTable("foreign_table")
    with pytest.raises(ValueError, match="other columns"):
        plans.create_event_table(spark, awkward_dir, "foreign_table")
    with pytest.raises(ValueError, match="Not a table name"):
        tables.create_table_sql("t; DROP TABLE foreign_table")
    assert spark.table("foreign_table").count() == 3


def test_totals_table_is_overwritten_on_rerun(spark, awkward_dir, tmp_path):
    for _ in range(2):
        totals_df = plans.daily_activity_totals(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(totals_df, plans.daily_activity_totals, awkward_dir)


def test_stored_sketches_support_different_window_without_source_events(
    spark, awkward_dir, tmp_path
):
    plans.rolling_distinct_sources(spark, awkward_dir, 7, str(tmp_path))
    from_sketches_df = plans.rolling_distinct_sources(
        spark, str(tmp_path / "absent"), 3, str(tmp_path), refresh=False
    )
    assert_same_rows(
        from_sketches_df, plans.rolling_distinct_sources(spark, awkward_dir, 3)
    )
