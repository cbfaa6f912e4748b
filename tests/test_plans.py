"""Tests for behaviour that drives cost at scale: scans, shuffles and task retries."""

import random
import re
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, explode, lit, nullif, spark_partition_id

from auditloom import storage, worked_example
from auditloom.archive import queries as archive
from auditloom.functions.times import DayRange
from auditloom.investigations import queries as investigations
from auditloom.operators import graphs, key_sets, similarity
from auditloom.plans import ingest, landing, merging
from auditloom.plans import queries as plans
from auditloom.registry import get_example_queries, get_area_queries
from auditloom.sources import folders, landed
from auditloom.sources.data_folder import read_listing, read_raw_files
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import (
    FOLDER,
    make_audit_record,
    serialize_log_records,
    create_df,
    make_log_record,
    read_tree,
    write_tables,
    write_tree,
    zipped,
)


@pytest.fixture
def plan_of(capsys, setting):
    setting("spark.sql.maxMetadataStringLength", "1000")

    def get_physical_plan(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def written_plans(monkeypatch, setting, plan_of) -> list[str]:
    """Disable automatic broadcast joins and capture the plan of every Parquet write, including intermediate tables."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    captured_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        captured_plans.append(
            writer._df._jdf.queryExecution().executedPlan().toString()
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return captured_plans


@pytest.fixture
def shuffled_bytes(spark):
    """Return a function that reports the session's cumulative shuffle write in bytes."""

    def get_shuffle_write_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).head().totalShuffleWrite()

    return get_shuffle_write_bytes


@pytest.mark.parametrize("name", get_area_queries("investigations"))
def test_investigations_need_no_python_udfs_broadcasts_or_cross_joins(
    spark, empty_dir, written_plans, plan_of, name
):
    final_plan = plan_of(get_example_queries()[name](spark, empty_dir))
    assert not re.search(
        "Python|MapInArrow|Broadcast|CartesianProduct",
        "".join([*written_plans, final_plan]),
    )


def make_incompressible_text(seed: int) -> str:
    """Return 20,000 random hex characters that compress poorly."""
    return random.Random(seed).randbytes(10_000).hex()


def test_resumed_ingest_does_not_shuffle_already_processed_files(
    spark, tmp_path, setting, shuffled_bytes
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    data_dir = write_tables(
        tmp_path,
        raw_files=[
            {"file_path": f"{i}.gz", "gz_bytes": zipped(make_incompressible_text(i))}
            for i in range(200)
        ],
        processed_files=[
            {"file_path": f"{i}.json", "json_text": make_incompressible_text(i)}
            for i in range(2, 200)
        ],
    )
    before = shuffled_bytes()
    assert (
        plans.resume_interrupted_ingest(spark, data_dir)
        .filter("outcome = 'written'")
        .count()
        == 2
    )
    assert 0 < shuffled_bytes() - before < 200_000


def test_merge_shuffles_only_affected_events(spark, tmp_path, setting, shuffled_bytes):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    same_day_records = [
        make_audit_record(event_id=str(i), user_agent=make_incompressible_text(i))
        for i in range(200)
    ]
    merging.merge_batch(
        create_df(spark, "audit_records", same_day_records), str(tmp_path)
    )
    before = shuffled_bytes()
    merging.merge_batch(
        create_df(spark, "audit_records", same_day_records[:1]), str(tmp_path)
    )
    assert 20_000 < shuffled_bytes() - before < 400_000
    assert merging.open_merged_table(spark, str(tmp_path)).read().count() == 200


@pytest.mark.parametrize("max_words", [2, key_sets.MAX_WORDS])
def test_key_set_is_exact_even_when_filter_is_saturated(spark, monkeypatch, max_words):
    monkeypatch.setattr(key_sets, "MAX_WORDS", max_words)
    df = spark.range(5_000).select(nullif("id", lit(1)).alias("id"))
    keys = key_sets.KeySet(df.filter("id % 50 = 0"), "id")
    assert_same_rows(keys.matching(df), df.filter("id % 50 = 0"))
    assert_same_rows(keys.others(df), df.filter("id IS NULL OR id % 50 > 0"))
    assert (keys.likely(df).count() < 120) == (max_words > 2)


def test_pairs_of_identical_sets_are_distributed_across_partitions(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    members = spark.range(2_000).select(
        col("id").alias("owner"), explode(lit([1, 2, 3])).alias("token")
    )
    partition_counts = (
        similarity.find_similar_sets(members, 0.5)
        .select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
    )
    counts = [row["count"] for row in partition_counts.collect()]
    assert sum(counts) == 1_999_000
    assert max(counts) <= 3 * sum(counts) / min(
        spark.sparkContext.defaultParallelism, 8
    )


def test_connected_components_releases_tables_from_earlier_iterations(spark):
    shared_dir = Path(storage.get_shared_folder(spark))
    nodes = spark.range(40).toDF("node")
    before = set(shared_dir.glob("intermediate-*"))
    result = graphs.connected_components(
        nodes, nodes.filter("node > 0").selectExpr("node AS a", "node - 1 AS b")
    )
    assert len(set(shared_dir.glob("intermediate-*")) - before) == 1
    assert {row.component for row in result.collect()} == {0}


def test_materialize_step_releases_only_its_own_intermediate_tables(spark):
    def double_ids(df):
        storage.release(storage.materialize(df))
        return storage.materialize(df).selectExpr("2 * id AS id")

    shared_dir = Path(storage.get_shared_folder(spark))
    input_df = storage.materialize(spark.range(3))
    before = set(shared_dir.glob("intermediate-*"))
    result = storage.materialize_step(
        lambda: double_ids(storage.materialize_step(double_ids, input_df))
    )
    assert len(set(shared_dir.glob("intermediate-*")) ^ before) == 1
    assert sorted(row.id for row in result.union(input_df).collect()) == [
        0,
        0,
        1,
        2,
        4,
        8,
    ]


@pytest.mark.parametrize(
    "query",
    [
        investigations.watch_list_sweep,
        investigations.redelivery_report,
        worked_example.first_seen_activity,
    ],
    ids=lambda query: query.__name__,
)
def test_joins_match_sql_with_auto_broadcast_disabled(
    spark, awkward_dir, setting, query
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_sql(query(spark, awkward_dir), query, awkward_dir)


def test_scan_uses_date_predicate_pushdown_and_column_pruning(
    spark, sample_dir, plan_of
):
    plan = plan_of(worked_example.hourly_timeline(spark, sample_dir))
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(event_time.*LessThan\(event_time", plan
    )
    assert "ReadSchema: struct<event_time:timestamp,event_source:string>" in plan


def test_sort_samples_range_bounds_from_shuffle_output(spark, sample_dir, plan_of):
    plan = plan_of(investigations.failed_logins(spark, sample_dir))
    assert (
        plan.index("rangepartitioning")
        < plan.index("REBALANCE")
        < plan.index("FileScan")
    )


def test_top_services_and_total_reuse_exchange(spark, sample_dir, plan_of):
    result = archive.archive_top_services(spark, sample_dir)
    result.collect()
    assert "ReusedExchange" in plan_of(result)


def test_queries_on_landed_logs_prune_partitions_and_skip_json_parsing(
    spark, awkward_tables, tmp_path, plan_of
):
    data_dir = write_tables(tmp_path, raw_files=awkward_tables["raw_files"])
    queries = (
        worked_example.top_users_in_range,
        investigations.failed_logins,
        worked_example.role_activity,
    )
    raw_file_results = [query(spark, data_dir).toArrow() for query in queries]

    plans.land_events_by_day(spark, data_dir, output_dir=data_dir)
    for query, expected in zip(queries, raw_file_results):
        assert expected.num_rows > 0
        assert_same_rows(query(spark, data_dir), spark.createDataFrame(expected))
        assert not re.search("from_json|REBALANCE", plan_of(query(spark, data_dir)))
    assert re.search(
        r"PartitionFilters: \[.*event_date#\d+ >= 2025-07-25",
        plan_of(queries[0](spark, data_dir)),
    )


def test_directory_scan_prunes_by_date_and_fetches_content_only_when_needed(
    spark, tmp_path, plan_of
):
    paths = [f"{FOLDER}/2025/07/{day}/a.json" for day in (24, 25, 26)] + [
        f"{FOLDER}/2025/7/24/unpadded.json"
    ]
    root = write_tree(
        tmp_path / "processed",
        dict.fromkeys(paths, serialize_log_records(make_log_record()).encode()),
    )
    for prefix in (None, FOLDER):
        files = folders.read_files(spark, root, prefix, DayRange.of("2025-07-25"))
        assert_same_rows(files.select("file_path"), [(paths[1],), (paths[3],)])
    assert "fetch(" not in plan_of(archive.daily_file_volume(spark, str(tmp_path)))
    assert (
        plan_of(archive.validate_envelopes(spark, str(tmp_path))).count("fetch(") == 1
    )


def test_directory_scan_fetches_only_files_in_key_set(
    spark, tmp_path, setting, plan_of
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    files = read_raw_files(
        spark, write_tree(tmp_path, {"raw/a.gz": b"", "raw/b.gz": b""})
    )
    plan = plan_of(
        key_sets.KeySet(files.filter("file_path = 'a.gz'"), "file_path").matching(files)
    )
    assert plan.index("fetch(") < min(plan.index("Exchange"), plan.index("Subquery"))


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after its last batch to simulate executor loss."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a failure made up for the test")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def test_task_retries_do_not_lose_or_duplicate_data(spark, awkward_dir, tmp_path):
    raw_files = read_raw_files(spark, awkward_dir)
    days = DayRange.of("2025-07-24", "2025-08-04")

    def run_pipeline(files: DataFrame, output_dir: Path) -> tuple[DataFrame, DataFrame]:
        progress = ingest.ingest(
            read_listing(spark, awkward_dir), files, days, str(output_dir)
        )
        return progress, landed.events(landing.land_new_files(files, str(output_dir)))

    for retried, baseline in zip(
        run_pipeline(fail_first_task_attempt(raw_files), tmp_path / "troubled"),
        run_pipeline(raw_files, tmp_path / "calm"),
    ):
        assert_same_rows(retried, baseline)
    assert read_tree(tmp_path / "troubled" / "processed") == read_tree(
        tmp_path / "calm" / "processed"
    )


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    materialized = storage.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized.inputFiles()
    )
