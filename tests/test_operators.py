"""Compare the generic operators with brute-force implementations on small random inputs."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, greatest, lit

from auditloom.operators import graphs, groups, ordering, similarity, timelines
from tests.comparing import assert_same_rows, normalize_rows
from tests.made_up import ONE_MICROSECOND, parse_utc

SEEDS = [1, 2]
START = parse_utc("2025-07-25")


def random_time(rng, minutes: int):
    return (
        START
        + timedelta(minutes=rng.randrange(minutes))
        + rng.choice([0, 0, 1, -1]) * ONE_MICROSECOND
    )


def random_edges(seed: int) -> list[tuple[int, int]]:
    """Generate a long chain, a cycle with a tail, a high-degree star and random edges, with shuffled node IDs."""
    rng = random.Random(seed)
    edges = [(n + 1, n) for n in range(70)] + [
        (100, 104),
        *((n + 1, n) for n in range(100, 112)),
    ]
    edges += [(n, 150) for n in range(151, 190)] + [
        (rng.randrange(60, 260), rng.randrange(260)) for _ in range(60)
    ]
    node_ids = rng.sample(range(1000), 260)
    return [
        (node_ids[node], node_ids[parent]) for node, parent in edges if node != parent
    ]


@pytest.mark.parametrize("seed", SEEDS)
def test_find_roots(spark, seed):
    parents = dict(reversed(random_edges(seed)))
    expected = []
    for node in parents:
        path = [node]
        while path[-1] in parents and len(path) <= len(parents):
            path.append(parents[path[-1]])
        expected.append(
            (
                node,
                parents[node],
                *((None, None) if path[-1] in parents else (path[-1], len(path) - 1)),
            )
        )
    assert any(row[2] is None for row in expected)
    assert_same_rows(
        graphs.find_roots(
            spark.createDataFrame(parents.items(), "node int, parent int")
        ),
        expected,
    )


@pytest.mark.parametrize("seed", SEEDS)
def test_find_nearest_sources(spark, seed):
    edges = random_edges(seed)
    sources = [edges[0][1], edges[75][1], edges[90][1], 5000]
    nearest = frontier = {node: (0, node) for node in sources}
    while frontier:
        candidates = sorted(
            ((frontier[p][0] + 1, frontier[p][1]), n)
            for n, p in edges
            if p in frontier and n not in nearest
        )
        frontier = {node: candidate for candidate, node in reversed(candidates)}
        nearest = {**nearest, **frontier}
    result = graphs.find_nearest_sources(
        spark.createDataFrame(edges * 2, "node int, parent int"),
        spark.createDataFrame([(n,) for n in sources], "node int"),
    )
    assert_same_rows(
        result, [(node, *hops_and_source) for node, hops_and_source in nearest.items()]
    )


@pytest.mark.parametrize("seed", SEEDS)
def test_connected_components(spark, seed):
    edges = random_edges(seed)
    components = {node: {node} for node in range(1000)}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    nodes = spark.range(1000).select(col("id").cast("int").alias("node"))
    result = graphs.connected_components(
        nodes, spark.createDataFrame([*edges, (7, 7)], "a int, b int")
    )
    assert_same_rows(
        result, [(node, min(members)) for node, members in components.items()]
    )


@pytest.mark.parametrize("seed", SEEDS)
def test_sessionize(spark, seed):
    rng = random.Random(seed)
    events = sorted((rng.choice("aab"), random_time(rng, 900)) for _ in range(300))
    session_sizes = defaultdict(int)
    previous = (None, None)
    session_start = None
    for key, time in events:
        if key != previous[0] or time - previous[1] > timedelta(minutes=5):
            session_start = time
        session_sizes[key, session_start] += 1
        previous = key, time
    partial_sessions = timelines.sessionize(
        spark.createDataFrame(events, "key string, event_time timestamp"),
        "key",
        300,
        [],
    )
    sessions = partial_sessions.groupBy("key", "session_start").agg(
        F.sum("event_count")
    )
    assert_same_rows(
        sessions, [(*session, size) for session, size in session_sizes.items()]
    )


@pytest.mark.parametrize(
    "span", [(-600_000_000, 0), (1, 600_000_000), (0, 0), (-60_000_000, 119_999_999)]
)
def test_sum_weights_in_range(spark, span):
    rng = random.Random(0)
    events = {
        (rng.choice("ab"), random_time(rng, 200)): (
            rng.random() < 0.5,
            rng.randrange(3),
        )
        for _ in range(300)
    }
    expected = []
    for (key, anchor), (is_anchor, _) in events.items():
        in_range = {
            t: w
            for (k, t), (_, w) in events.items()
            if k == key and w and span[0] <= (t - anchor) / ONE_MICROSECOND <= span[1]
        }
        if is_anchor:
            expected.append(
                (
                    key,
                    anchor,
                    sum(in_range.values()),
                    min(in_range, default=None),
                    max(in_range, default=None),
                )
            )
    schema = "key string, event_time timestamp, is_anchor boolean, weight bigint"
    df = spark.createDataFrame(
        [(*event_key, *attributes) for event_key, attributes in events.items()], schema
    )
    assert_same_rows(timelines.sum_weights_in_range(df, "key", *span), expected)


@pytest.mark.parametrize("minutes", [100, 600, 6000])
def test_find_active_periods(spark, minutes):
    rng = random.Random(minutes)
    state_events = [
        (rng.choice("aaabc"), random_time(rng, minutes), rng.random() < 0.5)
        for _ in range(400)
    ]
    expected, active_since = [], {}
    for key, time, turns_on in sorted(
        state_events, key=lambda event: (event[1], not event[2])
    ):
        if turns_on:
            active_since.setdefault(key, time)
        elif key in active_since:
            expected.append((key, active_since.pop(key), time))
    expected += [(key, time, None) for key, time in active_since.items()]
    df = spark.createDataFrame(
        state_events, "key string, event_time timestamp, turns_on boolean"
    )
    assert_same_rows(timelines.find_active_periods(df, ["key"]), expected)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 1.0])
def test_find_similar_sets(spark, threshold):
    rng = random.Random(0)
    sets = {
        n: {"everywhere", *(f"t{rng.randrange(12)}" for _ in range(rng.randrange(9)))}
        for n in range(120)
    }
    sets.update({n: sets[n % 3] | {f"own{n}"} for n in range(120, 130)})
    sets.update({n: {"x", "y", "z"} for n in range(130, 135)})
    pairs = (
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    )
    expected = [
        (a, b, s)
        for a, b, s in pairs
        if s >= threshold and min(len(sets[a]), len(sets[b])) >= 3
    ]
    members = spark.createDataFrame(
        [(n, token) for n in sets for token in sets[n]] * 2, "owner int, token string"
    )
    assert_same_rows(
        similarity.find_similar_sets(
            members, threshold, min_size=3, block_size=4, shard_size=3
        ),
        expected,
    )


def test_find_similar_sets_handles_sets_larger_than_signatures(spark):
    sets = {n: set(range(100 * n, 100 * n + 900)) for n in range(8)}
    pairs = (
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    )
    members = spark.createDataFrame(
        [(n, token) for n in sets for token in sets[n]], "owner int, token int"
    )
    assert_same_rows(
        similarity.find_similar_sets(members, 0.5),
        [pair for pair in pairs if pair[2] >= 0.5],
    )


def test_group_aggregates_match_window_aggregates(spark):
    rng = random.Random(0)
    values = [
        (
            n,
            rng.choice(["hot", "hot", None, "", f"k{n % 40}"]),
            rng.choice([1, 2, None]),
        )
        for n in range(900)
    ]
    df = spark.createDataFrame(values, "id int, key string, part int")
    result = groups.with_group_aggregates(
        df,
        groups.aggregate_by("key", size=count("*")),
        groups.aggregate_by("key", "part", least=F.min("id")),
    )
    group_size = count("*").over(Window.partitionBy("key"))
    min_id = F.min("id").over(Window.partitionBy("key", "part"))
    assert_same_rows(result, df.select("*", group_size, min_id))


def test_group_aggregates_distribute_skewed_key_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(8000).withColumn("key", greatest("id", lit(7900)))
    partition_sizes = (
        groups.with_group_aggregates(df, groups.aggregate_by("key", size=count("*")))
        .rdd.glom()
        .map(len)
        .collect()
    )
    assert sum(partition_sizes) == 8000 and max(partition_sizes) <= 2000


def test_salted_join_distributes_identical_rows_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(8000, numPartitions=64).select(
        greatest("id", lit(7900)).alias("key")
    )
    totals = df.groupBy("key").agg(count("*").alias("row_count")).filter("key < 7990")
    joined = groups.salted_join_totals(df, totals, ["key"], heavy_rows=100)
    assert_same_rows(joined, df.join(totals, "key"))
    assert max(joined.rdd.glom().map(len).collect()) <= 2000


def test_salted_sort_distributes_ties_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(8000, numPartitions=8).select(lit(None).cast("int").alias("key"))
    partition_sizes = ordering.salted_sort(df, asc("key")).rdd.glom().map(len).collect()
    assert sum(partition_sizes) == 8000 and max(partition_sizes) <= 3000


def test_ties_are_broken_by_code_point_with_nulls_last(spark):
    df = spark.createDataFrame(
        [(name, 1) for name in (None, "😀", "￮", "a", "Z")], "name string, n int"
    )
    assert [row[0] for row in normalize_rows(ordering.top(df, 5, "n", "name"))] == [
        "Z",
        "a",
        "￮",
        "😀",
        None,
    ]
    assert df.agg(F.min(ordering.sort_key("name"))["name"]).first()[0] == "Z"
