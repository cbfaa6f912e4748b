import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from auditloom.llm import inner_products, neighbours, queries
from auditloom.llm.kd_tree import KdTree
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.made_up import table, with_conflicting_columns

EDGE_CASE_VECTORS = [
    (0, [1.0, 0.0]),
    (1, [1.0, 2.0]),
    (1, [1.0, 2.0]),
    (2, [1.0, -2.0]),
    (2, [9.0, 9.0]),
    (3, [0.0, -0.0]),
    (4, None),
    (5, [1.0, None]),
    (6, [math.nan, 1.0]),
    (7, [-math.inf, 1.0]),
    (8, [1.0, 0.0, 0.0]),
    (9, []),
    (None, [1.0, 0.0]),
]


def embeddings(spark, rows, element_type=pa.float64()):
    return with_conflicting_columns(
        table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(element_type))
    )


def brute_force_search(matrix, query_stride, k, score_fn, sort_sign):
    rows = []
    for query in range(0, len(matrix), query_stride):
        scores = score_fn(matrix, matrix[query]).tolist()
        ranked = sorted(
            (sort_sign * score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query
        )
        rows += [
            (query, rank, vec_id, scores[vec_id])
            for rank, (_, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


def distances(matrix, query):
    return np.linalg.norm(matrix - query, axis=1)


def make_clustered_vectors(num_vectors):
    rng = np.random.default_rng(1)
    return 10 * rng.normal(size=(30, 32))[
        rng.integers(30, size=num_vectors)
    ] + rng.normal(size=(num_vectors, 32))


def compute_recall(results, matrix, query_stride):
    assert all(
        row.score
        == pytest.approx(math.dist(matrix[row.query_id], matrix[row.vec_id]), 1e-14)
        for row in results
    )
    ground_truth = {
        (query, vec_id)
        for query, _, vec_id, _ in brute_force_search(
            matrix, query_stride, 10, distances, 1
        )
    }
    assert len(results) == len(ground_truth)
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


def test_top_k_handles_ties_and_duplicates_across_tiles(spark):
    rng = np.random.default_rng(1)
    matrix = rng.integers(-2, 3, (600, 6)) * rng.integers(1, 4, (600, 1))
    matrix[::3] = matrix[0]
    vectors_df = embeddings(spark, enumerate(matrix.tolist()), pa.int32())
    result_df = inner_products.top_k(
        vectors_df.filter("vec_id % 2 = 0"), vectors_df, 7, tile_components=500
    )
    assert_same_rows(result_df, brute_force_search(matrix, 2, 7, np.dot, -1))


def test_pruning_skips_most_inner_products_without_changing_results():
    matrix = make_clustered_vectors(5_000) * np.random.default_rng(2).lognormal(
        size=(5_000, 1)
    )
    shard = inner_products.SortedShard(np.arange(5_000), matrix)
    results = shard.top(np.arange(0, 5_000, 100), matrix[::100], 5)
    assert results["vec_id"].to_pylist() == [
        vec_id for _, _, vec_id, _ in brute_force_search(matrix, 100, 5, np.dot, -1)
    ]
    assert shard.scored < 0.03 * 50 * 5_000


@pytest.mark.parametrize("sign, tile_components", [(1, 200), (-1, 200), (1, 12)])
def test_top_k_is_exact_when_norms_vary_widely_across_shards(
    spark, sign, tile_components
):
    """Cover negative scores, where the lowest-norm vectors rank first, and shards too small to return k results."""
    rng = np.random.default_rng(3)
    matrix = (rng.uniform(0, 9, (150, 4)) * rng.lognormal(0, 3, (150, 1))).astype(
        np.int64
    )
    matrix[::50] *= sign
    vectors_df = embeddings(spark, enumerate(matrix.tolist()), pa.int64())
    result_df = inner_products.top_k(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, 6, tile_components
    )
    assert_same_rows(result_df, brute_force_search(matrix, 5, 6, np.dot, -1))


def test_query_is_routed_only_to_shards_that_can_meet_score_threshold(spark):
    vectors_df = spark.range(1, 1_001).selectExpr("id", "array(id, 0) AS vector")
    partitioner = inner_products.NormPartitioner(vectors_df, 1_000.0, 100)
    query_rows = [
        (0, [2, 0], 1_990.0),
        (1, [2, 0], 1_500.0),
        (2, [2, 0], -1.0),
        (3, [0, 0], 0.0),
    ]
    routed_df = partitioner.later_visits(
        spark.createDataFrame(query_rows, "id long, vector array<long>, floor double")
    )
    assert_same_rows(routed_df.groupBy("id").max("shard"), [(1, 2), (2, 9), (3, 9)])


def test_equal_norm_vectors_are_balanced_across_shards(spark):
    vectors_df = spark.range(5_000).selectExpr("id", "array(3, 4) AS vector")
    shard_sizes = (
        inner_products.NormPartitioner(vectors_df, 5.0, 500)
        .deal(vectors_df)
        .groupBy("shard")
        .count()
        .collect()
    )
    assert len(shard_sizes) == 10 and all(400 < size < 600 for _, size in shard_sizes)


def test_integer_scores_are_exact_and_saturate_at_int64_max(spark):
    vectors_df = embeddings(
        spark,
        [(0, [2**31, 1]), (1, [2**31, 2]), (2, [2**31, 3]), (3, [2**62, 0])],
        pa.int64(),
    )
    result_df = inner_products.top_k(vectors_df.filter("vec_id = 0"), vectors_df)
    assert_same_rows(
        result_df, [(0, 1, 3, 2**63 - 1), (0, 2, 2, 2**62 + 3), (0, 3, 1, 2**62 + 2)]
    )


@pytest.mark.parametrize(
    "search, expected",
    [
        (inner_products.top_k, [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, 0.0)]),
        (neighbours.nearest, [(0, 1, 1, 2.0), (0, 2, 2, 2.0)]),
    ],
)
def test_handles_edge_case_vectors_and_empty_input(spark, search, expected):
    vectors_df = embeddings(spark, EDGE_CASE_VECTORS)
    empty_df = embeddings(spark, [])
    assert_same_rows(
        search(
            vectors_df.filter("vec_id IS NULL OR vec_id NOT IN (1, 2, 3)"), vectors_df
        ),
        expected,
    )
    assert (
        search(vectors_df, empty_df).collect()
        == search(empty_df, vectors_df).collect()
        == []
    )


def test_exact_search_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.highest_inner_products(spark, sample_dir),
        queries.highest_inner_products,
        sample_dir,
    )


def test_kd_tree_yields_all_points_in_distance_order():
    points = np.random.default_rng(1).normal(size=(700, 3)).round(1)
    tree = KdTree(points, 8)
    indices, squared_distances, lower_bounds = zip(*tree.nearest_first(points[0]))
    assert sorted(np.concatenate(indices)) == list(range(700))
    assert np.concatenate(squared_distances) == pytest.approx(
        np.sort(distances(points, points[0]) ** 2)
    )
    assert all(
        (next_batch >= bound).all()
        for bound, next_batch in zip(lower_bounds, squared_distances[1:])
    )
    assert all(
        tree.gaps(point)[leaf] == 0
        for point, leaf in zip(points, tree.leaves_of(points))
    )


@pytest.mark.parametrize(
    "degrees, probability, tabled",
    [(1, 0.95, 3.841), (6, 0.9, 10.645), (16, 0.99, 32.0)],
)
def test_chi_square_quantiles(degrees, probability, tabled):
    assert neighbours.chi_square_quantile(degrees, probability) == pytest.approx(
        tabled, abs=1e-3
    )


def test_early_termination_skips_most_distance_computations():
    matrix = make_clustered_vectors(5_000)
    vectors = pa.array(matrix.tolist())
    shard = neighbours.ProjectedShard(np.arange(5_000), vectors, 16)
    quantile = neighbours.chi_square_quantile(16, 0.97)
    ids, _ = shard.nearest(
        0,
        matrix[0],
        neighbours._project_vectors(vectors, 16)[0],
        math.inf,
        10,
        quantile,
    )
    assert len(set(ids) & set(np.argsort(distances(matrix, matrix[0]))[1:11])) >= 9
    assert shard.verified < 500


def test_recall_across_many_cells_with_duplicate_vectors(spark):
    matrix = make_clustered_vectors(3_000)
    matrix[::3] = matrix[0]
    vectors_df = embeddings(spark, enumerate(matrix.tolist()))
    results = neighbours.nearest(
        vectors_df.filter("vec_id % 20 = 0"),
        vectors_df,
        sample_rows=100,
        tile_components=32 * 80,
    ).collect()
    assert compute_recall(results, matrix, 20) >= 0.95


def test_recall_on_sample_embeddings(spark, tables_root):
    data_dir = str(tables_root / "sf0.1")
    matrix = np.array(
        pq.read_table(f"{data_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        compute_recall(
            queries.nearest_embeddings(spark, data_dir).collect(), matrix, 100
        )
        >= 0.95
    )
