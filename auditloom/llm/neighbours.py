"""Approximate nearest neighbour search using a few stable random projections, based on Sun et al., "SRS: Solving
c-Approximate Nearest Neighbor Queries in High Dimensional Euclidean Space with a Tiny Index".

Gaussian projection scales a squared distance by a chi-square random variable. Each query retrieves candidates from
a kd-tree over the projections, nearest first, and computes exact distances on the original vectors. The search stops
early once a vector closer than the current k-th nearest would have been found with the required probability.

The top levels of the tree are fitted on a sample and partition all rows into cells; tasks build the subtrees. Each
query searches its own cell first, then only the cells that the same chi-square test does not prune.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    lit,
    pmod,
    sequence,
    shiftleft,
    size,
    when,
    xxhash64,
)

from auditloom.llm.arrays import lengths_to_offsets, to_lists
from auditloom.llm.fitting import bounded_sample
from auditloom.llm.kd_tree import KdTree
from auditloom.llm.vectors import (
    best,
    limit_duplicate_vectors,
    search_tiles,
    to_matrix,
    select_valid_vectors,
)
from auditloom.storage import materialize, materialize_with_metrics

LEAF_POINTS, STEP_ROWS = 64, 256

# Minimum number of sampled rows used to fit a cell's boundaries.
SAMPLES_PER_CELL = 8

SEED = 20140901


def chi_square_quantile(degrees_of_freedom: int, probability: float) -> float:
    """Compute the chi-square quantile by bisection, using the power series of the incomplete gamma function."""

    def cdf(value: float) -> float:
        powers = (degrees_of_freedom / 2 + term for term in range(int(value) + 100))
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _project_vectors(rows: pa.Array, projections: int) -> np.ndarray:
    points = np.zeros((len(rows), projections))
    dims = rows.value_lengths().to_numpy()
    for dim in np.unique(dims):
        projection_matrix = np.random.RandomState(SEED).standard_normal(
            (dim, projections)
        )
        points[dims == dim] = to_matrix(rows.filter(dims == dim)) @ projection_matrix
    return points


class ProjectedShard:
    """A shard of vectors indexed by a kd-tree over their projections. `verified` counts exact distance computations."""

    def __init__(self, ids: np.ndarray, rows: pa.Array, projections: int):
        self.ids = ids
        self.items = to_matrix(rows)
        self.verified = 0
        self.tree = KdTree(_project_vectors(rows, projections), LEAF_POINTS)

    def nearest(
        self,
        query_id: int,
        query: np.ndarray,
        projected_query: np.ndarray,
        distance_bound: float,
        k: int,
        stretch: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of up to `k` approximate nearest neighbours.

        The search stops once the squared projected distance exceeds `stretch` times the squared k-th distance.
        `distance_bound` is the k-th nearest distance already found outside this shard.
        """
        ids = np.empty(0, np.int64)
        distances = np.empty(0)
        for (
            row_indices,
            projected_sq_distances,
            frontier_sq_distance,
        ) in self.tree.nearest_first(projected_query):
            for start in range(0, len(row_indices), STEP_ROWS):
                if projected_sq_distances[start] > _squared_search_radius(
                    distance_bound, stretch, projected_query
                ):
                    return ids, distances
                batch_indices = row_indices[start : start + STEP_ROWS]
                batch_indices = batch_indices[self.ids[batch_indices] != query_id]
                diffs = self.items[batch_indices] - query
                self.verified += len(batch_indices)
                ids = np.append(ids, self.ids[batch_indices])
                distances = np.append(
                    distances, np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
                )
                top_k_indices = np.lexsort((ids, distances))[:k]
                ids = ids[top_k_indices]
                distances = distances[top_k_indices]
                distance_bound = (
                    min(distance_bound, distances[-1])
                    if len(ids) == k
                    else distance_bound
                )
            if frontier_sq_distance > _squared_search_radius(
                distance_bound, stretch, projected_query
            ):
                break
        return ids, distances


def _squared_search_radius(
    distance_bound: float, stretch: float, projected_query: np.ndarray
) -> float:
    """Return the chi-square test's cutoff on squared projected distance, with a tolerance for projection rounding."""
    return stretch * distance_bound * distance_bound + 1e-24 * (
        projected_query @ projected_query
    )


def _search_shard(
    k: int, projections: int, stretch: float, queries: pa.Table, items: pa.Table
) -> pa.Table:
    items = items.sort_by("id")
    query_vectors = queries["vector"].combine_chunks()
    shard = ProjectedShard(
        items["id"].to_numpy(), items["vector"].combine_chunks(), projections
    )
    query_ids = queries["id"].to_numpy()
    distance_bounds = queries["bound"].to_numpy()
    query_args = zip(
        query_ids,
        to_matrix(query_vectors),
        _project_vectors(query_vectors, projections),
        distance_bounds,
    )
    ids, distances = zip(*(shard.nearest(*args, k, stretch) for args in query_args))
    query_ids = np.repeat(query_ids, list(map(len, ids)))
    return pa.table(
        {
            "query_id": query_ids,
            "vec_id": np.concatenate(ids),
            "score": np.concatenate(distances),
        }
    )


def _assign_cell(partition_tree: KdTree, projections: int) -> Column:
    return arrow_udf(
        lambda vectors: pa.array(
            partition_tree.leaves_of(_project_vectors(vectors, projections))
        ),
        "long",
    )("vector")


def _find_cells_in_radius(
    partition_tree: KdTree, projections: int, stretch: float
) -> Column:
    def find_cells(vectors, distance_bounds):
        query_args = zip(
            _project_vectors(vectors, projections), distance_bounds.to_numpy()
        )
        cell_ids = [
            np.flatnonzero(
                partition_tree.gaps(point)
                <= _squared_search_radius(bound, stretch, point)
            )
            for point, bound in query_args
        ]
        return to_lists(
            np.concatenate(cell_ids), lengths_to_offsets(list(map(len, cell_ids)))
        )

    return arrow_udf(find_cells, "array<long>")("vector", "bound")


def nearest(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    confidence: float = 0.97,
    projections: int = 16,
    sample_rows: int = 65_536,
    tile_components: int = 2**20,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Return up to `k` approximate nearest neighbours per query as `query_id`, `rank`, `vec_id` and `score`.

    `score` is the Euclidean distance between the original vectors, in double precision. Each true neighbour is found
    with probability at least `confidence`. A query never matches its own id, and ties are broken by the smaller id.
    Cell boundaries are fitted on at most `sample_rows` projected vectors. Every distinct vector is indexed, under only
    as many ids as can appear in a result. Cells are split into shards of about `tile_components` vector components.

    Rows with a null id are excluded, as are vectors that are null, zero or have a null or non-finite component. Only
    vectors of the same dimension are compared. Duplicate ids are deduplicated by keeping the smallest vector. The
    result is empty if either input is empty, and other columns are ignored.
    """

    def select_nonzero_vectors(df: DataFrame) -> DataFrame:
        return select_valid_vectors(
            df.filter(exists(embedding, lambda x: x != 0)), vec_id, embedding, "double"
        )

    items_df = limit_duplicate_vectors(select_nonzero_vectors(candidates), k)
    items_df, metrics = materialize_with_metrics(
        items_df, rows=count("*"), length=avg(size("vector"))
    )
    rows_per_shard = math.ceil(tile_components / (metrics["length"] or 1))
    stretch = chi_square_quantile(projections, confidence)

    projected = arrow_udf(
        lambda vectors: pa.array(list(_project_vectors(vectors, projections))),
        "array<double>",
    )("vector")
    sample = (
        bounded_sample(items_df, sample_rows, metrics["rows"])
        .select(projected)
        .toArrow()[0]
    )
    sample = to_matrix(sample) if len(sample) else np.empty((0, projections))
    partition_tree = KdTree(
        sample,
        max(len(sample) * rows_per_shard / max(metrics["rows"], 1), SAMPLES_PER_CELL),
    )

    items_df = materialize(
        items_df.withColumn("cell", _assign_cell(partition_tree, projections))
    )
    # Small enough to broadcast: at most one row per leaf of the partition tree.
    cells_df = broadcast(
        materialize(
            items_df.groupBy("cell").agg(
                ceil(count("*") / rows_per_shard).alias("parts")
            )
        )
    )
    shard_id = shiftleft("cell", 32) + col("part")

    def assign_shards(df: DataFrame) -> DataFrame:
        part_id = pmod(xxhash64("id"), coalesce("parts", lit(1)))
        return (
            df.join(cells_df, "cell", "left")
            .withColumn("part", part_id)
            .select("id", "vector", shard_id.alias("shard"))
        )

    def search_shards(probes_df: DataFrame) -> DataFrame:
        search_fn = partial(_search_shard, k, projections, stretch)
        return search_tiles(
            probes_df, assign_shards(items_df), search_fn, "double", rows_per_shard
        )

    unbounded = lit(float("inf"))
    sharded_queries_df = materialize(
        assign_shards(
            select_nonzero_vectors(queries).withColumn(
                "cell", _assign_cell(partition_tree, projections)
            )
        )
    )
    initial_matches_df = materialize(
        search_shards(sharded_queries_df.withColumn("bound", unbounded))
    )

    kth_distance = when(count("*") == k, F.max("score"))
    distance_bounds_df = initial_matches_df.groupBy(col("query_id").alias("id")).agg(
        kth_distance.alias("bound")
    )
    sharded_queries_df = sharded_queries_df.join(
        distance_bounds_df, "id", "left"
    ).withColumn("bound", coalesce("bound", unbounded))
    probes_df = (
        materialize(
            sharded_queries_df.withColumn(
                "cells", _find_cells_in_radius(partition_tree, projections, stretch)
            )
        )
        .withColumn("cell", explode("cells"))
        .join(cells_df, "cell")
        .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        .filter(shard_id != col("shard"))
        .select("id", "vector", shard_id.alias("shard"), "bound")
    )
    return best(initial_matches_df.union(search_shards(probes_df)), k, asc("score"))
