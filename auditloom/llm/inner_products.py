"""Exact top-k inner product search, with pruning from Li et al., "FEXIPRO: Fast and Exact Inner Product Retrieval".

Vectors are partitioned into shards by descending norm. Every query searches the first shard and is then routed
only to shards whose norms are large enough to reach its k-th best score from that shard.

Each task takes a block of queries and scans its shard by descending norm, so a query terminates early once
the product of the norms falls below its k-th best score. Vectors are first rotated onto the shard's singular
vectors: the inner product over the leading dimensions, plus the product of the residual norms, is an upper bound
by Cauchy-Schwarz. Only pairs whose bound reaches the k-th best score are scored, using the original vectors.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    size,
    sqrt,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from auditloom.llm.arrays import lengths_to_offsets
from auditloom.llm.vectors import (
    best,
    limit_duplicate_vectors,
    search_tiles,
    to_matrix,
    select_valid_vectors,
)
from auditloom.storage import materialize, materialize_with_metrics

# The leading dimensions account for this fraction of a shard's total squared norm.
LEADING_ENERGY = 0.85

# Bounds are padded by this fraction of the product of the norms, well above any rounding error.
SLACK = 1e-9

# Norms are bucketed into tiers that decrease by this ratio. The last tier holds all smaller norms.
TIERS, TIER_RATIO = 256, 1.02

STEP_QUERIES = 256
STEP_ITEMS = 1024
STEP_COMPONENTS = 2**20
MAX_LONG = 2**63 - 1


def _principal_axes(items: np.ndarray) -> tuple[np.ndarray, int]:
    """Return a shard's right singular vectors as columns, and the number of leading dimensions."""
    scaled = items / max(np.abs(items).max(initial=0), 1e-300)
    _, singular_values, axes = np.linalg.svd(scaled.T @ scaled, hermitian=True)
    energy = np.cumsum(singular_values)
    return (
        axes.T,
        int(np.searchsorted(energy, LEADING_ENERGY * energy.max(initial=0))) + 1,
    )


def _upper_bound_vectors(
    vectors: np.ndarray, axes: np.ndarray, n_leading: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return reduced vectors whose inner products upper-bound those of `vectors`, and the original norms."""
    rotated = vectors @ axes
    norms = np.linalg.norm(vectors, axis=1)
    residual_norms = np.linalg.norm(rotated[:, n_leading:], axis=1)
    return (
        np.column_stack(
            [rotated[:, :n_leading], residual_norms, math.sqrt(SLACK) * norms]
        ),
        norms,
    )


def _exact_inner_products(
    queries: np.ndarray,
    items: np.ndarray,
    query_idx: np.ndarray,
    item_idx: np.ndarray,
    may_overflow: bool,
) -> np.ndarray:
    """Compute the exact inner product of each pair, using Python integers if `may_overflow` is set."""
    scores = np.empty(len(query_idx), items.dtype)
    batch_size = max(STEP_COMPONENTS // max(items.shape[1], 1), 1)
    for start in range(0, len(query_idx), batch_size):
        left = queries[query_idx[start : start + batch_size]]
        right = items[item_idx[start : start + batch_size]]
        if may_overflow:
            scores[start : start + batch_size] = np.clip(
                (left.astype(object) * right).sum(axis=1), -MAX_LONG, MAX_LONG
            )
        else:
            scores[start : start + batch_size] = np.einsum("ij,ij->i", left, right)
    return scores


class SortedShard:
    """Vectors sorted by descending norm and prepared for pruning. `scored` counts the pairs that were not pruned."""

    def __init__(self, ids: np.ndarray, items: np.ndarray):
        order = np.lexsort((ids, -np.linalg.norm(items, axis=1)))
        self.ids = ids[order]
        self.items = items[order]
        self.scored = 0
        self.rotation = _principal_axes(self.items.astype(float))
        self.bounding, self.lengths = _upper_bound_vectors(
            self.items.astype(float), *self.rotation
        )

    def top(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_score: np.ndarray | float = -np.inf,
    ) -> pa.Table:
        """Return each query's top `k` hits that score at least `min_score`, its k-th best score from another shard."""
        bound_vectors, norms = _upper_bound_vectors(
            queries.astype(float), *self.rotation
        )
        may_overflow = (
            queries.dtype.kind == "i" and norms.max() * self.lengths[0] > MAX_LONG / 2
        )
        hits = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, queries.dtype)
        thresholds = np.full(len(queries), min_score, float)
        start = 0
        while start < len(self.ids):
            active = np.flatnonzero(
                norms * self.lengths[start] * (1 + SLACK) >= thresholds
            )
            if not len(active):
                break
            # Start with small batches, since there is no pruning threshold yet.
            stop = start + min(start + 2 * k, STEP_ITEMS)
            query_idx, item_idx = np.nonzero(
                bound_vectors[active] @ self.bounding[start:stop].T
                >= thresholds[active, None]
            )
            query_idx, item_idx, start = active[query_idx], item_idx + start, stop
            scores = _exact_inner_products(
                queries, self.items, query_idx, item_idx, may_overflow
            )
            self.scored += len(scores)

            mask = (scores >= thresholds[query_idx]) & (
                query_ids[query_idx] != self.ids[item_idx]
            )
            query_idx, ids, scores = map(
                np.concatenate,
                zip(hits, (query_idx[mask], self.ids[item_idx[mask]], scores[mask])),
            )
            order = np.lexsort((ids, -scores, query_idx))
            rank = np.arange(len(order)) - np.searchsorted(
                query_idx[order], query_idx[order]
            )
            thresholds[query_idx[order[rank == k - 1]]] = scores[order[rank == k - 1]]
            hits = tuple(column[order[rank < k]] for column in (query_idx, ids, scores))
        return pa.table(
            {"query_id": query_ids[hits[0]], "vec_id": hits[1], "score": hits[2]}
        )


def _search_top_k(k: int, queries: pa.Table, items: pa.Table) -> pa.Table:
    shard = SortedShard(items["id"].to_numpy(), to_matrix(items["vector"]))
    batches = (
        queries.slice(start, STEP_QUERIES)
        for start in range(0, len(queries), STEP_QUERIES)
    )
    return pa.concat_tables(
        shard.top(
            batch["id"].to_numpy(),
            to_matrix(batch["vector"]),
            k,
            batch["floor"].to_numpy(),
        )
        for batch in batches
    )


def _vector_norm() -> Column:
    return aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x, sqrt
    )


def _norm_tier(norm: Column, longest: float) -> Column:
    """Return a norm's tier, from 0 for the maximum norm `longest`. Null and non-positive norms get the last tier."""
    raw_tier = floor(-log(TIER_RATIO, try_divide(norm, lit(longest))))
    return greatest(least(raw_tier, lit(TIERS - 1)), lit(0)).cast("int")


class NormPartitioner:
    """Partition vectors into equal-sized shards by descending norm, using per-tier counts instead of a sort.

    Positions within a tier are assigned by hash, so vectors with equal norms do not cause skew.
    """

    def __init__(self, items: DataFrame, longest: float, shard_rows: int):
        counts = dict(
            items.groupBy(_norm_tier(_vector_norm(), longest)).count().collect()
        )
        self.bounds = lit(
            lengths_to_offsets([counts.get(tier, 0) for tier in range(TIERS)])
        )
        self.longest = longest
        self.shard_rows = shard_rows

    def _shard_at(self, position: Column) -> Column:
        return floor(position / self.shard_rows)

    def deal(self, items: DataFrame) -> DataFrame:
        """Assign each vector to a `shard`."""
        start = self.bounds[col("tier")]
        stop = self.bounds[col("tier") + 1]
        shard = self._shard_at(start + pmod(xxhash64("id"), stop - start))
        return (
            items.withColumn("tier", _norm_tier(_vector_norm(), self.longest))
            .withColumn("shard", shard)
            .drop("tier")
        )

    def later_visits(self, queries: DataFrame) -> DataFrame:
        """Replicate each query to every `shard` after the first whose Cauchy-Schwarz bound can reach its `floor`."""
        min_norm = try_divide("floor", _vector_norm() * (1 + SLACK))
        last_shard = self._shard_at(
            self.bounds[_norm_tier(min_norm, self.longest) + 1] - 1
        )
        return queries.withColumn(
            "shard", explode(when(last_shard > 0, sequence(lit(1), last_shard)))
        )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    tile_components: int = 2**20,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Return up to `k` highest inner products per query, as `query_id`, `rank`, `vec_id` and `score`.

    A query never matches its own id, and ties are broken by the smaller id. Integer vectors get exact integer scores,
    clamped to the range of a long; others get doubles. Each side of a task has about `tile_components` components.

    Rows with a null id, a null vector, or a null or non-finite component are skipped. Only vectors of the same
    dimension are compared. Rows are deduplicated by id, keeping the smallest vector in sort order. The result is
    empty if either input is empty, and other columns are ignored.
    """
    element_types = [
        df.select(embedding).schema[0].dataType.elementType
        for df in (queries, candidates)
    ]
    score_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    items = limit_duplicate_vectors(
        select_valid_vectors(candidates, vec_id, embedding, score_type), k
    )
    metric_exprs = {
        "rows": count("*"),
        "components": F.sum(size("vector")),
        "longest": F.max(_vector_norm()),
    }
    items, metrics = materialize_with_metrics(items, **metric_exprs)
    shard_rows = (
        metrics["rows"]
        // max(math.ceil((metrics["components"] or 0) / tile_components), 1)
        + 1
    )
    partitioner = NormPartitioner(items, metrics["longest"] or 0.0, shard_rows)
    sharded = partitioner.deal(items)
    neg_inf = lit(float("-inf"))

    def search(routed_queries: DataFrame) -> DataFrame:
        return search_tiles(
            routed_queries, sharded, partial(_search_top_k, k), score_type, shard_rows
        )

    # Materialize the shard column, since Spark would plan a join on a constant key as a nested loop join.
    query_df = materialize(
        select_valid_vectors(queries, vec_id, embedding, score_type).withColumn(
            "shard", lit(0).cast("bigint")
        )
    )
    first_hits = materialize(search(query_df.withColumn("floor", neg_inf)))
    kth_score = when(count("*") == k, F.min("score").cast("double"))
    thresholds = first_hits.groupBy(col("query_id").alias("id")).agg(
        kth_score.alias("floor")
    )
    query_df = materialize(
        query_df.join(thresholds, "id", "left").withColumn(
            "floor", coalesce("floor", neg_inf)
        )
    )
    return best(
        first_hits.union(search(partitioner.later_visits(query_df))), k, desc("score")
    )
