"""Shared vector search utilities: input validation, tiled search of query blocks against shards, and top-k ranking."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from auditloom.llm.arrays import from_lists
from auditloom.storage import materialize


def is_finite(vector: Column) -> Column:
    """Check that all components are finite. False or null if the vector is null or contains null, infinity or NaN."""
    return forall(
        vector, lambda component: F.abs(component.cast("double")) < float("inf")
    )


def select_valid_vectors(
    df: DataFrame, id_col: str, embedding_col: str, element_type: str
) -> DataFrame:
    """Select `id` and `vector` (an array of `element_type`) from rows with a non-null id and a finite vector.

    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    vectors_df = df.select(
        col(id_col).cast("bigint"), col(embedding_col).cast(f"array<{element_type}>")
    ).toDF("id", "vector")
    return _top_n_per_group(
        vectors_df.filter(col("id").isNotNull() & is_finite(col("vector"))),
        1,
        "id",
        "vector",
    ).drop("rank")


def _top_n_per_group(
    df: DataFrame, n: int, group_col: str, *order_by: Column | str
) -> DataFrame:
    """Return the top `n` rows per group with their `rank`. Spark applies the limit per partition before the shuffle."""
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def limit_duplicate_vectors(vectors_df: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest ids per distinct vector. Ties are broken by smaller id, so the rest can never be returned."""
    return _top_n_per_group(vectors_df, k + 1, "vector", "id").drop("rank")


def best(hits_df: DataFrame, k: int, order_by: Column) -> DataFrame:
    """Return the top `k` hits per query, breaking ties by smaller id."""
    return _top_n_per_group(hits_df, k, "query_id", order_by, "vec_id").select(
        "query_id", "rank", "vec_id", "score"
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a NumPy matrix. The input must be non-empty and all vectors must have the same length."""
    values, offsets = from_lists(vectors)
    return values.to_numpy().reshape(len(vectors), offsets[1])


def search_tiles(
    probes_df: DataFrame,
    items_df: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
    block_rows: int,
) -> DataFrame:
    """Run `search_fn(queries, items)` on each `shard`, splitting the queries that probe it into blocks of about `block_rows`.

    `search_fn` receives vectors of equal length and must return `query_id`, `vec_id` and a `score` of type `score_type`.
    """
    block_counts_df = materialize(
        probes_df.groupBy("shard").agg(ceil(count("*") / block_rows).alias("blocks"))
    )
    hits_schema = pa.schema(
        {
            "query_id": "int64",
            "vec_id": "int64",
            "score": "int64" if score_type == "bigint" else score_type,
        }
    )

    def group_by_tile(df: DataFrame, block: Column):
        tiled_df = (
            df.join(block_counts_df, "shard")
            .withColumn("block", block)
            .withColumn("length", size("vector"))
        )
        return tiled_df.drop("blocks").groupBy("shard", "block", "length")

    def search_tile(queries, items):
        return (
            search_fn(queries, items)
            if len(queries) and len(items)
            else hits_schema.empty_table()
        )

    query_block = pmod(F.hash("id"), "blocks")
    all_blocks = explode(sequence(lit(0), col("blocks") - 1))
    cogrouped = group_by_tile(probes_df, query_block).cogroup(
        group_by_tile(items_df, all_blocks)
    )
    return cogrouped.applyInArrow(
        search_tile, f"query_id long, vec_id long, score {score_type}"
    )
