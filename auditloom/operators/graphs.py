"""Graph algorithms implemented as iterative joins.

Each iteration is materialized to shared storage, so losing an executor costs at most
one iteration. Every loop runs to convergence, so results are exact at any graph depth.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from auditloom.operators.groups import (
    detect_skewed_groups,
    salted_join,
    aggregate_by,
    count_rows_by_key,
    with_group_aggregates,
)
from auditloom.storage import materialize, materialize_with_metrics, release

# Compact the materialized results into one table after this many iterations to keep query plans small.
MAX_MATERIALIZED_PASSES = 8


def find_roots(edges: DataFrame) -> DataFrame:
    """Add `root` and `depth` (edges to the root) to (`node`, `parent`) rows with one parent per node.

    Both are null if the parent chain leads to a cycle. Pointer jumping doubles the
    distance covered in each iteration, so a chain of n edges takes O(log n) iterations.
    """
    edges = materialize(edges.select("node", "parent"))
    non_root_nodes = edges.select(
        col("node").alias("parent"), lit(False).alias("arrived")
    )
    state = edges.join(non_root_nodes, "parent", "left").select(
        "node",
        "parent",
        col("parent").alias("ancestor"),
        lit(1).cast("bigint").alias("depth"),
        col("arrived").isNull().alias("arrived"),
    )
    is_resolved = col("arrived")
    resolved_df = state.limit(0)
    while True:
        state, metrics = materialize_with_metrics(
            state, arrived=count_if(is_resolved), pending=count_if(~is_resolved)
        )
        # Each iteration resolves the topmost pending node of every rooted chain, so stop if there is no progress.
        if not metrics["pending"] or not metrics["arrived"]:
            break
        ancestor_lookup = resolved_df.union(state).select(
            col("node").alias("ancestor"),
            col("ancestor").alias("next_ancestor"),
            col("depth").alias("next_depth"),
            is_resolved.alias("next_arrived"),
        )
        resolved_df = resolved_df.union(state.filter(is_resolved))
        state = (
            state.filter(~is_resolved)
            .join(ancestor_lookup, "ancestor")
            .select(
                "node",
                "parent",
                "next_ancestor",
                col("depth") + col("next_depth"),
                "next_arrived",
            )
            .toDF(*resolved_df.columns)
        )
    return resolved_df.union(state).select(
        "node",
        "parent",
        when(is_resolved, col("ancestor")).alias("root"),
        when(is_resolved, col("depth")).alias("depth"),
    )


def _select_nearest_source(candidates: DataFrame) -> DataFrame:
    return (
        candidates.groupBy("node")
        .agg(F.min(struct("hops", "source")).alias("best"))
        .select("node", "best.*")
    )


def _detect_skewed_roots(edges: DataFrame) -> Column:
    return detect_skewed_groups(count_rows_by_key(edges, ["root"]), ["root"])


def _expand_frontier(
    frontier: DataFrame, edges: DataFrame, is_skewed: Column
) -> DataFrame:
    outgoing_edges = salted_join(
        edges, frontier.withColumnRenamed("node", "root"), ["root"], is_skewed
    )
    return outgoing_edges.select(
        "node", (col("hops") + col("depth")).alias("hops"), "source"
    )


def _relax_edges(distances: DataFrame, edges: DataFrame) -> DataFrame:
    """Relax (`root`, `node`, `depth`) edges until the (`node`, `hops`, `source`) distances converge.

    Each iteration materializes only the rows it improves.
    """
    deltas = [materialize(distances)]
    is_skewed = _detect_skewed_roots(edges)
    while True:
        known_distances = reduce(DataFrame.union, deltas)
        previous_df = known_distances.select(
            col("node").alias("known_node"), struct("hops", "source").alias("known")
        )
        is_dominated = (col("node") == col("known_node")) & (
            col("known") <= struct("hops", "source")
        )
        updates = _select_nearest_source(
            _expand_frontier(deltas[-1], edges, is_skewed)
        ).join(previous_df, is_dominated, "left_anti")
        updates, metrics = materialize_with_metrics(updates, rows=count("*"))
        if not metrics["rows"]:
            return materialize(_select_nearest_source(known_distances))
        if len(deltas) == MAX_MATERIALIZED_PASSES:
            compacted_df = materialize(_select_nearest_source(known_distances))
            release(*deltas)
            deltas = [compacted_df]
        deltas.append(updates)


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each `node` reachable from `sources` along `parent` -> `node` edges, with `hops` and its nearest `source`.

    Ties resolve to the smallest `source`. Chains of single-parent nodes are compressed by
    pointer jumping, so only nodes with multiple parents cost an iteration each.
    """
    sources = sources.select("node").distinct()
    edges = materialize(
        edges.select("node", "parent").distinct().join(sources, "node", "left_anti")
    )
    parents, metrics = materialize_with_metrics(
        edges.groupBy("node").agg(
            F.min("parent").alias("parent"), (count("*") > 1).alias("is_junction")
        ),
        junctions=count_if("is_junction"),
    )
    chains = (
        find_roots(parents.filter("NOT is_junction"))
        .filter(col("root").isNotNull())
        .drop("parent")
    )
    distances = sources.select(
        "node", lit(0).cast("bigint").alias("hops"), col("node").alias("source")
    )
    if metrics["junctions"]:
        junction_edges = edges.join(parents.filter("is_junction"), "node", "left_semi")
        compressed_edges = junction_edges.join(
            chains.withColumnRenamed("node", "parent"), "parent", "left"
        ).select(
            "node",
            coalesce("root", "parent").alias("root"),
            (coalesce("depth", lit(0)) + 1).alias("depth"),
        )
        distances = _relax_edges(distances, materialize(compressed_edges))
    return distances.union(
        _expand_frontier(distances, chains, _detect_skewed_roots(chains))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    neighbours = (
        edges.select("low", "high")
        .union(edges.select("high", "low"))
        .toDF("node", "neighbour")
    )
    node = col("node")
    neighbour = col("neighbour")
    min_neighbour = col("least")
    larger_neighbours = with_group_aggregates(
        neighbours, aggregate_by("node", least=F.min(neighbour))
    ).filter(neighbour > node)
    return larger_neighbours.select(
        neighbour, least(min_neighbour, node), min_neighbour < node
    ).toDF("high", "low", "moved")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    is_reassigned = col("low") != col("least")
    return with_group_aggregates(
        edges, aggregate_by("high", least=F.min("low"))
    ).select(
        when(is_reassigned, col("low")).otherwise(col("high")).alias("high"),
        col("least").alias("low"),
        (is_reassigned | col("moved")).alias("moved"),
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component`, the smallest node ID connected to each `node` through the undirected (`a`, `b`) edges.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond", until every component is a single star.
    """
    canonical_edges = edges.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    star_edges = materialize(canonical_edges.distinct())
    while True:
        next_edges = (
            _small_star(_large_star(star_edges))
            .groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
        )
        next_edges, metrics = materialize_with_metrics(
            next_edges, moved=count_if("moved")
        )
        release(star_edges)
        star_edges = next_edges
        if not metrics["moved"]:
            break
    labelled_nodes = nodes.join(
        star_edges.select(col("high").alias("node"), "low"), "node", "left"
    )
    return labelled_nodes.withColumn("component", coalesce("low", "node")).drop("low")
