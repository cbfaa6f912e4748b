"""Cluster near-duplicate documents using LSH banding of SetSketch registers, verified on the full shingle sets.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no further work.
2. Nodes that match in a band of registers share a bucket. Buckets with the same minimum node id (the leader)
   form one candidate group, so a shingle set is shuffled once per group rather than once per band or pair.
3. Each task processes one tile of a group. It computes likelihood-based similarity estimates for pairs that share a
   band, verifies those that may reach the threshold, and emits only edges that merge two components. A tile
   therefore has fewer edges than nodes.
4. A group too large for one tile is hash-partitioned into blocks, and pairs within each block are compared first.
   This usually connects most of the group. Only nodes outside its largest component are then compared across blocks.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from auditloom.llm import set_sketch
from auditloom.llm.arrays import (
    lengths_to_offsets,
    from_lists,
    splitmix64,
    owners,
    concat_ranges,
    reduce_lists,
    to_lists,
    to_struct,
)
from auditloom.llm.batches import (
    CHUNK_BYTES,
    apply_kernel,
    temp_column_name,
    sanitized_text,
    with_struct_fields,
)
from auditloom.llm.words import WHITE_SPACE, from_bytes, split_words, to_bytes
from auditloom.operators.graphs import connected_components
from auditloom.operators.groups import salted_join_totals
from auditloom.storage import materialize, materialize_with_metrics

# A node's band bitmask must fit in a long, as must a band's registers at one byte each.
MAX_BANDS, MAX_BAND_WIDTH = 40, 8

# Shingle budget per node when sizing blocks. Larger nodes use proportionally more of a block's capacity.
SHINGLES_PER_NODE = 2048


class Settings(NamedTuple):
    shingle_words: int
    threshold: Fraction
    bands: int
    band_width: int

    @classmethod
    def of(cls, shingle_words: int, threshold: float, miss_rate: float) -> Settings:
        """Choose the widest bands whose false negative rate at `threshold` is at most `miss_rate`."""
        for band_width in range(MAX_BAND_WIDTH, 0, -1):
            for num_bands in range(1, MAX_BANDS + 1):
                if (
                    0 < threshold <= 1
                    and (1 - threshold**band_width) ** num_bands <= miss_rate
                ):
                    return cls(
                        shingle_words,
                        Fraction(threshold).limit_denominator(10**6),
                        num_bands,
                        band_width,
                    )
        raise ValueError(
            f"No banding finds a similarity of {threshold} with a miss rate of {miss_rate}"
        )


def hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with per-text offsets."""
    words = split_words(texts, WHITE_SPACE)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.distinct.cast(pa.binary()).to_pylist()),
        np.uint64,
    )
    # Zero-pad each text so that one shorter than `shingle_words` still produces a single shingle.
    padded = np.zeros(len(words.codes) + len(texts) * shingle_words, np.uint64)
    padded[np.arange(len(words.codes)) + owners(words.bounds) * shingle_words] = (
        word_hashes[words.codes]
    )
    window_hashes = sum(
        np.roll(padded, -position) * factor
        for position, factor in enumerate(
            splitmix64(np.arange(shingle_words)) | np.uint64(1)
        )
    )

    counts = np.diff(words.bounds)
    counts = np.maximum(counts - shingle_words + 1, counts > 0)
    shingles = window_hashes[
        concat_ranges(words.bounds[:-1] + np.arange(len(texts)) * shingle_words, counts)
    ]
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    unique_indices = np.flatnonzero(is_first_occurrence[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def _compute_sketches(settings: Settings, texts: pa.Array) -> pa.StructArray:
    shingles, offsets = hash_shingles(texts, settings.shingle_words)
    num_registers = settings.bands * settings.band_width
    return to_struct(
        n_shingles=np.diff(offsets),
        fingerprint=[
            xxhash.xxh3_128_digest(shingles[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ],
        registers=from_bytes(
            set_sketch.sketch(shingles, offsets, num_registers),
            np.arange(len(texts) + 1) * num_registers,
            pa.binary(),
        ),
    )


def _build_shingle_arrays(settings: Settings, texts: pa.Array) -> pa.ListArray:
    shingles, offsets = hash_shingles(texts, settings.shingle_words)
    return to_lists(shingles.view(np.int64), offsets)


def _find_tile_edges(
    settings: Settings, is_single_block: bool, tile: pa.Table
) -> pa.Table:
    """Return verified edges that merge the tile's components, either within one block or between two."""
    tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
    node_ids, block_ids, band_masks = (
        tile[name].to_numpy() for name in ("node", "block", "bands")
    )
    component_ids = tile["component"].to_numpy().copy()
    registers = to_bytes(tile["registers"].combine_chunks())[0].reshape(
        len(node_ids), -1
    )
    band_values = registers.reshape(len(node_ids), settings.bands, -1) @ (
        256 ** np.arange(settings.band_width)
    )
    shingles, offsets = from_lists(tile["shingles"])
    codes = shingles.dictionary_encode().indices.to_numpy()
    set_sizes = np.diff(offsets)
    in_current_set = np.zeros(len(codes), bool)

    edges = []
    first_block_end = int(np.searchsorted(block_ids, block_ids[0], "right"))
    for i in range(first_block_end):
        candidates = np.arange(
            i + 1 if is_single_block else first_block_end, len(node_ids)
        )
        candidates = candidates[component_ids[candidates] != component_ids[i]]
        band_matches = band_values[candidates] == band_values[i]
        # Compare each pair only in the candidate group of its first matching band.
        candidates = candidates[
            band_matches.any(axis=1)
            & (band_masks[i] >> band_matches.argmax(axis=1) & 1 == 1)
        ]
        if not len(candidates):
            continue
        sketches = (
            registers[i],
            set_sizes[i],
            registers[candidates],
            set_sizes[candidates],
        )
        candidates = candidates[
            set_sketch.estimate_jaccard(*sketches, float(settings.threshold))[1]
        ]

        current_codes = codes[offsets[i] : offsets[i + 1]]
        in_current_set[current_codes] = True
        intersection_sizes = reduce_lists(
            np.add,
            in_current_set[
                codes[concat_ranges(offsets[candidates], set_sizes[candidates])]
            ],
            lengths_to_offsets(set_sizes[candidates]),
        )
        in_current_set[current_codes] = False
        union_sizes = set_sizes[i] + set_sizes[candidates] - intersection_sizes
        for j in candidates[
            intersection_sizes * settings.threshold.denominator
            >= union_sizes * settings.threshold.numerator
        ]:
            if component_ids[j] != component_ids[i]:
                component_ids[component_ids == component_ids[j]] = component_ids[i]
                edges.append((node_ids[i], node_ids[j]))
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def _find_duplicate_edges(
    members_df: DataFrame, shingle_sets_df: DataFrame, settings: Settings
) -> DataFrame:
    """Return edges (`a`, `b`) from the tiles formed by pairing each group member's `block` with its `partners`."""
    tiles_df = members_df.join(shingle_sets_df, "node").withColumn(
        "partner", explode("partners")
    )
    tiles_df = tiles_df.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    return (
        tiles_df.select(
            "leader",
            "low",
            "high",
            "block",
            "node",
            "component",
            "bands",
            "registers",
            "shingles",
        )
        .groupBy("leader", "low", "high")
        .applyInArrow(
            lambda key, tile: _find_tile_edges(settings, key[1] == key[2], tile),
            "a long, b long",
        )
    )


def _assign_candidate_groups(nodes_df: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per `node` and candidate group (`leader`), with a bitmask of the `bands` that assigned it."""
    band_width = settings.band_width
    band = explode(sequence(lit(0), lit(settings.bands - 1)))
    bucket = xxhash64(
        "band", substring("registers", col("band") * band_width + 1, band_width)
    )
    banded_df = nodes_df.withColumn("band", band).select(
        "node", "band", bucket.alias("bucket")
    )
    buckets_df = banded_df.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("row_count")
    )
    collisions_df = salted_join_totals(
        banded_df, materialize(buckets_df.filter("row_count > 1")), ["bucket"]
    )
    members_df = collisions_df.groupBy("node", "leader").agg(
        expr("bit_or(shiftleft(1L, band))").alias("bands")
    )
    return members_df.join(nodes_df.select("node", "n_shingles"), "node")


def _count_blocks(condition: Column, block_nodes: int) -> Column:
    """Return an aggregate expression for the number of blocks needed by the group members matching `condition`."""
    weight = when(
        condition, greatest(col("n_shingles") / SHINGLES_PER_NODE, lit(1))
    ).otherwise(0)
    return ceil(F.sum(weight) / block_nodes)


def _hash_block_id(block_count_col: str) -> Column:
    return pmod(xxhash64("node", "leader"), greatest(block_count_col, lit(1)))


def _prune_unmatchable_nodes(
    members_df: DataFrame, shingle_sets_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop nodes that have too many unshared shingles to reach the threshold with any other node in `members_df`.

    This eliminates candidate groups whose members only have a boilerplate passage in common.
    """
    shingles_df = shingle_sets_df.join(members_df, "node", "left_semi").select(
        "node", explode("shingles").alias("shingle")
    )
    frequencies_df = shingles_df.groupBy("shingle").agg(
        F.min("node").alias("node"), count("*").alias("holders")
    )
    unshared_counts_df = (
        frequencies_df.filter("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("own"))
    )
    max_overlap = col("n_shingles") - coalesce("own", lit(0))
    can_match = (
        max_overlap * threshold.denominator >= col("n_shingles") * threshold.numerator
    )
    return (
        members_df.join(unshared_counts_df, "node", "left")
        .filter(can_match)
        .drop("own")
    )


def _plan_remaining_tiles(members_df: DataFrame, block_nodes: int) -> DataFrame:
    """Assign `block` and `partners` to cover all pairs in a group, except those within its largest component."""
    component_sizes_df = members_df.groupBy("leader", "component").count()
    largest_component = F.max(struct("count", "component"))["component"].alias("main")
    largest_components_df = materialize(
        component_sizes_df.groupBy("leader").agg(
            largest_component, F.sum("count").alias("row_count")
        )
    )
    members_df = salted_join_totals(members_df, largest_components_df, ["leader"]).drop(
        "row_count"
    )

    is_outside_largest = col("component") != col("main")
    block_counts_df = members_df.groupBy("leader").agg(
        _count_blocks(is_outside_largest, block_nodes).alias("outer"),
        _count_blocks(~is_outside_largest, block_nodes).alias("inner"),
        count("*").alias("row_count"),
    )
    members_df = salted_join_totals(
        members_df, materialize(block_counts_df), ["leader"]
    ).filter(col("outer") > 0)
    block_id = when(is_outside_largest, _hash_block_id("outer")).otherwise(
        col("outer") + _hash_block_id("inner")
    )
    partner_blocks = sequence(
        lit(0), col("outer") + when(is_outside_largest, col("inner")).otherwise(0) - 1
    )
    return members_df.withColumns({"block": block_id, "partners": partner_blocks})


def _assign_components(
    texts: DataFrame, nodes_df: DataFrame, settings: Settings, block_nodes: int
) -> DataFrame:
    """Add a `component` column to `nodes_df` with the minimum node id in each connected component."""
    members_df = materialize(_assign_candidate_groups(nodes_df, settings))
    candidate_nodes_df = materialize(
        nodes_df.join(members_df, "node", "left_semi").select(
            "node", "version", "registers"
        )
    )
    join_keys = ["node", "version"]
    candidate_texts_df = candidate_nodes_df.join(
        texts.withColumnRenamed("id", "node"), join_keys
    ).dropDuplicates(join_keys)
    shingles = apply_kernel(
        col("text"), lambda: partial(_build_shingle_arrays, settings), "array<long>"
    )
    shingle_sets_df = materialize(
        candidate_texts_df.select("node", "registers", shingles.alias("shingles"))
    )

    group_sizes_df = members_df.groupBy("leader").agg(
        _count_blocks(lit(True), block_nodes).alias("blocks"),
        count("*").alias("row_count"),
    )
    group_sizes_df, metrics = materialize_with_metrics(
        group_sizes_df, crowded=count_if(col("blocks") > 1)
    )
    members_df = salted_join_totals(members_df, group_sizes_df, ["leader"]).drop(
        "row_count"
    )

    # Replicate the leader to every block so that components can merge across blocks.
    all_blocks = sequence(lit(0), col("blocks") - 1)
    assigned_block = array(_hash_block_id("blocks"))
    is_leader = col("node") == col("leader")
    partitioned_df = members_df.withColumn(
        "block", explode(when(is_leader, all_blocks).otherwise(assigned_block))
    )
    edges_df = _find_duplicate_edges(
        partitioned_df.withColumns(
            {"partners": array("block"), "component": col("node")}
        ),
        shingle_sets_df,
        settings,
    )
    components_df = connected_components(nodes_df, edges_df)
    if not metrics["crowded"]:
        return components_df

    oversized_groups_df = _prune_unmatchable_nodes(
        members_df.filter("blocks > 1"), shingle_sets_df, settings.threshold
    )
    oversized_groups_df = materialize(
        oversized_groups_df.join(components_df.select("node", "component"), "node")
    )
    extra_edges_df = _find_duplicate_edges(
        _plan_remaining_tiles(oversized_groups_df, block_nodes),
        shingle_sets_df,
        settings,
    )
    extra_edges_df, metrics = materialize_with_metrics(extra_edges_df, links=count("*"))
    return (
        connected_components(
            nodes_df, extra_edges_df.union(components_df.select("node", "component"))
        )
        if metrics["links"]
        else components_df
    )


def _cluster_texts(texts: DataFrame, settings: Settings, block_nodes: int) -> DataFrame:
    """Return `id`, `version`, `n_shingles` and `component` for each distinct `id`."""
    sketch_schema = "n_shingles long, fingerprint binary, registers binary"
    sketch = apply_kernel(
        col("text"),
        lambda: partial(_compute_sketches, settings),
        sketch_schema,
        CHUNK_BYTES // 4,
    )
    canonical_version = F.min(
        struct("version", "n_shingles", "fingerprint", "registers")
    ).alias("chosen")
    sketches_df = with_struct_fields(texts, sketch).drop("text")
    documents_df = materialize(
        sketches_df.groupBy("id").agg(canonical_version).select("id", "chosen.*")
    )

    nonempty_docs_df = documents_df.filter("n_shingles > 0")
    representative = F.min(
        struct(col("id").alias("node"), "version", "n_shingles", "registers")
    ).alias("first")
    nodes_df = nonempty_docs_df.groupBy("fingerprint").agg(
        representative, count("*").alias("row_count")
    )
    nodes_df = materialize(nodes_df.select("fingerprint", "row_count", "first.*"))

    components_df = _assign_components(texts, nodes_df, settings, block_nodes).select(
        "fingerprint", "row_count", "component"
    )
    clustered_df = salted_join_totals(
        nonempty_docs_df, materialize(components_df), ["fingerprint"]
    )
    empty_docs_df = documents_df.filter("n_shingles = 0").select(
        "id", "version", "n_shingles", "id"
    )
    return clustered_df.select("id", "version", "n_shingles", "component").union(
        empty_docs_df
    )


def _select_versioned_texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Select `id`, `text`, and a `version` hash that distinguishes texts with the same id."""
    texts = docs.select(
        col(doc_id).cast("bigint").alias("id"), sanitized_text(text).alias("text")
    )
    return texts.filter(col("id").isNotNull()).withColumn("version", xxhash64("text"))


def cluster(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
    block_nodes: int = 512,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents and return one row per integer id.

    Each row has `n_shingles`, `component_id` (the minimum id in its connected component) and `kept` (whether the
    document's id equals `component_id`).

    Text is split on ASCII whitespace, and A-Z is lowercased. A document's shingle set contains the distinct sequences
    of `shingle_words` consecutive words in its full text; a shorter text yields a single shingle. Two documents match
    if their Jaccard similarity is at least `threshold`. Banding misses a pair at the threshold with probability at
    most `miss_rate`, and more similar pairs far less often. `block_nodes` sets task size and never affects the result.

    Null texts and texts without words have an empty shingle set and never match. Rows with a null id are excluded.
    For duplicate ids, the text with the smallest hash is used. Empty input gives empty output,
    and other columns are ignored.
    """
    clusters_df = _cluster_texts(
        _select_versioned_texts(docs, doc_id, text),
        Settings.of(shingle_words, threshold, miss_rate),
        block_nodes,
    )
    is_representative = col("id") == col("component")
    return clusters_df.select("id", "n_shingles", "component", is_representative).toDF(
        doc_id, "n_shingles", "component_id", "kept"
    )


def deduplicate(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
    block_nodes: int = 512,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one full row for each document that `cluster` marks as `kept`, plus all rows with a null id."""
    clusters_df = _cluster_texts(
        _select_versioned_texts(docs, doc_id, text),
        Settings.of(shingle_words, threshold, miss_rate),
        block_nodes,
    )
    id_col, version_col, row_number_col = (temp_column_name() for _ in range(3))
    representatives_df = (
        clusters_df.filter(col("id") == col("component"))
        .select("id", "version")
        .toDF(id_col, version_col)
    )
    keyed_df = docs.withColumns(
        {
            id_col: col(doc_id).cast("bigint"),
            version_col: xxhash64(sanitized_text(text)),
        }
    )
    dedup_window = Window.partitionBy(id_col, version_col).orderBy(id_col)
    deduplicated_df = keyed_df.join(
        representatives_df, [id_col, version_col], "left_semi"
    ).withColumn(row_number_col, row_number().over(dedup_window))
    deduplicated_df = deduplicated_df.filter(col(row_number_col) == 1).drop(
        id_col, version_col, row_number_col
    )
    return deduplicated_df.union(docs.filter(col(doc_id).isNull()))
