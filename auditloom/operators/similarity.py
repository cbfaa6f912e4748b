"""An exact set similarity join using prefix filtering (Xiao et al., "Efficient Similarity Joins").

With tokens in a global order, rarest first, two similar sets must share a prefix
token, so frequent tokens usually generate no candidates. When many sets contain only
frequent tokens, bitmap signatures prune most pairs before the shuffle (Sandes
et al., "Bitmap Filter"). No set has to fit in memory: prefixes are derived from
counts, and overlaps are summed across shards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from auditloom.operators.groups import aggregate_by, with_group_aggregates
from auditloom.storage import materialize, materialize_with_metrics

# A token's index entries and a set's owners are hashed into blocks of about this size, each joined in its own task.
BLOCK_SIZE = 256

# The largest set is split into shards of about this many tokens.
SHARD_SIZE = 10_000

# Tokens of similar frequency are hashed into this many rank buckets (the `grade` column).
_GRADES_PER_FREQUENCY = 64

# Number of 64-bit words in a signature. Each token in the set flips one bit.
_SIGNATURE_WORDS = 4

# Prevents floating-point rounding error in a product from tightening a bound.
_EPSILON = 1e-9


def _min_overlap(ratio: float, size: Column) -> Column:
    return ceil(size * ratio - _EPSILON)


def _bitmap_signature() -> Column:
    position = pmod(F.hash("token"), lit(64 * _SIGNATURE_WORDS))
    bit = call_function("shiftleft", lit(1).cast("bigint"), position % 64)
    words = (
        when(shiftright(position, 6) == word, bit).otherwise(0)
        for word in range(_SIGNATURE_WORDS)
    )
    return array(*map(bit_xor, words))


def _hamming_distance(left: Column, right: Column) -> Column:
    """Count the differing bits of two signatures, a lower bound on the size of the sets' symmetric difference."""
    return sum(
        bit_count(left[word].bitwiseXOR(right[word]))
        for word in range(_SIGNATURE_WORDS)
    )


def _summarize_owner_sets(members: DataFrame, min_size: int) -> DataFrame:
    """Compute each owner's `size`, `signature` and `set_id`, an order-independent 128-bit digest of its tokens."""
    hash_halves = (
        bit_xor(xxhash64(lit(half), "token")).alias(half) for half in ("high", "low")
    )
    owner_sets = members.groupBy("owner").agg(
        count("*").alias("size"),
        _bitmap_signature().alias("signature"),
        struct(*hash_halves).alias("set_id"),
    )
    return owner_sets.filter(col("size") >= min_size)


def _find_shared_tokens(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Return each set's tokens that have multiple owners, with a `grade` that ranks them rarest first."""
    shared = with_group_aggregates(
        members, aggregate_by("token", holders=count("*"))
    ).filter(col("holders") > 1)
    log_frequency = floor(4 * log2("holders"))
    grade = log_frequency * _GRADES_PER_FREQUENCY + pmod(
        xxhash64("token"), lit(_GRADES_PER_FREQUENCY)
    )
    return shared.join(sets, "owner").select(
        "set_id", "size", "signature", "token", grade.alias("grade")
    )


def _select_prefix_tokens(tokens: DataFrame, threshold: float) -> DataFrame:
    """Select each set's prefix: the tokens whose suffix length (`remaining`) can still meet the threshold."""
    # Each window partition has one row per grade, so a few thousand rows at most.
    grade_desc_window = Window.partitionBy("set_id").orderBy(desc("grade"))
    grades = tokens.groupBy("set_id", "size", "grade").count()
    grades = grades.withColumn("remaining", F.sum("count").over(grade_desc_window))
    prefix_grades = grades.filter(
        col("remaining") >= _min_overlap(threshold, col("size"))
    )
    return tokens.join(
        prefix_grades.select("set_id", "grade", "remaining"), ["set_id", "grade"]
    ).drop("grade")


def _generate_candidate_pairs(
    prefixes: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Pair each set with smaller sets that share a prefix token and pass the positional and bitmap filters."""
    overlap_ratio = threshold / (1 + threshold)
    # The smaller set of a pair only needs a shorter prefix indexed.
    is_indexed = col("remaining") >= _min_overlap(2 * overlap_ratio, col("size"))
    num_blocks = col("blocks")
    blocked = with_group_aggregates(
        prefixes, aggregate_by("token", blocks=ceil(count_if(is_indexed) / block_size))
    )
    small = blocked.filter(is_indexed & (num_blocks > 0)).withColumn(
        "block", pmod(xxhash64("set_id"), num_blocks)
    )
    large = blocked.filter(num_blocks > 0).withColumn(
        "block", explode(sequence(lit(0), num_blocks - 1))
    )

    total_size = col("large.size") + col("small.size")
    min_overlap = _min_overlap(overlap_ratio, total_size)
    is_smaller = struct("small.size", "small.set_id") < struct(
        "large.size", "large.set_id"
    )
    pairs = large.alias("large").join(
        small.alias("small").hint("shuffle_hash"), ["token", "block"]
    )
    passes_positional = least("large.remaining", "small.remaining") >= min_overlap
    passes_bitmap = (
        _hamming_distance(col("large.signature"), col("small.signature"))
        <= total_size - 2 * min_overlap
    )
    candidates = pairs.filter(passes_bitmap & passes_positional & is_smaller)
    return candidates.select(
        col("large.set_id").alias("set_a"), col("small.set_id").alias("set_b")
    ).distinct()


def _compute_similarity(
    candidates: DataFrame, tokens: DataFrame, shard_count: int
) -> DataFrame:
    """Compute the exact Jaccard `similarity` of each candidate pair."""
    shard = pmod(xxhash64("token"), lit(shard_count))
    shards = tokens.groupBy("set_id", "size", shard).agg(collect_list("token"))

    def alias_shards(side: str) -> DataFrame:
        return shards.toDF(f"set_{side}", f"size_{side}", "shard", f"tokens_{side}")

    overlap = F.sum(array_size(array_intersect("tokens_a", "tokens_b")))
    return (
        candidates.join(alias_shards("a"), "set_a")
        .join(alias_shards("b"), ["set_b", "shard"])
        .groupBy("set_a", "set_b", "size_a", "size_b")
        .agg((overlap / (col("size_a") + col("size_b") - overlap)).alias("similarity"))
        .select("set_a", "set_b", "similarity")
    )


def _expand_to_owner_pairs(
    set_pairs: DataFrame, owner_sets: DataFrame, block_size: int
) -> DataFrame:
    """Expand (`set_a`, `set_b`) pairs into unique pairs of distinct owners, partitioned by pair of owner blocks."""
    owners = with_group_aggregates(
        owner_sets.select("set_id", "owner"),
        aggregate_by("set_id", blocks=ceil(count("*") / block_size)),
    )
    by_block = owners.groupBy(
        "set_id", "blocks", pmod(xxhash64("owner"), "blocks").alias("block")
    )
    blocks = materialize(by_block.agg(collect_list("owner").alias("owners")))
    counts = blocks.select("set_id", "blocks").distinct()

    tiles = set_pairs.join(counts.toDF("set_a", "blocks_a"), "set_a").join(
        counts.toDF("set_b", "blocks_b"), "set_b"
    )
    for side in "ab":
        join_keys = [f"set_{side}", f"block_{side}"]
        tiles = tiles.withColumn(
            join_keys[1], explode(sequence(lit(0), col(f"blocks_{side}") - 1))
        )
        tiles = tiles.join(
            blocks.select("set_id", "block", "owners").toDF(
                *join_keys, f"owners_{side}"
            ),
            join_keys,
        )
    sets_differ = col("set_a") != col("set_b")
    tiles = tiles.filter(sets_differ | (col("block_a") <= col("block_b")))
    # Tiles (block pairs) are small but explode into many rows, so AQE must not coalesce their partitions by size.
    num_partitions = owner_sets.sparkSession.sparkContext.defaultParallelism
    tiles = tiles.repartition(num_partitions, "set_a", "block_a", "set_b", "block_b")
    pairs = tiles.withColumn("a", explode("owners_a")).withColumn(
        "b", explode("owners_b")
    )
    unique_pairs = pairs.filter(
        sets_differ | (col("block_a") < col("block_b")) | (col("a") < col("b"))
    )
    return unique_pairs.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b"), "similarity"
    )


def find_similar_sets(
    members: DataFrame,
    threshold: float,
    min_size: int = 1,
    block_size: int = BLOCK_SIZE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return all owner pairs (`a` < `b`) whose sets have a Jaccard `similarity` of at least `threshold`.

    `members` must have `owner` and `token` columns. Identical sets are deduplicated before comparison.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    members = materialize(members.select("owner", "token").distinct())
    owner_sets, metrics = materialize_with_metrics(
        _summarize_owner_sets(members, min_size), largest=F.max("size")
    )
    sets = owner_sets.groupBy("set_id", "size", "signature").agg(
        F.min("owner").alias("owner"), count("*").alias("owners")
    )
    tokens = materialize(_find_shared_tokens(members, sets))

    candidates = _generate_candidate_pairs(
        materialize(_select_prefix_tokens(tokens, threshold)), threshold, block_size
    )
    shard_count = math.ceil((metrics["largest"] or 1) / shard_size)
    similar_pairs = _compute_similarity(candidates, tokens, shard_count).filter(
        col("similarity") >= threshold
    )
    identical_pairs = sets.filter(col("owners") > 1).select(
        "set_id", "set_id", lit(1.0)
    )
    return _expand_to_owner_pairs(
        similar_pairs.union(identical_pairs), owner_sets, block_size
    )
