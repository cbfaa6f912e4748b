"""Semi-join and anti-join wide rows against a set of keys without shuffling the full table.

A join shuffles both sides in full once the key set is too large to broadcast. Instead, a size-bounded Bloom filter
is applied during the scan, and only candidate matches are joined. The result is exact for any number of keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    collect_list,
    count,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from auditloom.storage import materialize, materialize_with_metrics

# The Bloom filter has one 64-bit word per key, capped at 16 MB. Each key sets up to BITS_PER_KEY bits in its word.
MAX_WORDS = 2**21
BITS_PER_KEY = 4


class KeySet:
    """The materialized distinct values of one column, with a Bloom filter over them. `size` is the key count."""

    def __init__(self, rows: DataFrame, key: str):
        self.key = key
        self.keys, metrics = materialize_with_metrics(
            rows.select(key).distinct(), size=count("*")
        )
        self.size = metrics["size"]

        num_words = min(max(self.size, 1), MAX_WORDS)
        self._word = pmod(xxhash64(key), lit(num_words)).cast("int")
        bit_positions = (
            pmod(F.hash(key, lit(seed)), lit(64)) for seed in range(BITS_PER_KEY)
        )
        one = lit(1).cast("bigint")
        self._bits = reduce(
            Column.bitwiseOR,
            (call_function("shiftleft", one, position) for position in bit_positions),
        )
        zero_words = (
            rows.sparkSession.range(num_words, numPartitions=1)
            .select("id", lit(0))
            .toDF("word", "bits")
        )
        bitmasks = zero_words.union(self.keys.select(self._word, self._bits))
        filter_words = bitmasks.groupBy("word").agg(bit_or("bits").alias("bits"))
        word_array = sort_array(collect_list(struct("word", "bits")))["bits"]
        self._filter = materialize(filter_words.agg(word_array.alias("words")))

    def _may_match(self) -> Column:
        return (
            get(self._filter.scalar(), self._word).bitwiseAND(self._bits) == self._bits
        )

    def likely(self, rows: DataFrame) -> DataFrame:
        """Return the rows that pass the Bloom filter, without a shuffle. May include false positives."""
        return rows.filter(self._may_match())

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set. False positives are identified using only the key column."""
        candidates = self.likely(rows).dropna(subset=self.key)
        false_positives = candidates.select(self.key).join(
            self.keys, self.key, "left_anti"
        )
        return (
            candidates
            if false_positives.isEmpty()
            else KeySet(false_positives, self.key).others(candidates)
        )

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set. Only rows that pass the Bloom filter are joined."""
        false_positives = self.likely(rows).join(self.keys, self.key, "left_anti")
        return rows.filter(~self._may_match()).unionByName(false_positives)
