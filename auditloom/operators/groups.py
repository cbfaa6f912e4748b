"""Join group aggregates back to their rows, using salting to handle skewed keys.

A window would send a skewed group to a single task. So would joining rows to their own
aggregate, since Spark does not split a skewed join whose side ends in an aggregation.
Instead, rows are salted and each group's aggregates are replicated to the salt buckets it occupies.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from auditloom.operators.ordering import top

# One bucket per bit of a 64-bit mask. Spark can split a bucket that is still too large.
SALT_BUCKETS = 64

# Joins salt only the groups above this row count, up to the MAX_SKEWED_GROUPS largest.
SKEW_THRESHOLD_ROWS = 10_000
MAX_SKEWED_GROUPS = 1_000


class AggregationSpec(NamedTuple):
    keys: tuple[str, ...]
    figures: dict[str, Column]


def aggregate_by(*keys: str, **aggregates: Column) -> AggregationSpec:
    """Define named aggregates grouped by `keys`. Null keys also form groups."""
    return AggregationSpec(keys, aggregates)


def _build_salted_aggregates(salted_df: DataFrame, spec: AggregationSpec) -> DataFrame:
    salt_bitmask = bit_or(
        call_function("shiftleft", lit(1).cast("bigint"), col("_lane"))
    )
    aggregated_df = salted_df.groupBy(
        *(col(key).alias(f"_group_{key}") for key in spec.keys)
    ).agg(
        salt_bitmask.alias("_occupied"),
        *(aggregate.alias(name) for name, aggregate in spec.figures.items()),
    )
    used_salts = F.filter(
        sequence(lit(0), lit(SALT_BUCKETS - 1)),
        lambda salt: getbit("_occupied", salt) == 1,
    )
    return aggregated_df.withColumn("_group_lane", explode(used_salts))


def with_group_aggregates(df: DataFrame, *specs: AggregationSpec) -> DataFrame:
    """Add the aggregates from each `aggregate_by(...)` spec to every row.

    `df` is scanned once more per spec, so it should be materialized or pre-aggregated.
    Duplicate rows get the same salt, so it should also be deduplicated; otherwise see `salted_join_totals`.
    """
    salted_df = df.withColumn(
        "_lane", pmod(xxhash64(*df.columns), lit(SALT_BUCKETS)).cast("int")
    )
    result = salted_df
    for spec in specs:
        key_conditions = [
            col(key).eqNullSafe(col(f"_group_{key}")) for key in spec.keys
        ]
        joined_df = result.join(
            _build_salted_aggregates(salted_df, spec),
            [*key_conditions, col("_lane") == col("_group_lane")],
        )
        result = joined_df.select(*result.columns, *spec.figures)
    return result.drop("_lane")


def detect_skewed_groups(
    totals: DataFrame, keys: list[str], heavy_rows: int = SKEW_THRESHOLD_ROWS
) -> Column:
    """Return a predicate matching the largest groups in `totals` whose `row_count` exceeds `heavy_rows`.

    Any other group is either within the threshold or holds at most 1 / `MAX_SKEWED_GROUPS` of the rows.
    """
    key_hash = xxhash64(*keys)
    skewed_hashes = top(
        totals.filter(col("row_count") > heavy_rows), MAX_SKEWED_GROUPS, "row_count"
    ).select(key_hash)
    return key_hash.isin([hash_value for (hash_value,) in skewed_hashes.collect()])


def count_rows_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias("row_count"))


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], is_skewed: Column
) -> DataFrame:
    """Inner join `df` to `lookup_df`, salting skewed groups by partition ID so duplicate rows are also distributed."""
    # A retried task reads the same rows, so they get the same salt again.
    row_salt = when(is_skewed, spark_partition_id() % SALT_BUCKETS).otherwise(0)
    lookup_salts = explode(
        sequence(lit(0), when(is_skewed, SALT_BUCKETS - 1).otherwise(0))
    )
    salted_df = df.withColumn("_lane", row_salt)
    return salted_df.join(
        lookup_df.withColumn("_lane", lookup_salts), [*keys, "_lane"]
    ).drop("_lane")


def salted_join_totals(
    df: DataFrame,
    totals: DataFrame,
    keys: list[str],
    heavy_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Run `salted_join` against materialized `totals`, which has one row per group with its `row_count`.

    A large group missing from `totals` is not salted, so filter out unwanted groups after the join.
    """
    return salted_join(df, totals, keys, detect_skewed_groups(totals, keys, heavy_rows))


def salted_lookup(df: DataFrame, lookup_df: DataFrame, keys: list[str]) -> DataFrame:
    """Run `salted_join` on a materialized `df`, first counting its rows per key to detect skew."""
    return salted_join(
        df, lookup_df, keys, detect_skewed_groups(count_rows_by_key(df, keys), keys)
    )
