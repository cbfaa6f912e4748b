"""Sorting, top-k and selecting one row per group, always with nulls last."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_last,
    inline,
    lit,
    spark_partition_id,
    struct,
)

from auditloom.storage import materialize


def salted_sort(df: DataFrame, *sort_cols: Column, parses: bool = True) -> DataFrame:
    """Sort globally, salting with the partition ID to spread skewed sort keys across tasks.

    A sort reads its input twice, first to sample range bounds. If the scan `parses` JSON,
    the selected rows are shuffled beforehand to avoid parsing the whole log again.
    """
    return (df.hint("rebalance") if parses else df).orderBy(
        *sort_cols, spark_partition_id()
    )


def sort_by_time_desc(df: DataFrame, parses: bool = True) -> DataFrame:
    return salted_sort(df, desc_nulls_last("event_time"), parses=parses)


def top(df: DataFrame, limit: int, order_by: str, *tiebreakers: str) -> DataFrame:
    """The `count` rows with the highest `by`; ties go by the other columns in code point order."""
    return df.orderBy(
        desc(order_by), *(asc_nulls_last(name) for name in tiebreakers)
    ).limit(limit)


def sort_key(*columns: str) -> Column:
    """Build a struct that sorts by each column in turn, nulls last.

    Taking its `min` selects one row per group. Unlike a ranking window, this uses partial
    aggregation before the shuffle, so a skewed group is never sent to a single task in full.
    """
    fields = [
        field
        for name in columns
        for field in (col(name).isNull().alias(f"_no_{name}"), col(name))
    ]
    return struct(*fields)


def stack_values(
    df: DataFrame, sections: Mapping[str, str], *id_cols: str
) -> DataFrame:
    """Unpivot to one row per input row and section, with `section_name` and the column's value as `item_name`."""
    pairs = (
        struct(lit(section).alias("section_name"), col(column).alias("item_name"))
        for section, column in sections.items()
    )
    return df.select(*id_cols, inline(array(*pairs)))


def value_counts(
    df: DataFrame, sections: Mapping[str, str], limits: Mapping[str, int]
) -> DataFrame:
    """Compute `event_count` for each non-null value of several columns in one pass, most frequent first.

    A section named in `limits` keeps only that many of its most frequent values.
    """
    values = stack_values(df, sections).filter(col("item_name").isNotNull())
    counts = materialize(
        values.groupBy("section_name", "item_name").agg(count("*").alias("event_count"))
    )
    result = counts.filter(~col("section_name").isin(list(limits)))
    for section, limit in limits.items():
        result = result.union(
            top(
                counts.filter(col("section_name") == section),
                limit,
                "event_count",
                "item_name",
            )
        )
    return result.orderBy("section_name", desc("event_count"), "item_name")


def to_report_section(
    df: DataFrame, name: str, item: Column | str, amount: Column | str
) -> DataFrame:
    """Format `df` as one section of a long-format report: `section_name`, `item_name` and `amount`."""
    selected = df.select(item, amount).toDF("item_name", "amount")
    return selected.select(
        lit(name).alias("section_name"),
        col("item_name").cast("string"),
        col("amount").cast("bigint"),
    )


def metrics_to_section(metrics: DataFrame, name: str) -> DataFrame:
    """Unpivot a single row of metrics into a report section with one item per column."""
    return to_report_section(
        metrics.unpivot([], metrics.columns, "figure", "value"), name, "figure", "value"
    )
