"""Tables derived from events: the declared event table and the daily summaries."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    inline,
    lit,
    struct,
    when,
)

from auditloom import storage
from auditloom.functions import events as ev
from auditloom.functions.times import utc_day
from auditloom.schema import DECLARED_FIELDS, declared_schema


def _quote_table_name(table_name: str) -> str:
    if not re.fullmatch(r"\w+(\.\w+){0,2}", table_name):
        raise ValueError(f"Not a table name: {table_name!r}")
    return ".".join(f"`{part}`" for part in table_name.split("."))


def create_table_sql(table_name: str, location: str | None = None) -> str:
    """Build the `CREATE TABLE IF NOT EXISTS` statement for the event table, including column comments."""
    statement = f"CREATE TABLE IF NOT EXISTS {_quote_table_name(table_name)} ({declared_schema().toDDL()}) USING parquet"
    if location is None:
        return statement
    return f"{statement} LOCATION '" + re.sub(r"(['\\])", r"\\\1", location) + "'"


def get_table_location(spark: SparkSession, table_name: str) -> str | None:
    """Return the table's storage location, or None if the table does not exist."""
    if not spark.catalog.tableExists(_quote_table_name(table_name)):
        return None
    location_row = (
        spark.sql(f"DESCRIBE TABLE EXTENDED {_quote_table_name(table_name)}")
        .filter("col_name = 'Location'")
        .first()
    )
    return location_row and location_row.data_type


def load_event_table(
    events: DataFrame, table_name: str, location: str | None = None
) -> DataFrame:
    """Create the table if needed and overwrite it with `events`, so reruns are idempotent.

    Raises without modifying an existing table if its columns differ or it is not at the given `location`.
    """
    spark = events.sparkSession
    existing_path = get_table_location(spark, table_name)
    if (
        location
        and existing_path
        and storage.canonicalize_path(spark, existing_path)
        != storage.canonicalize_path(spark, location)
    ):
        raise FileExistsError(
            f"Table {table_name} is stored in {existing_path}; choose that folder or another table name"
        )
    spark.sql(create_table_sql(table_name, location))
    table_columns = spark.table(_quote_table_name(table_name)).columns
    if table_columns != declared_schema().names:
        raise ValueError(
            f"Table {table_name} exists with other columns: {', '.join(table_columns)}"
        )
    events.select(*(field.column for field in DECLARED_FIELDS)).write.insertInto(
        _quote_table_name(table_name), overwrite=True
    )
    return spark.table(_quote_table_name(table_name))


def describe_event_table(table: DataFrame) -> DataFrame:
    """Return the position, type and non-null count of each declared field."""
    non_null_counts = (count(field.key).alias(field.key) for field in DECLARED_FIELDS)
    counts = table.agg(count("*").alias("row_count"), *non_null_counts)
    field_stats = (
        struct(
            lit(field.key).alias("field_name"),
            lit(position).alias("field_position"),
            lit(field.declared_type).alias("declared_type"),
            lit(table.schema[field.key].nullable).alias("is_nullable"),
            "row_count",
            col(field.key).alias("filled_count"),
        )
        for position, field in enumerate(DECLARED_FIELDS, start=1)
    )
    return storage.materialize(counts).select(inline(array(*field_stats)))


def compute_activity_totals(events: DataFrame) -> DataFrame:
    """Count events, errors and distinct users per day, account and service, with subtotals and a grand total."""
    group_keys = ["event_date", "recipient_account_id", "event_source"]
    dated_events = ev.with_response(
        ev.filter_with_event_time(events), "error_code"
    ).withColumn("event_date", utc_day("event_time"))
    # Pre-aggregate by group and user, because the rollup replicates each input row for every level.
    per_user = ev.pre_aggregate(
        dated_events, *group_keys, "user_name", errors=count_if(ev.is_refused())
    )
    rollup_level = (
        when(grouping("event_date") == 1, "all")
        .when(grouping("recipient_account_id") == 1, "day")
        .when(grouping("event_source") == 1, "account")
        .otherwise("service")
    )
    totals = (
        per_user.rollup(*group_keys)
        .agg(
            rollup_level.alias("total_level"),
            F.sum("event_count").alias("event_count"),
            F.sum("errors").alias("error_count"),
            count_distinct("user_name").alias("unique_users"),
        )
        .select(
            "total_level", *group_keys, "event_count", "error_count", "unique_users"
        )
    )
    if ev.filter_with_event_time(events).isEmpty():
        # A rollup over empty input returns no rows, so add the grand total explicitly.
        grand_total = events.sparkSession.range(1).select(
            lit("all").alias("total_level")
        )
        return totals.unionByName(grand_total, allowMissingColumns=True).fillna(0)
    return totals
