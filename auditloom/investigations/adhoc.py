"""Ad hoc SQL queries over a temporary view of the events."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from auditloom.functions.json_text import END_MARKER, allow_duplicate_keys
from auditloom.schema import DECLARED_FIELDS

EVENT_VIEW = "audit_events"

# JSON accessors named as in many SQL dialects. Unlike get_json_object, they return null for all
# invalid JSON: `doc` is a single complete value only if the end marker is the next array element.
_DOCUMENT = f"""get(filter(array(try_parse_json('[' || doc || ',"{END_MARKER}"]')),
                           pair -> try_variant_get(pair, '$[1]', 'string') = '{END_MARKER}'), 0)"""
_MEMBER = f"{_DOCUMENT}, '$[0]' || substr(path, 2)"
_JSON_FUNCTIONS = {
    "json_extract_string": f"try_variant_get({_MEMBER}, 'string')",
    "json_extract": f"nullif(to_json(try_variant_get({_MEMBER}, 'variant')), 'null')",
}


def register_view(
    events: DataFrame, view_name: str = EVENT_VIEW, use_source_names: bool = False
) -> None:
    """Create or replace a temporary view of `events` and register the JSON accessors.

    With `use_source_names`, the view exposes the declared fields under their names in
    the log files, such as `eventTime`, plus `raw_record` if that column exists.
    """
    spark = events.sparkSession
    allow_duplicate_keys(events)
    if use_source_names:
        optional_cols = {"raw_record"}.intersection(events.columns)
        events = events.select(
            *(col(field.column).alias(field.key) for field in DECLARED_FIELDS),
            *optional_cols,
        )
    events.createOrReplaceTempView(view_name)
    for name, body in _JSON_FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(doc STRING, path STRING) RETURNS STRING RETURN {body}"
        )


def run_statement(
    spark: SparkSession, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a parameterized SQL statement, binding `:name` markers to `parameters`. Errors propagate to the caller."""
    return spark.sql(statement, args=dict(parameters or {}))
