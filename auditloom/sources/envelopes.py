"""Parse log files, each a JSON envelope `{"Records": [...]}`, into records and typed events.

Records are read as variants without schema inference, so differing keys or types
across files need no schema merging, and undeclared keys are preserved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    explode,
    json_object_keys,
    posexplode,
    regexp_extract,
    transform,
    when,
)

from auditloom.functions import json_text as js
from auditloom.functions.events import IDENTITY_FIELDS, RESPONSE_FIELDS
from auditloom.functions.paths import PROCESSED_SUFFIX
from auditloom.functions.times import parse_instant
from auditloom.schema import DECLARED_FIELDS, REQUIRED_KEYS


def filter_json_files(processed_files: DataFrame) -> DataFrame:
    """Keep only the processed files with the JSON log suffix."""
    return processed_files.filter(col("file_path").endswith(PROCESSED_SUFFIX))


def _parse_records_as(element_type: str, exact_numbers: bool = False) -> Column:
    """Parse the Records array. `exact_numbers` supports `js.to_json_lossless`, but makes some numbers look like strings."""
    text = js.escape_numbers(col("json_text")) if exact_numbers else col("json_text")
    return js.parse_json_strict(text, f"struct<Records:array<{element_type}>>")[
        "Records"
    ]


def record_count() -> Column:
    """Return the length of the Records array in `json_text`, or null if the envelope is invalid."""
    # Skipping objects is much cheaper than parsing them, and arrays rarely contain other types.
    lengths = [
        array_size(_parse_records_as(element_type))
        for element_type in ("struct<any_key:string>", "string")
    ]
    return coalesce(*lengths)


def with_record_count(files: DataFrame) -> DataFrame:
    return js.with_column_evaluated_once(files, "record_count", record_count())


def with_records(files: DataFrame, exact_numbers: bool = False) -> DataFrame:
    """Add `records`, an array of variants that is null if `json_text` is not a valid envelope."""
    js.allow_duplicate_keys(files)
    return js.with_column_evaluated_once(
        files, "records", _parse_records_as("variant", exact_numbers)
    )


def elements_text() -> Column:
    """Extract the JSON text between the Records array's brackets. Only evaluate this for files with records."""
    text = col("json_text")
    # If Records is the only key, its brackets are the outermost pair, so the original bytes can be preserved.
    reserialized_json = js.to_json_lossless(
        _parse_records_as("variant", exact_numbers=True)
    )
    records_json = when(array_size(json_object_keys(text)) == 1, text).otherwise(
        reserialized_json
    )
    return regexp_extract(records_json, r"(?s)\[(.*)\]", 1)


def envelope_error_reason() -> Column:
    """Return the reason `json_text` is not a valid envelope. Only evaluate this for files with no Records array."""
    parsed_json = js.parse_json_strict(col("json_text"), "variant")
    return (
        when(parsed_json.isNull(), "corrupt")
        .when(~js.is_object(parsed_json), "not_object")
        .when(js.get_variant_field(parsed_json, "Records").isNull(), "missing_records")
        .otherwise("records_not_list")
    )


def explode_records(files: DataFrame, exact_numbers: bool = False) -> DataFrame:
    """Explode the Records array into `record_index` and the variant `record`. Invalid files produce no rows."""
    js.allow_duplicate_keys(files)
    elements = posexplode(_parse_records_as("variant", exact_numbers))
    return files.select("*", elements.alias("record_index", "record")).drop("json_text")


def _members_as_text(*keys: str) -> Column:
    element_type = "struct<" + ",".join(f"`{key}`:string" for key in keys) + ">"
    return coalesce(
        _parse_records_as(element_type),
        _parse_records_as("variant").try_cast(f"array<{element_type}>"),
    )


def with_record_times(files: DataFrame) -> DataFrame:
    """Add `times`, an array of the records' event timestamps."""
    js.allow_duplicate_keys(files)
    return js.with_column_evaluated_once(
        files,
        "times",
        transform(_members_as_text("eventTime")["eventTime"], parse_instant),
    )


def explode_texts(
    files: DataFrame, *passthrough_columns: Column | str, **keys_by_column: str
) -> DataFrame:
    """Explode the Records array, keeping `passthrough_columns` and extracting the given top-level keys as strings.

    Skipping the other keys makes this about twice as fast as `explode_records`.
    It falls back to variant parsing only for arrays with non-object elements.
    """
    js.allow_duplicate_keys(files)
    elements = files.select(
        *passthrough_columns,
        explode(_members_as_text(*keys_by_column.values())).alias("element"),
    )
    return elements.withColumns(
        {name: col("element")[key] for name, key in keys_by_column.items()}
    ).drop("element")


def explode_object_records(files: DataFrame, exact_numbers: bool = False) -> DataFrame:
    """Apply `explode_records` and drop elements that are not JSON objects."""
    return explode_records(files, exact_numbers).filter(js.is_object(col("record")))


def missing_keys(record: Column) -> Column:
    """Return a record's missing required keys, comma-separated. A key with a null value counts as present."""
    return concat_ws(
        ",",
        *(
            when(js.get_variant_field(record, key).isNull(), key)
            for key in REQUIRED_KEYS
        ),
    )


def record_time(record: Column) -> Column:
    return parse_instant(js.text_at(record, "eventTime"))


def declared_text_columns(record: Column) -> dict[str, Column]:
    """Extract a record's declared fields as strings, keyed by column name."""
    return {
        field.column: (
            js.json_at if field.declared_type == "JSON" else js.exact_text_at
        )(record, field.key)
        for field in DECLARED_FIELDS
    }


def nested_text_columns(record: Column) -> dict[str, Column]:
    """Extract the identity and response fields used by investigations, keyed by column name."""
    return {
        **{
            name: js.exact_text_at(record, f"userIdentity.{path}")
            for name, path in IDENTITY_FIELDS.items()
        },
        **{
            name: js.exact_text_at(record, f"responseElements.{path}")
            for name, path in RESPONSE_FIELDS.items()
        },
    }


def raw_record_json(record: Column) -> Column:
    """Serialize the full record as JSON, or return null if it is not an object."""
    return when(js.is_object(record), js.to_json_lossless(record))


def event_columns(record: Column) -> dict[str, Column]:
    """Build a record's event columns: declared fields with a parsed timestamp, nested fields and the raw record."""
    return {
        **declared_text_columns(record),
        "event_time": record_time(record),
        **nested_text_columns(record),
        "raw_record": raw_record_json(record),
    }


def flatten(files: DataFrame) -> DataFrame:
    """Return one row per array element, with the original field text and the parsed timestamp in `event_ts`."""
    record = col("record")
    nested_columns = nested_text_columns(record)
    columns = {
        **declared_text_columns(record),
        "raw_record": raw_record_json(record),
        "event_ts": record_time(record),
        "user_type": nested_columns["user_type"],
        "user_name": nested_columns["user_name"],
    }
    return (
        explode_records(files, exact_numbers=True)
        .withColumns(columns)
        .select("file_path", "record_index", *columns)
    )


def parse_events(files: DataFrame) -> DataFrame:
    """Parse log files into the event schema used by investigations. `delivered_at` is the file's modification time."""
    columns = {**event_columns(col("record")), "delivered_at": col("modified_at")}
    return (
        explode_object_records(files, exact_numbers=True)
        .withColumns(columns)
        .select("file_path", "record_index", *columns)
    )
