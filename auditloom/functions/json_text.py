"""Strict JSON parsing and accessors for variant values."""

from __future__ import annotations

import secrets
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    from_json,
    get,
    is_variant_null,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    substring_index,
    to_json,
    try_element_at,
    try_variant_get,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}

# Sentinel placed after the wrapped input to confirm that the parser consumed it all. Random so input cannot forge it.
END_MARKER = f"end_{secrets.token_hex(4)}"

# Delimits a number that was escaped as a string because a variant would not preserve it exactly.
_NUMBER_MARKER = f"number_{secrets.token_hex(4)}"

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_VALUE_END_PATTERN = r"(?=\s*+[,\]}])"


def parse_json_strict(text: Column, value_type: str) -> Column:
    """Parse `text` as the DDL type `value_type`. Return null unless it is exactly one valid JSON value of that type.

    By default, Spark's parser ignores trailing content and returns partial
    results for malformed input. Wrapping the input makes both cases detectable.
    """
    wrapped = concat(lit('{"values":['), text, lit(f'],"{END_MARKER}":true}}'))
    parsed = from_json(
        wrapped,
        f"values array<{value_type}>, {END_MARKER} boolean, damaged string",
        _STRICT_JSON_OPTIONS,
    )

    def is_valid(result: Column) -> Column:
        return (
            result["damaged"].isNull()
            & result[END_MARKER]
            & (array_size(result["values"]) == 1)
        )

    return get(get(F.filter(array(parsed), is_valid), 0)["values"], 0)


def parse_json(text: Column, value_type: str) -> Column:
    """Like `parse_json_strict`, but a type mismatch nulls only the affected field.

    The slower variant fallback runs only when strict parsing fails.
    """
    return coalesce(
        parse_json_strict(text, value_type),
        parse_json_strict(text, "variant").try_cast(value_type),
    )


def with_column_evaluated_once(
    df: DataFrame, col_name: str, value: Column
) -> DataFrame:
    """Like `withColumn`, but evaluate an expensive expression only once per row.

    The optimizer inlines a plain projection into every filter that references it. It
    does not inline a generator, but can still push unrelated predicates below one.
    """
    return df.select("*", explode(array(value)).alias(col_name))


def _struct_type(paths: list[list[str]]) -> str:
    """Build the minimal DDL struct type with a string field at each key path."""
    fields = []
    for key in dict.fromkeys(path[0] for path in paths):
        child_paths = [path[1:] for path in paths if path[0] == key and len(path) > 1]
        fields.append(
            f"`{key}`:{_struct_type(child_paths) if child_paths else 'string'}"
        )
    return f"struct<{','.join(fields)}>"


def with_json_fields(
    df: DataFrame, source_col: str, fields: Mapping[str, str]
) -> DataFrame:
    """Add a string column for each dotted path in `fields`, parsing `source_col` once.

    The result is null if the field is missing or null, or if the JSON is invalid.
    """
    if not fields:
        return df
    allow_duplicate_keys(df)
    text = col(source_col)
    paths = [path.split(".") for path in fields.values()]
    parsed = when(
        may_contain(text, *(path[-1] for path in paths)),
        parse_json(text, _struct_type(paths)),
    )
    columns = {name: col(f"_parsed.{path}") for name, path in fields.items()}
    return (
        with_column_evaluated_once(df, "_parsed", parsed)
        .withColumns(columns)
        .drop("_parsed")
    )


def may_contain(text: Column, *substrings: str) -> Column:
    """Cheaply check whether a JSON key or string may contain any of `substrings`, with no false negatives.

    Only an escape sequence can hide a match, so text with no match and no backslash can skip parsing.
    """
    return reduce(
        or_,
        (text.contains(substring) for substring in dict.fromkeys((*substrings, "\\"))),
    )


def contains_string_value(text: Column, value: str) -> Column:
    """Return whether valid JSON contains the string `value` at any depth, ignoring keys."""
    # Re-serializing normalizes string escapes and puts a colon directly after each key.
    canonical = to_json(parse_json_strict(text, "variant"))
    strings = regexp_extract_all(canonical, lit(f"{_STRING_PATTERN}:?"), 0)
    return may_contain(text, value) & array_contains(
        strings, to_json(lit(value).cast("variant"))
    )


def allow_duplicate_keys(df: DataFrame) -> None:
    """Allow duplicate object keys in variants, as JSON does. The last value wins.

    Spark reads the setting at execution time, so it must stay set. An explicit session setting is not overridden.
    """
    conf_key = "spark.sql.variant.allowDuplicateKeys"
    conf = df.sparkSession.conf
    if conf.get(conf_key, None) is None:
        conf.set(conf_key, "true")


def escape_numbers(text: Column) -> Column:
    """Escape long and scientific-notation JSON numbers as marked strings, since a variant cannot preserve them."""
    skip_pattern = (
        rf'(?:{_STRING_PATTERN}|[^"0-9-]++|-?[0-9.]{{1,38}}+{_VALUE_END_PATTERN})*+'
    )
    number_pattern = (
        rf"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?{_VALUE_END_PATTERN}"
    )
    escaped = regexp_replace(
        text,
        rf"\G({skip_pattern})({number_pattern})",
        f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"',
    )
    return when(
        text.rlike(r"[:,\[]\s*+-?(?:[0-9.]{39}|[0-9.]++[eE])"), escaped
    ).otherwise(text)


def to_json_lossless(value: Column) -> Column:
    """Serialize a variant to JSON, restoring escaped numbers to their original form."""
    return replace(
        replace(to_json(value), lit(f'"{_NUMBER_MARKER}')), lit(f'{_NUMBER_MARKER}"')
    )


def exact_text_at(value: Column, path: str) -> Column:
    """Like `text_at`, but strip the markers from escaped numbers."""
    return replace(text_at(value, path), lit(_NUMBER_MARKER))


def text_at(value: Column, path: str) -> Column:
    """Return the variant field at a dotted path as a string, or null if it is missing or JSON null."""
    return try_variant_get(value, f"$.{path}", "string")


def get_variant_field(value: Column, path: str) -> Column:
    """Return the variant field at a dotted path. The result is SQL null only if the field is missing."""
    return try_variant_get(value, f"$.{path}", "variant")


def json_at(value: Column, path: str) -> Column:
    """Return the variant field at a dotted path as JSON text, or null if it is missing or JSON null."""
    field = get_variant_field(value, path)
    return when(~is_variant_null(field), to_json_lossless(field))


def get_string_field(value: Column, path: str) -> Column:
    """Return the variant field at a dotted path if it is a JSON string, otherwise null."""
    field = get_variant_field(value, path)
    return when(schema_of_variant(field) == "STRING", field.try_cast("string"))


def get_integer_field(value: Column, path: str) -> Column:
    """Return the variant field at a dotted path if it is a JSON integer, otherwise null."""
    field = get_variant_field(value, path)
    return when(schema_of_variant(field) == "BIGINT", field.try_cast("bigint"))


def variant_to_map(value: Column) -> Column:
    """Convert a variant object to a map of key to variant. Return null for non-objects."""
    return try_variant_get(value, "$", "map<string,variant>")


def is_object(value: Column) -> Column:
    """Return whether a variant is a JSON object. The result is never null."""
    return try_variant_get(value, "$", "struct<any_key:string>").isNotNull()


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: 'null', 'string', 'boolean', 'object', 'array' or 'number'."""
    type_names = {
        "VOID": "null",
        "STRING": "string",
        "BOOLEAN": "boolean",
        "ARRAY": "array",
    }
    lookup = create_map(*(lit(text) for pair in type_names.items() for text in pair))
    type_name = try_element_at(
        lookup, substring_index(schema_of_variant(value), "<", 1)
    )
    # Check for objects first, since schema_of_variant would traverse the whole object.
    return when(is_object(value), "object").otherwise(
        coalesce(type_name, lit("number"))
    )
