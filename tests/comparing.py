"""Helpers for comparing query results with reference SQL or pure Python results."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from auditloom.registry import load_expected_sql

_SQL_TYPES = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
}


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return float(f"{value:.12g}") if isinstance(value, float) else value


def normalize_rows(rows) -> list[tuple]:
    """Convert rows to tuples, preserving order, with naive UTC timestamps and floats at 12 significant digits."""
    if isinstance(rows, DataFrame):
        rows = zip(*(column.to_pylist() for column in rows.toArrow().columns))
    return [tuple(map(_normalize_value, row)) for row in rows]


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts = Counter(normalize_rows(actual))
    expected_counts = Counter(normalize_rows(expected))
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus: {unexpected[:3]}; {len(missing)} lacking: {missing[:3]}"


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the folder's tables registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{pattern}')"
        )
    return connection


def assert_matches_sql(result: DataFrame, query, data_dir) -> None:
    """Assert that `result` has the same schema and rows as the query's reference SQL run on `data_dir`."""
    with connect(data_dir) as connection:
        statement = load_expected_sql(query)
        expected_schema = [
            row[:2] for row in connection.execute(f"DESCRIBE {statement}").fetchall()
        ]
        assert [
            (name, _SQL_TYPES[dtype]) for name, dtype in result.dtypes
        ] == expected_schema
        assert_same_rows(result, connection.execute(statement).fetchall())
