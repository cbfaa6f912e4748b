"""Registry of saved queries and the reference SQL that defines their expected results."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources
from pathlib import Path

from pyspark.sql import DataFrame

from auditloom import worked_example

AREAS = ("investigations", "archive", "plans", "streaming", "models")


def get_area_queries(area: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of an area's `queries` module. Each takes a session and a data folder."""
    module = import_module(f"auditloom.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_saved_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }


def get_example_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the saved queries as callables that require only a session and a data folder."""
    return {
        name: getattr(worked_example, name, query)
        for name, query in get_saved_queries().items()
    }


def load_expected_sql(query: Callable[..., DataFrame]) -> str | None:
    """Load the DuckDB SQL that computes the query's expected rows from the worked example's input tables.

    The SQL is stored in `sql/<name>.sql` next to the query and may use the relations in
    `sources/sql/relations.sql`. Returns None for sketch, model and decompression queries, which have none.
    """
    module_path = Path(inspect.getfile(get_saved_queries().get(query.__name__, query)))
    sql_path = module_path.parent / "sql" / f"{query.__name__}.sql"
    if not sql_path.is_file():
        return None
    relations_path = resources.files("auditloom.sources") / "sql" / "relations.sql"
    return f"{relations_path.read_text('utf-8')}\nSELECT * FROM (\n{sql_path.read_text('utf-8')})"
