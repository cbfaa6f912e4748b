"""Command-line interface for listing saved queries and running them on a data folder."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from auditloom import registry
from auditloom.archive.coverage import MissingDaysError
from auditloom.investigations import catalog
from auditloom.session import build_session

log = logging.getLogger("auditloom")

# Errors caused by user input, which are reported as a message rather than a traceback.
_USER_ERRORS = (
    FileExistsError,
    FileNotFoundError,
    KeyError,
    MissingDaysError,
    ValueError,
)


def _optional(converter: Callable[[str], object]) -> Callable[[str], object]:
    return lambda text: None if text == "none" else converter(text)


def _argument_options(annotation: str) -> dict:
    """Return the argparse options for a query parameter with the given type annotation."""
    if annotation == "bool":
        return {"action": argparse.BooleanOptionalAction}
    if annotation.startswith("Sequence"):
        return {"nargs": "*"}
    converter = {"int": int, "float": float, "str": str}.get(
        annotation.removesuffix(" | None"), json.loads
    )
    return {
        "type": _optional(converter) if annotation.endswith(" | None") else converter
    }


def _get_query_parameters(query: Callable) -> list[inspect.Parameter]:
    """Return a query's parameters, excluding the leading `spark` and `data_dir`."""
    return list(inspect.signature(query).parameters.values())[2:]


def _add_arguments(subparser: argparse.ArgumentParser, query: Callable) -> None:
    subparser.set_defaults(run=query)
    subparser.add_argument("data_dir", help="folder with the input tables or log files")
    for parameter in _get_query_parameters(query):
        required = parameter.default is parameter.empty
        default = None if required else parameter.default
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=required,
            default=default,
            help=None if default is None else "default: %(default)s",
            **_argument_options(parameter.annotation),
        )
    subparser.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result to this new Parquet folder",
    )
    subparser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print unless saving",
    )


def build_parser(
    queries: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="auditloom",
        description="Run a saved query. An optional parameter is unset by the value 'none'.",
        epilog="@FILE stands for the arguments in that file, one to a line.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--master", help="Spark master, such as 'local[8]'; spark-submit sets its own"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    parser.add_argument(
        "--log-file", help="append the log to this file instead of printing it"
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    if queries is None:
        templates_parser = subparsers.add_parser(
            "templates", help="List the investigation templates."
        )
        templates_parser.add_argument("--category", choices=catalog.CATEGORIES)
    for name, query in (queries or registry.get_saved_queries()).items():
        description = inspect.getdoc(query)
        _add_arguments(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            query,
        )
    return parser


def _run_query(args: argparse.Namespace) -> None:
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    query = args.run
    query_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_query_parameters(query)
    }
    result = query(spark, args.data_dir, **query_kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=60)


def main(
    argv: Sequence[str] | None = None, queries: Mapping[str, Callable] | None = None
) -> int:
    """Run the requested query from `queries` (by default, the saved queries) and return the exit code."""
    args = build_parser(queries).parse_args(argv)
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", filename=args.log_file
    )
    log.setLevel(args.log_level)
    if args.query == "templates":
        for template in catalog.select_templates(category=args.category):
            print(
                f"{template.name:25}{template.category:19}{template.title}: {template.description}"
            )
        return 0
    try:
        _run_query(args)
    except _USER_ERRORS as error:
        log.error("%s", error, exc_info=args.log_level == "DEBUG")
        return 1
    return 0
