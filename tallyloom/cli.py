"""Command-line interface for listing and running the predefined queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tallyloom.plans.catalog import TOPICS, all_queries
from tallyloom.session import build_session


def main(
    argv: Sequence[str] | None = None, topics: Sequence[ModuleType] = TOPICS
) -> None:
    """Run the query selected on the command line, and show or save its result."""
    options = vars(_build_parser(topics).parse_args(argv))
    query, master, output_path, num_rows = map(
        options.pop, ("query", "master", "save", "rows")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyloom").setLevel(logging.INFO)
    try:
        result = query(build_session(master), **options)
    except (ValueError, AnalysisException) as exc:
        raise SystemExit(f"tallyloom: {exc}") from exc
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=60)


def _build_parser(topics: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallyloom", description="Run a query on a data folder."
    )
    subparsers = parser.add_subparsers(title="queries", metavar="QUERY", required=True)
    for name, query in all_queries(topics).items():
        description = inspect.getdoc(query)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        _add_query_options(subparser, query)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=25, help="how many rows to show"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    return parser


def _add_query_options(
    parser: argparse.ArgumentParser, query: Callable[..., DataFrame]
) -> None:
    """Expose the query's string, numeric and sequence parameters as command-line options."""
    for name, parameter in inspect.signature(query).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if isinstance(default, (str, int, float)):
            parser.add_argument(
                flag, type=type(default), default=default, help=f"({default})"
            )
        elif isinstance(default, tuple):
            item_type = type(default[0])
            parser.add_argument(
                flag, type=item_type, nargs="+", default=default, help=f"{default}"
            )
        elif parameter.annotation == "str | None":
            parser.add_argument(flag)
        elif parameter.annotation.startswith("Sequence["):
            parser.add_argument(flag, nargs="+")
