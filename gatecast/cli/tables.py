"""Subcommands for running queries and inspecting tables."""

from __future__ import annotations

import inspect
from argparse import Namespace

from pyspark.sql import SparkSession

from gatecast.cli import options
from gatecast.plans.features import queries as features
from gatecast.plans.ingest import queries as ingest
from gatecast.plans.models import queries as models
from gatecast.plans.reports import queries as reports
from gatecast.sources.folders import TableFolder
from gatecast.streaming import queries as streams

COMMANDS = options.Commands()

_QUERIES = {
    name: query_fn
    for module in (ingest, features, models, reports, streams)
    for name, query_fn in vars(module).items()
    if inspect.getmodule(query_fn) is module and not name.startswith("_")
}
_ROWS = {"--rows": {"type": int, "default": 20, "help": "how many rows to print"}}


@COMMANDS.add()
def list_queries(spark: SparkSession, args: Namespace) -> None:
    """Print the name and description of every query."""
    for name, query_fn in _QUERIES.items():
        print(f"{name}: {query_fn.__doc__}")


@COMMANDS.add(
    {"name": {"choices": _QUERIES, "metavar": "NAME"}},
    options.folder(
        "tables", "holds the tables that the query reads; it is left unchanged"
    ),
    {"--output": {"metavar": "FOLDER", "help": "also write the whole result here"}},
    _ROWS,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a query and print the first rows of its result."""
    result_df = _QUERIES[args.name](spark, args.tables)
    if args.output:
        with TableFolder(spark, args.output).commit() as commit:
            result_df = commit.replace(args.name, result_df)
    result_df.show(args.rows, truncate=False)


@COMMANDS.add({"folder": {}, "table": {}}, _ROWS)
def show(spark: SparkSession, args: Namespace) -> None:
    """Print the first rows of a table."""
    TableFolder(spark, args.folder).read(args.table).show(args.rows, truncate=False)


@COMMANDS.add({"folder": {}, "table": {}})
def locate(spark: SparkSession, args: Namespace) -> None:
    """Print the path of a table's current files."""
    print(TableFolder(spark, args.folder).path(args.table))
