"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gatecast.cli import jobs, streams, tables


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "gatecast", description="Attendance forecasting on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command in [*jobs.COMMANDS, *streams.COMMANDS, *tables.COMMANDS]:
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gatecast").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"gatecast {args.command}")
    args.run(builder.config("spark.ui.enabled", "false").getOrCreate(), args)
