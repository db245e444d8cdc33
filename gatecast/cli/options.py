"""Subcommand registration and shared CLI options."""

from __future__ import annotations

import json
from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from typing import Any

from pyspark.sql import SparkSession

from gatecast.plans.features.form import MODEL_SEASON, Period
from gatecast.plans.ingest.dimensions import DEFAULT_LEAGUE
from gatecast.plans.ingest.load import LoadOptions
from gatecast.plans.ingest.staging import LoadScope
from gatecast.plans.models.learners import Forest
from gatecast.plans.reports.views import Views
from gatecast.sources.folders import TableFolder

# Maps each option name to its ``add_argument`` keyword arguments.
Options = dict[str, dict[str, Any]]
Runner = Callable[[SparkSession, Namespace], None]


@dataclass(frozen=True)
class Command:
    """A subcommand whose name and help text come from its handler's name and docstring."""

    run: Runner
    options: Options

    def add_to(self, subparsers: Any) -> None:
        name = self.run.__name__.replace("_", "-")
        help_text = self.run.__doc__
        parser = subparsers.add_parser(name, help=help_text, description=help_text)
        parser.set_defaults(run=self.run)
        for option, kwargs in self.options.items():
            parser.add_argument(option, **kwargs)


class Commands(list[Command]):
    def add(self, *groups: Options) -> Callable[[Runner], Runner]:
        """Return a decorator that registers a function as a subcommand with the given options."""

        def register(handler: Runner) -> Runner:
            self.append(
                Command(
                    handler,
                    {
                        name: kwargs
                        for group in groups
                        for name, kwargs in group.items()
                    },
                )
            )
            return handler

        return register


def folder(name: str, help_text: str) -> Options:
    return {f"--{name}": {"required": True, "metavar": "FOLDER", "help": help_text}}


def date_option(name: str, help_text: str, **kwargs: Any) -> Options:
    kwargs |= {"type": date.fromisoformat, "metavar": "DATE", "help": help_text}
    return {f"--{name}": kwargs}


LANDING_OPTIONS = folder(
    "landing", "the landed schedule, feed, venue and weather documents"
)
SPLITS_OPTIONS = folder("splits", "the train, validation and test splits")
MODELS_OPTIONS = folder("models", "the saved models")
OUTPUT_OPTIONS = folder("output", "where to write the results")
WAREHOUSE_OPTIONS = {
    **folder("warehouse", "the warehouse tables"),
    "--seed-from": {
        "metavar": "FOLDER",
        "help": "read-only source of tables the warehouse lacks",
    },
}
SEASON_OPTIONS = {
    **date_option(
        "season-start",
        "first day of the games with features",
        default=MODEL_SEASON.start,
    ),
    **date_option(
        "season-end", "last day of the games with features", default=MODEL_SEASON.end
    ),
}
VIEWS_OPTIONS = {
    **WAREHOUSE_OPTIONS,
    **SEASON_OPTIONS,
    "--stored-form": {
        "action": "store_true",
        "help": "read form from the current feature table",
    },
}
LOAD_OPTIONS = {
    **date_option("start-date", "first game day to load", required=True),
    **date_option("end-date", "last game day to load", required=True),
    "--team": {"help": "load only this team's games, at home or away"},
    "--league": {"default": DEFAULT_LEAGUE, "help": "league of the loaded teams"},
    "--fallback-coordinates": {
        "type": json.loads,
        "default": {},
        "metavar": "JSON",
        "help": 'for venues that the service cannot place: {"NAME": [LATITUDE, LONGITUDE]}',
    },
}
FOREST_OPTIONS = {
    "--trees": {"type": int, "default": Forest.trees, "help": "trees in the forest"},
    "--max-depth": {
        "type": int,
        "default": Forest.max_depth,
        "help": "depth limit, 30 at most",
    },
    "--max-bins": {
        "type": int,
        "default": Forest.max_bins,
        "help": "levels of each input",
    },
}
RUN_TIME_OPTIONS = {
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "UTC time to publish under; default now",
    }
}


def warehouse(spark: SparkSession, args: Namespace) -> TableFolder:
    seed_folder = TableFolder(spark, args.seed_from) if args.seed_from else None
    return TableFolder(spark, args.warehouse, seed_folder)


def get_season(args: Namespace) -> Period:
    return Period(args.season_start, args.season_end)


def build_views(spark: SparkSession, args: Namespace) -> Views:
    return Views(warehouse(spark, args), get_season(args), args.stored_form)


def build_load_options(args: Namespace) -> LoadOptions:
    scope = LoadScope(args.start_date, args.end_date, args.team)
    return LoadOptions(scope, args.league, args.fallback_coordinates)


def forest(args: Namespace) -> Forest:
    return Forest(args.trees, args.max_depth, args.max_bins)
