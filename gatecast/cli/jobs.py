"""Subcommands for the batch jobs, in the order in which they are normally run."""

from __future__ import annotations

from argparse import Namespace
from datetime import datetime

from pyspark.sql import SparkSession

from gatecast.cli import options
from gatecast.cli.options import (
    LANDING_OPTIONS,
    MODELS_OPTIONS,
    OUTPUT_OPTIONS,
    RUN_TIME_OPTIONS,
    SEASON_OPTIONS,
    SPLITS_OPTIONS,
    WAREHOUSE_OPTIONS,
)
from gatecast.plans.features.splits import VALID, export_splits, read_split
from gatecast.plans.features.table import rebuild_features
from gatecast.plans.features.upcoming import upcoming_features
from gatecast.plans.ingest import upkeep, weather
from gatecast.plans.ingest.load import load_backlog, load_documents
from gatecast.plans.models import (
    backtest,
    chain,
    evaluation,
    forecasting,
    importance,
    selection,
)
from gatecast.plans.models.learners import LEARNERS, Forest, Learner, Ridge
from gatecast.plans.models.training import AttendanceModel, train_model
from gatecast.plans.reports import drivers, executive, scenarios, teams, upcoming
from gatecast.plans.reports.views import ReportFilters
from gatecast.sources.folders import TableFolder
from gatecast.sources.schemas import FEATURES, WAREHOUSE_TABLES

COMMANDS = options.Commands()

_TABLES = {table.name: table for table in WAREHOUSE_TABLES}
_REPORTS = {
    "executive": executive.write_executive_report,
    "drivers": drivers.write_drivers_report,
    "teams": teams.write_team_report,
    "forecast-teams": teams.write_forecast_team_report,
}
_MODEL = {"--model": {"choices": LEARNERS, "default": Forest.name}}
_PENALTY = {
    "--penalty": {"type": float, "default": Ridge.penalty, "help": "ridge's penalty"}
}
_AS_OF = options.date_option(
    "as-of", "first day whose games are not played yet", required=True
)
_MODEL_NAMES = {
    "--names": {"nargs": "+", "default": list(LEARNERS), "help": "models to consider"}
}
_CUTOFFS = {
    "--cutoffs": {
        "nargs": "+",
        "type": datetime.fromisoformat,
        "help": "load in resumable batches, with a new one starting at each of these fetch times",
    }
}
_FILTERS = {
    "--team": {"help": "only this home team"},
    **options.date_option("start-date", "only games from this day on"),
    **options.date_option("end-date", "only games up to this day"),
    "--weekend-only": {"action": "store_true"},
    "--indoor-only": {"action": "store_true"},
    "--temperature": {"nargs": 2, "type": float, "metavar": ("MIN_F", "MAX_F")},
}


@COMMANDS.add(LANDING_OPTIONS, WAREHOUSE_OPTIONS, options.LOAD_OPTIONS, _CUTOFFS)
def load(spark: SparkSession, args: Namespace) -> None:
    """Load documents from the landing zone into the warehouse."""
    landing = TableFolder(spark, args.landing)
    warehouse = options.warehouse(spark, args)
    if args.cutoffs:
        load_backlog(landing, warehouse, args.cutoffs, options.build_load_options(args))
    else:
        load_documents(landing, warehouse, options.build_load_options(args))


@COMMANDS.add(WAREHOUSE_OPTIONS, SEASON_OPTIONS)
def build_features(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the warehouse's feature table."""
    warehouse = options.warehouse(spark, args)
    rebuild_features(warehouse, warehouse, options.get_season(args))


@COMMANDS.add(WAREHOUSE_OPTIONS, SPLITS_OPTIONS)
def split(spark: SparkSession, args: Namespace) -> None:
    """Split the feature table chronologically into train, validation and test sets."""
    export_splits(
        options.warehouse(spark, args).read(FEATURES), TableFolder(spark, args.splits)
    )


@COMMANDS.add(SPLITS_OPTIONS, MODELS_OPTIONS, _MODEL, options.FOREST_OPTIONS, _PENALTY)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train and save a model."""
    train_model(
        _build_learner(args),
        TableFolder(spark, args.splits),
        TableFolder(spark, args.models),
    )


@COMMANDS.add(SPLITS_OPTIONS, MODELS_OPTIONS, OUTPUT_OPTIONS, _MODEL_NAMES)
def evaluate(spark: SparkSession, args: Namespace) -> None:
    """Evaluate and compare saved models and calibrate their prediction intervals."""
    folders = (
        TableFolder(spark, path) for path in (args.splits, args.models, args.output)
    )
    evaluation.evaluate_models(args.names, *folders).orderBy("model_rank").show(
        truncate=False
    )


@COMMANDS.add(SPLITS_OPTIONS, MODELS_OPTIONS, OUTPUT_OPTIONS, _MODEL_NAMES)
def select_model(spark: SparkSession, args: Namespace) -> None:
    """Select the production model by error, generalization and stability."""
    folders = (
        TableFolder(spark, path) for path in (args.splits, args.models, args.output)
    )
    selection.select_model(args.names, *folders).show(truncate=False)


@COMMANDS.add(
    SPLITS_OPTIONS,
    MODELS_OPTIONS,
    OUTPUT_OPTIONS,
    _MODEL,
    {"--seed": {"type": int, "default": 0}},
)
def explain_model(spark: SparkSession, args: Namespace) -> None:
    """Rank feature groups by their importance to a saved model's accuracy."""
    model = AttendanceModel.load(TableFolder(spark, args.models), args.model)
    validation_df = read_split(TableFolder(spark, args.splits), VALID)
    output = TableFolder(spark, args.output)
    importance.write_input_importance(model, validation_df, output, args.seed).show()


@COMMANDS.add(
    WAREHOUSE_OPTIONS,
    OUTPUT_OPTIONS,
    _MODEL,
    options.FOREST_OPTIONS,
    _PENALTY,
    options.date_option(
        "first-month", "a day of the first month to forecast", required=True
    ),
)
def backtest_months(spark: SparkSession, args: Namespace) -> None:
    """Backtest over the feature table's season, retraining the model for each month."""
    warehouse = options.warehouse(spark, args)
    output = TableFolder(spark, args.output)
    backtest.write_backtest(
        _build_learner(args), warehouse.read(FEATURES), args.first_month, output
    )
    output.read("backtest_months").orderBy("test_month").show()


@COMMANDS.add(
    LANDING_OPTIONS,
    WAREHOUSE_OPTIONS,
    SPLITS_OPTIONS,
    MODELS_OPTIONS,
    OUTPUT_OPTIONS,
    _MODEL,
    _AS_OF,
)
def report_upcoming(spark: SparkSession, args: Namespace) -> None:
    """Write the executive report for upcoming scheduled games."""
    landing = TableFolder(spark, args.landing)
    warehouse = options.warehouse(spark, args)
    splits = TableFolder(spark, args.splits)
    output = TableFolder(spark, args.output)
    model = AttendanceModel.load(TableFolder(spark, args.models), args.model)
    upcoming.write_upcoming_report(
        model, splits, landing, warehouse, args.as_of, output
    )


@COMMANDS.add(
    LANDING_OPTIONS,
    WAREHOUSE_OPTIONS,
    SPLITS_OPTIONS,
    MODELS_OPTIONS,
    OUTPUT_OPTIONS,
    _MODEL,
    _AS_OF,
)
def forecast_upcoming(spark: SparkSession, args: Namespace) -> None:
    """Forecast attendance for upcoming scheduled games."""
    landing = TableFolder(spark, args.landing)
    warehouse = options.warehouse(spark, args)
    splits = TableFolder(spark, args.splits)
    output = TableFolder(spark, args.output)
    model = AttendanceModel.load(TableFolder(spark, args.models), args.model)
    features_df = upcoming_features(landing, warehouse, args.as_of)
    forecasting.write_forecasts(
        model, features_df, splits, output, "upcoming_forecasts"
    )


@COMMANDS.add(
    WAREHOUSE_OPTIONS,
    RUN_TIME_OPTIONS,
    {
        "--predictions": {
            "required": True,
            "metavar": "PATH",
            "help": "Parquet with intervals",
        },
        "--model-name": {
            "default": forecasting.PUBLISHED_MODEL,
            "help": "name to publish under",
        },
    },
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Upsert predictions with intervals into the forecast table."""
    warehouse = options.warehouse(spark, args)
    forecasting.publish(args.predictions, warehouse, args.run_time, args.model_name)


@COMMANDS.add(
    SPLITS_OPTIONS,
    MODELS_OPTIONS,
    options.folder("choice", "the output of select-model"),
    WAREHOUSE_OPTIONS,
    RUN_TIME_OPTIONS,
)
def publish_selected(spark: SparkSession, args: Namespace) -> None:
    """Publish test-set forecasts from the model chosen by select-model."""
    folders = (
        TableFolder(spark, path) for path in (args.splits, args.models, args.choice)
    )
    selection.publish_selected(*folders, options.warehouse(spark, args), args.run_time)


@COMMANDS.add(
    LANDING_OPTIONS,
    WAREHOUSE_OPTIONS,
    options.folder(
        "work", "for splits, models, evaluation files and the run's progress"
    ),
    options.LOAD_OPTIONS,
    SEASON_OPTIONS,
    options.FOREST_OPTIONS,
    RUN_TIME_OPTIONS,
    {
        "--select": {
            "action": "store_true",
            "help": "train ridge too and publish the better model",
        }
    },
    _PENALTY,
)
def run_all(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline from ingestion to published forecasts, resuming any unfinished run."""
    landing = TableFolder(spark, args.landing)
    work_folder = TableFolder(spark, args.work)
    challenger = Ridge(args.penalty) if args.select else None
    settings = chain.PipelineSettings(
        options.build_load_options(args),
        options.get_season(args),
        options.forest(args),
        challenger,
    )
    chain.run_pipeline(
        landing, options.warehouse(spark, args), work_folder, args.run_time, settings
    )


@COMMANDS.add(
    {"page": {"choices": _REPORTS}}, options.VIEWS_OPTIONS, OUTPUT_OPTIONS, _FILTERS
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Write all tables for a report page."""
    filters = ReportFilters(
        home_team=args.team,
        start=args.start_date,
        end=args.end_date,
        weekend_only=args.weekend_only,
        indoor_only=args.indoor_only,
        temperature_f=tuple(args.temperature) if args.temperature else None,
    )
    write_report = _REPORTS[args.page]
    summary_df = write_report(
        options.build_views(spark, args), TableFolder(spark, args.output), filters
    )
    summary_df.show(truncate=False)


@COMMANDS.add(
    options.folder("requests", "holds the table scenarios"),
    options.VIEWS_OPTIONS,
    OUTPUT_OPTIONS,
)
def score_scenarios(spark: SparkSession, args: Namespace) -> None:
    """Project attendance for what-if scenarios."""
    requests = TableFolder(spark, args.requests)
    output = TableFolder(spark, args.output)
    scenarios.write_scenario_scores(requests, options.build_views(spark, args), output)


@COMMANDS.add(LANDING_OPTIONS, WAREHOUSE_OPTIONS)
def backfill_weather(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing weather data for games in the warehouse."""
    weather.backfill_weather(
        TableFolder(spark, args.landing), options.warehouse(spark, args)
    )


@COMMANDS.add({"table": {"choices": _TABLES}}, WAREHOUSE_OPTIONS)
def upgrade_table(spark: SparkSession, args: Namespace) -> None:
    """Migrate a warehouse table's schema by adding columns missing from older files."""
    warehouse = options.warehouse(spark, args)
    upkeep.migrate_table_schema(warehouse, _TABLES[args.table], warehouse)


@COMMANDS.add({"table": {"choices": _TABLES}}, WAREHOUSE_OPTIONS)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a warehouse table and its upserts into a single plain Parquet dataset."""
    options.warehouse(spark, args).compact(_TABLES[args.table])


@COMMANDS.add(WAREHOUSE_OPTIONS, OUTPUT_OPTIONS)
def audit_keys(spark: SparkSession, args: Namespace) -> None:
    """Check that the warehouse's keys are unique."""
    audit_df = upkeep.audit_keys(
        options.warehouse(spark, args), TableFolder(spark, args.output)
    )
    audit_df.show(truncate=False)


def _build_learner(args: Namespace) -> Learner:
    return Ridge(args.penalty) if args.model == Ridge.name else options.forest(args)
