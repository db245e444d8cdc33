"""Subcommands for the streaming jobs. Each watches ``ARRIVALS/TABLE`` for new files."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from gatecast.cli import options
from gatecast.cli.options import LANDING_OPTIONS, OUTPUT_OPTIONS, WAREHOUSE_OPTIONS
from gatecast.plans.ingest.documents import latest_results, read_parsed
from gatecast.plans.ingest.load import read_games_with_coordinates
from gatecast.sources import schemas
from gatecast.sources.folders import TableFolder
from gatecast.sources.stored import FORMAT_OPTIONS
from gatecast.streaming import form, ingest, reporting
from gatecast.streaming.arrivals import read_file_stream
from gatecast.streaming.sinks import StreamSink

COMMANDS = options.Commands()

_STREAM_OPTIONS = {
    **options.folder(
        "arrivals", "has a subfolder of arriving files for each streamed table"
    ),
    "--format": {"choices": FORMAT_OPTIONS, "default": "parquet"},
    "--files-per-batch": {"type": int, "metavar": "N"},
    "--interval": {"help": "keep running, with a batch every such time as '1 minute'"},
}


@COMMANDS.add(_STREAM_OPTIONS, LANDING_OPTIONS, WAREHOUSE_OPTIONS)
def stream_games(spark: SparkSession, args: Namespace) -> None:
    """Update the game fact table as schedules arrive."""
    results_df = latest_results(
        read_parsed(TableFolder(spark, args.landing), schemas.FEED_DOCS)
    )
    sink = StreamSink(options.warehouse(spark, args), args.interval)
    ingest.maintain_games(
        _read_input_stream(spark, args, schemas.SCHEDULE_DOCS), results_df, sink
    )


@COMMANDS.add(_STREAM_OPTIONS, OUTPUT_OPTIONS)
def stream_results(spark: SparkSession, args: Namespace) -> None:
    """Maintain each game's latest attendance and score as feeds arrive."""
    ingest.keep_results(
        _read_input_stream(spark, args, schemas.FEED_DOCS), _build_sink(spark, args)
    )


@COMMANDS.add(_STREAM_OPTIONS, OUTPUT_OPTIONS)
def stream_load_status(spark: SparkSession, args: Namespace) -> None:
    """Track which games are ready to load as schedules and feeds arrive."""
    tables = (schemas.SCHEDULE_DOCS, schemas.FEED_DOCS)
    ingest.maintain_load_status(
        *(_read_input_stream(spark, args, table) for table in tables),
        _build_sink(spark, args),
    )


@COMMANDS.add(_STREAM_OPTIONS, LANDING_OPTIONS, WAREHOUSE_OPTIONS, OUTPUT_OPTIONS)
def stream_weather(spark: SparkSession, args: Namespace) -> None:
    """Update each loaded game's weather as hourly documents arrive."""
    games_df = read_games_with_coordinates(
        TableFolder(spark, args.landing), options.warehouse(spark, args)
    )
    weather_stream = _read_input_stream(spark, args, schemas.WEATHER_DOCS)
    ingest.maintain_game_weather(weather_stream, games_df, _build_sink(spark, args))


@COMMANDS.add(_STREAM_OPTIONS, WAREHOUSE_OPTIONS, OUTPUT_OPTIONS)
def stream_form(spark: SparkSession, args: Namespace) -> None:
    """Update each team's recent form as games arrive."""
    game_stream = _read_input_stream(spark, args, schemas.FACT_GAME)
    form.keep_team_form(
        game_stream, options.warehouse(spark, args), _build_sink(spark, args)
    )


@COMMANDS.add(_STREAM_OPTIONS, options.VIEWS_OPTIONS, OUTPUT_OPTIONS)
def stream_daily_trend(spark: SparkSession, args: Namespace) -> None:
    """Update the daily forecast trend as forecasts arrive."""
    forecast_stream = _read_input_stream(spark, args, schemas.FORECASTS)
    reporting.keep_daily_trend(
        forecast_stream, options.build_views(spark, args), _build_sink(spark, args)
    )


@COMMANDS.add(_STREAM_OPTIONS, options.VIEWS_OPTIONS, OUTPUT_OPTIONS)
def stream_publications(spark: SparkSession, args: Namespace) -> None:
    """Update the daily trend, treating incoming publications as upserts to the stored forecasts."""
    publication_stream = _read_input_stream(spark, args, schemas.PUBLICATIONS)
    views = options.build_views(spark, args)
    existing_df = views.warehouse.read_or_empty(schemas.FORECASTS)
    reporting.keep_daily_trend(
        publication_stream, views, _build_sink(spark, args), start_from=existing_df
    )


@COMMANDS.add(_STREAM_OPTIONS, options.VIEWS_OPTIONS, OUTPUT_OPTIONS)
def stream_scenarios(spark: SparkSession, args: Namespace) -> None:
    """Score what-if scenarios as they arrive."""
    scenario_stream = _read_input_stream(spark, args, schemas.SCENARIOS)
    reporting.answer_scenarios(
        scenario_stream, options.build_views(spark, args), _build_sink(spark, args)
    )


def _read_input_stream(
    spark: SparkSession, args: Namespace, table: schemas.Table
) -> DataFrame:
    path = f"{args.arrivals}/{table.name}"
    return read_file_stream(spark, path, table, args.format, args.files_per_batch)


def _build_sink(spark: SparkSession, args: Namespace) -> StreamSink:
    return StreamSink(TableFolder(spark, args.output), args.interval)
