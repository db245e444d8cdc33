"""Queries that replay stored tables through each streaming job and return its final output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatecast.plans import star
from gatecast.plans.ingest import load
from gatecast.plans.ingest.documents import DOCUMENT_ORDER, latest_results, read_parsed
from gatecast.plans.reports.views import Views
from gatecast.sources.folders import TableFolder
from gatecast.sources.schemas import (
    FACT_GAME,
    FEED_DOCS,
    FORECASTS,
    PUBLICATIONS,
    SCENARIOS,
    SCHEDULE_DOCS,
    WEATHER_DOCS,
)
from gatecast.streaming import form, ingest, reporting
from gatecast.streaming.arrivals import replay_as_stream
from gatecast.streaming.sinks import StreamSink


def stream_game_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all games with their source document IDs after upserting the streamed schedules."""
    tables = TableFolder(spark, data_dir)
    warehouse = TableFolder.scratch(spark, seed=tables)
    results_df = latest_results(read_parsed(tables, FEED_DOCS))
    ingest.maintain_games(
        replay_as_stream(tables, SCHEDULE_DOCS), results_df, StreamSink(warehouse)
    )
    sources_df = warehouse.read(ingest.GAME_SOURCES)
    games_df = star.denormalize_games(warehouse).join(sources_df, "game_id", "left")
    return games_df.select(*star.GAME_COLUMNS, "doc_id")


def stream_feed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's latest attendance and score, and its feed version count."""
    tables = TableFolder(spark, data_dir)
    output = TableFolder.scratch(spark)
    ingest.keep_results(replay_as_stream(tables, FEED_DOCS), StreamSink(output))
    return output.read(ingest.LATEST_RESULTS)


def stream_schedule_feed_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load status of each game in the schedule or feed stream."""
    tables = TableFolder(spark, data_dir)
    output = TableFolder.scratch(spark)
    schedules_df = replay_as_stream(tables, SCHEDULE_DOCS)
    feeds_df = replay_as_stream(tables, FEED_DOCS)
    ingest.maintain_load_status(schedules_df, feeds_df, StreamSink(output))
    return output.read(ingest.LOAD_STATUS)


def stream_game_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loaded game's weather after processing all hourly documents and revisions."""
    tables = TableFolder(spark, data_dir)
    output = TableFolder.scratch(spark)
    games_df = load.read_games_with_coordinates(tables, tables)
    ingest.maintain_game_weather(
        replay_as_stream(tables, WEATHER_DOCS), games_df, StreamSink(output)
    )
    return output.read(ingest.GAME_WEATHER).drop(*DOCUMENT_ORDER)


def stream_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's form ahead of its next game."""
    tables = TableFolder(spark, data_dir)
    output = TableFolder.scratch(spark)
    form.keep_team_form(replay_as_stream(tables, FACT_GAME), tables, StreamSink(output))
    return output.read(form.TEAM_FORM).filter("games > 0").drop("recent_results")


def stream_forecast_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean forecast, mean interval bounds and latest run time per game date."""
    tables = TableFolder(spark, data_dir)
    output = TableFolder.scratch(spark)
    reporting.keep_daily_trend(
        replay_as_stream(tables, FORECASTS), Views(tables), StreamSink(output)
    )
    return output.read(reporting.DAILY_TREND)


def stream_republished_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily trend after upserting later publications into the stored forecasts."""
    tables = TableFolder(spark, data_dir)
    output = TableFolder.scratch(spark)
    publications_df = replay_as_stream(tables, PUBLICATIONS)
    existing_df = tables.read_or_empty(FORECASTS)
    reporting.keep_daily_trend(
        publications_df, Views(tables), StreamSink(output), start_from=existing_df
    )
    return output.read(reporting.DAILY_TREND)


def stream_scenario_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one result per what-if request, deduplicated by scenario ID."""
    tables = TableFolder(spark, data_dir)
    output = TableFolder.scratch(spark)
    reporting.answer_scenarios(
        replay_as_stream(tables, SCENARIOS), Views(tables), StreamSink(output)
    )
    return output.read(reporting.SCENARIO_ANSWERS)
