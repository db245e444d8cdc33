"""Entry points that run the load or a single step on a table folder without modifying it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from gatecast.operators.merge import with_action
from gatecast.parallel import run_in_parallel
from gatecast.plans import star
from gatecast.plans.ingest import dimensions, documents, load, staging, upkeep, weather
from gatecast.plans.ingest.documents import read_parsed
from gatecast.plans.ingest.landed import LandedDocuments
from gatecast.plans.ingest.parsed import DOCUMENT_TABLES
from gatecast.plans.ingest.staging import FallbackCoordinates, LoadScope
from gatecast.sources.folders import TableFolder
from gatecast.sources.schemas import (
    DIM_DATE,
    DIM_TEAM,
    DIM_VENUE,
    FACT_GAME,
    FACT_WEATHER,
    FEED_DOCS,
    SCHEDULE_DOCS,
    VENUE_DOCS,
    WEATHER_DOCS,
    Table,
)
from gatecast.sources.scratch import materialize

# Default fetch-time boundaries for splitting a backlog into batches.
BACKLOG_CUTOFFS = (datetime(2025, 9, 27), datetime(2025, 10, 9))


def schedule_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a typed row per listed game, with a UTC start time and defaults for missing names."""
    return documents.filter_valid_entries(
        read_parsed(TableFolder(spark, data_dir), SCHEDULE_DOCS)
    )


def feed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attendance and scores from each game's latest readable feed."""
    return documents.latest_results(
        read_parsed(TableFolder(spark, data_dir), FEED_DOCS)
    )


def venue_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates, city and state for each source venue ID."""
    return documents.get_latest_locations(
        read_parsed(TableFolder(spark, data_dir), VENUE_DOCS)
    )


def weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of the reading for each location and time."""
    parsed = read_parsed(TableFolder(spark, data_dir), WEATHER_DOCS)
    return documents.get_latest_readings(parsed).drop("fetched_at")


def accepted_entries(
    spark: SparkSession, data_dir: str, fallback: FallbackCoordinates | None = None
) -> DataFrame:
    """Return the accepted schedule entries, enriched with game results and venue locations."""
    entries = load.read_enriched_entries(TableFolder(spark, data_dir), fallback)
    location_columns = ["latitude", "longitude", "city", "state"]
    return staging.flag_latest_entries(entries).select(
        "doc_id",
        "entry_no",
        "fetched_at",
        *star.GAME_COLUMNS,
        *location_columns,
        "is_last",
    )


def game_weather_nearest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loaded game's weather and how closely the reading matches its start time."""
    tables = TableFolder(spark, data_dir)
    games, parsed = run_in_parallel(
        spark,
        lambda: materialize(load.read_games_with_coordinates(tables, tables)),
        lambda: materialize(read_parsed(tables, WEATHER_DOCS)),
    )
    matched = weather.with_game_weather(games, parsed)
    return matched.select("game_id", "start_time", *weather.MATCH_COLUMNS)


def load_run_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries a load would find, skip and accept, and those that would lack weather."""
    tables = TableFolder(spark, data_dir)
    landed = LandedDocuments.read(tables, TableFolder.scratch(spark))
    entries = load.build_enriched_entries(
        landed.schedules, landed.results, landed.locations
    )
    venues = dimensions.merge_venues(tables.read(DIM_VENUE), entries)
    loaded = load.with_entry_weather(entries, venues, landed.weather)
    return load.count_entries(loaded, landed.skipped())


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine table of rejected documents and entries with their reject reasons."""
    tables = TableFolder(spark, data_dir)
    # Venues and weather are only checked for parse failures, so they need not be materialized.
    schedules, feeds, *other_docs = (
        read_parsed(tables, kind) for kind in DOCUMENT_TABLES
    )
    materialized = run_in_parallel(
        spark, lambda: materialize(schedules), lambda: materialize(feeds)
    )
    landed = LandedDocuments.of(*materialized, *other_docs)
    with TableFolder.scratch(spark).commit() as commit:
        return commit.replace(load.REJECTS, landed.rejects())


def upsert_teams(
    spark: SparkSession, data_dir: str, league: str = dimensions.DEFAULT_LEAGUE
) -> DataFrame:
    """Return the team dimension after a load, with each row's merge action."""
    tables = TableFolder(spark, data_dir)
    entries = _read_accepted_entries(spark, data_dir)
    merged = dimensions.merge_teams(tables.read(DIM_TEAM), entries, league)
    return _upsert_dimension_with_action(tables, DIM_TEAM, merged)


def upsert_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension after a load, with each row's merge action."""
    tables = TableFolder(spark, data_dir)
    entries = _read_accepted_entries(spark, data_dir)
    merged = dimensions.merge_dates(tables.read(DIM_DATE), entries)
    return _upsert_dimension_with_action(tables, DIM_DATE, merged)


def upsert_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the venue dimension after a load, with each row's merge action."""
    tables = TableFolder(spark, data_dir)
    merged = dimensions.merge_venues(
        tables.read(DIM_VENUE), load.read_enriched_entries(tables)
    )
    return _upsert_dimension_with_action(tables, DIM_VENUE, merged)


def upsert_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denormalized game facts after a load, with each row's merge action."""
    tables = TableFolder(spark, data_dir)
    warehouse = TableFolder.scratch(spark, seed=tables)
    entries = materialize(_read_accepted_entries(spark, data_dir))
    with warehouse.commit() as commit:
        updated_dims = dimensions.Dimensions.write(commit, entries)
        facts = materialize(
            updated_dims.game_facts(staging.get_latest_entries(entries))
        )
        commit.upsert(FACT_GAME, facts)
    games = star.denormalize_games(warehouse).select(*star.GAME_COLUMNS)
    return with_action(games, tables.read(FACT_GAME), facts, FACT_GAME.key)


def upsert_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather facts after a load, with each row's merge action."""
    tables = TableFolder(spark, data_dir)
    warehouse = TableFolder.scratch(spark, seed=tables)
    incoming = materialize(game_weather_nearest_hour(spark, data_dir))
    with warehouse.commit() as commit:
        commit.upsert(FACT_WEATHER, incoming)
    merged = warehouse.read(FACT_WEATHER)
    existing = tables.read(FACT_WEATHER)
    return with_action(merged, existing, incoming, FACT_WEATHER.key)


def backfill_missing_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather backfilled from the landed readings for existing games that have none."""
    tables = TableFolder(spark, data_dir)
    return weather.backfill_weather(tables, TableFolder.scratch(spark, seed=tables))


def load_games_and_weather(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
    team: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the documents into a copy of the warehouse and return all its games."""
    tables = TableFolder(spark, data_dir)
    warehouse = TableFolder.output(spark, output_dir, seed=tables)
    load.load_documents(
        tables, warehouse, load.LoadOptions(LoadScope(start, end, team))
    )
    games = star.denormalize_games(warehouse, warehouse.read(FACT_WEATHER))
    return games.select(
        *star.GAME_COLUMNS, *dimensions.LOCATION_COLUMNS, *weather.MEASURE_COLUMNS
    )


def load_one_team(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 9, 20),
    end: date = date(2025, 10, 15),
    team: str | None = " quillhaven LAMPLIGHTERS ",
) -> DataFrame:
    """Load one team's games within a date range and return only the games that were written."""
    tables = TableFolder(spark, data_dir)
    warehouse = TableFolder.scratch(spark, seed=tables)
    load.load_documents(
        tables, warehouse, load.LoadOptions(LoadScope(start, end, team))
    )
    return (
        star.denormalize_games(warehouse)
        .join(warehouse.read(load.LOADED_GAMES), "game_id", "left_semi")
        .join(warehouse.read(FACT_WEATHER), "game_id")
        .select(*star.GAME_COLUMNS, *weather.MEASURE_COLUMNS)
    )


def load_in_batches(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = BACKLOG_CUTOFFS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run or resume a backlog load and return all games with their batch numbers."""
    tables = TableFolder(spark, data_dir)
    warehouse = TableFolder.output(spark, output_dir, seed=tables)
    load.load_backlog(tables, warehouse, cutoffs)
    games = star.denormalize_games(warehouse, warehouse.read(load.LOADED_GAMES))
    return games.select(*star.GAME_COLUMNS, "batch_no")


def key_uniqueness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key uniqueness for each table. Raises if a warehouse table has duplicate keys."""
    return upkeep.audit_keys(TableFolder(spark, data_dir), TableFolder.scratch(spark))


def _read_accepted_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    schedules = read_parsed(TableFolder(spark, data_dir), SCHEDULE_DOCS)
    return staging.accept_entries(schedules, feed_results(spark, data_dir))


def _upsert_dimension_with_action(
    tables: TableFolder, table: Table, merged: DataFrame
) -> DataFrame:
    merged = materialize(merged)
    with TableFolder.scratch(tables.spark, seed=tables).commit() as commit:
        updated_dim = dimensions.write_dimension(commit, table, merged)
    return with_action(updated_dim, tables.read(table), merged, table.key)
