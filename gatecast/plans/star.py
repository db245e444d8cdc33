"""Joins from the game fact table to the rest of the warehouse's star schema.

There are no broadcast hints because the team and venue dimensions grow with the data. Spark
broadcasts a dimension when its measured size allows; otherwise it shuffles and splits skewed
partitions. Both are hash joins with the dimension as the build side, so games are not sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gatecast.operators.sizing import hint_hash_join, repartition_for_join
from gatecast.sources.folders import TableFolder
from gatecast.sources.schemas import (
    DIM_DATE,
    DIM_TEAM,
    DIM_VENUE,
    FACT_GAME,
    FACT_WEATHER,
    Table,
)

# Denormalized game columns, with names in place of foreign keys.
GAME_COLUMNS = [
    "game_id",
    "game_date",
    "home_team",
    "away_team",
    "venue_name",
    "attendance",
    "home_score",
    "away_score",
    "start_time",
]


def with_calendar(
    games: DataFrame, warehouse: TableFolder, how: str = "inner"
) -> DataFrame:
    """Add ``game_date``, ``day_of_week`` and ``weekend_flag``."""
    return games.join(
        _read_dimension(warehouse, DIM_DATE).drop("holiday_flag"), "date_id", how
    )


def alias_team_dimension(role: str, teams: DataFrame) -> DataFrame:
    """Alias the team dimension's columns for a role, e.g. ``home_team_id`` and ``home_team``."""
    return teams.select("team_id", "team_name").toDF(f"{role}_id", role)


def with_names(
    games: DataFrame, warehouse: TableFolder, how: str = "inner"
) -> DataFrame:
    """Add ``home_team``, ``away_team`` and all venue dimension attributes."""
    teams = _read_dimension(warehouse, DIM_TEAM)
    return (
        games.join(alias_team_dimension("home_team", teams), "home_team_id", how)
        .join(alias_team_dimension("away_team", teams), "away_team_id", how)
        .join(_read_dimension(warehouse, DIM_VENUE), "venue_id", how)
    )


def with_weather(games: DataFrame, warehouse: TableFolder) -> DataFrame:
    """Add ``temperature_f``, ``precipitation_mm`` and ``wind_kmh``; null if no weather row matches."""
    column_renames = {"precipitation": "precipitation_mm", "wind_speed": "wind_kmh"}
    weather = warehouse.read(FACT_WEATHER).withColumnsRenamed(column_renames)
    return games.join(weather, "game_id", "left")


def denormalize_games(
    warehouse: TableFolder, details: DataFrame | None = None
) -> DataFrame:
    """Left join all games to the date, team and venue dimensions; unmatched keys yield nulls.

    ``details`` is joined on ``game_id`` first, so the sort runs before dimension columns widen the rows.
    """
    games = warehouse.read(FACT_GAME)
    if details is not None:
        details = repartition_for_join(
            details, FACT_GAME.key, warehouse.size(FACT_GAME)
        )
        games = games.join(details, "game_id", "left")
    return with_names(with_calendar(games, warehouse, "left"), warehouse, "left")


def _read_dimension(warehouse: TableFolder, table: Table) -> DataFrame:
    return hint_hash_join(warehouse.read(table), warehouse.size(table))
