"""Model features for scheduled games that have not been played yet."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month

from gatecast.functions.calendar import day_name, is_weekend
from gatecast.operators.lookups import join_lookup
from gatecast.plans.features.form import Period, current_form, played_games
from gatecast.plans.ingest.documents import read_parsed, filter_valid_entries
from gatecast.plans.ingest.staging import get_latest_entries
from gatecast.sources.folders import TableFolder
from gatecast.sources.schemas import DIM_TEAM, DIM_VENUE, SCHEDULE_DOCS, Table


def get_upcoming_entries(landing: TableFolder, as_of: date) -> DataFrame:
    """Return each game's latest schedule entry if its game date is on or after ``as_of``."""
    entries = get_latest_entries(
        filter_valid_entries(read_parsed(landing, SCHEDULE_DOCS))
    )
    return entries.filter(col("game_date") >= as_of)


def upcoming_features(
    landing: TableFolder, warehouse: TableFolder, as_of: date
) -> DataFrame:
    """Build model features for all entries returned by ``get_upcoming_entries``."""
    return build_entry_features(get_upcoming_entries(landing, as_of), warehouse, as_of)


def build_entry_features(
    games: DataFrame, warehouse: TableFolder, as_of: date
) -> DataFrame:
    """Build one row of model features for each schedule entry in ``games``.

    Team form is computed from games played before ``as_of``, across all seasons. IDs and form are
    null for names missing from the warehouse. Weather features are not added at this stage.
    """
    game_date = col("game_date")
    history = played_games(warehouse, Period(end=as_of - timedelta(days=1)))
    teams = (
        _build_id_lookup(warehouse, DIM_TEAM)
        .join(current_form(history, 10), "team_id", "left")
        .select("team_name", "team_id", "win_pct")
    )
    for side in ("home", "away"):
        team_lookup = teams.toDF(
            f"{side}_team", f"{side}_team_id", f"{side}_win_pct_10"
        )
        games = join_lookup(games, team_lookup, [f"{side}_team"])
    return join_lookup(
        games, _build_id_lookup(warehouse, DIM_VENUE), ["venue_name"]
    ).select(
        "game_id",
        game_date,
        "home_team_id",
        "away_team_id",
        "venue_id",
        day_name(game_date).alias("day_of_week"),
        is_weekend(game_date).alias("weekend_flag"),
        month(game_date).alias("month"),
        "home_win_pct_10",
        "away_win_pct_10",
    )


def _build_id_lookup(warehouse: TableFolder, dimension: Table) -> DataFrame:
    """Return one ID per natural key, so duplicate dimension rows cannot fan out a join."""
    min_id = F.min(dimension.surrogate_id).alias(dimension.surrogate_id)
    return warehouse.read(dimension).groupBy(*dimension.key).agg(min_id)
