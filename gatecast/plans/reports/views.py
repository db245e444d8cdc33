"""Denormalized game and forecast views shared by all reports, and the filters applied to them."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, month, when

from gatecast.functions.calendar import within_dates
from gatecast.operators.ordered import row_numbers
from gatecast.plans import star
from gatecast.plans.features.form import (
    MODEL_SEASON,
    Period,
    form_by_game,
    has_attendance,
    has_scores,
    played_games,
    was_played,
)
from gatecast.sources.folders import TableFolder
from gatecast.sources.schemas import FACT_GAME, FEATURES, FORECASTS
from gatecast.sources.scratch import materialize

ALL_TEAMS = "All Teams"
# Default temperature filter bounds, used when no game has a temperature.
FALLBACK_TEMPERATURE_RANGE = (0.0, 40.0)

_DIMENSION_COLUMNS = [
    "home_team",
    "away_team",
    "venue_name",
    "city",
    "state",
    "indoor_flag",
]
_WEATHER_COLUMNS = ["temperature_f", "precipitation_mm", "wind_kmh"]
_FORM_COLUMNS = ["home_win_pct_10", "away_win_pct_10"]
_BASE_COLUMNS = [
    "game_id",
    "game_date",
    "attendance",
    "home_team_id",
    "away_team_id",
    "venue_id",
    *_DIMENSION_COLUMNS,
    *_WEATHER_COLUMNS,
    "day_of_week",
    "weekend_flag",
    "month",
    *_FORM_COLUMNS,
]
_FORECAST_COLUMNS = [
    *FORECASTS.columns,
    "game_date",
    *_DIMENSION_COLUMNS,
    *_WEATHER_COLUMNS,
    "day_of_week",
    "weekend_flag",
    *_FORM_COLUMNS,
    "attendance",
]


@dataclass(frozen=True)
class Views:
    """Denormalized views of games that have matching date, team and venue dimension rows.

    Day of week, weekend flag, month and form match the feature table, so they are null for games
    that were not played in ``period``. Weather and form each require a join of two large tables;
    pass ``weather=False`` or ``form=False`` to skip the join and omit its columns.

    Form is computed from the games by default. With ``stored_form`` it is read from the feature table,
    which is cheaper but only correct if that table was built for ``period`` after the last load.
    """

    warehouse: TableFolder
    period: Period = MODEL_SEASON
    stored_form: bool = False

    def games(self, *, weather: bool = True, form: bool = True) -> DataFrame:
        """Return one row per game with non-null attendance, including zero and negative values."""
        games_with_attendance = self.warehouse.read(FACT_GAME).filter(
            col("attendance").isNotNull()
        )
        return self._describe(games_with_attendance, _BASE_COLUMNS, weather, form)

    def forecasts(self, *, weather: bool = True, form: bool = True) -> DataFrame:
        """Return one row per published forecast, including games with null attendance."""
        games = self.warehouse.read(FORECASTS).join(
            self.warehouse.read(FACT_GAME), "game_id"
        )
        return self._describe(games, _FORECAST_COLUMNS, weather, form)

    def game_days(self) -> DataFrame:
        """Return the ID and date of every game eligible for the forecast view."""
        games = self.warehouse.read(FACT_GAME)
        return self._describe(
            games, ["game_id", "game_date"], weather=False, form=False
        )

    def _form(self) -> DataFrame:
        if self.stored_form:
            return self.warehouse.read(FEATURES).select("game_id", *_FORM_COLUMNS)
        return form_by_game(played_games(self.warehouse, self.period))

    def _describe(
        self, games: DataFrame, columns: list[str], weather: bool, form: bool
    ) -> DataFrame:
        games = star.with_calendar(games, self.warehouse)
        # Run the game_id joins first, while rows are still narrow. They share a single shuffle.
        if weather:
            games = star.with_weather(games, self.warehouse)
        if form:
            games = games.join(self._form(), "game_id", "left")
        played_in_period = was_played(self.period)
        enriched = star.with_names(games, self.warehouse).withColumns(
            {
                "indoor_flag": coalesce("indoor_flag", lit(False)),
                "day_of_week": when(played_in_period, col("day_of_week")),
                "weekend_flag": when(played_in_period, col("weekend_flag")),
                "month": when(played_in_period, month("game_date")),
            }
        )
        available_columns = set(enriched.columns)
        return enriched.select(*(name for name in columns if name in available_columns))


@dataclass(frozen=True)
class ReportFilters:
    """Row filters for a report view. Ranges are inclusive, and unset filters match all rows."""

    home_team: str | None = None
    start: date | None = None
    end: date | None = None
    weekend_only: bool = False
    indoor_only: bool = False
    temperature_f: tuple[float, float] | None = None

    def apply(self, view: DataFrame) -> DataFrame:
        """Return the rows matching all filters. A null temperature matches any range."""
        predicate = within_dates(col("game_date"), self.start, self.end)
        if self.home_team not in (None, ALL_TEAMS):
            predicate &= col("home_team") == self.home_team
        if self.weekend_only:
            predicate &= col("weekend_flag")
        if self.indoor_only:
            predicate &= col("indoor_flag")
        if self.temperature_f is not None:
            temperature = col("temperature_f")
            predicate &= temperature.isNull() | temperature.between(*self.temperature_f)
        return view.filter(predicate)


def get_filter_bounds(view: DataFrame) -> DataFrame:
    """Return a single row with the view's minimum and maximum date and temperature."""
    fallback_min, fallback_max = map(lit, FALLBACK_TEMPERATURE_RANGE)
    return view.agg(
        F.min("game_date").alias("min_date"),
        F.max("game_date").alias("max_date"),
        coalesce(F.min("temperature_f"), fallback_min).alias("min_temperature_f"),
        coalesce(F.max("temperature_f"), fallback_max).alias("max_temperature_f"),
    )


def home_teams(view: DataFrame) -> DataFrame:
    """Return the view's distinct home teams, numbered from 1 in code point order."""
    team_names = materialize(view.select("home_team").distinct())
    numbered_teams = row_numbers(team_names, [], ["home_team"], "list_position")
    return numbered_teams.withColumn("list_position", col("list_position").cast("int"))


def excluded_games(warehouse: TableFolder, period: Period = MODEL_SEASON) -> DataFrame:
    """Return stored games excluded from the games view or the feature table, with the reasons."""
    missing_date_reason = when(col("game_date").isNull(), "no_date")
    view_reason = (
        missing_date_reason.when(col("home_team").isNull(), "no_home_team")
        .when(col("away_team").isNull(), "no_away_team")
        .when(col("venue_name").isNull(), "no_venue")
        .when(col("attendance").isNull(), "no_attendance")
    )
    feature_reason = (
        missing_date_reason.when(~period.has_game(), "out_of_range")
        .when(~has_attendance(), "no_attendance")
        .when(~has_scores(), "no_score")
    )
    reasons = {"view_reason": view_reason, "feature_reason": feature_reason}
    games_with_reasons = star.denormalize_games(warehouse).withColumns(reasons)
    return games_with_reasons.select("game_id", "game_date", *reasons).dropna(
        how="all", subset=list(reasons)
    )
