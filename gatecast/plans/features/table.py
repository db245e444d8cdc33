"""The feature table: pre-game features and the attendance label for each played game."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, month, struct, when, year

from gatecast.plans.features.form import (
    MODEL_SEASON,
    Period,
    form_by_game,
    played_games,
)
from gatecast.plans.star import with_weather
from gatecast.sources.folders import TableFolder
from gatecast.sources.schemas import FEATURES

# A game is reported as changed if any of these columns differs.
CHANGE_DETECTION_COLUMNS = [
    "game_date",
    "attendance",
    *(c for c in FEATURES.columns if "win_pct" in c),
]


def build_game_features(
    warehouse: TableFolder, period: Period = MODEL_SEASON, *, weather: bool = True
) -> DataFrame:
    """Build calendar, weather and both teams' form features for every game played in the period.

    Form uses only earlier games in the same period, so later games never change a row.
    Spark runs the weather join even if no weather column is selected; pass ``weather=False`` to
    skip the join and omit those columns.
    """
    games_df = played_games(warehouse, period)
    derived_cols = {
        "season": year("game_date"),
        "month": month("game_date"),
        "start_time_utc": col("start_time"),
    }
    base_df = with_weather(games_df, warehouse) if weather else games_df
    joined_df = base_df.join(form_by_game(games_df), "game_id", "left").withColumns(
        derived_cols
    )
    return joined_df.select(
        *(name for name in FEATURES.columns if name in joined_df.columns)
    )


def rebuild_features(
    warehouse: TableFolder, output: TableFolder, period: Period = MODEL_SEASON
) -> DataFrame:
    """Create or replace the feature table and return it. A failed run keeps the previous table."""
    with output.commit() as commit:
        return commit.replace(FEATURES, build_game_features(warehouse, period))


def diff_features(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the games that were ``added``, ``removed`` or ``changed``, with their new values."""
    old, new = col("old"), col("new")
    tracked_values = struct(*CHANGE_DETECTION_COLUMNS)
    change_kind = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        before_df.select("game_id", tracked_values.alias("old"))
        .join(
            after_df.select("game_id", tracked_values.alias("new")), "game_id", "full"
        )
        .filter(~old.eqNullSafe(new))
        .select("game_id", change_kind.alias("change_kind"), "new.*")
    )
