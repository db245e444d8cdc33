"""Team form: a team's win percentage over its recent games."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    floor,
    inline,
    lit,
    struct,
    when,
)

from gatecast.functions.calendar import within_dates
from gatecast.operators.ordered import trailing_means
from gatecast.operators.ranking import top_rows
from gatecast.plans.star import with_calendar
from gatecast.sources.folders import TableFolder
from gatecast.sources.schemas import FACT_GAME

# Number of previous games in each rolling win percentage.
FORM_WINDOW_SIZES = (5, 10, 20)
# Sort order of a team's results. If a team is listed against itself, the home row comes first.
RESULT_ORDER = ["game_date", "game_id", "is_away"]


@dataclass(frozen=True)
class Period:
    """An inclusive range of game dates. None leaves that end unbounded."""

    start: date | None = None
    end: date | None = None

    def has_game(self) -> Column:
        return within_dates(col("game_date"), self.start, self.end)


# Default training period for models.
MODEL_SEASON = Period(date(2025, 3, 20), date(2025, 10, 5))


def has_attendance() -> Column:
    return col("attendance").isNotNull() & (col("attendance") > 0)


def has_scores() -> Column:
    return col("home_score").isNotNull() & col("away_score").isNotNull()


def was_played(period: Period = Period()) -> Column:
    """Check that a game has a date in the period, positive attendance and a final score."""
    return has_attendance() & has_scores() & period.has_game()


def round_win_pct(win_pct: Column) -> Column:
    """Round half up to three decimals, avoiding the decimal string conversion in ``round``."""
    return floor(win_pct * 1000 + 0.5) / 1000


def played_games(warehouse: TableFolder, period: Period = Period()) -> DataFrame:
    """Read the games played in the period, with their calendar columns."""
    return with_calendar(warehouse.read(FACT_GAME), warehouse).filter(
        was_played(period)
    )


def team_results(games_df: DataFrame) -> DataFrame:
    """Unpivot each played game into one row per team. A draw is not a win for either team."""

    def build_result(side: str, opponent_side: str) -> Column:
        return struct(
            lit(side == "away").alias("is_away"),
            col(f"{side}_team_id").alias("team_id"),
            col(f"{opponent_side}_team_id").alias("opponent_id"),
            (col(f"{side}_score") > col(f"{opponent_side}_score"))
            .cast("int")
            .alias("win"),
        )

    results = array(build_result("home", "away"), build_result("away", "home"))
    return games_df.select("game_id", "game_date", inline(results))


def rolling_form(games_df: DataFrame) -> DataFrame:
    """Return each team's results with ``win_pct_N``, its unrounded pre-game win percentage."""
    window_sizes = {f"win_pct_{n}": n for n in FORM_WINDOW_SIZES}
    return trailing_means(
        team_results(games_df), ["team_id"], RESULT_ORDER, "win", window_sizes
    )


def form_by_game(games_df: DataFrame) -> DataFrame:
    """Return one row per played game with both teams' rounded pre-game win percentages."""

    def pivot_win_pct(side: str, window_size: int) -> Column:
        side_win_pct = when(
            col("is_away") == (side == "away"), col(f"win_pct_{window_size}")
        )
        return round_win_pct(F.max(side_win_pct)).alias(f"{side}_win_pct_{window_size}")

    win_pcts = (
        pivot_win_pct(side, n) for side in ("home", "away") for n in FORM_WINDOW_SIZES
    )
    return rolling_form(games_df).groupBy("game_id").agg(*win_pcts)


def recent_results(results_df: DataFrame, num_games: int) -> DataFrame:
    """Return each team's last ``num_games`` results, ranked by ``recency`` (1 is the latest)."""
    newest_first = [desc(name) for name in RESULT_ORDER]
    return top_rows(results_df, newest_first, num_games, "recency", by=["team_id"])


def current_form(games_df: DataFrame, num_games: int) -> DataFrame:
    """Return each team's rounded win percentage over its last ``num_games`` results."""
    recent_df = recent_results(team_results(games_df), num_games)
    return recent_df.groupBy("team_id").agg(round_win_pct(avg("win")).alias("win_pct"))
