"""Team ratings adjusted for strength of schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from gatecast.operators.lookups import join_lookup
from gatecast.plans.features.form import team_results
from gatecast.sources.scratch import materialize

AVERAGE_RATING = 0.5
# Truncate lineage at this interval to bound plan size and recomputation after an executor failure.
CHECKPOINT_INTERVAL = 4


def strength_ratings(
    games_df: DataFrame, weight: float = 0.5, iterations: int = 12
) -> DataFrame:
    """Rate every team that appears in the played games in ``games_df``.

    A rating starts as the team's win percentage. Each iteration sets it to that percentage plus
    ``weight`` times the mean opponent rating's margin over ``AVERAGE_RATING``, with opponents
    weighted by games played. The iterations work on one row per matchup, not per game.
    """
    matchups_df = materialize(
        team_results(games_df)
        .groupBy("team_id", "opponent_id")
        .agg(count("*").alias("meetings"), F.sum("win").alias("wins"))
    )
    num_games = F.sum("meetings")
    win_pct = F.sum("wins") / num_games
    base_aggs = [num_games.alias("games"), win_pct.alias("win_pct")]
    avg_opponent_rating = F.sum(col("meetings") * col("rating")) / num_games
    adjusted_rating = win_pct + weight * (avg_opponent_rating - AVERAGE_RATING)

    ratings_df = matchups_df.groupBy("team_id").agg(*base_aggs, win_pct.alias("rating"))
    for iteration in range(iterations):
        if iteration and iteration % CHECKPOINT_INTERVAL == 0:
            ratings_df = materialize(ratings_df)
        opponents_df = ratings_df.select(col("team_id").alias("opponent_id"), "rating")
        joined_df = join_lookup(matchups_df, opponents_df, ["opponent_id"])
        ratings_df = joined_df.groupBy("team_id").agg(
            *base_aggs, adjusted_rating.alias("rating")
        )
    return ratings_df
