"""Incrementally update each team's form ahead of its next game from results and corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    inline,
    min_by,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from gatecast.operators.ranking import latest_per_key
from gatecast.parallel import run_in_parallel
from gatecast.plans.features import form
from gatecast.plans.features.form import FORM_WINDOW_SIZES
from gatecast.plans.star import with_calendar
from gatecast.sources.folders import Commit, TableFolder
from gatecast.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    FACT_GAME,
    INT,
    Table,
    struct,
)
from gatecast.sources.scratch import materialize
from gatecast.streaming.sinks import StreamSink

_RESULT_SCHEMA = struct(game_date=DATE, game_id=BIGINT, is_away=BOOLEAN, win=INT)
TEAM_FORM = Table(
    "team_form",
    struct(
        team_id=BIGINT,
        games=BIGINT,
        last_game_id=BIGINT,
        last_game_date=DATE,
        **{f"win_pct_{window_size}": DOUBLE for window_size in FORM_WINDOW_SIZES},
        recent_results=ArrayType(_RESULT_SCHEMA),
    ),
    key=("team_id",),
)
# The most recently received record for each game.
CURRENT_GAMES = Table("current_games", FACT_GAME.schema, key=FACT_GAME.key)


def keep_team_form(games: DataFrame, warehouse: TableFolder, sink: StreamSink) -> None:
    """Maintain ``TEAM_FORM`` from game files that may arrive out of order.

    A record in a later batch or a newer file replaces the game's previous record. New games update
    their teams' state incrementally; only the teams in a corrected game are recomputed from their
    full history. A team left with no results has zero games and null form columns.
    """

    def get_team_results(games_df: DataFrame) -> DataFrame:
        played_df = with_calendar(games_df, warehouse).filter(form.was_played())
        return form.team_results(played_df).select("team_id", *_RESULT_SCHEMA.names)

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        latest_df = latest_per_key(
            batch_df, FACT_GAME.key, ["arrival", *FACT_GAME.columns]
        )
        incoming_df = materialize(latest_df.drop("arrival"))
        existing_df = sink.folder.read_or_empty(CURRENT_GAMES).join(
            incoming_df, "game_id", "left_semi"
        )
        corrected_teams_df, new_results_df, _ = run_in_parallel(
            sink.folder.spark,
            lambda: materialize(
                get_team_results(existing_df.subtract(incoming_df))
                .select("team_id")
                .distinct()
            ),
            lambda: materialize(get_team_results(incoming_df.subtract(existing_df))),
            lambda: commit.upsert(CURRENT_GAMES, incoming_df),
        )
        state_df = sink.folder.read_or_empty(TEAM_FORM)
        updates_df = update_team_form(
            state_df, new_results_df.join(corrected_teams_df, "team_id", "left_anti")
        )
        if not corrected_teams_df.isEmpty():
            history_df = get_team_results(commit.read(CURRENT_GAMES)).join(
                corrected_teams_df, "team_id", "left_semi"
            )
            recomputed_df = corrected_teams_df.join(
                update_team_form(state_df.limit(0), history_df), "team_id", "left"
            )
            updates_df = updates_df.unionByName(recomputed_df.fillna({"games": 0}))
        commit.upsert(TEAM_FORM, updates_df)

    file_metadata = col("_metadata")
    arrival_order = F.struct(
        file_metadata["file_modification_time"], file_metadata["file_path"]
    )
    sink.commit_batches(
        games.withColumn("arrival", arrival_order), TEAM_FORM.name, write_batch
    )


def update_team_form(state_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Return updated ``TEAM_FORM`` rows for the teams in ``results_df``.

    A team's state is its game count and most recent results. Results outside the largest window
    are never needed again, so the state stays bounded even if the data is skewed towards one team.
    """
    new_counts_df = results_df.groupBy("team_id").agg(count("*").alias("added"))
    teams_df = new_counts_df.join(
        state_df.join(new_counts_df, "team_id", "left_semi"), "team_id", "left"
    )
    totals_df = teams_df.select(
        "team_id", (zeroifnull("games") + col("added")).alias("games")
    )
    candidates_df = results_df.unionByName(
        teams_df.select("team_id", inline("recent_results"))
    )

    def compute_win_pct(window_size: int) -> Column:
        wins = when(col("recency") <= window_size, col("win"))
        return form.round_win_pct(avg(wins)).alias(f"win_pct_{window_size}")

    return (
        form.recent_results(candidates_df, max(FORM_WINDOW_SIZES))
        .groupBy("team_id")
        .agg(
            min_by("game_id", "recency").alias("last_game_id"),
            F.max("game_date").alias("last_game_date"),
            *map(compute_win_pct, FORM_WINDOW_SIZES),
            collect_list(F.struct(*_RESULT_SCHEMA.names)).alias("recent_results"),
        )
        .join(totals_df, "team_id")
    )
