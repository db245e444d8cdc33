"""Queries that compute form, features and splits from a table folder without modifying it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from gatecast.parallel import run_in_parallel
from gatecast.plans.features import form, ratings, splits, table, upcoming
from gatecast.plans.features.form import MODEL_SEASON, Period
from gatecast.plans.ingest.load import load_documents
from gatecast.sources.folders import TableFolder
from gatecast.sources.scratch import materialize

# Default cutoff date. Games on or after it are treated as not yet played.
AS_OF = date(2025, 10, 20)


def build_features(
    spark: SparkSession,
    data_dir: str,
    period: Period = MODEL_SEASON,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the feature table: calendar, weather and form for every played game."""
    output = TableFolder.output(spark, output_dir)
    return table.rebuild_features(TableFolder(spark, data_dir), output, period)


def export_time_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the features as train, validation and test splits and return all three."""
    output = TableFolder.output(spark, output_dir)
    splits.export_splits(build_features(spark, data_dir), output)
    return splits.read_splits(output)


def team_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's result and form for every game it played. Form carries across seasons."""
    games_df = form.played_games(TableFolder(spark, data_dir))
    side = when(col("is_away"), "away").otherwise("home").alias("side")
    win_pct_cols = [f"win_pct_{n}" for n in form.FORM_WINDOW_SIZES]
    return form.rolling_form(games_df).select(
        "game_id", side, "team_id", "game_date", "win", *win_pct_cols
    )


def feature_changes_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents, refresh the features, and return the games that differ as a result."""
    tables = TableFolder(spark, data_dir)
    warehouse = TableFolder.scratch(spark, seed=tables)
    diff_cols = ["game_id", *table.CHANGE_DETECTION_COLUMNS]
    # Materialize the baseline features first, so that no task builds and diffs them at once.
    before_df, _ = run_in_parallel(
        spark,
        lambda: materialize(
            table.build_game_features(tables, weather=False).select(*diff_cols)
        ),
        lambda: load_documents(tables, warehouse),
    )
    return table.diff_features(before_df, table.rebuild_features(warehouse, warehouse))


def upcoming_game_features(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return model features for the games scheduled on or after ``as_of``."""
    tables = TableFolder(spark, data_dir)
    return upcoming.upcoming_features(tables, tables, as_of)


def opponent_strength_ratings(
    spark: SparkSession, data_dir: str, weight: float = 0.5, iterations: int = 12
) -> DataFrame:
    """Return each team's season win percentage, adjusted for strength of schedule."""
    games_df = form.played_games(TableFolder(spark, data_dir), MODEL_SEASON)
    return ratings.strength_ratings(games_df, weight, iterations)
