"""Chronological train, validation and test splits that prevent leakage of future data."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, when

from gatecast.operators.ordered import row_numbers
from gatecast.sources.folders import TableFolder

log = logging.getLogger(__name__)

TRAIN, VALID, TEST = SPLIT_NAMES = ("train", "valid", "test")
# Cumulative fractions of all games at which the train and validation splits end.
SPLIT_BOUNDARIES = (0.70, 0.85)
MIN_GAMES = 30


def label_splits(games_df: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Add ``split_name`` by position in date and game order; also return each split's size.

    Avoids a global sort. Daily counts identify the two dates on which the splits end, only games
    on those dates are numbered, and every game is then compared with the two boundary games.
    """
    # Safe to collect: one row per calendar day, regardless of the number of games.
    daily_counts = sorted(games_df.groupBy("game_date").count().collect())
    total = sum(count for _, count in daily_counts)
    if total < MIN_GAMES:
        raise ValueError(
            f"Splitting needs at least {MIN_GAMES} games, but there are {total}."
        )
    train_end, valid_end = (int(total * fraction) for fraction in SPLIT_BOUNDARIES)
    sizes = {TRAIN: train_end, VALID: valid_end - train_end, TEST: total - valid_end}

    game_date = col("game_date")
    game_id = col("game_id")
    in_train, in_train_or_valid = (
        (game_date < last.game_date)
        | ((game_date == last.game_date) & (game_id <= last.game_id))
        for last in _get_games_at_positions(
            games_df, daily_counts, [train_end, valid_end]
        )
    )
    split_name = when(in_train, TRAIN).when(in_train_or_valid, VALID).otherwise(TEST)
    return games_df.withColumn("split_name", split_name), sizes


def filter_split(labelled_df: DataFrame, name: str) -> DataFrame:
    """Return the games in the named split."""
    return labelled_df.filter(col("split_name") == name).drop("split_name")


def export_splits(features_df: DataFrame, output: TableFolder) -> dict[str, int]:
    """Write the ``splits`` table as Parquet partitioned by split, and return the split sizes."""
    labelled_df, sizes = label_splits(features_df.filter(col("attendance").isNotNull()))
    with output.commit(split_sizes=sizes) as commit:
        sorted_df = labelled_df.sortWithinPartitions(
            "split_name", "game_date", "game_id"
        )
        commit.replace("splits", sorted_df, partition_by=["split_name"])
    log.info("Split %d games: %s", sum(sizes.values()), sizes)
    return sizes


def read_splits(folder: TableFolder, names: Sequence[str] = SPLIT_NAMES) -> DataFrame:
    """Read the named splits as one DataFrame with a ``split_name`` column."""
    return folder.read("splits").filter(col("split_name").isin(*names))


def read_split(folder: TableFolder, name: str) -> DataFrame:
    """Read one split. Partition pruning skips the files of the other splits."""
    return filter_split(folder.read("splits"), name)


def _get_games_at_positions(
    games_df: DataFrame,
    daily_counts: Sequence[tuple[date, int]],
    positions: Sequence[int],
) -> list[Row]:
    """Return the date and ID of the games at the given one-based positions, in ascending order."""
    targets, offset = [], 0
    for day, count in daily_counts:
        targets += [
            (day, pos - offset) for pos in positions if offset < pos <= offset + count
        ]
        offset += count

    candidates_df = games_df.filter(col("game_date").isin([day for day, _ in targets]))
    keys_df = candidates_df.select("game_date", "game_id")
    numbered_df = row_numbers(keys_df, ["game_date"], ["game_id"], "number")
    predicates = (
        (col("game_date") == day) & (col("number") == number) for day, number in targets
    )
    return sorted(numbered_df.filter(reduce(or_, predicates)).collect())
