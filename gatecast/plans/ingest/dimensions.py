"""Upsert the date, team and venue dimensions from accepted entries and resolve surrogate IDs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    struct,
    when,
)

from gatecast.functions.calendar import day_name, is_weekend
from gatecast.operators.keys import require_unique
from gatecast.operators.merge import assign_ids, merge
from gatecast.parallel import run_in_parallel
from gatecast.plans.ingest.documents import ENTRY_ORDER
from gatecast.plans.star import alias_team_dimension
from gatecast.sources.folders import Commit
from gatecast.sources.schemas import DIM_DATE, DIM_TEAM, DIM_VENUE, FACT_GAME, Table
from gatecast.sources.scratch import materialize

DEFAULT_LEAGUE = "PRO"
LOCATION_COLUMNS = ["city", "state", "latitude", "longitude"]


def get_distinct_teams(entries: DataFrame) -> DataFrame:
    """Return the distinct home and away team names, without normalizing them."""
    names = explode(array("home_team", "away_team")).alias("team_name")
    return entries.select(names).distinct()


def merge_teams(
    existing: DataFrame, entries: DataFrame, league: str = DEFAULT_LEAGUE
) -> DataFrame:
    """Return a merged row per team in ``entries``, with ``league`` set. New rows have no ID yet."""
    return merge(
        existing,
        get_distinct_teams(entries).withColumn("league", lit(league)),
        DIM_TEAM.key,
    )


def merge_dates(existing: DataFrame, entries: DataFrame) -> DataFrame:
    """Return a merged row per game date in ``entries``, preserving manually set holiday flags."""
    game_date = col("game_date")
    date_attributes = {
        "day_of_week": day_name(game_date),
        "weekend_flag": is_weekend(game_date),
        "holiday_flag": lit(False),
    }
    dates = entries.select(game_date).distinct().withColumns(date_attributes)
    return merge(existing, dates, DIM_DATE.key, keep=["holiday_flag"])


def merge_venues(existing: DataFrame, entries: DataFrame) -> DataFrame:
    """Return a merged row per venue in ``entries``. Nulls never overwrite existing values.

    Entries without location columns contribute only their venue names.
    """

    def latest_non_null(name: str) -> Column:
        sort_key = when(col(name).isNotNull(), struct(*ENTRY_ORDER))
        return max_by(name, sort_key).alias(name)

    location_aggs = [
        latest_non_null(name) for name in LOCATION_COLUMNS if name in entries.columns
    ]
    venues = entries.groupBy("venue_name").agg(
        count("*").alias("entries"), *location_aggs
    )
    return merge(existing, venues, DIM_VENUE.key, fill=LOCATION_COLUMNS)


def write_dimension(
    commit: Commit, table: Table, merged: DataFrame, max_id: int | None = None
) -> DataFrame:
    """Upsert new and changed rows, assigning IDs to new ones, and return the full dimension.

    The write is skipped if nothing changed, but existing keys and IDs must still be unique.
    New IDs start after ``max_id``, the highest ID in use, which defaults to the table's maximum.
    """
    existing = commit.folder.read_or_empty(table)
    changes, _ = run_in_parallel(
        commit.folder.spark,
        lambda: materialize(merged.subtract(existing)),
        lambda: require_unique(existing, table.unique_keys, table.name),
    )
    if commit.folder.find(table) and changes.isEmpty():
        return existing
    if max_id is None:
        max_id = _get_max_dimension_ids(commit, table)[table.surrogate_id]
    commit.upsert(
        table, assign_ids(changes, table.surrogate_id, table.key, above=max_id)
    )
    return commit.read(table)


@dataclass(frozen=True)
class Dimensions:
    """The date, team and venue dimensions as written by a single commit."""

    dates: DataFrame
    teams: DataFrame
    venues: DataFrame

    @classmethod
    def write(
        cls, commit: Commit, entries: DataFrame, league: str = DEFAULT_LEAGUE
    ) -> Dimensions:
        """Merge all entries, not just the latest per game, into the three dimensions."""
        read_existing = commit.folder.read_or_empty
        max_ids = _get_max_dimension_ids(commit, DIM_DATE, DIM_TEAM, DIM_VENUE)
        max_referenced_ids = _get_max_referenced_ids(commit, max_ids)

        def write(table: Table, merged: DataFrame) -> DataFrame:
            max_id = max(
                max_ids[table.surrogate_id], max_referenced_ids[table.surrogate_id]
            )
            return write_dimension(commit, table, merged, max_id)

        return cls(
            *run_in_parallel(
                commit.folder.spark,
                lambda: write(DIM_DATE, merge_dates(read_existing(DIM_DATE), entries)),
                lambda: write(
                    DIM_TEAM, merge_teams(read_existing(DIM_TEAM), entries, league)
                ),
                lambda: write(
                    DIM_VENUE, merge_venues(read_existing(DIM_VENUE), entries)
                ),
            )
        )

    def game_facts(self, games: DataFrame) -> DataFrame:
        """Build game fact rows, replacing dates and names with their surrogate IDs."""
        return (
            games.join(self.dates.select("game_date", "date_id"), "game_date")
            .join(alias_team_dimension("home_team", self.teams), "home_team")
            .join(alias_team_dimension("away_team", self.teams), "away_team")
            .join(self.venues.select("venue_name", "venue_id"), "venue_name")
            .select(*FACT_GAME.columns)
        )


def _get_max_dimension_ids(commit: Commit, *tables: Table) -> dict[str, int]:
    """Return each dimension's maximum ID (at least 0), keyed by ID column name."""
    id_dfs = (
        commit.folder.read_or_empty(table).select(table.surrogate_id)
        for table in tables
    )
    all_ids = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), id_dfs)
    max_aggs = (greatest(F.max(name), lit(0)).alias(name) for name in all_ids.columns)
    return all_ids.agg(*max_aggs).first().asDict()


def _get_max_referenced_ids(commit: Commit, max_ids: dict[str, int]) -> dict[str, int]:
    """Return the maximum IDs in the game facts, so new rows never reuse an orphaned foreign key.

    Loads never add orphaned keys, so the facts are scanned once and the result is cached in the
    commit notes. It is never below ``max_ids``, so the scan can skip files with no higher IDs.
    """
    if "highest_ids_in_games" in commit.folder.notes:
        return commit.folder.notes["highest_ids_in_games"]
    orphaned_games = commit.folder.read_or_empty(FACT_GAME).filter(
        (col("date_id") > max_ids["date_id"])
        | (col("home_team_id") > max_ids["team_id"])
        | (col("away_team_id") > max_ids["team_id"])
        | (col("venue_id") > max_ids["venue_id"])
    )
    max_fact_ids = orphaned_games.agg(
        F.max("date_id").alias("date_id"),
        F.max(greatest("home_team_id", "away_team_id")).alias("team_id"),
        F.max("venue_id").alias("venue_id"),
    )
    row = max_fact_ids.fillna(0).first()
    commit.notes["highest_ids_in_games"] = {
        name: max(row[name], max_ids[name]) for name in max_ids
    }
    return commit.notes["highest_ids_in_games"]
