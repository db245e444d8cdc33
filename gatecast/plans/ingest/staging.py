"""Select the schedule entries to load and record a reason for each skipped entry."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when, zeroifnull

from gatecast.functions.calendar import within_dates
from gatecast.functions.text import normalize_name, look_up
from gatecast.operators.lookups import join_lookup
from gatecast.operators.ranking import latest_per_key
from gatecast.plans.ingest.documents import (
    ENTRY_ORDER,
    DOCUMENT_LEVEL_ENTRY_NO,
    filter_valid_entries,
)

# Manually maintained (latitude, longitude) by venue name, for venues the service cannot locate.
FallbackCoordinates = Mapping[str, tuple[float, float]]

# Skip reasons for entries that are otherwise valid.
NO_FEED = "no_feed"
NO_ATTENDANCE = "no_attendance"


@dataclass(frozen=True)
class LoadScope:
    """Inclusive UTC date range and team filter for a load. None means no restriction."""

    start: date | None = None
    end: date | None = None
    team: str | None = None

    def select(self, schedules: DataFrame) -> DataFrame:
        """Filter parsed schedule rows to this scope.

        The team filter matches the home or away team, ignoring case and surrounding whitespace.
        Rows too malformed to filter are retained so that they can be reported.
        """
        game_date = col("game_date")
        in_scope = game_date.isNull() | within_dates(game_date, self.start, self.end)
        if self.team:
            team_names = [
                normalize_name(col("home_team")),
                normalize_name(col("away_team")),
            ]
            in_scope &= normalize_name(lit(self.team)).isin(team_names)
        return schedules.filter(in_scope | (col("entry_no") == DOCUMENT_LEVEL_ENTRY_NO))


def accept_entries(schedules: DataFrame, results: DataFrame) -> DataFrame:
    """Return valid entries for games with positive attendance, adding attendance and scores."""
    attended_games = results.filter(col("attendance") > 0).drop("doc_id")
    return join_lookup(
        filter_valid_entries(schedules), attended_games, ["game_id"], "inner"
    )


def with_locations(
    entries: DataFrame,
    locations: DataFrame,
    fallback: FallbackCoordinates | None = None,
) -> DataFrame:
    """Add the venue's location. If a coordinate is missing, ``fallback`` may supply both."""
    joined = join_lookup(entries, locations, ["venue_source_id"]).drop(
        "venue_source_id"
    )
    if not fallback:
        return joined
    venue_coords = {
        name: [float(value) for value in coords] for name, coords in fallback.items()
    }
    missing_coords = col("latitude").isNull() | col("longitude").isNull()
    override = when(missing_coords, look_up(col("venue_name"), venue_coords))
    axes = enumerate(["latitude", "longitude"])
    return joined.withColumns(
        {axis: coalesce(override[index], axis) for index, axis in axes}
    )


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry per game, which holds its actual start time and venue."""
    return latest_per_key(entries, ["game_id"], ENTRY_ORDER)


def flag_latest_entries(entries: DataFrame) -> DataFrame:
    """Add ``is_last`` to flag the latest entry per game, keeping all rows."""
    sort_key = struct(*ENTRY_ORDER)
    latest = entries.groupBy("game_id").agg(F.max(sort_key).alias("_last"))
    joined = join_lookup(entries, latest, ["game_id"])
    return joined.withColumn("is_last", sort_key == col("_last")).drop("_last")


def get_skipped_entries(schedules: DataFrame, results: DataFrame) -> DataFrame:
    """Return the parsed schedule rows that ``accept_entries`` excludes, each with a ``reason``."""
    feeds = results.select("game_id", "attendance", col("doc_id").alias("feed_id"))
    reason = (
        when(col("problem").isNotNull(), col("problem"))
        .when(col("feed_id").isNull(), NO_FEED)
        .when(zeroifnull("attendance") <= 0, NO_ATTENDANCE)
    )
    return (
        join_lookup(schedules, feeds, ["game_id"])
        .select("doc_id", "entry_no", "fetched_at", "game_id", reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )
