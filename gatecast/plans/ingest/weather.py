"""Match each game to the hourly weather reading at its venue that best fits its start time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, explode, to_date, when

from gatecast.functions.numbers import round_half_even
from gatecast.operators.nearest import in_same_hour, with_nearest_reading
from gatecast.operators.sizing import repartition_for_join
from gatecast.plans.ingest.documents import DOCUMENT_ORDER, parse_landed, read_parsed
from gatecast.sources.folders import TableFolder
from gatecast.sources.schemas import DIM_VENUE, FACT_GAME, FACT_WEATHER, WEATHER_DOCS
from gatecast.sources.scratch import materialize, scratch_scope

COORDINATE_COLUMNS = ["latitude", "longitude"]
MEASURE_COLUMNS = ["temperature_f", "precipitation", "wind_speed"]
MATCH_COLUMNS = ["match_kind", "reading_time", *MEASURE_COLUMNS]
# A reading is eligible if any part of its UTC day is within this tolerance of the start time.
MATCH_TOLERANCE = timedelta(hours=3)
# The prefilter runs one regex per month. Above this limit, parsing every document is cheaper.
MAX_SEARCHED_MONTHS = 12


def with_venue_coordinates(entries: DataFrame, venues: DataFrame) -> DataFrame:
    """Replace each entry's coordinates with those from the merged venue dimension."""
    return entries.drop(*COORDINATE_COLUMNS).join(
        venues.select("venue_name", *COORDINATE_COLUMNS), "venue_name", "left"
    )


def unmatched_reason() -> Column:
    """Return the ``match_kind`` for a game with no matching reading."""
    missing_coords = col("latitude").isNull() | col("longitude").isNull()
    return when(missing_coords, "no_coords").otherwise("no_reading")


def with_game_weather(games: DataFrame, weather: DataFrame) -> DataFrame:
    """Add ``MATCH_COLUMNS`` and the matched ``reading`` to rows with a start time and coordinates.

    ``weather`` holds parsed documents. All measures come from the same reading and are rounded to
    whole degrees Fahrenheit, millimetres and km/h. ``games`` is evaluated multiple times, so pass
    a scan or a materialized table.
    """
    matched = with_nearest_reading(
        games,
        weather,
        COORDINATE_COLUMNS,
        DOCUMENT_ORDER,
        "start_time",
        "reading_time",
        MATCH_TOLERANCE,
    )
    reading = col("reading")
    match_kind = (
        when(reading.isNull(), unmatched_reason())
        .when(in_same_hour(col("start_time"), reading["reading_time"]), "same_hour")
        .otherwise("nearest")
    )
    return matched.withColumns(
        {
            "match_kind": match_kind,
            "reading_time": reading["reading_time"],
            "temperature_f": round_half_even(
                reading["temperature_c"] * 9 / 5 + 32, "int"
            ),
            "precipitation": round_half_even(reading["precipitation_mm"], "int"),
            "wind_speed": round_half_even(reading["wind_kmh"], "int"),
        }
    )


def read_candidate_weather(landing: TableFolder, games: DataFrame) -> DataFrame:
    """Parse the weather documents that may contain an eligible reading for any of ``games``.

    A reading's timestamp includes its date, so a candidate document either contains that date
    literally or has a Unicode-escaped digit or hyphen. Prefiltering the raw text is much cheaper
    than parsing it.
    """
    start = col("start_time")
    dates = explode(
        array(to_date(start - MATCH_TOLERANCE), to_date(start + MATCH_TOLERANCE))
    ).alias("day")
    days_by_month = (
        games.select(dates)
        .dropna()
        .groupBy(F.year("day"), F.month("day"))
        .agg(collect_set(F.day("day")))
        .take(MAX_SEARCHED_MONTHS + 1)
    )
    if len(days_by_month) > MAX_SEARCHED_MONTHS:
        return read_parsed(landing, WEATHER_DOCS)
    is_candidate = col("body").rlike(r"\\u00(?:3[0-9]|2[dD])")
    for year, month, days in days_by_month:
        day_pattern = "|".join(f"{day:02}" for day in days)
        is_candidate |= col("body").rlike(f"{year:04}-{month:02}-(?:{day_pattern})")
    return parse_landed(
        landing, WEATHER_DOCS, landing.read(WEATHER_DOCS).filter(is_candidate)
    )


def backfill_weather(landing: TableFolder, warehouse: TableFolder) -> DataFrame:
    """Look up and upsert weather for stored games that have no weather measures at all.

    Returns the match result for each such game, which is also written to ``weather_backfill``.
    """
    populated = warehouse.read(FACT_WEATHER).dropna(how="all", subset=MEASURE_COLUMNS)
    populated = repartition_for_join(
        populated.select("game_id"), FACT_GAME.key, warehouse.size(FACT_GAME)
    )
    games = (
        warehouse.read(FACT_GAME)
        .join(populated, "game_id", "left_anti")
        .join(warehouse.read(DIM_VENUE), "venue_id", "left")
        .select("game_id", "start_time", *COORDINATE_COLUMNS)
    )
    with scratch_scope(warehouse.spark), warehouse.commit() as commit:
        matched = with_game_weather(
            materialize(games), read_parsed(landing, WEATHER_DOCS)
        )
        backfill = commit.replace(
            "weather_backfill", matched.select("game_id", *MATCH_COLUMNS)
        )
        commit.upsert(FACT_WEATHER, backfill)
    return backfill
