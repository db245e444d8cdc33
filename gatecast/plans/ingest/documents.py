"""Parse the four types of landed JSON documents into typed rows.

Each type has a ``parse_*`` step that parses every body once and retains unreadable documents, so a
load can both use the result and report parse failures. A second step then deduplicates records
where several documents describe the same game, venue or hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    desc,
    flatten,
    get,
    lit,
    nullif,
    nullifzero,
    posexplode,
    posexplode_outer,
    size,
    to_date,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, VariantType

from gatecast.functions.calendar import parse_instant, parse_minute
from gatecast.functions.json_values import json_integer, json_text
from gatecast.functions.numbers import finite_or_null
from gatecast.functions.text import parse_decimal
from gatecast.operators.json_objects import parse_json_objects
from gatecast.operators.ranking import latest_per_key, top_rows
from gatecast.sources.folders import TableFolder
from gatecast.sources.schemas import (
    DOUBLE,
    FEED_DOCS,
    SCHEDULE_DOCS,
    STRING,
    VENUE_DOCS,
    WEATHER_DOCS,
    Table,
    struct,
)

# Sort keys that order documents and schedule entries from oldest to latest.
DOCUMENT_ORDER = ["fetched_at", "doc_id"]
ENTRY_ORDER = [*DOCUMENT_ORDER, "entry_no"]
# Sentinel entry number and reject reason for a row representing an entire unreadable document.
DOCUMENT_LEVEL_ENTRY_NO = -1
UNREADABLE = "unreadable"

# Schemas cover only the fields in use. VARIANT fields have their JSON type checked after parsing.
VARIANT = VariantType()
_SIDE_SCHEMA = struct(team=struct(name=VARIANT))
_GAME_SCHEMA = struct(
    gamePk=VARIANT,
    gameDate=VARIANT,
    teams=struct(home=_SIDE_SCHEMA, away=_SIDE_SCHEMA),
    venue=struct(id=VARIANT, name=VARIANT),
)
SCHEDULE_BODY_SCHEMA = struct(dates=ArrayType(struct(games=ArrayType(_GAME_SCHEMA))))
FEED_BODY_SCHEMA = struct(
    gameData=struct(gameInfo=struct(attendance=VARIANT)),
    liveData=struct(
        linescore=struct(
            teams=struct(home=struct(runs=VARIANT), away=struct(runs=VARIANT))
        )
    ),
)
_LOCATION_SCHEMA = struct(
    latitude=STRING,
    longitude=STRING,
    city=VARIANT,
    state=VARIANT,
    stateAbbrev=VARIANT,
    defaultCoordinates=struct(latitude=STRING, longitude=STRING),
)
VENUE_BODY_SCHEMA = struct(
    venues=ArrayType(struct(id=VARIANT, location=_LOCATION_SCHEMA))
)
# Maps each measure column to its source array in the API response.
_MEASURE_SOURCE_FIELDS = {
    "temperature_c": "temperature_2m",
    "precipitation_mm": "precipitation",
    "wind_kmh": "windspeed_10m",
}
_READING_COLUMNS = ["reading_time", *_MEASURE_SOURCE_FIELDS]
WEATHER_BODY_SCHEMA = struct(
    hourly=struct(
        time=ArrayType(STRING),
        **dict.fromkeys(_MEASURE_SOURCE_FIELDS.values(), ArrayType(DOUBLE)),
    )
)


def parse_schedules(documents: DataFrame) -> DataFrame:
    """Return the rows of ``explode_schedule_entries``, deduplicating repeated documents."""
    return explode_schedule_entries(documents).distinct()


def explode_schedule_entries(documents: DataFrame) -> DataFrame:
    """Return one row per game in each schedule, plus one row per unreadable schedule.

    ``entry_no`` is the game's zero-based index across all dates in its document. ``problem`` holds
    the reject reason, or null for a valid row.
    """
    empty_games = array().cast(ArrayType(_GAME_SCHEMA))
    games_by_date = transform(
        "content.dates", lambda day: coalesce(day["games"], empty_games)
    )
    exploded = (
        parse_json_objects(documents, "body", SCHEDULE_BODY_SCHEMA)
        .select(*DOCUMENT_ORDER, "readable", posexplode_outer(flatten(games_by_date)))
        .filter(col("pos").isNotNull() | ~col("readable"))
    )

    game = col("col")
    start_text = json_text(game["gameDate"])
    entries = exploded.withColumns(
        {
            "game_id": nullifzero(json_integer(game["gamePk"], "bigint")),
            "start_time": parse_instant(start_text),
        }
    )
    reject_reason = (
        when(~col("readable"), UNREADABLE)
        .when(col("game_id").isNull(), "no_game_id")
        .when(coalesce(start_text, lit("")) == "", "no_start_time")
        .when(col("start_time").isNull(), "bad_start_time")
    )

    def extract_name(entity: Column, default: str) -> Column:
        return coalesce(json_text(entity["name"]), lit(default))

    return entries.select(
        "doc_id",
        coalesce("pos", lit(DOCUMENT_LEVEL_ENTRY_NO)).alias("entry_no"),
        "fetched_at",
        "game_id",
        "start_time",
        to_date("start_time").alias("game_date"),
        extract_name(game["teams"]["home"]["team"], "Unknown Home").alias("home_team"),
        extract_name(game["teams"]["away"]["team"], "Unknown Away").alias("away_team"),
        extract_name(game["venue"], "Unknown Venue").alias("venue_name"),
        json_integer(game["venue"]["id"], "bigint").alias("venue_source_id"),
        reject_reason.alias("problem"),
    )


def filter_valid_entries(schedules: DataFrame) -> DataFrame:
    """Return the parsed schedule rows with a valid game ID and start time."""
    return schedules.filter(col("problem").isNull()).drop("problem")


def parse_feeds(documents: DataFrame) -> DataFrame:
    """Return one row per feed with its attendance and scores. Non-integer values become null."""
    attendance = col("content.gameData.gameInfo.attendance")
    teams = col("content.liveData.linescore.teams")
    return parse_json_objects(documents, "body", FEED_BODY_SCHEMA).select(
        col("game_pk").alias("game_id"),
        "doc_id",
        "fetched_at",
        "readable",
        json_integer(attendance, "int", allow_commas=True).alias("attendance"),
        json_integer(teams["home"]["runs"], "int").alias("home_score"),
        json_integer(teams["away"]["runs"], "int").alias("away_score"),
    )


def latest_results(feeds: DataFrame) -> DataFrame:
    """Return each game's latest readable feed, even if an earlier one was more complete."""
    latest = latest_per_key(feeds.filter("readable"), ["game_id"], DOCUMENT_ORDER)
    return latest.drop("fetched_at", "readable")


def parse_venues(documents: DataFrame) -> DataFrame:
    """Return one row per listed venue, plus a null-ID row for each document with no venues."""
    location = col("venue.location")

    def parse_coordinate(axis: str) -> Column:
        raw_value = coalesce(location[axis], location["defaultCoordinates"][axis])
        return finite_or_null(parse_decimal(raw_value)).alias(axis)

    state = nullif(json_text(location["state"]), lit(""))
    return (
        parse_json_objects(documents, "body", VENUE_BODY_SCHEMA)
        .select("*", posexplode_outer("content.venues").alias("entry_no", "venue"))
        .select(
            *ENTRY_ORDER,
            "readable",
            json_integer(col("venue.id"), "bigint").alias("venue_source_id"),
            parse_coordinate("latitude"),
            parse_coordinate("longitude"),
            json_text(location["city"]).alias("city"),
            coalesce(state, json_text(location["stateAbbrev"])).alias("state"),
        )
    )


def get_latest_locations(venues: DataFrame) -> DataFrame:
    """Return the location from the latest entry per source venue ID, even if it is empty."""
    valid_venues = venues.filter(col("venue_source_id").isNotNull()).drop("readable")
    return latest_per_key(valid_venues, ["venue_source_id"], ENTRY_ORDER).drop(
        *ENTRY_ORDER
    )


def parse_weather(documents: DataFrame) -> DataFrame:
    """Return each document's coordinates and ``readings`` with valid times, in source order."""
    hourly = col("content.hourly")

    def build_reading(time: Column, position: Column) -> Column:
        values = (
            (name, get(hourly[source], position))
            for name, source in _MEASURE_SOURCE_FIELDS.items()
        )
        measures = (finite_or_null(value).alias(name) for name, value in values)
        return F.struct(parse_minute(time).alias("reading_time"), *measures)

    readings = transform(hourly["time"], build_reading)
    valid_readings = F.filter(readings, lambda x: x["reading_time"].isNotNull()).alias(
        "readings"
    )
    parsed = parse_json_objects(documents, "body", WEATHER_BODY_SCHEMA)
    return parsed.select(
        *DOCUMENT_ORDER, "readable", "latitude", "longitude", valid_readings
    )


def get_latest_readings(weather: DataFrame) -> DataFrame:
    """Deduplicate readings by location and time, keeping the latest document's first occurrence.

    Readings are shuffled as daily arrays to avoid repeating the location and document columns.
    Days with the same location and timestamps are deduplicated map-side, so each task shuffles only
    the latest, however often the day was fetched. The rest are then deduplicated per timestamp.
    """
    coords = ["latitude", "longitude"]
    position = col("position")
    dedup_keys = ["day", *coords, "reading_time"]
    days = latest_per_key(
        _split_readings_by_day(weather), dedup_keys, [*DOCUMENT_ORDER, -position]
    )

    # Exploding the arrays expands the data, so AQE must not coalesce partitions by shuffle size.
    num_partitions = int(weather.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Partition by a hash, because a window cannot reuse a partitioning on floating-point columns.
    readings = (
        days.withColumn("place_day", xxhash64(*coords, "day"))
        .repartition(num_partitions, "place_day")
        .select(
            "*", posexplode(arrays_zip(*_READING_COLUMNS)).alias("offset", "reading")
        )
        .withColumn("position", position + col("offset"))
        .select(*coords, "reading.*", "doc_id", "fetched_at", "position", "place_day")
    )
    # An aggregate would sort the readings twice in the same task; a window sorts them once.
    latest_first = [*map(desc, DOCUMENT_ORDER), position]
    latest = top_rows(
        readings, latest_first, 1, "rank", by=["reading_time", "place_day", *coords]
    )
    return latest.drop("position", "place_day", "rank")


def _split_readings_by_day(weather: DataFrame) -> DataFrame:
    """Return one row per run of consecutive same-day readings, with an array per field.

    ``position`` is the run's start index. An unsorted document may have several runs per ``day``.
    """
    days, starts = col("days"), col("starts")
    boundaries = transform(
        days, lambda day, i: when(~day.eqNullSafe(get(days, i - 1)), i)
    )
    end = coalesce(get(starts, col("run") + 1), size(days))
    position = col("position")
    return (
        weather.withColumn("days", col("readings.reading_time").cast("array<date>"))
        .withColumn("starts", array_compact(boundaries))
        .select("*", posexplode_outer(starts).alias("run", "position"))
        .filter(position.isNotNull())
        .withColumn("readings", F.slice("readings", position + 1, end - position))
        .select(
            get(days, position).alias("day"),
            "latitude",
            "longitude",
            *DOCUMENT_ORDER,
            position,
            *(col("readings")[name].alias(name) for name in _READING_COLUMNS),
        )
    )


_PARSERS = {
    SCHEDULE_DOCS.name: parse_schedules,
    FEED_DOCS.name: parse_feeds,
    VENUE_DOCS.name: parse_venues,
    WEATHER_DOCS.name: parse_weather,
}


def read_parsed(landing: TableFolder, kind: Table) -> DataFrame:
    """Read and parse all landed documents of one type."""
    return parse_landed(landing, kind, landing.read(kind))


def parse_landed(landing: TableFolder, kind: Table, chosen: DataFrame) -> DataFrame:
    """Parse the ``chosen`` subset of the landed documents of one type."""
    num_files = len(landing.read(kind).inputFiles())
    num_cores = landing.spark.sparkContext.defaultParallelism
    # JSON compresses well, so even a few small files can be expensive to parse. Repartition to use
    # all cores, unless there are already enough files to parse in parallel without a shuffle.
    return _PARSERS[kind.name](
        chosen.repartition(num_cores) if num_files < num_cores else chosen
    )
