"""Streaming versions of the batch load steps, reading raw documents.

There are no watermarks, because a correction may arrive weeks late and must still be applied. Each
row is versioned by its document's fetch time and ID, and only a later document can replace it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from gatecast.operators.keys import with_missing_columns
from gatecast.operators.nearest import proximity_sort_key
from gatecast.parallel import run_in_parallel
from gatecast.plans.ingest import documents, staging
from gatecast.plans.ingest.dimensions import DEFAULT_LEAGUE, Dimensions
from gatecast.plans.ingest.documents import DOCUMENT_ORDER, ENTRY_ORDER
from gatecast.plans.ingest.weather import (
    MATCH_COLUMNS,
    COORDINATE_COLUMNS,
    unmatched_reason,
    with_game_weather,
)
from gatecast.sources.folders import Commit, TableFolder
from gatecast.sources.schemas import BIGINT, FACT_GAME, INT, STRING, TIME, Table, struct
from gatecast.sources.scratch import materialize
from gatecast.streaming.sinks import StreamSink

# The schedule entry that each streamed game was last written from.
GAME_SOURCES = Table(
    "game_sources",
    struct(game_id=BIGINT, fetched_at=TIME, doc_id=BIGINT, entry_no=INT),
    key=("game_id",),
)
LATEST_RESULTS = Table(
    "latest_results",
    struct(
        game_id=BIGINT,
        doc_id=BIGINT,
        fetched_at=TIME,
        versions=BIGINT,
        attendance=INT,
        home_score=INT,
        away_score=INT,
    ),
    key=("game_id",),
)
UNREADABLE_FEEDS = Table(
    "unreadable_feeds",
    struct(doc_id=BIGINT, fetched_at=TIME, game_id=BIGINT),
    key=("doc_id",),
)
LOAD_STATUS = Table(
    "load_status",
    struct(game_id=BIGINT, start_time=TIME, attendance=INT, load_status=STRING),
    key=("game_id",),
)
GAME_WEATHER = Table(
    "game_weather",
    struct(
        game_id=BIGINT,
        start_time=TIME,
        match_kind=STRING,
        reading_time=TIME,
        temperature_f=INT,
        precipitation=INT,
        wind_speed=INT,
        fetched_at=TIME,
        doc_id=BIGINT,
    ),
    key=("game_id",),
)


def maintain_games(
    schedule_docs: DataFrame,
    results_df: DataFrame,
    sink: StreamSink,
    league: str = DEFAULT_LEAGUE,
) -> None:
    """Upsert incoming schedules into the game fact and dimension tables, using the feed results."""
    results_df = materialize(results_df)

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        entries_df = materialize(
            staging.accept_entries(
                documents.explode_schedule_entries(batch_df), results_df
            )
        )
        version = F.struct(*ENTRY_ORDER)
        sources_df = sink.folder.read_or_empty(GAME_SOURCES).join(
            entries_df, "game_id", "left_semi"
        )
        current_versions_df = sources_df.select("game_id", version.alias("current"))
        newer_entries_df = (
            staging.get_latest_entries(entries_df)
            .join(current_versions_df, "game_id", "left")
            .filter(col("current").isNull() | (version > col("current")))
        )
        dimensions, games_df = run_in_parallel(
            sink.folder.spark,
            lambda: Dimensions.write(commit, entries_df, league),
            lambda: materialize(newer_entries_df),
        )
        run_in_parallel(
            sink.folder.spark,
            lambda: commit.upsert(FACT_GAME, dimensions.game_facts(games_df)),
            lambda: commit.upsert(GAME_SOURCES, games_df),
        )

    sink.commit_batches(schedule_docs, GAME_SOURCES.name, write_batch)


def keep_results(feed_docs: DataFrame, sink: StreamSink) -> None:
    """Maintain each game's latest readable feed and version count; quarantine unreadable feeds."""
    feed = F.struct(*DOCUMENT_ORDER, "attendance", "home_score", "away_score")
    # Each unreadable feed gets its own group, so a single aggregation populates both tables.
    unreadable_id = when(~col("readable"), col("doc_id")).alias("unreadable_id")
    latest_df = (
        documents.parse_feeds(feed_docs)
        .dropDuplicates(["doc_id"])
        .groupBy("game_id", unreadable_id)
        .agg(F.max(feed).alias("feed"), count("*").alias("versions"))
        .select(
            "game_id",
            "versions",
            "feed.*",
            col("unreadable_id").isNull().alias("readable"),
        )
    )

    def write_updates(updates_df: DataFrame, commit: Commit) -> None:
        run_in_parallel(
            sink.folder.spark,
            lambda: commit.upsert(LATEST_RESULTS, updates_df.filter("readable")),
            lambda: commit.upsert(UNREADABLE_FEEDS, updates_df.filter("NOT readable")),
        )

    sink.commit_changes(latest_df, LATEST_RESULTS.name, write_updates)


def maintain_load_status(
    schedule_docs: DataFrame, feed_docs: DataFrame, sink: StreamSink
) -> None:
    """Track which games are ready to load, regardless of the order their documents arrive in.

    A stream-stream join would keep every document in state indefinitely. Aggregating the union of
    both streams keeps only one entry and one feed per game.
    """
    entries_df = documents.filter_valid_entries(
        documents.explode_schedule_entries(schedule_docs)
    )
    feeds_df = documents.parse_feeds(feed_docs).filter("readable")
    entry = F.struct(*ENTRY_ORDER, "start_time").alias("entry")
    combined_df = entries_df.select("game_id", entry).unionByName(
        feeds_df.select(
            "game_id", F.struct(*DOCUMENT_ORDER, "attendance").alias("feed")
        ),
        allowMissingColumns=True,
    )
    status = (
        when(col("entry").isNull(), "unscheduled")
        .when(col("feed").isNull(), "awaiting_feed")
        .when(col("feed.attendance") > 0, "ready")
        .otherwise("no_attendance")
    )
    status_df = (
        combined_df.groupBy("game_id")
        .agg(F.max("entry").alias("entry"), F.max("feed").alias("feed"))
        .select(
            "game_id",
            "entry.start_time",
            "feed.attendance",
            status.alias("load_status"),
        )
    )
    sink.upsert(status_df, LOAD_STATUS)


def maintain_game_weather(
    weather_docs: DataFrame, games_df: DataFrame, sink: StreamSink
) -> None:
    """Update game weather as readings arrive. ``games_df`` must have start times and coordinates.

    A rejected reading can never become the best match, so only each game's current one is stored.
    """
    games_df = materialize(
        games_df.select("game_id", "start_time", *COORDINATE_COLUMNS)
    )
    _insert_placeholder_rows(games_df, sink.folder)

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        affected_games_df = games_df.join(
            batch_df.select(*COORDINATE_COLUMNS).distinct(),
            COORDINATE_COLUMNS,
            "left_semi",
        )
        matched_df = with_game_weather(
            affected_games_df, documents.parse_weather(batch_df)
        )
        matched_df = matched_df.filter(col("reading").isNotNull())
        version_cols = [f"reading.{name}" for name in DOCUMENT_ORDER]
        candidates_df = materialize(
            matched_df.select("game_id", "start_time", *MATCH_COLUMNS, *version_cols)
        )
        commit.upsert(
            GAME_WEATHER,
            _filter_weather_updates(candidates_df, sink.folder.read(GAME_WEATHER)),
        )

    sink.commit_batches(weather_docs, GAME_WEATHER.name, write_batch)


def _insert_placeholder_rows(games_df: DataFrame, folder: TableFolder) -> None:
    """Insert a placeholder with the unmatched reason for each game that has no weather row."""
    missing_games_df = games_df.join(
        folder.read_or_empty(GAME_WEATHER), "game_id", "left_anti"
    )
    if folder.has(GAME_WEATHER) and missing_games_df.isEmpty():
        return
    with folder.commit() as commit:
        placeholders_df = missing_games_df.withColumn("match_kind", unmatched_reason())
        commit.upsert(
            GAME_WEATHER, with_missing_columns(placeholders_df, GAME_WEATHER.schema)
        )


def _filter_weather_updates(
    candidates_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return the candidates that are a closer match than the stored reading, or a revision of it."""
    reading_time = col("reading_time")
    proximity = when(
        reading_time.isNotNull(), proximity_sort_key(col("start_time"), reading_time)
    )
    version = F.struct(*DOCUMENT_ORDER)
    current_df = existing_df.join(candidates_df, "game_id", "left_semi").select(
        "game_id", proximity.alias("old_fit"), version.alias("old_version")
    )
    old_proximity = col("old_fit")
    is_revision = (proximity == old_proximity) & (version > col("old_version"))
    joined_df = candidates_df.join(current_df, "game_id")
    return joined_df.filter(
        old_proximity.isNull() | (proximity < old_proximity) | is_revision
    )
