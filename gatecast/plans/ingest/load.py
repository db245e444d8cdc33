"""Load landed documents into the five warehouse tables in a single atomic commit."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from gatecast.functions.calendar import utc_literal
from gatecast.parallel import run_in_parallel
from gatecast.plans.ingest import staging
from gatecast.plans.ingest.dimensions import DEFAULT_LEAGUE, Dimensions, merge_venues
from gatecast.plans.ingest.documents import (
    DOCUMENT_LEVEL_ENTRY_NO,
    get_latest_locations,
    latest_results,
    read_parsed,
)
from gatecast.plans.ingest.landed import LandedDocuments
from gatecast.plans.ingest.parsed import compute_landing_digest
from gatecast.plans.ingest.staging import FallbackCoordinates, LoadScope
from gatecast.plans.ingest.weather import (
    MEASURE_COLUMNS,
    with_venue_coordinates,
    with_game_weather,
)
from gatecast.sources.folders import Commit, TableFolder
from gatecast.sources.schemas import (
    BIGINT,
    DIM_VENUE,
    FACT_GAME,
    FACT_WEATHER,
    FEED_DOCS,
    INT,
    SCHEDULE_DOCS,
    VENUE_DOCS,
    Table,
    struct,
)
from gatecast.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

# Documents and entries rejected by the latest load.
REJECTS = Table("load_rejects", key=("source_table", "doc_id", "entry_no"))
# Games written by the latest load, each with the last batch that wrote it.
LOADED_GAMES = Table(
    "loaded_games", struct(game_id=BIGINT, batch_no=INT), key=("game_id",)
)


@dataclass(frozen=True)
class LoadOptions:
    """Load scope, the league to assign to teams, and manually maintained fallback coordinates."""

    scope: LoadScope = LoadScope()
    league: str = DEFAULT_LEAGUE
    fallback_coordinates: FallbackCoordinates = field(default_factory=dict)


def load_documents(
    landing: TableFolder, warehouse: TableFolder, options: LoadOptions = LoadOptions()
) -> dict[str, int]:
    """Upsert games that have attendance, along with their dates, teams, venues and weather.

    The five tables, ``REJECTS`` and ``LOADED_GAMES`` are updated atomically. Missing tables are
    created, and score or coordinate columns are added to older schemas that lack them. The load
    is idempotent. Returns the counters from ``count_entries``, which are also stored in the
    warehouse notes.
    """
    with scratch_scope(warehouse.spark), warehouse.commit(backlog=None) as commit:
        landed = _read_landed(landing, warehouse, options)
        _load_batch(commit, landed, materialize(landed.skipped()), options, batch_no=1)
    return warehouse.notes["counters"]


def load_backlog(
    landing: TableFolder,
    warehouse: TableFolder,
    cutoffs: Sequence[datetime],
    options: LoadOptions = LoadOptions(),
) -> dict[str, int]:
    """Load the schedules in batches by fetch time, with a new batch starting at each cutoff.

    Each batch is a commit that checkpoints progress and the landing digest. A rerun with the same
    arguments and documents resumes from the first unfinished batch. Newly landed documents may
    affect any batch, so they cause all batches to be merged again, though only the new documents
    are parsed. Returns the counters summed over all batches.
    """
    bounds = [datetime.min, *sorted(cutoffs), datetime.max]
    digest = compute_landing_digest(landing)
    backlog_key = repr((bounds[1:-1], options, digest))
    num_finished = (
        warehouse.notes["finished_batch"]
        if warehouse.notes.get("backlog") == backlog_key
        else 0
    )
    if num_finished == len(bounds) - 1:
        log.info("All %d batches are loaded already.", num_finished)
        return warehouse.notes["counters"]

    fetched_at = col("fetched_at")
    with scratch_scope(warehouse.spark):
        landed = _read_landed(landing, warehouse, options, digest).settled()
        skipped = materialize(
            landed.skipped().filter(fetched_at >= utc_literal(bounds[num_finished]))
        )
        for batch_no in range(num_finished + 1, len(bounds)):
            start, end = utc_literal(bounds[batch_no - 1]), utc_literal(
                bounds[batch_no]
            )
            in_batch = (fetched_at >= start) & (fetched_at < end)
            batch = replace(landed, schedules=landed.schedules.filter(in_batch))
            with warehouse.commit(
                backlog=backlog_key, finished_batch=batch_no
            ) as commit:
                _load_batch(commit, batch, skipped.filter(in_batch), options, batch_no)
    return warehouse.notes["counters"]


def build_enriched_entries(
    schedules: DataFrame,
    results: DataFrame,
    locations: DataFrame,
    fallback: FallbackCoordinates | None = None,
) -> DataFrame:
    """Enrich accepted entries with game results and venue locations, and materialize them."""
    accepted = staging.accept_entries(schedules, results)
    return materialize(staging.with_locations(accepted, locations, fallback))


def read_enriched_entries(
    landing: TableFolder, fallback: FallbackCoordinates | None = None
) -> DataFrame:
    """Run ``build_enriched_entries`` on all landed documents."""
    results = latest_results(read_parsed(landing, FEED_DOCS))
    locations = get_latest_locations(read_parsed(landing, VENUE_DOCS))
    return build_enriched_entries(
        read_parsed(landing, SCHEDULE_DOCS), results, locations, fallback
    )


def read_games_with_coordinates(
    landing: TableFolder, warehouse: TableFolder
) -> DataFrame:
    """Return each game a load would write, with its venue's post-merge coordinates."""
    entries = read_enriched_entries(landing)
    venues = merge_venues(warehouse.read_or_empty(DIM_VENUE), entries)
    return with_venue_coordinates(staging.get_latest_entries(entries), venues)


def with_entry_weather(
    entries: DataFrame, venues: DataFrame, weather: DataFrame
) -> DataFrame:
    """Add the weather at each entry's start time, using coordinates from the merged ``venues``."""
    entries_with_coords = with_venue_coordinates(entries, venues)
    return with_game_weather(materialize(entries_with_coords), weather).drop("reading")


def count_entries(loaded: DataFrame, skipped: DataFrame) -> DataFrame:
    """Return one row of counters over a load's schedule entries. A game listed twice counts twice.

    ``loaded`` holds the accepted entries with their weather, and ``skipped`` holds the rest.
    """
    reasons = skipped.filter(col("entry_no") != DOCUMENT_LEVEL_ENTRY_NO).select(
        "reason"
    )
    entries = loaded.select("match_kind", *MEASURE_COLUMNS).unionByName(
        reasons, allowMissingColumns=True
    )
    no_attendance = col("reason").isin(staging.NO_FEED, staging.NO_ATTENDANCE)
    no_coords = col("match_kind") == "no_coords"
    return entries.agg(
        count("*").alias("found"),
        count_if(~no_attendance).alias("skipped_invalid"),
        count_if(no_attendance).alias("skipped_attendance"),
        count("match_kind").alias("loaded"),
        count_if(no_coords).alias("missing_coords"),
        count_if(~no_coords & coalesce(*MEASURE_COLUMNS).isNull()).alias(
            "missing_weather"
        ),
    )


def _read_landed(
    landing: TableFolder,
    warehouse: TableFolder,
    options: LoadOptions,
    digest: str | None = None,
) -> LandedDocuments:
    if options.scope == LoadScope():
        return LandedDocuments.read(landing, warehouse, digest)
    return LandedDocuments.read_scope(
        landing, warehouse, options.scope, options.fallback_coordinates
    )


def _load_batch(
    commit: Commit,
    landed: LandedDocuments,
    skipped: DataFrame,
    options: LoadOptions,
    batch_no: int,
) -> None:
    """Write one batch to a commit. Batch 1 overwrites the audit tables; later batches upsert."""
    warehouse = commit.folder
    write_audit = commit.replace if batch_no == 1 else commit.upsert
    if batch_no > 1:
        # Unreadable feeds, venues and weather are not batch-specific and were recorded by batch 1.
        landed = replace(landed, unreadable=landed.unreadable.limit(0))
    entries = build_enriched_entries(
        landed.schedules, landed.results, landed.locations, options.fallback_coordinates
    )
    dimensions, _ = run_in_parallel(
        warehouse.spark,
        lambda: Dimensions.write(commit, entries, options.league),
        lambda: write_audit(REJECTS, landed.rejects(skipped)),
    )

    entries_with_weather = materialize(
        with_entry_weather(entries, dimensions.venues, landed.weather)
    )
    games = materialize(staging.get_latest_entries(entries_with_weather))
    counts, *_ = run_in_parallel(
        warehouse.spark,
        lambda: count_entries(entries_with_weather, skipped).first().asDict(),
        lambda: commit.upsert(FACT_GAME, dimensions.game_facts(games)),
        lambda: commit.upsert(FACT_WEATHER, games),
        lambda: write_audit(LOADED_GAMES, games.withColumn("batch_no", lit(batch_no))),
    )
    log.info("Entries of batch %d: %s", batch_no, counts)
    prior_counts = {} if batch_no == 1 else warehouse.notes["counters"]
    commit.notes["counters"] = {
        name: n + prior_counts.get(name, 0) for name, n in counts.items()
    }
