"""The landed input documents for a single load, with each body parsed only once."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gatecast.parallel import run_in_parallel
from gatecast.plans.ingest import documents, staging
from gatecast.plans.ingest.documents import UNREADABLE, DOCUMENT_LEVEL_ENTRY_NO
from gatecast.plans.ingest.parsed import DOCUMENT_TABLES, ParsedDocuments
from gatecast.plans.ingest.staging import FallbackCoordinates, LoadScope
from gatecast.sources.folders import TableFolder
from gatecast.sources.schemas import (
    DIM_VENUE,
    FEED_DOCS,
    SCHEDULE_DOCS,
    VENUE_DOCS,
    WEATHER_DOCS,
)
from gatecast.sources.scratch import materialize


@dataclass(frozen=True)
class LandedDocuments:
    """Parsed document contents and parse failures.

    Unreadable schedules stay in ``schedules``; ``unreadable`` covers the other document types.
    """

    schedules: DataFrame
    results: DataFrame
    locations: DataFrame
    weather: DataFrame
    unreadable: DataFrame

    @classmethod
    def read(
        cls, landing: TableFolder, warehouse: TableFolder, digest: str | None = None
    ) -> LandedDocuments:
        """Read all documents, parsing only those not yet cached in the warehouse."""
        cache = ParsedDocuments(landing, warehouse, digest)
        return cls.of(
            *run_in_parallel(
                landing.spark, *(partial(cache.read, kind) for kind in DOCUMENT_TABLES)
            )
        )

    @classmethod
    def read_scope(
        cls,
        landing: TableFolder,
        warehouse: TableFolder,
        scope: LoadScope,
        fallback: FallbackCoordinates,
    ) -> LandedDocuments:
        """Read the schedule entries in scope, parsing only the feeds and weather they may need.

        Feeds and weather make up most of the data and can be filtered by their request parameters.
        """
        cache = ParsedDocuments(landing, warehouse)
        schedules, venues = run_in_parallel(
            landing.spark,
            lambda: materialize(scope.select(cache.read(SCHEDULE_DOCS))),
            lambda: cache.read(VENUE_DOCS),
        )
        # A merged venue's latitude is always an incoming or an existing value, so include both.
        incoming = staging.with_locations(
            schedules, documents.get_latest_locations(venues), fallback
        )
        venue_names = schedules.select("venue_name").distinct()
        existing = warehouse.read_or_empty(DIM_VENUE).join(venue_names, "venue_name")
        latitudes = incoming.select("latitude").union(existing.select("latitude"))
        feeds, weather = run_in_parallel(
            landing.spark,
            lambda: cache.read(
                FEED_DOCS, schedules.select(col("game_id").alias("game_pk"))
            ),
            lambda: cache.read(WEATHER_DOCS, latitudes),
        )
        return cls.of(schedules, feeds, venues, weather)

    def settled(self) -> LandedDocuments:
        """Return a copy with results and locations materialized for reuse across batches."""
        jobs = (partial(materialize, df) for df in (self.results, self.locations))
        results, locations = run_in_parallel(self.results.sparkSession, *jobs)
        return replace(self, results=results, locations=locations)

    def skipped(self) -> DataFrame:
        """Return the skipped schedule rows, each with its ``reason``."""
        return staging.get_skipped_entries(self.schedules, self.results)

    def rejects(self, skipped: DataFrame | None = None) -> DataFrame:
        """Return all unreadable documents and skipped entries with their reject reasons.

        Pass ``skipped`` to reuse entries that have already been computed.
        """
        skipped = (self.skipped() if skipped is None else skipped).drop("fetched_at")
        entries = skipped.select(lit(SCHEDULE_DOCS.name).alias("source_table"), "*")
        metadata = {"entry_no": lit(DOCUMENT_LEVEL_ENTRY_NO), "reason": lit(UNREADABLE)}
        return entries.unionByName(
            self.unreadable.withColumns(metadata), allowMissingColumns=True
        )

    @classmethod
    def of(
        cls,
        schedules: DataFrame,
        feeds: DataFrame,
        venues: DataFrame,
        weather: DataFrame,
    ) -> LandedDocuments:
        """Build an instance from the parsed documents of each type."""
        bad_feeds, bad_venues, bad_weather = (
            parsed.filter("NOT readable").select(
                lit(kind.name).alias("source_table"), "doc_id"
            )
            for kind, parsed in [
                (FEED_DOCS, feeds),
                (VENUE_DOCS, venues),
                (WEATHER_DOCS, weather),
            ]
        )
        return cls(
            schedules,
            documents.latest_results(feeds),
            documents.get_latest_locations(venues),
            weather,
            bad_feeds.union(bad_venues).union(bad_weather).distinct(),
        )
