"""Cache parsed documents between loads, so each load parses only newly landed documents."""

from __future__ import annotations

from functools import reduce
from hashlib import sha1

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from gatecast.operators.lookups import join_lookup
from gatecast.operators.sizing import hint_hash_join
from gatecast.plans.ingest.documents import parse_landed
from gatecast.sources.folders import TableFolder
from gatecast.sources.schemas import (
    FEED_DOCS,
    SCHEDULE_DOCS,
    VENUE_DOCS,
    WEATHER_DOCS,
    Table,
)

DOCUMENT_TABLES = (SCHEDULE_DOCS, FEED_DOCS, VENUE_DOCS, WEATHER_DOCS)


class ParsedDocuments:
    """Cache of a landing folder's parsed documents, stored under ``_parsed`` in another folder.

    Callers may pass the current digest from ``compute_landing_digest``. If all documents were
    parsed under that digest, the comparison of cached and landed IDs is skipped.
    """

    def __init__(
        self, landing: TableFolder, cache_root: TableFolder, digest: str | None = None
    ):
        self._landing = landing
        self._digest = digest
        self._folder = cache_root.subfolder(
            f"_parsed/{sha1(landing.root.encode()).hexdigest()[:16]}"
        )

    def read(self, kind: Table, request_keys: DataFrame | None = None) -> DataFrame:
        """Return the parsed documents of one type, optionally filtered by ``request_keys``."""
        requested = self._landing.read(kind)
        if request_keys is not None:
            requested = join_lookup(
                requested, request_keys.distinct(), request_keys.columns, "left_semi"
            )
        cache = self._folder.subfolder(kind.name)
        digest = self._digest if request_keys is None else None
        if not cache.version:
            return self._parse(kind, requested, cache, digest)

        parsed = cache.read(kind.name)
        if digest and digest == cache.notes.get("digest"):
            return parsed
        new_docs = requested.join(
            parsed.select("doc_id").distinct(), "doc_id", "left_anti"
        )
        if (min_new_id := new_docs.agg(F.min("doc_id")).first()[0]) is not None:
            # IDs are assigned in arrival order, so this predicate lets the scan skip older files.
            parsed = self._parse(
                kind, new_docs.filter(col("doc_id") >= min_new_id), cache
            )
        # Check IDs first: usually no rows need filtering out, which avoids shuffling the content.
        ids = requested.select("doc_id").distinct()
        if not parsed.join(ids, "doc_id", "left_anti").count():
            return parsed
        return parsed.join(
            hint_hash_join(ids, self._landing.size(kind)), "doc_id", "left_semi"
        )

    def _parse(
        self,
        kind: Table,
        documents: DataFrame,
        cache: TableFolder,
        digest: str | None = None,
    ) -> DataFrame:
        parsed = parse_landed(self._landing, kind, documents)
        with cache.commit(digest=digest) as commit:
            commit.upsert(Table(kind.name, parsed.schema.toNullable()), parsed)
        return cache.read(kind.name)


def compute_landing_digest(landing: TableFolder) -> str:
    """Return a digest that changes whenever a document is added or removed. Reads only IDs."""
    hashes = (
        landing.read(kind).select(xxhash64(lit(kind.name), "doc_id"))
        for kind in DOCUMENT_TABLES
    )
    all_hashes = reduce(DataFrame.union, hashes).toDF("hash")
    return str(all_hashes.agg(F.sum(col("hash").cast("decimal(28, 0)"))).first()[0])
