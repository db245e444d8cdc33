"""Table folders with atomic multi-table commits.

Plain Parquet has no transactions, so a job never overwrites files that readers may be using. It
writes new files, validates them, and finally creates a small versioned manifest that lists the
files of every table::

    warehouse/
        _commits/00000001.json
        _commits/00000002.json
        00000001-5f0c9a1e/fact_game/     all rows
        00000002-77b2d410/fact_game/     only the rows that the second commit changed

A job that fails before committing leaves orphan files, which are never visible to readers. This
library never deletes anything from a table folder.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, replace
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gatecast.operators.keys import require_unique, with_missing_columns
from gatecast.operators.merge import upsert_rows
from gatecast.parallel import run_in_parallel
from gatecast.sources.files import Location
from gatecast.sources.schemas import Table
from gatecast.sources.scratch import scratch_path
from gatecast.sources.stored import FORMAT_OPTIONS, StoredTable

# Deltas are compacted once a table has MAX_PARTS parts, and merged into the base once they also
# reach REWRITE_SHARE of its size. This keeps reads cheap without a full rewrite on every upsert.
MAX_PARTS = 8
REWRITE_SHARE = 0.25


class TableFolder:
    """A snapshot of the tables under ``root`` when opened, plus this instance's later commits.

    A table missing from the manifest falls back to plain files and then to ``seed``. Seeding
    lets a job merge into a copy of read-only tables. ``notes`` holds the accumulated commit
    metadata, such as counters or the last completed batch ID.
    """

    def __init__(self, spark: SparkSession, root: str, seed: TableFolder | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.seed = seed
        self.version = 0
        self.notes: dict[str, Any] = {}
        self._tables: dict[str, StoredTable] = {}
        self.refresh()

    @classmethod
    def scratch(
        cls, spark: SparkSession, seed: TableFolder | None = None
    ) -> TableFolder:
        """Create a temporary folder that is removed when the application exits."""
        return cls(spark, scratch_path(spark, "folder"), seed)

    @classmethod
    def output(
        cls, spark: SparkSession, root: str | None, seed: TableFolder | None = None
    ) -> TableFolder:
        """Open the folder at ``root``, or a scratch folder if ``root`` is None."""
        return cls.scratch(spark, seed) if root is None else cls(spark, root, seed)

    def subfolder(self, name: str, seed: TableFolder | None = None) -> TableFolder:
        """Open a nested table folder with its own commit log."""
        return TableFolder(self.spark, f"{self.root}/{name}", seed)

    def refresh(self) -> None:
        """Load the latest manifest to pick up commits from other writers."""
        # Versions are contiguous, so an exponential search avoids listing a long commit log.
        step = 1
        while step:
            if self._manifest_file(self.version + step).exists():
                self.version, step = self.version + step, step * 2
            else:
                step //= 2
        if self.version:
            manifest = json.loads(self._manifest_file(self.version).read_text())
            self._tables = {
                name: StoredTable(**t) for name, t in manifest["tables"].items()
            }
            self.notes = manifest["notes"]

    def find(self, table: Table) -> StoredTable | None:
        """Look up the table's files in this folder, ignoring the seed."""
        return self._tables.get(table.name) or StoredTable.find_plain(
            self.spark, self.root, table
        )

    def has(self, table: Table | str) -> bool:
        return bool(
            self.find(_resolve_table(table)) or (self.seed and self.seed.has(table))
        )

    def read(self, table: Table | str) -> DataFrame:
        """Read the table's current rows. Declared columns missing from older files are null."""
        root, stored = self._locate(_resolve_table(table))
        return stored.scan(self.spark, root, _resolve_table(table).schema)

    def read_or_empty(self, table: Table) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the table does not exist."""
        if self.has(table):
            return self.read(table)
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins to it.
        return self.spark.createDataFrame([], table.schema).limit(0)

    def size(self, table: Table) -> int:
        """Return the table's size in bytes, including deltas, or 0 if it does not exist."""
        if not self.has(table):
            return 0
        root, stored = self._locate(table)
        return sum(
            Location(self.spark, f"{root}/{part}").size() for part in stored.parts
        )

    def path(self, table: Table | str) -> str:
        """Return the table's data path for external readers. The table must have no deltas."""
        root, stored = self._locate(_resolve_table(table))
        if len(stored.parts) > 1:
            raise ValueError(
                f"{_resolve_table(table).name} has upserts on top; compact it first."
            )
        return f"{root}/{stored.parts[0]}"

    @contextmanager
    def commit(self, **notes: Any) -> Iterator[Commit]:
        """Commit all writes in the block atomically, or none of them if the block raises.

        Raises ``FileExistsError`` if another writer has committed since this folder was opened.
        """
        commit = Commit(self, notes)
        yield commit
        tables = self._tables | commit.tables
        notes = self.notes | commit.notes
        manifest = {
            "tables": {name: asdict(t) for name, t in tables.items()},
            "notes": notes,
        }
        self._manifest_file(self.version + 1).create(json.dumps(manifest, indent=1))
        self.version, self._tables, self.notes = self.version + 1, tables, notes

    def note(self, **notes: Any) -> None:
        """Record ``notes`` in a metadata-only commit."""
        with self.commit(**notes):
            pass

    def compact(self, table: Table) -> None:
        """Rewrite a table's base and deltas as a single Parquet dataset."""
        with self.commit() as commit:
            commit.rewrite(table, self.read(table))

    def _manifest_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/_commits/{version:08d}.json")

    def _locate(self, table: Table) -> tuple[str, StoredTable]:
        if stored := self.find(table):
            return self.root, stored
        if self.seed:
            return self.seed._locate(table)
        raise FileNotFoundError(f"There is no table {table.name} in {self.root}.")


class Commit:
    """An atomic set of writes. Different tables may be written from different threads."""

    def __init__(self, folder: TableFolder, notes: Mapping[str, Any]):
        self.folder = folder
        self.notes = dict(notes)
        self.tables: dict[str, StoredTable] = {}
        self._attempt = f"{folder.version + 1:08d}-{uuid4().hex[:8]}"

    def replace(
        self,
        table: Table | str,
        rows: DataFrame,
        *,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with ``rows``, validate its keys, and return the written data."""
        return self._write(_resolve_table(table), rows, [], file_format, partition_by)

    def replace_all(
        self, tables: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and overwrite independent tables in parallel; return the written data by name."""

        def write_table(name: str) -> DataFrame:
            return self.replace(name, tables[name]())

        written_dfs = run_in_parallel(
            self.folder.spark, *(partial(write_table, name) for name in tables)
        )
        return dict(zip(tables, written_dfs))

    def upsert(self, table: Table, updates_df: DataFrame) -> None:
        """Upsert ``updates_df`` by key, creating the table if it does not exist.

        The cost normally scales with the size of the updates, not of the table. Undeclared columns
        keep their values. If the table has no key, the rows are appended.
        """
        spark, root = self.folder.spark, self.folder.root
        stored = self.folder.find(table)
        supports_deltas = stored is not None and stored.file_format == "parquet"
        if supports_deltas and len(stored.parts) < MAX_PARTS:
            self._write(table, updates_df, on_top_of=stored.parts)
        elif supports_deltas and stored.upserted_share(spark, root) < REWRITE_SHARE:
            existing_df = replace(stored, parts=stored.parts[1:]).scan(
                spark, root, table.schema
            )
            self._write(
                table,
                upsert_rows(existing_df, updates_df, table.key),
                on_top_of=stored.parts[:1],
            )
        else:
            existing_df = self.folder.read_or_empty(table)
            self.rewrite(
                table,
                upsert_rows(
                    existing_df, updates_df, table.key, self.folder.size(table)
                ),
            )

    def rewrite(self, table: Table, rows: DataFrame) -> None:
        """Like ``replace``, but preserve each key's existing values in undeclared columns."""
        rows = _conform_to_schema(table, rows)
        if table.key and self.folder.has(table):
            root, stored = self.folder._locate(table)
            undeclared_df = stored.undeclared(self.folder.spark, root, table)
            if len(undeclared_df.columns) > len(table.key):
                joined_df = rows.join(undeclared_df, list(table.key), "left")
                rows = with_missing_columns(joined_df, table.schema)
        self.replace(replace(table, schema=None), rows)

    def read(self, table: Table) -> DataFrame:
        """Read all rows of a table that this commit has written or upserted into."""
        return self.tables[table.name].scan(
            self.folder.spark, self.folder.root, table.schema
        )

    def reserve(self, name: str) -> str:
        """Reserve a path in this commit for a fitted model, which is saved by its own writer."""
        part = f"{self._attempt}/{name}"
        self.tables[name] = StoredTable("model", [part])
        return f"{self.folder.root}/{part}"

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        on_top_of: Sequence[str],
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        rows = _conform_to_schema(table, rows)
        part = f"{self._attempt}/{table.name}"
        writer = rows.write.format(file_format).partitionBy(*partition_by)
        writer.options(**FORMAT_OPTIONS[file_format]).save(f"{self.folder.root}/{part}")

        stored = StoredTable(file_format, [part], table.key, rows.schema.json())
        written_df = stored.scan(self.folder.spark, self.folder.root, table.schema)
        if table.unique_keys:
            require_unique(written_df, table.unique_keys, table.name)
        self.tables[table.name] = replace(stored, parts=[*on_top_of, part])
        return written_df


def _resolve_table(table: Table | str) -> Table:
    return Table(table) if isinstance(table, str) else table


def _conform_to_schema(table: Table, rows: DataFrame) -> DataFrame:
    return (
        rows if table.schema is None else rows.select(*table.columns).to(table.schema)
    )
