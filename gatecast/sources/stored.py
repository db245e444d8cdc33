"""Table file layout and merge-on-read scans."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from gatecast.operators.merge import upsert_rows
from gatecast.operators.ranking import latest_per_key
from gatecast.sources.files import Location
from gatecast.sources.schemas import Table

# Supported file formats. A JSON or CSV record that does not match the schema fails the job.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
    },
}


@dataclass(frozen=True)
class StoredTable:
    """A table's files. ``parts`` are relative paths: a base snapshot, then upsert deltas in order."""

    file_format: str
    parts: Sequence[str]
    key: Sequence[str] = ()
    schema_json: str | None = None

    @classmethod
    def find_plain(
        cls, spark: SparkSession, root: str, table: Table
    ) -> StoredTable | None:
        """Look for ``NAME.parquet``, ``NAME.json``, ``NAME.csv`` or Parquet files in ``NAME``."""
        candidates = {f"{table.name}.{fmt}": fmt for fmt in FORMAT_OPTIONS} | {
            table.name: "parquet"
        }
        for name, file_format in candidates.items():
            if Location(spark, f"{root}/{name}").exists():
                return cls(file_format, [name], table.key)
        return None

    def scan(
        self, spark: SparkSession, root: str, schema: StructType | None
    ) -> DataFrame:
        """Read the base merged with its deltas, using ``schema`` or else the stored schema."""
        if schema is None and self.schema_json:
            schema = StructType.fromJson(json.loads(self.schema_json))
        options = FORMAT_OPTIONS[self.file_format]
        base_df, *delta_dfs = (
            spark.read.load(f"{root}/{part}", self.file_format, schema, **options)
            for part in self.parts
        )
        if not delta_dfs:
            return base_df
        base_bytes = Location(spark, f"{root}/{self.parts[0]}").size()
        return upsert_rows(base_df, self._combine(delta_dfs), self.key, base_bytes)

    def undeclared(self, spark: SparkSession, root: str, table: Table) -> DataFrame:
        """Read the key and any columns not declared in ``table`` from the base files."""
        options = FORMAT_OPTIONS[self.file_format] | {"mergeSchema": "true"}
        file_schema = spark.read.load(
            f"{root}/{self.parts[0]}", self.file_format, **options
        ).schema
        extra_fields = [
            field for field in file_schema if field.name not in table.columns
        ]
        schema = StructType([*table.schema, *extra_fields])
        base_df = StoredTable(self.file_format, self.parts[:1]).scan(
            spark, root, schema
        )
        return base_df.select(
            *table.key, *(f"`{field.name}`" for field in extra_fields)
        )

    def upserted_share(self, spark: SparkSession, root: str) -> float:
        """Return the ratio of the total delta size to the base size."""
        base_bytes, *delta_bytes = (
            Location(spark, f"{root}/{part}").size() for part in self.parts
        )
        return sum(delta_bytes) / max(base_bytes, 1)

    def _combine(self, delta_dfs: Sequence[DataFrame]) -> DataFrame:
        if len(delta_dfs) == 1 or not self.key:
            return reduce(DataFrame.unionByName, delta_dfs)
        indexed_dfs = (df.withColumn("_part", lit(i)) for i, df in enumerate(delta_dfs))
        return latest_per_key(
            reduce(DataFrame.unionByName, indexed_dfs), self.key, ["_part"]
        )
