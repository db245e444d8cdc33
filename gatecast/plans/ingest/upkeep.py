"""Warehouse maintenance between loads: schema migration and key uniqueness audits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gatecast.operators.keys import DuplicateKeyError, key_profile, with_missing_columns
from gatecast.sources.folders import TableFolder
from gatecast.sources.schemas import (
    FEED_DOCS,
    MODEL_PREDICTIONS,
    WAREHOUSE_TABLES,
    Table,
)

# Business keys of the incoming tables, where duplicates are expected.
INCOMING_KEYS = {MODEL_PREDICTIONS: ("game_id", "model_name"), FEED_DOCS: ("game_pk",)}


def migrate_table_schema(
    source: TableFolder, table: Table, output: TableFolder
) -> DataFrame:
    """Rewrite Parquet files with mixed schema versions as one table with all declared columns.

    Columns missing from a schema version are filled with nulls. Undeclared columns are preserved.
    """
    merged = source.spark.read.option("mergeSchema", "true").parquet(source.path(table))
    with output.commit() as commit:
        migrated = with_missing_columns(merged, table.schema)
        return commit.replace(Table(table.name, key=table.key), migrated)


def audit_keys(
    tables: TableFolder,
    output: TableFolder,
    incoming_keys: Mapping[Table, Sequence[str]] = INCOMING_KEYS,
) -> DataFrame:
    """Write ``key_audit`` with one row per table, then raise on duplicate warehouse keys."""
    keys_by_table = {
        **{table: table.key for table in WAREHOUSE_TABLES},
        **incoming_keys,
    }
    profiles = (
        key_profile(tables.read_or_empty(table), key).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table, key in keys_by_table.items()
    )
    with output.commit() as commit:
        audit = commit.replace("key_audit", reduce(DataFrame.unionByName, profiles))

    in_warehouse = col("table_name").isin([table.name for table in WAREHOUSE_TABLES])
    if violations := audit.filter(in_warehouse & ~col("is_unique")).collect():
        table_names = ", ".join(sorted(row.table_name for row in violations))
        raise DuplicateKeyError(f"Keys are repeated in {table_names}.")
    return audit
