"""Schema and unique key constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, row_number
from pyspark.sql.types import StructType


class DuplicateKeyError(ValueError):
    """Raised when a unique key constraint is violated."""


def require_columns(df: DataFrame, columns: Sequence[str], source: str) -> None:
    """Raise ``ValueError`` if any of the columns is missing. Does not trigger a Spark job."""
    if missing := [name for name in columns if name not in df.columns]:
        raise ValueError(f"{source} lacks the columns {', '.join(missing)}.")


def require_unique(df: DataFrame, keys: Sequence[Sequence[str]], source: str) -> None:
    """Raise ``DuplicateKeyError`` if any key has duplicates. Checks all keys in a single job."""
    key_columns = dict.fromkeys(name for key in keys for name in key)
    key_dfs = (
        df.select(lit(index).alias("_key"), *key) for index, key in enumerate(keys)
    )
    all_keys = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), key_dfs)
    # Aggregation cannot reduce unique keys and would hold a task's entire input in a hash table.
    window = Window.partitionBy(*key_columns, "_key").orderBy("_key")
    counts = all_keys.withColumn("count", row_number().over(window))
    # Sorting makes Spark check all partitions in one job rather than a few at a time.
    top_duplicate = counts.filter(col("count") > 1).orderBy(desc("count")).first()
    if top_duplicate:
        key = {
            name: top_duplicate[name]
            for name in key_columns
            if top_duplicate[name] is not None
        }
        raise DuplicateKeyError(
            f"{source} has {top_duplicate['count']} rows for {key}."
        )


def key_profile(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a single row of uniqueness statistics for ``key``."""
    rows_per_key = col("count")
    num_duplicate_keys = count_if(rows_per_key > 1)
    return (
        df.groupBy(*key)
        .count()
        .agg(
            coalesce(F.sum(rows_per_key), lit(0)).alias("row_count"),
            count("*").alias("distinct_keys"),
            num_duplicate_keys.alias("repeated_keys"),
            coalesce(F.max(rows_per_key), lit(0)).alias("max_rows_per_key"),
            (num_duplicate_keys == 0).alias("is_unique"),
        )
    )


def with_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add any missing ``schema`` columns as nulls. Existing columns keep their types.

    Schema columns come first, in schema order, followed by any extra columns.
    """
    missing = {
        f.name: lit(None).cast(f.dataType) for f in schema if f.name not in df.columns
    }
    extra_columns = [name for name in df.columns if name not in schema.fieldNames()]
    return df.withColumns(missing).select(*schema.fieldNames(), *extra_columns)
