"""Skew-tolerant lookup joins that enrich rows with per-key values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to ``lookup``, which must have at most one row per key. Null keys never match.

    Use this when ``lookup`` was aggregated by the join key. Spark broadcasts it if it is small at
    runtime. Otherwise, a plain join would reuse the aggregate's partitioning, and Spark's skew join
    optimization only applies to joins that shuffle both sides themselves. Wrapping the join key in
    a struct forces that shuffle.
    """
    join_key = struct(*key)
    keyed_lookup = (
        lookup.dropna(subset=list(key)).withColumn("_key", join_key).drop(*key)
    )
    return df.join(keyed_lookup, join_key == col("_key"), how).drop("_key")


def with_summary(
    df: DataFrame, summary: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of ``summary``, which must have at most one row per group, to every row.

    Without ``group_by``, the summary's single row of numbers and strings is collected eagerly and
    added as literals, avoiding a join. Rows with no matching summary get nulls.
    """
    if group_by:
        return join_lookup(df, summary, group_by)
    values = summary.first() or [None] * len(summary.columns)
    constants = zip(summary.schema, values)
    return df.withColumns(
        {f.name: lit(value).cast(f.dataType) for f, value in constants}
    )
