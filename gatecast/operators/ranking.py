"""Deduplication and top-N selection without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire row with the greatest ``order``, including nulls.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = max_by(struct(*value_cols), struct(*order)).alias("_winner")
    return (
        df.groupBy(*key_cols)
        .agg(latest)
        .select(*key_cols, "_winner.*")
        .select(*df.columns)
    )


def top_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``limit`` rows, overall or per ``by`` group, numbered from 1 in ``rank_col``.

    In both cases Spark applies the limit within each task before the shuffle.
    """
    if not by:
        df = df.orderBy(*order).limit(limit)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)
