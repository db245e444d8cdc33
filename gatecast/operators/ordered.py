"""Skew-aware window functions that stay parallel when one group holds much of the data.

A Spark window sorts each group in a single task. Here a hot group is first range-partitioned into
slices by its sort order. The window runs on each slice separately, with a small amount of state
carried over from the preceding slices. Results do not depend on the slice boundaries, and the plan
is a plain window if no group is hot.

The input is read more than once, so pass a scan or a materialized table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    flatten,
    inline,
    lag,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    try_divide,
    zeroifnull,
)

from gatecast.operators.slicing import SLICE_COLUMN, SlicePlan


def row_numbers(
    df: DataFrame, by: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Number the rows of each ``by`` group, or all rows, from 1 in ascending ``order``."""
    return running_total(df, by, order, lit(1), name)


def running_total(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    weight: Column,
    name: str,
    total: str | None = None,
) -> DataFrame:
    """Add the cumulative sum of a non-null ``weight`` and, optionally, the group ``total``."""
    plan = SlicePlan.choose(df, by, order)
    sliced_df, keys = (plan.apply(df), [*by, SLICE_COLUMN]) if plan else (df, by)

    window = Window.partitionBy(*keys)
    cumulative = window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sums = {name: F.sum(weight).over(cumulative)}
    if total:
        sums[total] = F.sum(weight).over(window)
    summed_df = sliced_df.withColumns(sums)
    if not plan:
        return summed_df

    offsets_df = _slice_totals(plan.hot_rows(df), by, weight)
    sums = {name: col(name) + zeroifnull("_before")}
    if total:
        sums[total] = coalesce("_total", total)
    return (
        summed_df.join(offsets_df, struct(*keys) == col("_keys"), "left")
        .withColumns(sums)
        .select(*df.columns, *sums)
    )


def trailing_means(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    value_col: str,
    window_sizes: Mapping[str, int],
) -> DataFrame:
    """Add a trailing mean of ``value_col`` for each column name and row count in ``window_sizes``.

    Partial windows are allowed. The current row is excluded, so a group's first row gets null.
    ``value_col`` must hold non-null integers, and ``order`` must have no ties.
    """
    plan = SlicePlan.choose(df, by, order)
    tagged_df = df.withColumn("_own", lit(True))
    keys = by
    if plan:
        lookback_df = _lookback_rows(
            plan.hot_rows(df), by, order, value_col, max(window_sizes.values())
        )
        tagged_df = plan.apply(tagged_df).unionByName(
            lookback_df, allowMissingColumns=True
        )
        keys = [*by, SLICE_COLUMN]

    # Use differences of a running sum, because Spark re-aggregates a sliding frame for every row.
    window = Window.partitionBy(*keys).orderBy(*order)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    running_aggs = {
        "_sum": F.sum(value_col).over(preceding),
        "_count": count("*").over(preceding),
    }

    def trailing_mean(size: int) -> Column:
        frame_sum = col("_sum") - coalesce(lag("_sum", size).over(window), lit(0))
        return try_divide(frame_sum, least("_count", lit(size)))

    means = {name: trailing_mean(size) for name, size in window_sizes.items()}
    return (
        tagged_df.withColumns(running_aggs)
        .withColumns(means)
        .filter("_own")
        .select(*df.columns, *means)
    )


def _slice_totals(hot_df: DataFrame, by: Sequence[str], weight: Column) -> DataFrame:
    """For each slice, sum ``weight`` over the preceding slices and over the whole group."""
    group_window = Window.partitionBy(*by)
    preceding = group_window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        hot_df.groupBy(*by, SLICE_COLUMN)
        .agg(F.sum(weight).alias("_weight"))
        .select(
            struct(*by, SLICE_COLUMN).alias("_keys"),
            F.sum("_weight").over(preceding).alias("_before"),
            F.sum("_weight").over(group_window).alias("_total"),
        )
    )


def _lookback_rows(
    hot_df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    value_col: str,
    num_rows: int,
) -> DataFrame:
    """For each slice, return copies of the ``num_rows`` rows that immediately precede it."""
    desc_window = Window.partitionBy(*by, SLICE_COLUMN).orderBy(*map(desc, order))
    tails_df = (
        hot_df.withColumn("_from_end", row_number().over(desc_window))
        .filter(col("_from_end") <= num_rows)
        .groupBy(*by, SLICE_COLUMN)
        .agg(collect_list(struct(*order, value_col)).alias("_tail"))
    )
    # A slice may hold a single row, so the lookback can span up to num_rows slices.
    preceding = Window.partitionBy(*by).orderBy(SLICE_COLUMN).rowsBetween(-num_rows, -1)
    newest_first = sort_array(flatten(collect_list("_tail").over(preceding)), asc=False)
    lookback_df = tails_df.withColumn("_lead_in", F.slice(newest_first, 1, num_rows))
    return lookback_df.select(*by, SLICE_COLUMN, inline("_lead_in"))
