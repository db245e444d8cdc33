"""Exact and approximate quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, percentile_approx, when

from gatecast.operators.ordered import running_total
from gatecast.sources.scratch import materialize

# The relative rank error of approximate quantiles is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4_000


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    levels: Mapping[str, float],
    by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Return one row per ``by`` group that has values, with a column per named quantile level.

    The quantile at level ``p`` of ``n`` sorted values lies at zero-based position ``p * (n - 1)``
    and is linearly interpolated between adjacent values. Nulls are ignored. Without ``by`` the
    result always has one row. ``count_as`` names an optional column for ``n``.

    Spark's built-in ``percentile`` holds every distinct value of a group in one task's memory.
    This function computes value counts first and then uses a distributed sort.
    """
    counts_df = df.filter(col(value_col).isNotNull()).groupBy(*by, value_col).count()
    return quantiles_from_counts(
        materialize(counts_df), value_col, "count", levels, by, count_as
    )


def quantiles_from_counts(
    counts_df: DataFrame,
    value_col: str,
    count_col: str,
    levels: Mapping[str, float],
    by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Compute ``exact_quantiles`` from a frequency table of non-null values."""
    cumulative_df = running_total(
        counts_df, by, [value_col], col(count_col), "_through", total="_values"
    )

    def value_at(position: Column) -> Column:
        return F.min(when(col("_through") > position, col(value_col).cast("double")))

    def quantile(level: float) -> Column:
        position = (col("_values") - 1) * level
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    count_aggs = [F.sum(count_col).alias(count_as)] if count_as else []
    return cumulative_df.groupBy(*by).agg(
        *count_aggs, *(quantile(p).alias(name) for name, p in levels.items())
    )


def approx_quantiles(value_col: Column, levels: Mapping[str, float]) -> list[Column]:
    """Build approximate quantile aggregates that share one sketch and need one pass and no sort."""
    sketch = percentile_approx(
        value_col.cast("double"), list(levels.values()), SKETCH_ACCURACY
    )
    return [sketch[index].alias(name) for index, name in enumerate(levels)]
