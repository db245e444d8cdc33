"""Equal-frequency (quantile) binning of numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, posexplode

from gatecast.operators.ordered import running_total
from gatecast.sources.scratch import materialize

# Minimum number of exact quantiles per column used as candidate thresholds.
QUANTILES = 10_000


def level_thresholds(
    df: DataFrame, columns: Sequence[str], num_bins: int
) -> list[np.ndarray]:
    """Return up to ``num_bins - 1`` ascending thresholds per column. Columns must have no nulls.

    Each threshold is the midpoint of two adjacent values. All rows are used, regardless of
    partitioning.
    """
    values = posexplode(array(*columns).cast("array<double>")).alias("column", "value")
    counts = materialize(df.select(values).groupBy("column", "value").count())
    cumulative = running_total(
        counts, ["column"], ["value"], col("count"), "through", total="rows"
    )
    quantile_rank = (col("through") - col("count") / 2) / col("rows")
    bounds = (F.min("value").alias("low"), F.max("value").alias("high"))
    buckets = (
        cumulative.groupBy("column", floor(quantile_rank * max(QUANTILES, num_bins)))
        .agg(*bounds, F.max("through").alias("end"))
        .toArrow()
        .to_pandas()
        .sort_values("end")
    )
    return [
        _midpoint_thresholds(buckets[buckets.column == i], num_bins)
        for i in range(len(columns))
    ]


def _midpoint_thresholds(buckets: pd.DataFrame, num_bins: int) -> np.ndarray:
    low, high, cumulative_counts = (
        buckets[name].to_numpy() for name in ("low", "high", "end")
    )
    num_bins = min(num_bins, len(buckets))
    indices = np.arange(num_bins - 1)
    targets = np.searchsorted(
        cumulative_counts, cumulative_counts[-1] * (indices + 1) / num_bins
    )
    # A frequent value can span several quantiles. Shift duplicate splits forward to keep every bin.
    splits = (
        np.minimum(np.maximum.accumulate(targets - indices), len(buckets) - num_bins)
        + indices
    )
    return (high[splits] + low[splits + 1]) / 2
