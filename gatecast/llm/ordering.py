"""Distributed prefix sums over a global sort order, without shuffling to a single partition."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, get, lit, spark_partition_id, zeroifnull

from gatecast.sources.scratch import materialize


def with_offsets(
    df: DataFrame, order_by: Sequence[str], weights: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Add an exclusive prefix sum column for each name in ``weights``, ordered by ``order_by``.

    Also returns the total of each weight. Rows are range-partitioned and materialized so that
    partitions are stable across task retries; only per-partition sums are collected. Range
    partitioning evaluates ``df`` twice, so it should be cheap to compute.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    sums_df = partitioned_df.groupBy("_range").agg(
        *(F.sum(w).alias(name) for name, w in weights.items())
    )
    partition_sums = {row["_range"]: row for row in sums_df.collect()}
    partition_ids = range(max(partition_sums, default=-1) + 1)

    partition_window = Window.partitionBy("_range").orderBy(*order_by)
    preceding_window = partition_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets, totals = {}, {}
    for name, weight in weights.items():
        prefix_sums = [
            0,
            *accumulate(
                partition_sums[i][name] if i in partition_sums else 0
                for i in partition_ids
            ),
        ]
        partition_offset = get(
            from_json(lit(json.dumps(prefix_sums)), "array<bigint>"), "_range"
        )
        offsets[name] = partition_offset + zeroifnull(
            F.sum(weight).over(preceding_window)
        )
        totals[name] = prefix_sums[-1]
    return partitioned_df.withColumns(offsets).drop("_range"), totals
