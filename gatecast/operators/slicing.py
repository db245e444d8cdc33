"""Skew handling: detect groups too large for one task and range-partition them into slices."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

# Groups at or below this row count are never worth slicing.
MIN_HOT_ROWS = 50_000
# Boundaries are sampled at random, so use many small slices per task to balance the load.
SLICES_PER_TASK = 16
MAX_BOUNDARIES = 100_000

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class SlicePlan:
    """A hot-group predicate and the slice boundaries (``cuts``), as JSON in ascending ``order``."""

    is_hot: Column
    order: Sequence[str]
    cuts: Sequence[str]

    @classmethod
    def choose(
        cls, rows: DataFrame, by: Sequence[str], order: Sequence[str]
    ) -> SlicePlan | None:
        """Build a plan from the group sizes, or return None if no group is too large for a task.

        Boundaries are sampled at random, as in Spark's range partitioning. They affect only how
        the work is distributed.
        """
        spark = rows.sparkSession
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        tasks = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
        # Groups are identified by hash. A collision only means that a small group is sliced too.
        group_hash = xxhash64(*by) if by else lit(0)
        hot_sizes = _find_hot_groups(rows, group_hash, tasks)
        if not hot_sizes:
            return None

        is_hot = group_hash.isin(*hot_sizes)
        num_hot_rows = sum(hot_sizes.values())
        sample_size = min(SLICES_PER_TASK * tasks, MAX_BOUNDARIES, num_hot_rows)
        sample_df = (
            rows.filter(is_hot)
            .select(*order)
            .sample(fraction=sample_size / num_hot_rows, seed=0)
        )
        sorted_sample = sort_array(collect_list(struct(*order)))
        boundaries = sample_df.agg(
            transform(sorted_sample, lambda x: to_json(x))
        ).first()[0]
        return cls(is_hot, order, boundaries)

    def apply(self, rows: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``: the number of boundaries at or before the row, or null if not hot.

        Uses a binary search with one projection per step to stay within Spark's generated code.
        """
        boundaries_type = ArrayType(rows.select(*self.order).schema)
        slice_id = col(SLICE_COLUMN)
        sort_key = struct(*self.order)
        rows = rows.withColumn(SLICE_COLUMN, when(self.is_hot, 0))
        for power in reversed(range(len(self.cuts).bit_length())):
            midpoints = ",".join(self.cuts[2**power - 1 :: 2 ** (power + 1)])
            midpoint = get(from_json(lit(f"[{midpoints}]"), boundaries_type), slice_id)
            rows = rows.withColumn(
                SLICE_COLUMN, 2 * slice_id + when(midpoint <= sort_key, 1).otherwise(0)
            )
        return rows

    def hot_rows(self, rows: DataFrame) -> DataFrame:
        """Filter to the rows of hot groups and add ``SLICE_COLUMN``."""
        return self.apply(rows.filter(self.is_hot))


def _find_hot_groups(rows: DataFrame, group_hash: Column, tasks: int) -> dict[int, int]:
    """Return the sizes of large groups with over ``1 / tasks`` of all rows (fewer than ``tasks``)."""
    sizes_df = rows.select(group_hash.alias("group")).rollup("group").count()
    top_sizes = dict(
        sizes_df.filter(col("count") > MIN_HOT_ROWS).orderBy(desc("count")).take(tasks)
    )
    total_rows = top_sizes.pop(None, 0)
    return {key: size for key, size in top_sizes.items() if size * tasks > total_rows}
