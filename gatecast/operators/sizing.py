"""Join hints and repartitioning that keep per-task memory low as stored tables grow."""

from __future__ import annotations

import re
from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession

# During a sort, rows take 10 to 20 times their Parquet size.
FILE_BYTES_PER_TASK = 8 * 1024**2
_BYTE_UNITS = ("", "k", "m", "g", "t", "p")


def hint_hash_join(rows: DataFrame, file_bytes: int) -> DataFrame:
    """Make ``rows`` the build side of a hash join, so the much larger side is never sorted.

    Spark broadcasts ``rows`` if ``file_bytes`` is within the broadcast threshold. Otherwise a
    shuffle hash join holds one partition per task, and hot keys on the larger side are still split.
    """
    return (
        rows
        if file_bytes <= _get_broadcast_threshold(rows.sparkSession)
        else rows.hint("shuffle_hash")
    )


def repartition_for_join(
    rows: DataFrame, key: Sequence[str], other_table_bytes: int
) -> DataFrame:
    """Repartition ``rows`` by a unique join ``key`` so parallelism scales with the other table.

    ``other_table_bytes`` is the size of that table's files. Spark shuffles it into at least as many
    partitions as ``rows`` has, or skips the shuffle if ``rows`` is small enough to broadcast.
    """
    num_partitions = ceil(other_table_bytes / FILE_BYTES_PER_TASK)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_partitions, *key) if num_partitions > num_cores else rows
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return int(number) * 1024 ** _BYTE_UNITS.index(unit)
