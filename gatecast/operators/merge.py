"""Set-based upserts. The source must have at most one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from gatecast.operators.ordered import row_numbers
from gatecast.operators.sizing import repartition_for_join


def upsert_rows(
    target: DataFrame, source: DataFrame, key: Sequence[str], target_bytes: int = 0
) -> DataFrame:
    """Upsert ``source`` into ``target``, replacing matched rows entirely, including with nulls.

    Only the source keys are joined, so the target is not shuffled if they are small enough to
    broadcast. Otherwise, the join's partition count scales with ``target_bytes``, the size of the
    target's files. If ``key`` is empty, all source rows are appended.
    """
    unmatched = target
    if key:
        source_keys = repartition_for_join(source.select(*key), key, target_bytes)
        unmatched = target.join(source_keys, list(key), "left_anti")
    return unmatched.select(*target.columns).unionByName(source.select(*target.columns))


def merge(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    *,
    keep: Sequence[str] = (),
    fill: Sequence[str] = (),
) -> DataFrame:
    """Return the merged row for each source key, applying per-column rules to matched keys.

    Source values take precedence by default. ``keep`` columns retain the target value even if it is
    null, and ``fill`` columns retain it when the source value is null. Columns missing from
    ``source`` retain the target value and are null for new keys.
    """
    old, new = col("_old"), col("_new")

    def resolve_column(name: str) -> Column:
        if name in key:
            return col(name)
        if name not in source.columns:
            return old[name]
        if name in fill:
            return coalesce(new[name], old[name])
        preferred, fallback = (old, new) if name in keep else (new, old)
        return when(preferred.isNotNull(), preferred[name]).otherwise(fallback[name])

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(*key, struct(*df.drop(*key).columns).alias(name))

    joined = pack_values(target, "_old").join(
        pack_values(source, "_new"), list(key), "right"
    )
    return joined.select(*(resolve_column(name).alias(name) for name in target.columns))


def assign_ids(
    df: DataFrame, id_column: str, order_by: Sequence[str], above: int = 0
) -> DataFrame:
    """Fill null IDs with consecutive values greater than both ``above`` and every existing ID.

    New IDs follow ``order_by``, so they are deterministic across task retries.
    """
    has_id = col(id_column).isNotNull()
    max_id, num_missing = df.agg(F.max(id_column), count_if(~has_id)).first()
    if not num_missing:
        return df
    numbered = row_numbers(df.filter(~has_id).drop(id_column), [], order_by, id_column)
    with_new_ids = numbered.withColumn(
        id_column, col(id_column) + max(max_id or 0, above)
    )
    return df.filter(has_id).unionByName(with_new_ids)


def with_action(
    merged: DataFrame, target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add ``action``, the upsert outcome for each row: ``inserted``, ``updated`` or ``kept``."""
    key = list(key)
    target_keys = target.select(*key, lit("updated").alias("action"))
    actions = (
        source.select(*key)
        .join(target_keys, key, "left")
        .fillna({"action": "inserted"})
    )
    return merged.join(actions, key, "left").fillna({"action": "kept"})
