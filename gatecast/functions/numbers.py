"""Expressions for cleaning, rounding and bucketing numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, rint, when


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def clip_at_zero(value: Column) -> Column:
    """Clip negative values to zero. Unlike ``greatest``, this preserves nulls."""
    return when(value < 0, 0.0).otherwise(value)


def round_half_even(value: Column, integer_type: str) -> Column:
    """Round to the nearest integer, with ties to even; null if ``integer_type`` cannot hold it."""
    return rint(value).try_cast(integer_type)


def bucketize(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return ``labels[i]`` for a value in ``(edges[i], edges[i + 1]]``; null if out of range."""
    buckets = zip(edges[:-1], edges[1:], labels, strict=True)
    return coalesce(
        *(when((value > low) & (value <= high), label) for low, high, label in buckets)
    )
