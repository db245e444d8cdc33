"""Bivariate aggregates that return null when undefined, instead of raising or returning NaN.

Constant columns are detected by comparing min and max: the computed variance of a constant such as
0.1 can be slightly above zero, which would produce a spurious result from floating-point error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    covar_pop,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)


def share(condition: Column) -> Column:
    """Return the fraction of rows where a condition is true, ignoring nulls."""
    return avg(condition.cast("int"))


def has_variance(column: Column) -> Column:
    """Return whether a column has more than one distinct non-null value."""
    return F.min(column) < F.max(column)


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation of non-null pairs; null unless both columns vary in them."""
    x, y = _pairwise_complete(x, y)
    corr = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    return when(
        has_variance(x) & has_variance(y), greatest(lit(-1.0), least(lit(1.0), corr))
    )


def regression_slope(x: Column, y: Column) -> Column:
    """Return the least-squares slope of ``y`` on ``x``; null unless ``x`` varies."""
    x, y = _pairwise_complete(x, y)
    return when(has_variance(x), try_divide(covar_pop(x, y), var_pop(x)))


def regression_intercept(x: Column, y: Column) -> Column:
    """Return the least-squares intercept of ``y`` on ``x``; null unless ``x`` varies."""
    paired_x, paired_y = _pairwise_complete(x, y)
    return avg(paired_y) - regression_slope(x, y) * avg(paired_x)


def _pairwise_complete(x: Column, y: Column) -> tuple[Column, Column]:
    return when(y.isNotNull(), x), when(x.isNotNull(), y)
