"""Distributed sparse linear systems, with matrices and vectors stored as DataFrames.

A matrix has the columns ``row, column, value`` and a vector has ``row, value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from gatecast.sources.scratch import materialize

# Broadcast vectors up to this length to avoid shuffling the matrix on every iteration.
MAX_BROADCAST_UNKNOWNS = 1_000_000


def transpose(matrix: DataFrame) -> DataFrame:
    return matrix.select("column", "row", "value").toDF("row", "column", "value")


def matmul(matrix: DataFrame, other: DataFrame) -> DataFrame:
    """Multiply a matrix by a vector or another matrix."""
    factors = other.withColumnsRenamed({"row": "_inner", "value": "_factor"})
    terms = matrix.withColumnRenamed("column", "_inner").join(factors, "_inner")
    index_columns = other.drop("value").columns
    return terms.groupBy(*index_columns).agg(
        F.sum(col("value") * col("_factor")).alias("value")
    )


def solve(
    matrix: DataFrame, rhs: DataFrame, tolerance: float, max_iterations: int
) -> DataFrame:
    """Solve ``matrix @ x = rhs`` for a symmetric, positive semidefinite ``matrix``.

    Uses the Jacobi-preconditioned conjugate gradient method. The Chronopoulos and Gear (1989)
    variant needs one join and one aggregation per iteration, and only two sums are collected to the
    driver. Stops when the relative residual reaches ``tolerance``, and raises ``ArithmeticError``
    if it does not converge within ``max_iterations``.
    """
    diagonal = matrix.filter("row = column").select(
        "row", col("value").alias("diagonal")
    )
    initial_exprs = [
        "0d as solution",
        "nvl(value, 0d) as residual",
        "0d as way",
        "0d as image",
    ]
    state = diagonal.join(rhs, "row", "left").selectExpr(
        "row", "diagonal", *initial_exprs
    )
    initial_norm_sq = prev_norm_sq = alpha = 0.0
    can_broadcast = False
    for _ in range(max_iterations + 1):
        state, norm_sq, curvature, can_broadcast = _with_matvec_product(
            matrix, state, can_broadcast
        )
        initial_norm_sq = initial_norm_sq or norm_sq
        if norm_sq <= tolerance**2 * initial_norm_sq:
            return state.select("row", col("solution").alias("value"))
        beta = norm_sq / prev_norm_sq if prev_norm_sq else 0.0
        alpha = norm_sq / (
            curvature - (beta * norm_sq / alpha if prev_norm_sq else 0.0)
        )
        state = _conjugate_gradient_step(state, beta, alpha)
        prev_norm_sq = norm_sq
    raise ArithmeticError(f"The solution has not settled after {max_iterations} steps.")


def _with_matvec_product(
    matrix: DataFrame, state: DataFrame, can_broadcast: bool
) -> tuple[DataFrame, float, float, bool]:
    """Add ``response``, the product of the matrix and the preconditioned residual.

    Also returns the dot products of the preconditioned residual with ``residual`` and ``response``,
    and whether the state is small enough to broadcast in the next iteration.
    """
    preconditioned = state.selectExpr("row as column", "residual / diagonal as scaled")
    if can_broadcast:
        preconditioned = broadcast(preconditioned)
    terms = matrix.join(preconditioned, "column").selectExpr(
        "row", "value * scaled as response"
    )
    sums = (expr(f"sum({name}) as {name}") for name in [*state.columns[1:], "response"])
    with_response = (
        state.unionByName(terms, allowMissingColumns=True).groupBy("row").agg(*sums)
    )
    observation = Observation()
    observed = with_response.observe(
        observation,
        expr("nvl(sum(residual * residual / diagonal), 0d) as size"),
        expr("sum(response * residual / diagonal) as curvature"),
        expr(f"count(*) <= {MAX_BROADCAST_UNKNOWNS} as is_short"),
    )
    materialized = materialize(observed)
    metrics = observation.get
    return materialized, metrics["size"], metrics["curvature"], metrics["is_short"]


def _conjugate_gradient_step(state: DataFrame, beta: float, alpha: float) -> DataFrame:
    """Update the search direction using ``beta`` and take a step of size ``alpha`` along it.

    The ``way`` column holds the search direction and ``image`` holds its product with the matrix.
    """
    direction = f"(residual / diagonal + {beta!r}d * way)"
    direction_matvec = f"(response + {beta!r}d * image)"
    return state.selectExpr(
        "row",
        "diagonal",
        f"solution + {alpha!r}d * {direction} as solution",
        f"residual - {alpha!r}d * {direction_matvec} as residual",
        f"{direction} as way",
        f"{direction_matvec} as image",
    )
