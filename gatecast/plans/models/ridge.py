"""Distributed ridge regression that scales to any number of team and venue weights.

The games are read once to build the normal equations as a sparse matrix, which is solved on the
cluster. Category weights stay in a DataFrame and are joined to the games at prediction time.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    explode,
    expr,
    greatest,
    inline,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from gatecast.operators.linear import matmul, solve, transpose
from gatecast.plans.models.encoding import (
    CATEGORY_INPUTS,
    LABEL,
    NUMERIC_INPUTS,
    FeatureEncoding,
)
from gatecast.sources.folders import Commit, TableFolder
from gatecast.sources.scratch import materialize

# Weights are indexed by feature vector slot. These sentinel slots mark the intercept and the label.
_INTERCEPT, _TARGET = -1, -2
# Child features that nearly determine a parent feature, e.g. a venue mostly hosts a single team.
_NESTED_CATEGORIES = {"venue_id": "home_team_id", "day_of_week": "weekend_flag"}


@dataclass(frozen=True)
class RidgeWeights:
    """Fitted ridge weights. ``categories`` has the columns ``input_name, category, weight``."""

    intercept: float
    slopes: dict[str, float]
    categories: DataFrame

    @classmethod
    def load(cls, folder: TableFolder) -> RidgeWeights:
        return cls(
            **folder.notes["weights"], categories=folder.read("category_weights")
        )

    def save(self, commit: Commit) -> None:
        commit.replace("category_weights", self.categories)
        commit.notes["weights"] = {"intercept": self.intercept, "slopes": self.slopes}

    def predict(self, games: DataFrame, encoding: FeatureEncoding) -> DataFrame:
        """Add a ``prediction`` column. Categories unseen in training contribute zero."""
        numeric_terms = (
            zeroifnull(f"{name}_filled") * slope for name, slope in self.slopes.items()
        )
        category_terms = (zeroifnull(f"{name}_weight") for name in CATEGORY_INPUTS)
        prediction = sum([*numeric_terms, *category_terms], lit(self.intercept))
        return encoding.look_up(games, self.categories).withColumn(
            "prediction", prediction
        )


@dataclass(frozen=True)
class Ridge:
    """A linear model on one-hot inputs that minimizes squared error + penalty * squared weights."""

    penalty: float = 1.0
    tolerance: float = 2e-5
    max_steps: int = 500

    name: ClassVar[str] = "ridge"
    model_type: ClassVar[type] = RidgeWeights

    def fit(self, train: DataFrame, encoding: FeatureEncoding) -> RidgeWeights:
        if self.penalty <= 0:
            raise ValueError("The penalty must be positive.")
        imputed = encoding.fill_numbers(train)
        means = imputed.agg(
            *(zeroifnull(avg(f"{n}_filled")) for n in NUMERIC_INPUTS)
        ).first()
        equations = materialize(
            _build_normal_equations(
                encoding.apply(train), encoding, means, self.penalty
            )
        )
        matrix = equations.filter(F.col("column") != _TARGET)
        rhs = equations.filter(F.col("column") == _TARGET).drop("column")

        directions = materialize(_moves(matrix, encoding))
        preconditioned = materialize(
            matmul(transpose(directions), matmul(matrix, directions))
        )
        solution = solve(
            preconditioned,
            matmul(transpose(directions), rhs),
            self.tolerance,
            self.max_steps,
        )
        weights = materialize(matmul(directions, solution))

        dense_weights = dict(
            weights.filter(F.col("row") < len(NUMERIC_INPUTS)).collect()
        )
        slopes = {name: dense_weights[slot] for slot, name in enumerate(NUMERIC_INPUTS)}
        mean_offset = sum(slope * mean for slope, mean in zip(slopes.values(), means))
        categories = _get_category_slots(encoding).join(weights, "row")
        return RidgeWeights(
            intercept=encoding.mean_crowd + dense_weights[_INTERCEPT] - mean_offset,
            slopes=slopes,
            categories=categories.select(
                "input_name", "category", F.col("value").alias("weight")
            ),
        )


def _build_normal_equations(
    encoded: DataFrame,
    encoding: FeatureEncoding,
    means: tuple[float, ...],
    penalty: float,
) -> DataFrame:
    """Build the penalized ``X^T X`` and ``X^T y``, centring the numeric features and the label."""
    dense_features = {_INTERCEPT: lit(1.0)} | {
        slot: zeroifnull(f"{name}_filled") - mean
        for slot, (name, mean) in enumerate(zip(NUMERIC_INPUTS, means))
    }
    one_hot_slots = [
        encoding.block_start(name) + F.col(f"{name}_index") for name in CATEGORY_INPUTS
    ]
    dense_and_label = dense_features | {_TARGET: F.col(LABEL) - encoding.mean_crowd}

    def make_entry(slot: int | Column, value: Column) -> Column:
        return struct(lit(slot).cast("long").alias("slot"), value.alias("value"))

    entries = [
        *(make_entry(*item) for item in dense_features.items()),
        *(make_entry(slot, lit(1.0)) for slot in one_hot_slots),
    ]
    products = (
        make_entry(slot, F.sum(F.col("value") * col))
        for slot, col in dense_and_label.items()
    )
    is_mirrored = (F.col("row") >= len(NUMERIC_INPUTS)) & (F.col("slot") != _TARGET)
    coordinates = expr("array((row, slot as column), (slot as row, row as column))")
    dense_products = (
        encoded.select("*", inline(array(*entries)))
        .groupBy(F.col("slot").alias("row"))
        .agg(array(*products).alias("products"))
        .select("row", inline("products"))
        .select(inline(F.slice(coordinates, 1, 1 + is_mirrored.cast("int"))), "value")
    )
    cooccurrences = (
        encoded.select(array(*one_hot_slots).alias("ones"))
        .select(explode("ones").alias("row"), "ones")
        .select("row", explode("ones").alias("column"))
        .groupBy("row", "column")
        .count()
    )
    is_penalized = (F.col("row") == F.col("column")) & (F.col("row") != _INTERCEPT)
    value = F.col("value") + penalty * is_penalized.cast("int")
    return dense_products.union(cooccurrences).dropna().withColumn("value", value)


def _moves(matrix: DataFrame, encoding: FeatureEncoding) -> DataFrame:
    """Build a preconditioning matrix whose columns are directions in weight space.

    It has a unit vector per weight, plus directions that barely affect predictions and would
    otherwise converge slowly. These shift weight between a team and its main venues, between the
    weekend flag and its days, and between the intercept and all categories of a feature. They speed
    up convergence without changing the solution.
    """
    row, column = F.col("row"), F.col("column")

    def is_feature_slot(slot: Column, name: str) -> Column:
        start = encoding.block_start(name)
        return (slot >= start) & (slot < start + encoding.category_counts[name])

    nested_conditions = [
        is_feature_slot(row, child) & is_feature_slot(column, parent)
        for child, parent in _NESTED_CATEGORIES.items()
    ]
    parent = max_by(column, struct("value", "column"))
    parent_groups = (
        matrix.filter(greatest(*nested_conditions))
        .groupBy("row")
        .agg((parent + encoding.width).alias("column"), parent.alias("whole"))
    )
    feature_position = array_position(lit(CATEGORY_INPUTS), F.col("input_name"))
    feature_groups = _get_category_slots(encoding).select(
        "row", 2 * encoding.width + feature_position, lit(_INTERCEPT)
    )
    memberships = parent_groups.union(feature_groups)
    return (
        matrix.filter(row == column)
        .select("row", "column", lit(1.0).alias("value"))
        .union(memberships.select("row", "column", lit(1.0)))
        .union(memberships.select("whole", "column", lit(-1.0)).distinct())
    )


def _get_category_slots(encoding: FeatureEncoding) -> DataFrame:
    """Return every known category with its feature vector slot in the ``row`` column."""
    offsets = (
        when(F.col("input_name") == name, encoding.block_start(name))
        for name in CATEGORY_INPUTS
    )
    return encoding.categories.withColumn(
        "row", coalesce(*offsets) + F.col("number") - 1
    )
