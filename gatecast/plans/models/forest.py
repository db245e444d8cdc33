"""Distributed random forest, trained one depth level at a time."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from math import ceil, sqrt
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, when

from gatecast.operators.trees import NODE_SCHEMA, TreeEnsemble, grow_trees
from gatecast.plans.models.encoding import (
    CATEGORY_INPUTS,
    LABEL,
    NUMERIC_INPUTS,
    FeatureEncoding,
)
from gatecast.sources.folders import Commit, TableFolder
from gatecast.sources.scratch import materialize

TREE_INPUTS = [
    *(f"{n}_filled" for n in NUMERIC_INPUTS),
    *(f"{n}_crowd" for n in CATEGORY_INPUTS),
]
MAX_GAMES_PER_TASK = 250_000
# Merging one extra task's split statistics costs about as much as processing this many games.
TASK_COST_IN_GAMES = 500


@dataclass(frozen=True)
class ForestTrees:
    nodes: DataFrame

    @classmethod
    def load(cls, folder: TableFolder) -> ForestTrees:
        return cls(
            folder.read("nodes")
            if folder.has("nodes")
            else _read_spark_ml_nodes(folder)
        )

    def save(self, commit: Commit) -> None:
        commit.replace("nodes", self.nodes)

    def predict(self, games: DataFrame, encoding: FeatureEncoding) -> DataFrame:
        """Add a ``prediction`` column."""
        return _encode(games, encoding).withColumn(
            "prediction", self._means.of(TREE_INPUTS)
        )

    @cached_property
    def _means(self) -> TreeEnsemble:
        return TreeEnsemble(self.nodes)


@dataclass(frozen=True)
class Forest:
    """A random forest that considers every feature at every node.

    Depth is limited, to 30 at most, because the statistics exchanged between tasks double with each
    level. Shallow trees handle one-hot features poorly, since each split isolates a single team.
    Categories are therefore target-encoded by their smoothed mean training attendance, so that one
    split can separate high-attendance teams from low-attendance teams. See Wright and
    Koenig, "Splitting on categorical predictors in random forests", PeerJ, 2019.

    Up to ``max_bins - 1`` quantile thresholds are evaluated per feature, so the trees cannot
    distinguish teams whose encoded values fall in the same bin. The defaults are set where
    validation error plateaus.
    """

    trees: int = 200
    max_depth: int = 10
    max_bins: int = 64
    seed: int = 0

    name: ClassVar[str] = "random_forest"
    model_type: ClassVar[type] = ForestTrees

    def fit(self, train: DataFrame, encoding: FeatureEncoding) -> ForestTrees:
        nodes = grow_trees(
            materialize(
                _encode(train, encoding).select("game_id", LABEL, *TREE_INPUTS)
            ),
            TREE_INPUTS,
            LABEL,
            "game_id",
            trees=self.trees,
            max_depth=self.max_depth,
            max_bins=self.max_bins,
            seed=self.seed,
            tasks=_estimate_task_count(train, encoding),
            layout=["home_team_id_crowd", "day_of_week_crowd"],
        )
        return ForestTrees(nodes)


def _encode(games: DataFrame, encoding: FeatureEncoding) -> DataFrame:
    # A numeric feature that is all null in training has no median. A constant has no model effect.
    return encoding.apply(games).fillna(0.0, TREE_INPUTS)


def _read_spark_ml_nodes(folder: TableFolder) -> DataFrame:
    """Read the nodes of a forest saved in Spark ML format."""
    model_data = folder.spark.read.parquet(f"{folder.path('regressor')}/data")
    node = col("nodeData")
    split = col("nodeData.split")
    split_fields = [split["featureIndex"], get(split["leftCategoriesOrThreshold"], 0)]
    branch_fields = (
        when(node.leftChild >= 0, field)
        for field in [*split_fields, node.leftChild, node.rightChild]
    )
    return model_data.select(
        "treeID", node["id"], node["prediction"], *branch_fields
    ).toDF(*NODE_SCHEMA.names)


def _estimate_task_count(train: DataFrame, encoding: FeatureEncoding) -> int:
    """Estimate the task count that balances parallelism against merge overhead.

    Each extra task shortens a pass but adds a partial result to merge; the optimum is roughly the
    square root below. Partitions must also stay small enough to cache. If that requires more tasks
    than there are cores, the count is rounded up to full waves.
    """
    cores = train.sparkSession.sparkContext.defaultParallelism
    num_games = encoding.train_games
    tasks_per_wave = min(cores, ceil(sqrt(num_games / TASK_COST_IN_GAMES)))
    return tasks_per_wave * ceil(num_games / (tasks_per_wave * MAX_GAMES_PER_TASK))
