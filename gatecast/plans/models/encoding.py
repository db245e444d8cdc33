"""Feature imputation and categorical encoding, fitted on the training split only."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    min_by,
    when,
)

from gatecast.operators.keys import with_missing_columns
from gatecast.operators.ordered import row_numbers
from gatecast.operators.quantiles import quantiles_from_counts
from gatecast.parallel import run_in_parallel
from gatecast.sources.schemas import BIGINT, FEATURES, struct
from gatecast.sources.scratch import materialize

# The label column, and the numeric and unordered categorical features used to predict it.
LABEL = "attendance"
NUMERIC_INPUTS = [
    "temperature_f",
    "precipitation_mm",
    "wind_kmh",
    "home_win_pct_10",
    "away_win_pct_10",
    "month",
]
CATEGORY_INPUTS = [
    "day_of_week",
    "weekend_flag",
    "home_team_id",
    "away_team_id",
    "venue_id",
]
INPUTS = struct(
    **{n: FEATURES.schema[n].dataType for n in [*NUMERIC_INPUTS, *CATEGORY_INPUTS]}
)

# Target encoding smooths each category's mean attendance with this many games at the global mean,
# which limits target leakage for categories seen only once.
PRIOR_GAMES = 2
# Spark only knows the size of the whole category table, so lookups for features with at most this
# many categories are broadcast explicitly. Larger ones use a shuffle join.
MAX_BROADCAST_CATEGORIES = 100_000


def count_values(train: DataFrame) -> DataFrame:
    """Count games and sum attendance per feature value, including null, in a single pass.

    Numeric values go in ``number`` and categorical values, as strings, in ``category``. IDs are
    also stored in ``category_id`` so that they sort numerically.
    """

    def build_value_struct(index: int, name: str) -> Column:
        def value_or_null(dtype: str) -> Column:
            return (col(name) if dtype == _get_lookup_type(name) else lit(None)).cast(
                dtype
            )

        return F.struct(
            lit(index).alias("input"),
            value_or_null("double").alias("number"),
            value_or_null("string").alias("category"),
            value_or_null("bigint").alias("category_id"),
        )

    # Resolve names and cast IDs to strings after aggregating: once per value, not once per game.
    input_name = get(lit(INPUTS.names), "input").alias("input_name")
    category = coalesce("category", col("category_id").cast("string")).alias("category")
    return materialize(
        train.select(
            inline(array(*starmap(build_value_struct, enumerate(INPUTS.names)))), LABEL
        )
        .groupBy("input", "number", "category", "category_id")
        .agg(count("*").alias("games"), F.sum(LABEL).alias("people"))
        .select(input_name, "number", category, "category_id", "games", "people")
    )


def input_statistics(counts: DataFrame) -> DataFrame:
    """Compute each feature's null count, distinct count and imputation value (median or mode).

    Ties for the mode resolve to the smallest category.
    """
    is_null = col("number").isNull() & col("category").isNull()
    mode_sort_key = when(~is_null, F.struct(-col("games"), "category_id", "category"))
    stats = counts.groupBy("input_name").agg(
        F.sum(when(is_null, col("games")).otherwise(0)).alias("null_rows"),
        count_if(~is_null).alias("distinct_values"),
        min_by("category", mode_sort_key).alias("category_fill"),
        F.sum("games").alias("games"),
        F.sum("people").alias("people"),
    )
    numeric_counts = counts.filter(col("number").isNotNull())
    medians = quantiles_from_counts(
        numeric_counts, "number", "games", {"numeric_fill": 0.5}, ["input_name"]
    )
    return stats.join(medians, "input_name", "left")


@dataclass(frozen=True)
class FeatureEncoding:
    """Imputation values and known categories, the latter a DataFrame as they grow with the data."""

    train_games: int
    mean_crowd: float
    fills: dict[str, float | str | None]
    category_counts: dict[str, int]
    categories: DataFrame

    @classmethod
    def learn(cls, train: DataFrame) -> FeatureEncoding:
        counts = count_values(train)
        known_categories = counts.filter(col("category").isNotNull()).drop("number")
        statistics, categories = run_in_parallel(
            train.sparkSession,
            lambda: {row.input_name: row for row in input_statistics(counts).collect()},
            lambda: materialize(
                row_numbers(
                    known_categories,
                    ["input_name"],
                    ["category_id", "category"],
                    "number",
                )
            ),
        )
        if not statistics:
            raise ValueError("There are no games to learn from.")
        totals = statistics[NUMERIC_INPUTS[0]]
        medians = {name: statistics[name].numeric_fill for name in NUMERIC_INPUTS}
        modes = {name: statistics[name].category_fill for name in CATEGORY_INPUTS}
        return cls(
            train_games=totals.games,
            mean_crowd=totals.people / totals.games,
            fills=medians | modes,
            category_counts={
                name: statistics[name].distinct_values for name in CATEGORY_INPUTS
            },
            categories=categories,
        )

    @property
    def width(self) -> int:
        """The feature vector size: numeric features plus a one-hot block per categorical feature."""
        return len(NUMERIC_INPUTS) + sum(self.category_counts.values())

    def block_start(self, name: str) -> int:
        """Return the offset of a categorical feature's one-hot block in the feature vector."""
        sizes = (self.category_counts[feature] for feature in CATEGORY_INPUTS)
        return dict(
            zip(CATEGORY_INPUTS, accumulate(sizes, initial=len(NUMERIC_INPUTS)))
        )[name]

    def apply(self, games: DataFrame) -> DataFrame:
        """Impute nulls and encode categories, treating missing feature columns as null.

        Adds ``NAME_filled`` for each numeric feature. For each categorical feature, adds
        ``NAME_index`` (zero-based, null for unseen categories) and ``NAME_crowd`` (the category's
        smoothed mean attendance).
        """
        smoothed_mean = (col("people") + PRIOR_GAMES * self.mean_crowd) / (
            col("games") + PRIOR_GAMES
        )
        lookup = self.categories.select(
            "input_name",
            "category",
            (col("number") - 1).alias("index"),
            smoothed_mean.alias("crowd"),
        )
        target_encoded_columns = [f"{name}_crowd" for name in CATEGORY_INPUTS]
        return self.look_up(games, lookup).fillna(
            self.mean_crowd, target_encoded_columns
        )

    def fill_numbers(self, games: DataFrame) -> DataFrame:
        imputed = {
            f"{name}_filled": self._filled(name, "double") for name in NUMERIC_INPUTS
        }
        return with_missing_columns(games, INPUTS).withColumns(imputed)

    def look_up(self, games: DataFrame, lookup: DataFrame) -> DataFrame:
        """Impute numeric features and join ``lookup`` on each categorical feature.

        ``lookup`` must start with ``input_name, category`` and contain only categories seen in
        training. Each remaining column X is added as ``NAME_X``.
        """
        encoded = self.fill_numbers(games)
        for name in CATEGORY_INPUTS:
            values = (
                col(column).alias(f"{name}_{column}") for column in lookup.columns[2:]
            )
            category = (
                col("category").try_cast(_get_lookup_type(name)).alias("category")
            )
            feature_lookup = lookup.filter(col("input_name") == name).select(
                category, *values
            )
            if self.category_counts[name] <= MAX_BROADCAST_CATEGORIES:
                feature_lookup = broadcast(feature_lookup)
            keyed = encoded.withColumn(
                "category", self._filled(name, _get_lookup_type(name))
            )
            encoded = keyed.join(feature_lookup, "category", "left").drop("category")
        return encoded

    def _filled(self, name: str, dtype: str) -> Column:
        return coalesce(col(name).cast(dtype), lit(self.fills[name]).cast(dtype))


def _get_lookup_type(name: str) -> str:
    """Return the Spark SQL type used to count and look up a feature's values."""
    if name in NUMERIC_INPUTS:
        return "double"
    return "bigint" if INPUTS[name].dataType == BIGINT else "string"
