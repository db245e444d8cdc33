"""Evaluate saved models and write the outputs used for analysis and publishing."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, sha1, when

from gatecast.parallel import run_in_parallel
from gatecast.plans.features.splits import TEST, VALID, read_splits, filter_split
from gatecast.plans.models import scoring
from gatecast.plans.models.training import AttendanceModel
from gatecast.sources.folders import Commit, TableFolder
from gatecast.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

# Game columns passed through to the predictions when present in the input.
BASE_COLUMNS = ["game_id", "game_date", "season", "attendance"]
PASSTHROUGH_COLUMNS = [
    *BASE_COLUMNS,
    "home_team_id",
    "away_team_id",
    "venue_id",
    "day_of_week",
    "weekend_flag",
    "month",
]
INTERVALS_TABLE = "test_predictions_with_intervals"


def load_models(
    models: TableFolder, names: Sequence[str]
) -> dict[str, AttendanceModel]:
    """Load saved models by name. Log and skip missing models, and raise if none is found."""

    def try_load(name: str) -> AttendanceModel | None:
        try:
            return AttendanceModel.load(models, name)
        except FileNotFoundError:
            log.warning("Skipping %s: there is no such model in %s.", name, models.root)
            return None

    loaded = run_in_parallel(models.spark, *(partial(try_load, name) for name in names))
    if not any(loaded):
        raise FileNotFoundError(
            f"None of the models {list(names)} is saved in {models.root}."
        )
    return {name: model for name, model in zip(names, loaded) if model}


def predict_splits(
    models: Mapping[str, AttendanceModel],
    splits: TableFolder,
    split_names: Sequence[str],
    passthrough_columns: Sequence[str] = PASSTHROUGH_COLUMNS,
) -> DataFrame:
    """Union all models' predictions for the given splits. Each action recomputes the result."""
    games = read_splits(splits, split_names)
    columns = [
        "split_name",
        *(name for name in passthrough_columns if name in games.columns),
    ]
    predictions = (
        model.predict(games).select(
            lit(name).alias("model_name"), *columns, "pred_attendance"
        )
        for name, model in models.items()
    )
    return reduce(DataFrame.unionByName, predictions)


def evaluate_models(
    names: Sequence[str], splits: TableFolder, models: TableFolder, output: TableFolder
) -> DataFrame:
    """Commit residuals, predictions, intervals and a comparison together; return the comparison."""
    loaded = load_models(models, names)
    skipped = [name for name in names if name not in loaded]
    with scratch_scope(output.spark), output.commit(skipped_models=skipped) as commit:
        predictions = materialize(predict_splits(loaded, splits, [VALID, TEST]))
        half_widths = materialize(scoring.half_widths(predictions))
        base_df = predictions.drop(*(set(PASSTHROUGH_COLUMNS) - set(BASE_COLUMNS)))
        intervals = scoring.with_intervals(filter_split(predictions, TEST), half_widths)
        comparison, *_ = run_in_parallel(
            output.spark,
            lambda: write_comparison(
                commit, scoring.compare_models(predictions, half_widths)
            ),
            lambda: write_per_model(
                commit, "valid_residuals", scoring.validation_residuals(base_df)
            ),
            lambda: write_per_model(
                commit, "test_predictions", filter_split(base_df, TEST)
            ),
            lambda: write_per_model(commit, INTERVALS_TABLE, intervals),
        )
    return comparison


def compare_stored_predictions(
    predictions: DataFrame, output: TableFolder
) -> DataFrame:
    """Write the ranking of a backtest's models and the names of those that cannot be ranked."""
    with scratch_scope(output.spark), output.commit() as commit:
        comparison = write_comparison(
            commit,
            scoring.compare_models(predictions, scoring.half_widths(predictions)),
        )
        model_names = predictions.select("model_name").distinct()
        unranked = model_names.join(comparison, "model_name", "left_anti")
        skipped = commit.replace("skipped_models", unranked)
        for row in skipped.toLocalIterator():
            log.warning(
                "Skipping %s: it lacks usable validation or test rows.", row.model_name
            )
    return comparison


def write_comparison(commit: Commit, comparison: DataFrame) -> DataFrame:
    """Write the model comparison as Parquet and as CSV sorted by rank. Raise if it is empty."""
    written = commit.replace("model_comparison", comparison)
    if written.isEmpty():
        raise ValueError(
            "No model has usable rows in both the validation and the test split."
        )
    commit.replace(
        "model_comparison_csv", written.orderBy("model_rank"), file_format="csv"
    )
    return written


def write_per_model(commit: Commit, table: str, df: DataFrame) -> DataFrame:
    """Write a Parquet table partitioned by model, in ``model=NAME`` directories.

    A model name that is unsafe as a directory name is replaced by its hash in the partition path.
    """
    name = col("model_name")
    partition_value = when(name.rlike(r"^[\w.-]{1,100}\z"), name).otherwise(sha1(name))
    written = commit.replace(
        table, df.withColumn("model", partition_value), partition_by=["model"]
    )
    return written.drop("model")


def intervals_path(evaluation: TableFolder, model_name: str) -> str:
    """Return the partition path of a model's test predictions and intervals, ready to publish."""
    return f"{evaluation.path(INTERVALS_TABLE)}/model={model_name}"
