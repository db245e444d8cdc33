"""Production model selection based on error, generalization and stability."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    posexplode_outer,
    row_number,
    sqrt,
    trunc,
    when,
)

from gatecast.functions.numbers import clip_at_zero
from gatecast.plans.features.splits import TEST, TRAIN, VALID, read_split, filter_split
from gatecast.plans.models.evaluation import load_models, predict_splits
from gatecast.plans.models.forecasting import PUBLISHED_SUFFIX, publish, write_forecasts
from gatecast.plans.models.scoring import BY_MODEL, error_metrics
from gatecast.plans.models.training import AttendanceModel
from gatecast.sources.folders import TableFolder
from gatecast.sources.scratch import materialize, scratch_scope


def rank_for_production(predictions: DataFrame) -> DataFrame:
    """Return one row per model, with ``selected`` true for the lowest ``cautious_rmse``.

    ``cautious_rmse`` is a conservative error estimate, measured in attendees. It is the sum of

    - ``valid_rmse``, the error on the validation split;
    - ``generalization_gap``, the excess of validation RMSE over training RMSE, since a model that
      overfits can be expected to degrade further; and
    - ``weekly_rmse_spread``, the standard deviation of weekly validation RMSE, with each week
      weighted by its game count.

    The test split is not used, so it remains an unbiased check of the selected model. The
    predictions are read once, so they do not need to be materialized.
    """
    # Every game counts toward its split's metrics; validation games also count toward their week's.
    null_week = lit(None).cast("date")
    week = trunc("game_date", "week")
    periods = when(col("split_name") == VALID, array(null_week, week)).otherwise(
        array(null_week)
    )
    exploded = predictions.select(
        "*", posexplode_outer(periods).alias("by_week", "week")
    )
    metrics = materialize(
        error_metrics(exploded, [*BY_MODEL, "split_name", "by_week", "week"])
    )
    split_metrics = metrics.filter("by_week = 0").drop("by_week", "week")
    train = filter_split(split_metrics, TRAIN)
    valid = filter_split(split_metrics, VALID)
    weekly_metrics = metrics.filter("by_week = 1")

    mean = F.sum(col("games") * col("rmse")) / F.sum("games")
    mean_square = F.sum(col("games") * col("rmse") ** 2) / F.sum("games")
    weekly_stddev = sqrt(clip_at_zero(mean_square - mean * mean)).alias(
        "weekly_rmse_spread"
    )
    gap = clip_at_zero(col("valid_rmse") - col("train_rmse"))
    penalized_rmse = (
        col("valid_rmse") + col("generalization_gap") + col("weekly_rmse_spread")
    )
    rank_window = Window.orderBy("cautious_rmse", "model_name")
    return (
        valid.withColumnsRenamed({name: f"valid_{name}" for name in valid.columns[1:]})
        .join(train.select("model_name", col("rmse").alias("train_rmse")), "model_name")
        .join(weekly_metrics.groupBy("model_name").agg(weekly_stddev), "model_name")
        .withColumn("generalization_gap", gap)
        .withColumn("cautious_rmse", penalized_rmse)
        .withColumn("selected", row_number().over(rank_window) == 1)
    )


def select_model(
    names: Sequence[str], splits: TableFolder, models: TableFolder, output: TableFolder
) -> DataFrame:
    """Write ``model_selection`` for the saved models and record ``selected_model`` in the notes."""
    with scratch_scope(output.spark), output.commit() as commit:
        loaded_models = load_models(models, names)
        passthrough_cols = ["game_date", "attendance"]
        predictions = predict_splits(
            loaded_models, splits, [TRAIN, VALID], passthrough_cols
        )
        ranking = commit.replace("model_selection", rank_for_production(predictions))
        commit.notes["selected_model"] = ranking.filter("selected").first().model_name
    return ranking


def publish_selected(
    splits: TableFolder,
    models: TableFolder,
    selection_folder: TableFolder,
    warehouse: TableFolder,
    run_time: datetime | None = None,
) -> DataFrame:
    """Publish test forecasts for the model that ``select_model`` recorded in ``selection_folder``.

    Raises ``FileNotFoundError`` before writing if no model was selected or the model is missing.
    """
    if "selected_model" not in selection_folder.notes:
        raise FileNotFoundError(
            f"No model has been selected in {selection_folder.root}."
        )
    name = selection_folder.notes["selected_model"]
    model = AttendanceModel.load(models, name)
    write_forecasts(
        model, read_split(splits, TEST), splits, selection_folder, "selected_forecasts"
    )
    return publish(
        selection_folder.path("selected_forecasts"),
        warehouse,
        run_time,
        name + PUBLISHED_SUFFIX,
    )
