"""Training, evaluation and publishing queries over a read-only folder of input tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gatecast.operators.merge import with_action
from gatecast.parallel import run_in_parallel
from gatecast.plans.features import form, splits, table, upcoming
from gatecast.plans.features.queries import AS_OF
from gatecast.plans.features.splits import TEST, TRAIN, VALID
from gatecast.plans.models import (
    backtest,
    chain,
    encoding,
    evaluation,
    forecasting,
    importance,
    monitoring,
    scoring,
    selection,
)
from gatecast.plans.models.learners import Forest, Learner, Ridge
from gatecast.plans.models.training import AttendanceModel, train_model, train_models
from gatecast.plans.reports.upcoming import write_upcoming_report
from gatecast.sources.folders import TableFolder
from gatecast.sources.schemas import FORECASTS, MODEL_PREDICTIONS
from gatecast.sources.scratch import materialize

# Default run timestamp for published forecasts. It is fixed so that rerunning a query produces
# the same rows.
RUN_TIME = datetime(2025, 10, 20, 12)

SLOT_NAMES = {
    "day_of_week": "day_slot",
    "weekend_flag": "weekend_slot",
    "home_team_id": "home_slot",
    "away_team_id": "away_slot",
    "venue_id": "venue_slot",
}


def imputation_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's imputation value, computed from the training split."""
    counts = encoding.count_values(
        splits.filter_split(_build_labelled_features(spark, data_dir), TRAIN)
    )
    return encoding.input_statistics(counts).select(
        "input_name", "null_rows", "distinct_values", "numeric_fill", "category_fill"
    )


def encode_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's imputed numeric features and active one-hot indices."""
    games = _build_labelled_features(spark, data_dir)
    encoder = encoding.FeatureEncoding.learn(splits.filter_split(games, TRAIN))
    numeric_cols = (
        col(f"{name}_filled").alias(name) for name in encoding.NUMERIC_INPUTS
    )
    slot_cols = (
        (encoder.block_start(name) + col(f"{name}_index")).cast("int").alias(slot)
        for name, slot in SLOT_NAMES.items()
    )
    width = lit(encoder.width).alias("input_width")
    return encoder.apply(games).select(
        "game_id", "split_name", *numeric_cols, *slot_cols, width
    )


def train_forest(
    spark: SparkSession, data_dir: str, forest: Forest = Forest()
) -> DataFrame:
    """Train and save the random forest, and return its predictions for the validation split."""
    return train_model(
        forest, _write_splits(spark, data_dir), TableFolder.scratch(spark)
    )


def train_ridge(
    spark: SparkSession, data_dir: str, ridge: Ridge = Ridge()
) -> DataFrame:
    """Train and save ridge regression, and return its predictions for the validation split."""
    return train_model(
        ridge, _write_splits(spark, data_dir), TableFolder.scratch(spark)
    )


def evaluate_saved_models(
    spark: SparkSession, data_dir: str, forest: Forest = Forest()
) -> DataFrame:
    """Train and save both models, then reload them and evaluate their errors and intervals."""
    split_folder, models = _trained(spark, data_dir, forest, Ridge())
    names = [Forest.name, Ridge.name]
    output = TableFolder.scratch(spark)
    return evaluation.evaluate_models(names, split_folder, models, output).drop(
        "model_rank"
    )


def select_stable_model(
    spark: SparkSession, data_dir: str, forest: Forest = Forest()
) -> DataFrame:
    """Train both models and select one by error, generalization and stability."""
    split_folder, models = _trained(spark, data_dir, forest, Ridge())
    names = [Forest.name, Ridge.name]
    output = TableFolder.scratch(spark)
    return selection.select_model(names, split_folder, models, output)


def forest_test_forecasts(
    spark: SparkSession, data_dir: str, forest: Forest = Forest()
) -> DataFrame:
    """Return the saved random forest's forecasts for the test split, with 95% intervals."""
    split_folder, models = _trained(spark, data_dir, forest)
    model = AttendanceModel.load(models, Forest.name)
    games = splits.read_split(split_folder, TEST)
    output = TableFolder.scratch(spark)
    return forecasting.write_forecasts(
        model, games, split_folder, output, "test_forecasts"
    )


def forecast_upcoming_games(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, forest: Forest = Forest()
) -> DataFrame:
    """Return random forest forecasts and 95% intervals for games on or after ``as_of``."""
    tables = TableFolder(spark, data_dir)
    output = TableFolder.scratch(spark)
    (split_folder, models), games = run_in_parallel(
        spark,
        lambda: _trained(spark, data_dir, forest),
        lambda: materialize(upcoming.upcoming_features(tables, tables, as_of)),
    )
    model = AttendanceModel.load(models, Forest.name)
    forecasts = forecasting.write_forecasts(
        model, games, split_folder, output, "upcoming_forecasts"
    )
    return forecasts.select(
        "game_id", "game_date", "home_team_id", *forecasting.FORECAST_VALUE_COLUMNS
    )


def upcoming_games_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    forest: Forest = Forest(),
    output_dir: str | None = None,
) -> DataFrame:
    """Write the executive report for upcoming games and return their flagged forecasts."""
    tables = TableFolder(spark, data_dir)
    output = TableFolder.output(spark, output_dir)
    split_folder, models = _trained(spark, data_dir, forest)
    model = AttendanceModel.load(models, Forest.name)
    return write_upcoming_report(model, split_folder, tables, tables, as_of, output)


def backtest_by_month(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2025, 7, 1),
    forest: Forest = Forest(),
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast each month from ``first_month`` with a forest trained only on earlier months."""
    output = TableFolder.output(spark, output_dir)
    return backtest.write_backtest(
        forest, _build_features(spark, data_dir), first_month, output
    )


def forest_input_importance(
    spark: SparkSession, data_dir: str, forest: Forest = Forest(), seed: int = 0
) -> DataFrame:
    """Return the forest's permutation importance per feature group on the validation split."""
    split_folder, models = _trained(spark, data_dir, forest)
    model = AttendanceModel.load(models, Forest.name)
    games = splits.read_split(split_folder, VALID)
    return importance.write_input_importance(
        model, games, TableFolder.scratch(spark), seed
    )


def group_mean_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baseline forecasts for the test split from historical team averages."""
    games = form.played_games(TableFolder(spark, data_dir), form.MODEL_SEASON)
    return forecasting.baseline_forecasts(games)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and R2 of the stored predictions, per model and split."""
    return scoring.error_metrics(
        _read_stored_predictions(spark, data_dir), ["model_name", "split_name"]
    )


def validation_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each model's per-game validation residuals."""
    residuals = scoring.validation_residuals(_read_stored_predictions(spark, data_dir))
    with TableFolder.scratch(spark).commit() as commit:
        return evaluation.write_per_model(commit, "valid_residuals", residuals)


def conformal_half_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact conformal interval half-width."""
    return scoring.half_widths(_read_stored_predictions(spark, data_dir))


def approx_conformal_half_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's half-width with a sketch, for validation sets too large to sort."""
    return scoring.approximate_half_widths(_read_stored_predictions(spark, data_dir))


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each model's test predictions with intervals and a ``covered`` flag."""
    intervals = scoring.held_out_intervals(_read_stored_predictions(spark, data_dir))
    with_coverage = intervals.withColumn("covered", scoring.is_covered())
    with TableFolder.scratch(spark).commit() as commit:
        return evaluation.write_per_model(
            commit, evaluation.INTERVALS_TABLE, with_coverage
        )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ranking of the models in the stored predictions."""
    predictions = _read_stored_predictions(spark, data_dir)
    output = TableFolder.scratch(spark)
    comparison = evaluation.compare_stored_predictions(predictions, output)
    return comparison.drop("valid_games", "test_games")


def publish_forecasts(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return a copy of the forecast table with the forest's stored test predictions upserted."""
    forest_predictions = _read_stored_predictions(spark, data_dir).filter(
        col("model_name") == Forest.name
    )
    staging = TableFolder.scratch(spark)
    with staging.commit() as commit:
        commit.replace(
            evaluation.INTERVALS_TABLE, scoring.held_out_intervals(forest_predictions)
        )

    tables = TableFolder(spark, data_dir)
    warehouse = TableFolder.scratch(spark, seed=tables)
    published = forecasting.publish(
        staging.path(evaluation.INTERVALS_TABLE), warehouse, run_time
    )
    merged = warehouse.read(FORECASTS)
    existing = tables.read_or_empty(FORECASTS)
    return with_action(merged, existing, published, FORECASTS.key)


def publish_selected_model(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    forest: Forest = Forest(),
) -> DataFrame:
    """Select a model, publish its test forecasts to a copy of the table, and return those rows."""
    split_folder, models = _trained(spark, data_dir, forest, Ridge())
    selection.select_model([Forest.name, Ridge.name], split_folder, models, models)
    tables = TableFolder(spark, data_dir)
    warehouse = TableFolder.scratch(spark, seed=tables)
    published = selection.publish_selected(
        split_folder, models, models, warehouse, run_time
    )
    games = _join_test_games(published, split_folder)
    return with_action(games, tables.read_or_empty(FORECASTS), published, FORECASTS.key)


def documents_to_forecasts(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    forest: Forest = Forest(),
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full pipeline on a copy of the warehouse and return the published forecasts."""
    tables = TableFolder(spark, data_dir)
    output = TableFolder.output(spark, output_dir)
    warehouse = output.subfolder("warehouse", seed=tables)
    chain.run_pipeline(
        tables, warehouse, output, run_time, chain.PipelineSettings(forest=forest)
    )
    published = warehouse.read(FORECASTS).filter(
        col("model_name") == forecasting.PUBLISHED_MODEL
    )
    return _join_test_games(published, output.subfolder("splits"))


def forecast_accuracy_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accuracy of published forecasts, per model and home team."""
    return monitoring.accuracy_by_team(TableFolder(spark, data_dir))


def forecast_bias_by_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether published forecasts underpredict high demand and overpredict low demand."""
    return monitoring.bias_by_demand(TableFolder(spark, data_dir))


def _build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(table.build_game_features(TableFolder(spark, data_dir)))


def _build_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled, _ = splits.label_splits(_build_features(spark, data_dir))
    return labelled


def _write_splits(spark: SparkSession, data_dir: str) -> TableFolder:
    folder = TableFolder.scratch(spark)
    splits.export_splits(_build_features(spark, data_dir), folder)
    return folder


def _trained(
    spark: SparkSession, data_dir: str, *learners: Learner
) -> tuple[TableFolder, TableFolder]:
    """Write the splits, train the models, and return the split and model folders."""
    split_folder = _write_splits(spark, data_dir)
    models = TableFolder.scratch(spark)
    train_models(learners, split_folder, models)
    return split_folder, models


def _join_test_games(published: DataFrame, split_folder: TableFolder) -> DataFrame:
    value_cols = forecasting.FORECAST_VALUE_COLUMNS
    games = published.join(splits.read_split(split_folder, TEST), "game_id")
    return games.select(
        *published.drop(*value_cols).columns, "game_date", "attendance", *value_cols
    )


def _read_stored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = TableFolder(spark, data_dir).read(MODEL_PREDICTIONS)
    columns = ["model_name", "split_name", *evaluation.BASE_COLUMNS, "pred_attendance"]
    return scoring.clean_predictions(predictions.select(*columns))
