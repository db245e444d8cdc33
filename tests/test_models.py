"""Tests for training, evaluation and publishing using holdout accuracy, save/load round trips and NumPy."""

import re
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import udf

from gatecast.operators.keys import DuplicateKeyError
from gatecast.plans.features.queries import export_time_splits
from gatecast.plans.features.splits import TEST, TRAIN, VALID, read_split
from gatecast.plans.features.upcoming import upcoming_features
from gatecast.plans.models import evaluation, forecasting, selection
from gatecast.plans.models.encoding import (
    CATEGORY_INPUTS,
    NUMERIC_INPUTS,
    FeatureEncoding,
)
from gatecast.plans.models.learners import Forest, Ridge
from gatecast.plans.models.training import AttendanceModel, train_model, train_models
from gatecast.sources.folders import TableFolder
from gatecast.sources.schemas import FEATURES, FORECASTS, MODEL_PREDICTIONS
from tests.builders import NOON, create_df, create_file_backed_df, to_sorted_tuples
from tests.comparing import to_pandas_by_game_id, rmse


@pytest.fixture(scope="module")
def splits(spark, data_dir, tmp_path_factory):
    splits_dir = str(tmp_path_factory.mktemp("splits"))
    export_time_splits(spark, data_dir, splits_dir)
    return TableFolder(spark, splits_dir)


@pytest.fixture(scope="module")
def models(spark, splits):
    folder = TableFolder.scratch(spark)
    for learner in (Forest(), Ridge()):
        train_model(learner, splits, folder)
    return folder


@pytest.mark.parametrize("name, gain", [(Forest.name, 0.10), (Ridge.name, 0.25)])
def test_model_beats_mean_baseline_and_reproduces_predictions_after_reload(
    splits, models, name, gain
):
    model_folder = models.subfolder(name)
    saved_pdf = to_pandas_by_game_id(model_folder.read("valid_predictions"))
    valid_rmse = rmse(saved_pdf.attendance, saved_pdf.pred_attendance)
    train_mean = to_pandas_by_game_id(read_split(splits, TRAIN)).attendance.mean()
    assert valid_rmse < (1 - gain) * rmse(saved_pdf.attendance, train_mean)
    assert model_folder.notes["validation"]["rmse"] == pytest.approx(valid_rmse)

    unlabelled_df = read_split(splits, VALID).drop("attendance")
    reloaded_pdf = to_pandas_by_game_id(
        AttendanceModel.load(models, name).predict(unlabelled_df)
    )
    np.testing.assert_allclose(
        reloaded_pdf.pred_attendance, saved_pdf.pred_attendance, rtol=1e-12
    )


def test_ridge_matches_closed_form_solution(splits):
    train_pdf = to_pandas_by_game_id(read_split(splits, TRAIN))
    valid_pdf = to_pandas_by_game_id(read_split(splits, VALID))

    def build_design_matrix(games_pdf):
        columns = [
            games_pdf[name].fillna(train_pdf[name].median()) for name in NUMERIC_INPUTS
        ]
        for name in CATEGORY_INPUTS:
            imputed = games_pdf[name].where(
                games_pdf[name].notna(), train_pdf[name].mode().min()
            )
            columns += [imputed == value for value in train_pdf[name].dropna().unique()]
        return np.column_stack(columns).astype(float)

    x_mean = build_design_matrix(train_pdf).mean(axis=0)
    y_mean = train_pdf.attendance.mean()
    x = build_design_matrix(train_pdf) - x_mean
    weights = np.linalg.solve(
        x.T @ x + 30 * np.eye(x.shape[1]), x.T @ (train_pdf.attendance - y_mean)
    )

    model = AttendanceModel.fit(Ridge(penalty=30), read_split(splits, TRAIN))

    predictions = to_pandas_by_game_id(
        model.predict(read_split(splits, VALID))
    ).pred_attendance
    np.testing.assert_allclose(
        predictions,
        y_mean + (build_design_matrix(valid_pdf) - x_mean) @ weights,
        atol=2,
    )


@pytest.mark.parametrize("learner", [Forest(trees=5, max_depth=3), Ridge()])
def test_model_handles_all_null_features_and_unseen_teams(spark, learner):
    def create_games_df(*rows):
        columns = ["game_id", "home_team_id", "attendance"]
        return create_df(spark, FEATURES, [dict(zip(columns, row)) for row in rows])

    train_df = create_games_df(
        *((n, n % 3, 100 + 800 * (n % 3 == 1)) for n in range(30))
    )
    model = AttendanceModel.fit(learner, train_df)

    inference_df = create_games_df((1, 0), (2, 1), (3, 77), (4, 78), (5, None))
    predictions = to_pandas_by_game_id(model.predict(inference_df)).pred_attendance
    assert 100 <= predictions[1] < predictions[2] <= 900
    assert predictions[3] == predictions[4] and predictions[5] == predictions[1]


@pytest.mark.parametrize("learner", [Forest(trees=10), Ridge()])
def test_model_distinguishes_all_teams(spark, learner):
    attendance_by_team = {
        team_id: 500 * (1 + 7 * team_id % 60) for team_id in range(60)
    }
    rows = [
        dict(game_id=n, home_team_id=n % 60, attendance=attendance_by_team[n % 60])
        for n in range(1200)
    ]
    train_df = create_df(spark, FEATURES, rows)

    predictions_pdf = to_pandas_by_game_id(
        AttendanceModel.fit(learner, train_df).predict(train_df.where("game_id < 60"))
    )

    assert (
        np.diff(predictions_pdf.sort_values("attendance").pred_attendance) > 400
    ).all()


def test_evaluation_metrics_match_output_files(spark, splits, models, caplog):
    output = TableFolder.scratch(spark)
    model_names = [Ridge.name, "lost", Forest.name]
    comparison_df = evaluation.evaluate_models(model_names, splits, models, output)

    assert "Skipping lost" in caplog.text
    for row in comparison_df.collect():
        valid_pdf = pd.read_parquet(
            f"{output.path('valid_residuals')}/model={row.model_name}"
        )
        test_pdf = pd.read_parquet(evaluation.intervals_path(output, row.model_name))
        expected_rmse = rmse(test_pdf.attendance, test_pdf.pred_attendance)
        assert (row.valid_games, row.test_games) == (len(valid_pdf), len(test_pdf))
        assert row.valid_mae == pytest.approx(valid_pdf.residual.abs().mean())
        assert row.q95 == pytest.approx(np.quantile(valid_pdf.residual.abs(), 0.95))
        assert row.test_rmse == pytest.approx(expected_rmse)
        assert row.test_r2 == pytest.approx(
            1 - expected_rmse**2 / np.var(test_pdf.attendance)
        )
        is_covered = test_pdf.attendance.between(test_pdf.lo95, test_pdf.hi95)
        assert row.test_coverage == pytest.approx(is_covered.mean())
        assert row.valid_r2 > 0 and row.test_r2 > 0 and row.test_coverage >= 0.8
        np.testing.assert_allclose(
            test_pdf.lo95, np.maximum(0, test_pdf.pred_attendance - row.q95)
        )

    [csv_file] = Path(output.path("model_comparison_csv")).glob("*.csv")
    ranking_pdf = pd.read_csv(csv_file)
    assert len(ranking_pdf) == 2 and ranking_pdf.test_rmse.is_monotonic_increasing


def test_evaluation_raises_when_no_model_can_be_evaluated(spark, splits):
    empty_folder = TableFolder.scratch(spark)
    with pytest.raises(FileNotFoundError, match="None of the models"):
        evaluation.evaluate_models([Forest.name], splits, empty_folder, empty_folder)

    validation_only_df = create_df(
        spark, MODEL_PREDICTIONS, [(1, "draft", VALID, None, 2025, 5, 4.0)]
    )
    with pytest.raises(ValueError, match="No model"):
        evaluation.compare_stored_predictions(validation_only_df, empty_folder)
    assert empty_folder.version == 0


def test_upcoming_forecasts_correlate_with_historical_home_attendance(
    spark, data_dir, splits, models
):
    tables = TableFolder(spark, data_dir)
    train_pdf = to_pandas_by_game_id(read_split(splits, TRAIN))
    games_df = upcoming_features(tables, tables, date(2025, 10, 20))
    model = AttendanceModel.load(models, Forest.name)
    output = TableFolder.scratch(spark)

    forecasts_pdf = to_pandas_by_game_id(
        forecasting.write_forecasts(model, games_df, splits, output, "upcoming")
    )

    assert len(forecasts_pdf) == games_df.count() and "season" not in forecasts_pdf
    assert forecasts_pdf.pred_attendance.between(
        train_pdf.attendance.min(), train_pdf.attendance.max()
    ).all()
    assert np.ptp(forecasts_pdf.hi95 - forecasts_pdf.pred_attendance) < 1e-6
    mean_home_attendance = forecasts_pdf.home_team_id.map(
        train_pdf.groupby("home_team_id").attendance.mean()
    )
    assert forecasts_pdf.pred_attendance.corr(mean_home_attendance) > 0.5


def test_selection_penalizes_overfitting_and_unstable_validation_error(spark):
    errors_by_model = {
        "steady": (11, 11, 11),
        "overfitted": (1, 10, 10),
        "swinging": (10, 2, 14),
    }
    split_dates = [
        (TRAIN, date(2025, 5, 1)),
        (VALID, date(2025, 6, 2)),
        (VALID, date(2025, 6, 9)),
    ]
    rows = [
        (n, model_name, split, game_date, 2025, 100 + n, float(100 + n - error))
        for model_name, errors in errors_by_model.items()
        for n, ((split, game_date), error) in enumerate(zip(split_dates, errors))
    ]
    rows.append((9, "steady", TEST, date(2025, 7, 1), 2025, 100, 1e6))
    ranking_df = selection.rank_for_production(
        create_df(spark, MODEL_PREDICTIONS, rows)
    )
    assert to_sorted_tuples(
        ranking_df, "model_name", "valid_rmse", "cautious_rmse", "selected"
    ) == [
        ("overfitted", 10.0, 19.0, False),
        ("steady", 11.0, 11.0, True),
        ("swinging", 10.0, 16.0, False),
    ]


def test_selected_model_is_recorded_in_metadata(spark, splits, models):
    output = TableFolder.scratch(spark)
    ranking_df = selection.select_model(
        [Forest.name, Ridge.name], splits, models, output
    )
    best, runner_up = to_sorted_tuples(
        ranking_df, "cautious_rmse", "model_name", "selected"
    )
    assert best[1:] == (output.notes["selected_model"], True) and not runner_up[2]


def test_publish_fails_when_selection_or_saved_model_is_missing(spark, splits, models):
    selection_folder = TableFolder.scratch(spark)
    warehouse = TableFolder.scratch(spark)
    with pytest.raises(FileNotFoundError, match="No model has been selected"):
        selection.publish_selected(splits, models, selection_folder, warehouse)
    selection_folder.note(selected_model="lost")
    with pytest.raises(FileNotFoundError):
        selection.publish_selected(splits, models, selection_folder, warehouse)
    assert warehouse.version == 0


def write_predictions_file(
    spark, path, rows, columns_ddl="pred_attendance double, lo95 double, hi95 double"
):
    create_df(spark, f"game_id long, {columns_ddl}", rows).write.parquet(str(path))
    return str(path)


def test_publish_creates_table_then_updates_matching_rows(spark, tmp_path):
    warehouse = TableFolder.scratch(spark)
    initial_path = write_predictions_file(
        spark, tmp_path / "a", [(1, 2.5, 1.5, 3.5), (2, 9.0, 8.0, 10.0)]
    )
    update_path = write_predictions_file(
        spark, tmp_path / "b", 2 * [(2, None, float("nan"), None)]
    )
    earlier_run_time = datetime(2025, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))

    forecasting.publish(initial_path, warehouse, NOON)
    forecasting.publish(update_path, warehouse, earlier_run_time)

    assert warehouse.notes["forecasts_written"] == 1
    forecasts_df = warehouse.read(FORECASTS)
    assert to_sorted_tuples(
        forecasts_df, "game_id", "run_ts_utc", *forecasting.FORECAST_VALUE_COLUMNS
    ) == [
        (1, NOON, 2, 2, 4),
        (2, datetime(2025, 1, 1), 0, 0, 0),
    ]


def test_publish_rejects_missing_or_invalid_predictions_file(spark, tmp_path):
    warehouse = TableFolder.scratch(spark)
    missing_columns_path = write_predictions_file(
        spark, tmp_path / "a", [(1, 2.0)], "pred_attendance double"
    )
    duplicate_keys_path = write_predictions_file(
        spark, tmp_path / "b", [(1, 2.0, 1.0, 3.0), (1, 5.0, 4.0, 6.0)]
    )
    with pytest.raises(FileNotFoundError):
        forecasting.publish(str(tmp_path / "none"), warehouse)
    with pytest.raises(ValueError, match="lo95, hi95"):
        forecasting.publish(missing_columns_path, warehouse)
    with pytest.raises(DuplicateKeyError):
        forecasting.publish(duplicate_keys_path, warehouse)
    assert not warehouse.has(FORECASTS)


def test_selection_keeps_only_columns_needed_for_ranking(
    spark, splits, models, monkeypatch
):
    original_rank = selection.rank_for_production
    columns = []

    def spy_rank(predictions_df):
        columns.extend(predictions_df.columns)
        return original_rank(predictions_df)

    monkeypatch.setattr(selection, "rank_for_production", spy_rank)
    selection.select_model([Ridge.name], splits, models, TableFolder.scratch(spark))

    assert columns == [
        "model_name",
        "split_name",
        "game_date",
        "attendance",
        "pred_attendance",
    ]


def test_train_models_fits_shared_encoding_once(spark, splits, monkeypatch):
    original_learn = FeatureEncoding.learn
    learn_calls = []
    folder = TableFolder.scratch(spark)
    monkeypatch.setattr(
        FeatureEncoding,
        "learn",
        lambda train_df: learn_calls.append(train_df) or original_learn(train_df),
    )

    train_models([Forest(trees=1, max_depth=1), Ridge(tolerance=0.5)], splits, folder)

    forest_encoding, ridge_encoding = (
        AttendanceModel.load(folder, learner.name).encoding
        for learner in (Forest, Ridge)
    )
    assert (
        len(learn_calls) == 1
        and to_sorted_tuples(forest_encoding.categories)
        == to_sorted_tuples(ridge_encoding.categories)
        != []
    )


def test_encoding_matches_ids_exactly_without_casting_to_string(spark, capsys):
    team_ids = [2**62, 2**62 + 1, 2**62 + 1, -3, None]
    rows = [
        dict(game_id=n, home_team_id=team_id, attendance=10)
        for n, team_id in enumerate(team_ids)
    ]
    games_df = create_file_backed_df(spark, FEATURES, rows)

    encoded_df = FeatureEncoding.learn(games_df).apply(games_df)

    assert list(to_pandas_by_game_id(encoded_df).home_team_id_index) == [1, 2, 2, 0, 2]
    encoded_df.explain()
    assert not re.search(r"_id#\d+L as string", capsys.readouterr().out)


def test_selection_scores_each_game_once_without_writing_predictions(
    spark, splits, models, monkeypatch
):
    original_predict = AttendanceModel.predict
    prediction_count = spark.sparkContext.accumulator(0)
    original_write = DataFrameWriter.parquet
    written_columns = []
    counting_udf = udf(
        lambda value: prediction_count.add(1) or value, "double"
    ).asNondeterministic()

    def spy_predict(model, games_df):
        return original_predict(model, games_df).withColumn(
            "pred_attendance", counting_udf("pred_attendance")
        )

    def spy_write(writer, path):
        original_write(writer, path)
        written_columns.extend(spark.read.parquet(path).columns)

    monkeypatch.setattr(AttendanceModel, "predict", spy_predict)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    selection.select_model([Ridge.name], splits, models, TableFolder.scratch(spark))

    split_sizes = splits.notes["split_sizes"]
    assert prediction_count.value == split_sizes[TRAIN] + split_sizes[VALID]
    assert "pred_attendance" not in written_columns
