"""End-to-end tests for model training queries on a synthetic league with known attendance patterns."""

import random
import shutil
import threading
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from gatecast import definitions
from gatecast.plans.models import backtest, chain, queries
from gatecast.plans.models.forecasting import PUBLISHED_MODEL
from gatecast.plans.models.learners import Forest, Ridge
from gatecast.sources.folders import TableFolder
from gatecast.sources.schemas import FACT_GAME, FEED_DOCS, FORECASTS
from tests.builders import (
    NOON,
    make_date_rows,
    make_schedule_entry,
    make_feed_doc,
    make_schedule_doc,
    to_sorted_tuples,
    weather,
    write_parquet_file,
    write_tables,
)
from tests.comparing import to_pandas_by_game_id, rmse, run_sql

SMALL_FOREST = Forest(trees=20, max_depth=6)
NOISE = 200
OTHER_FORECASTS = [
    (0, PUBLISHED_MODEL, NOON, "m", 1, 1, 1),
    (999, "ridge", NOON, "m", 1, 1, 1),
]


def compute_baseline_attendance(team_id, game_date):
    return 3000 * team_id + 2000 * (game_date.weekday() >= 5)


@pytest.fixture(scope="module")
def league(tmp_path_factory):
    """Write 1,000 games with missing weather, a null day name and an away team unseen in training."""
    rng = random.Random(11)
    dates = [date(2025, 4, 1) + timedelta(days=n) for n in range(100)]
    games = []
    for n in range(1000):
        home_id, away_id = rng.sample(range(1, 7), 2)
        away_id = 77 if n > 700 and rng.random() < 0.1 else away_id
        attendance = round(
            rng.gauss(compute_baseline_attendance(home_id, dates[n // 10]), NOISE)
        )
        games.append(
            (
                n,
                n // 10,
                home_id,
                away_id,
                home_id,
                attendance,
                rng.randrange(3),
                1,
                NOON,
            )
        )
    saturday = "2025-10-25T18:00:00Z"
    monday = "2025-10-27T18:00:00Z"
    schedule_entries = [
        *[
            make_schedule_entry(2001, saturday, "T6", "T1", (6, "V6")),
            make_schedule_entry(2002, monday, "T1", "T6", (1, "V1")),
        ],
        *[
            make_schedule_entry(2003, monday, "New", "Newer"),
            make_schedule_entry(2004, monday, "Newer", "New"),
        ],
        make_schedule_entry(2005, "2025-09-01T18:00:00Z", "T2", "T3", (2, "V2")),
        make_schedule_entry(2006, "2025-09-02T18:00:00Z", "T3", "T2", (3, "V3")),
    ]
    return write_tables(
        tmp_path_factory.mktemp("league"),
        fact_game=games,
        fact_weather=[
            (n, rng.choice([None, 50, 70]), 0, None) for n in range(0, 1000, 2)
        ],
        dim_date=[(0, dates[0]), *make_date_rows(dates)[1:]],
        dim_team=[(n, f"T{n}") for n in range(1, 7)],
        dim_venue=[(n, f"V{n}", None, None, None, float(n), 0.0) for n in range(1, 7)],
        schedule_docs=[make_schedule_doc(1, *schedule_entries)],
        feed_docs=[make_feed_doc(1, 2005, attendance=6000)],
        weather_docs=[
            weather(
                1, {"2025-10-25T18:00": -20.0}, place=(6.0, 0.0), precipitation=[0.5]
            ),
            weather(2, {"2025-10-27T15:00": -20.0}, place=(1.0, 0.0)),
        ],
        fact_attendance_forecast=OTHER_FORECASTS,
    )


@pytest.fixture(scope="module")
def splits(league):
    games_pdf = run_sql(definitions.sql("export_time_splits"), league).to_pandas()
    return dict(list(games_pdf.set_index("game_id").sort_index().groupby("split_name")))


@pytest.mark.parametrize(
    "query, settings",
    [(queries.train_forest, [SMALL_FOREST]), (queries.train_ridge, [])],
)
def test_validation_rmse_is_close_to_noise_level(
    spark, league, splits, query, settings
):
    predictions_pdf = to_pandas_by_game_id(query(spark, league, *settings))
    assert predictions_pdf.attendance.equals(splits["valid"].attendance)
    assert (
        rmse(predictions_pdf.attendance, predictions_pdf.pred_attendance) < 1.5 * NOISE
    )


def test_holdout_labels_do_not_leak_into_forest(spark, league, tmp_path):
    modified_dir = shutil.copytree(league, tmp_path / "altered")
    games_pdf = pd.read_parquet(modified_dir / "fact_game.parquet")
    games_pdf.loc[games_pdf.game_id >= 700, "attendance"] = 99_999
    write_parquet_file(
        modified_dir / "fact_game.parquet", FACT_GAME, games_pdf.to_dict("records")
    )

    baseline_pdf, modified_pdf = (
        to_pandas_by_game_id(queries.train_forest(spark, input_dir, SMALL_FOREST))
        for input_dir in (league, modified_dir)
    )

    assert (modified_pdf.attendance == 99_999).all()
    assert modified_pdf.pred_attendance.equals(baseline_pdf.pred_attendance)


def test_both_models_are_evaluated(spark, league):
    rows = queries.evaluate_saved_models(spark, league, SMALL_FOREST).collect()
    assert sorted(row[:3] for row in rows) == [
        ("random_forest", 150, 150),
        ("ridge", 150, 150),
    ]
    for row in rows:
        assert row.test_mae <= row.test_rmse < 1.5 * NOISE
        assert row.test_r2 > 0.99 and row.test_coverage > 0.88


def test_only_top_ranked_model_is_selected(spark, league):
    ranking_df = queries.select_stable_model(spark, league, SMALL_FOREST)
    assert [
        row[1] for row in to_sorted_tuples(ranking_df, "cautious_rmse", "selected")
    ] == [True, False]


def test_selected_model_is_published(spark, league, splits):
    published_pdf = to_pandas_by_game_id(
        queries.publish_selected_model(spark, league, forest=Forest(2, max_depth=1))
    )
    assert published_pdf.attendance.equals(splits["test"].attendance)
    assert set(zip(published_pdf.model_name, published_pdf.action)) == {
        ("ridge_v1_conformal", "inserted")
    }
    assert rmse(published_pdf.attendance, published_pdf.pred_attendance) < 1.5 * NOISE
    assert (
        published_pdf.attendance.between(published_pdf.lo95, published_pdf.hi95).mean()
        > 0.88
    )


def test_backtest_trains_on_prior_months_and_skips_months_with_insufficient_history(
    spark, league, tmp_path
):
    forecasts_df = queries.backtest_by_month(
        spark, league, date(2025, 4, 9), SMALL_FOREST, tmp_path
    )

    output = TableFolder(spark, tmp_path)
    assert output.notes["skipped_months"] == ["2025-04-01", "2025-05-01"]
    fold_sizes_df = forecasts_df.groupBy(
        "test_month", "train_games", "valid_games"
    ).count()
    assert to_sorted_tuples(fold_sizes_df) == [
        (date(2025, 6, 1), 300, 310, 300),
        (date(2025, 7, 1), 610, 300, 90),
    ]
    for metrics in output.read("backtest_months").collect():
        assert metrics.rmse < 2 * NOISE < metrics.q95 * 1.2 and metrics.coverage > 0.88


def test_backtest_runs_months_in_parallel(spark, league, monkeypatch):
    barrier = threading.Barrier(2, timeout=30)

    def stub_forecast(*_):
        barrier.wait()
        return spark.createDataFrame([], backtest.BACKTEST_FORECASTS.schema)

    monkeypatch.setattr(backtest, "_forecast", stub_forecast)
    assert queries.backtest_by_month(spark, league, date(2025, 6, 1)).isEmpty()


def test_permutation_importance_identifies_predictive_features(spark, league):
    importance_df = queries.forest_input_importance(spark, league, SMALL_FOREST)
    home_row, calendar_row, *other_rows = importance_df.orderBy(
        "importance_rank"
    ).collect()
    assert (home_row.input_group, calendar_row.input_group, len(other_rows)) == (
        "home",
        "calendar",
        3,
    )
    assert home_row.valid_games == 150 and home_row.valid_rmse < 1.5 * NOISE
    # The RMS difference of two independent attendance values is sqrt(2) times the standard deviation.
    assert home_row.shuffled_rmse == pytest.approx(
        2**0.5 * 3000 * np.std(range(6)), rel=0.15
    )
    assert calendar_row.rmse_rise > 500 and all(
        abs(row.rmse_rise) < 50 for row in other_rows
    )


def test_prediction_intervals_cover_test_split(spark, league, splits):
    forecasts_pdf = to_pandas_by_game_id(
        queries.forest_test_forecasts(spark, league, SMALL_FOREST)
    )
    assert forecasts_pdf.away_team_id.equals(splits["test"].away_team_id)
    assert (
        forecasts_pdf.attendance.between(forecasts_pdf.lo95, forecasts_pdf.hi95).mean()
        > 0.88
    )
    assert np.ptp(forecasts_pdf.hi95 - forecasts_pdf.pred_attendance) < 1e-6


def test_upcoming_forecasts_match_baseline_attendance_and_handle_unseen_teams(
    spark, league, splits
):
    forecasts_df = queries.forecast_upcoming_games(spark, league, forest=SMALL_FOREST)
    predictions = to_pandas_by_game_id(forecasts_df).pred_attendance
    train_attendance = splits["train"].attendance
    assert list(predictions.index) == [2001, 2002, 2003, 2004]
    assert [predictions[2001], predictions[2002]] == pytest.approx(
        [20_000, 3_000], abs=2 * NOISE
    )
    assert (
        train_attendance.min()
        <= predictions[2003]
        == predictions[2004]
        <= train_attendance.max()
    )


def test_upcoming_games_are_flagged_and_ranked(spark, league, tmp_path):
    report_df = queries.upcoming_games_report(
        spark, league, forest=SMALL_FOREST, output_dir=tmp_path
    )

    weather_columns = ["game_id", "temperature_f", "precipitation_mm"]
    assert to_sorted_tuples(
        report_df, *weather_columns, "forecast_flag", "priority_rank", "card_rank"
    ) == [
        (2001, -4, 0, "High Crowd", 1, 1),
        (2002, -4, None, "Weather Risk", 2, 2),
        (2003, None, None, "Monitor", None, None),
        (2004, None, None, "Monitor", None, None),
    ]
    assert TableFolder(spark, tmp_path).read("forecast_headline").first().games == 4


def test_report_logs_when_no_games_are_scheduled(spark, league, caplog):
    assert queries.upcoming_games_report(
        spark, league, date(2030, 1, 1), Forest(2, 1)
    ).isEmpty()
    assert "No games are scheduled" in caplog.text


def test_completed_pipeline_reruns_when_new_document_arrives(spark, league, tmp_path):
    tables = TableFolder(spark, shutil.copytree(league, tmp_path / "tables"))
    work_folder = TableFolder(spark, tmp_path / "work")
    settings = chain.PipelineSettings(
        forest=Forest(2, max_depth=1), rival=Ridge(tolerance=0.01)
    )

    def run_and_get_version() -> int:
        chain.run_pipeline(tables, tables, work_folder, NOON, settings)
        return tables.version

    assert run_and_get_version() == run_and_get_version()
    write_parquet_file(
        tmp_path / "tables" / "feed_docs.parquet",
        FEED_DOCS,
        [make_feed_doc(2, 2006, 9000)],
    )
    run_and_get_version()

    [published_row] = tables.read(FORECASTS).where("game_id = 2006").collect()
    assert published_row.model_name == "ridge_v1_conformal"


def test_pipeline_stops_at_and_resumes_from_failed_stage(
    spark, league, tmp_path, monkeypatch
):
    def run_pipeline(run_time):
        return queries.documents_to_forecasts(
            spark, league, run_time, SMALL_FOREST, str(tmp_path)
        )

    def fail_stage(*_):
        raise OSError("cluster lost")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="cluster lost"):
        patch.setattr(chain, "train_model", fail_stage)
        run_pipeline(queries.RUN_TIME)
    assert TableFolder(spark, tmp_path).notes["finished"] == [
        "load",
        "features",
        "split",
    ]
    assert not TableFolder(spark, tmp_path / "warehouse").has(FORECASTS)

    for finished_stage in ("load_documents", "rebuild_features", "export_splits"):
        monkeypatch.setattr(chain, finished_stage, fail_stage)
    forecasts_pdf = to_pandas_by_game_id(run_pipeline(None))

    assert list(forecasts_pdf.index) == [*range(850, 1000), 2005]
    assert (forecasts_pdf.run_ts_utc == queries.RUN_TIME).all()
    assert rmse(forecasts_pdf.attendance, forecasts_pdf.pred_attendance) < 1.5 * NOISE
    assert (
        forecasts_pdf.attendance.between(forecasts_pdf.lo95, forecasts_pdf.hi95).mean()
        > 0.88
    )
    stored_rows = to_sorted_tuples(
        TableFolder(spark, tmp_path / "warehouse").read(FORECASTS)
    )
    assert [row for row in stored_rows if row[2] == NOON] == OTHER_FORECASTS


def test_upcoming_features_are_built_in_parallel_with_training(
    spark, league, monkeypatch
):
    barrier = threading.Barrier(2, timeout=20)

    def wait_then_raise(*_):
        barrier.wait()
        raise InterruptedError

    monkeypatch.setattr(queries, "_trained", wait_then_raise)
    monkeypatch.setattr(queries.upcoming, "upcoming_features", wait_then_raise)
    with pytest.raises(InterruptedError):
        queries.forecast_upcoming_games(spark, league)
