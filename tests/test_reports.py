from datetime import date
from math import ceil, floor

import pytest
from pyspark.sql.functions import col, lit

from gatecast import definitions
from gatecast.plans.features.table import rebuild_features
from gatecast.plans.models.queries import approx_conformal_half_width
from gatecast.plans.reports import drivers, queries, risk, teams
from gatecast.plans.reports.views import ReportFilters, Views
from gatecast.sources.folders import TableFolder
from tests.builders import create_df, to_sorted_tuples, write_tables
from tests.comparing import assert_same_rows, run_sql

REPORT_SECTIONS = {
    queries.executive_forecast_report: [
        "forecast_daily_trend",
        "forecast_flag_counts",
        "priority_games",
        "priority_cards",
    ],
    queries.attendance_drivers_report: [
        "driver_kpis",
        "top_teams_by_attendance",
        "weekday_team_heatmap",
        "attendance_trend_lines",
        "correlation_matrix",
    ],
    queries.team_profile_report: [
        "team_weekday_stats",
        "team_top_opponents",
        "team_driver_correlations",
        "team_temperature_buckets",
        "team_form_buckets",
    ],
    queries.score_scenarios: ["scenario_effects", "scenario_rejects"],
}


def test_empty_filter_result_is_logged_without_raising(
    spark, data_dir, tmp_path, caplog
):
    no_match_filters = ReportFilters(home_team="Nobody")
    headline_df = queries.executive_forecast_report(spark, data_dir, no_match_filters)
    takeaways_df = queries.attendance_drivers_report(
        spark, data_dir, no_match_filters, str(tmp_path)
    )

    assert to_sorted_tuples(headline_df) == [(0, None, None, None, None)]
    assert to_sorted_tuples(takeaways_df) == [7 * (None,)]
    matrix_df = TableFolder(spark, tmp_path).read("correlation_matrix")
    assert to_sorted_tuples(matrix_df, "pairs", "correlation") == 36 * [(0, None)]
    assert queries.team_profile_report(spark, data_dir, no_match_filters).isEmpty()
    assert queries.forecast_team_profile(spark, data_dir, no_match_filters).isEmpty()
    assert "No forecasts match" in caplog.text and "No games match" in caplog.text


def test_base_view_with_stored_form_matches_reference_sql(spark, data_dir):
    warehouse = TableFolder.scratch(spark, seed=TableFolder(spark, data_dir))
    rebuild_features(warehouse, warehouse)
    games_df = Views(warehouse, stored_form=True).games()
    assert_same_rows(games_df, run_sql(definitions.sql("base_view"), data_dir))


def test_filter_bounds_without_games(spark, tmp_path):
    bounds_df = queries.filter_bounds(spark, write_tables(tmp_path))
    assert to_sorted_tuples(bounds_df) == [
        (name, None, None, 0.0, 40.0) for name in ("base", "forecast")
    ]


@pytest.mark.parametrize(
    "selection, expected",
    [
        (ReportFilters(), [1, 2, 3]),
        (ReportFilters(home_team="All Teams"), [1, 2, 3]),
        (ReportFilters(home_team="Owls"), [1]),
        (ReportFilters(start=date(2025, 5, 2)), [2, 3]),
        (ReportFilters(end=date(2025, 5, 2)), [1, 2]),
        (ReportFilters(weekend_only=True), [1]),
        (ReportFilters(indoor_only=True), [2]),
        (ReportFilters(temperature_f=(40, 50)), [1, 3]),
    ],
)
def test_filters(spark, selection, expected):
    view_df = create_df(
        spark,
        "id int, home_team string, game_date date, weekend_flag boolean, indoor_flag boolean,"
        " temperature_f int",
        [
            (1, "Owls", date(2025, 5, 1), True, False, 50),
            (2, "owls", date(2025, 5, 2), False, True, 51),
            (3, "Moths", date(2025, 5, 3), None, False, None),
        ],
    )
    assert [row[0] for row in to_sorted_tuples(selection.apply(view_df))] == expected


def test_weather_risk_with_default_and_custom_thresholds(spark):
    cases = [
        (1, 70, True, True, False),
        (0, 10, False, True, True),
        (None, 10, None, True, True),
        (0, 10, True, False, False),
        (0, 11, False, False, True),
        (None, None, None, False, False),
    ]
    schema = "precipitation_mm int, temperature_f int, weekend_flag boolean, a boolean, b boolean"
    checks_df = create_df(spark, schema, cases).select(
        risk.WeatherRiskThresholds().applies() == col("a"),
        risk.WeatherRiskThresholds(5, 50).applies() == col("b"),
    )
    assert [tuple(row) for row in checks_df.collect()] == len(cases) * [(True, True)]


def test_constant_float_column_has_null_correlation_across_partitions(spark):
    games_df = spark.range(0, 1000, numPartitions=7).select(
        "id", lit(0.1).alias("flat")
    )
    assert to_sorted_tuples(drivers.correlations(games_df, ["id", "flat"])) == [
        ("flat", "flat", 1000, None),
        ("flat", "id", 1000, None),
        ("id", "flat", 1000, None),
        ("id", "id", 1000, pytest.approx(1.0)),
    ]


def assert_within_rank_error(actual, values, probability, relative_error):
    values, count = sorted(values), len(values)
    min_rank = floor((probability - relative_error) * count)
    max_rank = ceil((probability + relative_error) * count) + 1
    assert values[max(min_rank, 1) - 1] <= actual <= values[min(max_rank, count) - 1]


def test_approx_quartiles_of_small_groups_are_within_rank_error(spark, awkward_dir):
    games_by_team = (
        run_sql(definitions.sql("base_view"), awkward_dir)
        .to_pandas()
        .groupby("home_team")
    )
    rows = queries.approx_team_quartiles(spark, awkward_dir).collect()
    assert len(rows) == games_by_team.ngroups
    for row in rows:
        values = games_by_team.get_group(row.home_team).attendance
        assert (row.games, row.min_attendance) == (len(values), values.min())
        for name, probability in teams.QUARTILES.items():
            assert_within_rank_error(row[name], values, probability, 0.005)


def test_approx_conformal_half_widths_are_within_rank_error(spark, awkward_dir):
    residuals_pdf = run_sql(
        definitions.sql("validation_residuals"), awkward_dir
    ).to_pandas()
    errors_by_model = (
        residuals_pdf.residual.abs().dropna().groupby(residuals_pdf.model_name)
    )
    rows = approx_conformal_half_width(spark, awkward_dir).collect()
    assert {
        row.model_name: row.valid_games for row in rows
    } == errors_by_model.size().to_dict()
    for row in rows:
        assert_within_rank_error(
            row.q95, errors_by_model.get_group(row.model_name), 0.95, 0.001
        )


def test_approx_demand_flags_are_consistent_with_thresholds(spark, awkward_dir):
    pdf = queries.approx_demand_flags(spark, awkward_dir).toArrow().to_pandas()
    [low], [high] = pdf.low_threshold.unique(), pdf.high_threshold.unique()
    assert_within_rank_error(low, pdf.pred_attendance.dropna(), 0.15, 0.001)
    assert_within_rank_error(high, pdf.pred_attendance.dropna(), 0.85, 0.001)
    assert ((pdf.demand_flag == "Low Demand") == (pdf.pred_attendance <= low)).all()
    assert ((pdf.demand_flag == "High Demand") == (pdf.pred_attendance >= high)).all()


def test_approx_thresholds_are_within_rank_error_after_sketch_compression(spark):
    forecasts_df = spark.range(400_000).select(
        (col("id") * col("id")).alias("pred_attendance")
    )
    row = risk.with_approximate_demand(forecasts_df.repartition(8)).first()
    for name, probability in risk.DEMAND_QUANTILES.items():
        assert_within_rank_error(
            row[name], [n * n for n in range(400_000)], probability, 0.001
        )
