"""Test report queries against hand-calculated values on two small synthetic warehouses."""

from datetime import date, timedelta
from math import sqrt

import pytest

from gatecast.plans.models import queries as models
from gatecast.plans.reports import queries, teams
from gatecast.plans.reports.views import ReportFilters
from tests.builders import (
    NOON,
    make_date_rows,
    create_df,
    to_sorted_tuples,
    write_tables,
)

MONDAY, SATURDAY, UNNAMED, NEXT_SATURDAY = (
    date(2025, 8, day) for day in (11, 16, 18, 23)
)
LAST_YEAR = date(2024, 6, 1)
VALID_INPUTS = ("Saturday", "Stronger", 78, 5.0, 1.0, True)


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    """The Owls win, lose, draw and win at home. The third dim_date row has null attributes."""
    date_rows = make_date_rows([MONDAY, SATURDAY, UNNAMED, NEXT_SATURDAY, LAST_YEAR])
    date_rows[2] = (2, UNNAMED)

    def override_input(index, value):
        return ("Owls", *VALID_INPUTS[:index], value, *VALID_INPUTS[index + 1 :])

    invalid_requests = [
        ("Idle",),
        *map(override_input, range(5), ["friday", None, 111, -0.1, 1.01]),
    ]
    return spark, write_tables(
        tmp_path_factory.mktemp("small"),
        dim_date=date_rows,
        dim_team=[(1, "Owls"), (2, "Moths"), (3, "Émus"), (4, "Idle")],
        dim_venue=[(1, "Oval")],
        fact_game=[
            *[(1, 0, 1, 2, 1, 1000, 1, 0), (2, 1, 1, 2, 1, 3000, 0, 1)],
            *[(3, 2, 1, 3, 1, 2000, 2, 2), (4, 3, 1, 3, 1, 4000, 1, 0)],
            *[(5, 4, 2, 1, 1, 500), (6, 3, 2, 1, 1), (7, 99, 1, 2, 1)],
            *[(8, 0, 99, 2, 1, 0), (9, 0, 2, 99, 1, 9), (10, 4, 2, 1, 99, 9)],
        ],
        fact_weather=[(1, 0, 0, 5), (2, 60, 0, 5), (3, 61, 2, 5), (4, 120, 0, 5)],
        fact_attendance_forecast=[
            *[
                (1, "m", NOON, "i", 900, 800, 1000),
                (2, "m", NOON, "i", 3200, 3100, 3300),
            ],
            *[
                (3, "m", NOON, "i", 2000, None, 2100),
                (4, "m", NOON, "i", 3700, 3200, 4000),
            ],
            *[
                (6, "m", NOON, "i", 600),
                (7, "m", NOON, "i", 9),
                (99, "m", NOON, "i", 9),
            ],
        ],
        scenarios=[
            (1, NOON, "Moths", *VALID_INPUTS),
            (
                2,
                NOON - timedelta(days=1),
                "Moths",
                "Monday",
                "Lower",
                20,
                0.0,
                0.0,
                None,
            ),
            *((10 + n, NOON, *request) for n, request in enumerate(invalid_requests)),
        ],
    )


@pytest.fixture(scope="module")
def tied(spark, tmp_path_factory):
    """Games tie on attendance and forecast. Team A plays the 13 other teams home and away."""
    matchups = [
        *((0, other) for other in range(13, 0, -1)),
        *((other, 0) for other in range(1, 14)),
    ]
    return spark, write_tables(
        tmp_path_factory.mktemp("tied"),
        dim_date=make_date_rows([MONDAY]),
        dim_team=list(enumerate("ABCDEFGHIJKLMN")),
        dim_venue=[(1, "Oval")],
        fact_game=[
            (n, 0, *matchup, 1, 1000, 0, 0) for n, matchup in enumerate(matchups)
        ],
        fact_attendance_forecast=[
            (n, "m", NOON, "i", 700 if n < 25 else None) for n in range(26)
        ],
    )


def assert_rows_approx_equal(df, columns: str, *expected: tuple) -> None:
    actual = to_sorted_tuples(df, *columns.split())
    assert actual == [pytest.approx(row) for row in expected]


def test_base_view_and_home_team_list(small):
    assert_rows_approx_equal(
        queries.base_view(*small),
        "game_id away_team indoor_flag weekend_flag month home_win_pct_10 away_win_pct_10",
        (1, "Moths", False, False, 8, None, None),
        (2, "Moths", False, True, 8, 1.0, 0.0),
        (3, "Émus", False, None, 8, 0.5, None),
        (4, "Émus", False, True, 8, 0.333, 0.0),
        (5, "Owls", False, None, None, None, None),
    )
    assert_rows_approx_equal(
        queries.home_team_list(*small),
        "list_position home_team",
        (1, "Moths"),
        (2, "Owls"),
    )


def test_forecast_view(small):
    assert_rows_approx_equal(
        queries.forecast_view(*small),
        "game_id home_team attendance temperature_f day_of_week",
        *[(1, "Owls", 1000, 0, "Monday"), (2, "Owls", 3000, 60, "Saturday")],
        *[(3, "Owls", 2000, 61, None), (4, "Owls", 4000, 120, "Saturday")],
        (6, "Moths", None, None, None),
    )


def test_audit_reports_each_exclusion_reason(small):
    assert_rows_approx_equal(
        queries.excluded_games_audit(*small),
        "game_id view_reason feature_reason",
        *[(5, None, "out_of_range"), (6, "no_attendance", "no_attendance")],
        *[(7, "no_date", "no_date"), (8, "no_home_team", "no_attendance")],
        *[(9, "no_away_team", "no_score"), (10, "no_venue", "out_of_range")],
    )


def test_risk_flags_with_demand_thresholds_of_780_and_3400(small):
    assert_rows_approx_equal(
        queries.forecast_risk_flags(*small),
        "game_id interval_width demand_flag forecast_flag",
        *[(1, 200, "Normal", "Weather Risk"), (2, 200, "Normal", "Monitor")],
        *[(3, None, "Normal", "Weather Risk"), (4, 800, "High Demand", "High Crowd")],
        (6, None, "Low Demand", "Monitor"),
    )
    expected_counts = [(1, "Monitor", 2), (2, "Weather Risk", 2), (3, "High Crowd", 1)]
    assert_rows_approx_equal(
        queries.forecast_flag_counts(*small),
        "flag_rank forecast_flag games",
        *expected_counts,
    )


def test_demand_thresholds_are_computed_after_filtering(small):
    flagged_df = queries.forecast_flags_filtered(
        *small, ReportFilters("Owls", temperature_f=(0, 61))
    )
    assert_rows_approx_equal(
        flagged_df,
        "game_id demand_flag",
        (1, "Low Demand"),
        (2, "High Demand"),
        (3, "Normal"),
    )


def test_executive_report_and_priority_lists(small):
    kpi_columns = "games avg_pred_attendance max_pred_attendance avg_interval_width"
    assert_rows_approx_equal(
        queries.executive_forecast_report(*small), kpi_columns, (5, 2080, 3700, 400)
    )
    assert_rows_approx_equal(
        queries.priority_games(*small), "priority_rank game_id", (1, 4), (2, 3), (3, 1)
    )
    assert_rows_approx_equal(
        queries.priority_cards(*small), "card_rank game_id", (1, 4), (2, 3), (3, 1)
    )


def test_low_demand_takes_precedence_when_thresholds_are_equal(tied):
    counts_df = (
        queries.forecast_risk_flags(*tied)
        .groupBy("demand_flag", "forecast_flag")
        .count()
    )
    assert to_sorted_tuples(counts_df) == [
        ("Low Demand", "Monitor", 25),
        ("Normal", "Monitor", 1),
    ]


def test_priority_lists_truncate_ties_and_fall_back_without_candidates(tied):
    assert_rows_approx_equal(
        queries.priority_games(*tied), "priority_rank game_id", *enumerate(range(12), 1)
    )
    assert_rows_approx_equal(
        queries.priority_cards(*tied), "card_rank game_id", *enumerate(range(5), 1)
    )
    expected_ranks = [
        *((n, n + 1) for n in range(12)),
        *((n, 1) for n in range(13, 26)),
    ]
    assert_rows_approx_equal(
        queries.team_priority_games(*tied), "game_id priority_rank", *expected_ranks
    )


def test_tied_teams_are_ranked_by_name(tied):
    top_teams_df = queries.top_teams_by_attendance(*tied)
    assert_rows_approx_equal(
        top_teams_df, "team_rank home_team", *enumerate("ABCDEFGHIJKL", 1)
    )
    opponents_df = queries.team_top_opponents(*tied).filter("home_team = 'A'")
    assert_rows_approx_equal(
        opponents_df, "opponent_rank away_team", *enumerate("BCDEFGHIJK", 1)
    )


def test_attendance_driver_reports(small):
    assert to_sorted_tuples(queries.driver_kpis(*small)) == [
        pytest.approx((5, 2100, 60.25, 0.611))
    ]
    assert_rows_approx_equal(
        queries.top_teams_by_attendance(*small),
        "team_rank home_team games avg_attendance std_attendance",
        *[(1, "Owls", 4, 2500, sqrt(5e6 / 3)), (2, "Moths", 1, 500, None)],
    )
    expected_heatmap = [("Monday", 1000, None), ("Saturday", 3500, None)]
    assert_rows_approx_equal(
        queries.weekday_team_heatmap(*small),
        "day_of_week team_1 team_2",
        *expected_heatmap,
    )
    assert_rows_approx_equal(
        queries.attendance_drivers_report(*small),
        "top_team weekday_avg weekend_avg weekend_lift strongest_driver strongest_correlation",
        ("Owls", 1000, 3500, 2500, "temperature_f", 179.5 / sqrt(7200.75 * 5)),
    )


def test_trend_lines_exclude_games_with_null_weekend_flag(small):
    assert_rows_approx_equal(
        queries.attendance_trend_lines(*small),
        "driver game_type games slope intercept r2",
        ("home_win_pct_10", "Weekend", 2, -1000 / 0.667, 3000 + 1000 / 0.667, 1),
        ("temperature_f", "Weekday", 1, None, None, None),
        ("temperature_f", "Weekend", 2, 1000 / 60, 2000, 1),
    )


def test_weather_extremes(small):
    assert_rows_approx_equal(
        queries.weather_extremes_effect(*small),
        "weather_kind games avg_baseline avg_relative_attendance",
        *[("cold", 1, 2500, 0.4), ("extreme", 3, 2500, 2.8 / 3), ("hot", 1, 2500, 1.6)],
        *[("ordinary", 1, 2500, 1.2), ("unknown", 1, 500, 1.0), ("wet", 1, 2500, 0.8)],
    )


def test_team_profiles(small):
    assert_rows_approx_equal(
        queries.team_profile_report(*small),
        "home_team games q25_attendance median_attendance q75_attendance weekend_lift",
        *[("Moths", 1, 500, 500, 500, None), ("Owls", 4, 1750, 2500, 3250, 2500)],
    )
    assert_rows_approx_equal(
        queries.forecast_team_profile(*small),
        "home_team forecasts with_attendance median_attendance weekend_avg weekday_avg",
        *[("Moths", 1, 0, None, None, None), ("Owls", 2, 2, 2500, 3000, None)],
    )
    assert_rows_approx_equal(
        queries.team_weekday_stats(*small),
        "day_rank day_of_week games median_attendance",
        *[(1, "Saturday", 2, 3500), (2, "Monday", 1, 1000)],
    )
    assert_rows_approx_equal(
        queries.team_driver_correlations(*small).filter("home_team = 'Owls'"),
        "driver pairs correlation",
        ("away_win_pct_10", 2, None),
        ("home_win_pct_10", 3, -0.167 / sqrt(0.240926 * 2)),
        ("precipitation_mm", 4, -1 / sqrt(3 * 5)),
        ("temperature_f", 4, 179.5 / sqrt(7200.75 * 5)),
        ("wind_kmh", 4, None),
    )


def test_buckets_include_upper_bound_only(spark, small):
    by_temperature = [("60-70", 2000), ("90+", 4000), ("<60", 3000)]
    assert_rows_approx_equal(
        queries.team_temperature_buckets(*small),
        "temp_bucket avg_attendance",
        *by_temperature,
    )
    assert_rows_approx_equal(
        queries.team_form_buckets(*small),
        "win_bucket games",
        ("Below Avg", 2),
        ("High", 1),
    )

    boundary_rows = [
        ("Owls", 0.0, 1),
        ("Owls", 0.3, 2),
        ("Owls", 0.301, 3),
        ("Owls", 0.7, 4),
    ]
    games_df = create_df(
        spark, "home_team string, home_win_pct_10 double, attendance int", boundary_rows
    )
    by_form = [(2, "Low"), (3, "Below Avg"), (4, "Above Avg")]
    assert_rows_approx_equal(
        teams.form_buckets(games_df), "avg_attendance win_bucket", *by_form
    )


def test_team_without_weather_or_form_gets_default_baselines(small):
    assert_rows_approx_equal(
        queries.scenario_team_baselines(*small),
        "home_team avg_attendance mean_abs_deviation avg_temp_f avg_precipitation_mm avg_win_pct",
        *[("Moths", 500, 0, 68, 0, 0.5), ("Owls", 2500, 1000, 60.25, 0.5, 0.611)],
    )


def test_scenario_effects_and_latest_projection(small):
    effects = {
        1: [0, 0.09, 0.05, 0.05, -0.06, 0.1, 0.06],
        2: [0, -0.06, -0.04, -0.24, 0, -0.1, 0],
    }
    expected = [
        (scenario_id, *factor)
        for scenario_id, values in effects.items()
        for factor in enumerate(values, 1)
    ]
    assert_rows_approx_equal(
        queries.scenario_effects(*small), "scenario_id factor_no effect", *expected
    )
    history_df = queries.scenario_history(*small)
    assert_rows_approx_equal(
        history_df, "game_id game_no scenario_id scenario_line", (5, 1, 1, 500 * 1.29)
    )


def test_invalid_scenarios_report_each_rejection_reason(small):
    input_columns = [
        "day_of_week",
        "opponent_strength",
        "temp_f",
        "precipitation_mm",
        "home_win_pct_10",
    ]
    reasons = ["unknown_team", *(f"bad_{name}" for name in input_columns)]
    assert_rows_approx_equal(
        queries.scenario_rejects(*small), "scenario_id reason", *enumerate(reasons, 10)
    )


def test_published_forecast_accuracy_and_bias(small):
    assert_rows_approx_equal(
        models.forecast_accuracy_by_team(*small),
        "home_team games mean_residual mae rmse coverage",
        ("Owls", 4, 50, 150, sqrt(140_000 / 4), 2 / 3),
    )
    assert_rows_approx_equal(
        models.forecast_bias_by_demand(*small),
        "demand_band games mean_residual under_share",
        *[
            ("High Demand", 1, 300, 1),
            ("Low Demand", 1, 100, 1),
            ("Normal", 2, -100, 0),
        ],
    )


def test_group_mean_baseline_forecast(spark, tmp_path):
    train = [*14 * [(1, 100)], *7 * [(2, 400)]]
    validation = [(1, 100), (1, 110), (2, 380), (2, 520)]
    test = [(1, 5), (2, 5), *3 * [(3, 5)]]
    samples = enumerate(train + validation + test)
    games = [
        (game_id, 0, team_id, 9, 1, attendance, 0, 0)
        for game_id, (team_id, attendance) in samples
    ]
    warehouse_dir = write_tables(
        tmp_path, dim_date=make_date_rows([MONDAY]), fact_game=games
    )

    # Absolute validation errors are 0, 10, 20 and 120, so the prediction interval half-width is 105.
    assert_rows_approx_equal(
        models.group_mean_forecasts(spark, warehouse_dir).filter("game_id < 28"),
        "game_id basis pred_attendance lo95 hi95",
        *[(25, "team_day", 100, 0, 205), (26, "team_day", 400, 295, 505)],
        (27, "overall", 200, 95, 305),
    )
