"""Query entry points for the reports and their individual tables, computed from one data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gatecast.plans.reports import (
    drivers,
    executive,
    extremes,
    risk,
    scenarios,
    teams,
    views,
)
from gatecast.plans.reports.views import ALL_TEAMS, ReportFilters, Views
from gatecast.sources.folders import TableFolder
from gatecast.sources.schemas import SCENARIOS
from gatecast.sources.scratch import materialize

# Default filters for the filtered queries.
MILD_INDOOR_WEEKENDS = ReportFilters(
    home_team=ALL_TEAMS,
    start=date(2025, 4, 15),
    end=date(2025, 10, 12),
    weekend_only=True,
    indoor_only=True,
    temperature_f=(50, 80),
)
ONE_TEAM_LATE_SEASON = ReportFilters(
    home_team="Quillhaven Lamplighters",
    start=date(2025, 8, 5),
    end=date(2025, 10, 10),
    temperature_f=(0, 80),
)
PAST_YEAR_OF_FORECASTS = ReportFilters(
    start=date(2024, 10, 1), end=date(2025, 10, 10), temperature_f=(20, 100)
)


def base_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games with non-null attendance, joined to date, teams, venue, weather and form."""
    return _create_views(spark, data_dir).games()


def base_view_filtered(
    spark: SparkSession, data_dir: str, selection: ReportFilters = MILD_INDOOR_WEEKENDS
) -> DataFrame:
    """Return the filtered base view. Form is still computed from the unfiltered history."""
    return selection.apply(base_view(spark, data_dir))


def forecast_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published forecasts joined to their game, teams, venue, weather and form."""
    return _create_views(spark, data_dir).forecasts()


def filter_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and temperature filter bounds for the base and forecast views."""
    report_views = _create_views(spark, data_dir)
    views_by_name = {
        "base": report_views.games(form=False),
        "forecast": report_views.forecasts(form=False),
    }
    base_bounds, forecast_bounds = (
        views.get_filter_bounds(view).select(lit(name).alias("view_name"), "*")
        for name, view in views_by_name.items()
    )
    return base_bounds.unionByName(forecast_bounds)


def home_team_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team filter options with their sort positions."""
    return views.home_teams(
        _create_views(spark, data_dir).games(weather=False, form=False)
    )


def excluded_games_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored games excluded from reports or models, with the exclusion reasons."""
    return views.excluded_games(TableFolder(spark, data_dir))


def executive_forecast_report(
    spark: SparkSession,
    data_dir: str,
    selection: ReportFilters = ReportFilters(),
    output_dir: str | None = None,
) -> DataFrame:
    """Write the executive forecast report and return its KPIs."""
    output = TableFolder.output(spark, output_dir)
    return executive.write_executive_report(
        _create_views(spark, data_dir), output, selection
    )


def forecast_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean forecast and prediction interval for each game date."""
    return executive.daily_trend(
        _create_views(spark, data_dir).forecasts(weather=False, form=False)
    )


def forecast_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all forecasts with their weather risk and demand flags."""
    return forecast_flags_filtered(spark, data_dir, ReportFilters())


def forecast_flags_filtered(
    spark: SparkSession, data_dir: str, selection: ReportFilters = ONE_TEAM_LATE_SEASON
) -> DataFrame:
    """Return flags for the filtered forecasts, with demand thresholds computed after filtering."""
    flagged = _build_flagged_forecasts(spark, data_dir, selection)
    return flagged.select(
        "game_id", "model_name", "pred_attendance", *risk.FLAG_COLUMNS
    )


def forecast_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count forecasts by flag."""
    return risk.flag_counts(_build_flagged_forecasts(spark, data_dir))


def priority_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve highest-priority forecasts."""
    return risk.priority_list(_build_flagged_forecasts(spark, data_dir))


def priority_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five flagged forecasts by predicted attendance."""
    return risk.summary_cards(_build_flagged_forecasts(spark, data_dir))


def team_priority_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a priority list for each home team, using per-team demand thresholds."""
    return risk.priority_list(
        _build_flagged_forecasts(spark, data_dir, by=["home_team"]), by=["home_team"]
    )


def approx_demand_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand flags from approximate quantiles, for forecast tables too large to sort."""
    forecasts = _create_views(spark, data_dir).forecasts(weather=False, form=False)
    predictions = materialize(
        forecasts.select("game_id", "model_name", "pred_attendance")
    )
    return risk.with_approximate_demand(predictions)


def attendance_drivers_report(
    spark: SparkSession,
    data_dir: str,
    selection: ReportFilters = ReportFilters(),
    output_dir: str | None = None,
) -> DataFrame:
    """Write the attendance drivers report and return its takeaways."""
    output = TableFolder.output(spark, output_dir)
    return drivers.write_drivers_report(
        _create_views(spark, data_dir), output, selection
    )


def driver_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for the attendance drivers report."""
    return drivers.compute_kpis(base_view(spark, data_dir))


def top_teams_by_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twelve home teams by attendance."""
    return drivers.top_teams(
        _create_views(spark, data_dir).games(weather=False, form=False)
    )


def weekday_team_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean attendance by day of week for the twelve teams with the highest attendance."""
    return drivers.weekday_heatmap(
        _create_views(spark, data_dir).games(weather=False, form=False)
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations between attendance, weather and both teams' form."""
    return drivers.correlations(base_view(spark, data_dir))


def attendance_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear regressions of attendance on temperature and on home form."""
    return drivers.trend_lines(base_view(spark, data_dir))


def weather_extremes_effect(
    spark: SparkSession,
    data_dir: str,
    limits: extremes.WeatherThresholds = extremes.WeatherThresholds(),
) -> DataFrame:
    """Return attendance relative to the home team's mean in wet, cold, hot and normal weather."""
    return extremes.weather_effect(
        _create_views(spark, data_dir).games(form=False), limits
    )


def team_profile_report(
    spark: SparkSession,
    data_dir: str,
    selection: ReportFilters = ReportFilters(),
    output_dir: str | None = None,
) -> DataFrame:
    """Write the attendance profile of each selected home team and return the summary."""
    output = TableFolder.output(spark, output_dir)
    return teams.write_team_report(_create_views(spark, data_dir), output, selection)


def forecast_team_profile(
    spark: SparkSession,
    data_dir: str,
    selection: ReportFilters = PAST_YEAR_OF_FORECASTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the actual attendance profile for the filtered forecasts and return the team summary."""
    output = TableFolder.output(spark, output_dir)
    return teams.write_forecast_team_report(
        _create_views(spark, data_dir), output, selection
    )


def team_weekday_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attendance statistics by home team and day of week."""
    games = _create_views(spark, data_dir).games(weather=False, form=False)
    return teams.weekday_stats(
        materialize(games.select("home_team", "day_of_week", "attendance"))
    )


def team_top_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each home team's top ten opponents by mean attendance."""
    return teams.top_opponents(
        _create_views(spark, data_dir).games(weather=False, form=False)
    )


def team_driver_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation of attendance with weather and form for each home team."""
    return teams.driver_correlations(base_view(spark, data_dir))


def team_temperature_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean attendance by home team and temperature bucket."""
    return teams.temperature_buckets(_create_views(spark, data_dir).games(form=False))


def team_form_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean attendance by home team and recent win rate bucket."""
    return teams.form_buckets(_create_views(spark, data_dir).games(weather=False))


def approx_team_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate attendance quartiles for each home team."""
    return teams.approximate_quartiles(
        _create_views(spark, data_dir).games(weather=False, form=False)
    )


def score_scenarios(
    spark: SparkSession,
    data_dir: str,
    scenario_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score the what-if scenarios, write scores, effects and rejects, and return the scores."""
    scenario_folder = TableFolder(spark, scenario_dir or data_dir)
    output = TableFolder.output(spark, output_dir)
    return scenarios.write_scenario_scores(
        scenario_folder, _create_views(spark, data_dir), output
    )


def scenario_team_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each home team's baseline statistics for scenario scoring."""
    return scenarios.team_baselines(
        scenarios.team_history(_create_views(spark, data_dir))
    )


def scenario_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each scenario's projection into its seven effects."""
    return scenarios.explode_effects(_evaluate_stored_scenarios(spark, data_dir))


def scenario_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scenarios that fail validation, with the rejection reason."""
    return scenarios.get_rejected_scenarios(_evaluate_stored_scenarios(spark, data_dir))


def scenario_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's latest scenario projection with its actual attendance per game."""
    tables = TableFolder(spark, data_dir)
    history = scenarios.team_history(Views(tables))
    evaluated = scenarios.evaluate_scenarios(
        tables.read(SCENARIOS), scenarios.team_baselines(history)
    )
    return scenarios.compare_with_history(evaluated, history)


def _create_views(spark: SparkSession, data_dir: str) -> Views:
    return Views(TableFolder(spark, data_dir))


def _build_flagged_forecasts(
    spark: SparkSession,
    data_dir: str,
    selection: ReportFilters = ReportFilters(),
    by: Sequence[str] = (),
) -> DataFrame:
    forecasts = selection.apply(_create_views(spark, data_dir).forecasts(form=False))
    return risk.with_flags(materialize(forecasts), by)


def _evaluate_stored_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    scenario_requests = TableFolder(spark, data_dir).read(SCENARIOS)
    return scenarios.evaluate_scenarios(
        scenario_requests, scenario_team_baselines(spark, data_dir)
    )
