"""Attendance profiles for all home teams."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, row_number, stddev_samp

from gatecast.functions.numbers import bucketize
from gatecast.functions.statistics import correlation
from gatecast.operators.quantiles import exact_quantiles, approx_quantiles
from gatecast.operators.ranking import top_rows
from gatecast.plans.reports.drivers import DRIVERS, unpivot_drivers, weekend_effect
from gatecast.plans.reports.views import ReportFilters, Views
from gatecast.sources.folders import TableFolder
from gatecast.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

QUARTILES = {"q25_attendance": 0.25, "median_attendance": 0.5, "q75_attendance": 0.75}
# Bucket edges and labels for temperature (Fahrenheit) and the home team's win rate.
# Buckets exclude the lower edge and include the upper edge.
TEMPERATURE_EDGES = [0, 60, 70, 80, 90, 120]
TEMPERATURE_BANDS = ["<60", "60-70", "70-80", "80-90", "90+"]
FORM_EDGES = [0, 0.3, 0.5, 0.7, 1.0]
FORM_BANDS = ["Low", "Below Avg", "Above Avg", "High"]


def summarize_teams(games: DataFrame) -> DataFrame:
    """Compute each home team's date range, attendance distribution and weekend effect.

    ``games`` and the date range cover all rows; the other statistics ignore null attendance.
    """
    team_stats = games.groupBy("home_team").agg(
        *_attendance_aggregates(),
        count("attendance").alias("with_attendance"),
        F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"),
        stddev_samp("attendance").alias("std_attendance"),
        F.min("attendance").alias("min_attendance"),
        F.max("attendance").alias("max_attendance"),
        *weekend_effect(),
    )
    quartiles = exact_quantiles(games, "attendance", QUARTILES, ["home_team"])
    return team_stats.join(quartiles, "home_team", "left").select(
        "home_team",
        "games",
        "with_attendance",
        "first_date",
        "last_date",
        "avg_attendance",
        "std_attendance",
        "min_attendance",
        *QUARTILES,
        "max_attendance",
        "weekend_avg",
        "weekday_avg",
        "weekend_lift",
    )


def approximate_quartiles(games: DataFrame) -> DataFrame:
    """Compute each home team's exact min/max attendance and approximate quartiles in one pass."""
    return games.groupBy("home_team").agg(
        count("*").alias("games"),
        F.min("attendance").alias("min_attendance"),
        *approx_quantiles(col("attendance"), QUARTILES),
        F.max("attendance").alias("max_attendance"),
    )


def weekday_stats(games: DataFrame) -> DataFrame:
    """Compute mean and median attendance by home team and day of week, ranked by descending mean."""
    group_keys = ["home_team", "day_of_week"]
    games_with_day = games.filter(col("day_of_week").isNotNull())
    medians = exact_quantiles(
        games_with_day, "attendance", {"median_attendance": 0.5}, group_keys
    )
    rank_window = Window.partitionBy("home_team").orderBy(
        desc("avg_attendance"), "day_of_week"
    )
    day_stats = (
        games_with_day.groupBy(*group_keys)
        .agg(*_attendance_aggregates())
        .join(medians, group_keys)
    )
    return day_stats.withColumn("day_rank", row_number().over(rank_window))


def top_opponents(games: DataFrame, limit: int = 10) -> DataFrame:
    """Return each home team's top opponents by mean attendance."""
    matchup_stats = games.groupBy("home_team", "away_team").agg(
        *_attendance_aggregates()
    )
    order_by = [desc("avg_attendance"), "away_team"]
    ranked = top_rows(matchup_stats, order_by, limit, "opponent_rank", by=["home_team"])
    return ranked.select(
        "home_team", "away_team", "opponent_rank", "games", "avg_attendance"
    )


def driver_correlations(games: DataFrame) -> DataFrame:
    """Compute the correlation of attendance with each weather and form driver, per home team."""
    coefficient = correlation(col("value"), col("attendance")).alias("correlation")
    unpivoted = unpivot_drivers(games, ["home_team"], DRIVERS)
    return unpivoted.groupBy("home_team", "driver").agg(
        count("value").alias("pairs"), coefficient
    )


def temperature_buckets(games: DataFrame) -> DataFrame:
    """Compute mean attendance by home team and temperature bucket."""
    bucket = bucketize(col("temperature_f"), TEMPERATURE_EDGES, TEMPERATURE_BANDS)
    return _aggregate_attendance_by_bucket(games, "temp_bucket", bucket)


def form_buckets(games: DataFrame) -> DataFrame:
    """Compute mean attendance by home team and recent win rate bucket."""
    bucket = bucketize(col("home_win_pct_10"), FORM_EDGES, FORM_BANDS)
    return _aggregate_attendance_by_bucket(games, "win_bucket", bucket)


def write_team_report(
    views: Views, output: TableFolder, selection: ReportFilters = ReportFilters()
) -> DataFrame:
    """Write all team profile tables in one commit and return the per-team summary."""

    def summarize(games: DataFrame) -> DataFrame:
        return summarize_teams(games).drop("with_attendance")

    return _write_profile(views.games(), summarize, output, selection)


def write_forecast_team_report(
    views: Views, output: TableFolder, selection: ReportFilters = ReportFilters()
) -> DataFrame:
    """Write team profiles of actual attendance at forecast games. A game counts once per model."""

    def summarize(forecasts: DataFrame) -> DataFrame:
        return summarize_teams(forecasts).withColumnRenamed("games", "forecasts")

    return _write_profile(views.forecasts(), summarize, output, selection)


def _write_profile(
    view: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
    output: TableFolder,
    selection: ReportFilters,
) -> DataFrame:
    required_columns = [
        "home_team",
        "away_team",
        "game_date",
        "day_of_week",
        "weekend_flag",
        "attendance",
    ]
    with scratch_scope(output.spark), output.commit(
        selection=repr(selection)
    ) as commit:
        filtered = materialize(
            selection.apply(view).select(*required_columns, *DRIVERS)
        )
        games = filtered.filter(col("attendance").isNotNull())
        written_tables = commit.replace_all(
            {
                "team_summary": lambda: summarize(filtered),
                "team_weekday_stats": lambda: weekday_stats(games),
                "team_top_opponents": lambda: top_opponents(games),
                "team_driver_correlations": lambda: driver_correlations(games),
                "team_temperature_buckets": lambda: temperature_buckets(games),
                "team_form_buckets": lambda: form_buckets(games),
            }
        )
        if filtered.isEmpty():
            log.warning("No games match %s.", selection)
    return written_tables["team_summary"]


def _attendance_aggregates() -> list[Column]:
    return [count("*").alias("games"), avg("attendance").alias("avg_attendance")]


def _aggregate_attendance_by_bucket(
    games: DataFrame, column_name: str, bucket: Column
) -> DataFrame:
    bucket_stats = games.groupBy("home_team", bucket.alias(column_name)).agg(
        *_attendance_aggregates()
    )
    return bucket_stats.filter(col(column_name).isNotNull())
