"""Attendance drivers report: how attendance varies with team, day, weather and recent form."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    avg,
    col,
    collect_list,
    concat,
    count,
    desc,
    element_at,
    explode,
    inline,
    lit,
    nullifzero,
    regr_count,
    reverse,
    stddev_samp,
    struct,
    when,
)

from gatecast.functions.calendar import DAY_NAMES
from gatecast.functions.statistics import (
    correlation,
    regression_intercept,
    regression_slope,
)
from gatecast.operators.lookups import with_summary
from gatecast.operators.ranking import top_rows
from gatecast.plans.reports.views import ReportFilters, Views
from gatecast.sources.folders import TableFolder
from gatecast.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

# Measures to correlate with attendance, and the subset that also gets a trend line.
DRIVERS = [
    "temperature_f",
    "precipitation_mm",
    "wind_kmh",
    "home_win_pct_10",
    "away_win_pct_10",
]
TREND_DRIVERS = ["temperature_f", "home_win_pct_10"]
TOP_TEAMS = 12


def compute_kpis(games: DataFrame) -> DataFrame:
    """Return one row with the game count and mean attendance, temperature and home win rate."""
    measures = ("attendance", "temperature_f", "home_win_pct_10")
    return games.agg(
        count("*").alias("games"), *(avg(m).alias(f"avg_{m}") for m in measures)
    )


def top_teams(games: DataFrame, top_n: int = TOP_TEAMS) -> DataFrame:
    """Return the top home teams by mean attendance, with each team's standard deviation."""
    teams = games.groupBy("home_team").agg(
        count("*").alias("games"),
        avg("attendance").alias("avg_attendance"),
        stddev_samp("attendance").alias("std_attendance"),
    )
    ranked = top_rows(teams, [desc("avg_attendance"), "home_team"], top_n, "team_rank")
    return ranked.select("team_rank", *teams.columns)


def weekday_heatmap(games: DataFrame, top_n: int = TOP_TEAMS) -> DataFrame:
    """Pivot mean attendance to a row per day of week and a ``team_N`` column per top-team rank."""
    team_days = games.groupBy("home_team", _iso_weekday().alias("day_no")).agg(
        F.sum("attendance").alias("people"), count("*").alias("games")
    )
    day_mean = (col("people") / col("games")).alias("day_mean")
    # collect_list is bounded at eight rows per team: one per day of week and one for a null day.
    teams = team_days.groupBy("home_team").agg(
        (F.sum("people") / F.sum("games")).alias("avg_attendance"),
        collect_list(struct("day_no", day_mean)).alias("days"),
    )
    ranked = top_rows(teams, [desc("avg_attendance"), "home_team"], top_n, "team_rank")
    pivot_cols = [f"team_{rank}" for rank in range(1, top_n + 1)]
    return (
        ranked.select(concat(lit("team_"), "team_rank").alias("column"), inline("days"))
        .filter(col("day_no").isNotNull())
        .groupBy(
            element_at(lit(DAY_NAMES), col("day_no")).alias("day_of_week"), "day_no"
        )
        .pivot("column", pivot_cols)
        .max("day_mean")
    )


def correlations(
    games: DataFrame, measures: Sequence[str] = ("attendance", *DRIVERS)
) -> DataFrame:
    """Return the correlation matrix in long format, using pairwise-complete observations."""
    measure_pairs = list(combinations_with_replacement(measures, 2))
    pair_stats = (
        struct(
            array(lit(a), lit(b)).alias("names"),
            regr_count(a, b).alias("pairs"),
            correlation(col(a), col(b)).alias("correlation"),
        )
        for a, b in measure_pairs
    )
    numeric_df = games.select(*(col(name).cast("double") for name in measures))
    symmetric_pairs = array_distinct(array("names", reverse("names")))
    return (
        numeric_df.agg(array(*pair_stats).alias("half"))
        .select(inline("half"))
        .withColumn("names", explode(symmetric_pairs))
        .select(
            col("names")[0].alias("measure_a"),
            col("names")[1].alias("measure_b"),
            "pairs",
            "correlation",
        )
    )


def unpivot_drivers(
    games: DataFrame, id_cols: Sequence[str], drivers: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per game and attendance driver, with ``driver`` and ``value`` columns."""
    value_cols = [col(name).cast("double") for name in drivers]
    return games.unpivot([*id_cols, "attendance"], value_cols, "driver", "value")


def trend_lines(games: DataFrame) -> DataFrame:
    """Fit a least-squares line of attendance on each trend driver, for weekdays and weekends."""
    weekend = col("weekend_flag")
    labelled = games.withColumn(
        "game_type", when(weekend, "Weekend").when(~weekend, "Weekday")
    )
    value = col("value")
    attendance = col("attendance")
    return (
        unpivot_drivers(labelled, ["game_type"], TREND_DRIVERS)
        .dropna()
        .groupBy("driver", "game_type")
        .agg(
            count("*").alias("games"),
            regression_slope(value, attendance).alias("slope"),
            regression_intercept(value, attendance).alias("intercept"),
            F.pow(correlation(value, attendance), 2).alias("r2"),
        )
    )


def weekend_effect() -> list[Column]:
    """Return aggregates for weekday and weekend mean attendance and lift, ignoring null flags."""
    weekend = col("weekend_flag")
    attendance = col("attendance")
    weekday_avg = avg(when(~weekend, attendance))
    weekend_avg = avg(when(weekend, attendance))
    return [
        weekday_avg.alias("weekday_avg"),
        weekend_avg.alias("weekend_avg"),
        (weekend_avg - weekday_avg).alias("weekend_lift"),
    ]


def summarize_insights(
    games: DataFrame, ranked_teams: DataFrame, matrix: DataFrame
) -> DataFrame:
    """Return one row with the top team, the weekend effect and the most correlated driver."""
    top_team = ranked_teams.filter(col("team_rank") == 1).select(
        col("home_team").alias("top_team"),
        col("avg_attendance").alias("top_team_attendance"),
    )
    measure = col("measure_b")
    abs_correlation = F.abs("correlation")
    top_driver = (
        matrix.filter((col("measure_a") == "attendance") & measure.isin(DRIVERS))
        .filter(abs_correlation.isNotNull())
        # Round so that floating-point noise does not break ties between equal correlations.
        .orderBy(
            F.round(abs_correlation, 12).desc(), array_position(lit(DRIVERS), measure)
        )
        .select(
            measure.alias("strongest_driver"),
            col("correlation").alias("strongest_correlation"),
        )
        .limit(1)
    )
    weekend_stats = games.agg(*weekend_effect())
    combined = with_summary(with_summary(weekend_stats, top_team), top_driver)
    return combined.select(
        *top_team.columns, *weekend_stats.columns, *top_driver.columns
    )


def write_drivers_report(
    views: Views, output: TableFolder, selection: ReportFilters = ReportFilters()
) -> DataFrame:
    """Write all report tables in a single commit and return the ``takeaways`` row."""
    required_cols = ["home_team", "day_of_week", "weekend_flag", "attendance", *DRIVERS]
    with scratch_scope(output.spark), output.commit(
        selection=repr(selection)
    ) as commit:
        games = materialize(selection.apply(views.games()).select(*required_cols))
        tables = commit.replace_all(
            {
                "driver_kpis": lambda: compute_kpis(games),
                "top_teams_by_attendance": lambda: top_teams(games),
                "weekday_team_heatmap": lambda: weekday_heatmap(games),
                "attendance_trend_lines": lambda: trend_lines(games),
                "correlation_matrix": lambda: correlations(games),
            }
        )
        if games.isEmpty():
            log.warning("No games match %s.", selection)
        ranked_teams = tables["top_teams_by_attendance"]
        matrix = tables["correlation_matrix"]
        return commit.replace(
            "takeaways", summarize_insights(games, ranked_teams, matrix)
        )


def _iso_weekday() -> Column:
    """Return the ISO weekday number (Monday = 1, Sunday = 7), or null for an unrecognized day."""
    return nullifzero(array_position(lit(DAY_NAMES), col("day_of_week"))).cast("int")
