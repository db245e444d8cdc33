"""Executive forecast report: KPIs, daily trend, risk flags and priority games."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from gatecast.plans.reports import risk
from gatecast.plans.reports.views import ReportFilters, Views
from gatecast.sources.folders import Commit, TableFolder
from gatecast.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)


def latest_run() -> Column:
    """Return an aggregate expression for the latest forecast run timestamp."""
    return F.max("run_ts_utc").alias("latest_run")


def compute_forecast_kpis(forecasts: DataFrame) -> DataFrame:
    """Return one row of forecast KPIs. A game forecast by two models is counted twice."""
    return forecasts.agg(
        count("*").alias("games"),
        avg("pred_attendance").alias("avg_pred_attendance"),
        F.max("pred_attendance").alias("max_pred_attendance"),
        avg(col("hi95") - col("lo95")).alias("avg_interval_width"),
        latest_run(),
    )


def daily_trend(forecasts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the mean forecast and interval bounds per game date, plus any ``extra_aggs``."""
    means = (
        avg(name).alias(f"avg_{name}") for name in ("pred_attendance", "lo95", "hi95")
    )
    return forecasts.groupBy("game_date").agg(
        count("*").alias("games"), *means, *extra_aggs
    )


def write_page(commit: Commit, flagged: DataFrame) -> dict[str, DataFrame]:
    """Write the report tables for the flagged forecasts and return them keyed by name."""
    return commit.replace_all(
        {
            "forecast_headline": lambda: compute_forecast_kpis(flagged),
            "forecast_daily_trend": lambda: daily_trend(flagged),
            "forecast_flag_counts": lambda: risk.flag_counts(flagged),
            "priority_games": lambda: risk.priority_list(flagged),
            "priority_cards": lambda: risk.summary_cards(flagged),
        }
    )


def write_executive_report(
    views: Views, output: TableFolder, selection: ReportFilters = ReportFilters()
) -> DataFrame:
    """Write all report tables in a single commit and return the KPI row."""
    with scratch_scope(output.spark), output.commit(
        selection=repr(selection)
    ) as commit:
        forecasts = materialize(selection.apply(views.forecasts(form=False)))
        tables = write_page(commit, risk.with_flags(forecasts))
        if forecasts.isEmpty():
            log.warning("No forecasts match %s.", selection)
    return tables["forecast_headline"]
