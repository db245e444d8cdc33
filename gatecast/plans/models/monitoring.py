"""Monitor published forecasts against actual attendance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from gatecast.functions.statistics import share
from gatecast.operators.lookups import with_summary
from gatecast.operators.quantiles import exact_quantiles
from gatecast.plans.models.scoring import BY_MODEL, is_covered, mae, residual, rmse
from gatecast.plans.reports.risk import DEMAND_QUANTILES, demand_band
from gatecast.plans.star import alias_team_dimension
from gatecast.sources.folders import TableFolder
from gatecast.sources.schemas import DIM_TEAM, FACT_GAME, FORECASTS


def read_forecasts_with_actuals(warehouse: TableFolder) -> DataFrame:
    """Join forecasts with a non-null prediction to games with positive attendance."""
    forecasts = warehouse.read(FORECASTS).filter(col("pred_attendance").isNotNull())
    return forecasts.join(
        warehouse.read(FACT_GAME).filter(col("attendance") > 0), "game_id"
    )


def accuracy_by_team(warehouse: TableFolder) -> DataFrame:
    """Compute bias, error metrics and interval coverage per model and home team."""
    teams = alias_team_dimension("home_team", warehouse.read(DIM_TEAM))
    return (
        read_forecasts_with_actuals(warehouse)
        .join(teams, "home_team_id")
        .groupBy("model_name", "home_team")
        .agg(
            count("*").alias("games"),
            avg(residual()).alias("mean_residual"),
            mae().alias("mae"),
            rmse().alias("rmse"),
            share(is_covered()).alias("coverage"),
        )
    )


def bias_by_demand(warehouse: TableFolder) -> DataFrame:
    """Compute each model's bias per demand band (low, typical or high actual attendance)."""
    with_actuals = read_forecasts_with_actuals(warehouse)
    attendance = col("attendance")
    thresholds = exact_quantiles(with_actuals, "attendance", DEMAND_QUANTILES, BY_MODEL)
    return (
        with_summary(with_actuals, thresholds, BY_MODEL)
        .groupBy("model_name", demand_band(attendance).alias("demand_band"))
        .agg(
            count("*").alias("games"),
            avg(attendance).alias("avg_attendance"),
            avg("pred_attendance").alias("avg_pred_attendance"),
            avg(residual()).alias("mean_residual"),
            share(col("pred_attendance") < attendance).alias("under_share"),
        )
    )
