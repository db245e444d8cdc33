"""Weather risk and demand flags for forecasts, and the priority lists derived from them.

Demand thresholds are computed from the input forecasts, so apply filters first. With ``by``, each
group is evaluated independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_last, when

from gatecast.operators.lookups import with_summary
from gatecast.operators.quantiles import exact_quantiles, approx_quantiles
from gatecast.operators.ranking import top_rows

# Quantiles used as inclusive thresholds for low and high demand.
DEMAND_QUANTILES = {"low_threshold": 0.15, "high_threshold": 0.85}
LOW_DEMAND = "Low Demand"
NORMAL_DEMAND = "Normal"
HIGH_DEMAND = "High Demand"
HIGH_CROWD = "High Crowd"
MONITOR = "Monitor"
WEATHER_RISK = "Weather Risk"

FLAG_COLUMNS = ["interval_width", "weather_risk_flag", "demand_flag", "forecast_flag"]
_SHORTLIST_COLUMNS = [
    "game_id",
    "model_name",
    "game_date",
    "home_team",
    "away_team",
    "venue_name",
    "pred_attendance",
    "lo95",
    "hi95",
    "forecast_flag",
]


@dataclass(frozen=True)
class WeatherRiskThresholds:
    """Inclusive weather risk thresholds. The temperature threshold does not apply on weekends."""

    min_precipitation_mm: float = 1.0
    max_temperature_f: float = 10.0

    def applies(self) -> Column:
        """Return a null-safe weather risk predicate. A null measurement never triggers it."""
        is_wet = col("precipitation_mm") >= self.min_precipitation_mm
        is_cold = col("temperature_f") <= self.max_temperature_f
        return (is_wet | (is_cold & ~col("weekend_flag").eqNullSafe(True))).eqNullSafe(
            True
        )


def demand_band(attendance: Column) -> Column:
    """Classify attendance using the threshold columns. Low takes precedence if both match."""
    return (
        when(attendance <= col("low_threshold"), LOW_DEMAND)
        .when(attendance >= col("high_threshold"), HIGH_DEMAND)
        .otherwise(NORMAL_DEMAND)
    )


def with_flags(
    forecasts: DataFrame,
    by: Sequence[str] = (),
    weather_risk: WeatherRiskThresholds = WeatherRiskThresholds(),
) -> DataFrame:
    """Add the exact demand thresholds and ``FLAG_COLUMNS``. ``forecasts`` is read twice."""
    thresholds = exact_quantiles(forecasts, "pred_attendance", DEMAND_QUANTILES, by)
    flagged = with_summary(forecasts, thresholds, by).withColumns(
        {
            "interval_width": col("hi95") - col("lo95"),
            "weather_risk_flag": weather_risk.applies(),
            "demand_flag": demand_band(col("pred_attendance")),
        }
    )
    forecast_flag = (
        when(col("weather_risk_flag"), WEATHER_RISK)
        .when(col("demand_flag") == HIGH_DEMAND, HIGH_CROWD)
        .otherwise(MONITOR)
    )
    return flagged.withColumn("forecast_flag", forecast_flag)


def with_approximate_demand(forecasts: DataFrame) -> DataFrame:
    """Add demand thresholds from approximate quantiles and the resulting ``demand_flag``."""
    prediction = col("pred_attendance")
    thresholds = forecasts.agg(*approx_quantiles(prediction, DEMAND_QUANTILES))
    return with_summary(forecasts, thresholds).withColumn(
        "demand_flag", demand_band(prediction)
    )


def flag_counts(flagged: DataFrame) -> DataFrame:
    """Count forecasts for each of the three flags, ranked by descending count."""
    counts = flagged.groupBy("forecast_flag").agg(count("*").alias("games"))
    return top_rows(counts, [desc("games"), "forecast_flag"], 3, "flag_rank")


def priority_list(
    flagged: DataFrame, limit: int = 12, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top flagged or high-attendance forecasts, ranked by flag, then by prediction."""
    is_high_attendance = col("pred_attendance") >= col("high_threshold")
    is_candidate = (col("forecast_flag") != MONITOR) | is_high_attendance.eqNullSafe(
        True
    )
    return _shortlist(
        flagged, is_candidate, ["forecast_flag"], limit, "priority_rank", by
    )


def summary_cards(flagged: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top flagged forecasts by predicted attendance, regardless of flag type."""
    return _shortlist(
        flagged, col("forecast_flag") != MONITOR, [], limit, "card_rank", ()
    )


def _shortlist(
    flagged: DataFrame,
    is_candidate: Column,
    leading_sort_columns: Sequence[str],
    limit: int,
    rank_column: str,
    by: Sequence[str],
) -> DataFrame:
    """Return each group's top candidates, falling back to its top rows if it has none.

    Candidates sort first, so checking the top rows is enough to tell whether a group has any.
    """
    attendance_order = [desc_nulls_last("pred_attendance"), "game_id", "model_name"]
    order_by = [desc("is_candidate"), *leading_sort_columns, *attendance_order]
    ranked = top_rows(
        flagged.withColumn("is_candidate", is_candidate),
        order_by,
        limit,
        rank_column,
        by,
    )
    return (
        ranked.withColumn(
            "any_candidate", F.max("is_candidate").over(Window.partitionBy(*by))
        )
        .filter(col("is_candidate") | ~col("any_candidate"))
        .select(rank_column, *_SHORTLIST_COLUMNS)
    )
