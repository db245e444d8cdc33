"""Attendance in extreme and ordinary weather, relative to each home team's average."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    explode,
    split,
    when,
)


@dataclass(frozen=True)
class WeatherThresholds:
    """Weather classification thresholds: inclusive for wet and cold, exclusive for hot."""

    wet_from_mm: float = 1.0
    cold_through_f: float = 10.0
    hot_above_f: float = 90.0

    def kinds(self) -> Column:
        """Return labels: one of ``extreme``, ``unknown`` or ``ordinary``, plus any extremes met."""
        precipitation = col("precipitation_mm")
        temperature = col("temperature_f")
        extreme_labels = [
            when(precipitation >= self.wet_from_mm, "wet"),
            when(temperature <= self.cold_through_f, "cold"),
            when(temperature > self.hot_above_f, "hot"),
        ]
        overall_label = (
            when(coalesce(*extreme_labels).isNotNull(), "extreme")
            .when(precipitation.isNull() | temperature.isNull(), "unknown")
            .otherwise("ordinary")
        )
        return array_compact(array(overall_label, *extreme_labels))


def weather_effect(
    games: DataFrame, thresholds: WeatherThresholds = WeatherThresholds()
) -> DataFrame:
    """Return the game count and mean attendance, baseline and relative attendance per weather kind.

    A game's baseline is its home team's mean attendance across all weather. Games are
    pre-aggregated by team and weather, so the baseline window only processes the aggregated rows.
    """
    count = col("games")
    attendance = col("people")
    baseline = col("baseline")
    totals = games.groupBy(
        "home_team_id", array_join(thresholds.kinds(), ",").alias("kinds")
    ).agg(F.count("*").alias("games"), F.sum("attendance").alias("people"))
    # Window partitions are small: each team has one row per combination of weather kinds.
    team_window = Window.partitionBy("home_team_id")
    avg_ratio = F.sum(when(baseline > 0, attendance / baseline)) / F.sum(
        when(baseline > 0, count)
    )
    return (
        totals.withColumn(
            "baseline",
            F.sum(attendance).over(team_window) / F.sum(count).over(team_window),
        )
        .withColumn("weather_kind", explode(split("kinds", ",")))
        .groupBy("weather_kind")
        .agg(
            F.sum(count).alias("games"),
            (F.sum(attendance) / F.sum(count)).alias("avg_attendance"),
            (F.sum(baseline * count) / F.sum(count)).alias("avg_baseline"),
            avg_ratio.alias("avg_relative_attendance"),
        )
    )
