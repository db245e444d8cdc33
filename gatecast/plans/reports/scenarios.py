"""What-if scenario scoring: heuristic adjustments to a team's mean attendance for a planned game."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, inline, lit, struct, when

from gatecast.functions.numbers import clip_at_zero
from gatecast.functions.text import look_up
from gatecast.operators.lookups import join_lookup
from gatecast.operators.ordered import row_numbers
from gatecast.operators.ranking import latest_per_key
from gatecast.plans.reports.views import Views
from gatecast.sources.folders import TableFolder
from gatecast.sources.schemas import SCENARIOS
from gatecast.sources.scratch import materialize, scratch_scope

# Heuristic effects, each expressed as a fraction of the team's mean attendance.
DAY_EFFECTS = {
    "Monday": -0.06,
    "Tuesday": -0.05,
    "Wednesday": -0.03,
    "Thursday": -0.01,
    "Friday": 0.05,
    "Saturday": 0.09,
    "Sunday": 0.04,
}
OPPONENT_EFFECTS = {"Lower": -0.04, "Average": 0.0, "Stronger": 0.05}
EFFECT_PER_DEGREE_F = 0.005
EFFECT_PER_EXTRA_MM = -0.012
EFFECT_PER_WIN_SHARE = 0.20
PROMOTION_EFFECT = 0.06
# Half-width of the prediction interval, in mean absolute deviations.
INTERVAL_MULTIPLIER = 1.96

# Fallback baselines for teams with no weather or form history.
DEFAULT_BASELINES = {
    "avg_temp_f": 68.0,
    "avg_precipitation_mm": 0.0,
    "avg_win_pct": 0.5,
}
# Inclusive input ranges for which the heuristics are valid.
VALID_RANGES = {
    "temp_f": (20, 110),
    "precipitation_mm": (0.0, 15.0),
    "home_win_pct_10": (0.0, 1.0),
}

UNKNOWN_TEAM = "unknown_team"
PROJECTION_COLUMNS = ["pred_attendance", "lo95", "hi95"]
HISTORY_COLUMNS = [
    "game_id",
    "home_team",
    "game_date",
    "attendance",
    "temperature_f",
    "precipitation_mm",
    "home_win_pct_10",
]


def team_history(views: Views) -> DataFrame:
    """Return the game history used for baselines, materialized because it is read repeatedly."""
    return materialize(views.games().select(*HISTORY_COLUMNS))


def team_baselines(history: DataFrame) -> DataFrame:
    """Compute each home team's mean attendance, mean absolute deviation, and mean weather and form."""
    team_means = history.groupBy("home_team").agg(avg("attendance").alias("team_mean"))
    abs_deviation = F.abs(col("attendance") - col("team_mean"))
    return (
        join_lookup(history, team_means, ["home_team"])
        .groupBy("home_team")
        .agg(
            count("*").alias("games"),
            avg("attendance").alias("avg_attendance"),
            avg(abs_deviation).alias("mean_abs_deviation"),
            avg("temperature_f").alias("avg_temp_f"),
            avg("precipitation_mm").alias("avg_precipitation_mm"),
            avg("home_win_pct_10").alias("avg_win_pct"),
        )
        .fillna(DEFAULT_BASELINES)
    )


def evaluate_scenarios(scenarios: DataFrame, baselines: DataFrame) -> DataFrame:
    """Join scenarios to team baselines and add either a projection or a rejection ``reason``.

    Scenarios are deduplicated by ``scenario_id``.
    """
    joined = join_lookup(
        scenarios.dropDuplicates(["scenario_id"]), baselines, ["home_team"]
    )
    multiplier = when(
        col("reason").isNull(), sum(_effect_expressions().values(), lit(1.0))
    )
    projection = clip_at_zero(col("avg_attendance") * col("multiplier"))
    margin = INTERVAL_MULTIPLIER * col("mean_abs_deviation")
    return (
        joined.withColumn("reason", _rejection_reason())
        .withColumn("multiplier", multiplier)
        .withColumn("pred_attendance", projection)
        .withColumn("lo95", clip_at_zero(col("pred_attendance") - margin))
        .withColumn("hi95", col("pred_attendance") + margin)
    )


def get_scores(evaluated: DataFrame) -> DataFrame:
    """Return the projected attendance and prediction interval for each valid scenario."""
    return _filter_valid(evaluated).select(
        "scenario_id", "home_team", "multiplier", *PROJECTION_COLUMNS
    )


def get_rejected_scenarios(evaluated: DataFrame) -> DataFrame:
    """Return invalid scenarios with their input columns and the first matching rejection reason."""
    return evaluated.filter(col("reason").isNotNull()).select(
        *SCENARIOS.columns, "reason"
    )


def explode_effects(evaluated: DataFrame) -> DataFrame:
    """Return one row per valid scenario and factor. The multiplier is 1 plus the sum of effects."""
    factors = (
        struct(
            lit(factor_no).alias("factor_no"),
            lit(name).alias("factor"),
            effect.alias("effect"),
        )
        for factor_no, (name, effect) in enumerate(
            _effect_expressions().items(), start=1
        )
    )
    return _filter_valid(evaluated).select("scenario_id", inline(array(*factors)))


def compare_with_history(evaluated: DataFrame, history: DataFrame) -> DataFrame:
    """Number each team's home games by date and join its latest valid scenario's projection."""
    scenario_line = col("pred_attendance").alias("scenario_line")
    projections = _filter_valid(evaluated).select(
        "home_team", "submitted_at", "scenario_id", scenario_line
    )
    latest_projections = latest_per_key(
        projections, ["home_team"], ["submitted_at", "scenario_id"]
    )
    numbered_games = row_numbers(
        history, ["home_team"], ["game_date", "game_id"], "game_no"
    )
    return join_lookup(
        numbered_games, latest_projections, ["home_team"], "inner"
    ).select(
        "game_id",
        "home_team",
        "game_no",
        "game_date",
        "attendance",
        "scenario_id",
        "scenario_line",
    )


def write_scenario_scores(
    scenario_folder: TableFolder, views: Views, output: TableFolder
) -> DataFrame:
    """Write scores, effects and rejected scenarios in one commit and return the scores."""
    with scratch_scope(output.spark), output.commit() as commit:
        baselines = team_baselines(team_history(views))
        evaluated = materialize(
            evaluate_scenarios(scenario_folder.read(SCENARIOS), baselines)
        )
        written_tables = commit.replace_all(
            {
                "scenario_scores": lambda: get_scores(evaluated),
                "scenario_effects": lambda: explode_effects(evaluated),
                "scenario_rejects": lambda: get_rejected_scenarios(evaluated),
            }
        )
    return written_tables["scenario_scores"]


def _filter_valid(evaluated: DataFrame) -> DataFrame:
    return evaluated.filter(col("reason").isNull())


def _rejection_reason() -> Column:
    checks = {
        "day_of_week": col("day_of_week").isin(*DAY_EFFECTS),
        "opponent_strength": col("opponent_strength").isin(*OPPONENT_EFFECTS),
        **{name: col(name).between(*bounds) for name, bounds in VALID_RANGES.items()},
    }
    reason = when(col("avg_attendance").isNull(), UNKNOWN_TEAM)
    for name, is_valid in checks.items():
        reason = reason.when(~is_valid.eqNullSafe(True), f"bad_{name}")
    return reason


def _effect_expressions() -> dict[str, Column]:
    temperature_delta = col("temp_f") - col("avg_temp_f")
    precipitation_delta = col("precipitation_mm") - col("avg_precipitation_mm")
    win_pct_delta = col("home_win_pct_10") - col("avg_win_pct")
    return {
        "Base Team Level": lit(0.0),
        "Day of Week": look_up(col("day_of_week"), DAY_EFFECTS),
        "Opponent Strength": look_up(col("opponent_strength"), OPPONENT_EFFECTS),
        "Temperature": EFFECT_PER_DEGREE_F * temperature_delta,
        "Precipitation": when(
            precipitation_delta > 0, EFFECT_PER_EXTRA_MM * precipitation_delta
        ).otherwise(0.0),
        "Recent Form": EFFECT_PER_WIN_SHARE * win_pct_delta,
        "Promotion": when(col("promo"), PROMOTION_EFFECT).otherwise(0.0),
    }
