"""Permutation importance for groups of model features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    lit,
    row_number,
    sqrt,
    struct,
    when,
    xxhash64,
)

from gatecast.operators.ordered import row_numbers
from gatecast.plans.models.encoding import INPUTS, LABEL
from gatecast.plans.models.scoring import residual
from gatecast.plans.models.training import AttendanceModel
from gatecast.sources.folders import TableFolder
from gatecast.sources.scratch import scratch_scope

# Related features are permuted together as a group.
INPUT_GROUPS = {
    "home": ["home_team_id", "venue_id"],
    "opponent": ["away_team_id"],
    "calendar": ["day_of_week", "weekend_flag", "month"],
    "weather": ["temperature_f", "precipitation_mm", "wind_kmh"],
    "form": ["home_win_pct_10", "away_win_pct_10"],
}
_BASELINE_GROUP = "none"


def write_input_importance(
    model: AttendanceModel, games: DataFrame, output: TableFolder, seed: int = 0
) -> DataFrame:
    """Write and return the increase in RMSE on ``games`` when each feature group is permuted."""
    # Sum as decimals so that a permutation that changes no prediction gives exactly the same total.
    sse = F.sum((residual() ** 2).cast("decimal(38, 10)")).cast("double")
    group = col("input_group")
    global_window = Window.partitionBy()
    baseline_rmse = F.max(when(group == _BASELINE_GROUP, col("shuffled_rmse"))).over(
        global_window
    )
    rank = row_number().over(global_window.orderBy(desc("rmse_rise"), group))
    with scratch_scope(output.spark), output.commit(seed=seed) as commit:
        ranked = (
            model.predict(_permute_input_groups(games, seed))
            .groupBy(group)
            .agg(count("*").alias("valid_games"), sse.alias("squares"))
            .withColumn("shuffled_rmse", sqrt(col("squares") / col("valid_games")))
            .select(
                group, "valid_games", baseline_rmse.alias("valid_rmse"), "shuffled_rmse"
            )
            .filter(group != _BASELINE_GROUP)
            .withColumn("rmse_rise", col("shuffled_rmse") - col("valid_rmse"))
            .withColumn("importance_rank", rank)
        )
        return commit.replace("input_importance", ranked)


def _permute_input_groups(games: DataFrame, seed: int) -> DataFrame:
    """Return each game unchanged, plus one copy per ``input_group`` with that group permuted.

    Games are numbered in two independent hash orders and self-joined on the row number.
    """
    original, permuted = (
        row_numbers(
            games.select(
                xxhash64("game_id", lit(seed), lit(side)).alias("draw"),
                "game_id",
                struct(*INPUTS.names, LABEL).alias(side),
            ),
            by=[],
            order=["draw", "game_id"],
            name="number",
        ).select("number", side)
        for side in ("own", "lent")
    )

    def build_variant(group: str) -> Column:
        permuted_columns = INPUT_GROUPS.get(group, [])
        values = (
            col(f"{'lent' if n in permuted_columns else 'own'}.{n}").alias(n)
            for n in INPUTS.names
        )
        return struct(lit(group).alias("input_group"), *values)

    variants = inline(array(*map(build_variant, [_BASELINE_GROUP, *INPUT_GROUPS])))
    return original.join(permuted, "number").select(f"own.{LABEL}", variants)
