"""Generate forecasts with prediction intervals and publish them to the forecast table."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit, when, zeroifnull

from gatecast.functions.calendar import utc_literal
from gatecast.functions.numbers import finite_or_null, round_half_even
from gatecast.operators.keys import require_columns
from gatecast.operators.lookups import with_summary
from gatecast.plans.features.splits import (
    TRAIN,
    VALID,
    label_splits,
    read_splits,
    filter_split,
)
from gatecast.plans.models import scoring
from gatecast.plans.models.evaluation import PASSTHROUGH_COLUMNS
from gatecast.plans.models.training import AttendanceModel
from gatecast.sources.files import Location
from gatecast.sources.folders import TableFolder
from gatecast.sources.schemas import FORECASTS
from gatecast.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

# Default model name and interval method for published forecasts.
PUBLISHED_SUFFIX = "_v1_conformal"
PUBLISHED_MODEL = f"random_forest{PUBLISHED_SUFFIX}"
PUBLISHED_METHOD = "conformal_95_valid"
FORECAST_VALUE_COLUMNS = ["pred_attendance", "lo95", "hi95"]


def forecast(
    model: AttendanceModel, games: DataFrame, splits: TableFolder
) -> DataFrame:
    """Add ``FORECAST_VALUE_COLUMNS``, with intervals calibrated on the validation split."""
    half_width = scoring.half_widths(model.predict(read_splits(splits, [VALID])), by=())
    return scoring.with_intervals(model.predict(games), half_width, by=())


def write_forecasts(
    model: AttendanceModel,
    games: DataFrame,
    splits: TableFolder,
    output: TableFolder,
    table: str,
) -> DataFrame:
    """Write and return the ``forecast`` of each game."""
    passthrough_columns = [
        name for name in PASSTHROUGH_COLUMNS if name in games.columns
    ]
    with scratch_scope(output.spark), output.commit() as commit:
        forecasts = forecast(model, games, splits)
        return commit.replace(
            table, forecasts.select(*passthrough_columns, *FORECAST_VALUE_COLUMNS)
        )


def baseline_forecasts(games: DataFrame) -> DataFrame:
    """Compute baseline forecasts for the test split of played ``games``, to benchmark models.

    The prediction is the home team's mean training attendance for the same ``weekend_flag``,
    falling back to the overall training mean. ``basis`` records which was used.
    """
    labelled, _ = label_splits(games)
    train = filter_split(labelled, TRAIN)
    group_keys = ["home_team_id", "weekend_flag"]
    group_means = train.groupBy(*group_keys).agg(avg("attendance").alias("usual"))
    overall_mean = train.agg(avg("attendance").alias("overall"))
    predictions = with_summary(
        with_summary(labelled, group_means, group_keys), overall_mean
    ).select(
        "split_name",
        "game_id",
        "game_date",
        "attendance",
        when(col("usual").isNull(), "overall").otherwise("team_day").alias("basis"),
        coalesce("usual", "overall").alias("pred_attendance"),
    )
    return scoring.held_out_intervals(predictions, by=())


def publish(
    predictions_path: str,
    warehouse: TableFolder,
    run_time: datetime | None = None,
    model_name: str = PUBLISHED_MODEL,
    interval_method: str = PUBLISHED_METHOD,
) -> DataFrame:
    """Upsert predictions and intervals from a Parquet file, and return the published rows.

    All rows share one run time, which defaults to now. Values are rounded to integers, and missing
    values become 0. The forecast table is created if needed. It is left unchanged if the file is
    missing, lacks a required column or has conflicting forecasts for a game.
    """
    spark = warehouse.spark
    if not Location(spark, predictions_path).exists():
        raise FileNotFoundError(f"There are no predictions at {predictions_path}.")
    predictions = spark.read.parquet(predictions_path)
    require_columns(predictions, ["game_id", *FORECAST_VALUE_COLUMNS], predictions_path)

    values = {
        name: round_half_even(
            zeroifnull(finite_or_null(col(name).try_cast("double"))), "bigint"
        )
        for name in FORECAST_VALUE_COLUMNS
    }
    metadata = {
        "model_name": lit(model_name),
        "run_ts_utc": utc_literal(run_time or datetime.now(timezone.utc)),
        "interval_method": lit(interval_method),
    }
    records = (
        predictions.withColumns(values | metadata).select(*FORECASTS.columns).distinct()
    )
    with warehouse.commit(forecasts_written=records.count()) as commit:
        commit.upsert(FORECASTS, records)
    log.info(
        "Published %d forecasts as %s.", commit.notes["forecasts_written"], model_name
    )
    return records
