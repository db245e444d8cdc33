"""Executive report for upcoming games, which are not yet in the warehouse."""

from __future__ import annotations

import logging
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gatecast.functions.calendar import utc_literal
from gatecast.functions.numbers import round_half_even
from gatecast.operators.lookups import join_lookup
from gatecast.operators.ranking import latest_per_key
from gatecast.plans.features.upcoming import build_entry_features, get_upcoming_entries
from gatecast.plans.ingest.weather import (
    COORDINATE_COLUMNS,
    read_candidate_weather,
    with_game_weather,
)
from gatecast.plans.models.forecasting import FORECAST_VALUE_COLUMNS, forecast
from gatecast.plans.models.training import AttendanceModel
from gatecast.plans.reports import executive, risk
from gatecast.sources.folders import TableFolder
from gatecast.sources.schemas import DIM_VENUE
from gatecast.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

_GAME_COLUMNS = ["game_id", "game_date", "home_team", "away_team", "venue_name"]
_WEATHER_COLUMNS = ["temperature_f", "precipitation_mm"]
_FLAG_AND_RANK_COLUMNS = [
    "weather_risk_flag",
    "demand_flag",
    "forecast_flag",
    "priority_rank",
    "card_rank",
]


def write_upcoming_report(
    model: AttendanceModel,
    splits: TableFolder,
    landing: TableFolder,
    warehouse: TableFolder,
    as_of: date,
    output: TableFolder,
) -> DataFrame:
    """Write the report tables and ``flagged_forecasts`` in one commit and return the latter.

    Landing zone weather readings for a game's start time determine its weather risk flag but do
    not affect its forecast. The warehouse is not modified.
    """
    rounded_columns = (
        round_half_even(col(name), "bigint").alias(name)
        for name in FORECAST_VALUE_COLUMNS
    )
    run_metadata = {
        "model_name": lit(model.learner.name),
        "run_ts_utc": utc_literal(datetime.now(timezone.utc)),
    }
    with scratch_scope(output.spark), output.commit(as_of=as_of.isoformat()) as commit:
        entries = materialize(get_upcoming_entries(landing, as_of))
        predictions = forecast(
            model, build_entry_features(entries, warehouse, as_of), splits
        )
        predictions = predictions.select(
            "game_id", "weekend_flag", *rounded_columns
        ).withColumns(run_metadata)
        games = _with_expected_weather(entries, landing, warehouse)
        forecasts = materialize(games.join(predictions, "game_id"))
        if forecasts.isEmpty():
            log.warning("No games are scheduled from %s on.", as_of)

        flagged = risk.with_flags(forecasts)
        report_tables = executive.write_page(commit, flagged)
        for table_name, rank_column in (
            ("priority_games", "priority_rank"),
            ("priority_cards", "card_rank"),
        ):
            flagged = flagged.join(
                report_tables[table_name].select("game_id", rank_column),
                "game_id",
                "left",
            )
        columns = [
            *_GAME_COLUMNS,
            *FORECAST_VALUE_COLUMNS,
            *_WEATHER_COLUMNS,
            *_FLAG_AND_RANK_COLUMNS,
        ]
        return commit.replace("flagged_forecasts", flagged.select(*columns))


def _with_expected_weather(
    entries: DataFrame, landing: TableFolder, warehouse: TableFolder
) -> DataFrame:
    # Deduplicate venues by name so the join cannot produce duplicate games.
    venues = latest_per_key(
        warehouse.read(DIM_VENUE), ["venue_name"], [-col("venue_id")]
    )
    geocoded = join_lookup(
        entries, venues.select("venue_name", *COORDINATE_COLUMNS), ["venue_name"]
    )
    enriched = with_game_weather(
        materialize(geocoded), read_candidate_weather(landing, entries)
    )
    return enriched.withColumnRenamed("precipitation", "precipitation_mm").select(
        *_GAME_COLUMNS, *_WEATHER_COLUMNS
    )
