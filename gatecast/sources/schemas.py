"""Table schemas and keys. All timestamps are UTC, stored without a time zone."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIME = TimestampNTZType()


@dataclass(frozen=True)
class Table:
    """A table's name, schema and uniqueness constraints.

    Written rows must be unique on ``key`` and, for a dimension, on the generated ``surrogate_id``.
    Without a ``schema``, the table uses the schema of the DataFrame written to it.
    """

    name: str
    schema: StructType | None = None
    key: tuple[str, ...] = ()
    surrogate_id: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        surrogate_key = (self.surrogate_id,) if self.surrogate_id else ()
        return [key for key in (self.key, surrogate_key) if key]


def struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Raw documents: API responses as JSON text, with their request metadata.
SCHEDULE_DOCS = Table(
    "schedule_docs", struct(doc_id=BIGINT, fetched_at=TIME, body=STRING)
)
FEED_DOCS = Table(
    "feed_docs", struct(doc_id=BIGINT, fetched_at=TIME, game_pk=BIGINT, body=STRING)
)
VENUE_DOCS = Table("venue_docs", struct(doc_id=BIGINT, fetched_at=TIME, body=STRING))
WEATHER_DOCS = Table(
    "weather_docs",
    struct(
        doc_id=BIGINT,
        fetched_at=TIME,
        latitude=DOUBLE,
        longitude=DOUBLE,
        start_date=DATE,
        end_date=DATE,
        body=STRING,
    ),
)

# Warehouse tables.
DIM_TEAM = Table(
    "dim_team",
    struct(team_id=BIGINT, team_name=STRING, league=STRING),
    key=("team_name",),
    surrogate_id="team_id",
)
DIM_DATE = Table(
    "dim_date",
    struct(
        date_id=BIGINT,
        game_date=DATE,
        day_of_week=STRING,
        weekend_flag=BOOLEAN,
        holiday_flag=BOOLEAN,
    ),
    key=("game_date",),
    surrogate_id="date_id",
)
DIM_VENUE = Table(
    "dim_venue",
    struct(
        venue_id=BIGINT,
        venue_name=STRING,
        city=STRING,
        state=STRING,
        indoor_flag=BOOLEAN,
        latitude=DOUBLE,
        longitude=DOUBLE,
    ),
    key=("venue_name",),
    surrogate_id="venue_id",
)
FACT_GAME = Table(
    "fact_game",
    struct(
        game_id=BIGINT,
        date_id=BIGINT,
        home_team_id=BIGINT,
        away_team_id=BIGINT,
        venue_id=BIGINT,
        attendance=INT,
        home_score=INT,
        away_score=INT,
        start_time=TIME,
    ),
    key=("game_id",),
)
FACT_WEATHER = Table(
    "fact_weather",
    struct(game_id=BIGINT, temperature_f=INT, precipitation=INT, wind_speed=INT),
    key=("game_id",),
)
FORECASTS = Table(
    "fact_attendance_forecast",
    struct(
        game_id=BIGINT,
        model_name=STRING,
        run_ts_utc=TIME,
        interval_method=STRING,
        pred_attendance=BIGINT,
        lo95=BIGINT,
        hi95=BIGINT,
    ),
    key=("game_id", "model_name"),
)
FEATURES = Table(
    "game_features",
    struct(
        game_id=BIGINT,
        game_date=DATE,
        season=INT,
        home_team_id=BIGINT,
        away_team_id=BIGINT,
        venue_id=BIGINT,
        attendance=INT,
        day_of_week=STRING,
        weekend_flag=BOOLEAN,
        month=INT,
        start_time_utc=TIME,
        temperature_f=INT,
        precipitation_mm=INT,
        wind_kmh=INT,
        home_win_pct_5=DOUBLE,
        home_win_pct_10=DOUBLE,
        home_win_pct_20=DOUBLE,
        away_win_pct_5=DOUBLE,
        away_win_pct_10=DOUBLE,
        away_win_pct_20=DOUBLE,
    ),
    key=("game_id",),
)
WAREHOUSE_TABLES = (DIM_TEAM, DIM_DATE, DIM_VENUE, FACT_GAME, FACT_WEATHER, FORECASTS)

# Forecasts published by later runs. A game and model pair may appear any number of times.
PUBLICATIONS = Table(
    "forecast_publications",
    StructType([*struct(publication_id=BIGINT), *FORECASTS.schema]),
)

# Input files from modellers and planners. These may contain duplicate rows.
MODEL_PREDICTIONS = Table(
    "model_predictions",
    struct(
        game_id=BIGINT,
        model_name=STRING,
        split_name=STRING,
        game_date=DATE,
        season=INT,
        attendance=INT,
        pred_attendance=DOUBLE,
    ),
)
SCENARIOS = Table(
    "scenarios",
    struct(
        scenario_id=BIGINT,
        submitted_at=TIME,
        home_team=STRING,
        day_of_week=STRING,
        opponent_strength=STRING,
        temp_f=INT,
        precipitation_mm=DOUBLE,
        home_win_pct_10=DOUBLE,
        promo=BOOLEAN,
    ),
)
