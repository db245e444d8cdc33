"""Streaming jobs that update the daily forecast trend and score what-if scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from gatecast.operators.keys import with_missing_columns
from gatecast.operators.ranking import latest_per_key
from gatecast.plans.reports import executive, scenarios
from gatecast.plans.reports.views import Views
from gatecast.sources.folders import Commit
from gatecast.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    FORECASTS,
    PUBLICATIONS,
    STRING,
    TIME,
    Table,
    struct,
)
from gatecast.sources.scratch import materialize
from gatecast.streaming.sinks import StreamSink

# The current forecast per game and model. Rows seeded from stored forecasts have no publication ID.
CURRENT_FORECASTS = Table("current_forecasts", PUBLICATIONS.schema, key=FORECASTS.key)
DAILY_TREND = Table(
    "forecast_daily_trend",
    struct(
        game_date=DATE,
        games=BIGINT,
        avg_pred_attendance=DOUBLE,
        avg_lo95=DOUBLE,
        avg_hi95=DOUBLE,
        latest_run=TIME,
    ),
    key=("game_date",),
)
SCENARIO_ANSWERS = Table(
    "scenario_answers",
    struct(
        scenario_id=BIGINT,
        submitted_at=TIME,
        outcome=STRING,
        pred_attendance=DOUBLE,
        lo95=DOUBLE,
        hi95=DOUBLE,
    ),
    key=("scenario_id",),
)


def keep_daily_trend(
    forecasts: DataFrame,
    views: Views,
    sink: StreamSink,
    start_from: DataFrame | None = None,
) -> None:
    """Maintain ``CURRENT_FORECASTS`` and their averages per game date as forecasts are published.

    For each game and model, the entire row with the greatest run time and ``publication_id`` is
    kept; without IDs, ties go to the later batch. ``start_from`` seeds the table on the first run,
    and any streamed forecast overrides a seeded row. Each batch recomputes only the affected dates.
    """
    game_dates_df = materialize(views.game_days())
    key_cols = list(FORECASTS.key)
    version = F.struct("run_ts_utc", "publication_id")

    def apply_updates(updates_df: DataFrame, commit: Commit) -> None:
        commit.upsert(CURRENT_FORECASTS, updates_df)
        affected_dates_df = (
            game_dates_df.join(updates_df, "game_id", "left_semi")
            .select("game_date")
            .distinct()
        )
        games_on_dates_df = game_dates_df.join(
            affected_dates_df, "game_date", "left_semi"
        )
        current_df = commit.read(CURRENT_FORECASTS).join(games_on_dates_df, "game_id")
        commit.upsert(
            DAILY_TREND, executive.daily_trend(current_df, executive.latest_run())
        )

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        latest_df = latest_per_key(batch_df, key_cols, [version, *FORECASTS.columns])
        published_df = sink.folder.read_or_empty(CURRENT_FORECASTS).dropna(
            subset=["publication_id"]
        )
        joined_df = latest_df.join(
            published_df.select(*key_cols, version.alias("current")), key_cols, "left"
        )
        is_newer = col("current").isNull() | (version >= col("current"))
        apply_updates(materialize(joined_df.filter(is_newer)), commit)

    if start_from is not None and not sink.folder.has(CURRENT_FORECASTS):
        with sink.folder.commit() as commit:
            apply_updates(with_missing_columns(start_from, PUBLICATIONS.schema), commit)
    if "publication_id" not in forecasts.columns:
        forecasts = forecasts.withColumn("publication_id", lit(0).cast("long"))
    sink.commit_batches(forecasts, DAILY_TREND.name, write_batch)


def answer_scenarios(requests_df: DataFrame, views: Views, sink: StreamSink) -> None:
    """Deduplicate what-if requests and score them against baselines computed at stream start."""
    baselines_df = materialize(scenarios.team_baselines(scenarios.team_history(views)))
    reason = col("reason")
    outcome = (
        when(reason.isNull(), "scored")
        .when(reason == scenarios.UNKNOWN_TEAM, reason)
        .otherwise("bad_input")
    )

    def write_scores(new_requests_df: DataFrame, commit: Commit) -> None:
        scores_df = scenarios.evaluate_scenarios(
            new_requests_df, baselines_df
        ).withColumn("outcome", outcome)
        commit.upsert(SCENARIO_ANSWERS, scores_df)

    deduplicated_df = requests_df.dropDuplicates(["scenario_id"])
    sink.commit_changes(deduplicated_df, SCENARIO_ANSWERS.name, write_scores)
