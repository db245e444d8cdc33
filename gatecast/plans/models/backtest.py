"""Walk-forward backtesting with monthly retraining, to track forecast accuracy over a season."""

from __future__ import annotations

import logging
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc

from gatecast.functions.statistics import share
from gatecast.parallel import run_in_parallel
from gatecast.plans.features.splits import VALID
from gatecast.plans.models import scoring
from gatecast.plans.models.learners import Learner
from gatecast.plans.models.training import AttendanceModel
from gatecast.sources.folders import TableFolder
from gatecast.sources.schemas import BIGINT, DATE, DOUBLE, INT, Table, struct
from gatecast.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

# A single fit leaves cores idle between passes, so months run concurrently to improve utilization.
MAX_CONCURRENT_MONTHS = 4

BACKTEST_FORECASTS = Table(
    "backtest_forecasts",
    struct(
        game_id=BIGINT,
        test_month=DATE,
        train_games=BIGINT,
        valid_games=BIGINT,
        game_date=DATE,
        attendance=INT,
        pred_attendance=DOUBLE,
        lo95=DOUBLE,
        hi95=DOUBLE,
    ),
    key=("game_id",),
)


def write_backtest(
    learner: Learner, features: DataFrame, first_month: date, output: TableFolder
) -> DataFrame:
    """Forecast each month from ``first_month`` onward with a model fitted only on earlier games.

    Intervals are calibrated on the previous month, and a new model is trained on all games before
    that. Months without calibration or training data are logged and recorded in ``skipped_months``.
    Writes and returns the forecasts, and writes monthly error metrics, interval half-width and
    coverage to ``backtest_months``.
    """
    games = features.withColumn("test_month", trunc("game_date", "month"))
    # Safe to collect: one row per calendar month, regardless of the number of games.
    sizes = dict(games.groupBy("test_month").count().collect())
    months = sorted(month for month in sizes if month >= first_month.replace(day=1))
    skipped = [m for m in months if _before(m) not in sizes or _before(m) == min(sizes)]
    for month in skipped:
        log.warning(
            "Skipping %s: there are no games to learn from or to calibrate on.", month
        )

    jobs = [
        partial(_forecast, learner, games, m, sizes) for m in months if m not in skipped
    ]
    with scratch_scope(output.spark), output.commit(
        skipped_months=[*map(str, skipped)]
    ) as commit:
        results = []
        for offset in range(0, len(jobs), MAX_CONCURRENT_MONTHS):
            results += run_in_parallel(
                output.spark, *jobs[offset : offset + MAX_CONCURRENT_MONTHS]
            )
        empty_df = output.spark.createDataFrame([], BACKTEST_FORECASTS.schema).limit(0)
        forecasts = commit.replace(
            BACKTEST_FORECASTS, reduce(DataFrame.union, results, empty_df)
        )
        half_width = F.max(col("hi95") - col("pred_attendance")).alias("q95")
        coverage = share(scoring.is_covered()).alias("coverage")
        monthly_metrics = scoring.error_metrics(
            forecasts, ["test_month"], half_width, coverage
        )
        commit.replace("backtest_months", monthly_metrics)
    return forecasts


def _forecast(
    learner: Learner, games: DataFrame, month: date, sizes: dict[date, int]
) -> DataFrame:
    game_month = col("test_month")
    calibration_month = _before(month)
    model = AttendanceModel.fit(learner, games.filter(game_month < calibration_month))
    validation = games.filter(game_month == calibration_month).withColumn(
        "split_name", lit(VALID)
    )
    half_width = scoring.half_widths(model.predict(validation), by=())
    forecasts = scoring.with_intervals(
        model.predict(games.filter(game_month == month)), half_width, by=()
    )
    counts = {
        "train_games": model.encoding.train_games,
        "valid_games": sizes[calibration_month],
    }
    with_counts = forecasts.withColumns(
        {name: lit(count) for name, count in counts.items()}
    )
    return materialize(with_counts.select(*BACKTEST_FORECASTS.columns))


def _before(month: date) -> date:
    return (month - timedelta(days=1)).replace(day=1)
