"""Error metrics and conformal intervals from a table of predicted and actual attendance.

The table follows the ``MODEL_PREDICTIONS`` schema. It may come from an external backtest or from
the models saved here; all models in it are scored in the same pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    row_number,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from gatecast.functions.numbers import finite_or_null, clip_at_zero
from gatecast.functions.statistics import share, has_variance
from gatecast.operators.lookups import with_summary
from gatecast.operators.quantiles import exact_quantiles, approx_quantiles
from gatecast.plans.features.splits import TEST, VALID, filter_split

# Target fraction of games whose attendance falls within the prediction interval.
COVERAGE = 0.95
BY_MODEL = ("model_name",)


def clean_predictions(df: DataFrame) -> DataFrame:
    """Replace non-finite predictions with null and drop duplicate rows."""
    return df.withColumn(
        "pred_attendance", finite_or_null(col("pred_attendance"))
    ).distinct()


def residual() -> Column:
    """Return actual minus predicted attendance, which is positive when a model underpredicts."""
    return col("attendance") - col("pred_attendance").cast("double")


def is_covered() -> Column:
    """Return whether attendance is within its interval, or null if it or either bound is null."""
    has_bounds = col("lo95").isNotNull() & col("hi95").isNotNull()
    return when(has_bounds, col("attendance").between(col("lo95"), col("hi95")))


def mae() -> Column:
    return avg(F.abs(residual()))


def rmse() -> Column:
    return sqrt(avg(residual() * residual()))


def error_metrics(
    predictions: DataFrame, by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute ``games``, ``mae``, ``rmse`` and ``r2`` over rows with a non-null residual.

    R2 is null when attendance has zero variance.
    """
    attendance = col("attendance")
    unexplained_ratio = try_divide(avg(residual() * residual()), var_pop(attendance))
    return (
        _drop_null_residuals(predictions)
        .groupBy(*by)
        .agg(
            count("*").alias("games"),
            mae().alias("mae"),
            rmse().alias("rmse"),
            when(has_variance(attendance), 1 - unexplained_ratio).alias("r2"),
            *extra_aggs,
        )
    )


def validation_residuals(predictions: DataFrame) -> DataFrame:
    """Return the validation rows with a nullable ``residual`` column."""
    return filter_split(predictions, VALID).withColumn("residual", residual())


def half_widths(predictions: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute ``valid_games`` and ``q95``, the exact 95% quantile of absolute validation error."""
    errors = _validation_errors(predictions)
    return exact_quantiles(
        errors, "error", {"q95": COVERAGE}, by, count_as="valid_games"
    )


def approximate_half_widths(predictions: DataFrame) -> DataFrame:
    """Approximate ``half_widths`` in a single pass using a quantile sketch."""
    q95 = approx_quantiles(col("error"), {"q95": COVERAGE})
    per_model = _validation_errors(predictions).groupBy(*BY_MODEL)
    return per_model.agg(count("*").alias("valid_games"), *q95)


def with_intervals(
    df: DataFrame, widths: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Add the interval bounds ``lo95`` and ``hi95``. Rows without a half-width are dropped."""
    prediction = col("pred_attendance")
    q95 = col("q95")
    calibrated = with_summary(df, widths, by).filter(q95.isNotNull())
    lower = clip_at_zero(prediction - q95)
    upper = prediction + q95
    return calibrated.select(*df.columns, lower.alias("lo95"), upper.alias("hi95"))


def held_out_intervals(
    predictions: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Return the test rows with intervals calibrated on the validation split."""
    return with_intervals(
        filter_split(predictions, TEST), half_widths(predictions, by), by
    )


def compare_models(predictions: DataFrame, widths: DataFrame) -> DataFrame:
    """Return one row per model that has both validation and test metrics, ranked by test RMSE."""

    def compute_split_metrics(
        df: DataFrame, split: str, *extra_aggs: Column
    ) -> DataFrame:
        metrics = error_metrics(df, BY_MODEL, *extra_aggs)
        return metrics.withColumnsRenamed(
            {name: f"{split}_{name}" for name in metrics.columns[1:]}
        )

    valid = compute_split_metrics(filter_split(predictions, VALID), VALID)
    intervals = with_intervals(filter_split(predictions, TEST), widths)
    test = compute_split_metrics(intervals, TEST, share(is_covered()).alias("coverage"))
    models = valid.join(widths.drop("valid_games"), "model_name").join(
        test, "model_name"
    )
    rank = (
        row_number().over(Window.orderBy("test_rmse", "model_name")).alias("model_rank")
    )
    leading_cols = ["model_name", rank, "valid_games", "test_games"]
    return models.select(
        *leading_cols, *models.drop("model_name", "valid_games", "test_games").columns
    )


def _drop_null_residuals(predictions: DataFrame) -> DataFrame:
    return predictions.filter(residual().isNotNull())


def _validation_errors(predictions: DataFrame) -> DataFrame:
    valid = _drop_null_residuals(filter_split(predictions, VALID))
    return valid.withColumn("error", F.abs(residual()))
