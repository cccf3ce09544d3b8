"""Forecast active shortages per therapeutic category.

The active count is a running level with small daily changes, so the model is a random walk with
drift. The drift is an exponentially weighted mean of the daily differences. A small category's
drift is mostly noise, so it is shrunk toward the overall growth rate of all categories.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    greatest,
    isnotnull,
    lag,
    lit,
    max_by,
    try_divide,
    when,
)

from rxledger.functions.dates import is_in_dates
from rxledger.operators.days import fill_zeros
from rxledger.scratch import materialize

_CATEGORY_COLUMN = "therapeutic_category"


def fit_drift(
    series: DataFrame,
    last_day: date | None,
    half_life_days: float = 45,
    local_weight: float = 0.4,
) -> DataFrame:
    """Fit each category's ``level`` on ``last_day`` and daily ``drift`` from a gap-free series."""
    active = col("active_shortages")
    delta = active - lag(active).over(
        Window.partitionBy(_CATEGORY_COLUMN).orderBy("state_date")
    )
    weight = F.pow(0.5, datediff(lit(last_day), "state_date") / half_life_days)
    total_weight = F.sum(when(isnotnull("step"), weight))
    mean_delta = try_divide(F.sum(weight * col("step")), total_weight)
    per_category = (
        series.filter(col("state_date") <= lit(last_day))
        .withColumn("step", delta)
        .groupBy(_CATEGORY_COLUMN)
        .agg(
            max_by(active, "state_date").alias("level"),
            coalesce(mean_delta, lit(0.0)).alias("drift"),
            F.max(active).alias("peak"),
        )
        .filter("peak > 0")
    )
    growth = per_category.selectExpr(
        "coalesce(try_divide(sum(drift), sum(level)), 0)"
    ).scalar()
    blended_drift = local_weight * col("drift") + (1 - local_weight) * growth * col(
        "level"
    )
    return per_category.select(_CATEGORY_COLUMN, "level", blended_drift.alias("drift"))


def backtest(
    counts: DataFrame, days: Sequence[date], horizon_days: int = 28
) -> DataFrame:
    """Return forecasts and actuals for the last ``horizon_days`` of ``days``, trained on the rest.

    ``counts`` is the result of ``history.active_by_category`` for those days.
    """
    series = fill_zeros(
        counts, _CATEGORY_COLUMN, "state_date", "active_shortages", days
    )
    series = materialize(series, "active-series")
    last_training_day = max(days[:-horizon_days], default=None)
    model = fit_drift(series, last_training_day).withColumnRenamed(
        _CATEGORY_COLUMN, "fitted"
    )
    days_ahead = datediff("state_date", lit(last_training_day))
    return (
        series.filter(is_in_dates("state_date", days[-horizon_days:]))
        .join(model, col(_CATEGORY_COLUMN).eqNullSafe(col("fitted")))
        .select(
            col("state_date").alias("forecast_date"),
            _CATEGORY_COLUMN,
            col("active_shortages").alias("actual_active"),
            greatest(col("level") + days_ahead * col("drift"), lit(0.0)).alias(
                "forecast"
            ),
            col("level").alias("last_value"),
        )
    )


def sum_absolute_errors(forecasts: DataFrame) -> dict[str, float | None]:
    """Sum the absolute errors of the ``model`` and the naive last-value baseline, ``repeating``."""
    [errors] = forecasts.selectExpr(
        "sum(abs(forecast - actual_active)) AS model",
        "sum(abs(last_value - actual_active)) AS repeating",
    ).collect()
    return errors.asDict()
