"""Batch forecasting for daily count time series."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    expr,
    lit,
    posexplode,
    try_divide,
)

from factloom.periods import Period

# Half-life of the exponential decay applied to observation weights.
_HALF_LIFE_DAYS = 14
# Smoothing pseudo-count: a series needs about this many counts on a weekday to deviate from global seasonality.
_WEEKDAY_PRIOR = 50


def forecast_counts(
    daily_counts: DataFrame,
    keys: Sequence[str],
    count_col: str,
    history: Period,
    horizon: int,
) -> DataFrame:
    """Return a ``predicted`` count per ``forecast_date`` for each series observed in ``history``.

    ``daily_counts`` has one row per series and ``event_date``; missing days count as 0. Most series are too
    sparse to fit individually, so the model multiplies three components: the global trend and weekly
    seasonality, the series' recent share of the total, and a series-specific weekday factor.
    """
    observed = daily_counts.filter(history.covers("event_date")).withColumn(
        "day", datediff("event_date", lit(history.start))
    )
    totals = np.zeros(history.num_days)
    for day, total in observed.groupBy("day").agg(F.sum(count_col)).collect():
        totals[day] = total
    days = np.arange(history.num_days)
    weights = 0.5 ** ((days[-1] - days) / _HALF_LIFE_DAYS)
    weekday_totals = np.bincount(days % 7, weights * totals, minlength=7)

    weighted_count = f"`{count_col}` * pow(0.5, ({days[-1]} - day) / {_HALF_LIFE_DAYS})"
    weekday_sums = ", ".join(
        f"sum(if(day % 7 = {weekday}, {weighted_count}, 0D))" for weekday in range(7)
    )
    series_stats = observed.groupBy(*keys).agg(
        try_divide(
            expr(f"sum({weighted_count})"), lit(float(weekday_totals.sum()))
        ).alias("share"),
        expr(f"array({weekday_sums})").alias("by_weekday"),
    )
    future = series_stats.select(
        "*",
        posexplode(lit(_forecast_totals(totals, weights, horizon))).alias(
            "step", "total"
        ),
    )
    weekday = (col("step") + history.num_days) % 7
    expected_count = col("share") * lit(weekday_totals.tolist())[weekday]
    weekday_factor = (col("by_weekday")[weekday] + _WEEKDAY_PRIOR) / (
        expected_count + _WEEKDAY_PRIOR
    )
    return future.select(
        *keys,
        date_add(lit(history.end), col("step") + 1).alias("forecast_date"),
        (col("total") * col("share") * weekday_factor).alias("predicted"),
    )


def _forecast_totals(
    totals: np.ndarray, weights: np.ndarray, horizon: int
) -> list[float]:
    """Forecast daily totals using weighted log-linear regression with an intercept, trend and weekday effects.

    Days with a zero total are treated as missing data. A small ridge penalty on all coefficients except
    the intercept prevents extreme extrapolation from a short history.
    """
    days = np.arange(len(totals) + horizon)
    design_matrix = np.column_stack(
        [np.ones(len(days)), (days - len(totals)) / 28, np.eye(7)[days % 7]]
    )
    x_train = design_matrix[: len(totals)]
    x_future = design_matrix[len(totals) :]
    weighted_xt = x_train.T * (weights * (totals > 0))
    penalty = np.diag([1e-9] + [0.02] * 8)
    coefficients = np.linalg.solve(
        weighted_xt @ x_train + penalty, weighted_xt @ np.log(np.maximum(totals, 1))
    )
    return np.exp(x_future @ coefficients).tolist()
