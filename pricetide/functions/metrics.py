"""Aggregate expressions for forecast error metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

# Lower bound on the MAPE denominator (machine epsilon), which keeps the result finite when the actual is zero.
MIN_DENOMINATOR = 2.0**-52


def rmse(actual: Column, predicted: Column) -> Column:
    """Compute the root mean squared error."""
    error = actual - predicted
    return sqrt(avg(error * error))


def mae(actual: Column, predicted: Column) -> Column:
    """Compute the mean absolute error, clamped to the RMSE if rounding pushes it just above (all errors equal)."""
    raw_mae = avg(F.abs(actual - predicted))
    rmse_value = rmse(actual, predicted)
    return when(
        raw_mae.between(rmse_value, rmse_value * (1 + 1e-12)), rmse_value
    ).otherwise(raw_mae)


def mape(actual: Column, predicted: Column) -> Column:
    """Compute the mean absolute percentage error. Near-zero rates inflate it, so it is reported but not used to rank."""
    return (
        avg(F.abs(actual - predicted) / greatest(F.abs(actual), lit(MIN_DENOMINATOR)))
        * 100
    )


def r_squared(actual: Column, predicted: Column) -> Column:
    """Compute R-squared. Return null for fewer than two rows; for constant actuals, 1 for a perfect fit, else 0."""
    error = actual - predicted
    return (
        when(count(error) < 2, None)
        .when(F.min(actual) == F.max(actual), (F.max(F.abs(error)) == 0).cast("double"))
        .otherwise(1 - try_divide(avg(error * error), var_pop(actual)))
    )


def error_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return all four metrics, aliased as ``rmse``, ``mae``, ``mape`` and ``r2``."""
    metrics = {"rmse": rmse, "mae": mae, "mape": mape, "r2": r_squared}
    return [
        metric_fn(actual, predicted).alias(name) for name, metric_fn in metrics.items()
    ]
