"""A least-squares forecast of monthly inflation for every area and sector of the cleaned sector table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lit, sqrt, when

from pricetide.functions.numbers import percent_change
from pricetide.models.fitted import fit_models, linear_prediction
from pricetide.models.learner import Model
from pricetide.models.linear import LeastSquares
from pricetide.operators.columns import drop_null_rows
from pricetide.operators.series import (
    LENGTH,
    POSITION,
    Series,
    with_lookback_columns,
    number_rows,
    with_series_aggregates,
)
from pricetide.operators.skew import null_safe_join, look_up
from pricetide.plans.sectors import SECTOR_DATASETS, SECTOR_SERIES

# Index levels used as features to predict a sector's monthly inflation.
LEVEL_PREDICTORS = (
    "food_beverages",
    "fuel_light",
    "vegetables",
    "oils_fats",
    "transport",
)
SECTOR_MODEL = Model(
    "linear",
    LeastSquares(standardize=False),
    (*LEVEL_PREDICTORS, "actual_lag_1", "actual_lag_2"),
)
TRAINING_ROWS = 100


def filter_forecastable_rows(cleaned_panel: DataFrame) -> DataFrame:
    """Keep the rows of the three published sectors that have a non-null ``month_start``."""
    return cleaned_panel.filter(
        col("sector").isin(*SECTOR_DATASETS.values()) & isnotnull("month_start")
    )


def build_inflation_examples(cleaned_panel: DataFrame, series: Series) -> DataFrame:
    """Build numbered rows with the sector model's features and monthly inflation as the label ``actual``.

    An index level that is missing from the table, or null for an entire series, is replaced with a constant
    and so gets zero weight in the fit.
    """
    level_cols = [name for name in LEVEL_PREDICTORS if name in cleaned_panel.columns]
    rows = filter_forecastable_rows(cleaned_panel).select(
        "row_id", *series.keys, "month_start", "general_index", *level_cols
    )

    def build_inflation_columns(window: WindowSpec) -> dict[str, Column]:
        index_lags = [
            col("general_index"),
            *[F.lag("general_index", lag).over(window) for lag in (1, 2, 3)],
        ]
        return dict(
            zip(
                ["actual", "actual_lag_1", "actual_lag_2"],
                map(percent_change, index_lags, index_lags[1:]),
            )
        )

    with_counts = with_series_aggregates(
        rows, series, {f"{name}_count": count(name) for name in level_cols}
    )
    predictors = {name: lit(0.0) for name in LEVEL_PREDICTORS}
    predictors |= {
        name: when(col(f"{name}_count") > 0, col(name)).otherwise(0.0)
        for name in level_cols
    }
    examples = with_lookback_columns(
        with_counts.withColumns(predictors), series, 3, build_inflation_columns
    )
    required_cols = ["actual", *SECTOR_MODEL.features]
    return number_rows(
        drop_null_rows(examples, required_cols).select(
            "row_id", *series.keys, "month_start", *required_cols
        ),
        series,
    )


def fit_and_test(
    examples: DataFrame, series: Series, training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """Fit each series on its first ``training_rows`` rows, predict the rest, and add the per-series ``test_rmse``.

    Only the training rows are grouped. The test rows, which can be arbitrarily many, are scored by joining them
    to the fitted coefficients.
    """
    eligible_rows = examples.filter(col(LENGTH) > training_rows)
    train_set = eligible_rows.filter(col(POSITION) <= training_rows).withColumn(
        "model", lit(SECTOR_MODEL.name)
    )
    fitted_models = fit_models(train_set, series.keys, "actual", [SECTOR_MODEL]).select(
        *series.keys, "parameters"
    )
    test_set = look_up(
        eligible_rows.filter(col(POSITION) > training_rows),
        fitted_models,
        series.keys,
        series.is_long,
        "inner",
    )
    predicted = linear_prediction(SECTOR_MODEL.features).alias("predicted")
    scored = test_set.select("row_id", *series.keys, "month_start", "actual", predicted)
    mse = avg(F.pow(col("actual") - col("predicted"), 2))
    return with_series_aggregates(scored, series, {"test_rmse": mse}).withColumn(
        "test_rmse", sqrt("test_rmse")
    )


def find_short_series(
    cleaned_panel: DataFrame, examples: DataFrame, training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """Return the series that are too short to forecast, with their number of ``usable_rows``."""
    keys = SECTOR_SERIES.keys
    row_counts = examples.groupBy(*keys).agg(count("*").alias("usable_rows"))
    all_series = null_safe_join(
        filter_forecastable_rows(cleaned_panel).select(*keys).distinct(),
        row_counts,
        keys,
        "left",
    ).fillna({"usable_rows": 0})
    return all_series.filter(col("usable_rows") <= training_rows)
