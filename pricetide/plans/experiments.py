"""Modelling experiments that compare model variants by backtesting them on each series."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, desc, lag, lit, row_number

from pricetide.functions.metrics import rmse
from pricetide.models.leaderboard import comparable
from pricetide.models.learner import Learner, MedianImputedLearner, Model
from pricetide.models.per_series import predict
from pricetide.operators.columns import stack_variants
from pricetide.operators.splits import CV, HOLDOUT
from pricetide.plans.study import StudyConfig

# Regularization strengths (alpha) to search for each model, in ascending order.
PENALTY_GRIDS = {
    "ridge": (0.1, 1.0, 10.0, 100.0),
    "lasso": (0.005, 0.01, 0.05, 0.1),
    "elastic_net": (0.005, 0.01, 0.05, 0.1),
}

# RMSE must decrease by more than this to count as an improvement.
MIN_GAIN = 1e-6


def _rmse_by_model(
    df: DataFrame, study: StudyConfig, models: Sequence[Model], scheme: str
) -> DataFrame:
    """Return a ``<model>_rmse`` column for each model, per series and fold for CV or per series for the holdout."""
    fold_cols = ["split_no"] if scheme == CV else []
    predictions_df = predict(
        study.backtest.tag(df, [scheme]),
        study.keys,
        study.label,
        models,
        carry=fold_cols,
    )
    rmse_aggs = [
        rmse(col("actual"), col(model.name)).alias(f"{model.name}_rmse")
        for model in models
    ]
    return predictions_df.groupBy(*study.keys, *fold_cols).agg(*rmse_aggs)


def search_penalties(
    df: DataFrame,
    study: StudyConfig,
    grids: Mapping[str, Sequence[float]] = PENALTY_GRIDS,
) -> DataFrame:
    """Grid-search alpha by cross-validation and flag the best per series and model; ties go to the larger alpha."""
    trials, trial_cols = [], {}
    for model in study.models(list(grids)):
        for grid_no, alpha in enumerate(grids[model.name], start=1):
            trial_name = f"{model.name}_{grid_no}"
            trials.append(
                Model(trial_name, replace(model.learner, alpha=alpha), model.features)
            )
            trial_cols[trial_name] = {
                "model": lit(model.name),
                "grid_no": lit(grid_no),
                "alpha": lit(float(alpha)),
                "rmse": col(f"{trial_name}_rmse"),
            }
    fold_scores_df = (
        _rmse_by_model(df, study, trials, CV)
        .repartition(*study.keys)
        .select(*study.keys, stack_variants("trial", trial_cols))
    )
    cv_scores_df = fold_scores_df.groupBy(*study.keys, "model", "grid_no", "alpha").agg(
        avg("rmse").alias("cv_rmse_mean")
    )
    rank_window = Window.partitionBy(*study.keys, "model").orderBy(
        comparable("cv_rmse_mean"), desc("alpha")
    )
    return cv_scores_df.withColumn("is_best", row_number().over(rank_window) == 1)


def indicator_gain(
    monthly_df: DataFrame, study: StudyConfig, learner: Learner, indicator: str
) -> DataFrame:
    """Compare each series' holdout RMSE with and without an additional ``indicator``, on the same rows.

    Rows where that indicator is null are kept: each fit imputes the nulls with its own training medians.
    """
    history_cols = study.features.indicator_history(indicator, study.series.window)
    features_df = study.complete_rows(
        study.derived_months(monthly_df, optional=[indicator]).withColumns(history_cols)
    )
    base_model = Model("base", learner, study.features.names)
    extended_model = Model(
        "extended",
        MedianImputedLearner(learner),
        (*base_model.features, indicator, *history_cols),
    )
    is_better = col("base_rmse") - col("extended_rmse") > MIN_GAIN
    return _rmse_by_model(
        features_df, study, [base_model, extended_model], HOLDOUT
    ).withColumn("is_better", is_better)


def compare_current_and_lagged_indicators(
    monthly_df: DataFrame, study: StudyConfig, learner: Learner
) -> DataFrame:
    """Compare each series' holdout RMSE using current-month (nowcast) and previous-month (forecast) indicators.

    Both models are evaluated on the same rows. The forecast uses only data from before the predicted month.
    """
    window = study.series.window
    feature_names = study.features.names
    indicator_features = study.features.indicator_features
    lagged_cols = {
        f"earlier_{name}": lag(name).over(window) for name in indicator_features
    }
    features_df = study.complete_rows(
        study.derived_months(monthly_df).withColumns(lagged_cols)
    )
    forecast_features = (
        *lagged_cols,
        *[name for name in feature_names if name not in indicator_features],
    )
    models = [
        Model("nowcast", learner, feature_names),
        Model("forecast", MedianImputedLearner(learner), forecast_features),
    ]
    return _rmse_by_model(features_df, study, models, HOLDOUT).withColumn(
        "advantage", col("forecast_rmse") - col("nowcast_rmse")
    )
