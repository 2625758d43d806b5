"""Jobs that forecast the inflation of each series in ``monthly_series``.

Tree ensembles that are fitted only once are trained on all series pooled; all other models are fitted per series.
Series that fail validation or are too short for the backtest produce no rows; ``run_summary`` reports the reason.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricetide.functions.numbers import total
from pricetide.models.catalog import BASELINES
from pricetide.models.learner import Model
from pricetide.models.seasonal import SAME_MONTH_MEAN
from pricetide.models.trees import TreeEnsemble
from pricetide.operators.skew import null_safe_join
from pricetide.operators.splits import HOLDOUT
from pricetide.plans import experiments, forecasts
from pricetide.plans.stored_backtest import StoredBacktest
from pricetide.plans.study import HOLDOUT_START, StudyConfig
from pricetide.runtime import checkpoint, resolve_output_dir
from pricetide.sources.tables import read_monthly

# Prediction columns for the members of the voting ensemble, in member order.
_ENSEMBLE_MEMBER_COLUMNS = (
    "ridge_predicted",
    "lasso_predicted",
    "boosting_predicted",
    "regularized_predicted",
)


def walk_forward(
    spark: SparkSession,
    input_dir: str,
    models: Sequence[str] = BASELINES,
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Predict each holdout month with the given built-in models, refitting on all earlier months."""
    features_df = study.feature_rows(read_monthly(spark, input_dir))
    predictions_df = study.predictions(features_df, study.models(models), [HOLDOUT])
    return predictions_df.select(
        *study.keys, "model", "month_start", "actual", "predicted"
    )


def forecast_naive_baselines(
    spark: SparkSession, input_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Backtest the naive (previous month) and seasonal naive (same month last year) baselines."""
    return walk_forward(spark, input_dir, BASELINES, study)


def forecast_linear(
    spark: SparkSession, input_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Backtest ordinary least squares one month ahead."""
    return walk_forward(spark, input_dir, ["linear"], study).drop("model")


def forecast_ridge(
    spark: SparkSession, input_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Backtest ridge regression one month ahead."""
    return walk_forward(spark, input_dir, ["ridge"], study).drop("model")


def forecast_lasso(
    spark: SparkSession, input_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Backtest lasso regression one month ahead."""
    return walk_forward(spark, input_dir, ["lasso"], study).drop("model")


def forecast_elastic_net(
    spark: SparkSession, input_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Backtest elastic-net regression one month ahead."""
    return walk_forward(spark, input_dir, ["elastic_net"], study).drop("model")


def forecast_knn(
    spark: SparkSession, input_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Backtest k-nearest neighbors regression (k=5) one month ahead."""
    return walk_forward(spark, input_dir, ["knn"], study).drop("model")


def backtest_custom_model(
    spark: SparkSession,
    input_dir: str,
    model: Model = SAME_MONTH_MEAN,
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Evaluate a custom model with the same cross-validation folds and one-step backtest as the built-in models."""
    predictions_df = study.predictions(
        study.feature_rows(read_monthly(spark, input_dir)), [model]
    )
    return predictions_df.select(
        *study.keys, "month_start", "scheme", "split_no", "actual", "predicted"
    )


def forecast_svr(
    spark: SparkSession,
    input_dir: str,
    cutoff: datetime.date = HOLDOUT_START,
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Fit support vector regression on the months before ``cutoff``, and predict both training and holdout months."""
    features_df = study.feature_rows(read_monthly(spark, input_dir))
    model = replace(study.model("svr"), name="predicted")
    return forecasts.forecast_from(
        features_df, study, [model], cutoff, predict_training=True
    )


def _forecast_with_tree_model(
    spark: SparkSession,
    input_dir: str,
    name: str,
    cutoff: datetime.date,
    study: StudyConfig,
) -> DataFrame:
    features_df = study.feature_rows(read_monthly(spark, input_dir))
    return forecasts.pooled_tree_forecasts(
        features_df, study, {"predicted": study.model(name).learner}, cutoff
    )


def forecast_random_forest(
    spark: SparkSession,
    input_dir: str,
    cutoff: datetime.date = HOLDOUT_START,
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Train an MLlib random forest on the months before ``cutoff`` and predict the remaining months."""
    return _forecast_with_tree_model(spark, input_dir, "random_forest", cutoff, study)


def forecast_gradient_boosting(
    spark: SparkSession,
    input_dir: str,
    cutoff: datetime.date = HOLDOUT_START,
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Train gradient-boosted trees on the months before ``cutoff`` and predict the remaining months."""
    return _forecast_with_tree_model(
        spark, input_dir, "gradient_boosting", cutoff, study
    )


def forecast_regularized_boosting(
    spark: SparkSession,
    input_dir: str,
    cutoff: datetime.date = HOLDOUT_START,
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Forecast from ``cutoff`` onward using deeper boosted trees with feature subsampling and a minimum leaf size.

    The minimum leaf size approximates leaf penalties, and features are subsampled per node.
    """
    return _forecast_with_tree_model(
        spark, input_dir, "regularized_boosting", cutoff, study
    )


def forecast_voting(
    spark: SparkSession,
    input_dir: str,
    cutoff: datetime.date = HOLDOUT_START,
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Forecast from ``cutoff`` onward with ridge, lasso and two boosted models, returning each prediction and the mean."""
    features_df = checkpoint(study.feature_rows(read_monthly(spark, input_dir)))
    ensemble = study.model("voting")
    members = dict(zip(_ENSEMBLE_MEMBER_COLUMNS, ensemble.learner.members))
    tree_learners = {
        name: member
        for name, member in members.items()
        if isinstance(member, TreeEnsemble)
    }
    linear_models = [
        Model(name, member, ensemble.features)
        for name, member in members.items()
        if name not in tree_learners
    ]
    predictions_df = null_safe_join(
        forecasts.forecast_from(features_df, study, linear_models, cutoff).drop(
            "is_holdout"
        ),
        forecasts.pooled_tree_forecasts(features_df, study, tree_learners, cutoff).drop(
            "actual"
        ),
        [*study.keys, "month_start"],
    )
    return predictions_df.withColumn(
        "predicted", total(map(col, members)) / len(members)
    )


def tune_penalties(
    spark: SparkSession, input_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Tune each series' ridge, lasso and elastic-net penalties by cross-validation, excluding the holdout set."""
    return experiments.search_penalties(
        study.feature_rows(read_monthly(spark, input_dir)), study
    )


def recursive_forecast(
    spark: SparkSession,
    input_dir: str,
    model: str = "ridge",
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Compare one-step-ahead holdout predictions with a recursive multi-step forecast."""
    return forecasts.recursive_predictions(
        read_monthly(spark, input_dir), study, study.model(model)
    )


def extra_indicator_gain(
    spark: SparkSession,
    input_dir: str,
    indicator: str = "fx_price",
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Measure whether adding an indicator (the exchange rate by default) improves each series' ridge backtest."""
    return experiments.indicator_gain(
        read_monthly(spark, input_dir), study, study.model("ridge").learner, indicator
    )


def nowcast_advantage(
    spark: SparkSession, input_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Measure how much each series' ridge accuracy improves with current-month indicators over lagged ones."""
    return experiments.compare_current_and_lagged_indicators(
        read_monthly(spark, input_dir), study, study.model("ridge").learner
    )


def next_month_forecast(
    spark: SparkSession, input_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Forecast the next month of each series with ridge regression, using no data from that month."""
    return forecasts.next_month(
        study.feature_rows(read_monthly(spark, input_dir)),
        study,
        study.model("ridge").learner,
    )


def resume_backtest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model: str = "ridge",
    instalment: int = 12,
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Write a one-step backtest to ``backtest/<model>`` in batches of ``instalment`` forecast origins until complete.

    To resume after an interruption, rerun with the same output directory: stored origins are not refitted or
    rewritten. If months have been added since the last run, they are predicted incrementally.
    """
    stored_backtest = StoredBacktest(
        spark,
        f"{resolve_output_dir(spark, output_dir, 'backtest')}/backtest/{model}",
        study,
    )
    return stored_backtest.finish(
        checkpoint(study.feature_rows(read_monthly(spark, input_dir))),
        study.model(model),
        instalment,
    )
