"""Scoring and ranking backtest predictions.

Prediction DataFrames contain the series keys, ``model``, ``scheme``, ``split_no``, ``actual`` and ``predicted``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    create_map,
    isnotnull,
    isnull,
    lit,
    row_number,
    stddev_pop,
    struct,
    when,
)

from pricetide.functions.metrics import error_metrics
from pricetide.models.learner import Model
from pricetide.operators.columns import stack_variants
from pricetide.operators.splits import CV
from pricetide.runtime import task_count_by_cores

RANK_BY = ("test_rmse", "cv_rmse_mean", "test_mae")
RANK_DECIMALS = 6


def comparable(figure: str) -> Column:
    """Round a metric column to six decimals for ranking, so floating-point noise does not break ties."""
    return F.round(figure, RANK_DECIMALS)


def _compute_fold_and_holdout_metrics(
    predictions_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute metrics for each fold and for the entire holdout set, whose ``fold`` is null."""
    fold = when(col("scheme") == CV, col("split_no")).alias("fold")
    return predictions_df.groupBy(*keys, "model", fold).agg(
        *error_metrics(col("actual"), col("predicted"))
    )


def fold_metrics(predictions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``rmse``, ``mae``, ``mape`` and ``r2`` per series, model and cross-validation ``fold``."""
    return _compute_fold_and_holdout_metrics(
        predictions_df.filter(col("scheme") == CV), keys
    )


def rank_models(
    predictions_df: DataFrame,
    keys: Sequence[str],
    rank_by: Sequence[str] = RANK_BY,
    rounded: bool = True,
) -> DataFrame:
    """Return ``model_rank``, three cross-validation metrics and four holdout metrics per series and model.

    By default, models are ranked by holdout error, so the winner's holdout score is optimistically biased. Rank by
    ``cv_rmse_mean`` to keep it unbiased. Models with NaN metrics rank last. If ``rounded`` is true, metrics are
    rounded with :func:`comparable` before comparison.
    """

    def cv_metric(metric: str) -> Column:
        return when(isnotnull("fold"), col(metric))

    agg_exprs = {
        "cv_rmse_mean": avg(cv_metric("rmse")),
        "cv_rmse_std": stddev_pop(cv_metric("rmse")),
        "cv_mae_mean": avg(cv_metric("mae")),
        **{
            f"test_{name}": F.max(when(isnull("fold"), col(name)))
            for name in ("rmse", "mae", "mape", "r2")
        },
    }
    metrics_df = _compute_fold_and_holdout_metrics(predictions_df, keys).repartition(
        task_count_by_cores(predictions_df.sparkSession), *keys
    )
    scores_df = metrics_df.groupBy(*keys, "model").agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    rank_window = Window.partitionBy(*keys).orderBy(
        *map(comparable if rounded else col, rank_by), "model"
    )
    return scores_df.select(
        *keys, "model", row_number().over(rank_window).alias("model_rank"), *agg_exprs
    )


def unpivot_errors(leaderboard_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot each model's cross-validation and holdout errors into two rows with ``metric`` and ``rmse``."""
    errors = {
        "CV RMSE Mean": {"rmse": col("cv_rmse_mean")},
        "Test RMSE": {"rmse": col("test_rmse")},
    }
    return leaderboard_df.select(*keys, "model", stack_variants("metric", errors))


def compare_holdout_and_cv_winners(
    leaderboard_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the holdout winner and the cross-validation winner for each series, with their holdout errors.

    The cross-validation winner is selected without using the holdout set, so the difference between the two errors
    is the ``optimism`` of the holdout winner's score.
    """
    holdout_winner = F.min(struct("model_rank", "model", "test_rmse"))
    cv_winner = F.min(struct(comparable("cv_rmse_mean"), "model", "test_rmse"))
    return leaderboard_df.groupBy(*keys).agg(
        holdout_winner["model"].alias("holdout_choice"),
        holdout_winner["test_rmse"].alias("holdout_choice_rmse"),
        cv_winner["model"].alias("cv_choice"),
        cv_winner["test_rmse"].alias("cv_choice_rmse"),
        (cv_winner["test_rmse"] - holdout_winner["test_rmse"]).alias("optimism"),
    )


def count_wins(
    leaderboard_df: DataFrame, keys: Sequence[str], models: Sequence[Model]
) -> DataFrame:
    """Aggregate each model's mean errors and its holdout and cross-validation win counts across all series."""
    family = create_map(
        *[lit(value) for model in models for value in (model.name, model.family)]
    )[col("model")]
    cv_rank = row_number().over(
        Window.partitionBy(*keys).orderBy(comparable("cv_rmse_mean"), "model")
    )
    return (
        leaderboard_df.withColumn("cv_rank", cv_rank)
        .groupBy("model", family.alias("model_family"))
        .agg(
            count("*").alias("series_count"),
            avg("test_rmse").alias("mean_test_rmse"),
            avg("cv_rmse_mean").alias("mean_cv_rmse"),
            count_if(col("model_rank") == 1).alias("holdout_wins"),
            count_if(col("cv_rank") == 1).alias("cv_wins"),
        )
    )
