"""Jobs that rank the deterministic models on ``monthly_series`` and analyse the best model for each series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricetide.models.catalog import ALL_MODELS, BASELINES, DETERMINISTIC_MODELS
from pricetide.models.fitted import score
from pricetide.models.leaderboard import (
    compare_holdout_and_cv_winners,
    count_wins,
    unpivot_errors,
    fold_metrics,
)
from pricetide.operators.distribution import histogram, kernel_density
from pricetide.operators.splits import CV
from pricetide.plans.comparison import Comparison
from pricetide.plans.study import StudyConfig
from pricetide.runtime import resolve_output_dir
from pricetide.sources.csv_tables import write_csv
from pricetide.sources.folders import write_parquet
from pricetide.sources.tables import read_monthly


def _run_comparison(
    spark: SparkSession, input_dir: str, study: StudyConfig
) -> Comparison:
    return Comparison.run(
        read_monthly(spark, input_dir), study, study.models(DETERMINISTIC_MODELS)
    )


def core_leaderboard(
    spark: SparkSession,
    input_dir: str,
    models: Sequence[str] = DETERMINISTIC_MODELS,
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Rank the models for each series by holdout error, and include their cross-validation metrics."""
    return study.leaderboard(
        study.predictions(
            study.feature_rows(read_monthly(spark, input_dir)), study.models(models)
        )
    )


def baseline_leaderboard(
    spark: SparkSession, input_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Rank the naive (previous month) and seasonal naive (previous year) baselines for each series."""
    return core_leaderboard(spark, input_dir, BASELINES, study)


def cross_validate_models(
    spark: SparkSession,
    input_dir: str,
    models: Sequence[str] = DETERMINISTIC_MODELS,
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Evaluate the models on each expanding-window fold of each series."""
    features_df = study.feature_rows(read_monthly(spark, input_dir))
    return fold_metrics(
        study.predictions(features_df, study.models(models), [CV]), study.keys
    )


def cv_vs_holdout(
    spark: SparkSession, input_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Return each model's cross-validation and holdout errors in long format for comparison."""
    return unpivot_errors(core_leaderboard(spark, input_dir, study=study), study.keys)


def model_win_counts(
    spark: SparkSession, input_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Count how often each model ranks first on the holdout and in cross-validation, with mean errors across series."""
    return count_wins(
        core_leaderboard(spark, input_dir, study=study),
        study.keys,
        study.models(DETERMINISTIC_MODELS),
    )


def selection_optimism(
    spark: SparkSession, input_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Estimate each series' selection bias from choosing and evaluating the best model on the same holdout set."""
    return compare_holdout_and_cv_winners(
        core_leaderboard(spark, input_dir, study=study), study.keys
    )


def top_model_predictions(
    spark: SparkSession,
    input_dir: str,
    count: int = 6,
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Return the holdout predictions of the top ``count`` models per series, with each model's rank and error."""
    return _run_comparison(spark, input_dir, study).top_predictions(count)


def best_model_residuals(
    spark: SparkSession, input_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Return the residual of each series' best model for every holdout month."""
    return _run_comparison(spark, input_dir, study).residuals()


def residual_histogram(
    spark: SparkSession, input_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Compute a histogram of each best model's holdout residuals, with automatic bin width."""
    histogram_df = histogram(
        best_model_residuals(spark, input_dir, study), study.keys, "residual"
    )
    return histogram_df.withColumnRenamed("value_count", "residual_count")


def residual_density(
    spark: SparkSession, input_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Compute a kernel density estimate of each best model's holdout residuals."""
    density_df = kernel_density(
        best_model_residuals(spark, input_dir, study), study.keys, "residual"
    )
    return density_df.withColumnRenamed("value", "residual_value")


def permutation_importance(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    count: int = 15,
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Write ``importances``: each best model's top features by permutation importance on the holdout set."""
    comparison = _run_comparison(spark, input_dir, study)
    importances_df = comparison.top_features(comparison.fitted_winners(), count)
    return write_csv(
        importances_df,
        f"{resolve_output_dir(spark, output_dir, 'importances')}/importances",
    )


def run_summary(
    spark: SparkSession, input_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Summarise each series: status, coverage, row counts, and the best model with its error metrics."""
    return _run_comparison(spark, input_dir, study).summary()


def save_best_models(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Save each series' best model, fitted on the rows before the holdout, to ``models``."""
    best_models_df = _run_comparison(spark, input_dir, study).fitted_winners()
    return write_parquet(
        best_models_df, f"{resolve_output_dir(spark, output_dir, 'models')}/models"
    )


def score_saved_models(
    spark: SparkSession,
    input_dir: str,
    models_dir: str,
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Score the months after each series' training period with the models in ``models_dir``, without retraining."""
    features_df = study.feature_rows(read_monthly(spark, input_dir)).withColumn(
        "actual", col(study.label)
    )
    return score(
        spark.read.parquet(models_dir),
        features_df,
        study.keys,
        study.models(ALL_MODELS),
        carry=["actual"],
    )


def save_and_score_best_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Save the best models, then reload them as a separate job would and score the holdout months."""
    output_dir = resolve_output_dir(spark, output_dir, "models")
    save_best_models(spark, input_dir, output_dir, study)
    return score_saved_models(spark, input_dir, f"{output_dir}/models", study)
