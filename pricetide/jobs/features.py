"""Jobs that derive features and splits from ``monthly_series``."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricetide.operators.quality import STATUS_OK, filter_valid_months
from pricetide.operators.scaling import impute_median, standardize
from pricetide.plans.study import HOLDOUT_START, StudyConfig
from pricetide.runtime import resolve_output_dir
from pricetide.sources.csv_tables import write_csv
from pricetide.sources.tables import read_monthly


def build_features(
    spark: SparkSession, input_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Build the label and the 37 level, lag, change, rolling and seasonal features per valid series and month."""
    features_df = study.feature_rows(read_monthly(spark, input_dir))
    return features_df.select(
        *study.keys, "month_start", study.label, *study.features.names
    )


def feature_family_counts(
    spark: SparkSession, input_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Count the features in each of the six families and the nulls caused by warm-up periods and zero prices."""
    return study.features.family_counts(
        study.derived_months(read_monthly(spark, input_dir))
    )


def split_summary(
    spark: SparkSession, input_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Summarize the row count and date range of each series' training and holdout sets."""
    return study.backtest.slice_summary(
        study.feature_rows(read_monthly(spark, input_dir)), study.keys
    )


def expanding_folds(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Return expanding-window cross-validation folds per series. Write ineligible series and reasons to ``skipped``."""
    monthly_df = read_monthly(spark, input_dir)
    features_df = study.feature_rows(monthly_df)
    skipped_df = study.readiness(monthly_df, features_df).filter(
        col("status") != STATUS_OK
    )
    write_csv(skipped_df, f"{resolve_output_dir(spark, output_dir, 'folds')}/skipped")
    return study.backtest.fold_layout(features_df, study.keys)


def impute_training_median(
    spark: SparkSession,
    input_dir: str,
    cutoff: datetime.date = HOLDOUT_START,
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Return all rows with a valid month, imputing missing indicators with each series' median before ``cutoff``."""
    monthly_df = read_monthly(spark, input_dir)
    indicators = study.features.indicators
    indicators_df = filter_valid_months(monthly_df).select(
        *study.keys, "month_start", *indicators
    )
    return impute_median(
        indicators_df,
        study.series.measured(monthly_df),
        indicators,
        col("month_start") < cutoff,
    )


def standardize_features(
    spark: SparkSession, input_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Standardize the features of each series long enough to backtest, using only its training set statistics."""
    features_df = study.feature_rows(read_monthly(spark, input_dir)).filter(
        study.backtest.is_long_enough
    )
    flagged_df = features_df.select(
        *study.keys,
        "month_start",
        study.backtest.is_holdout.alias("is_holdout"),
        *study.features.names,
    )
    return standardize(
        flagged_df, study.series, study.features.names, ~col("is_holdout")
    )
