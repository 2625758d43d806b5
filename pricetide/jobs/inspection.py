"""Jobs that validate and profile ``monthly_series`` before modelling."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pricetide.jobs.features import feature_family_counts, split_summary
from pricetide.operators.columns import round_measures
from pricetide.operators.quality import (
    quality_summary,
    raise_on_invalid_series,
    with_month_start,
)
from pricetide.operators.skew import find_hot_keys, look_up
from pricetide.operators.statistics import correlations, describe
from pricetide.plans.study import StudyConfig
from pricetide.runtime import checkpoint, resolve_output_dir, run_concurrently
from pricetide.sources.csv_tables import read_csv, write_csv
from pricetide.sources.folders import overwrite_writer
from pricetide.sources.tables import SCHEMAS, read_monthly

_CALENDAR_COLUMNS = ("ref_year", "month_code")


def _describe_series(
    spark: SparkSession, input_dir: str, study: StudyConfig
) -> DataFrame:
    monthly_df = read_monthly(spark, input_dir)
    return describe(
        monthly_df,
        study.series.measured(monthly_df),
        [*_CALENDAR_COLUMNS, *study.features.measures],
    )


def load_dataset_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the monthly table to CSV as ``monthly_export`` and read its modelling columns back losslessly."""
    path = f"{resolve_output_dir(spark, output_dir, 'export')}/monthly_export"
    write_csv(read_monthly(spark, input_dir), path)
    key_columns = ("series_id", *_CALENDAR_COLUMNS)
    measures = StudyConfig().features.measures
    loaded_df = read_csv(
        spark,
        path,
        {name: SCHEMAS["monthly_series"][name] for name in (*key_columns, *measures)},
    )
    return with_month_start(loaded_df).select(*key_columns, "month_start", *measures)


def validate_series(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Validate the modelling input: a series must have valid, unique, consecutive months and no missing values.

    All rows are written to ``validated/status=<status>``: the ``ok`` partition holds the valid series, and the other
    partitions quarantine invalid series by reason. With ``strict``, any invalid series fails the run before the write.
    """
    monthly_df = read_monthly(spark, input_dir)
    status_df = checkpoint(
        study.verdicts(monthly_df).select(*study.keys, "row_count", "status")
    )
    if strict:
        raise_on_invalid_series(status_df, study.keys)
    monthly_with_status_df = look_up(
        monthly_df,
        status_df.drop("row_count"),
        study.keys,
        find_hot_keys(monthly_df, study.keys),
    )
    path = f"{resolve_output_dir(spark, output_dir, 'validation')}/validated"
    overwrite_writer(monthly_with_status_df, path).partitionBy("status").parquet(path)
    return status_df


def describe_columns(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for each series' modelling columns.

    Also writes them to ``description``, rounded to three decimals.
    """
    stats_df = checkpoint(_describe_series(spark, input_dir, study))
    write_csv(
        round_measures(stats_df),
        f"{resolve_output_dir(spark, output_dir, 'description')}/description",
    )
    return stats_df


def correlation_matrix(
    spark: SparkSession, input_dir: str, study: StudyConfig = StudyConfig()
) -> DataFrame:
    """Compute pairwise correlations between the label, indicators, year and month within each series."""
    return correlations(
        read_monthly(spark, input_dir),
        study.keys,
        [*_CALENDAR_COLUMNS, *study.features.measures],
    )


def dataset_quality_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: StudyConfig = StudyConfig(),
) -> DataFrame:
    """Report row count, date range, duplicates, nulls and continuity per series. Quality issues do not fail the run.

    Writes ``quality``, along with ``description``, ``correlations``, ``feature_families`` and ``splits``.
    """
    output_dir = resolve_output_dir(spark, output_dir, "quality-report")
    report_builders = {
        "quality": lambda: quality_summary(
            read_monthly(spark, input_dir), study.keys, study.features.measures
        ),
        "description": lambda: round_measures(
            _describe_series(spark, input_dir, study)
        ),
        "correlations": lambda: correlation_matrix(spark, input_dir, study),
        "feature_families": lambda: feature_family_counts(spark, input_dir, study),
        "splits": lambda: split_summary(spark, input_dir, study),
    }

    def write_report(name: str) -> DataFrame:
        return write_csv(report_builders[name](), f"{output_dir}/{name}")

    return run_concurrently(
        spark, *[partial(write_report, name) for name in report_builders]
    )[0]
