"""Stages of the sector pipeline: the outputs they write and the file dependencies between them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricetide.functions.dates import parse_stored_date
from pricetide.operators.series import Series
from pricetide.plans import sector_forecast, sectors
from pricetide.plans.sectors import UNCOLLECTED_MEASURES, SECTOR_DATASETS, SECTOR_SERIES
from pricetide.runtime import checkpoint, run_concurrently
from pricetide.sources.csv_tables import read_csv, write_csv
from pricetide.sources.stages import Stage
from pricetide.sources.tables import SECTOR_MEASURES, read_table, resolve_table_path

# Dates are declared as strings because re-saving a dataset in a spreadsheet changes their format.
CLEAN_SCHEMA = {
    "row_id": "bigint",
    "area_id": "bigint",
    "sector": "string",
    "ref_year": "int",
    "month_name": "string",
    "month_start": "string",
    **dict.fromkeys(SECTOR_MEASURES, "double"),
}

# Pipeline phases in execution order, mapped to their main outputs.
PHASES = {
    "clean": ("clean",),
    "split": tuple(SECTOR_DATASETS),
    "derive": ("commodity", "indicators", "forecasts", "price_index"),
}


def read_clean(spark: SparkSession, folder: str, name: str = "clean") -> DataFrame:
    """Read the cleaned table, or one of the sector datasets, from CSV."""
    schema = {
        column: dtype
        for column, dtype in CLEAN_SCHEMA.items()
        if column not in UNCOLLECTED_MEASURES.get(name, ())
    }
    df = read_csv(spark, f"{folder}/{name}", schema)
    return df.withColumn("month_start", parse_stored_date(col("month_start")))


def read_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Read and union the three sector datasets."""
    sector_dfs = run_concurrently(
        spark, *[partial(read_clean, spark, folder, name) for name in SECTOR_DATASETS]
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sector_dfs)


def publish_clean(panel_df: DataFrame, output_dir: str) -> DataFrame:
    """Write ``clean``, ``quarantine`` and ``remaining_nulls``, and return ``clean``."""
    clean_df, _ = run_concurrently(
        panel_df.sparkSession,
        lambda: write_csv(sectors.clean_panel(panel_df), f"{output_dir}/clean"),
        lambda: write_csv(
            sectors.find_invalid_year_rows(panel_df), f"{output_dir}/quarantine"
        ),
    )
    write_csv(sectors.count_nulls_per_column(clean_df), f"{output_dir}/remaining_nulls")
    return clean_df


def publish_datasets(clean_df: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write one dataset per sector, each with its own schema, and return the written datasets by name."""
    write_tasks = [
        partial(
            write_csv, sectors.sector_dataset(clean_df, name), f"{output_dir}/{name}"
        )
        for name in SECTOR_DATASETS
    ]
    return dict(
        zip(SECTOR_DATASETS, run_concurrently(clean_df.sparkSession, *write_tasks))
    )


def publish_forecasts(
    panel_df: DataFrame, output_dir: str, fill_first: bool = False
) -> DataFrame:
    """Write ``forecasts`` and ``too_short``, and return ``forecasts``.

    Expects cleaned rows, or parsed rows with ``fill_first`` set to fill their missing values.
    """

    def build_examples(df: DataFrame, series: Series) -> DataFrame:
        return sector_forecast.build_inflation_examples(
            sectors.fill_gaps(df, series) if fill_first else df, series
        )

    pruned_df = panel_df.drop(
        *set(SECTOR_MEASURES) - {"general_index", *sector_forecast.LEVEL_PREDICTORS}
    )
    all_series = SECTOR_SERIES.measured(pruned_df)
    examples_df = checkpoint(all_series.apart(pruned_df, build_examples))
    forecasts_df, _ = run_concurrently(
        panel_df.sparkSession,
        lambda: write_csv(
            all_series.apart(examples_df, sector_forecast.fit_and_test),
            f"{output_dir}/forecasts",
        ),
        lambda: write_csv(
            sector_forecast.find_short_series(panel_df, examples_df),
            f"{output_dir}/too_short",
        ),
    )
    return forecasts_df


def _build_stages(
    spark: SparkSession, input_dir: str, folder: str
) -> dict[str, list[Stage]]:
    """Build the stages of each phase. Stages within a phase are independent of each other."""
    load_raw = partial(read_table, spark, input_dir)
    load_clean = partial(read_clean, spark, folder)
    panel_paths, price_paths = (
        [resolve_table_path(spark, input_dir, name)]
        for name in ("sector_panel", "yearly_prices")
    )

    def get_paths(*names: str) -> list[str]:
        return [f"{folder}/{name}" for name in names]

    def build_table_stage(
        name: str, build_df: Callable[[], DataFrame], reads: Sequence[str]
    ) -> Stage:
        return Stage(
            lambda: write_csv(build_df(), f"{folder}/{name}"), get_paths(name), reads
        )

    def run_cleaning() -> None:
        publish_clean(load_raw("sector_panel"), folder)

    def run_forecasting() -> None:
        publish_forecasts(read_datasets(spark, folder), folder)

    return {
        "clean": [
            Stage(
                run_cleaning,
                get_paths("clean", "quarantine", "remaining_nulls"),
                reads=panel_paths,
            )
        ],
        "split": [
            Stage(
                lambda: publish_datasets(load_clean(), folder),
                get_paths(*SECTOR_DATASETS),
                reads=get_paths("clean"),
            )
        ],
        "derive": [
            build_table_stage(
                "commodity",
                lambda: sectors.commodity_indices(load_clean()),
                reads=get_paths("clean"),
            ),
            build_table_stage(
                "indicators",
                lambda: sectors.indicators(load_clean()),
                reads=get_paths("clean"),
            ),
            Stage(
                run_forecasting,
                get_paths("forecasts", "too_short"),
                reads=get_paths(*SECTOR_DATASETS),
            ),
            build_table_stage(
                "price_index",
                lambda: sectors.price_indices(load_raw("yearly_prices")),
                reads=price_paths,
            ),
        ],
    }


def run_stages(
    spark: SparkSession, input_dir: str, output_dir: str, stop_after: str | None = None
) -> list[str]:
    """Run the ``PHASES`` up to and including ``stop_after``, and return the names of their main outputs.

    A restart reruns only the stages that were interrupted or have new input, plus their downstream stages.
    """
    if stop_after not in (None, *PHASES):
        raise ValueError(f"Unknown phase {stop_after!r}; choose from {list(PHASES)}.")
    stages = _build_stages(spark, input_dir, output_dir)
    output_names = []
    for phase, names in PHASES.items():
        run_concurrently(
            spark, *[partial(stage.run_if_due, spark) for stage in stages[phase]]
        )
        output_names += names
        if phase == stop_after:
            break
    return output_names
