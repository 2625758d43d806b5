"""Jobs on the wide-format tables ``sector_panel`` and ``yearly_prices``."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from pricetide.jobs import sector_stages
from pricetide.plans import sectors
from pricetide.runtime import checkpoint, resolve_output_dir, run_concurrently
from pricetide.sources.csv_tables import read_csv, write_csv
from pricetide.sources.tables import read_table


def _read_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "sector_panel")


def clean_sector_panel(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Normalise years and month names, parse numeric columns and fill missing values within each area and sector.

    Writes ``clean``, ``quarantine`` (rows with an invalid year) and ``remaining_nulls`` (null counts per column).
    With ``strict``, an invalid year fails the run instead.
    """
    panel_df = _read_panel(spark, input_dir)
    if strict and (row := sectors.find_invalid_year_rows(panel_df).first()):
        raise ValueError(
            f"Row {row.row_id} of the sector panel has the unusable year {row.year_text!r}."
        )
    return sector_stages.publish_clean(
        panel_df, resolve_output_dir(spark, output_dir, "clean-panel")
    )


def panel_null_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count nulls per series and measure before and after cleaning, to show how many values were imputed."""
    return sectors.count_missing_cells(_read_panel(spark, input_dir))


def split_panel_by_sector(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned table as ``rural`` (without housing), ``urban`` and ``combined``, and profile each."""
    clean_df = checkpoint(sectors.clean_panel(_read_panel(spark, input_dir)))
    datasets = sector_stages.publish_datasets(
        clean_df, resolve_output_dir(spark, output_dir, "sector-datasets")
    )
    return reduce(
        DataFrame.unionByName,
        [sectors.profile_dataset(df, name) for name, df in datasets.items()],
    )


def commodity_index_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``commodity``: the unweighted mean of seven food groups per area, sector and month."""
    commodity_df = sectors.commodity_indices(
        sectors.clean_panel(_read_panel(spark, input_dir), sectors.COMMODITY_GROUPS)
    )
    return write_csv(
        commodity_df,
        f"{resolve_output_dir(spark, output_dir, 'commodity-index')}/commodity",
    )


def indicator_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``indicators``: the food, fuel, commodity and general indices per area, sector and month."""
    indicators_df = sectors.indicators(
        sectors.clean_panel(_read_panel(spark, input_dir), sectors.INDICATOR_MEASURES)
    )
    return write_csv(
        indicators_df,
        f"{resolve_output_dir(spark, output_dir, 'indicators')}/indicators",
    )


def price_index_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    base_year: int = sectors.BASE_YEAR,
) -> DataFrame:
    """Write ``price_index``: the yearly prices unpivoted to monthly rows and indexed to the base year."""
    price_index_df = sectors.price_indices(
        read_table(spark, input_dir, "yearly_prices"), base_year
    )
    return write_csv(
        price_index_df,
        f"{resolve_output_dir(spark, output_dir, 'price-index')}/price_index",
    )


def indicators_with_crude(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join the sector indicators with each area's rebased crude oil index."""
    return sectors.join_indicators_with_crude(
        _read_panel(spark, input_dir), read_table(spark, input_dir, "yearly_prices")
    )


def forecast_by_sector(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a monthly inflation model per area and sector on the first 100 rows, predict the rest and report the error.

    Writes ``forecasts`` and ``too_short`` (series with too few rows for a test set).
    """
    parsed_df = sectors.parse_panel(_read_panel(spark, input_dir))
    return sector_stages.publish_forecasts(
        parsed_df,
        resolve_output_dir(spark, output_dir, "sector-forecasts"),
        fill_first=True,
    )


def forecast_stored_sectors(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the sector forecast on the ``rural``, ``urban`` and ``combined`` datasets stored in ``input_dir``."""
    sectors_df = sector_stages.read_datasets(spark, input_dir)
    return sector_stages.publish_forecasts(
        sectors_df, resolve_output_dir(spark, output_dir, "sector-forecasts")
    )


def run_sector_jobs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Run all sector jobs in order, skipping completed stages, and return row counts per output and area."""
    output_dir = resolve_output_dir(spark, output_dir, "sector-jobs")

    def read_area_ids(name: str) -> DataFrame:
        return read_csv(
            spark, f"{output_dir}/{name}", {"area_id": "bigint"}
        ).withColumn("output_name", lit(name))

    output_names = sector_stages.run_stages(spark, input_dir, output_dir, stop_after)
    output_dfs = run_concurrently(
        spark, *[partial(read_area_ids, name) for name in output_names]
    )
    return (
        reduce(DataFrame.unionByName, output_dfs)
        .groupBy("output_name", "area_id")
        .agg(count("*").alias("row_count"))
    )


def run_sector_jobs_in_two_parts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline through the ``split`` phase, then resume it to write only the remaining outputs."""
    output_dir = resolve_output_dir(spark, output_dir, "sector-jobs")
    sector_stages.run_stages(spark, input_dir, output_dir, stop_after="split")
    return run_sector_jobs(spark, input_dir, output_dir)
