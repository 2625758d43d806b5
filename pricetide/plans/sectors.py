"""The wide sector table: cleaning, composite indices and rebased fuel prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, avg, col, count, expr, lit, when

from pricetide.functions.dates import month_number, month_start, parse_year
from pricetide.functions.numbers import row_mean
from pricetide.functions.text import apply_corrections, parse_number, trimmed
from pricetide.operators.columns import require_columns, stack_variants
from pricetide.operators.fill import interpolate
from pricetide.operators.quality import with_month_start
from pricetide.operators.scaling import rebase
from pricetide.operators.series import Series
from pricetide.operators.skew import find_hot_keys, look_up
from pricetide.sources.tables import MONTH_PRICE_COLUMNS, SECTOR_MEASURES

# This table keeps duplicate months, so series length is unbounded. Call measured() before use to detect skew.
SECTOR_SERIES = Series(("area_id", "sector"), order=("month_start", "row_id"))
ROW_COLUMNS = ("row_id", "area_id", "sector", "ref_year", "month_name")

# Known misspellings of month names.
MONTH_CORRECTIONS = {"Marcrh": "March"}

# The sector of each published dataset, and the measures that are not collected for it.
SECTOR_DATASETS = {"rural": "Rural", "urban": "Urban", "combined": "Rural+Urban"}
UNCOLLECTED_MEASURES = {"rural": ("housing",)}

# The food groups of the composite commodity index.
COMMODITY_GROUPS = (
    "cereals",
    "pulses",
    "vegetables",
    "fruits",
    "oils_fats",
    "sugar",
    "spices",
)
INDICATOR_MEASURES = (
    "food_beverages",
    "fuel_light",
    "general_index",
    *COMMODITY_GROUPS,
)

BASE_YEAR = 2013
CRUDE_OIL = "crude oil"


def find_invalid_year_rows(panel: DataFrame) -> DataFrame:
    """Return the raw rows that cleaning rejects because their year cannot be parsed."""
    return panel.filter(parse_year(col("year_text")).isNull())


def parse_panel(
    panel: DataFrame, measures: Sequence[str] = SECTOR_MEASURES
) -> DataFrame:
    """Parse the rows that have a valid year. Rows with an unknown month name are kept with a null ``month_start``."""
    required_cols = [
        "row_id",
        "area_id",
        "sector",
        "year_text",
        "month_name",
        *measures,
    ]
    require_columns(panel.columns, required_cols, "the sector panel")
    year = parse_year(col("year_text"))
    month_name = apply_corrections(trimmed(col("month_name")), MONTH_CORRECTIONS)
    normalized = panel.withColumns({"ref_year": year, "month_name": month_name}).dropna(
        subset="ref_year"
    )
    dated = with_month_start(
        normalized.withColumn("month_code", month_number(col("month_name")))
    )
    return dated.select(
        *ROW_COLUMNS,
        "month_start",
        *[parse_number(col(name)).alias(name) for name in measures],
    )


def fill_gaps(parsed_panel: DataFrame, series: Series) -> DataFrame:
    """Fill null measures by linear interpolation, using the nearest value for leading and trailing nulls."""
    return interpolate(
        parsed_panel,
        series,
        [name for name in parsed_panel.columns if name in SECTOR_MEASURES],
        fill_leading=True,
    )


def clean_panel(
    panel: DataFrame, measures: Sequence[str] = SECTOR_MEASURES
) -> DataFrame:
    """Parse the raw panel and fill its missing values."""
    return fill_gaps(parse_panel(panel, measures), SECTOR_SERIES.measured(panel))


def count_nulls_per_column(df: DataFrame) -> DataFrame:
    """Return one row per ``column_name`` with its null count in ``null_cells``."""
    counts = df.selectExpr(
        *[f"count_if(`{name}` is null) as `{name}`" for name in df.columns]
    )
    return counts.unpivot([], df.columns, "column_name", "null_cells")


def count_missing_cells(panel: DataFrame) -> DataFrame:
    """Count missing values per series and measure, before and after cleaning.

    Interpolation fills a measure completely unless it is null for the entire series, so both counts can be
    derived without running it.
    """
    row_count = col("row_count")
    grouped = parse_panel(panel).groupBy(*SECTOR_SERIES.keys)
    counts = grouped.agg(
        count("*").alias("row_count"),
        *[count(name).alias(name) for name in SECTOR_MEASURES],
    )
    per_measure = counts.unpivot(
        [*SECTOR_SERIES.keys, "row_count"],
        list(SECTOR_MEASURES),
        "measure_name",
        "known",
    )
    return per_measure.select(
        *SECTOR_SERIES.keys,
        "measure_name",
        "row_count",
        (row_count - col("known")).alias("missing_before"),
        when(col("known") == 0, row_count).otherwise(0).alias("missing_after"),
    )


def sector_dataset(cleaned_panel: DataFrame, dataset: str) -> DataFrame:
    """Return the rows of one of ``SECTOR_DATASETS``, dropping the measures that are not collected for its sector."""
    return cleaned_panel.filter(col("sector") == SECTOR_DATASETS[dataset]).drop(
        *UNCOLLECTED_MEASURES.get(dataset, ())
    )


def profile_dataset(df: DataFrame, dataset: str) -> DataFrame:
    """Profile a sector dataset by area: size, month range, non-null value count and mean general index."""
    measures = [name for name in SECTOR_MEASURES if name in df.columns]
    return df.groupBy(lit(dataset).alias("dataset"), "area_id").agg(
        count("*").alias("row_count"),
        F.min("month_start").alias("first_month"),
        F.max("month_start").alias("last_month"),
        lit(len(measures)).alias("measure_columns"),
        expr(" + ".join(f"count({name})" for name in measures)).alias("value_cells"),
        avg("general_index").alias("general_mean"),
    )


def commodity_indices(cleaned_panel: DataFrame) -> DataFrame:
    """Compute each cleaned row's ``commodity_index`` as the unweighted mean of its non-null food groups."""
    require_columns(
        cleaned_panel.columns,
        [*ROW_COLUMNS, *COMMODITY_GROUPS],
        "the cleaned sector table",
    )
    return cleaned_panel.select(
        *ROW_COLUMNS, row_mean(COMMODITY_GROUPS).alias("commodity_index")
    )


def indicators(
    cleaned_panel: DataFrame, id_cols: Sequence[str] = ROW_COLUMNS
) -> DataFrame:
    """Return the food, fuel, commodity and general index of each cleaned row."""
    require_columns(
        cleaned_panel.columns,
        [*id_cols, *INDICATOR_MEASURES],
        "the cleaned sector table",
    )
    return cleaned_panel.select(
        *id_cols,
        col("food_beverages").alias("food_index"),
        col("fuel_light").alias("fuel_index"),
        row_mean(COMMODITY_GROUPS).alias("commodity_index"),
        col("general_index").alias("cpi_index"),
    )


def price_indices(yearly_prices: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Unpivot yearly prices to monthly rows and add a ``price_index`` rebased to average 100 in the base year."""
    id_cols = ["row_id", "area_id", "product_name", "ref_year"]
    require_columns(
        yearly_prices.columns,
        [*id_cols, *MONTH_PRICE_COLUMNS.values()],
        "the yearly prices",
    )
    month_variants = {
        month: {"price": col(column)} for month, column in MONTH_PRICE_COLUMNS.items()
    }
    monthly = yearly_prices.select(
        *id_cols, stack_variants("month_name", month_variants)
    )
    product_series = Series(["area_id", "product_name"], order=["row_id"]).measured(
        monthly
    )
    rebased = rebase(monthly, product_series, "price", col("ref_year") == base_year)
    return rebased.select(*monthly.columns, col("rebased_index").alias("price_index"))


def join_indicators_with_crude(panel: DataFrame, yearly_prices: DataFrame) -> DataFrame:
    """Join each cleaned row's indicators to the ``crude_index`` for its area and month, averaged over duplicates."""
    month = array_position(lit(list(MONTH_PRICE_COLUMNS)), col("month_name")).cast(
        "int"
    )
    crude_indices = (
        price_indices(yearly_prices.filter(col("product_name") == CRUDE_OIL))
        .groupBy("area_id", month_start(col("ref_year"), month).alias("month_start"))
        .agg(avg("price_index").alias("crude_index"))
        .dropna(subset="month_start")
    )
    indicator_rows = indicators(
        clean_panel(panel, INDICATOR_MEASURES),
        ["row_id", "area_id", "sector", "month_start"],
    )
    join_keys = ["area_id", "month_start"]
    return look_up(
        indicator_rows,
        crude_indices,
        join_keys,
        find_hot_keys(parse_panel(panel, measures=()), join_keys),
    )
