"""Jobs on the long-format index table ``cpi_facts``. Series are keyed by economy, state, sector, group and subgroup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, year

from pricetide.operators.fill import with_forward_backward_fill, interpolate
from pricetide.operators.quality import find_missing_months, filter_valid_months
from pricetide.operators.scaling import rebase
from pricetide.operators.series import POSITION, head_and_tail
from pricetide.plans import index_series
from pricetide.plans.index_series import INDEX_KEYS, INDEX_SERIES
from pricetide.sources.tables import read_table

_ROW_KEY_COLUMNS = ("row_id", "economy_id", "month_start")


def _read_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "cpi_facts")


def _read_monthly_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    return index_series.deduplicate_months_by_series(_read_facts(spark, input_dir))


def dedup_cpi_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate by series and valid month, keeping the first row with a non-null rate, or else the first row."""
    return index_series.deduplicate_months(_read_facts(spark, input_dir))


def missing_months(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the months missing between the first and last month of each series."""
    return find_missing_months(
        filter_valid_months(_read_facts(spark, input_dir)), INDEX_KEYS
    )


def duplicate_months(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the duplicated months of each series, distinguishing exact duplicates from conflicting rows."""
    return index_series.find_duplicate_months(_read_facts(spark, input_dir))


def series_head_tail(
    spark: SparkSession, input_dir: str, head: int = 5, tail: int = 12
) -> DataFrame:
    """Preview the first ``head`` and last ``tail`` months of each series."""
    preview_df = head_and_tail(
        _read_monthly_facts(spark, input_dir), INDEX_SERIES, head, tail
    )
    row_no = col(POSITION).cast("int").alias("row_no")
    return preview_df.select(
        *INDEX_KEYS,
        "month_start",
        row_no,
        "in_head",
        "in_tail",
        "index_value",
        "inflation",
    )


def subgroup_monthly_means(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the mean index level and inflation rate per economy, basket and month, across all states and sectors."""
    return index_series.basket_means(_read_facts(spark, input_dir))


def interpolate_inflation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fill missing inflation rates in each series by linear interpolation."""
    monthly_df = _read_monthly_facts(spark, input_dir).withColumn(
        "inflation_filled", col("inflation")
    )
    was_filled = (isnull("inflation") & isnotnull("inflation_filled")).alias(
        "was_filled"
    )
    return interpolate(monthly_df, INDEX_SERIES, ["inflation_filled"]).select(
        *_ROW_KEY_COLUMNS, "inflation_filled", was_filled
    )


def fill_index_levels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forward-fill and backward-fill missing index levels in each series."""
    filled_df = with_forward_backward_fill(
        _read_monthly_facts(spark, input_dir), INDEX_SERIES, "index_value"
    )
    fill_columns = ["forward_value", "backward_value"]
    return filled_df.select(
        *_ROW_KEY_COLUMNS, *fill_columns, coalesce(*fill_columns).alias("filled_value")
    )


def index_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute percentage changes over one and three observations, and the months since the previous observation."""
    changes_df = index_series.with_changes(_read_monthly_facts(spark, input_dir))
    return changes_df.select(
        *_ROW_KEY_COLUMNS,
        "previous_index",
        "pct_change_1",
        "pct_change_3",
        "months_since_previous",
    )


def rebase_cpi_series(
    spark: SparkSession, input_dir: str, base_year: int = 2013
) -> DataFrame:
    """Rebase each series so that it averages 100 over the base year."""
    rebased_df = rebase(
        _read_monthly_facts(spark, input_dir),
        INDEX_SERIES,
        "index_value",
        year("month_start") == base_year,
    )
    return rebased_df.select(*_ROW_KEY_COLUMNS, "base_value", "rebased_index")


def inflation_consistency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each series' published inflation rates with the year-over-year change in its published index levels."""
    return index_series.rate_consistency(_read_monthly_facts(spark, input_dir))


def approx_inflation_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate quartiles of the published inflation rates per basket and year, across all economies."""
    return index_series.rate_quartiles(_read_facts(spark, input_dir))


def approx_series_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct series count per month, overall and with a non-null rate, to detect drops in coverage."""
    return index_series.series_coverage(_read_facts(spark, input_dir))
