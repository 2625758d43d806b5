"""Jobs that write sorted, human-readable CSV files."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from pricetide.functions.dates import month_label, month_start
from pricetide.jobs.datasets import economy_table
from pricetide.jobs.leaderboards import core_leaderboard
from pricetide.operators.series import POSITION, Series, number_rows
from pricetide.plans.dataset import with_year_and_month
from pricetide.plans.sectors import clean_panel
from pricetide.runtime import resolve_output_dir, run_concurrently
from pricetide.sources.csv_tables import partition_and_sort, write_csv
from pricetide.sources.tables import read_table


def _publish_sorted(
    output_dir: str,
    name: str,
    rows: DataFrame,
    owner: str,
    order: list[str],
    label: Column,
) -> DataFrame:
    """Write a table partitioned by ``owner`` and sorted by ``order``, and return its records numbered in file order."""
    written_df = write_csv(
        partition_and_sort(rows, [owner], *order),
        f"{output_dir}/{name}",
        whole_files=True,
    )
    lines_df = written_df.select(
        owner, label.alias("record_label"), monotonically_increasing_id().alias("line")
    )
    return number_rows(lines_df, Series([owner], ["line"]).measured(written_df)).select(
        lit(name).alias("output_name"),
        col(owner).alias("owner_id"),
        col(POSITION).cast("int").alias("record_no"),
        "record_label",
    )


def publish_ordered_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``dataset`` sorted by month, the cleaned sector ``panel`` by sector and month, and ``leaderboard`` by rank.

    All rows of an economy, area or series are contiguous in a single file. Returns a manifest read back from the
    files: each record's row number within its partition key, and its month, row id or model.
    """
    output_dir = resolve_output_dir(spark, output_dir, "ordered-files")
    dataset_df = with_year_and_month(economy_table(spark, input_dir))
    panel_df = clean_panel(read_table(spark, input_dir, "sector_panel"))
    leaderboard_df = core_leaderboard(spark, input_dir)
    month = month_label(month_start(col("ref_year"), col("month_code")))
    table_specs = [
        ("dataset", dataset_df, "economy_id", ["ref_year", "month_code"], month),
        (
            "panel",
            panel_df,
            "area_id",
            ["sector", "month_start", "row_id"],
            col("row_id").cast("string"),
        ),
        ("leaderboard", leaderboard_df, "series_id", ["model_rank"], col("model")),
    ]
    manifest_dfs = run_concurrently(
        spark, *[partial(_publish_sorted, output_dir, *spec) for spec in table_specs]
    )
    return reduce(DataFrame.unionByName, manifest_dfs)
