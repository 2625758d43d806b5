"""Jobs that ingest manually maintained files as input tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from pricetide.runtime import resolve_output_dir, run_concurrently
from pricetide.sources.folders import exists, write_parquet
from pricetide.sources.spreadsheets import (
    SHEET_SPECS,
    to_input_table,
    listed_cells,
    read_records,
)


def import_spreadsheets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    product_name: str = "crude oil",
) -> DataFrame:
    """Convert the CSV files in the ``sector``, ``prices`` and ``monthly`` directories into the three input tables.

    Each file holds one area or series, and at least one directory must exist. Writes ``sector_panel``,
    ``yearly_prices`` and ``monthly_series``, so ``output_dir`` can be used as the input directory of other jobs.
    Nothing is written if any file is missing a required column. Price files without a product default to
    ``product_name``. Returns every imported cell with its source record.
    """
    sheet_types = [
        sheet_type
        for sheet_type in SHEET_SPECS
        if exists(spark, f"{input_dir}/{sheet_type}")
    ]
    if not sheet_types:
        raise FileNotFoundError(
            f"{input_dir} has none of the folders {', '.join(SHEET_SPECS)}."
        )
    sheet_dfs = run_concurrently(
        spark,
        *[
            partial(read_records, spark, input_dir, sheet_type)
            for sheet_type in sheet_types
        ],
    )
    output_dir = resolve_output_dir(spark, output_dir, "imported")
    for sheet_type, sheet_df in zip(sheet_types, sheet_dfs):
        write_parquet(
            to_input_table(sheet_df, sheet_type, product_name),
            f"{output_dir}/{SHEET_SPECS[sheet_type].table}.parquet",
        )
    return reduce(DataFrame.unionByName, map(listed_cells, sheet_dfs, sheet_types))
