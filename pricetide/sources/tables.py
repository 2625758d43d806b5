"""Input table schemas and readers. Each table is stored in the input directory as ``<name>.parquet`` or ``<name>.csv``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.functions.dates import MONTH_NAMES
from pricetide.operators.columns import to_ddl, nullify_non_finite
from pricetide.sources.csv_tables import Schema, read_csv_header, read_csv
from pricetide.sources.folders import UNLIMITED_FILE_AGE_OPTIONS, exists

# Index level columns of the wide sector table, in published order.
SECTOR_MEASURES = (
    "cereals",
    "meat_fish",
    "egg",
    "milk",
    "oils_fats",
    "fruits",
    "vegetables",
    "pulses",
    "sugar",
    "spices",
    "soft_drinks",
    "prepared_meals",
    "food_beverages",
    "tobacco",
    "clothing",
    "footwear",
    "clothing_footwear",
    "housing",
    "fuel_light",
    "household_goods",
    "health",
    "transport",
    "recreation",
    "education",
    "personal_care",
    "miscellaneous",
    "general_index",
)

# Value columns of the monthly modelling table, in published order.
INDEX_COLUMNS = ("food_index", "fuel_index", "general_index")
INFLATION_COLUMNS = ("food_inflation", "fuel_inflation", "general_inflation")
PRICE_COLUMNS = ("fx_price", "crude_price", "commodity_index")
MONTHLY_VALUES = (*INDEX_COLUMNS, *INFLATION_COLUMNS, *PRICE_COLUMNS)
_MONTHLY_COLUMNS = {
    "ref_year": "int",
    "month_code": "int",
    **dict.fromkeys(MONTHLY_VALUES, "double"),
}

# Month columns of the wide price table, keyed by month abbreviation.
MONTH_PRICE_COLUMNS = {month[:3]: f"{month[:3].lower()}_price" for month in MONTH_NAMES}

_FILE_COLUMNS = {
    "file_id": "bigint",
    "folder_id": "bigint",
    "file_name": "string",
    "file_bytes": "binary",
}

# Only streaming queries propagate this column, so it is not required in CSV input.
_FOOTNOTE = "footnote"

SCHEMAS: dict[str, Schema] = {
    "cpi_facts": {
        "row_id": "bigint",
        "economy_id": "bigint",
        "ref_year": "int",
        "month_code": "int",
        **dict.fromkeys(["state_name", "sector", "group_name", "subgroup"], "string"),
        "index_value": "double",
        "inflation": "double",
        "released_at": "timestamp_ntz",
        _FOOTNOTE: "string",
    },
    "market_quotes": {
        "quote_id": "bigint",
        "feed_id": "bigint",
        "date_text": "string",
        "price_text": "string",
        "received_at": "timestamp_ntz",
    },
    "economies": dict.fromkeys(
        ["economy_id", "fx_feed_id", "crude_feed_id", "commodity_feed_id"], "bigint"
    ),
    "source_files": _FILE_COLUMNS,
    "history_files": _FILE_COLUMNS,
    "monthly_series": {"series_id": "bigint", **_MONTHLY_COLUMNS},
    "sector_panel": {
        "row_id": "bigint",
        "area_id": "bigint",
        **dict.fromkeys(
            ["sector", "year_text", "month_name", *SECTOR_MEASURES], "string"
        ),
    },
    "yearly_prices": {
        "row_id": "bigint",
        "area_id": "bigint",
        "product_name": "string",
        "ref_year": "int",
        **dict.fromkeys(MONTH_PRICE_COLUMNS.values(), "double"),
    },
}


def resolve_table_path(spark: SparkSession, input_dir: str, name: str) -> str:
    """Return an input table's Parquet path, or its CSV path if only the CSV exists."""
    parquet_path = f"{input_dir}/{name}.parquet"
    csv_path = f"{input_dir}/{name}.csv"
    return (
        csv_path
        if not exists(spark, parquet_path) and exists(spark, csv_path)
        else parquet_path
    )


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table, converting NaN and infinite values to null."""
    path = resolve_table_path(spark, input_dir, name)
    if path.endswith(".csv"):
        return read_csv(
            spark,
            path,
            {
                column: dtype
                for column, dtype in SCHEMAS[name].items()
                if column != _FOOTNOTE
            },
        )
    return nullify_non_finite(spark.read.parquet(path))


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a published modelling table keyed by ``economy_id`` or ``folder_id``. A ``folder_id`` may be a path."""
    key_schema = (
        {"folder_id": "string"}
        if "folder_id" in read_csv_header(spark, path)
        else {"economy_id": "bigint"}
    )
    return read_csv(spark, path, key_schema | _MONTHLY_COLUMNS)


def resolve_monthly_path(spark: SparkSession, input_dir: str) -> str:
    """Return the modelling input path: ``monthly_series``, falling back to a ``dataset`` published by a build."""
    table_path = resolve_table_path(spark, input_dir, "monthly_series")
    dataset_path = f"{input_dir}/dataset"
    return (
        dataset_path
        if not exists(spark, table_path) and exists(spark, dataset_path)
        else table_path
    )


def read_monthly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the table at :func:`resolve_monthly_path`. A published dataset's key column is copied to ``series_id``."""
    if (path := resolve_monthly_path(spark, input_dir)) != f"{input_dir}/dataset":
        return read_table(spark, input_dir, "monthly_series")
    dataset_df = read_dataset(spark, path)
    return dataset_df.withColumn("series_id", dataset_df[0])


def stream_table(
    spark: SparkSession, landing_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table from the Parquet files arriving in ``landing_dir``."""
    reader = spark.readStream.schema(to_ddl(SCHEMAS[name])).options(
        **UNLIMITED_FILE_AGE_OPTIONS
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return nullify_non_finite(reader.parquet(landing_dir))
