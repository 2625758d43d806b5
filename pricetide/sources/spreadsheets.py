"""Load manually maintained CSV files (one per area or series, with descriptive headers) into the input table schemas."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract,
    size,
    when,
    xxhash64,
)

from pricetide.functions.text import parse_number, parse_whole_number
from pricetide.operators.columns import to_ddl, require_columns
from pricetide.operators.skew import broadcast_if_small
from pricetide.runtime import checkpoint, task_count_by_cores
from pricetide.sources.csv_tables import CSV_OPTIONS
from pricetide.sources.tables import MONTH_PRICE_COLUMNS, SCHEMAS

# Mapping of column name to CSV header for each input table.
HEADERS = {
    "sector_panel": {
        "sector": "Sector",
        "year_text": "Year",
        "month_name": "Month",
        "cereals": "Cereals and products",
        "meat_fish": "Meat and fish",
        "egg": "Egg",
        "milk": "Milk and products",
        "oils_fats": "Oils and fats",
        "fruits": "Fruits",
        "vegetables": "Vegetables",
        "pulses": "Pulses and products",
        "sugar": "Sugar and Confectionery",
        "spices": "Spices",
        "soft_drinks": "Non-alcoholic beverages",
        "prepared_meals": "Prepared meals, snacks, sweets etc.",
        "food_beverages": "Food and beverages",
        "tobacco": "Pan, tobacco and intoxicants",
        "clothing": "Clothing",
        "footwear": "Footwear",
        "clothing_footwear": "Clothing and footwear",
        "housing": "Housing",
        "fuel_light": "Fuel and light",
        "household_goods": "Household goods and services",
        "health": "Health",
        "transport": "Transport and communication",
        "recreation": "Recreation and amusement",
        "education": "Education",
        "personal_care": "Personal care and effects",
        "miscellaneous": "Miscellaneous",
        "general_index": "General index",
    },
    "yearly_prices": {
        "product_name": "Product",
        "ref_year": "Year",
        **{column: month for month, column in MONTH_PRICE_COLUMNS.items()},
    },
    "monthly_series": {
        "ref_year": "Year",
        "month_code": "Month",
        "food_index": "Food_Price_Index",
        "fuel_index": "Fuel_Light_Index",
        "general_index": "CPI_General_Index",
        "food_inflation": "Food_Price_Inflation",
        "fuel_inflation": "Fuel_Light_Inflation",
        "general_inflation": "CPI_General_Inflation",
        "fx_price": "USD_INR_Price",
        "crude_price": "Crude_Oil_Price",
        "commodity_index": "Commodity_Price_Index",
    },
}

# Columns that are read as null when missing from a file.
OPTIONAL_COLUMNS = ("housing", "product_name", "fx_price")


class SheetSpec(NamedTuple):
    """Spec for a sheet type: its target ``table``, the ID column derived from the path, and its record key columns."""

    table: str
    owner: str
    label: str | None
    year: str
    month: str | None

    @property
    def headers(self) -> dict[str, str]:
        """Mapping of column name to CSV header."""
        return HEADERS[self.table]


# Keyed by source directory name.
SHEET_SPECS = {
    "sector": SheetSpec("sector_panel", "area_id", "sector", "year_text", "month_name"),
    "prices": SheetSpec("yearly_prices", "area_id", "product_name", "ref_year", None),
    "monthly": SheetSpec("monthly_series", "series_id", None, "ref_year", "month_code"),
}


def _entity_id_from_path(file_path: Column, kind: str) -> Column:
    """Extract the entity ID, e.g. 7 from ``7.csv``, ``7/any.csv`` or ``area_id=7/any.csv``. Non-numeric names are hashed."""
    name = regexp_extract(
        file_path, rf".*/{kind}/(?:\w+=)?([^/]+?)(?:(?i)\.csv|/.+)?$", 1
    )
    return coalesce(name.try_cast("long"), xxhash64(name))


def _read_lines(spark: SparkSession, path: str, num_fields: int) -> DataFrame:
    """Read all records under ``path``, including headers, as ``file``, ``row_id`` and an array of ``num_fields`` ``cells``.

    The reader treats a record with a different field count as corrupt and returns its raw text. For these records,
    ``width`` is an upper bound on the field count; a comma inside a field only adds an unused field.
    """
    fields = [f"field_{i}" for i in range(num_fields)]
    reader = spark.read.schema(
        to_ddl(dict.fromkeys([*fields, "whole"], "string"))
    ).options(multiLine=True, **CSV_OPTIONS)
    return reader.csv(
        path, recursiveFileLookup=True, columnNameOfCorruptRecord="whole"
    ).select(
        col("_metadata.file_path").alias("file"),
        monotonically_increasing_id().alias("row_id"),
        array(*fields).alias("cells"),
        (regexp_count("whole", lit(",")) + 1).alias("width"),
    )


def _read_lines_and_headers(
    spark: SparkSession, path: str, num_fields: int
) -> tuple[DataFrame, DataFrame]:
    """Return all lines and each file's ``header`` and ``header_id``. Re-reads only if a header exceeds ``num_fields``.

    Spark packs only a few dozen files into a task, however small, so coalesce to limit the downstream task count.
    """
    lines_df = checkpoint(
        _read_lines(spark, path, num_fields).coalesce(
            task_count_by_cores(spark, per_core=4)
        )
    )
    header_aggs = min_by("cells", "row_id").alias("header"), min_by(
        "width", "row_id"
    ).alias("width")
    files_df = checkpoint(
        lines_df.groupBy("file").agg(F.min("row_id").alias("header_id"), *header_aggs)
    )
    if (max_fields := files_df.agg(F.max("width")).first()[0] or 0) > num_fields:
        return _read_lines_and_headers(spark, path, max_fields)
    return lines_df.drop("width"), files_df.drop("width")


def read_records(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Read all records of one sheet type as strings, with ``row_id``, ``owner_id``, ``record_no`` and ``file``.

    Each file has its own header, so column order may vary between files. Row IDs increase within a file.
    """
    headers = SHEET_SPECS[kind].headers
    lines_df, files_df = _read_lines_and_headers(spark, f"{root}/{kind}", len(headers))
    column_positions = array(
        *[array_position("header", header) - 1 for header in headers.values()]
    ).cast("array<int>")
    files_df = files_df.withColumn("places", column_positions)

    required_headers = [
        header for name, header in headers.items() if name not in OPTIONAL_COLUMNS
    ]
    for invalid_file in files_df.filter(
        size(array_except(lit(required_headers), "header")) > 0
    ).head(1):
        require_columns(
            list(filter(None, invalid_file.header)), required_headers, invalid_file.file
        )

    records = lines_df.join(broadcast_if_small(files_df.drop("header")), "file").filter(
        "row_id > header_id"
    )
    return records.select(
        "row_id",
        _entity_id_from_path(col("file"), kind).alias("owner_id"),
        (col("row_id") - col("header_id")).cast("int").alias("record_no"),
        "file",
        (col("places")[0] >= 0).alias("has_label"),
        *[get("cells", col("places")[i]).alias(name) for i, name in enumerate(headers)],
    )


def to_input_table(
    records: DataFrame, kind: str, default_product_name: str
) -> DataFrame:
    """Convert records to their input table's schema, keeping ``file``. Unparseable numbers become null."""
    spec = SHEET_SPECS[kind]
    parsers = {"double": parse_number, "int": parse_whole_number}
    schema = SCHEMAS[spec.table]
    df = records.withColumnRenamed("owner_id", spec.owner)
    parsed_cols = {
        name: parsers[type_name](col(name))
        for name, type_name in schema.items()
        if type_name in parsers
    }
    if "product_name" in schema:
        parsed_cols["product_name"] = when(
            col("has_label"), col("product_name")
        ).otherwise(default_product_name)
    return df.withColumns(parsed_cols).select(*schema, "file")


def listed_cells(records: DataFrame, kind: str) -> DataFrame:
    """Unpivot to one row per record and value column, with the cell's location and ``cell_value`` (null if non-numeric)."""
    spec = SHEET_SPECS[kind]
    key_cols = {"label": spec.label, "year_text": spec.year, "month_text": spec.month}
    value_cols = [name for name in spec.headers if name not in key_cols.values()]
    return records.select(
        "*", posexplode(array(*value_cols)).alias("at", "cell")
    ).select(
        lit(kind).alias("sheet_kind"),
        "owner_id",
        "record_no",
        lit(value_cols)[col("at")].alias("column_name"),
        *[
            (col(column) if column else lit(None).cast("string")).alias(name)
            for name, column in key_cols.items()
        ],
        parse_number(col("cell")).alias("cell_value"),
    )
