"""Lossless I/O for CSV tables with headers, preserving numeric precision, whitespace, empty strings and nulls."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import asc_nulls_last, lit, octet_length, replace

from pricetide.operators.columns import to_ddl, nullify_non_finite, require_columns
from pricetide.sources.folders import overwrite_writer

Schema = Mapping[str, str]

# Whether quoted fields contain newlines: true, false, or auto to detect it by scanning the files.
MULTILINE_SETTING = "spark.pricetide.csv.multiLine"

CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The reader converts an unquoted empty field to its null marker, and the marker to null. A non-empty
# marker lets a quoted empty field be read as an empty string.
_NULL_MARKER = "\x00null"


def _is_multiline(spark: SparkSession, path: str) -> bool:
    """Return whether any field contains a newline, detected as a line with an odd number of quotes.

    Multiline CSV files are not splittable. Detection costs one plain-text scan, which is always splittable.
    """
    setting = spark.conf.get(MULTILINE_SETTING, "auto").lower()
    if setting != "auto":
        return setting == "true"
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    return spark.read.text(path).filter(quote_count % 2 == 1).count() > 0


def _build_reader(
    spark: SparkSession, schema: Schema, multiline: bool
) -> DataFrameReader:
    null_options = {"nullValue": _NULL_MARKER} if "string" in schema.values() else {}
    return spark.read.schema(to_ddl(schema)).options(
        header=True, mode="FAILFAST", multiLine=multiline, **CSV_OPTIONS, **null_options
    )


def partition_and_sort(
    rows: DataFrame, partition_cols: Iterable[str], *sort_cols: str
) -> DataFrame:
    """Repartition and sort so that each key's rows are written contiguously to one file, ascending with nulls last."""
    return rows.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, *map(asc_nulls_last, sort_cols)
    )


def read_written_csv(
    rows: DataFrame, path: str, whole_files: bool = False
) -> DataFrame:
    """Read the table that :func:`write_csv` wrote from ``rows``. ``whole_files`` disables file splitting."""
    spark = rows.sparkSession
    schema = dict(rows.dtypes)
    return _build_reader(
        spark,
        schema,
        whole_files or "string" in schema.values() and _is_multiline(spark, path),
    ).csv(path)


def write_csv(rows: DataFrame, path: str, whole_files: bool = False) -> DataFrame:
    """Overwrite ``path`` with one CSV file per task, each with a header, and read it back via :func:`read_written_csv`."""
    overwrite_writer(rows, path).options(
        header=True, maxRecordsPerFile=0, **CSV_OPTIONS
    ).csv(path)
    return read_written_csv(rows, path, whole_files)


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file, or of the first file in a directory."""
    return spark.read.options(header=True, **CSV_OPTIONS).csv(path).columns


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the columns of ``schema``, with their declared types, from a CSV file or directory.

    Columns are matched by header, so extra columns and any column order are allowed. ``headers`` maps column
    names to source headers where they differ. A missing column raises immediately. A value of the wrong
    type, or a file whose header differs from the first file's, fails the Spark job that reads it.
    """
    header_to_column = {(headers or {}).get(name, name): name for name in schema}
    file_headers = read_csv_header(spark, path)
    require_columns(file_headers, header_to_column, path)
    file_schema = {
        header: (
            schema[header_to_column[header]] if header in header_to_column else "string"
        )
        for header in file_headers
    }
    multiline = "string" in file_schema.values() and _is_multiline(spark, path)
    rows = _build_reader(spark, file_schema, multiline).csv(path, enforceSchema=False)
    return nullify_non_finite(
        rows.selectExpr(
            *[f"`{header}` as `{name}`" for header, name in header_to_column.items()]
        )
    )
