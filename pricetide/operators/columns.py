"""Helpers for validating and reshaping columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bround, col, inline, lit, struct

from pricetide.functions.numbers import finite_or_null


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def require_columns(
    available: Sequence[str], required: Iterable[str], source: str
) -> None:
    """Fail fast if any required columns are missing, naming the source and every missing column."""
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnError(
            f"Missing in {source}: {', '.join(missing)}. Found: {', '.join(available)}."
        )


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def output_schema(
    df: DataFrame, passthrough_columns: Iterable[str], **added_columns: str
) -> str:
    """Build the DDL schema of an Arrow UDF that returns ``passthrough_columns`` of ``df`` plus ``added_columns``."""
    dtypes = dict(df.dtypes)
    return to_ddl({name: dtypes[name] for name in passthrough_columns} | added_columns)


def _double_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "double"]


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite doubles with null, the only missing-value representation that operators handle."""
    return df.withColumns(
        {name: finite_or_null(col(name)) for name in _double_columns(df)}
    )


def drop_null_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``.

    ``dropna`` builds a single predicate over all columns, which makes the optimizer's constraint inference
    exponential in the number of derived columns. Separate ``is not null`` predicates avoid this.
    """
    return df.filter(" and ".join(f"`{name}` is not null" for name in columns))


def round_measures(df: DataFrame, decimals: int = 3) -> DataFrame:
    """Round every double column to ``decimals`` places (half to even) for human-readable reports."""
    return df.withColumns(
        {name: bround(name, decimals) for name in _double_columns(df)}
    )


def stack_variants(
    variant_column: str, variants: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Return a generator expression with one row per variant: its name in ``variant_column``, then its values.

    Unlike ``DataFrame.unpivot``, this preserves partitioning, so grouping by series again needs no shuffle.
    """
    structs = [
        struct(
            lit(variant).alias(variant_column),
            *[value.alias(name) for name, value in values.items()],
        )
        for variant, values in variants.items()
    ]
    return inline(array(*structs))
