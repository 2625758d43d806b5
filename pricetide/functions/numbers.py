"""Numeric column expressions. Missing values are always represented as null."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnull, lit, nanvl, try_divide

# A column counts as constant, up to floating-point noise, if its deviation is within this fraction of its mean.
RELATIVE_TOLERANCE = 1e-12


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null, using the fact that ``value - value`` is NaN for them.

    Avoiding a conditional lets Spark evaluate an expensive ``value`` only once.
    """
    return nanvl(value - (value - value), lit(None))


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of ``terms``, or null if any term is null."""
    return reduce(add, terms)


def null_count(columns: Iterable[str]) -> Column:
    """Count the nulls across ``columns`` in each row."""
    return total(isnull(name).cast("int") for name in columns)


def row_mean(columns: Sequence[str]) -> Column:
    """Return the unweighted row-wise mean of ``columns``, ignoring nulls, or null if all are null."""
    non_null_sum = total(coalesce(name, lit(0.0)) for name in columns)
    return try_divide(non_null_sum, len(columns) - null_count(columns))


def percent_change(value: Column, earlier: Column) -> Column:
    """Return the percentage change from ``earlier`` to ``value``, or null on division by zero or overflow."""
    return finite_or_null((try_divide(value, earlier) - 1) * 100)


def percent_of(value: Column, base: Column) -> Column:
    """Return ``value`` as a percentage of ``base``, or null if ``base`` is zero."""
    return try_divide(value, base) * 100
