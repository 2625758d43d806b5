"""Date parsing and calendar-month expressions.

Only the years 1900 to 2199 are valid. This catches typos and limits each monthly series to
3,600 rows, so a series can safely be sorted or fitted within a single task.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    concat_ws,
    date_format,
    lit,
    lower,
    make_date,
    nullif,
    raise_error,
    regexp_replace,
    substring,
    when,
)

from pricetide.functions.text import matches_fully

FIRST_YEAR = 1900
LAST_YEAR = 2199
YEAR_PATTERN = r"(?:19|20|21)\d\d"

# English month names, in calendar order.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def is_valid_month(year: Column, month: Column) -> Column:
    """Check that the year and month are in range. Supports predicate pushdown when used as a filter."""
    return year.between(FIRST_YEAR, LAST_YEAR) & month.between(1, 12)


def month_start(year: Column, month: Column) -> Column:
    """Return the first day of the month, or null if the year or month is invalid."""
    return when(is_valid_month(year, month), make_date(year, month, lit(1)))


def month_number(name: Column) -> Column:
    """Map a full English month name (case-insensitive) to 1-12, or null if unrecognized."""
    position = array_position(
        lit([month.lower() for month in MONTH_NAMES]), lower(name)
    )
    return nullif(position.cast("int"), lit(0))


def month_index(date: Column) -> Column:
    """Return an integer index that increases by one per calendar month."""
    return F.year(date) * 12 + F.month(date)


def months_spanned(start_date: Column, end_date: Column) -> Column:
    """Count the calendar months from ``start_date`` to ``end_date``, inclusive."""
    return month_index(end_date) - month_index(start_date) + 1


def month_label(date: Column) -> Column:
    """Format a date as ``yyyy-MM`` for reports."""
    return date_format(date, "yyyy-MM")


def month_angle(date: Column) -> Column:
    """Convert the month to radians for cyclical sine/cosine encoding, making December adjacent to January."""
    return F.month(date) * (2 * math.pi) / 12


def parse_year(text: Column) -> Column:
    """Parse a four-digit year, ignoring surrounding whitespace. Return null if invalid."""
    return when(matches_fully(text, rf"\s*+{YEAR_PATTERN}\s*+"), text.try_cast("int"))


def parse_day_first(text: Column, formats: Sequence[str] = ("dd-MM-yyyy",)) -> Column:
    """Strictly parse a day-first date, returning null if invalid. ``formats`` may differ only in their separators."""
    if unsupported_formats := [
        fmt for fmt in formats if not re.fullmatch(r"dd\WMM\Wyyyy", fmt)
    ]:
        raise ValueError(
            f"Not a format like dd-MM-yyyy or dd/MM/yyyy: {unsupported_formats}"
        )
    patterns = [
        rf"\d\d{re.escape(fmt[2])}\d\d{re.escape(fmt[5])}{YEAR_PATTERN}"
        for fmt in formats
    ]
    iso_text = concat_ws(
        "-", substring(text, 7, 4), substring(text, 4, 2), substring(text, 1, 2)
    )
    return when(matches_fully(text, "|".join(patterns)), iso_text.try_cast("date"))


def parse_stored_date(text: Column) -> Column:
    """Parse a date in our output format (``yyyy-MM-dd``) or as re-saved by a spreadsheet (``M/d/yyyy``).

    Nulls are preserved. Any other value raises an error, since it indicates a corrupt stored table.
    """
    iso_text = regexp_replace(text, r"\A(\d\d?)/(\d\d?)/(\d{4})\z", "$3-$1-$2")
    parsed_date = when(
        matches_fully(iso_text, rf"{YEAR_PATTERN}-\d\d?-\d\d?"),
        iso_text.try_cast("date"),
    )
    parse_error = raise_error(
        concat(lit("Not a date in the form yyyy-MM-dd or M/d/yyyy: "), text)
    )
    return when(text.isNotNull(), coalesce(parsed_date, parse_error))
