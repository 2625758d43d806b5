"""Cleaning and parsing of string values from manually edited and downloaded files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, replace, rint, when

from pricetide.functions.numbers import finite_or_null

WHITESPACE = " \t\n\x0b\f\r"

# A decimal with optional whitespace, sign, point and exponent. Possessive quantifiers avoid backtracking on bad input.
NUMBER_PATTERN = r"\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+"


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``. Unlike ``$``, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def trimmed(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace. Plain ``trim`` would leave tabs and newlines."""
    return btrim(text, lit(WHITESPACE))


def apply_corrections(text: Column, corrections: Mapping[str, str]) -> Column:
    """Replace values that exactly match a known misspelling."""
    result = text
    for misspelling, replacement in corrections.items():
        result = when(text == misspelling, replacement).otherwise(result)
    return result


def parse_number(text: Column) -> Column:
    """Parse a finite decimal as a double. Return null for anything else, such as ``NA`` or ``-``.

    The regex check comes first because a plain cast parses ``7d`` as 7 and accepts ``nan``.
    """
    return finite_or_null(
        when(matches_fully(text, NUMBER_PATTERN), text.try_cast("double"))
    )


def parse_whole_number(text: Column) -> Column:
    """Parse a whole number in any decimal notation as an integer. Return null for anything else."""
    number = parse_number(text)
    return when(number == rint(number), number.try_cast("int"))


def parse_price(text: Column) -> Column:
    """Parse a price such as ``1,234.56``, ignoring thousands separators."""
    return parse_number(replace(text, lit(","), lit("")))
