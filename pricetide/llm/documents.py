"""Shared helpers for document operators: the word pattern, identity columns and skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, struct

from pricetide.operators.skew import (
    MAX_BROADCAST_ROWS,
    find_hot_keys,
    get_hot_key_threshold,
    null_safe_join,
    look_up,
)
from pricetide.runtime import checkpoint

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Ids should be unique. The text checksum distinguishes rows with a duplicate or null id.
IDENTITY_COLUMNS = ("doc_id", "checksum")
IDENTITY_SCHEMA = "doc_id bigint, checksum bigint"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by an empty string."""
    return coalesce(column, lit(""))


def identity_columns() -> list[Column]:
    """Return the expressions that compute a document's ``IDENTITY_COLUMNS``."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        crc32(text_or_empty()).alias("checksum"),
    ]


def pack_rows(docs: DataFrame, *keys: Column | str) -> DataFrame:
    """Select ``keys`` and pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return docs.select(*keys, struct("*").alias("row"))


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join ``df`` to ``lookup``, which has one row per key, salting the hot keys of ``df``."""
    return look_up(df, lookup, keys, find_hot_keys(df, keys), how)


class LookupTable:
    """A narrow table with one row per key, checkpointed and counted so that its size is known before a join."""

    def __init__(self, table: DataFrame):
        self.table = checkpoint(table)
        self.size = self.table.count()

    def onto(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        **column_renames: str,
    ) -> DataFrame:
        """Apply ``column_renames`` to the table and join it to ``df``: broadcast if it is small, otherwise salted."""
        table = self.table.withColumnsRenamed(column_renames)
        if self.size <= min(MAX_BROADCAST_ROWS, get_hot_key_threshold(df.sparkSession)):
            return null_safe_join(df, broadcast(table), keys, how)
        return salted_join(df, table, keys, how)
