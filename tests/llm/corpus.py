"""Helpers for building small synthetic corpora, and reference implementations to check results against."""

from __future__ import annotations

import os
import random
import re
import string

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Column names the operators use internally, which input columns could collide with.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "checksum",
    "fingerprint",
    "root",
    "count",
    "size",
    "draw",
    "target",
    "epochs",
    "copies",
    "col",
    "digest",
    "document",
    "original",
    "start",
    "removed",
    "statistics",
    "label",
    "score",
    "ids",
    "tree",
    "host",
    "verdict",
    "vector",
    "rank",
    "_salt",
    "_metadata",
    "with.dot",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic sentences totaling ``num_words`` words."""
    rng = random.Random(seed)
    syllables = "an el or ti ush ver pa lo min é ka su".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        word.title() if i % 9 == 0 else word + "." * (i % 9 == 8)
        for i, word in enumerate(words)
    )


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return spark.createDataFrame(
        [(i, text, f"source{i % 3}") for i, text in enumerate(texts)], DOCUMENT_SCHEMA
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return df.select("*", *extra_columns, create_map(lit("a"), lit(1)).alias("tags"))


def read_table_rows(input_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{input_dir}/{table}.parquet").to_pylist()


def index_by_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        parent[max_root] = min_root
    return {node: find(node) for node in nodes}
