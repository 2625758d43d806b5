"""Near-duplicate document detection with SimHash (Charikar, 2002)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by

from pricetide.llm.batches import map_batches, iter_utf8_bytes
from pricetide.llm.components import connected_components
from pricetide.llm.documents import (
    IDENTITY_COLUMNS,
    IDENTITY_SCHEMA,
    LookupTable,
    identity_columns,
    pack_rows,
)
from pricetide.llm.hamming_trie import find_spanning_edges
from pricetide.runtime import checkpoint

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = np.iinfo(np.uint16).max


def _simhash(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_size, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(_HASH_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while chunk := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        shingle_count += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), "big", signed=True
    )


def compute_fingerprints(docs: DataFrame, shingle_size: int = 3) -> DataFrame:
    """Return (doc_id, checksum, fingerprint) for every row, hashing its full text after ASCII lowercasing.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the word shingles, including
    duplicates. Text with fewer than ``shingle_size`` words forms one shingle. Null or blank text has fingerprint 0.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        fingerprints = [
            _simhash(text, shingle_size) for text in iter_utf8_bytes(batch["text"])
        ]
        return {name: batch[name] for name in IDENTITY_COLUMNS} | {
            "fingerprint": fingerprints
        }

    return map_batches(
        docs.select(*identity_columns(), "text"),
        fingerprint_batch,
        f"{IDENTITY_SCHEMA}, fingerprint bigint",
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the :func:`compute_fingerprints` output with each row's ``root``, ``component_id`` and ``group_size``.

    A group is a connected component of fingerprints linked by a Hamming distance of at most ``max_distance``. Its
    root is its smallest fingerprint, and its id is its smallest doc_id. Texts with no words all have fingerprint 0
    and fall in the same group. Duplicate rows are preserved, and rows with a null id are grouped like any other.
    Other columns are ignored, and empty input produces empty output.

    Fingerprints are deduplicated before the trie traversal, so exact duplicates add no cost to that step.
    """
    fingerprints_df = checkpoint(compute_fingerprints(docs, shingle_size))
    edges_df = find_spanning_edges(
        checkpoint(fingerprints_df.select("fingerprint").distinct()), max_distance
    )
    with_root_df = LookupTable(connected_components(edges_df)).onto(
        fingerprints_df, ["fingerprint"], node="fingerprint"
    )
    with_root_df = checkpoint(
        with_root_df.withColumn("root", coalesce("root", "fingerprint"))
    )

    groups_df = with_root_df.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), count("*").alias("group_size")
    )
    joined_df = LookupTable(groups_df.filter("group_size > 1")).onto(
        with_root_df, ["root"]
    )
    singleton_defaults = {
        "component_id": coalesce("component_id", "doc_id"),
        "group_size": coalesce("group_size", lit(1)),
    }
    return joined_df.withColumns(singleton_defaults)


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest doc_id in each of the :func:`near_duplicate_groups`, preserving all columns.

    If several rows in a group share that id, only one is kept.
    """
    members_df = checkpoint(
        near_duplicate_groups(docs, shingle_size, max_distance).filter("group_size > 1")
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    duplicate_keys = LookupTable(
        members_df.filter(~is_canonical).select(*IDENTITY_COLUMNS).distinct()
    )
    deduplicated_df = duplicate_keys.onto(
        pack_rows(docs, *identity_columns()), IDENTITY_COLUMNS, "left_anti"
    )

    canonical_df = members_df.filter(is_canonical)
    tied_groups = LookupTable(canonical_df.groupBy("root").count().filter("count > 1"))
    if tied_groups.size:
        tied_keys = LookupTable(
            tied_groups.onto(canonical_df, ["root"], "left_semi")
            .select(*IDENTITY_COLUMNS, "root")
            .distinct()
        )
        resolved_df = (
            tied_keys.onto(deduplicated_df, IDENTITY_COLUMNS, "inner")
            .groupBy("root")
            .agg(min_by("row", "checksum").alias("row"))
        )
        deduplicated_df = (
            tied_keys.onto(deduplicated_df, IDENTITY_COLUMNS, "left_anti")
            .select("row")
            .union(resolved_df.select("row"))
        )
    return deduplicated_df.select("row.*")
