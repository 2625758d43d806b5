"""Substring deduplication: remove every passage that occurs more than once in a corpus.

Each sliding window of words gets a Rabin-Karp hash, and Spark counts the hashes. Repeated windows are merged into
maximal intervals, which are removed from the text.

Shuffling one row per window would move several times the size of the corpus. Windows are therefore partitioned by
*anchor*, the smallest hash of a short n-gram in the window (a minimizer; Roberts et al., 2004). Identical windows have
the same anchor and land in the same partition, while about fifteen adjacent windows share an anchor and one row.

Two windows are considered equal if their 64-bit anchors and 64-bit hashes both match.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
)

from pricetide.llm.batches import (
    to_list_array,
    map_batches,
    lengths_to_offsets,
    find_run_starts,
    iter_utf8_bytes,
)
from pricetide.llm.documents import (
    IDENTITY_COLUMNS,
    IDENTITY_SCHEMA,
    LookupTable,
    identity_columns,
)
from pricetide.operators.series import expanding_frame
from pricetide.operators.skew import find_hot_keys, look_up
from pricetide.runtime import checkpoint, task_count_by_cores

# Any large odd number works. It must be odd to be invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_BUCKETS_PER_TASK = 32


def _rabin_karp(word_hashes: np.ndarray, *widths: int) -> list[np.ndarray]:
    """For each width, return the polynomial hash modulo 2**64 of every sliding window of that many words."""
    powers, inverses = (
        np.cumprod(
            np.full(len(word_hashes), pow(_HASH_BASE, exponent, 2**64), np.uint64)
        )
        for exponent in (1, -1)
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(word_hashes * powers)]
    )
    return [
        (
            (prefix_sums[width:] - prefix_sums[:-width])
            * inverses[: len(prefix_sums[width:])]
        ).view(np.int64)
        for width in widths
    ]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _build_window_runs(docs: DataFrame, window_size: int) -> DataFrame:
    """Return one row per run of adjacent windows sharing an ``anchor``, with its ``start`` word and ``hashes``."""
    ngram_size = max(window_size // 4, 1)

    def hash_batch(batch: pa.RecordBatch) -> dict:
        word_hashes = [
            np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
            for text in iter_utf8_bytes(batch["text"])
        ]
        window_hashes, ngram_hashes = _rabin_karp(
            np.concatenate(word_hashes), window_size, ngram_size
        )

        word_counts = np.array([len(doc_hashes) for doc_hashes in word_hashes])
        window_counts = np.maximum(word_counts - window_size + 1, 0)
        row_indices = np.repeat(np.arange(len(word_hashes)), window_counts)
        starts = (
            np.arange(len(row_indices)) - lengths_to_offsets(window_counts)[row_indices]
        )
        positions = lengths_to_offsets(word_counts)[row_indices] + starts

        anchors = _sliding_minimum(ngram_hashes, window_size - ngram_size + 1)[
            positions
        ]
        run_starts = find_run_starts(row_indices, anchors)
        return {
            name: batch[name].take(row_indices[run_starts]) for name in IDENTITY_COLUMNS
        } | {
            "anchor": anchors[run_starts],
            "start": starts[run_starts],
            "hashes": to_list_array(
                window_hashes[positions], np.append(run_starts, len(row_indices))
            ),
        }

    schema = f"{IDENTITY_SCHEMA}, anchor bigint, start int, hashes array<bigint>"
    return map_batches(docs.select(*identity_columns(), "text"), hash_batch, schema)


def _build_hot_anchor_predicate(runs_df: DataFrame) -> Column | None:
    """Return a predicate for anchors in buckets with over half a task's average window count, or None if none exist.

    Anchors are counted in a fixed number of hash buckets, and fewer than two buckets per task can be hot.
    """
    task_count = task_count_by_cores(runs_df.sparkSession)
    bucket = pmod("anchor", lit(task_count * _BUCKETS_PER_TASK))
    bucket_counts_df = checkpoint(
        runs_df.groupBy(bucket.alias("slot")).agg(
            F.sum(size("hashes")).alias("windows")
        )
    )
    total_windows = bucket_counts_df.agg(F.sum("windows")).first()[0] or 0
    hot_buckets = [
        row.slot
        for row in bucket_counts_df.filter(
            col("windows") > total_windows / (2 * task_count)
        ).collect()
    ]
    return bucket.isin(hot_buckets) if hot_buckets else None


def _explode_windows(runs_df: DataFrame) -> DataFrame:
    windows_df = runs_df.select("*", posexplode("hashes").alias("offset", "hash"))
    return windows_df.select(
        *IDENTITY_COLUMNS,
        "anchor",
        "hash",
        (col("start") + col("offset")).alias("start"),
    )


def _filter_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    return (
        df.withColumn("count", count("*").over(Window.partitionBy(*keys)))
        .filter("count > 1")
        .drop("count")
    )


def _find_repeats_by_anchor(runs_df: DataFrame) -> DataFrame:
    """Find repeated windows per anchor partition, skipping runs with a unique anchor and no duplicate hashes."""
    counted_df = runs_df.withColumn(
        "runs", count("*").over(Window.partitionBy("anchor"))
    )
    has_duplicate_hashes = size(array_distinct("hashes")) < size("hashes")
    return _filter_duplicate_keys(
        _explode_windows(counted_df.filter((col("runs") > 1) | has_duplicate_hashes)),
        "anchor",
        "hash",
    )


def _find_repeats_by_hash(runs_df: DataFrame) -> DataFrame:
    """Find repeated windows of hot anchors, using partial aggregation so no task receives every copy of a passage."""
    windows_df = _explode_windows(checkpoint(runs_df))
    keys = ["anchor", "hash"]
    return LookupTable(windows_df.groupBy(*keys).count().filter("count > 1")).onto(
        windows_df, keys, "left_semi"
    )


def _merge_overlapping_windows(repeats_df: DataFrame, window_size: int) -> DataFrame:
    """Merge overlapping windows that start in the same ``window_size``-word block to reduce the next shuffle."""
    grouped = repeats_df.groupBy(
        "anchor", *IDENTITY_COLUMNS, expr(f"start div {window_size}")
    )
    spans_df = grouped.agg(
        F.min("start").alias("start"), (F.max("start") + window_size).alias("end")
    )
    return spans_df.select(*IDENTITY_COLUMNS, "start", "end")


def find_repeated_intervals(docs: DataFrame, window_size: int = 35) -> DataFrame:
    """Return (doc_id, checksum, start, end) for the maximal word intervals covered by repeated windows.

    Intervals are zero-based and ``end`` is exclusive. A window of ``window_size`` words is repeated if it also occurs
    elsewhere in the same or another document. All occurrences are returned. Words are compared without normalization.
    """
    runs_df = _build_window_runs(docs, window_size)
    is_hot = _build_hot_anchor_predicate(runs_df)
    if is_hot is None:
        spans_df = _merge_overlapping_windows(
            _find_repeats_by_anchor(runs_df), window_size
        )
    else:
        cold_df = _find_repeats_by_anchor(runs_df.filter(~is_hot))
        hot_df = _find_repeats_by_hash(runs_df.filter(is_hot))
        spans_df = _merge_overlapping_windows(cold_df, window_size).union(
            _merge_overlapping_windows(hot_df, window_size)
        )

    window_spec = Window.partitionBy(*IDENTITY_COLUMNS).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps_df = spans_df.withColumn("after_gap", col("start") > prev_max_end)
    intervals = gaps_df.withColumn(
        "interval", count_if("after_gap").over(expanding_frame(window_spec))
    ).groupBy(*IDENTITY_COLUMNS, "interval")
    return intervals.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "interval"
    )


def remove_repeated_passages(docs: DataFrame, window_size: int = 35) -> DataFrame:
    """Remove repeated passages and return (doc_id, n_words, n_removed, removed, text) for every row.

    ``removed`` lists the intervals from :func:`find_repeated_intervals`, and ``text`` is the remaining words joined
    with a single space. Null text has no words, and text shorter than a window keeps all its words. Duplicate rows
    each produce an output row and count as repeats of each other. A null id is treated like any other id. Other
    columns are ignored, and empty input produces empty output.
    """

    def remove_intervals(batch: pa.RecordBatch) -> dict:
        columns = {
            "doc_id": batch["doc_id"],
            "removed": batch["removed"],
            "n_words": [],
            "n_removed": [],
            "text": [],
        }
        for text, intervals in zip(
            iter_utf8_bytes(batch["text"]), batch["removed"].to_pylist()
        ):
            words = text.split()
            remaining_words = []
            offset = 0
            for interval in intervals:
                remaining_words += words[offset : interval["start"]]
                offset = interval["end"]
            remaining_words += words[offset:]
            columns["n_words"].append(len(words))
            columns["n_removed"].append(len(words) - len(remaining_words))
            columns["text"].append(b" ".join(remaining_words))
        return columns

    sorted_intervals = sort_array(collect_list(struct("start", "end")))
    intervals_df = (
        find_repeated_intervals(docs, window_size)
        .groupBy(*IDENTITY_COLUMNS)
        .agg(sorted_intervals.alias("removed"))
    )
    texts_df = docs.select(*identity_columns(), "text")
    joined_df = look_up(
        texts_df, intervals_df, IDENTITY_COLUMNS, find_hot_keys(texts_df, ["doc_id"])
    )
    schema = "doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<start: int, end: int>>, text string"
    return map_batches(
        joined_df.withColumn("removed", coalesce("removed", array())),
        remove_intervals,
        schema,
    )
