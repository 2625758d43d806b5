"""Exact top-k inner product search using a pivot table (Micó, Oncina and Vidal, 1994).

Each vector stores its distances to a set of pivots. By the triangle inequality, the distance between a query and a
candidate is at least the largest difference between their distances to any pivot. Since 2 q.x = |q|² + |x|² - |q - x|²,
this gives an upper bound on their inner product. Candidates are scored in descending order of that bound, and the
search stops once all remaining bounds are below the k-th best score.

Queries and candidates are partitioned into blocks, and each pair of blocks (a tile) is searched within one task.
Pruning is most effective on data with low intrinsic dimensionality and saves little when it is high.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from pricetide.llm.batches import to_list_array, map_batches
from pricetide.llm.documents import LookupTable
from pricetide.runtime import checkpoint, task_count_by_cores

# Bounds are doubles and scores are integers. Widen bounds by a relative tolerance well above any rounding error.
_BOUND_TOLERANCE = 1e-9
_INITIAL_BATCH_SIZE = 64
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return (vec_id, vector), quantizing each component x of ``embedding`` to the integer floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated by id,
    keeping the lexicographically greatest vector. Other columns are ignored.
    """
    components = col("embedding").cast("array<double>")
    valid_df = embeddings.filter(
        col("vec_id").isNotNull() & forall(components, lambda x: F.abs(x) < math.inf)
    )
    vector = transform(components, lambda x: floor(x * scale))
    vectors_df = checkpoint(
        valid_df.select(
            col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
        )
    )
    duplicate_ids = LookupTable(
        vectors_df.groupBy("vec_id").count().filter("count > 1")
    )
    if not duplicate_ids.size:
        return vectors_df
    deduplicated_df = (
        duplicate_ids.onto(vectors_df, ["vec_id"], "left_semi")
        .groupBy("vec_id")
        .agg(F.max("vector"))
    )
    return duplicate_ids.onto(vectors_df, ["vec_id"], "left_anti").union(
        deduplicated_df
    )


def _to_padded_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded matrix with one row per list."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = values
    return matrix


def _choose_pivots(
    candidates: DataFrame, dim: int, pivot_count: int, sample_rows: int
) -> np.ndarray:
    """Select pivots from a sample of the candidates by farthest-first traversal, starting at the origin."""
    sample = candidates.orderBy(xxhash64("vec_id")).limit(sample_rows).toArrow()
    points = np.vstack([np.zeros(dim), _to_padded_matrix(sample["vector"], dim)])
    pivot_indices = [0]
    min_distances = np.full(len(points), np.inf)
    while len(pivot_indices) < pivot_count:
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - points[pivot_indices[-1]], axis=1)
        )
        pivot_indices.append(min_distances.argmax())
    return points[pivot_indices]


def _build_pivot_table(vectors_df: DataFrame, pivots: np.ndarray) -> DataFrame:
    def compute_distances(batch: pa.RecordBatch) -> dict:
        points = _to_padded_matrix(batch["vector"], pivots.shape[1])
        matrix = np.column_stack(
            [np.linalg.norm(points - pivot, axis=1) for pivot in pivots]
        )
        distances = to_list_array(
            matrix.ravel(), np.arange(len(matrix) + 1) * len(pivots)
        )
        return {
            "vec_id": batch["vec_id"],
            "vector": batch["vector"],
            "distances": distances,
        }

    return map_batches(
        vectors_df,
        compute_distances,
        "vec_id bigint, vector array<bigint>, distances array<double>",
    )


def top_k_with_pruning(
    query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, bounds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the top ``k`` ids, their scores and the number of vectors scored. A bound of -inf excludes a vector."""
    order = np.argsort(-bounds)
    best_ids = ids[:0]
    best_scores = np.zeros(0, np.int64)
    scored_count = 0
    eligible_count = np.count_nonzero(bounds > -np.inf)
    while scored_count < eligible_count:
        indices = order[
            scored_count : min(2 * scored_count + _INITIAL_BATCH_SIZE, eligible_count)
        ]
        scored_count += len(indices)
        scores = (vectors.take(indices, axis=0) @ query).astype(np.int64)
        if len(best_ids) == k:
            indices = indices[scores >= best_scores[-1]]
            scores = scores[scores >= best_scores[-1]]
        best_ids = np.append(best_ids, ids[indices])
        best_scores = np.append(best_scores, scores)
        top_indices = np.lexsort((best_ids, -best_scores))[:k]
        best_ids = best_ids[top_indices]
        best_scores = best_scores[top_indices]
        if len(top_indices) == k:
            eligible_count = np.count_nonzero(bounds >= best_scores[-1])
    return best_ids, best_scores, scored_count


def compute_score_bounds(
    query_distances: np.ndarray, pivot_table: np.ndarray
) -> np.ndarray:
    """Return upper bounds on a query's inner products. ``pivot_table`` has one row per pivot, with the origin first."""
    lower_bounds, diff = np.zeros((2, pivot_table.shape[1]))
    for candidate_distances, query_distance in zip(pivot_table, query_distances):
        np.maximum(
            lower_bounds,
            np.abs(
                np.subtract(candidate_distances, query_distance, out=diff), out=diff
            ),
            out=lower_bounds,
        )
    lower_bounds = np.maximum(
        lower_bounds - _BOUND_TOLERANCE * query_distances.max(), 0
    )
    return (
        (query_distances[0] ** 2 + pivot_table[0] ** 2) * (1 + _BOUND_TOLERANCE)
        - lower_bounds**2
    ) / 2


def _select_exact_dtype(query_norm: float, candidate_norm: float) -> type:
    """Return the fastest dtype that gives exact inner products for integer vectors with at most these norms."""
    max_product = max(query_norm, 1) * max(candidate_norm, 1)
    return (
        np.float32
        if max_product < 2**24
        else np.float64 if max_product < 2**52 else np.int64
    )


def _search_tile(
    queries: pa.Table, candidates: pa.Table, pivots: np.ndarray, k: int
) -> pa.Table:
    (pivot_count, dim), ids = pivots.shape, candidates["vec_id"].to_numpy()
    query_table, candidate_table = (
        _to_padded_matrix(table["distances"], pivot_count).T.copy()
        for table in (queries, candidates)
    )
    max_norm = candidate_table[0].max(initial=0)
    results = [np.zeros((3, 0), np.int64)]
    dtype = _select_exact_dtype(query_table[0].max(initial=0), max_norm)
    query_vectors, vectors = (
        _to_padded_matrix(table["vector"], dim).astype(dtype)
        for table in (queries, candidates)
    )
    for query_id, query, distances in zip(
        queries["vec_id"].to_numpy(), query_vectors, query_table.T
    ):
        bounds = compute_score_bounds(distances, candidate_table)
        is_self = ids == query_id
        if (
            distances[0] * max_norm >= 2**63
            and (np.abs(vectors[~is_self] @ query.astype(float)) >= 2**63).any()
        ):
            raise OverflowError(
                f"An inner product of vector {query_id} does not fit into 64 bits."
            )
        best_ids, scores, _ = top_k_with_pruning(
            query, vectors, ids, np.where(is_self, -np.inf, bounds), k
        )
        results.append([np.full(len(scores), query_id), best_ids, scores])
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _block_id(block_count: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(block_count))


def _explode_block_ids(block_count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(block_count - 1)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    pivot_count: int = 32,
    pivot_sample_rows: int = 2_048,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's ``k`` candidates with the highest inner product.

    Both inputs have the (vec_id, vector) schema from :func:`quantize_embeddings`. Self-matches are excluded, ties
    are broken by the smaller vec_id, and a query with fewer than ``k`` candidates returns all of them. Shorter
    vectors are zero-padded. The result is empty if either input is empty. A score that overflows 64 bits is an error.

    Pivots are selected from a sample of ``pivot_sample_rows`` candidates, and ``block_rows`` limits the memory used
    per task. Neither the pivots nor the block size affect the result.
    """
    spark = candidates.sparkSession
    queries, candidates = (
        checkpoint(df.select("vec_id", "vector")) for df in (queries, candidates)
    )
    (query_count, query_dim), (candidate_count, candidate_dim) = (
        df.agg(count("*"), F.max(size("vector"))).first()
        for df in (queries, candidates)
    )
    pivots = _choose_pivots(
        candidates,
        max(query_dim or 1, candidate_dim or 1),
        pivot_count,
        pivot_sample_rows,
    )

    query_blocks = max(math.ceil(query_count / block_rows), 1)
    candidate_blocks = max(
        math.ceil(candidate_count / block_rows),
        math.ceil(spark.sparkContext.defaultParallelism / query_blocks),
    )
    tile_keys = ("query_block", "block")
    partition_count = max(
        task_count_by_cores(spark, per_core=8), query_blocks, candidate_blocks
    )

    def group_by_tile(df: DataFrame, query_block: Column, candidate_block: Column):
        tiled_df = _build_pivot_table(df, pivots).select(
            "*", query_block.alias(tile_keys[0]), candidate_block.alias(tile_keys[1])
        )
        return tiled_df.repartition(partition_count, *tile_keys).groupBy(*tile_keys)

    matches_df = (
        group_by_tile(
            queries, _block_id(query_blocks), _explode_block_ids(candidate_blocks)
        )
        .cogroup(
            group_by_tile(
                candidates,
                _explode_block_ids(query_blocks),
                _block_id(candidate_blocks),
            )
        )
        .applyInArrow(
            lambda left, right: _search_tile(left, right, pivots, k), _RESULT_SCHEMA
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
