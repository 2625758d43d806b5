from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from pricetide.llm import jobs, jobs_sql
from pricetide.llm.pivot_search import (
    top_k_with_pruning,
    quantize_embeddings,
    compute_score_bounds,
    top_inner_products,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_search(vectors: list[list[int]], query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        candidates = [(i, vector) for i, vector in enumerate(vectors) if i != query_id]
        neg_scores = [
            (-sum(map(int.__mul__, vectors[query_id], vector)), i)
            for i, vector in candidates
        ]
        results += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(sorted(neg_scores)[:k], start=1)
        ]
    return results


def test_job_matches_reference_sql(spark, holed_dir):
    assert_same_rows(
        jobs.nearest_vectors(spark, holed_dir),
        run_sql(jobs_sql.NEAREST_VECTORS, holed_dir),
    )


@pytest.mark.parametrize(
    "width, largest", [(1, 50), (2, 3), (2, 10**5), (3, 10**9), (24, 100)]
)
def test_blockwise_search_matches_brute_force(spark, width, largest):
    vectors = (
        np.random.default_rng(width).integers(-largest, largest, (400, width)).tolist()
    )
    vectors += [vectors[0]] * 200
    vectors_df = spark.createDataFrame(enumerate(vectors), VECTOR_SCHEMA)
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 2 = 0"), vectors_df, k=7, block_rows=170
    )
    assert collect_sorted_tuples(result_df) == brute_force_search(
        vectors, range(0, 600, 2), 7
    )


def test_upper_bounds_hold_and_prune_most_candidates_in_low_dimensions():
    vectors = np.random.default_rng(1).integers(-1000, 1000, (5000, 3))
    pivot_distances = np.array(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in [0, *vectors[:15]]]
    )
    for query_id in range(100, 120):
        bounds = compute_score_bounds(pivot_distances[:, query_id], pivot_distances)
        scores = vectors @ vectors[query_id]
        _, top_scores, num_scored = top_k_with_pruning(
            vectors[query_id], vectors, np.arange(5000), bounds, 5
        )
        assert (
            (bounds >= scores).all()
            and top_scores.tolist() == sorted(scores, reverse=True)[:5]
            and num_scored < 500
        )


def test_handles_edge_case_vectors(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, None),
        (2, [None, 1.0]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf, 1.0]),
        (5, []),
    ]
    rows += [
        (None, [1.0, 1.0]),
        (6, [0.5]),
        (7, [0.0, 1.0, 9.0]),
        (7, [0.0, 1.0, 9.0]),
        (8, [0.0, 0.0]),
    ]
    vectors_df = quantize_embeddings(
        with_conflicting_columns(
            spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
        )
    )
    actual = collect_sorted_tuples(
        top_inner_products(vectors_df.filter("vec_id = 0"), vectors_df)
    )
    assert actual == [(0, 1, 6, 256 * 128), (0, 2, 5, 0), (0, 3, 8, 0), (0, 4, 7, -256)]


def test_raises_when_score_overflows_int64(spark):
    vectors_df = spark.createDataFrame([(0, [2**40]), (1, [2**40])], VECTOR_SCHEMA)
    with pytest.raises(PythonException, match="does not fit"):
        top_inner_products(vectors_df, vectors_df).collect()
