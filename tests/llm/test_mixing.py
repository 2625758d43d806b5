from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from pricetide.llm import jobs
from pricetide.llm.mixing import SourceMixer, named_weights
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    index_by_id,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    override_hot_key_threshold,
    get_physical_plan,
    collect_sorted_tuples,
)


def reference_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 2 * sizes[source]
            for source in weights
            if per_weight * weights[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | {
                source: per_weight * weight for source, weight in weights.items()
            }
        targets, weights = targets | capped, {
            source: weights[source] for source in weights if source not in capped
        }


def make_sized_documents(spark, sizes_by_source: dict[str | None, list[int]]):
    rows = [
        ("word " * size, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)], DOCUMENT_SCHEMA
    )


def test_job_matches_reference_targets(spark, holed_dir):
    result_df = jobs.source_mix(spark, holed_dir)
    rows_by_source = defaultdict(list)
    actual = index_by_id(result_df)
    for document in read_table_rows(holed_dir):
        row = actual.pop(document["doc_id"])
        assert row.size == len(split_words(document["text"])) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        rows_by_source[document["source"]].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
    assert (
        not actual
        and None in rows_by_source
        and "Python" not in get_physical_plan(result_df)
        and "Arrow" not in get_physical_plan(result_df)
    )


@pytest.mark.parametrize(
    "volume, expected",
    [
        (0.3, [(None, 0), ("a", 20), ("b", 140), ("c", 140)]),
        (1, [(None, 0), ("a", 20), ("b", 380), ("c", 600)]),
        (5, [(None, 0), ("a", 20), ("b", 380), ("c", 1400)]),
    ],
)
def test_redistributes_excess_until_no_source_exceeds_cap(spark, volume, expected):
    docs_df = make_sized_documents(
        spark, {"a": [10], "b": [10] * 19, "c": [10] * 70, None: [100]}
    )
    counts_df = SourceMixer(named_weights({"a": 1, "b": 1, "c": 1}), volume).counts(
        docs_df
    )
    assert (
        collect_sorted_tuples(counts_df.select("source", "target").distinct())
        == expected
    )
    assert (
        collect_sorted_tuples(
            counts_df.selectExpr("source", "size * copies as taken")
            .groupBy("source")
            .sum()
        )
        == expected
    )


def test_replicated_rows_match_counts_regardless_of_partitioning(spark):
    docs_df = make_sized_documents(
        spark,
        {"big": [1 + i % 17 for i in range(3000)], "blank": [0, 0], None: [5, 40_000]},
    )
    docs_df = with_conflicting_columns(
        docs_df.union(spark.createDataFrame([(None, None, "big")] * 2, DOCUMENT_SCHEMA))
    )
    copies = Counter()
    for row in jobs.SOURCE_MIX.counts(docs_df).collect():
        copies[row.doc_id] += row.copies
    with override_hot_key_threshold(spark, 2):
        mixed_df = jobs.SOURCE_MIX.apply(docs_df.repartition(5))
    assert (
        mixed_df.columns == docs_df.columns
        and Counter(row.doc_id for row in mixed_df.collect()) == +copies
    )
    assert {0, 1, 2} <= set(copies.values())


def test_different_seeds_sample_different_documents(spark):
    docs_df = make_sized_documents(spark, {"a": [3] * 100})
    first, second = (
        collect_sorted_tuples(
            SourceMixer(named_weights({"a": 1}), 0.5, seed=seed).apply(docs_df)
        )
        for seed in (1, 2)
    )
    assert len(first) == len(second) == 50 and first != second
