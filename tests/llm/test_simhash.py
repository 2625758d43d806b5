from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash

from pricetide.llm import jobs
from pricetide.llm.components import connected_components
from pricetide.llm.hamming_trie import find_spanning_edges
from pricetide.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    ascii_lower,
    index_by_id,
    make_documents,
    reference_connected_components,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import override_hot_key_threshold, collect_sorted_tuples


def plain_fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), seed=42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes)),
        2,
    )


def pairs_within_hamming_distance(values, max_distance: int):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def clustered_values(seed: int) -> list[int]:
    """Generate clusters of signed 64-bit integers by random bit-flip walks from a few starting values."""
    rng, values = random.Random(seed), set()
    for start in [0, 2**64 - 1, 2**63, *[rng.getrandbits(64) for _ in range(12)]]:
        cluster = [start]
        for _ in range(40):
            cluster.append(
                rng.choice(cluster)
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            )
        values.update(cluster)
    return [value - (value >> 63 << 64) for value in values]


def test_job_matches_brute_force(spark, holed_dir):
    fingerprints = {
        row["doc_id"]: plain_fingerprint(row["text"])
        for row in read_table_rows(holed_dir)
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    expected = reference_connected_components(fingerprints, edges)
    actual = collect_sorted_tuples(
        jobs.near_duplicates(spark, holed_dir).drop("group_size")
    )
    assert actual == [
        (doc_id, f"{fingerprints[doc_id]:016x}", expected[doc_id])
        for doc_id in sorted(fingerprints)
    ]


def test_edge_case_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "two Words",
        "a b c",
        "É\u00a0é x\x1cy z\x0bw",
        "a a a a a b",
        generate_text(1, 70_000),
    ]
    actual = index_by_id(
        compute_fingerprints(with_conflicting_columns(make_documents(spark, texts)))
    )
    assert [actual[i].fingerprint % 2**64 for i in range(len(texts))] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize(
    "distance, task_fingerprints",
    [(0, 1000), (1, 1000), (2, 1000), (3, 1000), (2, 20), (2, 2)],
)
def test_trie_components_match_brute_force(spark, distance, task_fingerprints):
    values = clustered_values(distance)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    edges = find_spanning_edges(fingerprints_df, distance, task_fingerprints).collect()
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(
        values, pairs_within_hamming_distance(values, distance)
    )


def test_dense_cluster_yields_few_edges(spark):
    edges = find_spanning_edges(spark.range(4096).toDF("fingerprint"), 2).collect()
    assert len(edges) < 2 * 4096 and set(
        reference_connected_components(range(4096), edges).values()
    ) == {0}


@pytest.mark.parametrize("hot_rows", [100_000, 20])
def test_connected_components_on_path_star_and_random_graphs(spark, hot_rows):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(100)] + [(300, leaf) for leaf in range(200, 400)]
    edges += [(rng.randrange(500, 800), rng.randrange(500, 800)) for _ in range(200)]
    with override_hot_key_threshold(spark, hot_rows):
        actual = collect_sorted_tuples(
            connected_components(
                spark.createDataFrame(edges, "left bigint, right bigint")
            )
        )
    assert actual == [
        pair
        for pair in reference_connected_components(range(800), edges).items()
        if pair[0] != pair[1]
    ]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    first, second, third = (generate_text(seed, 3000) for seed in range(3))
    rows = [
        (5, first, "a"),
        (3, first + " more", None),
        (7, second, "b"),
        (7, second, "b"),
        (None, third, "c"),
    ]
    rows += [
        (None, third, "c"),
        (None, "on its own", "c"),
        (8, None, "d"),
        (9, "", "d"),
        (None, first, "e"),
    ]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    assert near_duplicate_groups(docs_df).count() == len(rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df.select("doc_id", "source")) == [
        (None, "c"),
        (None, "c"),
        (3, None),
        (7, "b"),
        (8, "d"),
    ]
