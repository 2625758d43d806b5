from __future__ import annotations

import random

import numpy as np
import pytest

from pricetide.llm import jobs
from pricetide.llm.link_graph import PropagationConfig, spreading
from pricetide.llm.url_filter import UrlRule, extract_host_links, classify_urls
from tests.llm.corpus import index_by_id, read_table_rows, with_conflicting_columns
from tests.support import (
    override_hot_key_threshold,
    losing_shuffle_output,
    get_physical_plan,
    setting,
    collect_sorted_tuples,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"
SEED_SCHEMA = "host string, blocked boolean"


def make_pages(spark, pages: list[tuple]):
    """Create a pages DataFrame from (url, html) tuples. All hosts and pages in these tests are synthetic."""
    return with_conflicting_columns(
        spark.createDataFrame([(i, *page) for i, page in enumerate(pages)], PAGE_SCHEMA)
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        None: ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "HTTP://A.Example.NET/en/X?q=/de/#f": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "https://example.net?x=/": ("example.net", "", None, "allow"),
        "https://É.internet/a\nb": ("É.internet", "/a\nb", None, "allow"),
        "https://example.com/de/a://b/": (
            "example.com",
            "/de/a://b/",
            "example.com/de/",
            "block",
        ),
        "https://example.com/de": ("example.com", "/de", None, "allow"),
        "://org/fr/#": ("org", "/fr/", "org/fr/", "allow"),
    }
    actual = collect_sorted_tuples(
        classify_urls(
            make_pages(spark, [(url, None) for url in expected]), jobs.URL_RULES
        )
    )
    assert [row[1:5] for row in actual] == list(expected.values())


def test_job_classifies_every_page(spark, holed_dir):
    actual = index_by_id(jobs.url_verdicts(spark, holed_dir))
    assert sorted(actual) == sorted(
        page["page_id"] for page in read_table_rows(holed_dir, "pages")
    )
    matched_rules = {(row.rule, row.verdict) for row in actual.values() if row.rule}
    assert matched_rules == {
        (rule.host + rule.path, rule.verdict) for rule in jobs.URL_RULES
    }


def test_extracts_links_only_from_anchors_with_a_host(spark):
    html = """<a href="/own"><A class=x HREF='HTTP://One.test/p'><a href=//two.test?q><img src="http://no.test/">
        <a data-href="http://no.test"><abbr href="http://no.test"> http://no.test <a href="mailto:a@no.test">"""
    links_df = extract_host_links(
        make_pages(spark, [("http://a.test/", html), (None, html)])
    )
    assert collect_sorted_tuples(links_df) == [
        ("a.test", "one.test"),
        ("a.test", "two.test"),
    ]


def test_distrust_propagates_backward_and_trust_forward(spark):
    outlinks = {
        "spam": ["victim"],
        "feeder": ["spam"],
        "far": ["feeder"],
        "good": ["vouched"],
        "vouched": ["spam"],
        "victim": [],
        "alone": [],
        "listed": [],
    }
    pages = [
        (
            f"http://{site}.test/",
            "".join(f'<a href="http://{target}.test/">' for target in targets),
        )
        for site, targets in outlinks.items()
    ]
    rules = [UrlRule("block", "spam.test"), UrlRule("allow", "good.test")]
    seeds_df = spark.createDataFrame([("Listed.test", True), (None, True)], SEED_SCHEMA)
    actual = index_by_id(
        classify_urls(
            make_pages(spark, pages), rules, seeds_df, PropagationConfig(damping=0.5)
        )
    )
    blocked = [site for i, site in enumerate(outlinks) if actual[i].verdict == "block"]
    assert blocked == ["spam", "feeder", "far", "listed"]


@pytest.mark.parametrize("hot_rows", [100_000, 10])
def test_ranks_match_closed_form_pagerank(spark, hot_rows):
    rng, num_hosts = random.Random(2), 40
    links = [
        (rng.randrange(num_hosts), rng.choice([0, rng.randrange(num_hosts)]))
        for _ in range(150)
    ]
    links_df = spark.createDataFrame(
        [(f"h{a}", f"h{b}") for a, b in links] + [(None, "h1")],
        "host string, target string",
    )
    seeds_df = spark.createDataFrame(
        [("h1", False), ("h1", False), ("h2", False), ("h0", True)], SEED_SCHEMA
    )
    with override_hot_key_threshold(spark, hot_rows):
        actual = index_by_id(
            PropagationConfig(damping=0.3, tolerance=1e-4).ranks(links_df, seeds_df)
        )

    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*links))] = 1
    np.fill_diagonal(adjacency, 0)
    for column, matrix, seed_ids in (
        ("trust", adjacency, [1, 2]),
        ("distrust", adjacency.T, [0]),
    ):
        transition = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - 0.3 * transition.T, np.isin(range(num_hosts), seed_ids)
        )
        ranks = [
            actual[f"h{i}"][column] if f"h{i}" in actual else 0
            for i in range(num_hosts)
        ]
        np.testing.assert_allclose(ranks, expected, atol=2e-4)


def make_unlinked_seeds(spark, count: int):
    """Create blocked seed hosts with no inbound or outbound links."""
    return spark.range(count).selectExpr(
        "concat('idle', id) as host", "true as blocked"
    )


def test_unlinked_seeds_do_not_affect_ranks_or_verdicts(spark):
    links_df = spark.createDataFrame(
        [("far", "feeder"), ("feeder", "spam")], "host string, target string"
    )
    seeds_df = spark.createDataFrame([("spam", True)], SEED_SCHEMA)
    baseline, actual = (
        index_by_id(
            PropagationConfig().ranks(
                links_df, seeds_df.union(make_unlinked_seeds(spark, count))
            )
        )
        for count in (0, 5000)
    )
    assert {host: actual.get(host) for host in baseline} == baseline
    assert actual["far"].is_blocked and actual["far"].distrust == pytest.approx(0.85**2)


def test_ranks_converge_on_cycle_with_many_seeds(spark):
    seeds_df = spark.range(5000).selectExpr(
        "concat('h', id) as host", "true as blocked"
    )
    config = PropagationConfig(0.3)
    cycle_df = spark.createDataFrame(
        [("hub", "mirror"), ("mirror", "hub")], "host string, target string"
    )
    actual = index_by_id(
        config.ranks(cycle_df.union(seeds_df.selectExpr("'hub'", "host")), seeds_df)
    )
    hub_rank = 5000 * 0.3 / (1 - 0.3**2)
    assert [actual["hub"].distrust, actual["mirror"].distrust] == pytest.approx(
        [hub_rank, 0.3 * hub_rank], abs=1e-3
    )


def make_star_graph(spark, num_leaves: int):
    """Create edges from a single hub to ``num_leaves`` hosts."""
    return spark.range(num_leaves).selectExpr(
        "false as blocked", "'hub' as host", "concat('h', id) as target"
    )


def test_propagation_step_shuffles_only_ranks_and_splits_hot_key(spark):
    ranks_df = spark.createDataFrame(
        [(False, "hub", 800.0)], "blocked boolean, host string, rank double"
    )
    with override_hot_key_threshold(spark, 10), setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", -1
    ):
        with spreading(make_star_graph(spark, 400)) as propagate:
            contributions_df = propagate(ranks_df).selectExpr(
                "host", "rank", "spark_partition_id() as task"
            )
            num_shuffles = get_physical_plan(contributions_df).count(
                "ENSURE_REQUIREMENTS"
            )
            actual = contributions_df.collect()
    assert num_shuffles == 1
    assert sorted(row[:2] for row in actual) == sorted(
        (f"h{i}", 2.0) for i in range(400)
    )
    assert len({row.task for row in actual}) > 2


def test_edges_are_recomputed_after_cache_eviction(spark):
    ranks_df = spark.createDataFrame(
        [(False, "hub", 50.0)], "blocked boolean, host string, rank double"
    )
    with override_hot_key_threshold(spark, 10), losing_shuffle_output(
        spark
    ) as losses, spreading(make_star_graph(spark, 50)) as propagate:
        spark.catalog.clearCache()
        assert collect_sorted_tuples(propagate(ranks_df)) == sorted(
            (False, f"h{i}", 1.0) for i in range(50)
        )
    assert losses


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(make_pages(spark, []), [UrlRule("deny", "a.test")])
