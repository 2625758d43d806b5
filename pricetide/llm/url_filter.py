"""Allow or block web pages by URL rules, falling back to trust propagation over the host link graph."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from pricetide.llm.documents import LookupTable, text_or_empty
from pricetide.llm.link_graph import PropagationConfig

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Captures the target host of an outbound link. Relative links have no host and do not match.
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#\s"'<>]+)"""
)


class UrlRule(NamedTuple):
    """A ``verdict`` for URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _parse_url() -> list[Column]:
    host, path = (
        regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return [_ascii_lower(host).alias("host"), path.alias("path")]


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return (rule, verdict) for the longest rule matching ``host`` and ``path``. Block rules win ties."""
    candidates = []
    for verdict, host, path in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    ):
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"The verdict of a rule is {ALLOW!r} or {BLOCK!r}, not {verdict!r}."
            )
        is_match = concat(lit("."), "host").endswith(
            _ascii_lower(lit(f".{host}"))
        ) & col("path").startswith(path)
        candidates.append(
            when(
                is_match,
                struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict")),
            )
        )
    return coalesce(
        *candidates, lit(None).cast("struct<rule: string, verdict: string>")
    )


def extract_host_links(pages_df: DataFrame) -> DataFrame:
    """Return (host, target) edges from each page's host to the hosts it links to."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST_PATTERN)))
    links_df = pages_df.select(_parse_url()[0], explode(targets).alias("target"))
    return links_df.filter("host <> ''").withColumn(
        "target", _ascii_lower(col("target"))
    )


def _derive_seeds_from_rules(rule_matches_df: DataFrame) -> DataFrame:
    """Label a host as blocked if rules block most of its pages, or trusted if they allow more than they block."""
    allowed_count, blocked_count = (
        count_if(col("verdict") == verdict) for verdict in (ALLOW, BLOCK)
    )
    is_blocked = when(2 * blocked_count > count("*"), True).when(
        allowed_count > blocked_count, False
    )
    return (
        rule_matches_df.filter("host <> ''")
        .groupBy("host")
        .agg(is_blocked.alias("blocked"))
    )


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    seeds_df: DataFrame | None = None,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, trust, distrust) for each row of ``pages_df`` (page_id, url, html).

    The host is the text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased. The path follows it
    up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    The longest matching rule determines the verdict. An unmatched page is blocked if ``propagation`` blocks its host,
    and allowed otherwise. Propagation is seeded with the hosts that the rules clearly allow or block, plus the rows of
    ``seeds_df`` (host, blocked), which should be used for large host lists. A page with null html has no links. Each
    input row produces one output row, regardless of id. Other columns are ignored, and empty input gives empty output.
    """
    parsed_df = pages_df.select("page_id", *_parse_url())
    rule_matches_df = parsed_df.withColumn(
        "longest", _match_longest_rule(rules)
    ).select(*parsed_df.columns, "longest.*")
    all_seeds_df = _derive_seeds_from_rules(rule_matches_df)
    if seeds_df is not None:
        all_seeds_df = all_seeds_df.union(
            seeds_df.select(_ascii_lower(col("host")), "blocked")
        )
    scored_df = LookupTable(
        propagation.ranks(extract_host_links(pages_df), all_seeds_df)
    ).onto(rule_matches_df, ["host"])
    verdict = coalesce("verdict", when(col("is_blocked"), BLOCK).otherwise(ALLOW))
    return (
        scored_df.withColumn("verdict", verdict)
        .fillna(0.0, ["trust", "distrust"])
        .drop("is_blocked")
    )
