"""Main text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words have positive scores and tags have negative scores. The contiguous span with the highest sum is the main text.

Scores are learned from labelled pages. If p is the probability that a token of a given kind is content, a word scores
p and a tag scores log p. This favors prose: paragraph breaks have a negligible penalty, while each tag that separates
an article from the surrounding boilerplate offsets several words.

Pages weakly labelled by their ``article`` or ``main`` element only train the scores that are independent of that
element. Those scores apply to pages without such an element and to adjacent regions that may continue the article.
The reliability of the element itself can only be learned from pages with ground-truth main text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, col, explode, lit

from pricetide.llm.batches import map_batches, iter_utf8_bytes
from pricetide.llm.html_tokens import Token, tokenize

# Maps (page zone, token kind) to the score of one word or tag.
Weights = Mapping[tuple[str, str], float]

INSIDE = "inside"
BESIDE = "beside"
OUTSIDE = "outside"
UNMARKED = "unmarked"

# Prior probability that each token kind is content on an unmarked page. Updated from labelled pages.
_PRIOR_CONTENT_PROBS = {
    "paragraph": 0.9,
    "sentence": 0.8,
    "heading": 0.8,
    "item": 0.5,
    "label": 0.2,
    "link": 0.1,
    "furniture": 0.001,
    "<inline>": 0.9,
    "<paragraph>": 0.9,
    "<heading>": 0.8,
    "<item>": 0.7,
    "<list>": 0.5,
    "<section>": 0.1,
    "<furniture>": 0.05,
}
_PRIOR_PSEUDOCOUNT = 20
# An element with less than this fraction of a page's prose is treated as a teaser rather than the article.
_MIN_CONTAINER_RATIO = 0.15
# Unmarked prose on one side of the article may be main text if it is at least this fraction of the article's length.
_MIN_COMPETING_PROSE_RATIO = 1 / 3


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the maximum-sum slice (Kadane's algorithm): the first on ties, or empty if no score is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, start=1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > best_sum:
            best_span = slice(start, end)
            best_sum = running_sum
    return best_span


def _count_prose_words(tokens: Iterable[Token]) -> Counter:
    """Count words per container, excluding links and boilerplate (the ``furniture`` kind)."""
    word_counts = Counter()
    for token in tokens:
        if token.words and token.kind not in ("link", "furniture"):
            word_counts[token.container] += token.words
    return word_counts


def _assign_zones(tokens: Sequence[Token]) -> list[str]:
    """Assign each token a zone relative to the article element with the most prose, if the page has one.

    A surrounding region is BESIDE if it has prose in another container or enough unmarked prose, otherwise OUTSIDE.
    """
    word_counts = _count_prose_words(tokens)
    article_id = max(filter(None, word_counts), key=word_counts.get, default=0)
    if (
        not article_id
        or word_counts[article_id] < _MIN_CONTAINER_RATIO * word_counts.total()
    ):
        return [UNMARKED] * len(tokens)

    def classify_region(region: Sequence[Token]) -> str:
        if region[0].container == article_id:
            return INSIDE
        counts = _count_prose_words(region)
        return (
            BESIDE
            if counts.keys() - {0}
            or counts.total() >= _MIN_COMPETING_PROSE_RATIO * word_counts[article_id]
            else OUTSIDE
        )

    zones = []
    for _, group in groupby(tokens, lambda token: token.container == article_id):
        region = list(group)
        zones += [classify_region(region)] * len(region)
    return zones


def _align_to_main_text(tokens: Sequence[Token], main_text: str) -> list[bool]:
    """Return a mask of the tokens in the span that best matches the ground-truth main text."""
    words = main_text.split()
    reference_ngrams = {*words, *pairwise(words)}

    def score_overlap(token: Token) -> int:
        token_words = token.text.split()
        return sum(
            1 if ngram in reference_ngrams else -1
            for ngram in (
                token_words if len(token_words) == 1 else pairwise(token_words)
            )
        )

    span = find_max_subarray(map(score_overlap, tokens))
    return [span.start <= i < span.stop for i in range(len(tokens))]


def _iter_training_examples(
    tokens: Sequence[Token], main_text: str | None
) -> Iterable[tuple[Token, str, bool]]:
    """Yield (token, zone, is_content) for labelled tokens, masking the zone where it would leak the label."""
    zones = _assign_zones(tokens)
    if main_text is not None:
        return zip(tokens, zones, _align_to_main_text(tokens, main_text))
    return (
        (token, UNMARKED, zone == INSIDE)
        for token, zone in zip(tokens, zones)
        if zone in (INSIDE, OUTSIDE)
    )


def _count_tokens(batch: pa.RecordBatch) -> dict:
    total_counts = Counter()
    content_counts = Counter()
    for html, main_text in zip(
        iter_utf8_bytes(batch["html"]), batch["label"].to_pylist()
    ):
        for token, zone, is_content in _iter_training_examples(
            tokenize(html.decode(errors="replace")), main_text
        ):
            total_counts[zone, token.kind] += token.words or 1
            if is_content and token.kind != "furniture":
                content_counts[zone, token.kind] += token.words or 1
    return {
        "zone": [zone for zone, _ in total_counts],
        "kind": [kind for _, kind in total_counts],
        "seen": list(total_counts.values()),
        "content": [content_counts[feature] for feature in total_counts],
    }


def learn_weights(pages: DataFrame, label_column: str | None = None) -> Weights:
    """Learn word and tag scores from all labelled rows of ``pages`` (html).

    ``label_column`` holds the ground-truth main text. If it is null or not given, the page's ``article`` or
    ``main`` element is used as a weak label, and pages without one are skipped. Token kinds that appear in no
    labelled page keep their prior.
    """
    label = col(label_column) if label_column else lit(None)
    labelled_df = pages.select("html", label.cast("string").alias("label"))
    counts_df = map_batches(
        labelled_df,
        _count_tokens,
        "zone string, kind string, seen bigint, content bigint",
    )
    with_unmarked_df = counts_df.withColumn(
        "zone", explode(array_distinct(array("zone", lit(UNMARKED))))
    )
    totals = {
        row[:2]: row[2:]
        for row in with_unmarked_df.groupBy("zone", "kind")
        .sum("seen", "content")
        .collect()
    }

    def estimate_content_prob(zone: str, kind: str, prior: float) -> float:
        total_count, content_count = totals.get((zone, kind), (0, 0))
        return min(
            max(
                (content_count + prior * _PRIOR_PSEUDOCOUNT)
                / (total_count + _PRIOR_PSEUDOCOUNT),
                0.001,
            ),
            0.999,
        )

    weights = {}
    for kind, unmarked_prior in _PRIOR_CONTENT_PROBS.items():
        priors = {
            INSIDE: 0.001 if kind == "furniture" else 0.999,
            OUTSIDE: 0.001,
            UNMARKED: unmarked_prior,
        }
        priors[BESIDE] = estimate_content_prob(UNMARKED, kind, unmarked_prior)
        for zone, prior in priors.items():
            prob = estimate_content_prob(zone, kind, prior)
            weights[zone, kind] = math.log(prob) if kind.startswith("<") else prob
    return weights


def _extract_page_text(html: bytes, weights: Weights) -> bytes:
    tokens = tokenize(html.decode(errors="replace"))
    scores = [
        weights.get((zone, token.kind), 0) * (token.words or 1)
        for token, zone in zip(tokens, _assign_zones(tokens))
    ]
    return b" ".join(
        "".join(token.text for token in tokens[find_max_subarray(scores)])
        .encode()
        .split()
    )


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Return (page_id, url, text) for every row of ``pages``, extracting the main text from its full html.

    Character references are decoded, consecutive ASCII whitespace is collapsed, and blocks are joined with a single
    space. Boilerplate inside the selected span, such as an ad between two paragraphs, is removed. The text is empty
    if the html is null or has no content. Malformed markup is parsed on a best-effort basis. Rows are processed
    independently, regardless of id. Other columns are ignored, and empty input produces empty output.
    """

    def extract_batch(batch: pa.RecordBatch) -> dict:
        texts = [
            _extract_page_text(html, weights) for html in iter_utf8_bytes(batch["html"])
        ]
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    return map_batches(
        pages.select("page_id", "url", "html"),
        extract_batch,
        "page_id bigint, url string, text string",
    )
