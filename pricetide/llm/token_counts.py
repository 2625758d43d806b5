"""Incremental token counts that are updated after edits without re-encoding the whole document.

Each document stores a segment tree. A segment is a short run of complete pre-tokens, split at boundaries that no token
can span, so a text's token count is the sum over its segments. An edit invalidates the segments it overlaps and those
containing the character on either side of it, since these determine whether a boundary is still valid. Only
invalidated segments are re-encoded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pricetide.llm.batches import map_batches
from pricetide.llm.bpe import Encoder, sanitize_texts
from pricetide.llm.segment_tree import SegmentTree

# An edit replaces ``length`` code points at the zero-based offset ``start`` with ``insertion``.
EDITS_TYPE = "array<struct<start: bigint, length: bigint, insertion: string>>"

_TOKEN_COUNT_SCHEMA = "doc_id bigint, text string, tree binary, n_tokens bigint"
_SEGMENT_CHARS = 96
_SEGMENT_RE = re.compile(
    rf".{{1,{_SEGMENT_CHARS}}}.*?(?:(?<=\S)(?=[ \n])|\Z)", re.DOTALL
)


def _count_segment_tokens(encoder: Encoder, segments: Iterator[str]) -> Iterator[int]:
    """Return the token count of each segment, encoding segments from many documents in one batch."""
    return iter(
        encoder.encode(pa.array(segments, pa.large_string()))
        .value_lengths()
        .to_numpy()
        .tolist()
    )


def count_tokens(docs_df: DataFrame, encoder: Encoder) -> DataFrame:
    """Encode each text in full and return (doc_id, text, tree, n_tokens). Store the result for :func:`apply_edits`.

    Null text is replaced with an empty string, which has no tokens. Rows are processed independently, regardless of
    id. Other columns are ignored, and empty input gives empty output.
    """

    def process_batch(batch: pa.RecordBatch) -> dict:
        segments_per_doc = [
            _SEGMENT_RE.findall(text) for text in batch["text"].to_pylist()
        ]
        counts = _count_segment_tokens(encoder, chain.from_iterable(segments_per_doc))
        trees = [
            SegmentTree.over(
                list(map(len, segments)), list(islice(counts, len(segments)))
            )
            for segments in segments_per_doc
        ]
        return {
            "doc_id": batch["doc_id"],
            "text": batch["text"],
            **_tree_columns(trees),
        }

    return map_batches(sanitize_texts(docs_df), process_batch, _TOKEN_COUNT_SCHEMA)


def _tree_columns(trees: Sequence[SegmentTree]) -> dict:
    return {
        "tree": [tree.to_bytes() for tree in trees],
        "n_tokens": [tree.token_count for tree in trees],
    }


class _EditedDocument:
    """A document with edits applied. ``stale`` maps each leaf with an outdated token count to its segments."""

    def __init__(self, text: str, tree: SegmentTree, edits: Sequence[dict | None]):
        self.tokens_before = tree.token_count
        dirty_leaves = set()
        for edit in edits:
            if edit is None or edit["start"] is None:
                continue
            start = min(max(edit["start"], 0), len(text))
            end = min(start + max(edit["length"] or 0, 0), len(text))
            insertion = edit["insertion"] or ""
            first_leaf = tree.leaf_at(start - 1)
            last_leaf = tree.leaf_at(end)
            char_count = (
                sum(tree.chars[first_leaf : last_leaf + 1])
                + len(insertion)
                - (end - start)
            )
            for leaf in range(first_leaf, last_leaf + 1):
                tree.put(leaf, char_count if leaf == first_leaf else 0, 0)
            dirty_leaves.add(first_leaf)
            text = text[:start] + insertion + text[end:]

        self.text, self._tree, self.stale = text, tree, {}
        for leaf in sorted(dirty_leaves):
            leaf_text = text[tree.span(leaf)]
            self.stale[leaf] = (
                _SEGMENT_RE.findall(leaf_text)
                if len(leaf_text) > 4 * _SEGMENT_CHARS
                else [leaf_text]
            )

    def settle(self, counts: Iterator[int]) -> SegmentTree:
        """Consume ``counts`` to update the stale leaves and return the tree, rebuilding it only if a leaf was split."""
        tree, split_leaves = self._tree, {}
        for leaf, segments in self.stale.items():
            sizes = [(len(segment), next(counts)) for segment in segments]
            if len(sizes) == 1:
                tree.put(leaf, *sizes[0])
            else:
                split_leaves[leaf] = sizes
        if not split_leaves:
            return tree
        sizes = chain.from_iterable(
            split_leaves.get(leaf, [(tree.chars[leaf], tree.tokens[leaf])])
            for leaf in tree.leaves
        )
        return SegmentTree.over(*zip(*filter(any, sizes)))


def apply_edits(
    token_counts_df: DataFrame, encoder: Encoder, edits_column: str = "edits"
) -> DataFrame:
    """Apply edits to the output of :func:`count_tokens`, adding ``token_change`` and ``reencoded_chars``.

    A row's edits (``EDITS_TYPE``) are applied in order, each to the result of the previous one. The output can be
    edited again. Out-of-range positions are clamped to the text bounds. A null list, a null edit and an edit with a
    null start are no-ops; a null or negative length deletes nothing, and a null insertion inserts nothing.
    A row with a null tree is treated as a new document and encoded in full.
    """
    empty_tree = SegmentTree.over([], []).to_bytes()

    def apply_row_edits(row: dict) -> _EditedDocument:
        text = row["text"] or ""
        edits = row["edits"] or []
        if row["tree"] is None or not text:
            return _EditedDocument(
                "",
                SegmentTree.from_bytes(empty_tree),
                [{"start": 0, "length": 0, "insertion": text}, *edits],
            )
        return _EditedDocument(text, SegmentTree.from_bytes(row["tree"]), edits)

    def process_batch(batch: pa.RecordBatch) -> dict:
        edited_docs = [apply_row_edits(row) for row in batch.to_pylist()]
        stale_segments = [
            list(chain.from_iterable(doc.stale.values())) for doc in edited_docs
        ]
        counts = _count_segment_tokens(encoder, chain.from_iterable(stale_segments))
        trees = [doc.settle(counts) for doc in edited_docs]
        return {
            "doc_id": batch["doc_id"],
            "text": [doc.text for doc in edited_docs],
            **_tree_columns(trees),
            "token_change": [
                tree.token_count - doc.tokens_before
                for tree, doc in zip(trees, edited_docs)
            ],
            "reencoded_chars": [sum(map(len, segments)) for segments in stale_segments],
        }

    input_df = token_counts_df.select(
        "doc_id", "text", "tree", col(edits_column).cast(EDITS_TYPE).alias("edits")
    )
    return map_batches(
        input_df,
        process_batch,
        f"{_TOKEN_COUNT_SCHEMA}, token_change bigint, reencoded_chars bigint",
    )
