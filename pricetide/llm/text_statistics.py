"""Language-independent text quality statistics.

Line length is deliberately excluded: it reflects the extraction method, and a page's main text is a single line.
"""

from __future__ import annotations

import math
import operator
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from pricetide.llm.batches import iter_utf8_bytes

_PROSE_PUNCTUATION = ".,;:?'\"()-"
_SYMBOLS = "".join(
    char for char in string.punctuation if char not in _PROSE_PUNCTUATION
)
_NON_LETTER_BYTES = (string.punctuation + string.digits).encode()
_BYTE_CLASSES = np.array(
    [
        [chr(byte) in class_chars for byte in range(256)]
        for class_chars in (
            string.ascii_uppercase,
            string.digits,
            _PROSE_PUNCTUATION,
            _SYMBOLS,
            string.whitespace,
        )
    ],
    np.int64,
)


def _sqrt_ratio(count: float, total: float) -> float:
    """Return ``sqrt(count / total)``. The root spreads out small ratios, where clean and noisy texts differ."""
    return math.sqrt(count / total) if total else 0.0


def _compute_statistics(text: bytes) -> dict[str, float]:
    words = text.split()
    lines = [line for line in text.splitlines() if line.strip()]
    uppercase, digits, punctuation, symbols, whitespace = _BYTE_CLASSES @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    non_whitespace = len(text) - whitespace
    return {
        "words": math.log1p(len(words)),
        "word_length": math.log1p(non_whitespace / max(len(words), 1)),
        "capitals": _sqrt_ratio(uppercase, non_whitespace),
        "digits": _sqrt_ratio(digits, non_whitespace),
        "prose_marks": _sqrt_ratio(punctuation, non_whitespace),
        "symbols": _sqrt_ratio(symbols, non_whitespace),
        "words_without_letters": _sqrt_ratio(
            len(words) - len(text.translate(None, _NON_LETTER_BYTES).split()),
            len(words),
        ),
        "distinct_words": _sqrt_ratio(len(set(words)), len(words)),
        "doubled_words": _sqrt_ratio(
            sum(map(operator.eq, words, words[1:])), len(words)
        ),
        "repeated_lines": _sqrt_ratio(len(lines) - len(set(lines)), len(lines)),
    }


STATISTIC_NAMES = tuple(_compute_statistics(b""))


def text_statistics(text: Column | str) -> Column:
    """Return the statistics of the full text as an array in ``STATISTIC_NAMES`` order. Null or empty text gives zeros."""

    @arrow_udf("array<double>")
    def statistics_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(_compute_statistics(text).values())
                for text in iter_utf8_bytes(texts)
            ],
            pa.list_(pa.float64()),
        )

    return statistics_udf(text)
