"""BPE encoding and decoding of a corpus, producing the same ids and texts as the ``tokenizers`` library.

A small set of words accounts for most of a corpus. Spark counts word frequencies, the ids of the most frequent words
are compiled into a transducer, and every executor memory-maps that file. BPE merges run only for the remaining
words, once per batch of texts.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, make_valid_utf8, octet_length

from pricetide.llm.batches import concat_lists, map_batches
from pricetide.llm.documents import text_or_empty
from pricetide.llm.transducer import Transducer, compile_lexicon
from pricetide.llm.vocabulary import Vocabulary, split_words
from pricetide.runtime import get_shared_dir
from pricetide.sources.folders import write_bytes

_MAX_LEXICON_WORD_LENGTH = 64
_DECODED_SCHEMA = "doc_id bigint, ids array<int>, text string"


@dataclass(frozen=True)
class Encoder:
    """A BPE encoder backed by a vocabulary and a lexicon file distributed to the executors via ``SparkFiles``."""

    vocabulary: Vocabulary
    lexicon_name: str

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text."""
        words, word_offsets = split_words(texts)
        words = words.dictionary_encode()
        found, lexicon_ids = Transducer(SparkFiles.get(self.lexicon_name)).look_up(
            words.dictionary
        )
        fallback_ids = self.vocabulary.encode_words(
            words.dictionary.filter(~found).to_pylist()
        )
        positions = (
            np.where(found, np.cumsum(found), len(lexicon_ids) + np.cumsum(~found)) - 1
        )
        return concat_lists(
            pa.concat_arrays([lexicon_ids, fallback_ids]).take(
                positions[words.indices.to_numpy()]
            ),
            word_offsets,
        )


def sanitize_texts(docs: DataFrame) -> DataFrame:
    """Return (doc_id, text), replacing null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))


def _get_frequent_words(docs: DataFrame, limit: int) -> list[str]:
    """Return the ``limit`` most frequent words. Each batch counts only the words that occur in it more than once."""

    def count_words(batch: pa.RecordBatch) -> dict:
        counts = split_words(batch["text"])[0].value_counts()
        repeated = counts.filter(counts.field("counts").to_numpy() > 1)
        return {"word": repeated.field("values"), "uses": repeated.field("counts")}

    counts = map_batches(sanitize_texts(docs), count_words, "word string, uses bigint")
    totals = (
        counts.filter(octet_length("word") <= _MAX_LEXICON_WORD_LENGTH)
        .groupBy("word")
        .agg(F.sum("uses").alias("n"))
    )
    return totals.orderBy(desc("n"), "word").limit(limit).toArrow()["word"].to_pylist()


def compile_encoder(
    docs: DataFrame, tokenizer_path: str, lexicon_size: int = 100_000
) -> Encoder:
    """Build an encoder whose lexicon contains the ``lexicon_size`` most frequent words in ``docs``.

    The lexicon is only an optimization: the encoder returns the same ids regardless of the corpus it was built from.
    The tokenizer file is read on the driver, so executors do not need a copy.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary(tokenizer_path)
    lexicon_name = f"lexicon-{uuid.uuid4().hex}.bin"
    words = _get_frequent_words(docs, lexicon_size)
    path = f"{get_shared_dir(spark)}/{lexicon_name}"
    write_bytes(
        spark,
        path,
        compile_lexicon(dict(zip(words, vocabulary.encode_words(words).to_pylist()))),
    )
    spark.sparkContext.addFile(path)
    return Encoder(vocabulary, lexicon_name)


def encode_documents(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Encode each row's full text as (doc_id, ids), without truncation, padding or added special tokens.

    Special tokens that appear in the text map to their ids. Null or empty text produces no ids. Rows are encoded
    independently, regardless of doc_id. Other columns are ignored, and empty input produces empty output.
    """

    def encode_batch(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], "ids": encoder.encode(batch["text"])}

    return map_batches(
        sanitize_texts(docs), encode_batch, "doc_id bigint, ids array<int>"
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode (doc_id, ids) rows to (doc_id, ids, text) with :meth:`Vocabulary.decode`. Null ids give empty text."""

    def decode_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "ids": batch["ids"],
            "text": vocabulary.decode(batch["ids"]),
        }

    return map_batches(encoded.select("doc_id", "ids"), decode_batch, _DECODED_SCHEMA)


def round_trip(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Fuse :func:`encode_documents` and :func:`decode_documents`, so each task needs one Python worker, not two."""

    def round_trip_batch(batch: pa.RecordBatch) -> dict:
        ids = encoder.encode(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "ids": ids,
            "text": encoder.vocabulary.decode(ids),
        }

    return map_batches(sanitize_texts(docs), round_trip_batch, _DECODED_SCHEMA)
