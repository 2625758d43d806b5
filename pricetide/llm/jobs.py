"""Jobs that run each operator with its production settings on the full tables of an input folder.

The folder contains, as ``<name>.parquet``: ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Jobs report long values as digests;
the underlying operators return them in full.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, length, lower, lpad, size

from pricetide.llm.bpe import Encoder, compile_encoder, round_trip
from pricetide.llm.exact_dedup import exact_duplicate_groups, sha256
from pricetide.llm.main_text import extract_main_text, learn_weights
from pricetide.llm.mixing import SourceMixer, cycled_weights
from pricetide.llm.pivot_search import quantize_embeddings, top_inner_products
from pricetide.llm.quality import QualityModel, compute_text_features, fit_quality_model
from pricetide.llm.simhash import near_duplicate_groups
from pricetide.llm.substring_dedup import remove_repeated_passages
from pricetide.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from pricetide.runtime import checkpoint

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
SOURCE_MIX = SourceMixer(cycled_weights((3.0, 1.0, 2.0)), volume=1.5, max_epochs=2)
QUALITY_THRESHOLD = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
PASSAGE_WORDS = 35
QUERY_ID_STEP = 50
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, input_dir: str, name: str = "documents"
) -> DataFrame:
    """Read one table from the input folder."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def _is_holdout() -> Column:
    """Flag the 20% of documents whose labels are excluded from training. Null ids are not held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_quality_classifier(features: DataFrame, input_dir: str) -> QualityModel:
    """Train the quality model on text ``features``, using the input folder's labels except the holdout set."""
    labels = read_corpus_table(features.sparkSession, input_dir, "labels")
    return fit_quality_model(features, labels.filter(~_is_holdout()))


def build_corpus_encoder(docs: DataFrame, tokenizer_path: str | None = None) -> Encoder:
    """Build an encoder for ``docs``. The tokenizer defaults to ``TOKENIZER_FILE`` under ``$TOKENIZER_DIR``."""
    return compile_encoder(
        docs,
        tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )


def encode_and_decode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return doc_id, n_tokens, the digests of the token ids and the decoded text, and the ``ids`` for each row."""
    return round_trip(docs, build_corpus_encoder(docs, tokenizer_path)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha256(array_join(col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        sha256(col("text")).alias("decoded_sha256"),
        "ids",
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate group."""
    groups = near_duplicate_groups(
        read_corpus_table(spark, input_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "group_size"
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words ``SOURCE_MIX`` samples from each document, with its source's size and target."""
    counts = SOURCE_MIX.counts(read_corpus_table(spark, input_dir))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return counts.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, its thresholded prediction and its holdout flag."""
    features = checkpoint(compute_text_features(read_corpus_table(spark, input_dir)))
    score = train_quality_classifier(features, input_dir).score("statistics")
    scored = features.select(
        "doc_id", _is_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def main_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each page's main text and its length, using weights learned from pages with explicit article markup."""
    pages = read_corpus_table(spark, input_dir, "pages")
    return extract_main_text(pages, learn_weights(pages)).withColumn(
        "n_chars", length("text").cast("long")
    )


def token_round_trips(
    spark: SparkSession, input_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return encode_and_decode(read_corpus_table(spark, input_dir), tokenizer_path).drop(
        "ids"
    )


def exact_duplicates(
    spark: SparkSession, input_dir: str, store: str | None = None
) -> DataFrame:
    """Return each document's exact-duplicate group. Pass the ``store`` of an earlier run to ingest only new files."""
    groups = exact_duplicate_groups(spark, f"{input_dir}/documents.parquet", store)
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def nearest_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for each vector whose id is a multiple of ``QUERY_ID_STEP``."""
    vectors = quantize_embeddings(
        read_corpus_table(spark, input_dir, "embeddings"), scale=256
    )
    return top_inner_products(
        vectors.filter(col("vec_id") % QUERY_ID_STEP == 0), vectors, k=5
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words removed from each document as repeated passages, and the remaining text's digest."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, input_dir), PASSAGE_WORDS
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha256(col("text")).alias("kept_sha256")
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by ``URL_RULES``, falling back to its host's trust and distrust."""
    return classify_urls(read_corpus_table(spark, input_dir, "pages"), URL_RULES)
