"""Preprocess raw documents into token IDs: ``spark-submit corpus_pipeline.py INPUT_DIR OUTPUT_DIR``.

Every stage takes the session, the previous stage's output, and the input directory. All but the last preserve the
input schema, including extra columns. Null text is treated as empty, all other columns are nullable, and empty input
produces empty output.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from pricetide.llm import jobs
from pricetide.llm.exact_dedup import drop_exact_duplicates
from pricetide.llm.quality import compute_text_features
from pricetide.llm.simhash import drop_near_duplicates
from pricetide.runtime import resolve_output_dir
from pricetide.sources.folders import write_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled rows. Keep all rows if none are labelled."""
    return jobs.train_quality_classifier(compute_text_features(docs), sf_dir).keep_good(
        docs, jobs.QUALITY_THRESHOLD
    )


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case, and keep the row with the largest doc_id."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates using SimHash, keeping the row with the smallest doc_id in each cluster."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_HAMMING_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated rows keep their doc_id."""
    return jobs.SOURCE_MIX.apply(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs, token count and encode/decode round-trip digests for every row, including duplicates."""
    return jobs.encode_and_decode(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", dedup_exact),
    ("simhash_near_dedup", dedup_near),
    ("mix_sources", mix_sources),
    ("bpe_encode", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is written under its name and read by the next."""
    output_root = resolve_output_dir(spark, output_dir, "corpus")
    docs = jobs.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus pipeline").getOrCreate(), *sys.argv[1:3])
