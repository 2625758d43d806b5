"""Incremental exact deduplication of a folder of documents, using stateful streaming.

Texts are duplicates if they are identical after lowercasing A-Z. Null is treated as an empty string.

The state is stored in RocksDB and never expires. It maps each text digest to its *original*: the id and locator
(file and row) of the first document with that digest. Any later document with the same digest is a duplicate
candidate. Both texts are then fetched by locator and compared in full, so a hash collision cannot merge different
texts. The state holds no text, and no Python runs on the executors.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    lit,
    regexp_replace,
    sha2,
    struct,
    translate,
    xxhash64,
)

from pricetide.llm.documents import LookupTable, pack_rows, salted_join, text_or_empty
from pricetide.runtime import checkpoint, resolve_output_dir
from pricetide.sources.folders import UNLIMITED_FILE_AGE_OPTIONS, exists, write_parquet
from pricetide.streaming.sink import start_update_stream

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    # RocksDB would otherwise preallocate megabytes of disk for every state partition, however small.
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
    # The stream stops after one batch, and open RocksDB instances would hold memory that later jobs need.
    f"{_STATE_STORE_PREFIX}.unloadOnCommit": "true",
}

_TEXT_SCHEMA = "doc_id bigint, text string"
_LOCATOR_TYPE = "struct<doc_id: bigint, file: bigint, row: bigint>"
_INDEX_SCHEMA = (
    f"digest string, document {_LOCATOR_TYPE}, original {_LOCATOR_TYPE}, variant string"
)


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 text as lowercase hex."""
    return sha2(text, 256)


def _normalize_text(column: str) -> Column:
    return translate(
        text_or_empty(column), string.ascii_uppercase, string.ascii_lowercase
    )


def _file_key() -> Column:
    """Hash a row's file path to 64 bits, omitting the URI scheme, which batch and stream readers format differently."""
    return xxhash64(regexp_replace("_metadata.file_path", "^[^/]*/+", ""))


def _row_locator() -> Column:
    row_index = col("_metadata.row_index").alias("row")
    return struct(
        col("doc_id").cast("long").alias("doc_id"), _file_key().alias("file"), row_index
    ).alias("document")


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable the RocksDB state store. A stream copies the config at startup, so it can then be restored."""
    previous_config = {
        name: spark.conf.get(name, None) for name in _ROCKSDB_STATE_CONFIG
    }
    try:
        for name, value in _ROCKSDB_STATE_CONFIG.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_config.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@dataclass(frozen=True)
class DuplicateIndex:
    """An index of the duplicate documents in the Parquet files under ``landing``, persisted in the folder ``store``.

    Files can be added at any time, but ingested files must stay in place because locators reference them. Columns
    other than doc_id and text are ignored. Rows are identified by file and row index, so ids may be null or repeated.

    If duplicate candidates span more than ``max_listed_files`` files, a full scan fetches them, with the same result.
    """

    spark: SparkSession
    landing: str
    store: str
    digest: Callable[[Column], Column] = sha256
    max_listed_files: int = 10_000

    def update(self, bytes_per_batch: int = 1 << 36) -> None:
        """Ingest the files added since the last call. An interrupted update is resumed by the next call."""
        texts = self._texts(
            self.spark.readStream.options(
                maxBytesPerTrigger=bytes_per_batch, **UNLIMITED_FILE_AGE_OPTIONS
            )
        )
        digest = self.digest(_normalize_text("text")).alias("digest")
        hashed = texts.select(
            digest, _row_locator(), current_timestamp().alias("seen_at")
        )
        hash_writer = hashed.writeStream.trigger(availableNow=True).option(
            "checkpointLocation", f"{self.store}/hashing"
        )
        hash_writer.start(f"{self.store}/arrivals", "parquet").awaitTermination()

        # Both the state and the index need the new rows. Reading them back from the sink hashes each text only once.
        new_docs = (
            self.spark.readStream.schema(hashed.schema)
            .options(**UNLIMITED_FILE_AGE_OPTIONS)
            .parquet(f"{self.store}/arrivals")
        )
        first_seen = F.min(struct("seen_at", "document"))["document"]
        originals = new_docs.groupBy("digest").agg(first_seen.alias("original"))
        updates = originals.unionByName(
            new_docs.drop("seen_at"), allowMissingColumns=True
        )
        with _use_rocksdb_state_store(self.spark):
            query = start_update_stream(updates, self.store, self._record)
        query.awaitTermination()

    def groups(self) -> DataFrame:
        """Return doc_id, keep_id, group_size, kept, ``digest`` and the ``document`` locator for each ingested row.

        Each duplicate group keeps the row with the largest doc_id. Null ids sort lowest and ties are broken by
        locator, so exactly one row per group is kept. The result is empty if no files have been ingested.
        """
        path = f"{self.store}/ledger"
        group_keys = ["original", "variant"]
        index_df = self.spark.read.schema(_INDEX_SCHEMA).parquet(
            *[path] if exists(self.spark, path) else []
        )
        survivors = index_df.groupBy(*group_keys).agg(
            F.max("document").alias("keeper"), count("*").alias("group_size")
        )
        survivor = coalesce("keeper", "document")
        return salted_join(
            index_df, checkpoint(survivors.filter("group_size > 1")), group_keys
        ).select(
            "document.doc_id",
            survivor["doc_id"].alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (survivor == col("document")).alias("kept"),
            "digest",
            "document",
        )

    def _texts(self, reader) -> DataFrame:
        """Read the landing path as a glob, since a stream rejects a single file but accepts a glob matching one."""
        parent, separator, name = self.landing.rstrip("/").rpartition("/")
        return (
            reader.schema(_TEXT_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(f"{parent}{separator}{{{name}}}")
        )

    def _record(self, updates: DataFrame, batch_id: int) -> None:
        """Write each new document with its original. A replayed batch overwrites its own partition of the index."""
        path = f"{self.store}/updates/batch={batch_id}"
        write_parquet(updates, path)
        # Adaptive query execution is disabled in the stream's session, so run the joins in the caller's session.
        updates = self.spark.read.schema(updates.schema).parquet(path)
        new_docs = updates.filter("document is not null").drop("original")
        originals = updates.filter("original is not null").drop("document")
        matched = checkpoint(salted_join(new_docs, originals, ["digest"]))
        collisions = self._collisions(matched.filter("document <> original"))
        write_parquet(
            matched.join(collisions, "document", "left"),
            f"{self.store}/ledger/batch={batch_id}",
        )

    def _collisions(self, candidates: DataFrame) -> DataFrame:
        """Find candidates whose text differs from their original's. The normalized text, ``variant``, groups them."""
        locators = candidates.select(
            "original", explode(array("document", "original")).alias("document")
        )
        texts = self._fetch(LookupTable(locators.distinct()))
        originals = texts.filter("document = original").select(
            "original", col("text").alias("original_text")
        )
        pairs = salted_join(
            texts.filter("document <> original"), originals, ["original"], "inner"
        )
        is_collision = (col("text") != col("original_text")) & (
            _normalize_text("text") != _normalize_text("original_text")
        )
        return pairs.filter(is_collision).select(
            "document", _normalize_text("text").alias("variant")
        )

    def _fetch(self, locators: LookupTable) -> DataFrame:
        """Add the ``text`` for each ``document`` locator. If they span few files, all other files are pruned."""
        files = (
            locators.table.select("document.file")
            .distinct()
            .head(self.max_listed_files + 1)
        )
        docs = self._texts(self.spark.read)
        if len(files) <= self.max_listed_files:
            docs = docs.filter(_file_key().isin([row.file for row in files]))
        texts = checkpoint(
            locators.onto(
                docs.select(_row_locator(), text_or_empty().alias("text")),
                ["document"],
                "inner",
            )
        )
        if texts.count() != locators.size:
            raise FileNotFoundError(
                f"Documents taken in earlier are no longer where they were in {self.landing}."
            )
        return texts


def exact_duplicate_groups(
    spark: SparkSession, path: str, store: str | None = None
) -> DataFrame:
    """Return :meth:`DuplicateIndex.groups` for the Parquet file or folder at ``path``.

    Pass the ``store`` of an earlier call to ingest only the files added since then.
    """
    index = DuplicateIndex(spark, path, resolve_output_dir(spark, store, "exact-dedup"))
    index.update()
    return index.groups()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per group of duplicate texts, with all its columns. The input is first staged as Parquet files."""
    spark = docs.sparkSession
    landing_dir = resolve_output_dir(docs.sparkSession, None, "exact-dedup-landing")
    safe_names = [
        name if name in ("doc_id", "text") else f"column_{i}"
        for i, name in enumerate(docs.columns)
    ]
    staged = write_parquet(docs.toDF(*safe_names), landing_dir)
    duplicates = LookupTable(
        exact_duplicate_groups(spark, landing_dir).filter("not kept").select("document")
    )
    return (
        duplicates.onto(pack_rows(staged, _row_locator()), ["document"], "left_anti")
        .select("row.*")
        .toDF(*docs.columns)
    )
