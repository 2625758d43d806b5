"""A keyed table stored as plain Parquet that supports upserts and deletes."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, expr, lit, max_by
from pyspark.sql.types import StructType

from pricetide.operators.skew import null_safe_join
from pricetide.sources.folders import (
    list_dir,
    get_commit_time,
    read_text_file,
    overwrite_writer,
    write_text_file,
)

_VERSION = "_version"
_DELETED = "_deleted"


class PartitionSpec(NamedTuple):
    """A partition column, defined by a low-cardinality SQL ``expression`` over some of the table's key ``columns``."""

    name: str
    columns: Sequence[str]
    expression: str


YEAR_PARTITION = PartitionSpec(
    "year_part", ["month_start"], "coalesce(year(month_start), 0)"
)


def hash_partition(columns: Sequence[str], num_buckets: int) -> PartitionSpec:
    """Return a partition spec that hashes ``columns`` into ``num_buckets`` buckets."""
    return PartitionSpec(
        "hash_part", columns, f"pmod(hash({', '.join(columns)}), {num_buckets})"
    )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: each version is a directory of changed rows, and reads return the latest row per key.

    Write cost scales with the changes, not the table size. A directory is visible only once Spark has written
    its success marker, so an interrupted write leaves the previous version readable and is safe to retry. A
    full snapshot is written every ``snapshot_every`` versions to bound read cost. Nothing is ever deleted:
    directories older than the latest snapshot are left to the storage retention policy.

    A table without keys is append-only. It needs no snapshots and is read with a plain scan.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    partitions: Sequence[PartitionSpec] = ()
    snapshot_every: int = 16

    def _numbers(self, subdir: str) -> list[int]:
        names = list_dir(self.spark, f"{self.path}/{subdir}")
        return sorted((int(name) for name in names if name.isdigit()), reverse=True)

    def _is_finished(self, subdir: str, version: int) -> bool:
        return (
            get_commit_time(self.spark, f"{self.path}/{subdir}/{version}") is not None
        )

    def _latest(self, subdir: str, max_version: float = float("inf")) -> int:
        return next(
            (
                v
                for v in self._numbers(subdir)
                if v <= max_version and self._is_finished(subdir, v)
            ),
            -1,
        )

    def _change_folders(self, after_version: int, max_version: float) -> list[str]:
        versions = [
            v
            for v in self._numbers("changes")
            if after_version < v <= max_version and self._is_finished("changes", v)
        ]
        return [f"{self.path}/changes/{version}" for version in versions]

    def _write(self, df: DataFrame, path: str) -> None:
        partition_cols = {spec.name: expr(spec.expression) for spec in self.partitions}
        output_df = (
            df.withColumns(partition_cols).hint("rebalance", *partition_cols)
            if partition_cols
            else df
        )
        if partition_cols and self.version() < 0:
            # Save the schema, since an empty partitioned write produces no files to infer it from.
            write_text_file(
                self.spark, f"{self.path}/schema.json", output_df.schema.json()
            )
        overwrite_writer(output_df, path).partitionBy(*partition_cols).parquet(path)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not self.partitions:
            return self.spark.read.parquet(*paths)
        schema = StructType.fromJson(
            json.loads(read_text_file(self.spark, f"{self.path}/schema.json"))
        )
        return reduce(
            DataFrame.union,
            [self.spark.read.schema(schema).parquet(path) for path in paths],
        )

    def _plain(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.drop(
            _VERSION, _DELETED, *[spec.name for spec in self.partitions]
        )

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return self._latest("changes")

    def upsert(
        self, df: DataFrame, version: int, deleted: str | None = None
    ) -> DataFrame:
        """Write ``df``, which must have at most one row per key, as ``version`` and return the stored rows.

        Rows where the ``deleted`` column is true are tombstones that delete their key. A committed version is
        never rewritten, so replaying a micro-batch is idempotent.
        """
        version_dir = f"{self.path}/changes/{version}"
        if self._is_finished("changes", version):
            # A streaming query commits its state only once the whole batch has been evaluated.
            df.write.format("noop").mode("append").save()
        else:
            flagged_df = (
                df.withColumnRenamed(deleted, _DELETED)
                if deleted
                else df.withColumn(_DELETED, lit(False))
            )
            self._write(
                flagged_df.withColumn(_VERSION, lit(version).cast("long")), version_dir
            )
            if self.keys and version - self._latest("snapshots") >= self.snapshot_every:
                self._write(
                    self._live_rows(version), f"{self.path}/snapshots/{version}"
                )
        return self._plain(self._scan([version_dir]))

    def changed_keys(self, after_version: int) -> DataFrame:
        """Return the keys written after ``after_version``. At least one later version must exist."""
        return self._scan(self._change_folders(after_version, float("inf"))).select(
            *self.keys
        )

    def _live_rows(self, version: int | None, *partition_filters: Column) -> DataFrame:
        max_version = float("inf") if version is None else version
        snapshot_version = self._latest("snapshots", max_version)
        paths = self._change_folders(snapshot_version, max_version)
        if snapshot_version >= 0:
            paths.append(f"{self.path}/snapshots/{snapshot_version}")
        if not paths:
            raise FileNotFoundError(f"No finished version of the table at {self.path}.")
        df = reduce(DataFrame.where, partition_filters, self._scan(paths))
        if self.keys and len(paths) > 1:
            latest_aggs = [
                max_by(name, _VERSION).alias(name)
                for name in df.columns
                if name not in self.keys
            ]
            df = df.groupBy(*self.keys).agg(*latest_aggs).select(*df.columns)
        return df.filter(~col(_DELETED))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        return self._plain(self._live_rows(version))

    def matching(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows matching ``keys_df``, which has a subset of the key columns, using partition pruning."""
        specs = [
            spec
            for spec in self.partitions
            if set(spec.columns) <= set(keys_df.columns)
        ]
        partition_values = keys_df.select(
            count("*"), *[collect_set(expr(spec.expression)) for spec in specs]
        ).first()[1:]
        df = self._live_rows(
            version,
            *[
                col(spec.name).isin(values)
                for spec, values in zip(specs, partition_values)
            ],
        )
        return null_safe_join(
            self._plain(df), keys_df.distinct(), keys_df.columns, "left_semi"
        )
