"""Data skew handling: hot key detection, repartitioning and salted joins."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from pricetide.runtime import checkpoint, task_count_by_cores, task_count_by_rows

HOT_KEY_ROWS_SETTING = "spark.pricetide.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
MAX_SALTS = 1_024
MAX_BROADCAST_ROWS = 100_000

_SALT = "_salt"

# Up to this many partitions, a shuffle streams its rows to disk. Above it, each map task sorts its input first.
_BYPASS_MERGE_THRESHOLD_SETTING = "spark.shuffle.sort.bypassMergeThreshold"
_MAX_TASK_SIZE_FACTOR = 10


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching keys with more than ``spark.pricetide.hotKeyRows`` rows, or None if there are none.

    Runs one partially aggregated count over the key columns. Only the top N keys are included, where N is the
    task count, since any other key has fewer rows than an average task. The predicate compares hashes;
    collisions are harmless because it only chooses between two plans that give the same result.
    """
    spark = df.sparkSession
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    counts_df = (
        df.groupBy(expr(key_hash).alias("key_hash"))
        .count()
        .filter(col("count") > get_hot_key_threshold(spark))
    )
    hot_keys = counts_df.orderBy(desc("count")).head(task_count_by_cores(spark))
    return (
        expr(f"{key_hash} in ({', '.join(f'{row.key_hash}L' for row in hot_keys)})")
        if hot_keys
        else None
    )


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys`` into partitions of bounded size, based on the approximate ``row_count``.

    An input split of a highly compressed file holds many times the target rows per partition. To avoid sorting
    them in memory during the shuffle write, partitions may grow to ten times the target size if that keeps
    their number within the bypass merge threshold.
    """
    spark = df.sparkSession
    target_partitions = task_count_by_rows(spark, row_count)
    bypass_threshold = int(
        spark.sparkContext.getConf().get(_BYPASS_MERGE_THRESHOLD_SETTING, "200")
    )
    min_partitions = task_count_by_rows(
        spark, math.ceil(row_count / _MAX_TASK_SIZE_FACTOR)
    )
    return df.repartition(
        (
            min(target_partitions, bypass_threshold)
            if min_partitions <= bypass_threshold
            else target_partitions
        ),
        *keys,
    )


def repartition_and_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    row_count: int,
    is_hot: Column | None,
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply :func:`repartition_by_size`, then ``aggregate``, whose grouping columns must include ``keys``.

    With small groups, map-side aggregation would hold nearly a whole file in memory and barely shrink the
    shuffle. It is used only for rows matching ``is_hot``, which must select entire groups.
    """
    if is_hot is None:
        return aggregate(repartition_by_size(df, keys, row_count))
    return aggregate(
        repartition_by_size(df.filter(~is_hot), keys, row_count)
    ).unionByName(aggregate(df.filter(is_hot)))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if it has at most ``MAX_BROADCAST_ROWS`` rows."""
    df = checkpoint(df)
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating null keys as equal. Supports inner and left-sided join types."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_keys), join_conditions, how
    ).drop(*right_keys.values())


def _salt_count(df: DataFrame) -> int:
    return min(task_count_by_cores(df.sparkSession), MAX_SALTS)


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    is_hot: Column | None,
    how: str = "left",
) -> DataFrame:
    """Join ``lookup_df``, which has one row per key, to ``df``; ``is_hot`` is :func:`find_hot_keys` for ``keys``.

    Rows with a hot key are salted, and only those keys' lookup rows are replicated. The salt includes the input
    partition ID, so even exact duplicates are distributed. It excludes doubles, whose last digits may change
    when a lost task is recomputed, and maps, which Spark cannot hash.
    """
    if is_hot is None:
        return null_safe_join(df, lookup_df, keys, how)
    num_salts = when(is_hot, _salt_count(df)).otherwise(1)
    hash_cols = [
        name
        for name, dtype in df.dtypes
        if "double" not in dtype and "map<" not in dtype
    ]
    salted_df = df.withColumn(
        _SALT, pmod(F.hash(spark_partition_id(), *hash_cols), num_salts)
    )
    replicated_df = lookup_df.withColumn(
        _SALT, explode(sequence(lit(0), num_salts - 1))
    )
    return null_safe_join(salted_df, replicated_df, [*keys, _SALT], how).drop(_SALT)


def salted_join(skewed_df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``, where a single key value may account for most rows of ``skewed_df``.

    ``skewed_df`` is salted, and ``other_df`` is replicated only for the salts that occur. A key that appears once
    in ``skewed_df`` therefore needs no replication, while the output for a hot key is spread across many tasks.
    """
    salted_df = skewed_df.withColumn(
        _SALT, pmod(F.hash(*skewed_df.columns), lit(_salt_count(skewed_df)))
    )
    replicated_df = other_df.join(salted_df.select(key, _SALT).distinct(), key)
    return replicated_df.join(salted_df, [key, _SALT]).drop(_SALT)
