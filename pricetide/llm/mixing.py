"""Mix corpus sources to target weights by upsampling and downsampling documents.

Only built-in Spark expressions are used. No source is ever fully sorted or collected, and the source table stays
distributed, so a source can be anything from an entire crawl to a single web host.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from pricetide.llm.documents import WORD_PATTERN, LookupTable, pack_rows, text_or_empty
from pricetide.operators.series import (
    POSITION,
    Series,
    number_rows_distributed,
    expanding_frame,
)
from pricetide.runtime import checkpoint

# Adds a weight column to a DataFrame that has one row per source, including its source_size.
WeightFunction = Callable[[DataFrame], DataFrame]

# The threshold search buckets by the top 10 bits of the 63-bit sample key (draw), then the top 20, then all 63.
_SAMPLE_KEY_SHIFTS = (53, 43, 0)


def named_weights(
    weights: dict[str, float], default_weight: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. Unlisted sources, including the null source, get ``default_weight``."""
    names = lit(list(weights)).cast("array<string>")
    weight_map = map_from_arrays(
        names, lit([float(weight) for weight in weights.values()])
    )
    return lambda sources: sources.withColumn(
        "weight", coalesce(try_element_at(weight_map, "source"), lit(default_weight))
    )


def cycled_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources in code-point order, with the null source last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered_df = number_rows_distributed(
            sources, Series(keys=(), order=("source",))
        )
        weight = lit(list(weights))[((col(POSITION) - 1) % len(weights)).cast("int")]
        return numbered_df.select(*sources.columns, weight.alias("weight"))

    return assign_weights


@dataclass(frozen=True)
class SourceMixer:
    """Resample a corpus to ``volume`` times its word count, using each source for at most ``max_epochs`` epochs.

    Each source is assigned a target word count by capped water-filling. All of its documents are repeated for as
    many full epochs as fit in the target. The remainder is sampled in seeded hash order, stopping at the point
    closest to the target. Each source is therefore within half a document of its target, and the result is
    deterministic regardless of partitioning.

    A null source is treated as its own source, null text has no words, and a source with no words or no weight has
    a target of 0. If the caps sum to less than the volume, every weighted source gets its cap. Duplicate rows are
    counted individually and sampled together. Empty input produces empty output.
    """

    weigh: WeightFunction
    volume: float = 1.0
    max_epochs: float = 2.0
    seed: int = 42

    def counts(self, docs: DataFrame) -> DataFrame:
        """Return each row's doc_id, source, ``size`` in words, source_size, target and number of ``copies``."""
        sizes_df = self._sizes(docs)
        joined_df = self._plan(sizes_df).onto(sizes_df, ["source"])
        return joined_df.select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            _copy_count().alias("copies"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row unchanged, repeated as many times as it is sampled."""
        joined_df = self._plan(self._sizes(docs)).onto(
            pack_rows(docs, "source", self._draw()), ["source"]
        )
        return joined_df.select(
            "row", explode(array_repeat(lit(0), _copy_count().cast("int")))
        ).select("row.*")

    def _draw(self) -> Column:
        return shiftrightunsigned(xxhash64(lit(self.seed), "doc_id", "text"), 1).alias(
            "draw"
        )

    def _sizes(self, docs: DataFrame) -> DataFrame:
        word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
        return checkpoint(
            docs.select("doc_id", "source", word_count.alias("size"), self._draw())
        )

    def _targets(self, sources: DataFrame) -> DataFrame:
        """Compute targets by raising the words per unit weight until the volume is allocated, capping each source."""
        cap = col("source_size") * float(self.max_epochs)
        weight = greatest("weight", lit(0.0))
        words_per_weight, prev_capped_count = 0.0, None
        while True:
            is_capped = cap <= weight * words_per_weight
            capped_count, remaining_words, uncapped_weight = sources.agg(
                count_if(is_capped),
                F.sum("source_size") * self.volume
                - F.sum(when(is_capped, cap).otherwise(0)),
                F.sum(when(~is_capped, weight)),
            ).first()
            if capped_count == prev_capped_count or not uncapped_weight:
                return sources.withColumn(
                    "target", least(cap, weight * words_per_weight)
                )
            words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
            prev_capped_count = capped_count

    def _plan(self, sizes_df: DataFrame) -> LookupTable:
        """Return each source's size, target, full ``epochs`` and ``last_draw`` threshold for the partial epoch."""
        sources = checkpoint(
            self.weigh(
                checkpoint(
                    sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
                )
            )
        )
        epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        targets_df = self._targets(sources).select(
            "source", "source_size", "target", epochs.alias("epochs")
        )
        remainders_df = targets_df.selectExpr(
            "source", "target - epochs * source_size as wanted"
        ).filter("wanted > 0")
        return LookupTable(
            _find_sampling_thresholds(sizes_df, remainders_df).onto(
                targets_df, ["source"]
            )
        )


def _copy_count() -> Column:
    return col("epochs") + when(col("draw") <= col("last_draw"), 1).otherwise(0)


def _find_sampling_thresholds(
    sizes_df: DataFrame, remainders_df: DataFrame
) -> LookupTable:
    """Find each source's ``draw`` threshold at which the cumulative document size is closest to ``wanted`` words.

    Computes an exact weighted quantile by radix selection, avoiding a sort: sum the sizes by the leading bits of
    ``draw``, keep the bucket where the cumulative sum crosses the target, and repeat within it using more bits.
    """
    candidates_df = sizes_df.select("source", "size", "draw")
    join_keys = ["source"]
    thresholds = LookupTable(remainders_df)
    for shift in _SAMPLE_KEY_SHIFTS:
        candidates_df = thresholds.onto(candidates_df, join_keys, "inner").withColumn(
            "bucket", shiftright("draw", shift)
        )
        buckets_df = candidates_df.groupBy("source", "bucket").agg(
            F.sum("size").alias("words"), F.max("wanted").alias("wanted")
        )
        preceding_words = F.sum("words").over(
            expanding_frame(Window.partitionBy("source").orderBy("bucket"))
        ) - col("words")
        boundary_df = buckets_df.withColumn(
            "wanted", col("wanted") - preceding_words
        ).filter("wanted >= 0 and wanted < words")
        last_draw = col("bucket") - (2 * col("wanted") < col("words")).cast("int")
        thresholds = LookupTable(
            boundary_df.select(
                "source", "bucket", "wanted", last_draw.alias("last_draw")
            )
        )
        candidates_df = candidates_df.select("source", "size", "draw", "bucket")
        join_keys = ["source", "bucket"]
    return thresholds
