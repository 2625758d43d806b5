"""Trust and distrust scores for web hosts, propagated over the link graph with personalised PageRank.

Trust propagates forward, from trusted seeds to the hosts they link to (TrustRank; Gyongyi et al., 2004). Distrust
propagates backward, from blocked seeds to the hosts that link to them (Anti-TrustRank; Krishnan and Raj, 2006).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, pmod, sequence, when

from pricetide.operators.skew import MAX_SALTS, find_hot_keys, look_up
from pricetide.runtime import checkpoint, task_count_by_cores

# Both propagations run together, on two copies of the graph distinguished by the ``blocked`` column.
_NODE_KEYS = ("blocked", "host")


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for trust and distrust propagation, including the distrust threshold for blocking a host.

    Every seed starts with a rank of one, and every host distributes the fraction ``damping`` of its rank evenly among
    its neighbours. This is personalised PageRank scaled to one unit per seed, so ``threshold`` is independent of
    graph size. Iteration stops once all remaining iterations together would add less than ``tolerance``, which bounds
    how far any rank is underestimated, regardless of the number of seeds. Keep it well below ``threshold``.
    """

    damping: float = 0.85
    threshold: float = 0.05
    tolerance: float = 1e-3

    def ranks(self, links: DataFrame, seeds: DataFrame) -> DataFrame:
        """Return (host, trust, distrust, is_blocked) for the seeds and every host reachable from them.

        ``links`` is (host, target) and ``seeds`` is (host, blocked). A host is blocked if its distrust reaches the
        threshold and exceeds its trust. Both inputs are deduplicated; self-loops and rows with nulls are ignored.
        """
        links = checkpoint(
            links.select("host", "target").filter("host <> target").distinct()
        )
        seeds = checkpoint(
            seeds.select(*_NODE_KEYS).dropna().distinct().withColumn("rank", lit(1.0))
        )
        forward_edges = links.select(lit(False).alias("blocked"), "host", "target")
        ranks = self._walk(
            forward_edges.union(links.select(lit(True), "target", "host")), seeds
        )

        blocked = col("blocked")
        rank = col("rank")
        distrust = col("distrust")
        hosts = ranks.groupBy("host").agg(
            F.sum(when(~blocked, rank).otherwise(0)).alias("trust"),
            F.sum(when(blocked, rank).otherwise(0)).alias("distrust"),
        )
        return hosts.withColumn(
            "is_blocked", (distrust >= self.threshold) & (distrust > col("trust"))
        )

    def _walk(self, edges: DataFrame, seeds: DataFrame) -> DataFrame:
        """Run power iteration. Contributions are partially aggregated, so high in-degree hosts do not cause skew.

        ``moving`` is the residual: the rank a host received in the last iteration and has not yet propagated. Each
        iteration reduces the total residual to at most ``damping`` times its previous value.
        """
        ranks = seeds.withColumn("moving", col("rank"))
        with spreading(edges) as propagate:
            for _ in range(self._steps_left(ranks)):
                outgoing = ranks.filter("moving > 0").select(
                    *_NODE_KEYS, (col("moving") * self.damping).alias("rank")
                )
                contributions = propagate(outgoing).withColumn("moving", col("rank"))
                grouped = (
                    ranks.withColumn("moving", lit(0.0))
                    .unionByName(contributions)
                    .groupBy(*_NODE_KEYS)
                )
                ranks = checkpoint(
                    grouped.agg(
                        F.sum("rank").alias("rank"), F.sum("moving").alias("moving")
                    )
                )
                if not self._steps_left(ranks):
                    break
        return ranks

    def _steps_left(self, ranks: DataFrame) -> int:
        """Return an upper bound on the iterations needed for trust and distrust to converge within the tolerance."""
        residual = max(
            (total for _, total in ranks.groupBy("blocked").sum("moving").collect()),
            default=0.0,
        )
        error_bound = residual * self.damping / (1 - self.damping)
        return (
            math.ceil(math.log(self.tolerance / error_bound, self.damping))
            if error_bound > self.tolerance
            else 0
        )


@contextmanager
def spreading(edges: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that distributes ranks (blocked, host, rank) evenly along ``edges`` (blocked, host, target).

    The edges are partitioned and sorted once, with hub edges salted across all tasks, so each iteration shuffles only
    the ranks. They stay cached until the context exits; partitions lost with an executor are restored from the
    checkpoint.
    """
    num_tasks = task_count_by_cores(edges.sparkSession)
    is_hub = find_hot_keys(edges, _NODE_KEYS)
    join_keys = [*_NODE_KEYS, "salt"]
    num_salts = (
        lit(1)
        if is_hub is None
        else when(is_hub, min(num_tasks, MAX_SALTS)).otherwise(1)
    )
    out_degrees = checkpoint(edges.groupBy(*_NODE_KEYS).agg(count("*").alias("degree")))
    salted_edges = checkpoint(
        look_up(edges, out_degrees, _NODE_KEYS, is_hub).withColumn(
            "salt", pmod(F.hash("target"), num_salts)
        )
    )
    cached_edges = (
        salted_edges.repartition(num_tasks, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )

    def propagate(ranks: DataFrame) -> DataFrame:
        contributions = cached_edges.join(
            ranks.withColumn("salt", explode(sequence(lit(0), num_salts - 1))),
            join_keys,
        )
        return contributions.selectExpr(
            "blocked", "target as host", "rank / degree as rank"
        )

    try:
        # Materialize the cache first, since Spark only knows its partitioning once it is populated.
        cached_edges.count()
        yield propagate
    finally:
        cached_edges.unpersist()
