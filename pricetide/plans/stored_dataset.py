"""A persisted modelling table that is updated incrementally from newly released rows."""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, struct, when

from pricetide.plans.dataset import (
    OfficialLabels,
    baskets_side_by_side,
    headline_rows,
    modelling_table,
)
from pricetide.plans.index_series import INDEX_KEYS, keep_preferred
from pricetide.plans.market import (
    FEED_MONTH,
    economy_prices,
    latest_closes,
    monthly_closes,
    find_affected_months,
    parse_quotes,
    economy_prices_for_months,
)
from pricetide.runtime import checkpoint, run_concurrently
from pricetide.sources.folders import exists, read_text_file, write_text_file
from pricetide.sources.tables import MONTHLY_VALUES, PRICE_COLUMNS
from pricetide.sources.upsert_table import YEAR_PARTITION, UpsertTable, hash_partition

_ECONOMY = ["economy_id"]
MONTH_KEYS = [*_ECONOMY, "month_start"]

# A value must change by more than this to count as updated.
CHANGE_TOLERANCE = 1e-9


class StoredDataset:
    """The official modelling table, persisted with the deduplicated index rows and monthly closes it is built from.

    Later merges need only those two intermediate tables, so raw history is never reread. All three tables are
    partitioned by year. Those keyed by economy are also hash-partitioned into ``num_buckets`` buckets, a number
    that must not change after the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        labels: OfficialLabels = OfficialLabels(),
        num_buckets: int = 4,
    ):
        self.spark = spark
        self.path = path
        self.labels = labels
        partitions = [YEAR_PARTITION, hash_partition(_ECONOMY, num_buckets)]
        self.index_rows = UpsertTable(
            spark, f"{path}/index_rows", [*INDEX_KEYS, "month_start"], partitions
        )
        self.closes = UpsertTable(spark, f"{path}/closes", FEED_MONTH, [YEAR_PARTITION])
        self.table = UpsertTable(spark, f"{path}/table", MONTH_KEYS, partitions)

    def version_named(self, name: str) -> int:
        """Return the table version tagged ``name``, tagging the current version on first use."""
        tag_path = f"{self.path}/names/{quote(name, safe='')}"
        if not (exists(self.spark, tag_path) and read_text_file(self.spark, tag_path)):
            write_text_file(self.spark, tag_path, str(self.table.version()))
        return int(read_text_file(self.spark, tag_path))

    def merge(self, facts: DataFrame, quotes: DataFrame, economies: DataFrame) -> int:
        """Merge new index rows and quotes for any month, and return the table's new version.

        A changed close updates only its own month. An economy's gap filling is recomputed only if one of its index
        rows changed or it gained a month, since either also affects the neighbouring filled values. Inserts, updates
        and deletes are committed atomically in the final write. The merge is idempotent and also completes any
        interrupted earlier merge. An economy's feeds must not change between merges.
        """
        published_version = self.table.version()
        version = (
            max(published_version, self.index_rows.version(), self.closes.version()) + 1
        )

        def upsert_changes(
            target: UpsertTable,
            updates: DataFrame,
            deduplicate: Callable[[DataFrame], DataFrame],
        ) -> None:
            if target.version() >= 0:
                updates = checkpoint(updates)
                existing = checkpoint(
                    target.matching(updates.select(*target.keys)).select(
                        *updates.columns
                    )
                )
                updates = deduplicate(updates.union(existing)).subtract(existing)
            target.upsert(updates, version)

        run_concurrently(
            self.spark,
            lambda: upsert_changes(
                self.index_rows,
                keep_preferred(headline_rows(facts, self.labels)),
                keep_preferred,
            ),
            lambda: upsert_changes(
                self.closes, monthly_closes(parse_quotes(quotes)), latest_closes
            ),
        )
        if published_version < 0:
            indices = baskets_side_by_side(self.index_rows.read(), _ECONOMY)
            prices = economy_prices(self.closes.read(), economies)
            self.table.upsert(modelling_table(indices, prices, _ECONOMY), version)
        else:
            self.table.upsert(
                self._differences(published_version, economies),
                version,
                deleted="is_gone",
            )
        return version

    def _economies_to_refill(
        self, published_version: int, changed_closes: DataFrame, economies: DataFrame
    ) -> DataFrame:
        """Return the economies with a changed index row, or with index rows in a month that has a newly inserted close."""
        new_closes = changed_closes.join(
            self.closes.matching(changed_closes, published_version),
            list(FEED_MONTH),
            "left_anti",
        )
        candidate_inserts = self.index_rows.matching(
            find_affected_months(new_closes, economies)
        )
        changed_index_keys = self.index_rows.changed_keys(published_version)
        return checkpoint(
            changed_index_keys.select(*_ECONOMY)
            .union(candidate_inserts.select(*_ECONOMY))
            .distinct()
        )

    def _differences(self, published_version: int, economies: DataFrame) -> DataFrame:
        changed_closes = self.closes.changed_keys(published_version)
        refill_economies = self._economies_to_refill(
            published_version, changed_closes, economies
        )
        months_to_reprice = find_affected_months(changed_closes, economies).join(
            refill_economies, _ECONOMY, "left_anti"
        )
        stale_rows, indices = run_concurrently(
            self.spark,
            lambda: checkpoint(self.table.matching(months_to_reprice)),
            lambda: checkpoint(
                baskets_side_by_side(
                    self.index_rows.matching(refill_economies), _ECONOMY
                )
            ),
        )
        months = stale_rows.select(*MONTH_KEYS).union(indices.select(*MONTH_KEYS))
        prices = checkpoint(economy_prices_for_months(months, self.closes, economies))
        repriced_rows = stale_rows.drop(*PRICE_COLUMNS).join(prices, MONTH_KEYS)

        def pack_values(df: DataFrame, struct_name: str) -> DataFrame:
            return df.select(*MONTH_KEYS, struct(*MONTHLY_VALUES).alias(struct_name))

        new_rows = pack_values(
            modelling_table(indices, prices, _ECONOMY).unionByName(repriced_rows), "new"
        )
        joined = new_rows.join(
            pack_values(
                self.table.matching(refill_economies).unionByName(stale_rows), "old"
            ),
            MONTH_KEYS,
            "full",
        )
        changed_rows = joined.filter(~col("new").eqNullSafe(col("old")))
        return changed_rows.select(*MONTH_KEYS, "new.*", isnull("new").alias("is_gone"))

    def compared_with(self, version: int) -> DataFrame:
        """Return the current table with a ``change_type`` since ``version``: ``inserted``, ``updated`` or ``unchanged``."""
        baseline = self.table.read(version).select(
            *MONTH_KEYS, struct(*MONTHLY_VALUES).alias("old")
        )
        is_updated = (
            greatest(*[F.abs(col(name) - col("old")[name]) for name in MONTHLY_VALUES])
            > CHANGE_TOLERANCE
        )
        change_type = (
            when(isnull("old"), "inserted")
            .when(is_updated, "updated")
            .otherwise("unchanged")
        )
        return (
            self.table.read()
            .join(baseline, MONTH_KEYS, "left")
            .withColumn("change_type", change_type)
            .drop("old")
        )
