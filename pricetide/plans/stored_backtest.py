"""A resumable one-step-ahead backtest, persisted incrementally so an interruption loses at most one batch of fits."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    collect_set,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from pricetide.models.learner import Model
from pricetide.models.per_series import predict
from pricetide.operators.series import expanding_frame, unbounded_frame
from pricetide.operators.skew import null_safe_join
from pricetide.operators.splits import HOLDOUT, TRAIN_ROWS
from pricetide.plans.study import StudyConfig
from pricetide.sources.upsert_table import UpsertTable


class StoredBacktest:
    """One model's persisted predictions, keyed by series and month and tagged with the ``run_no`` that wrote them.

    A month's position in the holdout shifts as its series grows, so that position is never stored.
    """

    def __init__(
        self, spark: SparkSession, path: str, study: StudyConfig = StudyConfig()
    ):
        self.study = study
        self.table = UpsertTable(spark, path, [*study.keys, "month_start"])

    def advance(
        self, feature_rows: DataFrame, model: Model, batch_size: int
    ) -> DataFrame:
        """Fit each series' next ``batch_size`` pending forecast origins, then upsert and return the predictions.

        Each run commits atomically, and the stored table is the only record of progress. Series with no pending
        origins are filtered out before they reach the Python workers.
        """
        keys = self.study.keys
        window = self.study.series.window
        run_no = max(self.table.version(), 0) + 1
        tagged = self.study.backtest.tag(feature_rows, [HOLDOUT])
        is_pending = isnotnull("split_no")
        if run_no > 1:
            completed_months = (
                self.table.read()
                .groupBy(*keys)
                .agg(collect_set("month_start").alias("done"))
            )
            tagged = null_safe_join(tagged, completed_months, keys, "left")
            is_pending &= isnull("done") | ~array_contains("done", col("month_start"))
        is_in_batch = is_pending & (
            count_if(is_pending).over(expanding_frame(window)) <= batch_size
        )
        batch_cols = {
            TRAIN_ROWS: when(is_in_batch, col(TRAIN_ROWS)),
            "has_work": bool_or(is_pending).over(unbounded_frame(window)),
        }
        pending_series = tagged.withColumns(batch_cols).filter("has_work")
        renamed_model = replace(model, name="predicted")
        predictions = predict(pending_series, keys, self.study.label, [renamed_model])
        return self.table.upsert(predictions.withColumn("run_no", lit(run_no)), run_no)

    def finish(
        self, feature_rows: DataFrame, model: Model, batch_size: int
    ) -> DataFrame:
        """Run all remaining batches and return the stored holdout predictions for ``feature_rows``, with ``origin_no``."""
        while not self.advance(feature_rows, model, batch_size).isEmpty():
            pass
        keys = self.study.keys
        holdout = self.study.backtest.tag(feature_rows, [HOLDOUT]).dropna(
            subset="split_no"
        )
        origins = holdout.select(
            *keys, col("split_no").alias("origin_no"), "month_start"
        )
        return null_safe_join(origins, self.table.read(), [*keys, "month_start"])
