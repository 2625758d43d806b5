"""Chronological train/test splits, encoded as columns.

Every model is fitted on the leading rows of a series, and no row is predicted twice. A single column therefore
describes the whole backtest: ``train_rows`` is the number of leading rows used to train the model that predicts
this row, or null if the row is not predicted. Rows are not duplicated per split.

Input rows must be numbered by :func:`pricetide.operators.series.number_rows`.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    col,
    count,
    count_if,
    first,
    lag,
    lit,
    when,
)

from pricetide.functions.dates import month_label
from pricetide.operators.series import LENGTH, POSITION, Series, with_series_aggregates

TRAIN_ROWS = "train_rows"
CV = "cv"
HOLDOUT = "holdout"


@dataclass(frozen=True)
class Backtest:
    """A holdout at the end of each series, preceded by consecutive validation folds."""

    holdout_rows: int = 24
    folds: int = 4
    fold_rows: int = 12

    def __post_init__(self) -> None:
        if min(self.holdout_rows, self.folds, self.fold_rows) < 1:
            raise ValueError(f"Holdout, folds and fold size must be positive: {self}")

    @property
    def min_rows(self) -> int:
        """The minimum series length that gives the first fold at least one training row."""
        return self.holdout_rows + self.folds * self.fold_rows + 1

    @property
    def is_long_enough(self) -> Column:
        """Whether the row's series has enough rows for the holdout and all folds."""
        return col(LENGTH) >= self.min_rows

    @property
    def training_length(self) -> Column:
        """The number of rows before the holdout."""
        return col(LENGTH) - self.holdout_rows

    @property
    def holdout_step(self) -> Column:
        """The offset from the last training row: 1 for the first holdout row, 0 or less for training rows."""
        return (col(POSITION) - self.training_length).cast("int")

    @property
    def is_holdout(self) -> Column:
        """Whether the row is in the holdout."""
        return self.holdout_step > 0

    def tag(self, df: DataFrame, schemes: Sequence[str] = (CV, HOLDOUT)) -> DataFrame:
        """Keep the series that are long enough, and add ``scheme``, ``split_no`` and ``train_rows``.

        ``cv`` uses an expanding window: one model, fitted on all rows before a fold, predicts the whole fold.
        ``holdout`` is walk-forward: each row is predicted by a model refitted on all preceding rows.
        """
        initial_train_size = self.training_length - self.folds * self.fold_rows
        fold = ceil((col(POSITION) - initial_train_size) / self.fold_rows).cast("int")
        in_holdout = self.is_holdout & lit(HOLDOUT in schemes)
        in_fold = fold.between(1, self.folds) & lit(CV in schemes)
        return df.filter(self.is_long_enough).withColumns(
            {
                "scheme": when(in_holdout, HOLDOUT).when(in_fold, CV),
                "split_no": when(in_holdout, self.holdout_step).when(in_fold, fold),
                TRAIN_ROWS: when(in_holdout, col(POSITION) - 1).when(
                    in_fold, initial_train_size + (fold - 1) * self.fold_rows
                ),
            }
        )

    def slice_summary(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the size and date range of each series' ``training`` and ``holdout`` slice, including short series."""
        slice_name = (
            when(self.is_holdout, HOLDOUT).otherwise("training").alias("slice_name")
        )
        return df.groupBy(*keys, slice_name).agg(
            count("*").alias("row_count"),
            month_label(F.min("month_start")).alias("first_month"),
            month_label(F.max("month_start")).alias("last_month"),
            bool_and(self.is_long_enough).alias("can_backtest"),
        )

    def fold_layout(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the training size and the training and validation date ranges per series and ``fold``."""
        window = Series(keys).window
        with_dates_df = df.withColumns(
            {
                "series_start": first("month_start").over(window),
                "month_before": lag("month_start").over(window),
            }
        )
        return (
            self.tag(with_dates_df, [CV])
            .dropna(subset=TRAIN_ROWS)
            .groupBy(*keys, col("split_no").alias("fold"), TRAIN_ROWS)
            .agg(
                F.min("series_start").alias("train_start"),
                F.min("month_before").alias("train_end"),
                F.min("month_start").alias("test_start"),
                F.max("month_start").alias("test_end"),
            )
        )


def split_at_cutoff(
    df: DataFrame, series: Series, cutoff: datetime.date, predict_training: bool = False
) -> DataFrame:
    """Add ``is_holdout`` and ``train_rows`` for a single split per series, training on months before ``cutoff``.

    Series with no training months are dropped. With ``predict_training``, training rows are also predicted.
    """
    flagged_df = df.withColumn("is_holdout", col("month_start") >= cutoff)
    with_counts_df = with_series_aggregates(
        flagged_df, series, {TRAIN_ROWS: count_if(~col("is_holdout"))}
    )
    is_predicted = col("is_holdout") | lit(predict_training)
    return with_counts_df.filter(col(TRAIN_ROWS) > 0).withColumn(
        TRAIN_ROWS, when(is_predicted, col(TRAIN_ROWS))
    )
