"""Validation, feature engineering and backtesting of a monthly table."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from pricetide.models.catalog import ALL_MODELS, build_standard_models
from pricetide.models.leaderboard import RANK_BY, rank_models
from pricetide.models.learner import Model
from pricetide.models.per_series import predict, unpivot_predictions
from pricetide.models.trees import SPLIT_BINS
from pricetide.operators.columns import drop_null_rows, require_columns
from pricetide.operators.quality import STATUS_OK, filter_valid_series, validate
from pricetide.operators.series import Series, number_rows
from pricetide.operators.skew import null_safe_join
from pricetide.operators.splits import CV, HOLDOUT, Backtest
from pricetide.plans.features import FeatureSet
from pricetide.runtime import task_count_by_cores

TOO_SHORT = "too_short"

# The first holdout month for jobs that split by date instead of by row position.
HOLDOUT_START = datetime.date(2024, 1, 1)


@dataclass(frozen=True)
class StudyConfig:
    """Configuration for a modelling run: series keys, features, backtest splits and model ranking.

    A monthly table must contain the keys, ``ref_year``, ``month_code``, the label and the indicators. With
    ``rounded_ranks``, metrics that are equal to six decimal places tie. ``tree_bins`` is the number of bins per
    feature that tree models use to find splits.
    """

    keys: tuple[str, ...] = ("series_id",)
    features: FeatureSet = FeatureSet()
    backtest: Backtest = Backtest()
    rank_by: tuple[str, ...] = RANK_BY
    rounded_ranks: bool = True
    tree_bins: int = SPLIT_BINS

    @property
    def series(self) -> Series:
        """The series definition. Validated series have one row per month, so they need no skew handling."""
        return Series(self.keys)

    @property
    def label(self) -> str:
        """The name of the target column."""
        return self.features.label

    def models(self, names: Sequence[str] = ALL_MODELS) -> list[Model]:
        """Build the named standard models with this study's features."""
        return build_standard_models(self.features.names, names, self.tree_bins)

    def model(self, name: str) -> Model:
        """Build one standard model with this study's features."""
        return self.models([name])[0]

    def _checked(self, monthly: DataFrame, optional: Sequence[str] = ()) -> DataFrame:
        required_cols = [
            *self.keys,
            "ref_year",
            "month_code",
            *self.features.measures,
            *optional,
        ]
        require_columns(monthly.columns, required_cols, "the monthly table")
        return monthly

    def verdicts(self, monthly: DataFrame) -> DataFrame:
        """Return the validation ``status`` of every series, with its row count and month coverage."""
        return validate(self._checked(monthly), self.keys, self.features.measures)

    def derived_months(
        self, monthly: DataFrame, optional: Sequence[str] = (), in_place: bool = False
    ) -> DataFrame:
        """Derive features for all months of the valid series, also keeping the nullable ``optional`` measures.

        With ``in_place``, the caller's partitioning is preserved.
        """
        num_partitions = None if in_place else task_count_by_cores(monthly.sparkSession)
        valid_rows = filter_valid_series(
            self._checked(monthly, optional),
            self.keys,
            self.features.measures,
            optional,
            num_partitions,
        )
        return self.features.derive(valid_rows, self.series.window)

    def complete_rows(self, derived_rows: DataFrame) -> DataFrame:
        """Drop rows with any null feature and number the rest within each series."""
        return number_rows(
            drop_null_rows(derived_rows, self.features.names), self.series
        )

    def feature_rows(self, monthly: DataFrame, in_place: bool = False) -> DataFrame:
        """Build the numbered feature rows of the valid series, which are the input to every model."""
        return self.complete_rows(self.derived_months(monthly, in_place=in_place))

    def readiness(self, monthly: DataFrame, feature_rows: DataFrame) -> DataFrame:
        """Return validation results with ``feature_rows`` counts. Valid series that cannot be backtested are ``too_short``."""
        return self.with_verdicts(
            monthly,
            feature_rows.groupBy(*self.keys).agg(count("*").alias("feature_rows")),
        )

    def with_verdicts(self, monthly: DataFrame, row_counts: DataFrame) -> DataFrame:
        """Compute :meth:`readiness` from per-series ``feature_rows`` counts, which may omit short series."""
        validation_results = null_safe_join(
            self.verdicts(monthly), row_counts, self.keys, "left"
        ).fillna({"feature_rows": 0})
        is_short = (col("status") == STATUS_OK) & (
            col("feature_rows") < self.backtest.min_rows
        )
        return validation_results.withColumn(
            "status", when(is_short, TOO_SHORT).otherwise(col("status"))
        )

    def predictions(
        self,
        feature_rows: DataFrame,
        models: Sequence[Model],
        schemes: Sequence[str] = (CV, HOLDOUT),
        tasks_per_core: int = 1,
    ) -> DataFrame:
        """Backtest ``models``, returning one row per series, model and predicted month, with any error in ``problem``."""
        tagged = self.backtest.tag(feature_rows, schemes)
        passthrough_cols = ["month_start", "scheme", "split_no"]
        wide_predictions = predict(
            tagged,
            self.keys,
            self.label,
            models,
            passthrough_cols,
            tasks_per_core,
            with_problems=True,
        )
        return unpivot_predictions(wide_predictions, models)

    def leaderboard(self, predictions: DataFrame) -> DataFrame:
        """Score and rank the models for each series."""
        return rank_models(predictions, self.keys, self.rank_by, self.rounded_ranks)
