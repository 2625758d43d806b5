"""Feature engineering for the inflation models."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, cos, lit, sin

from pricetide.functions.dates import month_angle
from pricetide.functions.numbers import null_count
from pricetide.functions.windows import lagged_pct_change, rolling_statistics
from pricetide.operators.columns import stack_variants


@dataclass(frozen=True)
class FeatureSet:
    """Configuration of the lag, percentage change and rolling features. The defaults give 37 features.

    No feature uses the current or a future label. The indicators, however, come from the month being
    predicted, which makes the models nowcasts. An ``indicator_delay`` of 1 turns them into true forecasts.
    """

    label: str = "general_inflation"
    indicators: tuple[str, ...] = (
        "food_index",
        "fuel_index",
        "crude_price",
        "commodity_index",
    )
    label_lags: tuple[int, ...] = (1, 2, 3, 6, 12)
    indicator_lags: tuple[int, ...] = (1, 3, 6)
    change_steps: tuple[int, ...] = (1, 3)
    rolling_sizes: tuple[int, ...] = (3, 6, 12)
    indicator_delay: int = 0

    @property
    def measures(self) -> tuple[str, ...]:
        """The input columns: the label and the indicators."""
        return (self.label, *self.indicators)

    @property
    def families(self) -> dict[str, str]:
        """A mapping from feature name to feature family, in column order."""
        families = dict.fromkeys(self.indicators, "Raw Indicator")
        families |= {f"inflation_lag_{lag}": "Target Lag" for lag in self.label_lags}
        for name in self.indicators:
            families |= {
                f"{name}_lag_{lag}": "Indicator Lag" for lag in self.indicator_lags
            }
            families |= {
                f"{name}_pct_change_{periods}": "Indicator Change"
                for periods in self.change_steps
            }
        for size in self.rolling_sizes:
            families |= dict.fromkeys(
                [f"rolling_mean_{size}", f"rolling_std_{size}"],
                "Target Rolling Statistic",
            )
        return families | dict.fromkeys(["month_sin", "month_cos"], "Seasonality")

    @property
    def names(self) -> tuple[str, ...]:
        """The feature column names."""
        return tuple(self.families)

    @property
    def indicator_features(self) -> tuple[str, ...]:
        """The names of the raw indicators and the features derived from them."""
        return tuple(
            name for name, family in self.families.items() if "Indicator" in family
        )

    @property
    def label_depth(self) -> int:
        """The maximum lookback of the label features, in months."""
        return max([*self.label_lags, *self.rolling_sizes])

    def label_features(self, past_labels: np.ndarray) -> dict[str, float]:
        """Compute the label lags and rolling statistics for one month from ``past_labels``, ordered oldest first."""
        features = {
            f"inflation_lag_{lag}": past_labels[-lag] for lag in self.label_lags
        }
        for size in self.rolling_sizes:
            features |= {
                f"rolling_mean_{size}": past_labels[-size:].mean(),
                f"rolling_std_{size}": past_labels[-size:].std(ddof=1),
            }
        return features

    def indicator_history(
        self, indicator: str, window: WindowSpec
    ) -> dict[str, Column]:
        """Return the lag and percentage change columns for one indicator."""
        lag_cols = {
            f"{indicator}_lag_{lag}": F.lag(indicator, lag).over(window)
            for lag in self.indicator_lags
        }
        return lag_cols | {
            f"{indicator}_pct_change_{periods}": lagged_pct_change(
                indicator, periods, window
            )
            for periods in self.change_steps
        }

    def derive(self, monthly_df: DataFrame, window: WindowSpec) -> DataFrame:
        """Add all features to gap-free monthly series in a single window pass. Warm-up rows keep their nulls."""
        if self.indicator_delay:
            monthly_df = monthly_df.withColumns(
                {
                    name: F.lag(name, self.indicator_delay).over(window)
                    for name in self.indicators
                }
            )
        feature_cols = {
            f"inflation_lag_{lag}": F.lag(self.label, lag).over(window)
            for lag in self.label_lags
        }
        for name in self.indicators:
            feature_cols |= self.indicator_history(name, window)
        feature_cols |= rolling_statistics(self.label, self.rolling_sizes, window)
        angle = month_angle(col("month_start"))
        return monthly_df.withColumns(
            feature_cols | {"month_sin": sin(angle), "month_cos": cos(angle)}
        )

    def family_counts(self, features_df: DataFrame) -> DataFrame:
        """Return ``feature_count`` and ``null_cells`` per family. Nulls come from warm-up rows and zero prices."""
        families = self.families
        feature_counts = Counter(families.values())
        null_count_aggs = [
            coalesce(
                F.sum(
                    null_count(name for name in families if families[name] == family)
                ),
                lit(0),
            ).alias(family)
            for family in feature_counts
        ]
        summaries = {
            family: {
                "feature_count": lit(count).cast("long"),
                "null_cells": col(family),
            }
            for family, count in feature_counts.items()
        }
        return features_df.agg(*null_count_aggs).select(
            stack_variants("family", summaries)
        )
