"""Text quality classifier: Gaussian-kernel ridge regression on text statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht, 2007) approximate the kernel model with a linear one. Its normal equations
are a sum over rows and can be aggregated per partition, so the model trains on all labelled rows while collecting
only a small matrix and a histogram to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    stddev_pop,
)

from pricetide.llm.batches import limit_batch_bytes
from pricetide.llm.text_statistics import STATISTIC_NAMES, text_statistics
from pricetide.operators.skew import find_hot_keys, look_up
from pricetide.runtime import checkpoint

_CALIBRATION_BINS = 500


@dataclass(frozen=True)
class _FourierFeatures:
    """Feature map whose inner products approximate the Gaussian kernel, plus a final column of ones for the intercept.

    Kernel models extrapolate poorly, so each statistic is clipped to the range of the training data. For example,
    a text longer than any training example is scored as if it had the maximum training length.
    """

    frequencies: np.ndarray
    phases: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        x = (
            statistics.flatten()
            .to_numpy()
            .reshape(-1, len(STATISTIC_NAMES))
            .clip(self.lowest, self.highest)
        )
        cosine_features = np.cos(x @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([cosine_features, np.ones(len(x))])


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier, calibrated by a monotonic piecewise-linear map from ``raw_scores`` to ``chances``."""

    features: _FourierFeatures
    weights: np.ndarray
    raw_scores: np.ndarray
    chances: np.ndarray

    def score(self, statistics: Column | str) -> Column:
        """Return the probability that a text with these :func:`text_statistics` has label 1."""

        @arrow_udf("double")
        def predict_probability(batch: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(
                    self.features(batch) @ self.weights, self.raw_scores, self.chances
                )
            )

        return predict_probability(statistics)

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows whose text scores at least ``threshold``. Keeps all columns and requires no shuffle."""
        limit_batch_bytes(docs.sparkSession)
        return docs.filter(self.score(text_statistics("text")) >= threshold)


def compute_text_features(docs: DataFrame) -> DataFrame:
    """Return (doc_id, statistics) for every row. Null text is treated as empty, and other columns are ignored."""
    limit_batch_bytes(docs.sparkSession)
    return docs.select("doc_id", text_statistics("text").alias("statistics"))


def _sample_fourier_features(
    training_df: DataFrame, feature_count: int, bandwidth: float, seed: int
) -> _FourierFeatures:
    """Sample random Fourier features for a kernel whose width is ``bandwidth`` standard deviations per statistic."""
    columns = [col("statistics")[i] for i in range(len(STATISTIC_NAMES))]
    summary = training_df.agg(
        *[array(*map(agg_func, columns)) for agg_func in (stddev_pop, F.min, F.max)]
    ).first()
    stddevs, min_values, max_values = np.nan_to_num(np.array(list(summary), float))
    length_scales = bandwidth * np.where(stddevs > 1e-6, stddevs, 1.0)
    rng = np.random.default_rng(seed)
    frequencies = (
        rng.standard_normal((len(STATISTIC_NAMES), feature_count))
        / length_scales[:, None]
    )
    return _FourierFeatures(
        frequencies, rng.uniform(0, 2 * np.pi, feature_count), min_values, max_values
    )


def _compute_normal_equations(
    training_df: DataFrame, feature_map: _FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'y for features Z and labels y by adding per-partition partial sums element-wise."""
    size = len(feature_map.phases) + 2
    upper_indices = np.triu_indices(size)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((size, size))
        for batch in batches:
            augmented = np.column_stack(
                [feature_map(batch["statistics"]), batch["label"]]
            )
            moments += augmented.T @ augmented
        yield pa.record_batch(
            [*upper_indices, moments[upper_indices]], ["row", "column", "value"]
        )

    coalesced_df = training_df.coalesce(
        training_df.sparkSession.sparkContext.defaultParallelism
    )
    partial_sums_df = coalesced_df.mapInArrow(
        aggregate_partition, "row bigint, column bigint, value double"
    )
    rows, columns, values = map(
        np.asarray,
        partial_sums_df.groupBy("row", "column").sum("value").toArrow().columns,
    )
    moments = np.zeros((size, size))
    moments[rows, columns] = moments[columns, rows] = values
    return moments[:-1, :-1], moments[:-1, -1]


def _leave_one_out_scores(
    training_df: DataFrame,
    feature_map: _FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> DataFrame:
    """Return each example's ``label`` and ``raw`` leave-one-out score, using the closed form for ridge regression."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            z = feature_map(batch["statistics"])
            labels = batch["label"].to_numpy()
            leverage = np.minimum(((z @ gram_inverse) * z).sum(axis=1), 1 - 1e-9)
            yield pa.record_batch(
                [(z @ weights - leverage * labels) / (1 - leverage), labels],
                ["raw", "label"],
            )

    return training_df.mapInArrow(score_partition, "raw double, label double")


def fit_isotonic_curve(scores_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression of ``label`` on ``raw`` and return its knots. Empty input gives a constant 0.5.

    Spark aggregates the rows into narrow score bins, then the driver runs the pool adjacent violators algorithm.
    """
    bin_id = floor(least(greatest("raw", lit(-0.5)), lit(1.5)) * _CALIBRATION_BINS)
    bins = (
        scores_df.groupBy(bin_id)
        .agg(count("*"), F.sum("raw"), F.sum("label"))
        .collect()
    )
    pools = []
    for _, *sums in sorted(bins):
        pool = np.array(sums)
        while pools and pools[-1][2] / pools[-1][0] > pool[2] / pool[0]:
            pool += pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.array(pools or [[1, 0, 0.5]]).T
    return score_sums / counts, label_sums / counts


def fit_quality_model(
    features_df: DataFrame,
    labels_df: DataFrame,
    feature_count: int = 256,
    bandwidth: float = 4.0,
    penalty: float = 0.1,
    seed: int = 42,
) -> QualityModel:
    """Train on all rows from :func:`compute_text_features` that appear in ``labels_df`` (doc_id, quality of 0 or 1).

    Labels with a null id or any other quality value are ignored, and multiple labels for one id are averaged. With
    no labels, every text scores 0.5. With labels from only one class, every text gets that label as its score.

    Calibration uses only leave-one-out scores, so overfitting does not inflate the probabilities.
    """
    valid_labels_df = labels_df.filter("doc_id is not null and quality in (0, 1)")
    mean_labels_df = valid_labels_df.groupBy("doc_id").agg(
        avg("quality").alias("label")
    )
    labelled_df = look_up(
        features_df,
        mean_labels_df,
        ["doc_id"],
        find_hot_keys(features_df, ["doc_id"]),
        "inner",
    )
    training_df = checkpoint(labelled_df.select("statistics", "label"))

    feature_map = _sample_fourier_features(training_df, feature_count, bandwidth, seed)
    gram, moments = _compute_normal_equations(training_df, feature_map)
    gram_inverse = np.linalg.pinv(
        gram + np.diag([penalty] * feature_count + [0.0]), hermitian=True
    )
    weights = gram_inverse @ moments
    return QualityModel(
        feature_map,
        weights,
        *fit_isotonic_curve(
            _leave_one_out_scores(training_df, feature_map, weights, gram_inverse)
        ),
    )
