"""The interface between Spark backtests and the numerical code that fits a single model."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np

from pricetide.functions.numbers import RELATIVE_TOLERANCE

Parameters = dict[str, np.ndarray]

# Parameter key under which an iterative learner reports whether it converged within its tolerance.
CONVERGED = "converged"


class Learner(ABC):
    """Fits one short series inside a Spark task. Subclass it to backtest, save and explain a custom model.

    A learner holds only hyperparameters. Learned parameters are returned as named arrays, so no state leaks between
    fits and a fitted model can be stored in a table. Null features are passed as NaN.
    """

    @abstractmethod
    def fit(self, x: np.ndarray, y: np.ndarray) -> Parameters:
        """Fit on features ``x`` and labels ``y``, which have at least one row and are in chronological order."""

    @abstractmethod
    def predict(self, parameters: Parameters, x: np.ndarray) -> np.ndarray:
        """Return one prediction for each row of ``x``."""

    def fit_prefixes(
        self, x: np.ndarray, y: np.ndarray, sizes: Sequence[int]
    ) -> list[Parameters]:
        """Fit on the first ``size`` rows for each of the ascending ``sizes``. Override only as an optimization."""
        return [self.fit(x[:size], y[:size]) for size in sizes]


@dataclass(frozen=True)
class Model:
    """A named learner and its input feature columns."""

    name: str
    learner: Learner
    features: tuple[str, ...]
    family: str = "Custom"


def scale_from_variance(mean: np.ndarray, variance: np.ndarray) -> np.ndarray:
    """Return the divisor for standardizing each column: its standard deviation, or 1 if it is constant."""
    return np.sqrt(
        np.where(variance > np.square(RELATIVE_TOLERANCE * mean), variance, 1.0)
    )


def compute_mean_and_scale(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each column's mean and :func:`scale_from_variance`. The mean of a constant column is exact."""
    shifted = values - values[0]
    mean = values[0] + shifted.mean(axis=0)
    return mean, scale_from_variance(mean, shifted.var(axis=0))


def prefix_moments(
    values: np.ndarray, sizes: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the means and population covariances of the first ``size`` rows for each of the ascending ``sizes``.

    All prefixes share the same cumulative sums. Values are shifted by the first row, so the sums are exactly zero
    for a constant column.
    """
    shifted = values[: sizes[-1]] - values[0]
    counts = np.array(sizes)
    means = shifted.cumsum(axis=0)[counts - 1] / counts[:, None]
    chunks = [shifted[start:end] for start, end in pairwise([0, *sizes])]
    gram_matrices = np.array(list(accumulate(chunk.T @ chunk for chunk in chunks)))
    return (
        values[0] + means,
        gram_matrices / counts[:, None, None] - means[:, :, None] * means[:, None, :],
    )


def prefix_variances(
    values: np.ndarray, sizes: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`prefix_moments`, but return variances instead of full covariance matrices."""
    shifted = values[: sizes[-1]] - values[0]
    counts = np.array(sizes)
    means, mean_squares = (
        terms.cumsum(axis=0)[counts - 1] / counts[:, None]
        for terms in (shifted, np.square(shifted))
    )
    return values[0] + means, mean_squares - np.square(means)


@dataclass(frozen=True)
class PassthroughRegressor(Learner):
    """Returns its single feature as the prediction. With a lagged label as the feature, this is a naive forecast."""

    def fit(self, x: np.ndarray, y: np.ndarray) -> Parameters:
        return {}

    def predict(self, parameters: Parameters, x: np.ndarray) -> np.ndarray:
        return x[:, 0]


@dataclass(frozen=True)
class AveragingEnsemble(Learner):
    """Predicts the unweighted mean of its members' predictions."""

    members: tuple[Learner, ...]

    def fit(self, x: np.ndarray, y: np.ndarray) -> Parameters:
        member_params = enumerate(member.fit(x, y) for member in self.members)
        return {
            f"{index}/{name}": values
            for index, params in member_params
            for name, values in params.items()
        }

    def predict(self, parameters: Parameters, x: np.ndarray) -> np.ndarray:
        member_params: list[Parameters] = [{} for _ in self.members]
        for key, values in parameters.items():
            index, _, name = key.partition("/")
            member_params[int(index)][name] = values
        return sum(
            member.predict(params, x)
            for member, params in zip(self.members, member_params)
        ) / len(self.members)


@dataclass(frozen=True)
class MedianImputedLearner(Learner):
    """Imputes missing values with the training median and drops features that are entirely missing in training."""

    learner: Learner

    def fit(self, x: np.ndarray, y: np.ndarray) -> Parameters:
        # NaN sorts last, so the count of non-missing values gives the position of the median.
        valid_counts = np.count_nonzero(~np.isnan(x), axis=0)
        medians = np.take_along_axis(
            np.sort(x, axis=0),
            np.array([(valid_counts - 1) // 2, valid_counts // 2]),
            axis=0,
        ).mean(axis=0)
        return {"medians": medians, **self.learner.fit(self._filled(x, medians), y)}

    def predict(self, parameters: Parameters, x: np.ndarray) -> np.ndarray:
        learner_params = {
            name: values for name, values in parameters.items() if name != "medians"
        }
        return self.learner.predict(
            learner_params, self._filled(x, parameters["medians"])
        )

    @staticmethod
    def _filled(x: np.ndarray, medians: np.ndarray) -> np.ndarray:
        return np.where(np.isnan(x), medians, x)[:, ~np.isnan(medians)]
