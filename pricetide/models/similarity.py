"""Similarity-based learners: k-nearest neighbours and support vector regression with a Gaussian (RBF) kernel."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from pricetide.models.learner import (
    CONVERGED,
    Learner,
    Parameters,
    compute_mean_and_scale,
    prefix_variances,
    scale_from_variance,
)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product. Fast, but too imprecise to detect zeros or ties."""
    distances = -2 * left @ right.T
    distances += np.einsum("ij,ij->i", left, left)[:, None]
    distances += np.einsum("ij,ij->i", right, right)
    return distances.clip(0, np.inf, out=distances)


@dataclass(frozen=True)
class NearestNeighbors(Learner):
    """K-nearest-neighbours regression on standardized features, with inverse-distance weighting.

    Ties are broken in favour of the earlier row, and exact matches get all the weight.
    """

    neighbors: int = 5

    def fit(self, x: np.ndarray, y: np.ndarray) -> Parameters:
        return {"scale": compute_mean_and_scale(x)[1], "rows": x, "labels": y}

    def fit_prefixes(
        self, x: np.ndarray, y: np.ndarray, sizes: Sequence[int]
    ) -> list[Parameters]:
        scales = scale_from_variance(*prefix_variances(x, sizes))
        return [
            {"scale": scale, "rows": x[:size], "labels": y[:size]}
            for size, scale in zip(sizes, scales)
        ]

    def predict(self, parameters: Parameters, x: np.ndarray) -> np.ndarray:
        inverse_variance = parameters["scale"] ** -2.0
        all_distances = np.sqrt(
            [
                np.einsum("jk,k->j", (parameters["rows"] - row) ** 2, inverse_variance)
                for row in x
            ]
        )
        nearest = np.argsort(all_distances, axis=1, kind="stable")[:, : self.neighbors]
        distances = all_distances[np.arange(len(x))[:, None], nearest]
        labels = parameters["labels"][nearest]
        is_match = distances == 0
        weights = np.where(
            is_match[:, :1], is_match, 1 / np.where(is_match, 1, distances)
        )
        # Average the offsets from the nearest label to avoid rounding error when all labels are equal.
        return labels[:, 0] + (weights * (labels - labels[:, :1])).sum(
            axis=1
        ) / weights.sum(axis=1)


@dataclass(frozen=True)
class SupportVectorRegressor(Learner):
    """Epsilon-insensitive regression with a Gaussian kernel on standardized features.

    Errors within ``epsilon`` are not penalized, and larger ones are penalized by ``cost`` per unit. The kernel's
    gamma is 1 / (feature count * variance of the standardized values). The dual problem is solved with ADMM
    (Boyd et al., 2011), alternating a linear solve with soft-thresholding and clipping until both agree.
    """

    cost: float = 5.0
    epsilon: float = 0.1
    tolerance: float = 1e-4
    max_steps: int = 5_000

    def fit(self, x: np.ndarray, y: np.ndarray) -> Parameters:
        (centre, scale), (y_mean, y_scale) = compute_mean_and_scale(
            x
        ), compute_mean_and_scale(y)
        x_scaled = (x - centre) / scale
        gamma = 1 / (x_scaled.shape[1] * x_scaled.var() or 1.0)
        rho = 0.3 * y_scale / self.cost
        # The extra row and column constrain the coefficients to sum to zero; the Lagrange multiplier is the intercept.
        kkt_matrix = np.pad(
            np.exp(-gamma * squared_distances(x_scaled, x_scaled)),
            (0, 1),
            constant_values=1.0,
        )
        kkt_matrix += np.diag([*[rho] * len(y), -1.0])
        kkt_inverse = np.linalg.inv(kkt_matrix)[:, :-1]
        coefficients = np.zeros(len(y))
        scaled_dual = np.zeros(len(y))
        y_centred = y - y_mean
        for _ in range(self.max_steps):
            solution = kkt_inverse @ (y_centred + rho * (coefficients - scaled_dual))
            prox_input = solution[:-1] + scaled_dual
            if converged := np.abs(solution[:-1] - coefficients).max() < self.tolerance:
                break
            thresholded = prox_input - prox_input.clip(
                -self.epsilon / rho, self.epsilon / rho
            )
            coefficients = thresholded.clip(-self.cost, self.cost)
            scaled_dual = prox_input - coefficients
        return {
            "centre": centre,
            "scale": scale,
            "gamma": np.asarray(gamma),
            "rows": x_scaled,
            "coefficients": solution[:-1],
            "intercept": np.asarray(y_mean + solution[-1]),
            CONVERGED: np.asarray(converged),
        }

    def predict(self, parameters: Parameters, x: np.ndarray) -> np.ndarray:
        distances = squared_distances(
            (x - parameters["centre"]) / parameters["scale"], parameters["rows"]
        )
        return (
            np.exp(-parameters["gamma"] * distances) @ parameters["coefficients"]
            + parameters["intercept"]
        )
