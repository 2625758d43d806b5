"""Linear learners: ordinary least squares, ridge, lasso and elastic net."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from pricetide.models.learner import (
    CONVERGED,
    Learner,
    Parameters,
    compute_mean_and_scale,
    prefix_moments,
    prefix_variances,
    scale_from_variance,
)

# Singular values below this fraction of the largest are floating-point noise from an exact linear dependence.
DEPENDENCE_TOLERANCE = 1e-10
_RANK_SAFETY_FACTOR = 100
_GRADIENT_TOLERANCE = 1e-9
_DUPLICATE_TOLERANCE = 1e-12
_MAX_STEPS = 10_000

# Solving the normal equations loses about log10(condition number) digits of precision.
_MAX_CONDITION = 1e5


def _find_duplicate_features(gram: np.ndarray) -> np.ndarray:
    """Return a mask of the features that duplicate an earlier one, up to sign and rounding error."""
    diagonal = gram.diagonal(0, -2, -1)
    mean_square = (diagonal[..., None, :] + diagonal[..., None]) / 2
    return np.triu(np.abs(gram) >= mean_square * (1 - _DUPLICATE_TOLERANCE), 1).any(
        axis=-2
    )


def _standardize_moments(
    mean: np.ndarray, covariance: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature scales, standardized Gram matrix and feature-label moments for one fit or a batch.

    The label must be the last variable in ``mean`` and ``covariance``.
    """
    scale = scale_from_variance(mean, covariance.diagonal(0, -2, -1))[..., :-1]
    return (
        scale,
        covariance[..., :-1, :-1] / scale[..., None, :] / scale[..., None],
        covariance[..., :-1, -1] / scale,
    )


def solve_elastic_net(
    gram: np.ndarray,
    moment: np.ndarray,
    l1: float,
    l2: float,
    start: np.ndarray | None = None,
) -> tuple[np.ndarray, bool]:
    """Minimize ``w'Gw/2 - m'w + l1*|w| + l2*w'w/2`` exactly, using feature-sign search (Lee et al., 2006).

    Given the correct signs, the weights are the solution of a linear system. The search adds one feature at a
    time to the active set and drops any whose weight would cross zero. Unlike coordinate descent, it is not
    slowed by strongly correlated lags. ``start`` is a warm start and only affects speed. Returns the weights
    and a convergence flag.

    Without ``l2``, the solution is not unique for duplicate features, so the first one gets all the weight.
    """
    return _solve_elastic_net_path(
        gram[None], moment[None], np.array([l1]), np.array([l2]), start
    )[0]


def _solve_elastic_net_path(
    grams: np.ndarray,
    moments: np.ndarray,
    l1: np.ndarray,
    l2: np.ndarray,
    start: np.ndarray | None = None,
) -> list[tuple[np.ndarray, bool]]:
    """Batched :func:`solve_elastic_net` for similar problems, warm-starting each from the previous solution."""
    # A tiny ridge term keeps the system nonsingular when the active set has linearly dependent features.
    regularized_grams = (
        grams + np.eye(moments.shape[1]) * np.maximum(l2, 1e-13)[:, None, None]
    )
    path = []
    if not l1.any():
        return [
            (weights, True)
            for weights in np.linalg.solve(regularized_grams, moments[..., None])[
                ..., 0
            ]
        ]
    is_eligible = np.full(moments.shape, True)
    is_lasso = (l1 != 0) & (l2 == 0)
    is_eligible[is_lasso] = ~_find_duplicate_features(grams[is_lasso])
    for problem in zip(regularized_grams, moments, l1, is_eligible):
        path.append(
            _feature_sign_search(*problem, start=path[-1][0] if path else start)
        )
    return path


def _feature_sign_search(
    gram: np.ndarray,
    moment: np.ndarray,
    l1: float,
    is_eligible: np.ndarray,
    start: np.ndarray | None,
) -> tuple[np.ndarray, bool]:
    weights = np.zeros_like(moment) if start is None else start * is_eligible
    signs = np.sign(weights)
    gradient_threshold = l1 + _GRADIENT_TOLERANCE * np.abs(moment).max()
    for _ in range(_MAX_STEPS):
        (active,), candidate = signs.nonzero(), np.zeros(len(weights))
        candidate[active] = np.linalg.solve(
            gram.take(active, 0).take(active, 1), (moment - l1 * signs)[active]
        )
        (crossing,) = (candidate * signs < 0).nonzero()
        if crossing.size:
            step_sizes = weights[crossing] / (weights[crossing] - candidate[crossing])
            weights += step_sizes.min() * (candidate - weights)
            first_crossing = crossing[step_sizes.argmin()]
            weights[first_crossing] = signs[first_crossing] = 0
            continue
        weights = candidate
        neg_gradient = np.where((signs == 0) & is_eligible, moment - gram @ weights, 0)
        steepest = np.abs(neg_gradient).argmax()
        if not abs(neg_gradient[steepest]) > gradient_threshold:
            return weights, True
        signs[steepest] = np.sign(neg_gradient[steepest])
    return weights, False


def _solve_min_norm_path(
    x_scaled: np.ndarray,
    y: np.ndarray,
    sizes: np.ndarray,
    rescaling: np.ndarray,
    noise_floor: np.ndarray,
) -> Sequence[np.ndarray]:
    """Return minimum-norm least-squares weights for the leading prefixes that clearly share the first's null space.

    ``x_scaled`` is centred and scaled for the first prefix. ``rescaling`` converts it to each prefix's own scale,
    where singular values below that prefix's ``noise_floor`` count as zero. All prefixes are solved in the basis
    that orthonormalizes the first, so the normal equations stay well conditioned as rows are added.
    """
    _, singular_values, vt = np.linalg.svd(x_scaled[: sizes[0]], full_matrices=False)
    rank = np.count_nonzero(singular_values > DEPENDENCE_TOLERANCE * singular_values[0])
    basis = vt[:rank].T / singular_values[:rank]
    null_space = vt[rank:].T
    condition, drift = (
        np.square(x_scaled @ axes).sum(axis=1).cumsum()[sizes - 1]
        for axes in (basis, null_space)
    )
    keeps_null_space = (
        np.sqrt(drift) * rescaling.max(axis=1) < noise_floor / _RANK_SAFETY_FACTOR
    )
    keeps_rank = (
        singular_values[rank - 1] * rescaling.min(axis=1)
        > noise_floor * _RANK_SAFETY_FACTOR**2
    )
    if not (
        count := np.cumprod(
            keeps_null_space & keeps_rank & (condition < _MAX_CONDITION)
        ).sum()
    ):
        return []
    _, covariances = prefix_moments(
        np.column_stack([x_scaled @ basis, y]), sizes[:count]
    )
    weights = (
        basis
        @ np.linalg.solve(covariances[:, :-1, :-1], covariances[:, :-1, -1:])
        / rescaling[:count, :, None]
    )
    null_basis = np.linalg.qr(null_space / rescaling[:count, :, None])[0]
    return (weights - null_basis @ (null_basis.swapaxes(1, 2) @ weights))[..., 0]


class LinearLearner(Learner):
    """Base class for learners whose parameters are ``centre``, ``scale``, ``weights`` and ``intercept``."""

    def predict(self, parameters: Parameters, x: np.ndarray) -> np.ndarray:
        return (x - parameters["centre"]) @ (
            parameters["weights"] / parameters["scale"]
        ) + parameters["intercept"]


@dataclass(frozen=True)
class LeastSquares(LinearLearner):
    """Ordinary least squares with an intercept. Uses the minimum-norm solution for rank-deficient features."""

    standardize: bool = True

    def fit(self, x: np.ndarray, y: np.ndarray) -> Parameters:
        (centre, scale), (intercept, _) = compute_mean_and_scale(
            x
        ), compute_mean_and_scale(y)
        if not self.standardize:
            scale = np.ones_like(scale)
        x_scaled = (x - centre) / scale
        weights = np.full_like(centre, np.nan)
        if np.isfinite(x_scaled).all():
            weights = np.linalg.lstsq(
                x_scaled, y - intercept, rcond=DEPENDENCE_TOLERANCE
            )[0]
        return {
            "centre": centre,
            "scale": scale,
            "weights": weights,
            "intercept": intercept,
        }

    def fit_prefixes(
        self, x: np.ndarray, y: np.ndarray, sizes: Sequence[int]
    ) -> list[Parameters]:
        # Linear dependences between features rarely change, so recompute the SVD only when they no longer hold.
        (means, variances), counts, fits = (
            prefix_variances(np.column_stack([x, y]), sizes),
            np.array(sizes),
            [],
        )
        scales = (
            scale_from_variance(means, variances)
            if self.standardize
            else np.ones_like(means)
        )[:, :-1]
        noise_floor = DEPENDENCE_TOLERANCE * np.sqrt(
            counts * (variances[:, :-1] / np.square(scales)).sum(axis=1)
        )
        noise_floor[~np.isfinite(variances).all(axis=1)] = np.nan
        while (i := len(fits)) < len(sizes):
            if len(sizes) > 1 and sizes[i] > x.shape[1] and noise_floor[i] > 0:
                x_scaled = (x - means[i, :-1]) / scales[i]
                path = _solve_min_norm_path(
                    x_scaled, y, counts[i:], scales[i] / scales[i:], noise_floor[i:]
                )
                for weights, mean, scale in zip(path, means[i:], scales[i:]):
                    fits.append(
                        {
                            "centre": mean[:-1],
                            "scale": scale,
                            "weights": weights,
                            "intercept": mean[-1],
                        }
                    )
            if len(fits) == i:
                fits.append(self.fit(x[: sizes[i]], y[: sizes[i]]))
        return fits


@dataclass(frozen=True)
class ElasticNet(LinearLearner):
    """Minimizes ``MSE/2 + alpha * (l1_share * |w| + (1 - l1_share) * w'w/2)`` on standardized features."""

    alpha: float = 0.01
    l1_share: float = 0.4

    def penalties(self, row_count: int) -> tuple[float, float]:
        """Return ``l1`` and ``l2`` for :func:`solve_elastic_net`, given moments averaged over ``row_count`` rows."""
        return self.alpha * self.l1_share, self.alpha * (1 - self.l1_share)

    def fit(self, x: np.ndarray, y: np.ndarray) -> Parameters:
        return self.fit_prefixes(x, y, [len(y)])[0]

    def fit_prefixes(
        self, x: np.ndarray, y: np.ndarray, sizes: Sequence[int]
    ) -> list[Parameters]:
        means, covariances = prefix_moments(np.column_stack([x, y]), sizes)
        scales, grams, moments = _standardize_moments(means, covariances)
        path = _solve_elastic_net_path(
            grams, moments, *np.transpose([self.penalties(size) for size in sizes])
        )
        return [
            {
                "centre": mean[:-1],
                "scale": scale,
                "weights": weights,
                "intercept": mean[-1],
                CONVERGED: converged,
            }
            for mean, scale, (weights, converged) in zip(means, scales, path)
        ]

    def fit_moments(
        self,
        row_count: int,
        mean: np.ndarray,
        covariance: np.ndarray,
        start: np.ndarray | None = None,
    ) -> Parameters:
        """Fit from the means and population covariances of the features and label, with the label last."""
        scale, gram, moment = _standardize_moments(mean, covariance)
        weights, converged = solve_elastic_net(
            gram, moment, *self.penalties(row_count), start
        )
        return {
            "centre": mean[:-1],
            "scale": scale,
            "weights": weights,
            "intercept": mean[-1],
            CONVERGED: converged,
        }


@dataclass(frozen=True)
class Lasso(ElasticNet):
    """Minimizes ``MSE/2 + alpha * |w|`` on standardized features."""

    l1_share: float = 1.0


@dataclass(frozen=True)
class Ridge(ElasticNet):
    """Minimizes ``SSE + alpha * w'w`` on standardized features, so the penalty does not scale with the row count."""

    alpha: float = 1.0
    l1_share: float = 0.0

    def penalties(self, row_count: int) -> tuple[float, float]:
        return 0.0, self.alpha / row_count
