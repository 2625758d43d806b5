"""Test individual model fits against optimality conditions and a recursive reference tree implementation."""

from __future__ import annotations

from functools import partial

import numpy as np
import pytest

from pricetide.models.catalog import build_standard_models
from pricetide.models.linear import Lasso, LeastSquares, solve_elastic_net
from pricetide.models.similarity import NearestNeighbors, SupportVectorRegressor
from pricetide.models.trees import BoostedTrees, RandomForest

LEARNERS = {model.name: model.learner for model in build_standard_models(["x"])[2:]}


def _sample(
    num_rows: int = 72, num_features: int = 5, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(num_rows, num_features))
    return x, np.sin(2 * x[:, 0]) + x[:, 1] * x[:, 2] + rng.normal(0, 0.3, num_rows)


@pytest.mark.parametrize("rows", [2, 3, 13, 150])
@pytest.mark.parametrize("l1, l2", [(0.01, 0), (0.004, 0.006), (1e-4, 0)])
def test_elastic_net_weights_are_optimal_with_collinear_features(rows, l1, l2):
    for seed in range(25):
        x, y = _sample(rows, 30, seed)
        x = np.column_stack(
            [x.cumsum(axis=1), x[:, :3], x[:, :3].mean(axis=1), x[:, 0]]
        )
        x = (x - x.mean(axis=0)) / x.std(axis=0)
        gram = x.T @ x / rows
        moment = x.T @ (y - y.mean()) / rows
        for initial_weights in (
            None,
            np.random.default_rng(seed).normal(size=len(moment)),
        ):
            weights, converged = solve_elastic_net(
                gram, moment, l1, l2, initial_weights
            )
            assert converged
            neg_gradient = moment - gram @ weights - l2 * weights
            assert (
                np.where(
                    weights == 0,
                    np.abs(neg_gradient) - l1,
                    np.abs(neg_gradient - l1 * np.sign(weights)),
                ).max()
                < 1e-8
            )


def test_lasso_selects_only_first_of_perfectly_correlated_features():
    x, y = _sample()
    x = np.column_stack([x[:, :2], 7 - 0.1 * x[:, 0], 3 * x[:, 0], x[:, 2:]])
    two_row_weights, full_weights = (
        fit["weights"] for fit in Lasso().fit_prefixes(x, y, [2, 72])
    )
    assert (
        list(np.flatnonzero(two_row_weights)) == [0]
        and full_weights[0]
        and not full_weights[2:4].any()
    )


@pytest.mark.parametrize("spread", [0.2, 1, 50])
def test_svr_closes_duality_gap(spread):
    x, y = _sample()
    y, learner = y * spread, SupportVectorRegressor()
    fit = learner.fit(x, y)
    coefficients = fit["coefficients"]
    predicted = learner.predict(fit, x)
    squared_norm = coefficients @ (predicted - fit["intercept"])
    primal = (
        squared_norm / 2
        + learner.cost * np.maximum(np.abs(y - predicted) - learner.epsilon, 0).sum()
    )
    dual = (
        y @ coefficients
        - learner.epsilon * np.abs(coefficients).sum()
        - squared_norm / 2
    )
    assert fit["gamma"] == pytest.approx(1 / 5) and abs(coefficients.sum()) < 1e-8
    assert np.abs(coefficients).max() < learner.cost + 1e-3 and primal == pytest.approx(
        dual, rel=2e-3
    )


def test_knn_gives_exact_matches_full_weight_and_breaks_ties_by_row_order():
    learner = NearestNeighbors(2)
    x = np.array([[0.0], [2.0], [2.0], [2.0], [5.0]])
    fit = learner.fit(x, np.array([1.0, 2.0, 4.0, 8.0, 16.0]))
    assert learner.predict(
        fit, np.array([[0.0], [2.0], [1.0], [4.0]])
    ) == pytest.approx([1, 3, 1.5, 34 / 3])


def _reference_tree(
    x, target, weights, edges, depth, least_rows=1, l1=0.0, l2=0.0
) -> np.ndarray:
    """Fit a tree recursively and return each row's leaf value, or 0 for rows with zero weight."""

    def compute_leaf_stats(node_weights: np.ndarray) -> tuple[float, float]:
        thresholded_sum = np.sign(node_weights @ target) * max(
            abs(node_weights @ target) - l1, 0
        )
        return thresholded_sum / (node_weights.sum() + l2), thresholded_sum**2 / (
            node_weights.sum() + l2
        )

    left_candidates = [
        weights * (x[:, column] <= edge)
        for column in range(x.shape[1])
        for edge in edges[:, column]
        if depth
    ]
    left_candidates = [
        left
        for left in left_candidates
        if least_rows <= left.sum() <= weights.sum() - least_rows
    ]
    gains = [
        compute_leaf_stats(left)[1]
        + compute_leaf_stats(weights - left)[1]
        - compute_leaf_stats(weights)[1]
        for left in left_candidates
    ]
    if max(gains, default=0) <= 0:
        return (weights > 0) * compute_leaf_stats(weights)[0]
    left = left_candidates[np.argmax(gains)]
    return sum(
        _reference_tree(x, target, child, edges, depth - 1, least_rows, l1, l2)
        for child in (left, weights - left)
    )


def _bin_edges(x: np.ndarray, bins: int) -> np.ndarray:
    return np.quantile(x, np.arange(1, bins + 1) / bins, axis=0)


@pytest.mark.parametrize("rows, bins", [(71, 32), (72, 32), (83, 32), (83, 50)])
@pytest.mark.parametrize("l1, l2", [(0.0, 0.0), (0.5, 1.0)])
def test_boosting_matches_reference_trees_fit_on_residuals(l1, l2, rows, bins):
    (x, y), learner = _sample(rows), BoostedTrees(
        trees=12, bins=bins, learning_rate=0.3, row_share=1.0, l1=l1, l2=l2
    )
    expected = np.full(len(y), y.mean())
    for _ in range(learner.trees):
        expected += 0.3 * _reference_tree(
            x,
            y - expected,
            np.ones(len(y)),
            _bin_edges(x, learner.bins),
            3,
            l1=l1,
            l2=l2,
        )
    np.testing.assert_allclose(
        learner.predict(learner.fit(x, y), x), expected, atol=1e-5
    )


@pytest.mark.parametrize("rows", [71, 72, 83])
@pytest.mark.parametrize("seed", range(4))
def test_single_tree_forest_matches_reference_tree_on_bootstrap_sample(seed, rows):
    (x, y), learner = _sample(rows), RandomForest(trees=1, seed=seed)
    weights = np.random.default_rng(seed).multinomial(rows, np.full(rows, 1 / rows))
    expected = _reference_tree(
        x, y, weights, _bin_edges(x, learner.bins), 8, least_rows=2
    )
    np.testing.assert_allclose(
        learner.predict(learner.fit(x, y), x) * (weights > 0), expected, atol=1e-9
    )


@pytest.mark.parametrize("name", LEARNERS)
def test_fit_prefixes_matches_independent_fits(name):
    (x, y), learner, sizes = _sample(), LEARNERS[name], [1, 7, 46, 47, 48, 49, 50]
    for size, prefix_fit in zip(sizes, learner.fit_prefixes(x, y, sizes)):
        independent_fit = learner.fit(x[:size], y[:size])
        np.testing.assert_allclose(
            learner.predict(prefix_fit, x),
            learner.predict(independent_fit, x),
            atol=1e-9,
        )


@pytest.mark.parametrize("name", LEARNERS)
def test_constant_label_is_predicted_exactly(name):
    x, learner = _sample()[0], LEARNERS[name]
    for features in (x, x[:1], 0 * x):
        assert set(
            learner.predict(learner.fit(features, np.full(len(features), 0.3)), x)
        ) == {0.3}


@pytest.mark.parametrize("standardize", [True, False])
def test_least_squares_refits_reuse_linear_dependencies_until_rank_changes(
    monkeypatch, standardize
):
    (x, y), learner, sizes = _sample(), LeastSquares(standardize), list(range(40, 70))
    x = np.column_stack(
        [x, x[:, :3].mean(axis=1), np.full(len(x), 0.1), np.arange(len(x)) > 55]
    )
    expected = [learner.fit(x[:size], y[:size]) for size in sizes]
    original_lstsq, calls = np.linalg.lstsq, []

    def lstsq_spy(*args, **kwargs):
        calls.append(args)
        return original_lstsq(*args, **kwargs)

    monkeypatch.setattr(np.linalg, "lstsq", lstsq_spy)
    for prefix_fit, independent_fit in zip(
        learner.fit_prefixes(x, y, sizes), expected, strict=True
    ):
        for name, values in independent_fit.items():
            np.testing.assert_allclose(prefix_fit[name], values, rtol=0, atol=1e-11)
    assert len(calls) <= 3


@pytest.mark.parametrize("name", ["linear", "ridge"])
def test_series_refits_use_batched_solver_calls(monkeypatch, name):
    (x, y), learner, sizes, calls = (
        _sample(156, 36),
        LEARNERS[name],
        list(range(128, 156)),
        [],
    )
    x = np.column_stack([x.cumsum(axis=0), x[:, :3].cumsum(axis=0).mean(axis=1)])
    expected = [learner.fit(x[:size], y[:size])["weights"] for size in sizes]

    def solver_spy(solver, *args, **kwargs):
        calls.append(solver)
        return solver(*args, **kwargs)

    for solver_name in ("inv", "lstsq", "qr", "solve", "svd"):
        monkeypatch.setattr(
            np.linalg, solver_name, partial(solver_spy, getattr(np.linalg, solver_name))
        )
    np.testing.assert_allclose(
        [fit["weights"] for fit in learner.fit_prefixes(x, y, sizes)],
        expected,
        atol=1e-10,
    )
    assert len(calls) <= 3


def test_least_squares_returns_nan_on_overflow():
    (x, y), learner = _sample(), LeastSquares(standardize=False)
    x[1:3, 0] = 1.7e308
    with np.errstate(all="ignore"):
        assert np.isnan(learner.predict(learner.fit(x, y), x)).all()


def test_forest_predictions_stay_within_label_range():
    (x, y), learner = _sample(), RandomForest()
    predicted = learner.predict(learner.fit(x, y), 100 * x)
    assert y.min() <= predicted.min() and predicted.max() <= y.max()


def test_unknown_model_name_raises():
    with pytest.raises(ValueError, match="crystal_ball"):
        build_standard_models(["x"], ["ridge", "crystal_ball"])
