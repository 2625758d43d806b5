"""Brute-force reference implementations of the models, independent of the library's solvers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pandas as pd

from pricetide.jobs.features_sql import FEATURE_NAMES, FEATURE_ROWS
from tests.support import run_sql

FEATURES = list(FEATURE_NAMES)
LABEL = "general_inflation"

# Maps (training features, training labels, test features) to predictions.
Forecaster = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@cache
def feature_rows(input_dir: str) -> pd.DataFrame:
    return (
        run_sql(FEATURE_ROWS, input_dir)
        .to_pandas()
        .sort_values(["series_id", "month_start"], ignore_index=True)
    )


def iter_long_series(input_dir: str) -> Iterator[tuple[int, pd.DataFrame]]:
    return (
        (series_id, df)
        for series_id, df in feature_rows(input_dir).groupby("series_id")
        if len(df) >= 73
    )


def standardize(x: np.ndarray, later: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    has_variance = np.ptp(x, axis=0) > 0
    center = np.where(has_variance, x.mean(axis=0), x[0])
    scale = np.where(has_variance, x.std(axis=0), 1)
    return (x - center) / scale, (later - center) / scale


def _stable_mean(y: np.ndarray) -> float:
    return y[0] + (y - y[0]).mean()


def least_squares(x, y, later):
    x, later = standardize(x, later)
    return _stable_mean(y) + later @ np.linalg.pinv(x, rcond=1e-11) @ (
        y - _stable_mean(y)
    )


def ridge(x, y, later, alpha=1.0):
    x, later = standardize(x, later)
    u, s, vt = np.linalg.svd(x, full_matrices=False)
    return _stable_mean(y) + later @ vt.T @ (
        s / (s**2 + alpha) * (u.T @ (y - _stable_mean(y)))
    )


def elastic_net(x, y, later, alpha=0.01, l1_share=0.4):
    """Fit an elastic net with ADMM, iterating until the KKT conditions hold, and return its predictions."""
    x, later = standardize(x, later)
    if l1_share == 1:
        column_distances = np.minimum(
            *[
                np.abs(x[:, :, None] - sign * x[:, None, :]).max(axis=0)
                for sign in (1, -1)
            ]
        )
        x = x * ~np.triu(column_distances < 1e-7, 1).any(axis=0)
    l1 = alpha * l1_share
    identity = np.eye(x.shape[1])
    rho = 0.05
    gram = x.T @ x / len(y) + alpha * (1 - l1_share) * identity
    xty = x.T @ (y - _stable_mean(y)) / len(y)
    inverse = np.linalg.inv(gram + rho * identity)
    weights = 0 * xty
    dual = 0 * xty
    for _ in range(10_000):
        for _ in range(50):
            prox_input = inverse @ (xty + rho * (weights - dual)) + dual
            dual = prox_input.clip(-l1 / rho, l1 / rho)
            weights = prox_input - dual
        neg_grad = xty - gram @ weights
        if (
            np.where(
                weights == 0,
                np.abs(neg_grad) - l1,
                np.abs(neg_grad - l1 * np.sign(weights)),
            ).max()
            < 1e-12
        ):
            return _stable_mean(y) + later @ weights
    raise AssertionError("did not converge")


def neighbors(x, y, later):
    x, later = standardize(x, later)
    predictions = []
    for row in later:
        nearest = sorted(zip(np.linalg.norm(x - row, axis=1), range(len(y))))[:5]
        weights = [
            distance == 0 if nearest[0][0] == 0 else 1 / distance
            for distance, _ in nearest
        ]
        labels = y[[i for _, i in nearest]]
        predictions.append(
            np.clip(np.average(labels, weights=weights), labels.min(), labels.max())
        )
    return np.array(predictions)


FORECASTERS: dict[str, Forecaster] = {
    "naive": lambda x, y, later: later[:, FEATURES.index("inflation_lag_1")],
    "seasonal_naive": lambda x, y, later: later[:, FEATURES.index("inflation_lag_12")],
    "linear": least_squares,
    "ridge": ridge,
    "lasso": partial(elastic_net, l1_share=1.0),
    "elastic_net": elastic_net,
    "knn": neighbors,
}


def fit_and_predict(
    df: pd.DataFrame, forecaster: Forecaster, train_size: int, test_size: int
) -> pd.DataFrame:
    train = df.iloc[:train_size]
    test = df.iloc[train_size : train_size + test_size]
    predicted = forecaster(
        train[FEATURES].to_numpy(), train[LABEL].to_numpy(), test[FEATURES].to_numpy()
    )
    return test[["series_id", "month_start"]].assign(
        actual=test[LABEL], predicted=predicted
    )


def folds(df: pd.DataFrame, forecaster: Forecaster) -> list[pd.DataFrame]:
    return [
        fit_and_predict(df, forecaster, len(df) - 84 + 12 * fold, 12).assign(fold=fold)
        for fold in (1, 2, 3, 4)
    ]


@cache
def backtest(input_dir: str) -> pd.DataFrame:
    """Return all predictions of the seven deterministic models. Holdout predictions have fold 0."""
    predictions = []
    for _, df in iter_long_series(input_dir):
        for model, forecaster in FORECASTERS.items():
            holdout = [
                fit_and_predict(df, forecaster, len(df) - offset, 1).assign(fold=0)
                for offset in range(24, 0, -1)
            ]
            predictions.append(
                pd.concat(folds(df, forecaster) + holdout).assign(model=model)
            )
    return pd.concat(predictions, ignore_index=True)


def metrics(block: pd.DataFrame) -> pd.Series:
    actual = block.actual.to_numpy()
    errors = (block.actual - block.predicted).to_numpy()
    r2 = (
        1 - (errors**2).mean() / actual.var()
        if np.ptp(actual)
        else float(not errors.any())
    )
    mape = (
        100 * (np.abs(errors) / np.maximum(np.abs(actual), np.finfo(float).eps)).mean()
    )
    return pd.Series(
        {
            "rmse": np.sqrt((errors**2).mean()),
            "mae": np.abs(errors).mean(),
            "mape": mape,
            "r2": r2,
        }
    )


@cache
def block_metrics(input_dir: str) -> pd.DataFrame:
    grouped = backtest(input_dir).groupby(["series_id", "model", "fold"])
    return grouped.apply(metrics, include_groups=False).reset_index()


@cache
def leaderboard(input_dir: str) -> pd.DataFrame:
    scores = block_metrics(input_dir)
    keys = ["series_id", "model"]
    cv_groups = scores[scores.fold > 0].groupby(keys)
    summary = cv_groups.agg(cv_rmse_mean=("rmse", "mean")).assign(
        cv_rmse_std=cv_groups.rmse.std(ddof=0), cv_mae_mean=cv_groups.mae.mean()
    )
    summary = summary.join(
        scores[scores.fold == 0]
        .drop(columns="fold")
        .set_index(keys)
        .add_prefix("test_")
    ).reset_index()
    ordered = summary.round(6).sort_values(
        ["test_rmse", "cv_rmse_mean", "test_mae", "model"]
    )
    summary.insert(2, "model_rank", ordered.groupby("series_id").cumcount() + 1)
    return summary


def ranked_holdout(input_dir: str) -> pd.DataFrame:
    return backtest(input_dir).query("fold == 0").merge(leaderboard(input_dir))
