"""The twelve standard models and their hyperparameters."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pricetide.models.learner import AveragingEnsemble, Model, PassthroughRegressor
from pricetide.models.linear import ElasticNet, Lasso, LeastSquares, Ridge
from pricetide.models.similarity import NearestNeighbors, SupportVectorRegressor
from pricetide.models.trees import SPLIT_BINS, BoostedTrees, RandomForest

BASELINES = ("naive", "seasonal_naive")
DETERMINISTIC_MODELS = (*BASELINES, "linear", "ridge", "lasso", "elastic_net", "knn")
ALL_MODELS = (
    *DETERMINISTIC_MODELS,
    "svr",
    "random_forest",
    "gradient_boosting",
    "regularized_boosting",
    "voting",
)


def build_standard_models(
    features: Sequence[str], names: Sequence[str] = ALL_MODELS, bins: int = SPLIT_BINS
) -> list[Model]:
    """Build the named models. All but the baselines use ``features``; tree models use ``bins`` bins per feature."""
    features = tuple(features)
    ridge, lasso = Ridge(alpha=1.0), Lasso(alpha=0.01)
    forest = RandomForest(trees=250, max_depth=8, min_leaf_rows=2, bins=bins)
    boosting = BoostedTrees(
        trees=250, max_depth=3, learning_rate=0.05, row_share=0.9, bins=bins
    )
    deep_boosting = replace(boosting, max_depth=4, feature_share=0.9, l2=1.0)
    catalog = [
        Model("naive", PassthroughRegressor(), ("inflation_lag_1",), "Baseline"),
        Model(
            "seasonal_naive", PassthroughRegressor(), ("inflation_lag_12",), "Baseline"
        ),
        Model("linear", LeastSquares(), features, "Linear"),
        Model("ridge", ridge, features, "Linear"),
        Model("lasso", lasso, features, "Linear"),
        Model("elastic_net", ElasticNet(alpha=0.01, l1_share=0.4), features, "Linear"),
        Model("knn", NearestNeighbors(neighbors=5), features, "Distance-Based"),
        Model(
            "svr",
            SupportVectorRegressor(cost=5.0, epsilon=0.1),
            features,
            "Kernel Method",
        ),
        Model("random_forest", forest, features, "Tree Ensemble"),
        Model("gradient_boosting", boosting, features, "Tree Ensemble"),
        Model(
            "regularized_boosting",
            replace(deep_boosting, l1=0.1),
            features,
            "Advanced Ensemble",
        ),
        Model(
            "voting",
            AveragingEnsemble(
                (ridge, lasso, boosting, replace(deep_boosting, trees=200))
            ),
            features,
            "Ensemble",
        ),
    ]
    by_name = {model.name: model for model in catalog}
    if unknown := [name for name in names if name not in by_name]:
        raise ValueError(f"Unknown models {unknown}; choose from {list(by_name)}.")
    return [by_name[name] for name in names]
