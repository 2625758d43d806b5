"""A seasonal model that is not one of the twelve standard models and serves as a template for custom ones."""

from __future__ import annotations

import numpy as np

from pricetide.models.learner import Learner, Model, Parameters


def _month_of_year(x: np.ndarray) -> np.ndarray:
    return np.rint(np.arctan2(x[:, 0], x[:, 1]) * 6 / np.pi).astype(int) % 12


class SameMonthMean(Learner):
    """Predicts the mean training label for the same calendar month, falling back to the overall mean."""

    def fit(self, x: np.ndarray, y: np.ndarray) -> Parameters:
        months = _month_of_year(x)
        return {
            "means": np.array(
                [
                    y[months == month].mean() if month in months else y.mean()
                    for month in range(12)
                ]
            )
        }

    def predict(self, parameters: Parameters, x: np.ndarray) -> np.ndarray:
        return parameters["means"][_month_of_year(x)]


SAME_MONTH_MEAN = Model("same_month_mean", SameMonthMean(), ("month_sin", "month_cos"))
