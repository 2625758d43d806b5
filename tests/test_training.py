"""Tests for the training job and the entry point that rebuilds its input before training."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
import pytest

from pricetide.jobs import leaderboards
from pricetide.operators.splits import Backtest
from pricetide.plans.study import StudyConfig
from pricetide.sources.tables import read_table
from tests import made_up
from tests.support import values


def test_saved_model_scores_every_month_after_training_period(spark, tmp_path):
    series = made_up.make_valid_series(1)
    leaderboards.save_best_models(
        spark,
        made_up.write_table(tmp_path, "monthly_series", series[:-30]),
        str(tmp_path),
    )
    scoring_dir = made_up.write_table(tmp_path / "later", "monthly_series", series)
    assert (
        leaderboards.score_saved_models(
            spark, scoring_dir, f"{tmp_path}/models"
        ).count()
        == 24 + 30
    )


def test_no_leakage_from_current_or_future_labels(spark, tmp_path):
    series = made_up.make_valid_series(1)
    study = StudyConfig(backtest=Backtest(holdout_rows=6, folds=1))
    perturbed_series = [
        row | {"series_id": 2} | ({"general_inflation": 50.0 * i} if i >= 165 else {})
        for i, row in enumerate(series)
    ]
    monthly_df = read_table(
        spark,
        made_up.write_table(tmp_path, "monthly_series", series + perturbed_series),
        "monthly_series",
    )
    predictions = study.predictions(
        study.feature_rows(monthly_df), study.models()
    ).toPandas()
    by_series = predictions.pivot(
        index=["month_start", "model"], columns="series_id", values="predicted"
    ).sort_index()
    up_to_perturbation = by_series.loc[: datetime.date(2025, 10, 1)]
    assert len(up_to_perturbation) == 12 * 16
    assert up_to_perturbation[1].equals(up_to_perturbation[2]) and not by_series[
        1
    ].equals(by_series[2])
