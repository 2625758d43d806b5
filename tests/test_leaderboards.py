"""Test deterministic model rankings and best-model diagnostics against reference implementations."""

from __future__ import annotations

import numpy as np
import pandas as pd

from pricetide.jobs import leaderboards
from pricetide.jobs.inspection_sql import QUALITY_SUMMARY, VALIDATION_RESULTS
from pricetide.operators.splits import Backtest
from pricetide.plans.study import StudyConfig
from tests import brute_force
from tests.brute_force import FEATURES, FORECASTERS, LABEL
from tests.support import assert_same_rows, run_sql, read_csv_as_pandas


def _expected_winners(input_dir: str) -> pd.Series:
    return (
        brute_force.leaderboard(input_dir)
        .query("model_rank == 1")
        .set_index("series_id")
        .model
    )


def _expected_residuals(input_dir: str) -> pd.DataFrame:
    best = brute_force.ranked_holdout(input_dir).query("model_rank == 1")
    return best[["series_id", "month_start", "model", "actual", "predicted"]].assign(
        residual=best.actual - best.predicted,
        in_last_year=best.groupby("series_id").cumcount() >= 12,
    )


def test_fold_metrics(spark, input_dir):
    expected = brute_force.block_metrics(input_dir).query("fold > 0")
    assert_same_rows(
        leaderboards.cross_validate_models(spark, input_dir), expected, 1e-6
    )


def test_leaderboard(spark, input_dir):
    assert_same_rows(
        leaderboards.core_leaderboard(spark, input_dir),
        brute_force.leaderboard(input_dir),
        1e-6,
    )


def test_ranking_and_splits_are_configurable(spark, dirty_dir):
    config = StudyConfig(
        backtest=Backtest(holdout_rows=2, folds=2, fold_rows=2),
        rank_by=("cv_rmse_mean",),
    )
    leaderboard = (
        leaderboards.baseline_leaderboard(spark, dirty_dir, config)
        .toPandas()
        .sort_values("model_rank")
    )
    assert 12 in set(leaderboard.series_id)
    assert leaderboard.groupby("series_id").cv_rmse_mean.is_monotonic_increasing.all()


def test_cv_vs_holdout_unpivots_rmse(spark, input_dir):
    renamed = brute_force.leaderboard(input_dir).rename(
        columns={"cv_rmse_mean": "CV RMSE Mean", "test_rmse": "Test RMSE"}
    )
    expected = renamed.melt(
        ["series_id", "model"], ["CV RMSE Mean", "Test RMSE"], "metric", "rmse"
    )
    assert_same_rows(leaderboards.cv_vs_holdout(spark, input_dir), expected, 1e-6)


def test_win_counts(spark, input_dir):
    leaderboard = brute_force.leaderboard(input_dir)
    families = {
        "naive": "Baseline",
        "seasonal_naive": "Baseline",
        "knn": "Distance-Based",
    }
    leaderboard = leaderboard.assign(
        model_family=leaderboard.model.map(families).fillna("Linear"),
        holdout_win=leaderboard.model_rank == 1,
        cv_win=leaderboard.round(6)
        .sort_values(["cv_rmse_mean", "model"])
        .groupby("series_id")
        .cumcount()
        == 0,
    )
    expected = leaderboard.groupby(["model", "model_family"], as_index=False).agg(
        series_count=("series_id", "size"),
        mean_test_rmse=("test_rmse", "mean"),
        mean_cv_rmse=("cv_rmse_mean", "mean"),
        holdout_wins=("holdout_win", "sum"),
        cv_wins=("cv_win", "sum"),
    )
    assert_same_rows(leaderboards.model_win_counts(spark, input_dir), expected, 1e-6)


def test_selection_optimism(spark, input_dir):
    leaderboard = brute_force.leaderboard(input_dir)
    sorted_by_cv = leaderboard.loc[
        leaderboard.round(6).sort_values(["cv_rmse_mean", "model"]).index
    ]
    holdout_best, cv_best = (
        rows.groupby("series_id").first()
        for rows in (leaderboard.sort_values("model_rank"), sorted_by_cv)
    )
    columns = {
        "holdout_choice": holdout_best.model,
        "holdout_choice_rmse": holdout_best.test_rmse,
        "cv_choice": cv_best.model,
    }
    expected = pd.DataFrame(columns).assign(
        cv_choice_rmse=cv_best.test_rmse,
        optimism=cv_best.test_rmse - holdout_best.test_rmse,
    )
    assert_same_rows(
        leaderboards.selection_optimism(spark, input_dir), expected.reset_index(), 1e-6
    )


def test_top_predictions(spark, input_dir):
    columns = [
        "series_id",
        "model_rank",
        "model",
        "test_rmse",
        "month_start",
        "actual",
        "predicted",
    ]
    expected = brute_force.ranked_holdout(input_dir).query("model_rank <= 6")[columns]
    assert_same_rows(
        leaderboards.top_model_predictions(spark, input_dir), expected, 1e-6
    )


def test_residuals(spark, input_dir):
    assert_same_rows(
        leaderboards.best_model_residuals(spark, input_dir),
        _expected_residuals(input_dir),
        1e-6,
    )


def test_residual_histogram(spark, input_dir):
    expected = []
    for series_id, residuals in (
        _expected_residuals(input_dir).groupby("series_id").residual
    ):
        span = np.ptp(residuals)
        iqr = residuals.quantile(0.75) - residuals.quantile(0.25)
        if span < 1e-9:
            counts, edges = [24], [residuals.min() - 0.5, residuals.max() + 0.5]
        else:
            bin_width = min(
                span / (np.log2(24) + 1),
                max(2 * iqr / 24 ** (1 / 3), span / (2 * np.sqrt(24))),
            )
            counts, edges = np.histogram(residuals, int(np.ceil(span / bin_width)))
            counts = np.histogram(np.minimum(residuals + 1e-9, edges[-1]), edges)[0]
        expected += [
            (series_id, i + 1, edges[i], edges[i + 1], count)
            for i, count in enumerate(counts)
        ]
    columns = ["series_id", "bin_no", "bin_low", "bin_high", "residual_count"]
    assert_same_rows(
        leaderboards.residual_histogram(spark, input_dir),
        pd.DataFrame(expected, columns=columns),
        1e-6,
    )


def test_residual_density(spark, input_dir):
    expected = []
    for series_id, residuals in (
        _expected_residuals(input_dir).groupby("series_id").residual
    ):
        if np.ptp(residuals) >= 1e-9:
            bandwidth = residuals.std() * 24**-0.2
            grid = np.linspace(residuals.min(), residuals.max(), 200)
            kernels = np.exp(
                -(((grid[:, None] - residuals.to_numpy()) / bandwidth) ** 2) / 2
            )
            curve = {
                "residual_value": grid,
                "density": kernels.mean(axis=1) / bandwidth / np.sqrt(2 * np.pi),
            }
            expected.append(
                pd.DataFrame(
                    {"series_id": series_id, "point_no": range(1, 201), **curve}
                )
            )
    assert_same_rows(
        leaderboards.residual_density(spark, input_dir), pd.concat(expected), 1e-6
    )


def test_run_summary(spark, input_dir):
    validation_results, quality = (
        run_sql(sql, input_dir).to_pandas()
        for sql in (VALIDATION_RESULTS, QUALITY_SUMMARY)
    )
    best_models = brute_force.leaderboard(input_dir).query("model_rank == 1")
    expected = (
        validation_results.merge(quality)
        .merge(best_models, how="left")
        .rename(columns={"row_count": "raw_rows", "model": "best_model"})
    )
    feature_row_counts = brute_force.feature_rows(input_dir).series_id.value_counts()
    expected["feature_rows"] = expected.series_id.map(feature_row_counts).fillna(0)
    expected.loc[(expected.status == "ok") & (expected.feature_rows < 73), "status"] = (
        "too_short"
    )
    summary_df = leaderboards.run_summary(spark, input_dir)
    assert_same_rows(summary_df, expected[summary_df.columns], 1e-6)


def test_saved_best_model_predictions_match_single_fit(spark, input_dir):
    best_models = _expected_winners(input_dir)
    expected = []
    for series_id, rows in brute_force.iter_long_series(input_dir):
        expected.append(
            brute_force.fit_and_predict(
                rows, FORECASTERS[best_models[series_id]], len(rows) - 24, 24
            )
        )
        expected[-1].insert(2, "model", best_models[series_id])
    assert_same_rows(
        leaderboards.save_and_score_best_model(spark, input_dir),
        pd.concat(expected),
        1e-6,
    )


def test_permutation_importances_match_reference_within_tolerance(
    spark, input_dir, tmp_path
):
    leaderboards.permutation_importance(spark, input_dir, str(tmp_path))
    published = read_csv_as_pandas(tmp_path / "importances").sort_values("feature_rank")
    best_models = _expected_winners(input_dir)
    permutations = (
        np.random.default_rng(0)
        .permuted(np.tile(np.arange(24), (200, 1)), axis=1)
        .ravel()
    )
    assert len(published) == 15 * len(best_models)
    for series_id, rows in brute_force.iter_long_series(input_dir):
        x = rows[FEATURES].to_numpy()
        y = rows[LABEL].to_numpy()
        x_permuted = np.tile(x[-24:], (len(FEATURES) + 1, 200, 1))
        for column in range(len(FEATURES)):
            x_permuted[column, :, column] = x[-24:][permutations, column]
        predicted = FORECASTERS[best_models[series_id]](
            x[:-24], y[:-24], x_permuted.reshape(-1, len(FEATURES))
        )
        rmse = np.sqrt(((predicted.reshape(-1, 200, 24) - y[-24:]) ** 2).mean(axis=2))
        rmse_increases = pd.DataFrame(rmse[:-1] - rmse[-1], FEATURES)
        expected = rmse_increases.mean(axis=1)
        tolerance = 6 * rmse_increases.std(axis=1) / np.sqrt(20) + 1e-9

        actual = published[published.series_id == series_id].set_index("feature_name")
        assert set(actual.model) == {best_models[series_id]}
        assert list(actual.index) == list(
            actual.sort_values(
                ["importance", "feature_name"], ascending=[False, True]
            ).index
        )
        assert (
            (actual.importance - expected[actual.index]).abs()
            <= tolerance[actual.index]
        ).all()
        assert (
            (expected - tolerance).drop(actual.index) <= actual.importance.iloc[-1]
        ).all()
