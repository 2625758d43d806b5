"""Tests for the cost and correctness of split search in the tree ensembles."""

from __future__ import annotations

from unittest.mock import Mock

import numpy as np
import pytest

from pricetide.models import trees
from pricetide.models.trees import BoostedTrees, RandomForest, TreeEnsemble
from tests.test_learners import _bin_edges, _reference_tree, _sample


def test_random_forest_skips_empty_bins_in_small_nodes(monkeypatch):
    (x, y), learner = _sample(150, 37), RandomForest()
    original_split_scores = TreeEnsemble._split_scores
    score_counts = []

    def spy_split_scores(*args):
        scores = original_split_scores(*args)
        score_counts.append(scores.size)
        return scores

    monkeypatch.setattr(TreeEnsemble, "_split_scores", spy_split_scores)
    num_splits = np.isfinite(learner.fit(x, y)["threshold"]).sum()
    assert sum(score_counts) < 0.5 * num_splits * learner.bins * x.shape[1]


@pytest.mark.parametrize(
    "learner",
    [RandomForest(trees=20), BoostedTrees(20, 4, l1=0.1, l2=1.0, feature_share=0.9)],
)
def test_node_grouping_and_ranking_do_not_change_fitted_trees(monkeypatch, learner):
    x, y = _sample(120)
    x = np.column_stack([x.round(), x, -x])
    fitted_models = []
    for group_rows, small_node_rows in [(10**9, 0), (30, 20)]:
        monkeypatch.setattr(trees, "_GROUP_ROWS", group_rows)
        monkeypatch.setattr(trees, "_SMALL_NODE_ROWS", small_node_rows)
        fitted_models.append(learner.fit(x, y))
    np.testing.assert_equal(*fitted_models)


@pytest.mark.parametrize("rows, bins", [(255, 32), (256, 32), (600, 32), (400, 300)])
def test_totals_do_not_overflow_with_many_rows_or_bins(rows, bins):
    (x, y), learner = _sample(rows), RandomForest(trees=1, max_depth=4, bins=bins)
    weights = np.random.default_rng(learner.seed).multinomial(
        rows, np.full(rows, 1 / rows)
    )
    expected = _reference_tree(x, y, weights, _bin_edges(x, bins), 4, least_rows=2)
    np.testing.assert_allclose(
        learner.predict(learner.fit(x, y), x) * (weights > 0), expected, atol=1e-9
    )


def test_score_count_in_small_nodes_does_not_grow_with_feature_count(monkeypatch):
    (x, y), original_split_scores, score_counts = (
        _sample(8, 37),
        TreeEnsemble._split_scores,
        [],
    )

    def spy_split_scores(*args):
        scores = original_split_scores(*args)
        score_counts[-1] += scores.size
        return scores

    monkeypatch.setattr(TreeEnsemble, "_split_scores", spy_split_scores)
    for num_copies in (1, 3):
        score_counts.append(0)
        RandomForest().fit(np.tile(x, num_copies), y)
    assert score_counts[0] == score_counts[1] > 0


def test_boosting_uses_scatter_add_for_few_histogram_updates(monkeypatch):
    (x, y), learner, add_spy = (
        _sample(150, 37),
        BoostedTrees(trees=10),
        Mock(wraps=np.add),
    )
    monkeypatch.setattr(np, "add", add_spy)
    learner.fit(x, y)
    assert (
        sum(call.args[1].size for call in add_spy.at.call_args_list)
        < 0.1 * learner.trees * x.size
    )


@pytest.mark.parametrize(
    "rows, bins", [(7, 4), (40, 32), (255, 32), (256, 32), (400, 300)]
)
@pytest.mark.parametrize("least_rows", [1, 3])
def test_boosting_counts_all_rows_in_dense_bins(rows, bins, least_rows):
    x, y = _sample(rows)
    x = np.column_stack([np.ones(rows), x[:, :3].round(), x[:, 3] > 1, x[:, 4]])
    expected = np.full(rows, y.mean())
    learner = BoostedTrees(
        trees=3, min_leaf_rows=least_rows, bins=bins, learning_rate=0.3, row_share=1.0
    )
    for _ in range(learner.trees):
        expected += 0.3 * _reference_tree(
            x, y - expected, np.ones(rows), _bin_edges(x, bins), 3, least_rows
        )
    np.testing.assert_allclose(
        learner.predict(learner.fit(x, y), x), expected, atol=1e-9
    )
