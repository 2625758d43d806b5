"""Tests for physical plan properties that determine how the jobs scale."""

from __future__ import annotations

import re

import pytest

from pricetide.jobs import features, forecasts
from tests.support import get_physical_plan, setting


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        with setting(spark, "spark.sql.maxMetadataStringLength", 10_000):
            yield


def test_model_fitting_reuses_feature_partitioning(spark, tiny_dir):
    plan = get_physical_plan(forecasts.walk_forward(spark, tiny_dir, ["voting"]))
    assert plan.count("Exchange ") == 2 and plan.count("InArrow") == 1
