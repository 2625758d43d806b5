"""Tests that jobs buffering rows in memory scale their partition count with row count without changing results."""

from __future__ import annotations

import re

import pytest

from pricetide.jobs import index_series, index_series_sql
from pricetide.runtime import TASK_ROWS_SETTING
from tests import made_up
from tests.support import (
    assert_same_rows,
    override_hot_key_threshold,
    get_physical_plan,
    run_sql,
    setting,
)

TASK_ROWS = 100


def _assert_sized_by_rows(spark, input_dir, job, sql):
    with setting(spark, TASK_ROWS_SETTING, TASK_ROWS):
        result_df = job(spark, input_dir)
    assert result_df.rdd.getNumPartitions() >= len(made_up.cpi_facts()) / TASK_ROWS
    assert_same_rows(result_df, run_sql(sql, input_dir))


def test_interpolation_partitions_scale_with_row_count(spark, dirty_dir):
    _assert_sized_by_rows(
        spark,
        dirty_dir,
        index_series.interpolate_inflation,
        index_series_sql.INTERPOLATED_RATES,
    )


def test_fill_levels_partitions_scale_with_row_count(spark, dirty_dir):
    _assert_sized_by_rows(
        spark,
        dirty_dir,
        index_series.fill_index_levels,
        index_series_sql.FORWARD_FILLED_LEVELS,
    )


def test_fill_levels_prefers_larger_partitions_to_map_side_sort(spark, dirty_dir):
    def get_num_shuffle_partitions(task_rows: int) -> int:
        with setting(spark, TASK_ROWS_SETTING, task_rows):
            plan = get_physical_plan(index_series.fill_index_levels(spark, dirty_dir))
        return int(re.search(r"(\d+)\), REPARTITION_BY_NUM", plan)[1])

    assert (
        get_num_shuffle_partitions(task_rows=5)
        == get_num_shuffle_partitions(task_rows=2)
        == 200
    )
    assert get_num_shuffle_partitions(task_rows=1) == len(made_up.cpi_facts())


def test_fill_levels_sorts_once_in_each_direction(spark, dirty_dir):
    assert (
        get_physical_plan(index_series.fill_index_levels(spark, dirty_dir)).count(
            "Sort ["
        )
        == 2
    )


@pytest.mark.parametrize("threshold", [200, 100_000])
def test_duplicate_detection_partitions_scale_with_row_count(
    spark, dirty_dir, threshold
):
    with override_hot_key_threshold(spark, threshold):
        _assert_sized_by_rows(
            spark,
            dirty_dir,
            index_series.duplicate_months,
            index_series_sql.DUPLICATE_MONTHS,
        )
