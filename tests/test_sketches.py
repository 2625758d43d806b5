"""Tests that the approximate profiling jobs stay within their error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest

from pricetide.jobs.index_series import (
    approx_inflation_quartiles,
    approx_series_coverage,
)
from pricetide.jobs.index_series_sql import DATED_FACTS, KEYS
from tests.support import run_sql


@pytest.fixture(scope="module")
def wide_dir(spark, tmp_path_factory) -> str:
    """Write a dataset with enough series and values that the sketches are no longer exact."""
    data_dir = tmp_path_factory.mktemp("wide")
    spark.range(300_000).selectExpr(
        "id div 8 as economy_id",
        "if(id % 4 < 2, 'x', null) as state_name",
        "if(id % 4 < 2, null, 'x') as sector",
        "'General' as group_name",
        "'General-Overall' as subgroup",
        "2020 as ref_year",
        "int(id % 2 + 1) as month_code",
        "1d as index_value",
        "if(id % 5 < 3, null, tan(id)) as inflation",
    ).write.parquet(f"{data_dir}/cpi_facts.parquet")
    return str(data_dir)


@pytest.fixture(params=["sample_dir", "dirty_dir", "wide_dir"])
def facts_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_quartile_rank_error_is_within_one_percent(spark, facts_dir):
    sql = f"""
        select group_name, subgroup, ref_year, list(inflation)
        from {DATED_FACTS} where inflation is not null group by all
    """
    rates_by_group = {
        tuple(key): np.sort(rates)
        for *key, rates in (row.values() for row in run_sql(sql, facts_dir).to_pylist())
    }
    actual = approx_inflation_quartiles(spark, facts_dir).collect()
    assert len(actual) == len(rates_by_group)
    for row in actual:
        rates, n = rates_by_group[row[:3]], row.value_count
        assert (n, row.min_value, row.max_value) == (len(rates), rates[0], rates[-1])
        for quantile, value in {0.25: row.q25, 0.5: row.q50, 0.75: row.q75}.items():
            min_rank = max(math.floor((quantile - 0.01) * n), 1)
            max_rank = min(math.ceil((quantile + 0.01) * n) + 1, n)
            assert rates[min_rank - 1] <= value <= rates[max_rank - 1]


def test_series_counts_are_within_three_percent(spark, facts_dir):
    sql = f"""
        select count(*), count(distinct row({KEYS})), count(distinct row({KEYS})) filter (inflation is not null)
        from {DATED_FACTS} group by month_start order by month_start
    """
    exact = run_sql(sql, facts_dir).to_pandas().to_numpy()
    approx = (
        approx_series_coverage(spark, facts_dir)
        .orderBy("month_start")
        .drop("month_start")
        .toPandas()
        .to_numpy()
    )
    np.testing.assert_array_equal(approx[:, 0], exact[:, 0])
    np.testing.assert_allclose(approx, exact, rtol=0.03)
