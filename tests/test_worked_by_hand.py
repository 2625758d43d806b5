"""Tests of jobs on small synthetic inputs, with expected results calculated by hand independently of the reference SQL."""

from __future__ import annotations

import math
from datetime import date

import pytest

from pricetide.jobs import features, index_series, inspection
from tests.made_up import write_table
from tests.support import collect_sorted_tuples


def _write_single_series(data_dir, *rows: tuple) -> str:
    columns = ("ref_year", "month_code", "index_value", "inflation")
    facts = [
        {"row_id": i, "economy_id": 1, **dict(zip(columns, row))}
        for i, row in enumerate(rows)
    ]
    return write_table(data_dir, "cpi_facts", facts)


def test_rebasing(spark, tmp_path):
    rows = [
        (2013, 1, 999, None),
        (2013, 1, 40, 1),
        (2013, 2, 60, None),
        (2013, 3, None, 1),
        (2014, 1, 75, 1),
    ]
    result_df = index_series.rebase_cpi_series(
        spark, _write_single_series(tmp_path, *rows)
    )
    assert collect_sorted_tuples(
        result_df.select("row_id", "base_value", "rebased_index")
    ) == [(1, 50, 80), (2, 50, 120), (3, 50, None), (4, 50, 150)]


def test_reconciles_published_rates_with_index_levels(spark, tmp_path):
    rows_2012 = [(2012, 1, 100, 9), (2012, 2, 200, None), (2012, 3, 0, 9)]
    rows_2013 = [
        (2013, 1, 125, 24),
        (2013, 2, 100, -47),
        (2013, 3, 5, 1),
        (2013, 4, 5, 1),
    ]
    (actual,) = collect_sorted_tuples(
        index_series.inflation_consistency(
            spark, _write_single_series(tmp_path, *rows_2012, *rows_2013)
        )
    )
    assert actual[5:] == (7, 2, 2, 3)


def test_detects_exact_and_conflicting_duplicates(spark, tmp_path):
    rows = [
        *[(2013, 1, 5, None)] * 3,
        (2013, 2, 5, 1),
        (2013, 2, 5, None),
        (2013, 3, 5, 1),
        *[(2013, 13, 5, 1)] * 2,
    ]
    actual = collect_sorted_tuples(
        index_series.duplicate_months(spark, _write_single_series(tmp_path, *rows))
    )
    assert [row[5:] for row in actual] == [
        (date(2013, 1, 1), 2, 0, False),
        (date(2013, 2, 1), 1, 1, True),
    ]


def test_correlations(spark, tmp_path):
    columns = ("month_code", "food_index", "fuel_index", "crude_price")
    months = [(1, 1, 9, 4), (2, 3, 6, None), (3, 2, 3, 5)]
    rows = [dict(zip(columns, month), series_id=1, ref_year=2020) for month in months]
    result_df = inspection.correlation_matrix(
        spark, write_table(tmp_path, "monthly_series", rows)
    )
    assert {
        row[2]: row[3:] for row in result_df.filter("column_a = 'month_code'").collect()
    } == {
        "month_code": (3, pytest.approx(1)),
        "food_index": (3, pytest.approx(0.5)),
        "fuel_index": (3, pytest.approx(-1)),
        "crude_price": (2, pytest.approx(1)),
        "ref_year": (3, None),
        "general_inflation": (0, None),
        "commodity_index": (0, None),
    }


def test_features_for_first_month_with_full_lookback(spark, tmp_path):
    rows = [
        {
            "series_id": 1,
            "ref_year": 2020 + (i + 2) // 12,
            "month_code": (i + 2) % 12 + 1,
            "general_inflation": i,
        }
        | {
            "food_index": 2**i,
            "fuel_index": 13 - i,
            "crude_price": 7,
            "commodity_index": i - 8,
        }
        for i in range(13)
    ]
    (actual,) = features.build_features(
        spark, write_table(tmp_path, "monthly_series", rows)
    ).collect()
    assert actual[:2] == (1, date(2021, 3, 1))
    assert actual[2:] == pytest.approx(
        (
            *(12, 4096, 1, 7, 4),
            *(11, 10, 9, 6, 0),
            *(2048, 512, 64, 100, 700),
            *(2, 4, 7, -50, -75),
            *(7, 7, 7, 0, 0),
            *(3, 1, -2, 100 / 3, 300),
            *(10, 1, 8.5, math.sqrt(3.5), 5.5, math.sqrt(13)),
            *(1, 0),
        )
    )
