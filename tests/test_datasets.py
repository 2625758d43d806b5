"""Tests for publishing, validating and refreshing the monthly tables."""

from __future__ import annotations

import datetime

import pandas as pd
import pyarrow.parquet as pq
import pytest

from pricetide.jobs import features, inspection, publishing
from pricetide.jobs.datasets_sql import OFFICIAL_DATASET
from pricetide.jobs.sectors_sql import CLEAN_PANEL
from pricetide.operators.quality import SeriesValidationError
from pricetide.sources.tables import read_table
from tests import brute_force, made_up
from tests.support import (
    override_hot_key_threshold,
    run_sql,
    read_csv_as_pandas,
    collect_sorted_tuples,
)


def _read_inputs(spark, input_dir):
    return [
        read_table(spark, input_dir, name)
        for name in ("cpi_facts", "market_quotes", "economies")
    ]


@pytest.mark.parametrize("threshold", [200, 100_000])
def test_published_rows_are_contiguous_and_sorted_per_key(
    spark, dirty_dir, tmp_path, threshold
):
    with override_hot_key_threshold(spark, threshold):
        contents_df = publishing.publish_ordered_files(spark, dirty_dir, str(tmp_path))
    outputs = {
        "dataset": (
            run_sql(OFFICIAL_DATASET, dirty_dir).to_pandas(),
            ["economy_id", "ref_year", "month_code"],
        ),
        "panel": (
            run_sql(CLEAN_PANEL, dirty_dir).to_pandas(),
            ["area_id", "sector", "month_start", "row_id"],
        ),
        "leaderboard": (
            brute_force.leaderboard(dirty_dir),
            ["series_id", "model_rank"],
        ),
    }
    label_formats = {
        "dataset": "{ref_year}-{month_code:02}",
        "panel": "{row_id}",
        "leaderboard": "{model}",
    }
    expected = []
    for name, (table, sort_columns) in outputs.items():
        stored = read_csv_as_pandas(tmp_path / name)
        assert list(stored.columns) == list(table.columns)
        for key, expected_rows in table.sort_values(sort_columns).groupby(
            sort_columns[0]
        ):
            stored_rows = stored[stored[sort_columns[0]] == key]
            expected_labels = list(
                map(label_formats[name].format_map, expected_rows.to_dict("records"))
            )
            assert (
                list(
                    map(label_formats[name].format_map, stored_rows.to_dict("records"))
                )
                == expected_labels
            )
            assert (
                stored_rows.index[-1] - stored_rows.index[0] == len(expected_rows) - 1
            )
            expected += [
                (name, key, row_number, label)
                for row_number, label in enumerate(expected_labels, start=1)
            ]
    assert collect_sorted_tuples(contents_df) == sorted(expected)


@pytest.mark.parametrize("threshold", [200, 100_000])
def test_validation_accepts_or_quarantines_every_row(
    spark, dirty_dir, tmp_path, threshold
):
    with override_hot_key_threshold(spark, threshold):
        validation_df = inspection.validate_series(spark, dirty_dir, str(tmp_path))
    stored_counts_df = (
        spark.read.parquet(f"{tmp_path}/validated")
        .groupBy("series_id", "status")
        .count()
    )
    assert collect_sorted_tuples(stored_counts_df) == collect_sorted_tuples(
        validation_df.select("series_id", "status", "row_count")
    )


def test_strict_validation_reports_failure_reason(spark, dirty_dir, tmp_path):
    with pytest.raises(SeriesValidationError, match="series_id=23: duplicate"):
        inspection.validate_series(spark, dirty_dir, strict=True)
    valid_dir = made_up.write_table(
        tmp_path, "monthly_series", made_up.make_valid_series(1)
    )
    assert collect_sorted_tuples(
        inspection.validate_series(spark, valid_dir, strict=True)
    ) == [(1, 168, "ok")]


def test_auxiliary_reports_are_written(spark, dirty_dir, tmp_path):
    series_count = inspection.dataset_quality_report(
        spark, dirty_dir, str(tmp_path)
    ).count()
    row_counts = {
        name: len(read_csv_as_pandas(tmp_path / name))
        for name in ("description", "correlations", "feature_families", "splits")
    }
    assert row_counts == {
        "description": 7 * series_count,
        "correlations": 49 * series_count,
        "feature_families": 6,
        "splits": 17,
    }
    description = read_csv_as_pandas(tmp_path / "description")
    assert description.equals(description.round(3))
    features.expanding_folds(spark, dirty_dir, str(tmp_path))
    assert sorted(
        read_csv_as_pandas(tmp_path / "skipped")
        .query("status == 'too_short'")
        .feature_rows
    ) == [0, 8, 72]
