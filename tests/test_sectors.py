"""Tests for the sector forecast and the sector jobs' side outputs and restart behavior."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from pricetide.jobs import sectors
from pricetide.jobs.sectors_sql import CLEAN_PANEL
from pricetide.operators.columns import MissingColumnError
from pricetide.plans.sectors import clean_panel, indicators
from pricetide.sources.folders import get_commit_time
from pricetide.sources.tables import read_table
from tests import made_up
from tests.support import (
    assert_same_rows,
    override_hot_key_threshold,
    run_sql,
    read_csv_as_pandas,
)

LEVELS = ["food_beverages", "fuel_light", "vegetables", "oils_fats", "transport"]


def _reference_forecasts(input_dir: str) -> pd.DataFrame:
    dated_pdf = run_sql(CLEAN_PANEL, input_dir).to_pandas().dropna(subset="month_start")
    clean_pdf = dated_pdf.sort_values(["month_start", "row_id"])
    forecasts = []
    for _, group in clean_pdf[
        clean_pdf.sector.isin(["Rural", "Urban", "Rural+Urban"])
    ].groupby(["area_id", "sector"]):
        actual = (
            group.general_index / group.general_index.shift().replace(0, np.nan) - 1
        ) * 100
        levels = group[LEVELS].dropna(axis=1, how="all")
        model_data = levels.assign(
            one=1, lag_1=actual.shift(1), lag_2=actual.shift(2), y=actual
        ).dropna()
        if len(model_data) > 100:
            x, y = model_data.drop(columns="y"), model_data.y
            predicted = x.iloc[100:] @ np.linalg.lstsq(x.iloc[:100], y.iloc[:100])[0]
            test_rows = group.loc[
                predicted.index, ["row_id", "area_id", "sector", "month_start"]
            ]
            forecast = test_rows.assign(actual=y, predicted=predicted)
            forecasts.append(
                forecast.assign(
                    test_rmse=np.sqrt(((forecast.actual - predicted) ** 2).mean())
                )
            )
    return pd.concat(forecasts)


def test_forecast_matches_reference(spark, input_dir, tmp_path):
    expected = _reference_forecasts(input_dir)
    assert_same_rows(
        sectors.forecast_by_sector(spark, input_dir, str(tmp_path)), expected, 1e-7
    )
    assert read_csv_as_pandas(tmp_path / "too_short").merge(expected).empty


@pytest.mark.parametrize("threshold", [2, 200])
def test_forecast_with_hot_keys_matches_reference(
    spark, dirty_dir, tmp_path, threshold
):
    with override_hot_key_threshold(spark, threshold):
        assert_same_rows(
            sectors.forecast_by_sector(spark, dirty_dir, str(tmp_path)),
            _reference_forecasts(dirty_dir),
            1e-7,
        )
    assert (2, "Rural") in read_csv_as_pandas(tmp_path / "too_short").set_index(
        ["area_id", "sector"]
    ).index


def test_forecast_from_stored_datasets_with_either_date_format(
    spark, tiny_dir, tmp_path
):
    sectors.split_panel_by_sector(spark, tiny_dir, str(tmp_path / "split"))
    for name in ("rural", "urban", "combined"):
        sector_pdf = read_csv_as_pandas(tmp_path / "split" / name)
        assert ("housing" in sector_pdf) == (name != "rural")
        if name != "urban":
            sector_pdf["month_start"] = sector_pdf.month_start.str.replace(
                r"(\d+)-0?(\d+)-01", r"\2/1/\1", regex=True
            )
        (tmp_path / "saved" / name).mkdir(parents=True)
        sector_pdf.to_csv(
            tmp_path / "saved" / name / "sheet.csv", index=False, lineterminator="\r\n"
        )
    assert_same_rows(
        sectors.forecast_stored_sectors(spark, str(tmp_path / "saved")),
        _reference_forecasts(tiny_dir),
        1e-7,
    )


def test_cleaning_accounts_for_every_row_and_null(spark, dirty_dir, tmp_path):
    clean_pdf = sectors.clean_sector_panel(spark, dirty_dir, str(tmp_path)).toPandas()
    quarantined_pdf = read_csv_as_pandas(tmp_path / "quarantine")
    all_ids = sorted(row["row_id"] for row in made_up.sector_panel())
    assert (
        len(quarantined_pdf)
        and sorted([*clean_pdf.row_id, *quarantined_pdf.row_id]) == all_ids
    )
    null_counts = (
        read_csv_as_pandas(tmp_path / "remaining_nulls")
        .set_index("column_name")
        .null_cells
    )
    assert null_counts.to_dict() == clean_pdf.isna().sum().to_dict()


def test_strict_cleaning_raises_on_invalid_year(spark, dirty_dir):
    with pytest.raises(ValueError, match="unusable year"):
        sectors.clean_sector_panel(spark, dirty_dir, strict=True)


def test_missing_column_error_includes_column_name(spark, tiny_dir):
    panel_df = read_table(spark, tiny_dir, "sector_panel")
    with pytest.raises(MissingColumnError, match="sector panel: fuel_light"):
        clean_panel(panel_df.drop("fuel_light"))
    with pytest.raises(MissingColumnError, match="cleaned sector table: sugar"):
        indicators(clean_panel(panel_df).drop("sugar"))


def test_restart_recomputes_only_uncommitted_and_downstream_outputs(
    spark, tiny_dir, tmp_path
):
    def get_commit_times() -> dict[str, int | None]:
        return {
            name: get_commit_time(spark, f"{tmp_path}/{name}")
            for name in ("clean", "urban", "commodity", "forecasts")
        }

    partial_counts = sectors.run_sector_jobs(
        spark, tiny_dir, str(tmp_path), stop_after="split"
    )
    assert {row.output_name for row in partial_counts.collect()} == {
        "clean",
        "rural",
        "urban",
        "combined",
    }
    partial_run_times = get_commit_times()
    counts = sectors.run_sector_jobs(spark, tiny_dir, str(tmp_path)).toArrow()
    full_run_times = get_commit_times()
    assert [
        name
        for name in full_run_times
        if full_run_times[name] != partial_run_times[name]
    ] == ["commodity", "forecasts"]

    no_marker_writer = (
        spark.range(1)
        .write.mode("overwrite")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    )
    no_marker_writer.csv(f"{tmp_path}/urban")
    assert_same_rows(sectors.run_sector_jobs(spark, tiny_dir, str(tmp_path)), counts)
    assert [
        name
        for name, time in get_commit_times().items()
        if time != full_run_times[name]
    ] == ["urban", "forecasts"]
    stored, expected = (
        pdf.sort_values("row_id")
        for pdf in (
            read_csv_as_pandas(tmp_path / "forecasts"),
            _reference_forecasts(tiny_dir),
        )
    )
    np.testing.assert_allclose(stored.predicted, expected.predicted, atol=1e-7)
