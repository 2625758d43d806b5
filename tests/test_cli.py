"""Tests for the CLI and end-to-end ingestion of manually maintained spreadsheets."""

from __future__ import annotations

import pandas as pd
import pytest

from pricetide.cli import JOBS, build_parser, main
from pricetide.jobs import imports, sectors
from pricetide.operators.columns import MissingColumnError
from pricetide.sources.spreadsheets import HEADERS
from pricetide.sources.tables import MONTH_PRICE_COLUMNS, read_table
from tests import made_up
from tests.support import read_csv_as_pandas, collect_sorted_tuples, values


def test_every_job_has_help(capsys):
    for job in JOBS:
        with pytest.raises(SystemExit, match="0"):
            build_parser().parse_args([job, "--help"])
        assert "input_dir" in capsys.readouterr().out


def test_options_propagate_to_nested_config(spark, tiny_dir, tmp_path):
    options = [
        "--models",
        "naive",
        "ridge",
        "--holdout-rows",
        "3",
        "--label-lags",
        "1",
        "2",
        "--save",
        f"{tmp_path}/out",
    ]
    main(["walk_forward", tiny_dir, *options])
    assert set(
        read_csv_as_pandas(tmp_path / "out").groupby(["series_id", "model"]).size()
    ) == {3}
    with pytest.raises(FileExistsError):
        main(["walk_forward", tiny_dir, *options])


def test_monthly_spreadsheet_can_be_imported_and_modelled(spark, tmp_path, capsys):
    sheet = (
        pd.DataFrame(made_up.make_valid_series(1))
        .drop(columns="series_id")
        .rename(columns=HEADERS["monthly_series"])
    )
    (tmp_path / "monthly").mkdir()
    sheet.to_csv(tmp_path / "monthly/mine.csv", index=False, lineterminator="\r\n")
    main(["import_spreadsheets", str(tmp_path), "--output-dir", f"{tmp_path}/in"])
    main(["run_summary", f"{tmp_path}/in"])
    assert "|ok|2012-01|2025-12|168|156|" in capsys.readouterr().out.replace(" ", "")


def test_sector_and_price_spreadsheets_join_on_area(spark, tmp_path):
    measures = [
        header
        for name, header in list(HEADERS["sector_panel"].items())[3:]
        if name != "housing"
    ]
    values_by_month = {"January": "100", "February ": "NA", "Marcrh": "104"}
    sheets = {
        "sector": [
            {"Sector": "Rural", "Year": 2013, "Month": m} | dict.fromkeys(measures, v)
            for m, v in values_by_month.items()
        ],
        "prices": [
            dict.fromkeys(MONTH_PRICE_COLUMNS) | {"Year": 2013, "Jan": 30, "Mar": 50}
        ],
    }
    for kind, rows in sheets.items():
        (tmp_path / kind).mkdir()
        pd.DataFrame(rows).to_csv(tmp_path / kind / "north.csv", index=False)
    main(["import_spreadsheets", str(tmp_path), "--output-dir", f"{tmp_path}/in"])
    joined_df = sectors.indicators_with_crude(spark, f"{tmp_path}/in")
    assert values(joined_df, "cpi_index", "row_id") == [100, 102, 104]
    assert values(joined_df, "crude_index", "row_id") == [75, None, 125]


def test_column_order_is_resolved_per_spreadsheet(spark, tmp_path):
    month_headers = ",".join(MONTH_PRICE_COLUMNS)
    prices_dir = tmp_path / "prices"
    output_dir = f"{tmp_path}/in"
    prices_dir.mkdir()
    (prices_dir / "7.csv").write_text(
        f'Product,Year,{month_headers}\n"gas,\n""raw""",2014,1.5\n\n, 2013 ,NA,2\n',
        "utf-8-sig",
    )
    (prices_dir / "8.csv").write_text(
        f"Note,{month_headers},Year\r\nx,3{',' * 12}2013\r\n"
    )
    cells_df = imports.import_spreadsheets(spark, str(tmp_path), output_dir)
    assert cells_df.count() == 36
    assert collect_sorted_tuples(
        cells_df.dropna(subset="cell_value").drop("sheet_kind", "month_text")
    ) == [
        (7, 1, "jan_price", 'gas,\n"raw"', "2014", 1.5),
        (7, 2, "feb_price", None, " 2013 ", 2),
        (8, 1, "jan_price", None, "2013", 3),
    ]
    stored_df = (
        read_table(spark, output_dir, "yearly_prices")
        .orderBy("area_id", "row_id")
        .select("product_name", "ref_year")
    )
    assert stored_df.collect() == [
        ('gas,\n"raw"', 2014),
        (None, 2013),
        ("crude oil", 2013),
    ]

    (prices_dir / "9.csv").write_text(f"{month_headers}\n1\n")
    with pytest.raises(MissingColumnError, match=r"9\.csv: Year"):
        imports.import_spreadsheets(spark, str(tmp_path), output_dir)


@pytest.mark.parametrize("last", ["Product", "Year"])
def test_columns_are_resolved_in_wide_spreadsheets(spark, tmp_path, last):
    prices_dir = tmp_path / "prices"
    output_dir = f"{tmp_path}/in"
    prices_dir.mkdir()
    record = dict.fromkeys(MONTH_PRICE_COLUMNS, 1.5) | {"Product": "gas", "Year": 2014}
    extra_columns = {f'Note,\n"{i}"': "x" for i in range(300)}
    wide_record = (
        {header: cell for header, cell in record.items() if header != last}
        | extra_columns
        | {last: record[last]}
    )
    pd.DataFrame([record]).to_csv(prices_dir / "1.csv", index=False)
    pd.DataFrame([wide_record]).to_csv(prices_dir / "2.csv", index=False)
    imports.import_spreadsheets(spark, str(tmp_path), output_dir)
    stored_df = read_table(spark, output_dir, "yearly_prices").select(
        "area_id", "product_name", "ref_year", "dec_price"
    )
    assert collect_sorted_tuples(stored_df) == [
        (1, "gas", 2014, 1.5),
        (2, "gas", 2014, 1.5),
    ]
