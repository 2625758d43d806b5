"""Tests for how many times manually maintained spreadsheets are read. All records are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameReader

from pricetide.sources.spreadsheets import SHEET_SPECS, read_records
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize("other_columns, reads", [(0, 1), (1, 2), (70, 2)])
def test_rereads_only_when_header_has_extra_columns(
    spark, tmp_path, monkeypatch, other_columns, reads
):
    headers = SHEET_SPECS["monthly"].headers
    original_csv = DataFrameReader.csv
    read_paths = []
    cells = [str(i) for i in range(len(headers))]
    (tmp_path / "monthly").mkdir()
    for owner_id, extra_cells in enumerate([[], ["note"] * other_columns]):
        lines = [",".join([*extra_cells, *line]) for line in (headers.values(), cells)]
        (tmp_path / f"monthly/{owner_id}.csv").write_text("\n".join(lines))

    def spy_csv(reader, path, **options):
        read_paths.append(path)
        return original_csv(reader, path, **options)

    monkeypatch.setattr(DataFrameReader, "csv", spy_csv)
    records_df = read_records(spark, str(tmp_path), "monthly")
    assert collect_sorted_tuples(
        records_df.select("owner_id", "record_no", *headers)
    ) == [(0, 1, *cells), (1, 1, *cells)]
    assert len(read_paths) == reads
