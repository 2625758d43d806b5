"""Tests for CSV tables, upsert tables and the shared working directory."""

from __future__ import annotations

import datetime
import os
from types import SimpleNamespace

import pytest

from pricetide.operators.columns import MissingColumnError
from pricetide.runtime import (
    checkpoint,
    resolve_output_dir,
    run_concurrently,
    get_shared_dir,
)
from pricetide.sources.csv_tables import MULTILINE_SETTING, read_csv, write_csv
from pricetide.sources.tables import read_table
from pricetide.sources.upsert_table import UpsertTable
from tests.support import (
    assert_same_rows,
    setting,
    read_csv_as_pandas,
    collect_sorted_tuples,
)


def test_csv_round_trip_is_lossless(spark, tmp_path):
    # Synthetic edge cases that a naive CSV reader would mishandle.
    texts = [
        None,
        "",
        " ",
        " padded\t",
        'say "hi", \\ bye',
        "two\nlines",
        "dos\r\nlines",
        "\r",
        "#hash",
        "NA",
        "null",
        "é",
        '"',
    ]
    numbers = [None, 0.1 + 0.2, 5e-324, 1.7976931348623157e308, -1e-7, *range(8)]
    rows = [
        (text, number and float(number) or None, datetime.date(1900, 1, 1), text)
        for text, number in zip(texts, numbers)
    ]
    df = spark.createDataFrame(
        rows, "text string, number double, day date, last string"
    )
    path = str(tmp_path / "table")
    write_csv(df.limit(1), path)
    assert collect_sorted_tuples(write_csv(df, path)) == collect_sorted_tuples(df)
    assert collect_sorted_tuples(
        read_csv(spark, path, dict(df.dtypes))
    ) == collect_sorted_tuples(df)
    assert collect_sorted_tuples(
        read_csv(spark, path, {"number": "double"})
    ) == collect_sorted_tuples(df.select("number"))
    assert len(read_csv_as_pandas(path)) == len(rows)


def test_csv_columns_are_resolved_by_header(spark, tmp_path):
    path = tmp_path / "foreign.csv"
    path.write_bytes(
        'Vol.,"Meals, snacks etc.",Year\r\nx,1.5,2020\r\ny,NaN,2021\r\nz,,2022\r\n'.encode(
            "utf-8-sig"
        )
    )
    headers = {"ref_year": "Year", "meals": "Meals, snacks etc."}
    schema = {"ref_year": "int", "meals": "double"}
    assert collect_sorted_tuples(read_csv(spark, str(path), schema, headers)) == [
        (2020, 1.5),
        (2021, None),
        (2022, None),
    ]
    with pytest.raises(MissingColumnError, match="ref_year, meals"):
        read_csv(spark, str(path), schema)
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_csv(spark, str(path), {"volume": "int"}, {"volume": "Vol."}).collect()


def test_large_csv_is_split_into_partitions_unless_multiline(spark, tmp_path):
    path = tmp_path / "large.csv"
    path.write_text(
        "id,label,other\n" + "".join(f'{i},"a ""b"", c",x\n' for i in range(20_000))
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "16k"):
        for schema in ({"id": "int"}, {"id": "int", "label": "string"}):
            df = read_csv(spark, str(path), schema)
            assert df.rdd.getNumPartitions() > 10 and df.distinct().count() == 20_000
        with setting(spark, MULTILINE_SETTING, True):
            assert read_csv(spark, str(path), schema).rdd.getNumPartitions() == 1


def test_read_csv_raises_on_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), {"a": "int", "b": "int"}).collect()


def test_read_table_supports_csv(spark, dirty_dir, tmp_path):
    panel_df = read_table(spark, dirty_dir, "sector_panel")
    write_csv(panel_df, str(tmp_path / "sector_panel.csv"))
    assert_same_rows(read_table(spark, str(tmp_path), "sector_panel"), panel_df)


def test_write_csv_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="thesis.txt"):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "thesis.txt").exists()


def test_upserts_deletes_and_time_travel(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], snapshot_every=2)
    change_batches = [
        [("a", 1, False), (None, 1, False)],
        [(None, None, False), ("b", 2, False)],
        [("a", None, True)],
        [],
        [("a", 5, False)],
    ]
    for version, rows in enumerate(change_batches):
        table.upsert(
            spark.createDataFrame(rows, "key string, value int, gone boolean"),
            version,
            deleted="gone",
        )
    assert collect_sorted_tuples(table.read()) == [(None, None), ("a", 5), ("b", 2)]
    assert (
        collect_sorted_tuples(table.read(3))
        == collect_sorted_tuples(table.read(2))
        == [(None, None), ("b", 2)]
    )
    assert collect_sorted_tuples(table.read(0)) == [(None, 1), ("a", 1)]
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {"3", "4"}


def test_upsert_is_atomic_and_idempotent(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(2), 0)
    no_marker_writer = spark.range(90, 99).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    no_marker_writer.parquet(f"{tmp_path}/changes/1")
    assert (table.version(), table.read().count()) == (0, 2)
    assert (
        table.upsert(spark.range(3), 1).count()
        == table.upsert(spark.range(50), 1).count()
        == 3
    )
    assert collect_sorted_tuples(table.read()) == [(0,), (1,), (2,)]


def test_default_outputs_and_checkpoints_use_configured_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert resolve_output_dir(spark, None, "job").startswith(shared_dir)
    assert resolve_output_dir(spark, None, "job") != resolve_output_dir(
        spark, None, "job"
    )
    assert checkpoint(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_configured_shared_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
