"""Test helpers for comparing results and injecting faults into Spark jobs."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import contextmanager
from pathlib import Path
from threading import Event, Thread

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pricetide.operators.skew import HOT_KEY_ROWS_SETTING

# Stay below the four consecutive failures after which Spark aborts a stage.
LOSSES = 3


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(input_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"create view {table_path.stem} as select * from '{files}'"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def assert_same_rows(
    result_df: DataFrame,
    expected: DataFrame | pa.Table | pd.DataFrame,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal schemas and rows, ignoring row order. Doubles may differ by ``tolerance``; null equals only null."""
    actual = result_df.toArrow()
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    elif isinstance(expected, pd.DataFrame):
        assert list(expected.columns) == actual.column_names
        expected = pa.table(
            {
                field.name: pa.array(expected[field.name]).cast(field.type)
                for field in actual.schema
            }
        )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        left = actual[field.name]
        right = expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(
                right.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                tolerance,
                tolerance,
                err_msg=field.name,
            )
        else:
            assert left.equals(right), f"values differ in {field.name}"


def values(df: DataFrame, column: str, order_by: str) -> list:
    """Collect the values of one column, sorted by ``order_by``."""
    return [row[column] for row in df.orderBy(order_by).collect()]


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def read_csv_as_pandas(directory: Path | str) -> pd.DataFrame:
    """Read a table's CSV part files with pandas, as a downstream consumer would."""
    parts = [
        pd.read_csv(part, float_precision="round_trip")
        for part in sorted(Path(directory).glob("part-*.csv"))
    ]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


@contextmanager
def unreadable(files: Iterable[Path]):
    """Temporarily corrupt files owned by the test so that any job reading them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    try:
        for file, content in original_contents.items():
            file.write_bytes(bytes(len(content)))
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan before adaptive query execution changes it."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def setting(spark: SparkSession, name: str, value: object):
    """Temporarily override a Spark session config value."""
    previous = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous)


def override_hot_key_threshold(spark: SparkSession, threshold: int):
    """Treat keys with more than ``threshold`` rows as hot, so that small tables exercise skew handling."""
    return setting(spark, HOT_KEY_ROWS_SETTING, threshold)


@contextmanager
def losing_shuffle_output(spark):
    """Drop all shuffle output after every two Spark job starts. Yields a live list of the triggering job IDs."""
    sc = spark.sparkContext
    stop_event = Event()
    loss_job_ids = []
    spark_env = sc._jsc.sc().env()

    def get_latest_active_job_id() -> int:
        return max(sc.statusTracker().getActiveJobsIds(), default=-1)

    def inject_shuffle_losses() -> None:
        next_loss_job_id = None
        while len(loss_job_ids) < LOSSES and not stop_event.wait(0.005):
            if (job_id := get_latest_active_job_id()) < 0:
                continue
            if next_loss_job_id is not None and job_id >= next_loss_job_id:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                loss_job_ids.append(job_id)
            if next_loss_job_id is None or job_id >= next_loss_job_id:
                next_loss_job_id = job_id + 2

    thread = Thread(target=inject_shuffle_losses)
    thread.start()
    try:
        yield loss_job_ids
    finally:
        stop_event.set()
        thread.join()
