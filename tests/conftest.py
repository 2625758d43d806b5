from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from pricetide.sources.tables import SCHEMAS
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Local SparkSession tuned for many small queries."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", "-XX:ReservedCodeCacheSize=512m")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic tables covering about twenty economies."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Directory of realistic tables covering three economies."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory) -> str:
    """Directory of small synthetic tables with every kind of data quality issue."""
    return made_up.write_all_tables(tmp_path_factory.mktemp("dirty"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory with an empty copy of every table."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        made_up.write_table(data_dir, table_name, [])
    return str(data_dir)


@pytest.fixture(params=["sample_dir", "dirty_dir"])
def input_dir(request) -> str:
    """Input directory, parametrized over the sample and dirty datasets."""
    return request.getfixturevalue(request.param)
