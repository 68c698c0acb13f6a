"""Fixtures for the shared Spark session and job input directories."""

import os
from pathlib import Path
from threading import Lock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.awkward_fleet import make_edge_case_tables
from tests.support import (
    LARGE_SCALE_CONF,
    get_query_plan,
    session_settings,
    write_table,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a daylight saving time zone, so unintended conversions show up as shifted timestamps."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark):
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def written_plans(spark, monkeypatch, capsys):
    """Capture the physical plan of every DataFrame that is written."""
    plans = []
    dataframe_cls = type(spark.range(0))
    lock = Lock()
    original_write = dataframe_cls.write.fget

    def write_spy(df):
        with lock:
            plans.append(get_query_plan(df, capsys))
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(write_spy))
    return plans


def data_set(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the data sets sf0.001 and sf0.01",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    return data_set("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return data_set("sf0.01")


@pytest.fixture(scope="session")
def schemas(small_dir):
    return {
        path.stem: pq.ParquetDataset(path).schema
        for path in Path(small_dir).glob("*.parquet")
    }


@pytest.fixture(scope="session")
def make_folder(tmp_path_factory, schemas):
    """Return a factory that builds an input directory from rows keyed by table name. Omitted tables are written empty."""

    def write_tables(**rows_by_table):
        input_dir = tmp_path_factory.mktemp("tables")
        for name, schema in schemas.items():
            write_table(
                input_dir / f"{name}.parquet", schema, rows_by_table.get(name, [])
            )
        return str(input_dir)

    return write_tables


@pytest.fixture(scope="session")
def awkward_dir(make_folder):
    return make_folder(**make_edge_case_tables(seed=7))


@pytest.fixture(scope="session")
def empty_dir(make_folder):
    return make_folder()
