import os
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from firmatlas.plans.runs import Run
from firmatlas.session import build_session
from firmatlas.sources.warehouse import Warehouse
from tests import rough_tables
from tests.support import (
    LARGE_TABLE_CONF,
    SIZE_THRESHOLDS,
    configured,
    connect_duckdb,
    frame,
    get_physical_plan,
    write_table,
)


def pytest_configure(config):
    config.addinivalue_line(
        "markers",
        "query(function): the ready-made query whose result the test examines",
    )


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="compare the queries on this folder of tables instead of the roughened sample",
    )
    parser.addoption(
        "--as-if-large",
        action="store_true",
        help="run the queries as they run on large tables",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def tables(request, samples, tmp_path_factory) -> str:
    """Return the input directory for end-to-end query tests: a sample with added nulls, duplicates and edge cases."""
    tables_dir = request.config.getoption("--tables", None)
    return tables_dir or rough_tables.write(
        samples / "sf0.01", tmp_path_factory.mktemp("rough")
    )


@pytest.fixture
def scratch_tables(spark, tmp_path):
    """Use an isolated checkpoint directory and yield a function that counts the tables in it."""
    with configured(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with configured(spark, {"spark.checkpoint.dir": str(tmp_path / "shared")}):
            yield lambda: len(list((tmp_path / "shared").rglob("_SUCCESS")))


@pytest.fixture
def duck(tables):
    with connect_duckdb(tables) as connection:
        yield connection


@pytest.fixture
def make(spark):
    """Return a factory that builds a DataFrame with an input table's schema from partially specified rows."""
    return lambda table_name, *rows: frame(spark, table_name, rows)


@pytest.fixture
def start(spark, tmp_path):
    """Return a factory that starts a run named 'first' in a warehouse seeded with the given rows."""

    def start_run(**seed_tables) -> Run:
        for table_name, rows in seed_tables.items():
            write_table(tmp_path / "seed", table_name, rows)
        return Run(Warehouse(spark, tmp_path / "warehouse", tmp_path / "seed"), "first")

    return start_run


def _assert_scalable_plan(df: DataFrame) -> DataFrame:
    """Fail if the physical plan contains a cartesian or nested loop join, a Python UDF or an unpartitioned window."""
    plan = get_physical_plan(df)
    assert not re.findall("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan)
    assert not re.findall(
        r"windowspecdefinition\((?:specifiedwindowframe|[^,]* (?:ASC|DESC) )", plan
    )
    return df


@pytest.fixture(scope="session")
def query_results(request, spark, tables):
    """Run the queries of all selected tests concurrently, checking the plan of every DataFrame they write or return."""
    queries = [
        mark.args[0]
        for item in request.session.items
        for mark in item.iter_markers("query")
    ]
    original_write = DataFrame.write.fget
    simulate_large = request.config.getoption("--as-if-large", False)
    conf_context = configured(spark, LARGE_TABLE_CONF if simulate_large else {})
    with conf_context, pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        4
    ) as pool:
        for threshold in SIZE_THRESHOLDS if simulate_large else ():
            patch.setattr(threshold, 0)
        patch.setattr(
            DataFrame,
            "write",
            property(lambda df: original_write(_assert_scalable_plan(df))),
        )
        return {
            query: pool.submit(
                lambda query_fn=query: _assert_scalable_plan(
                    query_fn(spark, tables)
                ).toArrow()
            )
            for query in queries
        }


@pytest.fixture
def result(request, query_results) -> list[dict]:
    """Return the result rows of the query in the test's `query` marker."""
    return (
        query_results[request.node.get_closest_marker("query").args[0]]
        .result()
        .to_pylist()
    )
