"""Helpers for building small test tables and comparing results."""

import io
import math
import threading
import zipfile
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from firmatlas.sources.folders import Location
from firmatlas.sources.schemas import PLACE_TYPE, SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "place": pa.struct(
        {
            "latitude": pa.float64(),
            "longitude": pa.float64(),
            "display_name": pa.string(),
            "location_type": pa.string(),
        }
    ),
}


def to_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    columns = (
        column.split()
        for column in SCHEMAS[name].replace(PLACE_TYPE, "place").split(",")
    )
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in columns}),
    )


def frame(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(name, rows))


def write_table(folder: Path, name: str, rows: Iterable[dict], part: int = 0) -> None:
    """Write rows as a Parquet part file of an input table."""
    (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(name, rows), folder / f"{name}.parquet" / f"part-{part}.parquet"
    )


def read_rows(folder: str | Path, name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database loaded with each input table in the folder."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        if (path := Path(folder) / f"{name}.parquet").exists():
            replace_table(connection, name, pq.read_table(path))
    return connection


def replace_table(
    connection: duckdb.DuckDBPyConnection, name: str, table: pa.Table
) -> None:
    connection.register("replacement", table)
    connection.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM replacement")


def as_dicts(result) -> list[dict]:
    """Convert a DataFrame, a DuckDB result or an iterable of dicts to a list of dicts."""
    if isinstance(result, DataFrame):
        return result.toArrow().to_pylist()
    return (
        result.to_arrow_table().to_pylist()
        if hasattr(result, "to_arrow_table")
        else list(result)
    )


def index_by_key(result, key: str, *columns: str) -> dict:
    """Map each row's unique key to its column value, or to a tuple if several columns are given."""
    rows = as_dicts(result)
    indexed = {
        row[key]: (
            tuple(row[name] for name in columns)
            if len(columns) > 1
            else row[columns[0]]
        )
        for row in rows
    }
    assert len(indexed) == len(rows), f"{key} repeats"
    return indexed


def _sort_key(row: dict) -> tuple:
    values = [
        value.astimezone(UTC) if isinstance(value, datetime) else value
        for value in row.values()
    ]
    non_floats = [value for value in values if not isinstance(value, float)]
    return repr(non_floats), [
        round(value, 6) for value in values if isinstance(value, float)
    ]


def _values_match(column: str, actual, expected) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return actual == expected
    # Distances must match to within a millimetre; other floats may differ only by summation-order rounding error.
    tolerance = (
        1e-3 if column.endswith("_m") else 1e-6 if column.endswith("_km") else 1e-9
    )
    return math.isclose(actual, expected, rel_tol=0, abs_tol=tolerance)


def assert_same_rows(actual, expected) -> None:
    """Assert that both results have the same columns in the same order, and the same rows in any order."""
    actual, expected = (
        sorted(as_dicts(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert all(
            _values_match(name, actual_row[name], expected_row[name])
            for name in actual_row
        ), f"got {actual_row}\nfor {expected_row}"
    assert len(actual) == len(expected)


def check_and_drop_new_ids(result, connection) -> list[dict]:
    """Assert that ids are unique, unchanged for existing rows and above the stored maximum for new rows; drop them."""
    rows = as_dicts(result)
    [(max_stored_id,)] = connection.sql("SELECT max(id) FROM registry").fetchall()
    ids = [row.pop("id") for row in rows]
    assert len(set(ids)) == len(ids)
    assert all(
        row_id > max_stored_id if row["old_id"] is None else row_id == row["old_id"]
        for row_id, row in zip(ids, rows)
    )
    return rows


def archive(*members: str) -> bytes:
    """Build a ZIP archive with one Latin-1 encoded member per string."""
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for index, text in enumerate(members):
            zip_file.writestr(f"member{index}", text.encode("latin-1"))
    return content.getvalue()


def line(fields: Sequence[str], **values: str) -> str:
    """Format one quoted, semicolon-delimited record of a monthly file."""
    return ";".join(f'"{values.get(name, "")}"' for name in fields) + "\n"


@contextmanager
def configured(spark: SparkSession, settings: dict):
    """Temporarily override Spark session settings."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


# Plan small inputs as if they were large: no automatic broadcast joins and no partition coalescing.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}

# Size thresholds above which the library switches execution strategy.
SIZE_THRESHOLDS = (
    "firmatlas.operators.joins.BROADCAST_BYTES",
    "firmatlas.operators.joins._OBVIOUSLY_SMALL_BYTES",
    "firmatlas.operators.joins.MAX_PUSHED_KEYS",
    "firmatlas.operators.circles.MAX_NAMED_BOXES",
    "firmatlas.operators.search._MAX_NAMED_CITIES",
)


class SimulatedCrash(Exception):
    """Injected failure that simulates a job crash."""


@contextmanager
def stopped_at(monkeypatch, label: str, skip: int = 0):
    """Inject and expect a crash after a version whose label contains ``label`` is written, before it is published."""
    write_json = Location.write_json
    skipped = []

    def write_or_crash(location, value):
        if (
            location.path.endswith("_PUBLISHED.json")
            and label in location.path.split("/")[-2]
        ):
            if len(skipped) == skip:
                raise SimulatedCrash
            skipped.append(location)
        write_json(location, value)

    with monkeypatch.context() as patch, pytest.raises(
        (SimulatedCrash, StreamingQueryException)
    ):
        patch.setattr(Location, "write_json", write_or_crash)
        yield


@contextmanager
def losing_shuffle_output(spark):
    """Force stage retries by dropping all shuffle output once per job, after some of its tasks have finished."""
    tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    affected_stages, done = {}, threading.Event()

    def drop_shuffle_output():
        while not done.wait(0.005):
            for job in filter(
                None,
                map(
                    tracker.getJobInfo,
                    set(tracker.getActiveJobsIds()) - affected_stages.keys(),
                ),
            ):
                last_stage = tracker.getStageInfo(max(job.stageIds))
                if (
                    len(job.stageIds) > 1
                    and last_stage
                    and last_stage.numCompletedTasks
                ):
                    affected_stages[job.jobId] = last_stage.stageId
                    map_output_tracker.removeOutputsOnHost(
                        spark.conf.get("spark.driver.host")
                    )

    fault_injector = threading.Thread(target=drop_shuffle_output)
    fault_injector.start()
    try:
        yield
    finally:
        done.set()
        fault_injector.join()
    assert any(
        tracker.getStageInfo(stage).currentAttemptId
        for stage in affected_stages.values()
    ), "no stage had to be retried"


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan; after an action, this is the final executed plan."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def collect_with_scan_count(df: DataFrame, table: str) -> tuple[list[dict], int]:
    """Return the collected rows and the number of rows scanned from the given warehouse table."""

    def count_scanned_rows(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            is_target_table = (
                f"/{table}/"
                in node.relation().location().rootPaths().mkString("", "/", "/")
            )
            return (
                node.metrics().apply("numOutputRows").value() if is_target_table else 0
            )
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return count_scanned_rows(
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        return sum(
            count_scanned_rows(node.children().apply(index))
            for index in range(node.children().size())
        )

    return [row.asDict() for row in df.collect()], count_scanned_rows(
        df._jdf.queryExecution().executedPlan()
    )


def covers_query(query):
    """Mark a test as covering a predefined query; its ``result`` fixture then holds the query's rows."""
    return pytest.mark.query.with_args(query)
