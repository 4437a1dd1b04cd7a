"""Materialize intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import get_ident
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from firmatlas.errors import WarehouseError
from firmatlas.sources.folders import Location

# Stack of active ``temporary_scratch`` folders per thread ID. Thread-local storage is not used because it cannot be
# pickled with the code sent to executors.
_TEMP_FOLDERS: defaultdict[int, list[str]] = defaultdict(list)


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a local session without one gets a temporary folder."""
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not context.master.startswith("local"):
            raise WarehouseError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="firmatlas-"))
        path = context.getCheckpointDir()
    return Location(spark, path)


def new_scratch_folder(spark: SparkSession) -> Location:
    """Return a unique location under the shared checkpoint folder."""
    if folder_stack := _TEMP_FOLDERS.get(get_ident()):
        return Location(spark, folder_stack[-1]) / uuid.uuid4().hex
    return (
        get_checkpoint_folder(spark)
        / f"firmatlas-{spark.sparkContext.applicationId}"
        / uuid.uuid4().hex
    )


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Store everything this thread materializes within the block in a new folder, and delete the folder on exit."""
    folder = new_scratch_folder(spark)
    folder_stack = _TEMP_FOLDERS[get_ident()]
    folder_stack.append(folder.path)
    try:
        yield
    finally:
        folder_stack.pop()
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder.path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def observe_metrics(
    rows: DataFrame, metrics: Mapping[str, Column] | None = None
) -> tuple[DataFrame, Callable[[], dict]]:
    """Return the observed DataFrame and a getter for its ``rows`` count and ``metrics``, to call after the write."""
    observation = Observation()
    aggregates = {"rows": F.count("*"), **(metrics or {})}

    def get_metrics() -> dict[str, Any]:
        return {
            name: 0 if value is None else value
            for name, value in observation.get.items()
        }

    return (
        rows.observe(
            observation, *(value.alias(name) for name, value in aggregates.items())
        ),
        get_metrics,
    )


def write_with_metrics(
    rows: DataFrame, path: str, metrics: Mapping[str, Column] | None = None
) -> dict[str, Any]:
    """Write Parquet to a new folder and return the ``rows`` count and ``metrics``, computed in the same pass."""
    observed_df, get_metrics = observe_metrics(rows, metrics)
    observed_df.write.parquet(path)
    return get_metrics()


def checkpoint_with_metrics(
    rows: DataFrame, metrics: Mapping[str, Column] | None = None
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame like ``pin`` and also return its metrics."""
    path = new_scratch_folder(rows.sparkSession).path
    metric_values = write_with_metrics(rows, path, metrics)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), metric_values


def pin(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize the DataFrame as Parquet to truncate its lineage, and read it back in ``spark`` or its own session.

    Unlike a Spark checkpoint, Parquet allows column pruning downstream and gives the planner accurate size statistics.
    """
    path = new_scratch_folder(rows.sparkSession).path
    rows.write.parquet(path)
    return (spark or rows.sparkSession).read.schema(rows.schema).parquet(path)
