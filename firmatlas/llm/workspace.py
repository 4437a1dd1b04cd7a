"""Intermediate tables scoped to a single call, so that a chain of operators leaves only its result in storage."""

from contextlib import ExitStack
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession

from firmatlas.sources.scratch import (
    new_scratch_folder,
    pin,
    checkpoint_with_metrics,
    temporary_scratch,
)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A new folder under ``spark.checkpoint.dir`` for all that is stored within a ``with`` block, removed at its end.

    Its tables outlive any executor, so the shuffle files behind a table are released as soon as it is written. Only the
    ``result`` outlasts the block. If the block is inside another, the result goes when that one ends.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._result_path = new_scratch_folder(spark).path
        self._on_exit = ExitStack()

    def __enter__(self) -> Self:
        self._on_exit.enter_context(temporary_scratch(self._spark))
        self._on_exit.callback(
            self._spark.conf.set,
            _SHUFFLE_CLEANUP_CONF,
            self._spark.conf.get(_SHUFFLE_CLEANUP_CONF),
        )
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        return self

    def __exit__(self, *_) -> None:
        self._on_exit.close()

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize the DataFrame to Parquet and read it back."""
        return pin(rows)

    def measured_table(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``table``, but also return the row count (``rows``) and the given metrics, computed in the same pass."""
        return checkpoint_with_metrics(rows, metrics)

    def result(self, rows: DataFrame) -> DataFrame:
        """Materialize the final result, the only table that remains available after the workspace exits."""
        rows.write.parquet(self._result_path)
        return self._spark.read.schema(rows.schema).parquet(self._result_path)
