"""Helpers for adding result columns to a document DataFrame while preserving its existing columns."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from firmatlas.llm.arrays import sizes_to_offsets, changes, segment_sums

# Approximate bytes of text processed at a time. Bounds Python worker memory regardless of Spark's batch size.
SLICE_BYTES = 1 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_NULL_ID_SORT_KEY = (1 << 63) - 1


def as_string_column(column: str = "text") -> Column:
    """Cast the column to string, so that an all-null column also has string type."""
    return F.col(column).cast("string")


def document_key() -> Column:
    """Return a sortable document key: a struct of the id (nulls last) and a hash of the text.

    Duplicate rows share a key and therefore get the same results. Rows with the same id but different text do not.
    """
    sort_key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SORT_KEY))
    return F.struct(
        sort_key.alias("place"), F.xxhash64(as_string_column()).alias("version")
    )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already sets a limit.

    Each batch is held twice in the JVM and twice in Python, so the 64 MB default costs memory with no benefit here.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "4m")


def slice_batch(
    batch: pa.RecordBatch, slice_bytes: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Split a batch into row slices with about ``slice_bytes`` (default ``SLICE_BYTES``) in their first column."""
    slice_starts = np.flatnonzero(
        changes(
            np.cumsum(_byte_sizes(batch.column(0)), dtype=np.int64)
            // (slice_bytes or SLICE_BYTES)
        )
    )
    return (batch[start:stop] for start, stop in pairwise([*slice_starts, len(batch)]))


def add_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Sequence],
    schema: str,
    slice_bytes: int | None = None,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to Arrow arrays of the inputs.

    Batches are sliced by the first input, which should be the largest. Only the inputs are sent to Python, and each
    task gets its own copy of ``compute``.
    """
    configure_arrow_batch_size(df.sparkSession)
    result_type = DataType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slice_batch(
                pa.RecordBatch.from_struct_array(batch), slice_bytes
            ):
                columns = zip(compute(*batch_slice.columns), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [pa.array(data, field.type) for data, field in columns],
                    fields=fields,
                )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    udf = F.arrow_udf(process_batches, result_type).asNondeterministic()
    result_col = temp_column_name()
    result_df = df.withColumn(
        result_col,
        udf(F.struct(*(column.alias(f"_{i}") for i, column in enumerate(inputs)))),
    )
    return result_df.withColumns(
        {field: F.col(result_col)[field] for field in result_type.names}
    ).drop(result_col)


def join_results(
    df: DataFrame,
    key: Column,
    results: DataFrame,
    derive: Callable[[Column], Mapping[str, Column]] | None = None,
) -> DataFrame:
    """Left join ``results`` by matching its first column to ``key``, adding its other columns (null if unmatched).

    If ``derive`` is given, add the columns it builds from the result struct instead. ``results`` should be
    materialized, so that Spark broadcasts it only when it is small and otherwise splits skewed partitions.
    """
    key_col = temp_column_name()
    result_col = temp_column_name()
    result_key, *value_cols = results.columns
    lookup_df = results.select(
        F.col(result_key).alias(key_col), F.struct(*value_cols).alias(result_col)
    )
    new_columns = (
        derive(F.col(result_col))
        if derive
        else {name: F.col(result_col)[name] for name in value_cols}
    )
    return (
        df.withColumn(key_col, key)
        .join(lookup_df, key_col, "left")
        .withColumns(new_columns)
        .drop(key_col, result_col)
    )


def remove_lines_by_index(text: Column, indices: Column) -> Column:
    """Remove the lines at the given zero-based indices. The text is unchanged if ``indices`` is null."""

    def filter_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), indices),
            lambda i: lines[i],
        )

    # Wrap the split in a single-element array so it is evaluated once rather than once per line.
    filtered_text = F.transform(
        F.array(F.split(text, "\n")),
        lambda lines: F.array_join(filter_lines(lines), "\n"),
    )[0]
    return F.when(F.size(indices) > 0, filtered_text).otherwise(text)


def temp_column_name() -> str:
    """Generate a unique name for a temporary column."""
    return f"_{uuid.uuid4().hex.translate(str.maketrans('0123456789', 'ghijklmnop'))}"


def _byte_sizes(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or the total for each list of such values."""
    if pa.types.is_list(values.type):
        return segment_sums(
            _byte_sizes(values.flatten()),
            sizes_to_offsets(values.value_lengths().fill_null(0).to_numpy()),
        )
    return pc.binary_length(values).fill_null(0).to_numpy()
