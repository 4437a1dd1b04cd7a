"""Read a large text file in parallel byte ranges when parsing depends on the quote state.

A task that starts mid-file cannot know whether it is inside quotes. Each range is therefore first summarized for both
initial states: whether it would end inside quotes, and a count such as its number of records. A prefix scan over these
summaries gives each range its actual initial state and the cumulative count before it. All ranges are then read in
parallel.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmatlas.sources.scratch import pin, checkpoint_with_metrics
from firmatlas.sources.task_files import open_file

# A task holds one range in memory at a time and processes about TASK_BYTES in total.
RANGE_BYTES, TASK_BYTES = 8 << 20, 64 << 20

_PEEK_BYTES = 64 << 10

# Maps a range's bytes to (ends inside quotes, count) for each initial state: first outside quotes, then inside.
RangeSummarizer = Callable[[bytes], list[tuple[bool, int]]]


class ByteRange(NamedTuple):
    """A byte range with its start and end quote states, its ``count``, the count ``before`` it and the file total."""

    uri: str
    start: int
    stop: int
    quoted: bool
    ends_quoted: bool
    count: int
    before: int
    file_count: int


def read_ranges(
    files_df: DataFrame,
    boundary_pattern: re.Pattern,
    summarizer: RangeSummarizer,
    reader: Callable[[pa.NativeFile, ByteRange], Iterator[dict[str, pa.Array]]],
    schema: str,
) -> DataFrame:
    """Apply ``reader`` to each byte range and return its ``schema`` columns along with the file's metadata columns.

    ``files_df`` needs ``uri``, ``length`` and at least one metadata column; only the metadata is passed through.
    Ranges end after a byte matching ``boundary_pattern``. ``reader`` may read past its range to complete a record
    that starts in it.
    """
    metadata_df = files_df.drop("uri", "length")
    split_offsets = F.explode(
        F.expr(f"sequence(0L, length - 1, {RANGE_BYTES}L)")
    ).alias("cut")
    splits_df = files_df.where("length > 0").select(
        "uri", "length", F.struct(*metadata_df.columns).alias("file"), split_offsets
    )
    splits_df, metrics = checkpoint_with_metrics(
        splits_df, {"bytes": F.expr(f"sum(least(length - cut, {RANGE_BYTES}))")}
    )
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        metrics["bytes"] // TASK_BYTES + 1, min(metrics["rows"], parallelism)
    )
    range_bytes = RANGE_BYTES
    cases_type = pa.list_(pa.struct({"ends_quoted": pa.bool_(), "count": pa.int64()}))

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def summarize_range(uri: str, position: int) -> tuple:
            with open_file(uri) as file:
                start, stop = (
                    find_next_boundary(file, offset, boundary_pattern)
                    for offset in (position, position + range_bytes)
                )
                return start, stop, summarizer(file.read_at(stop - start, start))

        for batch in filter(len, batches):
            summary_cols = zip(
                *map(
                    summarize_range, batch["uri"].to_pylist(), batch["cut"].to_pylist()
                )
            )
            for name, values, data_type in zip(
                ("start", "stop", "cases"),
                summary_cols,
                (pa.int64(), pa.int64(), cases_type),
            ):
                batch = batch.append_column(name, pa.array(values, data_type))
            yield batch

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for metadata, byte_range in zip(
                batch["file"], batch.select(ByteRange._fields).to_pylist()
            ):
                with open_file(byte_range["uri"]) as file:
                    for output_batch in map(
                        pa.record_batch, reader(file, ByteRange(**byte_range))
                    ):
                        yield output_batch.append_column(
                            "file", pa.repeat(metadata, len(output_batch))
                        )

    summary_schema = f"{splits_df.schema.toDDL()}, start long, stop long, cases array<struct<ends_quoted boolean, count long>>"
    ranges_df = pin(
        _prefix_scan(
            splits_df.repartition(num_partitions).mapInArrow(
                summarize_batches, summary_schema
            )
        )
    )
    result_df = ranges_df.repartition(num_partitions).mapInArrow(
        read_batches, f"{schema}, {splits_df.select('file').schema.toDDL()}"
    )
    return result_df.select("file.*", *result_df.columns[:-1])


def find_next_boundary(
    file: pa.NativeFile, position: int, boundary_pattern: re.Pattern
) -> int:
    """Return the first offset at or after ``position`` that follows a boundary byte or is the file's start or end."""
    while 0 < position < file.size():
        if match := boundary_pattern.search(file.read_at(_PEEK_BYTES, position - 1)):
            return position + match.start()
        position += _PEEK_BYTES
    return min(position, file.size())


def _prefix_scan(summaries_df: DataFrame) -> DataFrame:
    """Resolve each range's initial quote state and cumulative counts. Each window has one row per range of a file.

    A range preserves the quote state, flips it, or resets it to a fixed value regardless of the initial state. The
    current state is thus the one set by the last resetting range, inverted once for each flipping range since.
    """
    file_window = Window.partitionBy("uri").orderBy("cut")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    end_if_unquoted, end_if_quoted = (
        F.col("cases")[case]["ends_quoted"] for case in (0, 1)
    )
    parity_df = summaries_df.withColumn(
        "flipped",
        F.count_if(end_if_unquoted & ~end_if_quoted).over(preceding_window) % 2 == 1,
    )
    last_reset = F.last(
        F.when(end_if_unquoted == end_if_quoted, end_if_unquoted != F.col("flipped")),
        ignorenulls=True,
    ).over(preceding_window)
    state_df = parity_df.withColumn(
        "quoted", F.coalesce(last_reset, F.lit(False)) != F.col("flipped")
    )
    resolved_df = state_df.withColumn(
        "case", F.col("cases")[F.col("quoted").cast("int")]
    ).select("*", "case.*")
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count_cols = {
        "before": F.coalesce(F.sum("count").over(preceding_window), F.lit(0)),
        "file_count": F.sum("count").over(full_window),
    }
    return resolved_df.withColumns(count_cols).select(*ByteRange._fields, "file")
