"""Reader for uncompressed monthly files. Unlike archives, these are splittable and read by many tasks in parallel."""

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.sources.archives import iter_record_batches, split_fields
from firmatlas.sources.byte_ranges import ByteRange, read_ranges

_LINE_FEED_PATTERN = re.compile(b"\n")
# Matches from a field's opening quote to its closing quote or the end of the input. Quotes elsewhere are literal.
_QUOTED_FIELD_PATTERN = re.compile(rb'"(?<![^;\n]")[^"]*+(?:""[^"]*+)*+"?')
_NON_EMPTY_LINE_PATTERN = re.compile(rb"[^\r\n][^\n]*+")

_BLOCK_BYTES = 256 << 10
_RECORDS_PER_BATCH = 10_000


def read_plain_files(files_df: DataFrame) -> DataFrame:
    """Read files listed by ``uri`` and ``length``, one row per record: their other columns, ``src_line``, ``fields``.

    Records match those parsed from the same bytes in an archive, including quoted line breaks, wherever the file is
    split. An unclosed quote turns the rest of the file into a single value, which must fit in one task's memory.
    """
    records_df = read_ranges(
        files_df,
        _LINE_FEED_PATTERN,
        _count_records,
        _read_records,
        "src_line bigint, text string",
    )
    return records_df.withColumn("fields", split_fields(F.col("text"))).drop("text")


def _count_records(lines: bytes) -> list[tuple[bool, int]]:
    """Return (ends inside quotes, number of records started) for both initial states: outside and inside quotes."""

    def count_with_prefix(prefix: bytes) -> tuple[bool, int]:
        # The appended line feed remains after substitution only if no quote is open at the end.
        unquoted = _QUOTED_FIELD_PATTERN.sub(b"q", prefix + lines + b"\n")
        return not unquoted.endswith(b"\n"), _NON_EMPTY_LINE_PATTERN.subn(
            b"", unquoted
        )[1] - len(prefix)

    return [count_with_prefix(b""), count_with_prefix(b'"')]


def _read_records(
    file: pa.NativeFile, part: ByteRange
) -> Iterator[dict[str, pa.Array]]:
    """Yield batches of records that begin in the range. If it starts inside quotes, skip the leading partial record."""
    file.seek(part.start)
    blocks = chain([b'"'] * part.quoted, iter(partial(file.read, _BLOCK_BYTES), b""))
    records = islice(
        chain.from_iterable(iter_record_batches(blocks)),
        part.quoted,
        part.quoted + part.count,
    )
    for first_line in range(
        part.before + 1, part.before + part.count + 1, _RECORDS_PER_BATCH
    ):
        texts = pa.array(islice(records, _RECORDS_PER_BATCH), pa.string())
        yield {
            "src_line": pa.array(
                range(first_line, first_line + len(texts)), pa.int64()
            ),
            "text": texts,
        }
