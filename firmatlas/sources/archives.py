"""Read the monthly ZIP archives, whose first member is Latin-1 text with ';' as delimiter and '"' as quote character.

A compressed stream is not splittable, so each archive is decompressed by a single task. That task only finds record
boundaries and emits the records in small batches. Field parsing, the bulk of the work, runs in the JVM after a
shuffle, so even one very large archive is parsed across the whole cluster.
"""

import io
import re
import urllib.parse
import zipfile
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.sources.schemas import FIELDS_BY_KIND, string_schema
from firmatlas.sources.task_files import open_file

BLOCK_BYTES = 4 << 20

_UNPACKED_SCHEMA = "src_line bigint, text string, readable boolean"
ARRIVAL_SCHEMA = (
    f"{string_schema('folder', 'kind', 'file_path', 'edition')}, {_UNPACKED_SCHEMA}"
)

# A newline ends a record unless it is inside a quoted field.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"?)?+[^;\n]*+'
_RECORD_PATTERN = re.compile(rf"{_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+(?:\n|\Z)")
_LINE_END_PATTERN = re.compile(r"\r*\n")


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """List downloaded files as an archive table, with ``file_path`` made of the parent folder and file name.

    The table has a ``uri`` column instead of ``content``. Tasks stream each file from it, so there is no size limit.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select(
        F.substring_index("path", "/", -2).alias("file_path"),
        F.col("modificationTime").alias("modified_at"),
        "length",
        # Arrow uses the s3 scheme for the buckets that Hadoop addresses as s3a or s3n.
        F.regexp_replace("_metadata.file_path", "^s3[an]:", "s3:").alias("uri"),
    )


def edition(archives_df: DataFrame) -> Column:
    """Return a version identifier that distinguishes successive files at the same path."""
    fingerprint_cols = (
        [F.octet_length("content"), F.crc32("content")]
        if "content" in archives_df.columns
        else ["length"]
    )
    return F.concat_ws("/", F.unix_micros("modified_at"), *fingerprint_cols)


def folder_name() -> Column:
    """Return the part of ``file_path`` before the last '/', or '' if there is none."""
    return F.regexp_extract("file_path", "(?s)^(.*)/", 1)


def file_name() -> Column:
    """Return the part of ``file_path`` after the last '/'."""
    return F.substring_index("file_path", "/", -1)


def kind_from_file_name() -> Column:
    """Infer the kind of monthly file from its name, regardless of extension; null if no kind matches."""
    return F.coalesce(
        *(F.when(F.lower(file_name()).contains(kind), kind) for kind in FIELDS_BY_KIND)
    )


def archive_kind() -> Column:
    """Infer the kind of monthly ZIP archive from its name; null for any other file."""
    return F.when(F.lower(file_name()).endswith(".zip"), kind_from_file_name())


def _sources(archives_df: DataFrame, *metadata_cols: Column | str) -> DataFrame:
    return archives_df.select(
        *metadata_cols, "content" if "content" in archives_df.columns else "uri"
    )


def _open_archives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict[str, str], pa.NativeFile]]:
    """Yield each archive's metadata and open file. If a file cannot be opened, the task fails and Spark retries it."""
    for batch in batches:
        for metadata, source in zip(
            batch.select(batch.schema.names[:-1]).to_pylist(), batch.columns[-1]
        ):
            if isinstance(source, pa.StringScalar):
                file = open_file(urllib.parse.quote(source.as_py(), safe=":/@%"))
            else:
                file = pa.BufferReader(source.as_buffer())
            with file:
                yield metadata, file


class ArchiveReadError(Exception):
    """I/O error while reading an archive. It does not imply corruption, so the task fails and is retried."""


class _ReadErrorWrapper(io.RawIOBase):
    """File wrapper that keeps read errors distinct from corruption, as ``zipfile`` treats any ``OSError`` as such."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self.tell = file.tell
        self.seekable = file.seekable

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        try:
            return self._file.seek(offset, whence)
        except pa.ArrowInvalid as exc:
            # An empty archive is shorter than the trailer zipfile looks for, so it seeks before the start of the file.
            raise OSError(exc) from exc

    def read(self, size: int = -1) -> bytes:
        try:
            return self._file.read(size if size >= 0 else None)
        except OSError as exc:
            raise ArchiveReadError(exc) from exc


def stream_first_member(file: pa.NativeFile) -> Iterator[bytes]:
    """Yield the archive's first member in decompressed blocks. Raise ``BadZipFile`` if the archive is corrupt."""
    try:
        with zipfile.ZipFile(_ReadErrorWrapper(file)) as archive:
            for member in archive.infolist()[:1]:
                with archive.open(member) as stream:
                    while block := stream.read(BLOCK_BYTES):
                        yield block
    except (MemoryError, ArchiveReadError):
        raise
    except Exception as exc:
        # Corrupt data can raise errors from zipfile, zlib, bz2, lzma, struct or the file name decoder.
        raise zipfile.BadZipFile from exc


def _is_readable_archive(file: pa.NativeFile) -> bool:
    try:
        for _ in stream_first_member(file):
            pass
    except zipfile.BadZipFile:
        return False
    return True


def iter_record_batches(blocks: Iterator[bytes]) -> Iterator[list[str]]:
    """Split a byte stream into non-empty records without line endings, yielding one batch per block."""

    def clean_records(records: list[str]) -> list[str]:
        lines = (record.rstrip("\r\n") for record in records)
        return [
            _LINE_END_PATTERN.sub("", line) if "\n" in line else line
            for line in lines
            if line
        ]

    remainder = ""
    for block in blocks:
        # The last match is the empty one at the end of the text; the one before it may continue in the next block.
        *complete_records, remainder, _ = _RECORD_PATTERN.findall(
            remainder + block.decode("latin-1")
        )
        yield clean_records(complete_records)
    yield clean_records([remainder])


def _probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for metadata, file in _open_archives(batches):
        yield pa.RecordBatch.from_pylist(
            [metadata | {"readable": _is_readable_archive(file)}]
        )


def iter_arrival_batches(
    file: pa.NativeFile, metadata: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    """Yield an archive's records (``src_line``, ``text``), then a ``readable`` status row, all with its metadata."""

    def build_batch(
        line_numbers: Sequence, texts: Sequence, readable: bool | None = None
    ) -> pa.RecordBatch:
        metadata_cols = {
            name: pa.repeat(value, len(texts)) for name, value in metadata.items()
        }
        record_cols = {
            "src_line": pa.array(line_numbers, pa.int64()),
            "text": pa.array(texts, pa.string()),
        }
        return pa.record_batch(
            metadata_cols
            | record_cols
            | {"readable": pa.repeat(pa.scalar(readable, pa.bool_()), len(texts))}
        )

    line_number = 1
    try:
        for texts in filter(None, iter_record_batches(stream_first_member(file))):
            yield build_batch(range(line_number, line_number + len(texts)), texts)
            line_number += len(texts)
        yield build_batch([None], [None], readable=True)
    except zipfile.BadZipFile:
        yield build_batch([None], [None], readable=False)


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for metadata, file in _open_archives(batches):
        yield from iter_arrival_batches(file, metadata)


def probe_archives(archives_df: DataFrame) -> DataFrame:
    """Return ``file_path`` and ``readable``: whether the file is a ZIP whose first member, if any, decompresses."""
    return _sources(archives_df, "file_path").mapInArrow(
        _probe_batches, "file_path string, readable boolean"
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields, unescaping doubled quotes in quoted fields and keeping text after a closing quote."""
    quoted_pattern = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"?(.*)'

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_extract(field, quoted_pattern, 1), F.lit('""'), F.lit('"')
        )
        return F.when(
            field.startswith('"'),
            F.concat(unescaped, F.regexp_extract(field, quoted_pattern, 2)),
        ).otherwise(field)

    fallback_fields = F.transform(
        F.regexp_extract_all(
            F.concat(F.lit(";"), record), F.lit(f";({_FIELD_PATTERN})"), 1
        ),
        unquote,
    )

    # Fast path: nearly all records quote every field and have no other quotes, which allows a far cheaper split.
    is_simple = record.rlike(r'^"[^"]*+(?:";"[^"]*+)*+"\z')
    return F.when(
        is_simple, F.regexp_extract_all(record, F.lit('"([^"]*+)"'), 1)
    ).otherwise(fallback_fields)


def unpack_archives(archives_df: DataFrame) -> DataFrame:
    """Return one row per record, with ``file_path``, a 1-based ``src_line`` and ``fields``.

    A corrupt archive ends with a row whose ``src_line`` and ``fields`` are null; its other rows are unreliable.
    """
    records = _sources(archives_df, "file_path").mapInArrow(
        _unpack_batches, f"file_path string, {_UNPACKED_SCHEMA}"
    )
    return parse_records(records.where("readable IS NOT TRUE").drop("readable"))


def arrivals(archives_df: DataFrame) -> DataFrame:
    """Unpack a table or stream of archives into ``iter_arrival_batches`` rows with folder, kind, path and edition."""
    metadata_cols = (
        folder_name().alias("folder"),
        archive_kind().alias("kind"),
        "file_path",
        edition(archives_df).alias("edition"),
    )
    return _sources(
        archives_df.where(archive_kind().isNotNull()), *metadata_cols
    ).mapInArrow(_unpack_batches, ARRIVAL_SCHEMA)


def parse_records(records: DataFrame) -> DataFrame:
    """Repartition each archive's records across the cluster and replace ``text`` with the parsed ``fields``."""
    repartitioned_df = records.repartition("file_path", F.shiftright("src_line", 10))
    return repartitioned_df.withColumn("fields", split_fields(F.col("text"))).drop(
        "text"
    )
