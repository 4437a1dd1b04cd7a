"""Direct file I/O from Spark tasks through Arrow file systems. Files are identified by percent-encoded URIs."""

import urllib.parse
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from firmatlas.sources.folders import Location
from firmatlas.sources.scratch import pin


class FileInfo(NamedTuple):
    """File metadata. ``file_path`` is ``parent/name``; ``modified`` is in microseconds, at Hadoop's precision."""

    uri: str
    file_path: str
    modified: int
    length: int


def path_to_uri(path: str) -> str:
    """Convert an absolute path to a URI. Hadoop's ``s3a`` and ``s3n`` schemes map to Arrow's ``s3``."""
    scheme, colon, rest = urllib.parse.quote(path.rstrip("/"), safe=":/@").partition(
        ":"
    )
    if scheme.startswith("/"):
        return f"file:{scheme}{colon}{rest}"
    return f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{rest}"


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    file_system, path = fs.FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


def list_files(uri: str) -> list[FileInfo]:
    """List a single file, or a folder's non-hidden files recursively, sorted by URI. Empty if the path is missing."""
    file_system, path = fs.FileSystem.from_uri(uri)
    entries = [file_system.get_file_info(path)]
    if entries[0].type is fs.FileType.Directory:
        descendants = file_system.get_file_info(fs.FileSelector(path, recursive=True))
        entries = [
            info for info in descendants if "/." not in info.path.removeprefix(path)
        ]

    def to_file_info(info: fs.FileInfo) -> FileInfo:
        uri_suffix = urllib.parse.quote(info.path.removeprefix(path))
        file_path = "/".join(info.path.split("/")[-2:])
        return FileInfo(
            uri + uri_suffix, file_path, info.mtime_ns // 1_000_000 * 1_000, info.size
        )

    return sorted(to_file_info(info) for info in entries if info.is_file)


def list_files_df(spark: SparkSession, path: str) -> DataFrame:
    """Return ``list_files`` as ``uri``, ``file_path``, ``modified_at``, ``length`` and a sequential ``file_id``."""
    rows = [
        (*file, file_id)
        for file_id, file in enumerate(
            list_files(path_to_uri(Location(spark, str(path)).absolute))
        )
    ]
    files_df = spark.createDataFrame(
        rows, "uri string, file_path string, modified long, length long, file_id long"
    )
    return files_df.selectExpr(
        "uri",
        "file_path",
        "timestamp_micros(modified) AS modified_at",
        "length",
        "file_id",
    )


def write_file(uri: str, chunks: Iterable[bytes]) -> int:
    """Stream chunks to a file and return its length in bytes. The write is atomic, so tasks can be retried safely."""
    file_system, path = fs.FileSystem.from_uri(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        length = sum(map(stream.write, chunks))
    file_system.move(temp_path, path)
    return length


def write_concatenated_files(
    df: DataFrame,
    folder: Location,
    order_by: Sequence[str],
    header: str = "",
    separator: str = "",
    footer: str = "",
) -> DataFrame:
    """Write the ordered ``text`` values to one file per ``name`` in a new folder; return name, ``uri`` and ``length``.

    Spark's built-in writer cannot set file names or omit the trailing separator. The text values are computed in
    parallel; only the sort, which can spill to disk, and the write run in a single task per file.
    """
    folder.make_folder()
    root, (header_bytes, sep_bytes, footer_bytes) = path_to_uri(folder.absolute), (
        text.encode() for text in (header, separator, footer)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            pair
            for batch in batches
            for pair in zip(*(column.to_pylist() for column in batch.columns))
        )
        for name, group in groupby(pairs, itemgetter(0)):
            uri, texts = f"{root}/{urllib.parse.quote(name, safe='')}", map(
                itemgetter(1), group
            )
            length = write_file(
                uri,
                chain(
                    [header_bytes, next(texts)],
                    (sep_bytes + text for text in texts),
                    [footer_bytes],
                ),
            )
            yield pa.record_batch({"name": [name], "uri": [uri], "length": [length]})

    sorted_df = (
        df.repartition("name")
        .sortWithinPartitions("name", *order_by)
        .selectExpr("name", "binary(text)")
    )
    return pin(
        sorted_df.mapInArrow(write_partition, "name string, uri string, length bigint")
    )
