"""Spark data source for batch and streaming reads of a folder of deliveries.

    register(spark)
    spark.read.format("deliveries").load("/data/downloads").where("folder = '2026-05' AND kind = 'cnae'")

Produces the same rows as ``archives.arrivals`` for the four kinds of archive in subfolders named YYYY-MM. Archives are
pruned by path alone, using the ``month`` and ``kind`` options and pushed-down filters on folder, kind and file_path.
"""

import json
import operator
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession, datasource

from firmatlas.sources.archives import ARRIVAL_SCHEMA, iter_arrival_batches
from firmatlas.sources.schemas import FIELDS_BY_KIND
from firmatlas.sources.task_files import (
    FileInfo,
    list_files,
    open_file,
    path_to_uri,
    write_file,
)

FORMAT = "deliveries"

# Small archives are packed into one partition until it reaches TASK_BYTES. Each adds an open cost of _OPENING_BYTES.
TASK_BYTES, _OPENING_BYTES = 16 << 20, 512 << 10

_FILTER_OPERATORS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, allowed_values: value in allowed_values,
    datasource.StringStartsWith: str.startswith,
}


def register(spark: SparkSession) -> None:
    """Register the data source with the session and enable filter pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(DeliveryDataSource)


class DeliveryDataSource(datasource.DataSource):
    """Delivery archive source. Requires an absolute path and, for each stream, a dedicated ``listings`` folder option."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return ARRIVAL_SCHEMA

    def reader(self, schema) -> datasource.DataSourceReader:
        return _ArchiveBatchReader(self.options)

    def streamReader(self, schema) -> datasource.DataSourceStreamReader:
        return _ArchiveStreamReader(self.options)


@dataclass
class _ArchivePartition(datasource.InputPartition):
    files: list[FileInfo]


class _BaseArchiveReader:
    """Shared logic of the batch and stream readers: selecting archives by path and unpacking each partition's files."""

    def __init__(self, options: Mapping[str, str]):
        self.root = path_to_uri(options["path"])
        self.month = options.get("month")
        self.wanted = (
            [("kind", operator.eq, options["kind"])] if options.get("kind") else []
        )

    def listed(self) -> list[FileInfo]:
        def matches_filters(file: FileInfo) -> bool:
            metadata = _get_file_metadata(file)
            depth = file.uri.removeprefix(self.root).count("/")
            is_delivery_archive = (
                metadata["kind"]
                and depth == 2
                and re.fullmatch("[0-9]{4}-[0-9]{2}", metadata["folder"])
            )
            return is_delivery_archive and all(
                op(metadata[name], value) for name, op, value in self.wanted
            )

        return list(
            filter(
                matches_filters,
                list_files(f"{self.root}/{self.month}" if self.month else self.root),
            )
        )

    def read(self, partition: _ArchivePartition) -> Iterator[pa.RecordBatch]:
        for file_info in partition.files:
            # Skip files deleted or modified since they were listed, so new content is never read under a stale edition.
            if list_files(file_info.uri) == [file_info]:
                with open_file(file_info.uri) as file:
                    yield from iter_arrival_batches(file, _get_file_metadata(file_info))


class _ArchiveBatchReader(_BaseArchiveReader, datasource.DataSourceReader):
    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterator[datasource.Filter]:
        for predicate in filters:
            if type(predicate) in _FILTER_OPERATORS and predicate.attribute in (
                ("folder",),
                ("kind",),
                ("file_path",),
            ):
                self.wanted.append(
                    (
                        predicate.attribute[0],
                        _FILTER_OPERATORS[type(predicate)],
                        predicate.value,
                    )
                )
            else:
                yield predicate

    def partitions(self) -> list[_ArchivePartition]:
        return _plan_partitions(self.listed())


class _ArchiveStreamReader(_BaseArchiveReader, datasource.DataSourceStreamReader):
    """Stream reader whose offset is the number of stored listings, each recording newly discovered file versions.

    A listing is persisted before its offset is reported, so a replayed micro-batch gets the same files, and a new file
    is picked up however old its modification time is.
    """

    def __init__(self, options: Mapping[str, str]):
        super().__init__(options)
        self.listings = path_to_uri(options["listings"])
        self.count = 0
        self.seen = set()

    def initialOffset(self) -> dict:
        return {"listings": 0}

    def latestOffset(self) -> dict:
        while list_files(self._listing(self.count)):
            self.seen.update(self._named_in(self.count))
            self.count += 1
        if new_files := [file for file in self.listed() if file not in self.seen]:
            filesystem, listings_dir = fs.FileSystem.from_uri(self.listings)
            filesystem.create_dir(listings_dir)
            write_file(self._listing(self.count), [json.dumps(new_files).encode()])
        return {"listings": self.count + bool(new_files)}

    def partitions(self, start: dict, end: dict) -> list[_ArchivePartition]:
        return _plan_partitions(
            [
                file
                for number in range(start["listings"], end["listings"])
                for file in self._named_in(number)
            ]
        )

    def _listing(self, number: int) -> str:
        return f"{self.listings}/{number:08d}.json"

    def _named_in(self, number: int) -> list[FileInfo]:
        with open_file(self._listing(number)) as listing:
            return [FileInfo(*fields) for fields in json.loads(listing.read())]


def _get_file_metadata(file: FileInfo) -> dict[str, str | None]:
    folder, _, name = file.file_path.lower().partition("/")
    kind = next(
        (kind for kind in FIELDS_BY_KIND if kind in name and name.endswith(".zip")),
        None,
    )
    return {
        "folder": folder,
        "kind": kind,
        "file_path": file.file_path,
        "edition": f"{file.modified}/{file.length}",
    }


def _plan_partitions(files: list[FileInfo]) -> list[_ArchivePartition]:
    """Pack archives into input partitions, largest first because they take longest to process."""
    partitions = [_ArchivePartition([])]
    partition_bytes = 0
    for file in sorted(files, key=lambda file: -file.length):
        if partition_bytes >= TASK_BYTES:
            partitions.append(_ArchivePartition([]))
            partition_bytes = 0
        partitions[-1].files.append(file)
        partition_bytes += file.length + _OPENING_BYTES
    return partitions
