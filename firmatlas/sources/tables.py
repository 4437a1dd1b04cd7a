"""Versioned Parquet tables with atomic writes.

Each version lists the segments that make up the table: individual files or bucket folders. A read is a single scan of
those segments, and an update rewrites only the segments that contain changed rows (copy-on-write).
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmatlas.errors import WarehouseError
from firmatlas.operators.joins import with_keys_of
from firmatlas.sources.folders import Location
from firmatlas.sources.inputs import create_empty_df
from firmatlas.sources.layouts import ROWS_PER_FILE, Buckets, Layout, RangeLayout
from firmatlas.sources.scratch import observe_metrics
from firmatlas.sources.versions import Version, VersionStore

MetricColumns = Mapping[str, Column]
Validator = Callable[[DataFrame], None]

# Extracts the segment name from a data file's path.
_SEGMENT_PATH_PATTERN = (
    r"([0-9]{8}-[^/]+/(?:bucket=[0-9]+(?=/[^/]+$)|(?:part=[^/]+/)?[^/]+$))"
)
_SPARE_PIECES = 30


@dataclass(frozen=True)
class WriteResult:
    """The result of a committed table write."""

    version: Version

    @property
    def counts(self) -> dict[str, int]:
        """The number of ``rows`` written and any additional metrics requested for the write."""
        return self.version.facts["counts"]

    @property
    def schema(self) -> StructType:
        """The schema of the written rows."""
        return StructType.fromJson(self.version.facts["schema"])

    @cached_property
    def rows(self) -> DataFrame:
        """The written rows, read back from storage."""
        return _read_parquet_folders([self.version.folder], self.schema)


class Table:
    """A versioned table in the warehouse.

    ``key`` is the primary key used by ``amend`` and the default sort order. With a declared ``schema``, the table can
    be read before its first write, returning the Parquet data at ``seed`` or else an empty DataFrame, and columns
    missing from older data are null.
    """

    def __init__(
        self,
        folder: Location,
        key: Sequence[str] = (),
        schema: str | None = None,
        seed: Location | None = None,
        layout: Layout | None = None,
    ):
        self.spark = folder.spark
        self.versions = VersionStore(folder)
        self.key = list(key)
        self.schema = schema
        self.seed = seed
        self.layout = layout or (
            RangeLayout(tuple(key), probed=(key[0],)) if key else None
        )

    def current_layout(self) -> Layout | None:
        """Return the layout used for new writes."""
        return self.layout

    def version_number(self) -> int:
        """Return the current version number, or 0 before the first write."""
        latest = self.versions.latest()
        return latest.number if latest else 0

    def find(self, label: str) -> WriteResult | None:
        """Return the latest committed write with the given label, if any."""
        version = self.versions.latest(label)
        return version and WriteResult(version)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current version, or the table as of an earlier version number."""
        version = next(
            (
                v
                for v in self.versions.newest_first()
                if as_of is None or v.number <= as_of
            ),
            None,
        )
        if version:
            segments = [self.versions.folder / name for name in version.facts["pieces"]]
            is_self_contained = all(
                segment.path.startswith(version.folder.path) for segment in segments
            )
            return _read_parquet_folders(
                [version.folder] if is_self_contained else segments,
                self.schema or WriteResult(version).schema,
            )
        if self.schema is None:
            raise WarehouseError(
                f"nothing has been published in {self.versions.folder.path}"
            )
        if self.seed and self.seed.exists():
            return self.spark.read.schema(self.schema).parquet(self.seed.path)
        return create_empty_df(self.spark, self.schema)

    def publish(
        self,
        rows: DataFrame,
        label: str,
        counts: MetricColumns | None = None,
        verify: Validator | None = None,
        layout: Layout | None = None,
    ) -> WriteResult:
        """Overwrite the table. If ``verify`` raises on the written rows, the previous version stays current."""
        return self._write(rows, label, [], counts, verify, layout)

    def append(self, rows: DataFrame, label: str) -> WriteResult:
        """Append rows, which must not already be in the table. The first write also includes the seed data."""
        if current := self.versions.latest():
            return self._write(rows, label, current.facts["pieces"])
        return self.publish(self.read().unionByName(rows), label)

    def amend(
        self,
        rows: DataFrame,
        label: str,
        counts: MetricColumns | None = None,
        verify: Validator | None = None,
        removed: DataFrame | None = None,
    ) -> WriteResult:
        """Delete the ``removed`` keys, then upsert ``rows``. Both are read several times, so materialize them first.

        Small updates create small files. Once these have doubled the segment count, the next update compacts the table.
        """
        keys_df = (
            rows.select(self.key)
            if removed is None
            else rows.select(self.key).union(removed.select(self.key))
        )
        current = self.versions.latest()
        target_df = self.read()
        retained_segments = []
        num_files = None
        if (
            current
            and len(current.facts["pieces"])
            <= 2 * current.facts["pieces_when_whole"] + _SPARE_PIECES
        ):
            key_segments_df = target_df.select(
                *self.key,
                F.regexp_extract("_metadata.file_path", _SEGMENT_PATH_PATTERN, 1).alias(
                    "_piece"
                ),
            )
            affected_names = {
                name
                for (name,) in with_keys_of(key_segments_df, keys_df, self.key)
                .select("_piece")
                .distinct()
                .collect()
            }
            retained_segments = [
                name for name in current.facts["pieces"] if name not in affected_names
            ]
            affected_segments = [self.versions.folder / name for name in affected_names]
            target_df = (
                _read_parquet_folders(affected_segments, target_df.schema)
                if affected_segments
                else target_df.limit(0)
            )
            num_files = max(len(affected_segments), rows.count() // ROWS_PER_FILE + 1)
        unchanged_df = target_df.join(keys_df, self.key, "anti").select(
            target_df.columns
        )
        return self._write(
            unchanged_df.unionByName(rows),
            label,
            retained_segments,
            counts,
            verify,
            files=num_files,
        )

    def _write(
        self,
        rows: DataFrame,
        label: str,
        kept: list[str],
        counts: MetricColumns | None = None,
        verify: Validator | None = None,
        layout: Layout | None = None,
        files: int | None = None,
    ) -> WriteResult:
        layout = layout or self.current_layout()

        def write_version(folder: Location) -> dict:
            observed_df, get_metrics = observe_metrics(
                layout.arrange(rows, files) if layout else rows, counts
            )
            (
                layout.write(observed_df, folder)
                if layout
                else observed_df.write.parquet(folder.path)
            )
            written_df = _read_parquet_folders([folder], rows.schema)
            if verify:
                verify(written_df)
            metadata = {"counts": get_metrics(), "schema": rows.schema.jsonValue()}
            new_segments = {
                re.search(_SEGMENT_PATH_PATTERN, file)[1]
                for file in written_df.inputFiles()
                if metadata["counts"]["rows"]
            }
            segments = kept + sorted(new_segments)
            metadata["pieces_when_whole"] = (
                self.versions.latest().facts["pieces_when_whole"]
                if kept
                else len(segments)
            )
            return metadata | {
                "pieces": segments,
                "buckets": layout.count if isinstance(layout, Buckets) else None,
            }

        return WriteResult(self.versions.add(label, write_version))


def _read_parquet_folders(
    folders: Sequence[Location], schema: StructType | str
) -> DataFrame:
    return (
        folders[0]
        .spark.read.schema(schema)
        .parquet(*(folder.path for folder in folders), recursiveFileLookup=True)
    )
