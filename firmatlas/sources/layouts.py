"""Physical layouts for Parquet tables. Sorting, Bloom filters and bucketing are used instead of indexes."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.sources.folders import Location

MERGE_KEY = "merge_key"

ROWS_PER_FILE = 1_000_000

# At this false positive rate, a lookup of 1,000 keys reads about 1% of row groups unnecessarily.
_BLOOM_FILTER_FPP = 1e-5
_PARTITION_COLUMN = "part"
_FEWEST_BUCKETS, _MOST_BUCKETS = 8, 1 << 16


@dataclass(frozen=True)
class RangeLayout:
    """Range-partitions files by the SQL expressions in ``order``, with Bloom filters on the ``probed`` columns.

    A filter on the leading sort columns skips files, row groups and pages. An IN filter on a ``probed`` column skips
    row groups that contain none of its values, regardless of how they are distributed. The optional SQL expression
    ``folder`` defines partitions, whose rows never share a file.
    """

    order: tuple[str, ...]
    probed: tuple[str, ...] = ()
    folder: str | None = None
    rows_per_file: int = ROWS_PER_FILE
    rows_per_group: int = 100_000
    rows_per_page: int = 1_000

    def arrange(self, df: DataFrame, num_files: int | None = None) -> DataFrame:
        """Range-partition and sort, computing sort keys once per row. Spark picks ``num_files`` if it is omitted."""
        sort_keys = {f"_rank{i}": F.expr(expr) for i, expr in enumerate(self.order)}
        keys = (
            {_PARTITION_COLUMN: F.expr(self.folder), **sort_keys}
            if self.folder
            else sort_keys
        )
        keyed_df = df.withColumns(keys)
        ranged_df = (
            keyed_df.repartitionByRange(num_files, *keys)
            if num_files
            else keyed_df.repartitionByRange(*keys)
        )
        return ranged_df.sortWithinPartitions(*keys).drop(*sort_keys)

    def write(self, df: DataFrame, folder: Location) -> None:
        """Write the output of ``arrange`` to a new folder."""
        df.write.options(**self.options).parquet(
            folder.path, partitionBy=_PARTITION_COLUMN if self.folder else None
        )

    @property
    def options(self) -> dict[str, int | float | bool]:
        """The Parquet writer options for this layout."""
        return {
            "maxRecordsPerFile": self.rows_per_file,
            "parquet.block.row.count.limit": self.rows_per_group,
            "parquet.page.row.count.limit": self.rows_per_page,
            "parquet.bloom.filter.adaptive.enabled": True,
            **{f"parquet.bloom.filter.enabled#{name}": True for name in self.probed},
            **{
                f"parquet.bloom.filter.fpp#{name}": _BLOOM_FILTER_FPP
                for name in self.probed
            },
        }


@dataclass(frozen=True)
class Buckets:
    """Buckets rows by the unique SQL expression ``key``, with one folder per bucket.

    Spark knows the rows are already partitioned by the key, so it joins them without a shuffle. Separate folders let
    an update read and rewrite only the affected buckets.

    Joins do not require a stored sort order, so each bucket uses the sort order and Bloom filters of ``within``. A
    filter on those columns opens every bucket, but skips row groups and pages within each.
    """

    key: str
    count: int
    within: RangeLayout = RangeLayout((MERGE_KEY,))

    @classmethod
    def for_rows(cls, key: str, row_count: int, **options) -> "Buckets":
        """Create a layout with a power-of-two bucket count sized for ``row_count`` rows."""
        num_buckets = 1 << (row_count // ROWS_PER_FILE).bit_length()
        return cls(
            key, min(max(num_buckets, _FEWEST_BUCKETS), _MOST_BUCKETS), **options
        )

    def keyed(self, df: DataFrame) -> DataFrame:
        """Add the ``merge_key`` column."""
        return df.withColumn(MERGE_KEY, F.expr(self.key))

    def folder_names(self, df: DataFrame) -> set[str]:
        """Return the names of the bucket folders that the rows hash to (at most ``count``)."""
        return {
            f"bucket={bucket_id}"
            for (bucket_id,) in self.keyed(df)
            .select(self._number())
            .distinct()
            .collect()
        }

    def arrange(self, df: DataFrame, num_files: int | None = None) -> DataFrame:
        """Repartition by bucket. Rows that have a ``merge_key`` come from ``opened`` and are already bucketed."""
        return (
            df
            if MERGE_KEY in df.columns
            else self.keyed(df).repartition(self.count, MERGE_KEY)
        )

    def write(self, df: DataFrame, folder: Location) -> None:
        """Write the output of ``arrange`` to a new folder. Computed sort keys are stored, as ``sortBy`` needs columns."""
        sort_keys = {
            expr if expr in df.columns else f"_rank{i}": expr
            for i, expr in enumerate(self.within.order)
        }
        computed_cols = {
            name: F.expr(expr) for name, expr in sort_keys.items() if name != expr
        }
        writer = df.withColumns(
            {**computed_cols, "bucket": self._number()}
        ).write.options(**self.within.options)
        with _temporary_table_name(folder.spark) as table_name:
            bucketed_writer = (
                writer.partitionBy("bucket")
                .bucketBy(self.count, MERGE_KEY)
                .sortBy(*sort_keys)
            )
            bucketed_writer.saveAsTable(table_name, "parquet", path=folder.absolute)

    @contextmanager
    def opened(
        self, location: Location, folders: Sequence[str], schema: str
    ) -> Iterator[DataFrame]:
        """Expose the given folders of a table as a bucketed table for the duration of a ``with`` block."""
        spark, root = location.spark, location.absolute
        partitions = (
            f"PARTITION (folder = {i}) LOCATION {_quote_sql_string(f'{root}/{name}')}"
            for i, name in enumerate(folders)
        )
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"""CREATE TABLE {table_name} ({schema}, {MERGE_KEY} string, folder int) USING parquet PARTITIONED BY (folder)
                CLUSTERED BY ({MERGE_KEY}) SORTED BY ({MERGE_KEY}) INTO {self.count} BUCKETS LOCATION {_quote_sql_string(root)}"""
            )
            if folders:
                spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partitions)}")
            yield spark.table(table_name).drop("folder")

    def _number(self) -> Column:
        return F.pmod(F.hash(MERGE_KEY), F.lit(self.count))


Layout = RangeLayout | Buckets


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name, as bucketing needs a catalog entry. The drop on exit keeps the files."""
    table_name = f"firmatlas_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
