"""The warehouse directory that stores the registry, the geocode cache and all other job outputs."""

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.curve import hilbert_index_sql
from firmatlas.operators import joins
from firmatlas.sources.folders import Location
from firmatlas.sources.inputs import input_location
from firmatlas.sources.layouts import MERGE_KEY, Buckets, Layout, RangeLayout
from firmatlas.sources.schemas import SCHEMAS
from firmatlas.sources.scratch import new_scratch_folder, pin, checkpoint_with_metrics
from firmatlas.sources.tables import MetricColumns, Table, Validator, WriteResult

# Partition by state and cluster by city and Hilbert index, so city and bounding box queries skip unrelated data.
# The id breaks ties between rows with identical or missing coordinates. Both id and cnpj support point lookups.
LOCATION_LAYOUT = RangeLayout(
    ("uf", "cidade", hilbert_index_sql(), "id"),
    probed=("id", "cnpj"),
    folder="IF(length(uf) = 2 AND uf RLIKE '[A-Z]{2}', uf, 'other')",
)

# Merge key for loads. Rows without a cnpj never match, and falling back to their id spreads them across the buckets.
LOAD_KEY = "coalesce('cnpj ' || cnpj, 'row ' || id)"


class Registry(Table):
    """The establishments table, clustered by location or bucketed by cnpj. Writes preserve the existing layout."""

    def current_layout(self) -> Layout:
        """Return the layout of the current version."""
        latest = self.versions.latest()
        num_buckets = latest and latest.facts["buckets"]
        return (
            Buckets(LOAD_KEY, num_buckets, self.layout) if num_buckets else self.layout
        )

    def buckets_for(self, rows: int) -> Buckets:
        """Return a bucketed layout for the row count. Buckets are sorted by location to preserve data skipping."""
        return Buckets.for_rows(LOAD_KEY, rows, within=self.layout)

    def fetch(self, wanted: DataFrame) -> DataFrame:
        """Return a checkpoint of the rows whose ``cnpj`` appears in ``wanted``, ignoring duplicate keys.

        Small key sets are pushed down to the scan, where Bloom filters skip most data. Large ones are joined. If the
        registry is bucketed, only the matching buckets are read and the join shuffles only the keys.
        """
        layout, (keys_df, metrics) = self.current_layout(), checkpoint_with_metrics(
            wanted.select("cnpj").dropna().distinct()
        )
        if not isinstance(layout, Buckets):
            return pin(joins.with_keys_of(self.read(), keys_df, "cnpj"))
        merge_keys_df = layout.keyed(keys_df.withColumn("id", F.lit(None)))
        with layout.opened(
            self.versions.folder,
            self._pieces_in(layout.folder_names(merge_keys_df)),
            self.schema,
        ) as existing_df:
            if metrics["rows"] <= joins.MAX_PUSHED_KEYS:
                return pin(
                    joins.with_keys_of(existing_df.drop(MERGE_KEY), keys_df, "cnpj")
                )
            return pin(
                existing_df.join(merge_keys_df, MERGE_KEY, "semi").drop(MERGE_KEY)
            )

    def merge(
        self,
        incoming_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        label: str,
        counts: MetricColumns | None = None,
        verify: Validator | None = None,
    ) -> WriteResult:
        """Overwrite the affected buckets with ``merge_fn(existing_df, incoming_df)``. Both inputs have a ``merge_key``.

        Each bucket is processed by one task, so a merge that outgrows the buckets rebuckets the whole table in the
        same write. The bucket count at least doubles, which keeps rebucketing rare.
        """
        layout = self.current_layout()
        partitions = self.versions.latest().facts["pieces"]
        bucket_folders = layout.folder_names(incoming_df)
        affected_partitions = self._pieces_in(bucket_folders)
        with layout.opened(
            self.versions.folder, affected_partitions, self.schema
        ) as existing_df:
            required_layout = self.buckets_for(
                max(existing_df.count(), incoming_df.count())
                * layout.count
                // max(len(bucket_folders), 1)
            )
            if required_layout.count > layout.count:
                merged_df = merge_fn(
                    required_layout.arrange(self.read()),
                    required_layout.arrange(incoming_df),
                )
                return self.publish(merged_df, label, counts, verify, required_layout)
            merged_df = merge_fn(existing_df, layout.keyed(incoming_df))
            return self._write(
                merged_df,
                label,
                sorted({*partitions} - {*affected_partitions}),
                counts,
                verify,
            )

    def as_view(self) -> str:
        """Register a temporary view of the table and return its name. Later writes in this session refresh the view."""
        self.read().createOrReplaceTempView(self._view)
        self.spark.conf.set(f"firmatlas.views.{self._view}", "true")
        return self._view

    @property
    def _view(self) -> str:
        return f"registry_{hashlib.sha256(self.versions.folder.absolute.encode()).hexdigest()[:16]}"

    def _pieces_in(self, bucket_folders: set[str]) -> list[str]:
        return [
            partition
            for partition in self.versions.latest().facts["pieces"]
            if partition.rpartition("/")[2] in bucket_folders
        ]

    def _write(self, *args, **kwargs) -> WriteResult:
        result = super()._write(*args, **kwargs)
        if self.spark.conf.get(f"firmatlas.views.{self._view}", None):
            self.as_view()
        return result


class Warehouse:
    """A collection of tables under one root directory.

    Until their first write, the registry and the cache read from the tables of the same name in ``seed_dir``, which
    is how existing data is migrated. Without seed data, they start empty.
    """

    def __init__(self, spark: SparkSession, path: str, seed_dir: str | None = None):
        self.spark = spark
        self.folder = Location(spark, str(path))

        def build_table_args(name: str, key: str) -> tuple:
            return (
                self.folder / name,
                [key],
                SCHEMAS[name],
                input_location(spark, seed_dir, name) if seed_dir else None,
            )

        self.registry = Registry(*build_table_args("registry", "id"), LOCATION_LAYOUT)
        self.cache = Table(*build_table_args("geocode_cache", "cache_key"))

    @classmethod
    def trial(cls, spark: SparkSession, seed_dir: str | None = None) -> "Warehouse":
        """Create a warehouse in scratch space, so a job can run without modifying the real one."""
        return cls(spark, new_scratch_folder(spark).path, seed_dir)

    def table(self, name: str, *key: str, schema: str | None = None) -> Table:
        """Return a table other than the registry or the cache by name."""
        return Table(self.folder / name, key, schema)
