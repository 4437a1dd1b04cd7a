"""Exactly-once file ingestion that handles job restarts and newly arriving files."""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.sources.folders import Location
from firmatlas.sources.inputs import create_empty_df
from firmatlas.sources.versions import VersionStore

FILES_PER_BATCH = 20_000


class IngestionStore:
    """Stores ingested rows and a ledger with one entry per source file. The first ``key`` column is the file name.

    Files are processed in batches. A batch's rows and ledger entries are committed atomically, so a file is either
    fully ingested and recorded in the ledger or not ingested at all.
    """

    def __init__(
        self,
        folder: Location,
        key: Sequence[str],
        rows_schema: str,
        ledger_schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = folder.spark
        self.lots = VersionStore(folder)
        self.key = list(key)
        self.rows_schema = rows_schema
        self.ledger_schema = ledger_schema
        self.partition_by = list(partition_by)

    def rows(self) -> DataFrame:
        """Return the rows of all committed batches."""
        # A single scan cannot span multiple partitioned root folders.
        return self._read("rows", self.rows_schema, separately=bool(self.partition_by))

    def ledger(self) -> DataFrame:
        """Return the ledger entries of all committed batches."""
        return self._read("ledger", self.ledger_schema, separately=False)

    def without_done(self, df: DataFrame) -> DataFrame:
        """Filter out rows whose source file is already in the ledger."""
        return df.join(self.ledger(), self.key, "left_anti")

    def next_lots(
        self, df: DataFrame, files_per_batch: int
    ) -> Iterator[tuple[Column, DataFrame]]:
        """Split the rows of files not yet in the ledger into batches, ordered by file name.

        Each batch is yielded with a predicate on its file name range, which lets a scan skip the rest of its input.
        """
        file_name = F.col(self.key[0])
        pending_df = self.without_done(df)
        after_cursor = F.lit(True)
        while True:
            names_df = (
                pending_df.where(after_cursor)
                .select(file_name)
                .distinct()
                .orderBy(file_name)
                .limit(files_per_batch)
            )
            file_count, last_name = names_df.agg(F.count("*"), F.max(file_name)).first()
            if file_count:
                yield after_cursor & (file_name <= last_name), pending_df.where(
                    after_cursor & (file_name <= last_name)
                )
            if file_count < max(files_per_batch, 1):
                return
            after_cursor = file_name > last_name

    def add(
        self, df: DataFrame, build_ledger: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Commit a batch with the entries that ``build_ledger`` derives from the written rows. Abort if it raises."""

        def write_batch(folder: Location) -> None:
            df.write.partitionBy(self.partition_by).parquet((folder / "rows").path)
            written_df = self.spark.read.schema(self.rows_schema).parquet(
                (folder / "rows").path
            )
            build_ledger(written_df).write.parquet((folder / "ledger").path)

        self.lots.add("lot", write_batch)

    def _read(self, subfolder: str, schema: str, separately: bool) -> DataFrame:
        paths = [(batch.folder / subfolder).path for batch in self.lots.newest_first()]
        if not paths:
            return create_empty_df(self.spark, schema)
        scans = [[path] for path in paths] if separately else [paths]
        return reduce(
            DataFrame.unionByName,
            (self.spark.read.schema(schema).parquet(*scan) for scan in scans),
        )
